"""How a stopped vehicle changes the speed of the traffic around it.

Joining every stop with every report in its segment grows with the square of the
traffic.  Here each figure over a stop's time is read from running totals:

* *Speeds.*  Reports and stops are put in one order of time per segment.  A stop stands
  there before its start, at its end and after everything else, and finds the totals of
  all reports up to each of these places, and those of its own vehicle.
* *Vehicles.*  A vehicle counts once, at its first report during the stop: the one
  whose previous report in the segment came before the stop.  Time is cut into
  blocks of 1, 16, 256 and 4096 seconds; a stop is made of a few whole blocks, and
  in each one a running total over the times of the previous reports gives the count.

Reports are shuffled to their segments once, where all these steps follow.  Busy
segments are split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.accidents import RUN_LENGTH, stopped_runs
from roadwatch.operators.reports import clean_reports
from roadwatch.operators.sequence import DEFAULT_CHUNK_ROWS, HotKeys, KeyedSequence
from roadwatch.schema import REPORT_FIELDS, VEHICLE_KEY
from roadwatch.session import checkpoint_root

SEGMENT_KEY = ("xway", "dir", "seg")
BLOCK = 16  # blocks of one size that make up the next larger one
SIZES = tuple(BLOCK**level for level in range(4))
# Where a row stands within its second.
BEFORE, REPORT, END, EVER = range(4)
LAST_TIME = 2**31 - 1


def time_blocks(start: Column, end: Column) -> Column:
    """The fewest whole blocks (size, block) that make up the seconds from ``start`` to ``end``."""
    first = [F.ceil(start / size) for size in SIZES]
    stop = [F.floor((end + 1) / size) for size in SIZES]

    def blocks(size: int, low: Column, high: Column) -> Column:
        numbers = F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(numbers, lambda b: F.struct(F.lit(size).alias("size"), b.alias("block")))

    parts = [blocks(SIZES[-1], first[-1], stop[-1])]
    for level, size in enumerate(SIZES[:-1]):
        # Larger blocks cover the middle, if there are any; this size covers what is left at both ends.
        larger = first[level + 1] < stop[level + 1]
        parts.append(blocks(size, first[level], F.when(larger, first[level + 1] * BLOCK).otherwise(stop[level])))
        parts.append(F.when(larger, blocks(size, stop[level + 1] * BLOCK, stop[level])).otherwise(F.array()))
    return F.concat(*parts)


def segment_reports(clean: DataFrame, hot: HotKeys) -> DataFrame:
    """(segment key, vid, time, n, spd): ``n`` reports with summed speed; only those of hot vehicles are collapsed."""
    cell = [*SEGMENT_KEY, "vid", "time"]

    def each(rows: DataFrame) -> DataFrame:
        return rows.select(*cell, F.lit(1).cast("long").alias("n"), F.col("spd").cast("long").alias("spd"))

    if not hot.n_keys:
        return each(clean)
    flooding, others = hot.apart(clean)
    return each(others).unionByName(flooding.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"), F.sum("spd").alias("spd")))


def figures_at_stops(cells: DataFrame, stops: DataFrame, chunk_rows: int, source: DataFrame) -> DataFrame:
    """All rows in order of time per segment: ``cells`` with the time of the vehicle's ``previous`` one there, and
    each stop at the places ``BEFORE``, ``END`` and ``EVER`` with the reports (``n``) and summed speed (``spd``) of
    other vehicles up to there."""
    places = [(F.col("start_time"), BEFORE), (F.col("end_time"), END), (F.lit(LAST_TIME), EVER)]
    marks = stops.select(*SEGMENT_KEY, "vid", F.struct("pos", "start_time", "end_time").alias("stop"),
                         F.inline(F.array(*[F.struct(time.alias("time"), F.lit(place).alias("place")) for time, place in places])))
    both = cells.withColumn("place", F.lit(REPORT)).unionByName(marks, allowMissingColumns=True)
    order = ["time", "place"]
    seq = KeyedSequence(both, SEGMENT_KEY, order, chunk_rows=chunk_rows, source=source)
    for value in ("n", "spd"):
        seq = seq.with_running(F.coalesce(value, F.lit(0)), f"all_{value}")
    so_far = Window.partitionBy(*SEGMENT_KEY, "vid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    # The stopped vehicle is part of its segment's totals, so its own share is taken off again.
    others = [(F.col(f"all_{v}") - F.coalesce(F.sum(v).over(so_far), F.lit(0))).alias(v) for v in ("n", "spd")]
    previous = F.max(F.when(F.col("place") == REPORT, F.col("time"))).over(before)
    return seq.result().select(*SEGMENT_KEY, "vid", "time", "place", "stop", *others, previous.alias("previous"))


def vehicles_in_blocks(rows: DataFrame) -> DataFrame:
    """The stops of ``figures_at_stops`` (in ``mark``), once per block of their time, with the ``vehicles`` first seen there."""
    is_report, at_end = F.col("place") == REPORT, F.col("place") == END
    block_type = "array<struct<size:int,block:bigint>>"
    held = F.array(*[F.struct(F.lit(size).alias("size"), F.floor(F.col("time") / size).alias("block")) for size in SIZES])
    made_of = time_blocks(F.col("stop.start_time"), F.col("stop.end_time"))
    none = F.array(F.struct(F.lit(None).cast("int").alias("size"), F.lit(None).cast("long").alias("block")))
    blocks = F.when(is_report, held.cast(block_type)).when(at_end, made_of.cast(block_type)).otherwise(none)
    since = F.when(is_report, F.coalesce(F.col("previous").cast("long"), F.lit(-(2**40)))).otherwise(F.col("stop.start_time").cast("long") - 1)
    mark = F.when(~is_report, F.struct("vid", "stop", "place", "n", "spd"))
    placed = rows.select(*SEGMENT_KEY, since.alias("since"), mark.alias("mark"), F.inline(blocks))
    counted = placed.groupBy(*SEGMENT_KEY, "size", "block", "since", "mark").agg(F.count_if(F.col("mark").isNull()).alias("seen"))
    in_block = Window.partitionBy(*SEGMENT_KEY, "size", "block").orderBy("since", F.col("mark").isNotNull())
    vehicles = F.sum("seen").over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counted.select(*SEGMENT_KEY, "mark", vehicles.alias("vehicles")).where("mark is not null")


def accident_speed_impact(reports: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS, run_length: int = RUN_LENGTH) -> DataFrame:
    """Per stopped run, the speed of other vehicles in its segment during the stop and at all other times.

    Columns: vid, xway, dir, pos, seg, start_time, end_time (as in stopped_runs),
    vehicles (others that reported during the stop), spd_during and spd_otherwise
    (unrounded means, null where nobody reported).
    """
    checkpoint_root(reports.sparkSession)
    clean = clean_reports(reports).select(*REPORT_FIELDS)
    hot = HotKeys(clean, VEHICLE_KEY, chunk_rows)
    stops = stopped_runs(reports, chunk_rows, run_length, hot).select("vid", "xway", "dir", "pos", "seg", "start_time", "end_time").checkpoint()
    found = vehicles_in_blocks(figures_at_stops(segment_reports(clean, hot), stops, chunk_rows, clean))

    def at(place: int, value: str) -> Column:
        return F.max(F.when(F.col("mark.place") == place, F.col(f"mark.{value}")))

    during = {v: at(END, v) - at(BEFORE, v) for v in ("n", "spd")}
    totals = found.groupBy(*SEGMENT_KEY, "mark.vid", "mark.stop").agg(
        F.sum(F.when(F.col("mark.place") == END, F.col("vehicles"))).alias("vehicles"),
        *[during[v].alias(v) for v in during],
        *[(at(EVER, v) - during[v]).alias(f"other_{v}") for v in during],
    )
    return totals.select(
        "vid", "xway", "dir", "stop.pos", "seg", "stop.start_time", "stop.end_time",
        (F.col("vehicles") - 1).alias("vehicles"),
        F.when(F.col("n") > 0, F.col("spd") / F.col("n")).alias("spd_during"),
        F.when(F.col("other_n") > 0, F.col("other_spd") / F.col("other_n")).alias("spd_otherwise"),
    )
