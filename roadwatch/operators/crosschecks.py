"""Checks of the fines against other evidence, and the journeys behind the traffic.

* :func:`section_speed_check` compares the average-speed control, which averages
  reported speeds, with the distance a vehicle covered in the time it took.
* :func:`shared_vehicle_ids` finds vehicle ids in use on two roads at once, whose
  fines may reach the wrong driver.
* :func:`ramp_journeys` counts the journeys from entry ramp to exit ramp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.detectors import SESSION_GAP, ZONE, ZONE_SPEED_LIMIT, complete_passes, zone_reports
from roadwatch.operators.reports import clean_reports
from roadwatch.operators.sequence import DEFAULT_CHUNK_ROWS, KeyedSequence
from roadwatch.operators.sessions import number_sessions, session_figures
from roadwatch.schema import REPORT_FIELDS, VEHICLE_KEY

ENTRY_LANE, EXIT_LANE = 0, 4
REPORT_INTERVAL = 30  # seconds between two reports of a vehicle
# Sightings are compared in blocks of this many seconds, so a busy id is split over tasks.
BLOCK_SECONDS = 3600


def section_speed_check(reports: DataFrame, limit: int = ZONE_SPEED_LIMIT, zone: tuple[int, int] = ZONE,
                        gap: int = SESSION_GAP, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per complete zone pass, the mean reported speed beside the speed measured over its distance.

    Columns: vid, xway, dir, start_time, end_time, avg_spd, measured_spd (mph),
    fined (by ``avg_spd``), measured_over.  The last two positions are those of the
    pass's first and last report; both measured columns are null when it lasts no time.
    """
    inside = zone_reports(reports, zone).select(*REPORT_FIELDS)
    # Reports of one second are ordered by position, so its lowest comes first and its highest last.
    cells = number_sessions(inside, gap, VEHICLE_KEY, chunk_rows, extra=(F.min("pos").alias("low"), F.max("pos").alias("high")))
    first, last = F.min(F.struct("time", "low")).alias("_first"), F.max(F.struct("time", "high")).alias("_last")
    passes = complete_passes(session_figures(cells, VEHICLE_KEY, zone, (first, last)), zone)
    feet = F.abs(F.col("_last.high") - F.col("_first.low")).cast("long")
    seconds = F.col("end_time") - F.col("start_time")
    # 22 feet a second are 15 miles an hour; whole numbers are compared, so the limit itself is met exactly.
    return passes.select(
        *VEHICLE_KEY, "start_time", "end_time", "avg_spd",
        F.when(seconds > 0, feet * 15 / (seconds * 22)).alias("measured_spd"),
        (F.col("avg_spd") >= limit).alias("fined"),
        F.when(seconds > 0, feet * 15 >= seconds.cast("long") * 22 * limit).alias("measured_over"),
    )


def shared_vehicle_ids(reports: DataFrame, within: int = REPORT_INTERVAL, block: int = BLOCK_SECONDS) -> DataFrame:
    """Vehicle ids that report from two highways or directions at most ``within`` seconds apart.

    Columns: vid, reports (that conflict with another, repeats counted), roads
    (distinct highways and directions among them), first_time, last_time.  Only vid,
    xway, dir and time count, so reports with other fields null take part.
    """
    road = F.struct("xway", "dir")
    seen = reports.groupBy(*VEHICLE_KEY, "time").agg(F.count(F.lit(1)).alias("n"))
    # A sighting near the edge of its block is also shown to the next block.
    own = F.floor(F.col("time") / block)
    blocks = F.array_distinct(F.array(own, F.floor((F.col("time") - within) / block), F.floor((F.col("time") + within) / block)))
    shown = seen.select("*", own.alias("own"), F.explode(blocks).alias("block"))
    near = Window.partitionBy("vid", "block").orderBy("time").rangeBetween(-within, within)
    judged = shown.select("*", (F.min(road).over(near) != F.max(road).over(near)).alias("conflict"))
    return judged.where("conflict and own = block").groupBy("vid").agg(
        F.sum("n").alias("reports"),
        F.count_distinct("xway", "dir").alias("roads"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def ramp_journeys(reports: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Journeys per (xway, dir, entry_seg, exit_seg), with distinct vehicles and mean duration in seconds.

    A journey runs from a vehicle's last report on an entry ramp to its next ramp
    report, if that is on an exit ramp.  Repeated reports change nothing.
    """
    ramps = clean_reports(reports).where(F.col("lane").isin(ENTRY_LANE, EXIT_LANE))
    distinct = ramps.select(*REPORT_FIELDS).distinct()
    seq = KeyedSequence(distinct, VEHICLE_KEY, ["time", "pos", "seg", "lane", "spd"], chunk_rows=chunk_rows, source=ramps)
    rows = seq.with_previous(["time", "seg", "lane"], 1).result()
    journeys = rows.where((F.col("lane") == EXIT_LANE) & (F.col("prev1.lane") == ENTRY_LANE))
    return journeys.groupBy("xway", "dir", F.col("prev1.seg").alias("entry_seg"), F.col("seg").alias("exit_seg")).agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count_distinct("vid").alias("vehicles"),
        F.avg(F.col("time") - F.col("prev1.time")).alias("avg_duration"),
    )
