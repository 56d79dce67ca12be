"""Which reports a given lateness allowance would lose, before it is deployed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.detectors import SESSION_GAP, ZONE
from roadwatch.operators.reports import complete
from roadwatch.streaming.carried import CarriedStream, Keep


def late_drops(reports: DataFrame, output_dir: str, checkpoint_dir: str, allowance: int,
               zone: tuple[int, int] = ZONE, gap: int = SESSION_GAP) -> CarriedStream:
    """What the average-speed control would drop with ``allowance`` seconds of lateness.

    Writes ``counts`` (batch, zone_reports, dropped), one row per delivery batch,
    and the ``dropped`` reports themselves.  The clock stands at the newest zone
    report of all earlier batches, less the allowance.  A report is dropped when
    the session that it would open has ended by then: ``gap`` seconds after it.
    """
    low, high = zone

    def step(rows: DataFrame, carried: DataFrame, keep: Keep) -> tuple[dict[str, DataFrame], DataFrame]:
        rows = keep(rows)
        inside = complete() & F.col("seg").between(low, high)
        marked = rows.where("batch is not null").withColumn("_inside", inside)
        newest = marked.groupBy("batch").agg(F.max(F.when(F.col("_inside"), F.col("time"))).alias("newest"))
        # What was carried here has no batch, so it comes first.
        known = keep(newest.unionByName(carried))
        earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
        clocks = known.select("batch", (F.max("newest").over(earlier) - allowance).alias("clock"))
        judged = marked.join(F.broadcast(clocks), "batch")
        late = F.coalesce(F.col("_inside") & (F.col("time") + gap <= F.col("clock")), F.lit(False))
        counts = judged.groupBy("batch").agg(F.count_if("_inside").alias("zone_reports"), F.count_if(late).alias("dropped"))
        carry = known.agg(F.max("newest").alias("newest")).select(F.lit(None).cast("int").alias("batch"), "newest")
        return {"counts": counts, "dropped": judged.where(late).select(*rows.columns)}, carry

    return CarriedStream(reports, step, "batch int, newest int", output_dir, checkpoint_dir)
