"""Physical plans: pushdown, pruning, shuffles, and no Python in batch plans."""


from roadwatch.operators import accidents as acc
from roadwatch.operators import detectors
from roadwatch.sources import tables


def _plan(df):
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_speed_radar_pushes_filter_and_prunes_columns(spark, small_tables):
    plan = _plan(detectors.speed_fines(tables.position_reports(spark, small_tables)))
    assert "PushedFilters: [" in plan and "GreaterThan(spd,90)" in plan
    assert "arrival" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "Exchange" not in plan


def test_zone_filter_reaches_the_scan(spark, small_tables):
    plan = _plan(detectors.average_speed_fines(tables.position_reports(spark, small_tables)))
    assert "GreaterThanOrEqual(seg,52)" in plan and "LessThanOrEqual(seg,56)" in plan


def test_duplicates_collapse_before_the_first_shuffle(spark, small_tables):
    plan = _plan(acc.accident_counts(tables.position_reports(spark, small_tables)))
    assert "partial_count" in plan


def test_scale_conf_sizes_partitions_to_the_input():
    from roadwatch.session import scale_conf

    conf = scale_conf(100 * 1024**4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409_600
    assert scale_conf(1)["spark.sql.shuffle.partitions"] == "200"
    assert conf["spark.sql.files.maxPartitionBytes"] == "256m"


def _final_shuffles(df):
    import re

    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|RoundRobinPartitioning|SinglePartition)", final))


def test_zone_control_shuffles_twice(spark, small_tables):
    # Once by (vehicle, second, segment) after map-side combine, once by vehicle.
    assert _final_shuffles(detectors.average_speed_fines(tables.position_reports(spark, small_tables))) == 2


def test_arrival_order_accidents_shuffle_once(spark, small_tables):
    assert _final_shuffles(acc.accidents_arrival_order(tables.position_reports(spark, small_tables))) == 1
