"""Properties: run lengths, row order and partitioning do not change results."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadwatch.operators import accidents as acc
from roadwatch.operators import detectors

from helpers import reports_df

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(runs=st.lists(st.tuples(st.integers(1, 9), st.integers(0, 2)), min_size=1, max_size=6))
def test_run_of_n_gives_n_minus_3_alerts(spark, runs):
    rows, t = [], 0
    expected = 0
    last_pos = None
    length = 0
    for n, pos in runs:
        for _ in range(n):
            rows.append((t, 9, 0, 0, 1, 0, 1, pos))
            t += 30
        if pos == last_pos:
            length += n
        else:
            expected += max(0, length - 3)
            length = n
        last_pos = pos
    expected += max(0, length - 3)
    df = reports_df(spark, rows)
    assert acc.accidents(df).count() == expected
    assert acc.accidents_arrival_order(df).count() == expected


@SETTINGS
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 7))
def test_batch_results_ignore_row_order_and_partitioning(spark, seed, parts):
    import random

    rnd = random.Random(seed)
    rows = []
    for vid in range(3):
        t = rnd.randint(0, 50)
        for _ in range(rnd.randint(5, 25)):
            seg = rnd.choice([51, 52, 53, 54, 55, 56, 57])
            rows.append((t, vid, rnd.choice([0, 59, 60, 61, 95]), 0, 1, vid % 2, seg, rnd.choice([100, 100, 200])))
            t += rnd.choice([0, 30, 31, 32])
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    a = reports_df(spark, rows)
    b = reports_df(spark, shuffled).repartition(parts)
    for fn in (detectors.speed_fines, detectors.zone_passes, acc.accidents, acc.stopped_runs):
        assert Counter(map(tuple, fn(a).collect())) == Counter(map(tuple, fn(b).collect()))
