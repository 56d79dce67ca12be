"""Detector semantics on small hand-built inputs with hand-derived results."""

from collections import Counter

import pytest

from roadwatch.operators import accidents as acc
from roadwatch.operators import detectors

from helpers import multiset, reports_df, rows_of, stop_row, zone_row


def test_worked_example_long_stop(spark):
    # Eight reports of one stopped vehicle give five overlapping alerts.
    rows = [(t, 3, 0, 0, 1, 0, 26, 139158) for t in range(870, 1081, 30)]
    df = reports_df(spark, rows)
    expected = rows_of("""
        870,960,3,0,26,0,139158
        900,990,3,0,26,0,139158
        930,1020,3,0,26,0,139158
        960,1050,3,0,26,0,139158
        990,1080,3,0,26,0,139158
    """)
    assert multiset(acc.accidents(df)) == expected
    assert multiset(acc.accidents_arrival_order(df)) == expected
    assert multiset(detectors.speed_fines(df)) == {}
    assert multiset(detectors.average_speed_fines(df)) == {}


def test_speed_radar_threshold_and_ramps(spark):
    df = reports_df(spark, [
        (0, 1, 89, 0, 1, 0, 10, 52800),
        (30, 1, 90, 0, 1, 0, 10, 56760),
        (60, 1, 91, 0, 1, 0, 11, 60764),
        (90, 1, 100, 0, 4, 0, 12, 65164),
        (90, 2, 95, 1, 0, 1, 99, 527999),
    ])
    assert multiset(detectors.speed_fines(df)) == rows_of("""
        60,1,0,11,0,91
        90,1,0,12,0,100
        90,2,1,99,1,95
    """)


def test_speed_radar_repeats_and_nulls(spark):
    df = reports_df(spark, [
        (5, 7, 120, 0, 1, 0, 3, 100),
        (5, 7, 120, 0, 1, 0, 3, 100),
        (6, 7, 130, 0, None, 0, 3, 100),
    ])
    assert multiset(detectors.speed_fines(df)) == rows_of("""
        5,7,0,3,0,120
        5,7,0,3,0,120
    """)


def _zone(spec, vid, dir_):
    out = []
    for item in spec.split():
        t, s, v = (int(x) for x in item.split(":"))
        out.append(zone_row(vid, dir_, t, s, v))
    return out


ZONE_CASES = [
    (10, 0, "0:52:70 30:53:70 60:54:70 90:55:70 120:56:70", "0,120,10,0,0,70.0"),
    (11, 1, "0:56:61 30:56:62 60:55:63 90:54:64 120:53:65 150:52:66 180:52:68",
     "0,180,11,0,1,64.14285714285714"),
    (12, 0, "0:52:58 30:53:62 60:54:60 90:55:60 120:56:60", "0,120,12,0,0,60.0"),
    (13, 0, "0:52:60 30:53:60 60:54:60 90:55:60 120:56:59", ""),
    (14, 0, "0:52:70 30:52:70 60:53:70 90:53:70 120:54:70", ""),
    (15, 0, "0:52:70 30:53:70 60:53:70 90:55:70 120:56:70", ""),
    (16, 0, "0:52:70 30:53:70 61:54:70 91:55:70 121:56:70", "0,121,16,0,0,70.0"),
    (17, 0, "0:52:70 30:53:70 62:54:70 92:55:70 122:56:70", ""),
    (18, 0, "0:56:100 30:56:70 60:55:70 90:54:70 120:53:70 150:52:70 180:52:61", "30,150,18,0,0,73.0"),
    (19, 0, "0:51:10 30:52:65 60:53:65 90:54:65 120:55:65 150:56:65 180:57:10", "30,150,19,0,0,65.0"),
    (20, 0, "0:52:70 30:53:70 60:54:70 90:55:70 120:56:70 600:52:80 630:53:80 660:54:80 690:55:80 720:56:80",
     "0,120,20,0,0,70.0\n600,720,20,0,0,80.0"),
    (22, 2, "0:52:70 30:52:70 60:53:70 90:54:70 120:55:70 150:56:70 180:56:70", "0,150,22,0,2,70.0"),
]


@pytest.mark.parametrize("vid,dir_,spec,expected", ZONE_CASES)
def test_average_speed_control(spark, vid, dir_, spec, expected):
    df = reports_df(spark, _zone(spec, vid, dir_))
    assert multiset(detectors.average_speed_fines(df)) == rows_of(expected)


def test_direction_flip_mid_zone_is_two_sessions(spark):
    rows = _zone("0:52:70 30:53:70 60:54:70", 21, 0) + _zone("90:55:70 120:56:70", 21, 1)
    df = reports_df(spark, rows)
    assert multiset(detectors.average_speed_fines(df)) == {}
    passes = detectors.zone_passes(df).collect()
    assert sorted((p.dir, p.reports, p.segments) for p in passes) == [(0, 3, 3), (1, 2, 2)]


def test_zone_pass_figures_and_incomplete(spark):
    df = reports_df(spark, _zone("0:52:70 30:53:70 62:54:70 92:55:70 122:56:70", 17, 0))
    passes = sorted(tuple(r) for r in detectors.zone_passes(df).collect())
    assert passes == [
        (17, 0, 0, 0, 30, 2, 2, 70.0, None, None),
        (17, 0, 0, 62, 122, 3, 3, 70.0, None, None),
    ]
    incomplete = sorted(tuple(r) for r in detectors.incomplete_zone_passes(df).collect())
    assert incomplete == [(17, 0, 0, 0, 30, 2, [52, 53]), (17, 0, 0, 62, 122, 3, [54, 55, 56])]


def _stops(spec, vid):
    out = []
    for item in spec.split():
        over = {}
        if "[" in item:
            item, extra = item.rstrip("]").split("[")
            k, v = extra.split("=")
            over[k] = int(v)
        t, p = (int(x) for x in item.split(":"))
        kw = {"spd": 0, "xway": 0, "lane": 1, "dir_": 0, "seg": 0}
        kw.update({("dir_" if k == "dir" else k): v for k, v in over.items()})
        out.append(stop_row(vid, t, p, **kw))
    return out


ACCIDENT_CASES = [
    (30, "0:100 30:100 60:100", "", ""),
    (31, "0:100 30:100 60:100 90:100", "0,90,31,0,0,0,100", "same"),
    (32, "0:100 30:200 60:100 90:100", "", ""),
    (33, "0:100[spd=50] 30:100[lane=2] 60:100 3600:100", "0,3600,33,0,0,0,100", "same"),
    (34, "0:100 30:100 60:100[dir=1] 90:100[dir=1]", "", ""),
    (35, "0:100 30:100 60:900[xway=1] 90:100 120:100", "0,120,35,0,0,0,100", "same"),
    (36, "0:100 0:100 0:100 0:100", "0,0,36,0,0,0,100", "same"),
    (37, "0:100[seg=7] 30:100 60:100 90:100", "0,90,37,0,7,0,100", "same"),
    (38, "0:100 30:100 90:100 120:100 60:200", "0,120,38,0,0,0,100", ""),
    (39, "0:100 30:100 60:100 0:100", "0,60,39,0,0,0,100", "same"),
]


@pytest.mark.parametrize("vid,spec,arrival,event", ACCIDENT_CASES)
def test_accident_reporter(spark, vid, spec, arrival, event):
    df = reports_df(spark, _stops(spec, vid))
    event = arrival if event == "same" else event
    assert multiset(acc.accidents_arrival_order(df)) == rows_of(arrival)
    assert multiset(acc.accidents(df)) == rows_of(event)


def test_accidents_count_repeats_and_runs(spark):
    # A run of n equal positions gives n - 3 alerts; repeated reports count.
    rows = [stop_row(40, 0, 500)] * 6 + [stop_row(40, 30, 500)] * 2 + [stop_row(40, 60, 600)]
    df = reports_df(spark, rows)
    alerts = multiset(acc.accidents(df))
    assert sum(alerts.values()) == 8 - 3
    assert alerts == rows_of("""
        0,0,40,0,0,0,500
        0,0,40,0,0,0,500
        0,0,40,0,0,0,500
        0,30,40,0,0,0,500
        0,30,40,0,0,0,500
    """)
    runs = [tuple(r) for r in acc.stopped_runs(df).collect()]
    assert runs == [(40, 0, 0, 500, 0, 0, 30, 8, 5)]


def test_null_fields_are_ignored(spark):
    rows = [stop_row(41, t, 100) for t in (0, 30, 60)] + [(90, 41, 0, 0, 1, 0, None, 100)]
    df = reports_df(spark, rows)
    assert multiset(acc.accidents(df)) == {}
    assert multiset(acc.accidents_arrival_order(df)) == {}


def test_expand_copies_in_blocks(spark):
    counted = spark.createDataFrame([(1, 10), (2, 3), (3, 1)], "k int, copies long")
    rows = acc.expand_copies(counted, block=4).collect()
    assert sorted(r.k for r in rows) == [1] * 10 + [2] * 3 + [3]


def test_flooding_unit_alerts_without_expanding_the_flood(spark):
    # A made-up faulty unit repeating one report 50 times at one second.
    rows = [stop_row(12, 5, 700)] * 50 + [stop_row(12, 6, 700)]
    df = reports_df(spark, rows)
    counts = Counter()
    for r in acc.accident_counts(df).collect():
        counts[tuple(r)[:7]] += r.copies
    assert counts == {(5, 5, 12, 0, 0, 0, 700): 47, (5, 6, 12, 0, 0, 0, 700): 1}
    assert acc.accidents(df).count() == 48
