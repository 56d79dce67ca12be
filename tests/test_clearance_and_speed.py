"""Hand-worked cases of clearance after a stop and of the speed profile."""

from helpers import reports_df

from roadwatch.operators.accidents import accident_clearance
from roadwatch.operators.summaries import segment_speed_profile


def _stop(vid, times, pos, dir_=0, xway=0, lane=1):
    return [(t, vid, 0, xway, lane, dir_, 1, pos) for t in times]


def test_clearance_is_the_wait_for_another_position(spark):
    rows = _stop(1, (0, 30, 60, 90), 500) + _stop(1, (150,), 900)  # cleared after 60 s
    rows += _stop(2, (0, 0, 0, 0), 500) + _stop(2, (0,), 700)  # repeats at one second; moves within it
    rows += _stop(3, (0, 30, 60, 90), 500) + _stop(3, (120,), 900, dir_=1)  # the other direction does not count
    rows += _stop(4, (0, 30, 60), 500) + _stop(4, (90,), 900)  # too short
    rows += _stop(5, (0, 30, 60, 90), 500) + _stop(5, (5000, 5030, 5060, 5090), 600)  # a later trip counts
    rows += [(100, 3, None, 0, 1, 0, 1, 900)]  # incomplete reports do not count
    got = {(r.vid, r.pos, r.start_time, r.end_time, r.clearance) for r in accident_clearance(reports_df(spark, rows)).collect()}
    assert got == {(1, 500, 0, 90, 60), (2, 500, 0, 0, 0), (3, 500, 0, 90, None), (5, 500, 0, 90, 4910), (5, 600, 5000, 5090, None)}


def test_speed_profile_counts_repeats_and_ranges(spark):
    ok = (59, 1, 50, 0, 1, 0, 3, 16000)
    rows = [ok, ok, (0, 2, 0, 0, 3, 0, 3, 16000), (60, 1, 100, 0, 2, 0, 3, 16000)]
    # Outside a range, on a ramp or incomplete: none of these count.
    rows += [(0, 3, 101, 0, 1, 0, 3, 16000), (0, 3, 50, 0, 0, 0, 3, 16000), (0, 3, 50, 0, 4, 0, 3, 16000), (0, 3, 50, 0, 1, 2, 3, 16000), (0, 3, 50, 0, 1, 0, 3, 528000), (0, 3, 50, 0, 1, 0, None, 5)]
    got = {tuple(r) for r in segment_speed_profile(reports_df(spark, rows)).collect()}
    assert got == {(0, 0, 3, 0, 100 / 3, 2), (0, 0, 3, 1, 100.0, 1)}
