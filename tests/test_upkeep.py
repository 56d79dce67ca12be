"""Result files after late reports, and releases that survive a run that dies."""

import pytest
from helpers import multiset, reports_df, stop_row, zone_row
from roadwatch.plans.upkeep import changed_lines, update_results
from roadwatch.sources.releases import Releases


def test_late_reports_add_replace_and_withdraw_lines(spark, scratch):
    first = [stop_row(1, t, 100) for t in (0, 30, 60, 90)]  # an alert, until a late report shows that the vehicle moved
    first += [zone_row(2, 0, 30 * k, 52 + k, 70) for k in range(5)]  # a fine of 70, until a late report raises the mean
    first += [stop_row(3, t, 7) for t in (0, 30, 60, 90)] + [(5, 3, 95, 0, 1, 0, 0, 7)]  # not touched
    late = [stop_row(1, 45, 999), zone_row(2, 0, 45, 53, 100), (9, 4, 91, 0, 1, 0, 1, 5_280)]
    releases = Releases(spark, scratch)
    before = update_results(reports_df(spark, first), reports_df(spark, first), releases)
    everything, delivered = reports_df(spark, first + late), reports_df(spark, late)
    after = update_results(everything, delivered, releases)
    assert multiset(changed_lines(spark, before, after)) == {
        ("accidents.csv", "0,90,1,0,0,0,100", 1, 0): 1,
        ("avgspeedfines.csv", "0,120,2,0,0,70.0", 1, 0): 1,
        ("avgspeedfines.csv", "0,120,2,0,0,75.0", 0, 1): 1,
        ("speedfines.csv", "45,2,0,53,0,100", 0, 1): 1,
        ("speedfines.csv", "9,4,0,1,0,91", 0, 1): 1,
    }
    again = update_results(everything, delivered, releases)
    assert changed_lines(spark, after, again).count() == 0
