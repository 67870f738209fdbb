"""Hand-worked position-log cases for the five questions."""

import datetime as dt

import pytest

from driftwood.operators import vessels
from tests.helpers import log_table

LOG = [
    "2024-01-01 08:00:00,8006,111,23.5,37.5,10,359,1,0",
    "2024-01-01 09:00:00,8006,111,23.5,37.5,12,90,100,0",
    "2024-01-01 10:00:00,10003,111,23.50,37.5,14,90,511,0",
    "2024-01-02 08:00:00,8006,111,24.0,38.0,4,10,10,5",
    "2024-01-02 09:00:00,10003,111,24.5,38.0,x,20,30,5",
    "2024-01-03 08:00:00,7001,111,25.0,38.0,20,,45,0",
    "2024-01-01 08:00:00,8006,222,23.5,37.5,6,180,170,1",
    "2024-01-02 08:00:00,10003,222,,,8,200,200,1",
    "2024-01-01 11:00:00,8006,333,26.0,,2,0,6,5",
    "2024-01-01 12:00:00,10003,333,,26.0,,0,9,7",
    "2024-01-01 13:00:00,8006,,27.0,39.0,1,50,54,0",
    "junk,8006,222,23.0,37.0,7,30,32,",
]
D = dt.date


@pytest.fixture()
def ais(spark):
    return log_table(spark, LOG)


def test_station_daily_positions(ais):
    got = {(r.station, r.date): r.unique_tracked_pos for r in vessels.station_daily_positions(ais).collect()}
    assert got == {
        ("8006", D(2024, 1, 1)): 2,
        ("10003", D(2024, 1, 1)): 2,
        ("8006", D(2024, 1, 2)): 1,
        ("10003", D(2024, 1, 2)): 2,
        ("7001", D(2024, 1, 3)): 1,
        ("8006", None): 1,
    }


def test_most_tracked_vessel(ais):
    assert [tuple(r) for r in vessels.most_tracked_vessel(ais).collect()] == [("111", 5)]


def test_dual_station_days_and_speed(ais):
    days = sorted(tuple(r) for r in vessels.dual_station_vessel_days(ais).collect())
    assert days == [("111", D(2024, 1, 1), 2), ("111", D(2024, 1, 2), 2)]
    assert [tuple(r) for r in vessels.dual_station_avg_sog(ais).collect()] == [("111", 12.0)]


def test_heading_deviation(ais):
    got = {r.station: r.avg_deviation for r in vessels.station_heading_deviation(ais).collect()}
    assert got["8006"] == pytest.approx(390 / 7)
    assert got["10003"] == pytest.approx(110.0)
    assert got["7001"] is None


def test_top_statuses_and_ties(spark, ais):
    assert [tuple(r) for r in vessels.top_statuses(ais).collect()] == [("0", 4), ("5", 3), ("1", 2)]
    ties = log_table(spark, [LOG[1], LOG[4]])
    assert [tuple(r) for r in vessels.top_statuses(ties, k=1).collect()] == [("0", 1)]
