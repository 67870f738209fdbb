"""Distance joins, port calls, harbour traffic and voyages on small built tracks."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from driftwood.operators import encounters, grid, harbours, tracks
from driftwood.plans import jobs

REPORT = "mmsi long, event_time timestamp, longitude double, latitude double, sog double, status int"
START = dt.datetime(2024, 1, 1, 22, 0)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def distance(a, b):
    (x, y), (u, v) = ([math.radians(c) for c in p] for p in (a, b))
    h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * 3440.065 * math.asin(min(1, math.sqrt(h)))


def test_circles_cover_the_cells_of_all_points_within(spark):
    draw = random.Random(9)
    rows = []
    for _ in range(3000):
        lat = draw.choice([draw.uniform(-90, 90), draw.uniform(89.9, 90), -90.0, 0.0, 89.99])
        lon = draw.choice([draw.uniform(-180, 180), 180.0, -180.0, 179.999])
        angle, turn = draw.random() * 5 / 3440.065, draw.uniform(0, 2 * math.pi)
        to = math.asin(max(-1, min(1, math.sin(math.radians(lat)) * math.cos(angle) + math.cos(math.radians(lat)) * math.sin(angle) * math.cos(turn))))
        east = math.atan2(math.sin(turn) * math.sin(angle) * math.cos(math.radians(lat)), math.cos(angle) - math.sin(math.radians(lat)) * math.sin(to))
        rows.append((lon, lat, (lon + math.degrees(east) + 180) % 360 - 180, math.degrees(to)))
    pairs = spark.createDataFrame(rows, "a double, b double, x double, y double")
    cells = grid.cells_within(F.col("a"), F.col("b"), F.lit(5.0))
    found = pairs.select(F.array_contains(cells, grid.home_cell(F.col("x"), F.col("y"))).alias("inside"), (F.size(F.array_distinct(cells)) == F.size(cells)).alias("once"))
    assert found.filter("not inside or not once").count() == 0


@pytest.mark.parametrize("place", [(23.5, 37.0), (24.0, 38.0), (179.9999, 0.0), (-180.0, 52.0), (10.0, 89.9995)])
def test_encounters_at_every_edge_equal_all_pairs(spark, place):
    draw = random.Random(10)
    # From shortly before midnight on, so that slots, hours and days end in between.
    points = [
        (draw.randrange(1, 7), START + dt.timedelta(seconds=draw.randrange(14_000)), (place[0] + draw.uniform(-0.03, 0.03) + 180) % 360 - 180, min(90.0, place[1] + draw.uniform(-0.02, 0.02)))
        for _ in range(400)
    ]
    rows = [(*p, 1.0, None) for p in points] * 2 + [(9, points[0][1], *place, 0.9, 0), (9, points[0][1], *place, None, 0)]
    expected = {}
    for m, t, *p in set(points):
        for n, u, *q in set(points):
            if m < n and abs(t - u) <= dt.timedelta(minutes=5) and distance(p, q) <= 1:
                expected.setdefault((m, n), []).append((distance(p, q), min(t, u), max(t, u)))
    got = {(r.mmsi_a, r.mmsi_b): r for r in encounters.vessel_close_encounters(spark.createDataFrame(rows, REPORT)).collect()}
    assert got.keys() == expected.keys()
    for pair, close in expected.items():
        nearest, first, last = (list(c) for c in zip(*close))
        assert (got[pair].n_close, got[pair].first_time, got[pair].last_time) == (len(close), min(first), max(last))
        assert got[pair].min_distance_nm == pytest.approx(min(nearest), abs=1e-6)


def test_points_at_the_limits_are_close(spark):
    rows = [(1, at(0), 180.0, 10.0, 5.0, 0), (2, at(5), -180.0, 10.0, 5.0, 0), (3, at(5) + dt.timedelta(microseconds=1), 180.0, 10.0, 5.0, 0)]
    got = {(r.mmsi_a, r.mmsi_b): r.min_distance_nm for r in encounters.vessel_close_encounters(spark.createDataFrame(rows, REPORT)).collect()}
    assert got == {(1, 2): pytest.approx(0, abs=1e-9), (2, 3): pytest.approx(0, abs=1e-9)}


AREAS = [(1, "West", 10.0, 50.0, 1.0), (2, "East", 11.0, 50.0, 1.0), (3, "East Quay", 11.02, 50.0, 1.0)]


def lie(mmsi, start, end, lon, status=5):
    return [(mmsi, at(m), lon, 50.0, 0.0, status) for m in range(start, end + 1, 10)]


@pytest.fixture(scope="module")
def places(spark):
    areas = spark.createDataFrame(AREAS, "harbour_id long, name string, longitude double, latitude double, radius_nm double")
    sail = [(7, at(70), 10.3, 50.0, 9.0, 0), (7, at(90), 10.7, 50.0, 9.0, 0)]
    rows = lie(7, 0, 60, 10.0) + sail + lie(7, 100, 160, 11.0)
    rows += [(7, at(170), 11.0, 50.0, 3.0, 0)] + lie(7, 180, 240, 11.0)  # shifts its berth and stays in the area
    rows += [(7, at(250), 11.5, 50.0, 9.0, 0)] + lie(7, 260, 270, 10.0) + [(7, at(280), 11.5, 50.0, 9.0, 0)]  # a stop too short to count
    rows += lie(7, 290, 330, 11.019)
    rows += lie(8, 50, 100, 10.001, None) + lie(8, 600, 640, 10.001)  # a silence parts two calls
    rows += rows[:9]  # heard by two stations
    return harbours.vessel_points(spark.createDataFrame(rows, REPORT), areas), areas


def test_port_calls(places):
    got = {(r.mmsi, r.arrival): (r.departure, r.harbour_id, r.n_positions) for r in harbours.port_calls(places[0]).collect()}
    assert got == {
        (7, at(0)): (at(60), 1, 7),
        (7, at(100)): (at(160), 2, 7),
        (7, at(180)): (at(240), 2, 7),
        (7, at(290)): (at(330), 3, 5),
        (8, at(50)): (at(100), 1, 6),
        (8, at(600)): (at(640), 1, 5),
    }


def test_daily_traffic_and_its_rerun(spark, places, scratch):
    points, areas = places
    first = jobs.harbour_traffic_job(spark, points, areas, scratch)
    again = jobs.harbour_traffic_job(spark, points, areas, scratch)
    got = {(r.harbour_id, r.date.day): tuple(r)[2:] for r in again.collect()}
    assert got == {(r.harbour_id, r.date.day): tuple(r)[2:] for r in first.collect()}
    # Midnight is 120 minutes after the start.
    assert got[1, 1] == ("West", 2, 2, 2, 2, pytest.approx(110 / 60))
    assert got[1, 2] == ("West", 1, 1, 1, 1, pytest.approx(40 / 60))
    assert got[2, 1] == ("East", 1, 0, 1, 1, pytest.approx(20 / 60))
    assert got[2, 2] == ("East", 1, 2, 1, 1, pytest.approx(100 / 60))
    assert got[3, 2] == ("East Quay", 1, 1, 1, 1, pytest.approx(40 / 60))
    assert len(got) == 5


def test_voyages(places):
    points = places[0]
    got = {r.departure: r for r in harbours.vessel_voyages(points, harbours.port_calls(points)).collect()}
    assert got.keys() == {at(60), at(240)}
    west = got[at(60)]
    assert (west.arrival, west.from_harbour_id, west.to_harbour_id, west.n_positions) == (at(100), 1, 2, 2)
    stops = [(10.0, 50.0), (10.3, 50.0), (10.7, 50.0), (11.0, 50.0)]
    assert west.distance_nm == pytest.approx(sum(map(distance, stops, stops[1:])))
    east = got[at(240)]
    assert (east.arrival, east.from_harbour_id, east.to_harbour_id, east.n_positions) == (at(290), 2, 3, 4)


def test_mooring_places_touch_at_corners_and_across_the_meridian(spark, places):
    berths = [(23.29, 37.5), (23.305, 37.515), (23.3199, 37.5201), (179.995, 0.0), (180.0, -0.005), (50.0, 1.0), (10.0, 50.0)]
    rows = [(m, at(m), lon, lat, 0.9, 0) for lon, lat in berths for m in (1, 2)]
    rows = [(m, t + dt.timedelta(hours=n), *rest) for n, (m, t, *rest) in enumerate(rows)]
    rows += [(3, at(0), 23.285, 37.495, 0.0, 0), (3, at(1), 50.005, 1.0, 1.0, 0), (3, at(2), 50.005, 1.0, None, 0)]  # one vessel, and none that lies still
    points = harbours.vessel_points(spark.createDataFrame(rows, REPORT), places[1])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in harbours.mooring_places(points).collect()}
    assert got == {
        (2329, 3750): (3, 2, 6, []),
        (-18000, -1): (2, 2, 4, []),
        (5000, 100): (1, 2, 2, []),
        (1000, 5000): (1, 2, 2, [1]),
    }
    assert harbours.mooring_places(points.limit(0)).count() == 0


def test_full_hours_between_positions(spark):
    hour = dt.datetime(2024, 1, 1, 22)
    rows = [(1, hour - dt.timedelta(minutes=15), 179.0, 10.0), (1, hour + dt.timedelta(minutes=15), -179.5, 12.0)]
    rows += [(1, hour + dt.timedelta(hours=1), 0.0, 0.0), (1, hour + dt.timedelta(hours=2, seconds=1), 5.0, 5.0), (1, hour + dt.timedelta(hours=3), 7.0, 7.0)]
    reports = spark.createDataFrame(rows, "mmsi long, event_time timestamp, longitude double, latitude double")
    got = {r.hour: (r.longitude, r.latitude) for r in tracks.fleet_hourly_positions(reports).collect()}
    assert got == {
        hour: (pytest.approx(179.75), pytest.approx(11.0)),
        hour + dt.timedelta(hours=1): (0.0, 0.0),
        hour + dt.timedelta(hours=3): (7.0, 7.0),
    }


def test_no_reports_and_no_harbours(spark, places):
    none = harbours.vessel_points(spark.createDataFrame([], REPORT), places[1])
    assert harbours.vessel_voyages(none, harbours.port_calls(none)).count() == 0
    nowhere = harbours.vessel_points(spark.createDataFrame(lie(7, 0, 60, 10.0), REPORT), places[1].limit(0))
    assert harbours.port_calls(nowhere).count() == 0
    assert encounters.vessel_close_encounters(spark.createDataFrame([], REPORT)).count() == 0
