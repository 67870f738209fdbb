"""Port calls, harbour traffic and voyages from typed position reports and harbour areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.functions.values import event_day, haversine_nm
from driftwood.operators.common import time_bucket, with_previous
from driftwood.operators.graph import bipartite_components
from driftwood.operators.grid import cells_within, home_cell
from driftwood.operators.tracks import running_max_by_slice


def vessel_points(reports: DataFrame, harbours: DataFrame) -> DataFrame:
    """One row per vessel and distinct time, with the harbour it lies in.

    Of several reports at one time the smallest by (longitude, latitude,
    speed, status) is kept.  Adds ``harbour_id``: the area around the point,
    the one with the nearest centre where areas overlap (then the smallest
    id), NULL outside all areas.
    """
    kept = F.min(F.struct("longitude", "latitude", "sog", "status")).alias("p")
    points = reports.groupBy("mmsi", "event_time").agg(kept).select("mmsi", "event_time", "p.*")
    area = F.struct(*(F.col(c).cast("double").alias(c) for c in ("longitude", "latitude", "radius_nm")), F.col("harbour_id"))
    covered = harbours.select(area.alias("area"), F.explode(cells_within(F.col("longitude"), F.col("latitude"), F.col("radius_nm"))).alias("cell"))
    areas = covered.groupBy("cell").agg(F.collect_list("area").alias("areas"))

    def measured(a: Column) -> Column:
        distance = haversine_nm(F.col("longitude"), F.col("latitude"), a["longitude"], a["latitude"])
        return F.struct(distance.alias("distance"), a["harbour_id"].alias("harbour_id"), a["radius_nm"].alias("radius_nm"))

    around = F.filter(F.transform("areas", measured), lambda a: a["distance"] <= a["radius_nm"])
    placed = points.withColumn("cell", home_cell(F.col("longitude"), F.col("latitude"))).join(areas, "cell", "left")
    return placed.withColumn("harbour_id", F.array_min(around)["harbour_id"]).drop("cell", "areas")


def port_calls(
    points: DataFrame, max_speed: float = 0.5, max_gap_seconds: int = 6 * 3600, min_stay_seconds: int = 1800
) -> DataFrame:
    """``(mmsi, arrival, departure, harbour_id, longitude, latitude, n_positions)`` over :func:`vessel_points`.

    A vessel is in port while it lies in a harbour area and either says that
    it is moored (status 5) or moves at ``max_speed`` knots at most.  A call is
    a run of such points in one harbour, in time order, that no other point
    and no silence above ``max_gap_seconds`` breaks.  Calls shorter than
    ``min_stay_seconds`` are left out.  The position is the mean over the call.
    """
    still = F.coalesce((F.col("status") == 5) | (F.col("sog") <= max_speed), F.lit(False))
    berth = points.select("mmsi", "event_time", "longitude", "latitude", F.when(still, F.col("harbour_id")).alias("berth"))
    seen = with_previous(berth, "mmsi", "event_time", ["berth"], keep_bucket=True)
    gap = F.unix_micros("event_time") - F.unix_micros("prev_event_time")
    goes_on = (F.col("prev_berth") == F.col("berth")) & (gap <= max_gap_seconds * 1_000_000)
    opens = F.when(F.col("berth").isNotNull() & ~F.coalesce(goes_on, F.lit(False)), F.col("event_time"))
    runs = running_max_by_slice(seen.withColumn("_opens", opens), "mmsi", "_bucket", "event_time", {"_opens": "arrival"})
    calls = runs.filter("berth is not null").groupBy("mmsi", "arrival").agg(
        F.max("event_time").alias("departure"),
        F.first("berth").alias("harbour_id"),
        F.avg("longitude").alias("longitude"),
        F.avg("latitude").alias("latitude"),
        F.count("*").alias("n_positions"),
    )
    return calls.filter(F.unix_micros("departure") - F.unix_micros("arrival") >= min_stay_seconds * 1_000_000)


def harbour_daily_traffic(calls: DataFrame, harbours: DataFrame) -> DataFrame:
    """``(harbour_id, date, harbour_name, n_arrivals, n_departures, n_vessels, peak_vessels, berth_hours)``.

    A call touches every UTC date from its arrival to its departure, and gives
    that date the time it spends in it.  ``peak_vessels`` is the most vessels
    in port at one moment of the date, arrivals and departures included: the
    largest running sum over arrivals and departures in time order.
    """
    first, last = event_day("arrival"), event_day("departure")
    days = calls.select("*", F.explode(F.sequence(first, last)).alias("date"))
    midnight = F.unix_date("date").cast("long") * 86_400_000_000
    start = F.greatest(F.unix_micros("arrival"), midnight)
    end = F.least(F.unix_micros("departure"), midnight + 86_400_000_000)
    days = days.select("harbour_id", "date", "mmsi", (first == F.col("date")).alias("arrives"), (last == F.col("date")).alias("departs"), start.alias("start"), end.alias("end"))
    moves = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    swept = days.select("*", F.explode(moves).alias("move"))
    in_order = Window.partitionBy("harbour_id", "date").orderBy("move.at", F.desc("move.change")).rowsBetween(Window.unboundedPreceding, 0)
    swept = swept.withColumn("in_port", F.sum("move.change").over(in_order))
    entry = F.col("move.change") == 1
    traffic = swept.groupBy("harbour_id", "date").agg(
        F.count_if(entry & F.col("arrives")).alias("n_arrivals"),
        F.count_if(entry & F.col("departs")).alias("n_departures"),
        F.count_distinct("mmsi").alias("n_vessels"),
        F.max("in_port").alias("peak_vessels"),
        (F.sum(F.when(entry, F.col("end") - F.col("start"))) / 3.6e9).alias("berth_hours"),
    )
    names = harbours.select("harbour_id", F.col("name").alias("harbour_name"))
    columns = ["n_arrivals", "n_departures", "n_vessels", "peak_vessels", "berth_hours"]
    return traffic.join(names, "harbour_id").select("harbour_id", "date", "harbour_name", *columns)


def underway(points: DataFrame, calls: DataFrame) -> DataFrame:
    """The points after each port call, up to the arrival of the next, with the call's ``departure``.

    ``ended`` marks the point of arrival; ``prev_`` columns hold the point
    before.  Each point learns the vessel's latest departure and arrival from
    running maxima over slices of time, so no vessel is bound to one task.  Calls
    are joined by slice as well, so the points are shuffled once.
    """
    track = with_previous(points, "mmsi", "event_time", ["longitude", "latitude"], keep_bucket=True)
    for end, mark in (("arrival", "_arrived"), ("departure", "_left")):
        times = calls.groupBy("mmsi", time_bucket(end).alias("_bucket")).agg(F.collect_list(end).alias("_times"))
        here = F.when(F.array_contains("_times", F.col("event_time")), F.col("event_time"))
        track = track.join(times, ["mmsi", "_bucket"], "left").withColumn(mark, here).drop("_times")
    track = running_max_by_slice(track, "mmsi", "_bucket", "event_time", {"_arrived": "arrived", "_left": "departure"})
    ended = F.coalesce(F.col("arrived") == F.col("event_time"), F.lit(False))
    at_sea = (F.col("departure") < F.col("event_time")) & (ended | (F.col("arrived") < F.col("departure")))
    return track.filter(at_sea).withColumn("ended", ended).drop("_bucket", "_arrived", "_left", "arrived")


def vessel_voyages(points: DataFrame, calls: DataFrame) -> DataFrame:
    """The :func:`voyages_between` port calls of vessels at these points."""
    return voyages_between(underway(points, calls), calls)


def voyages_between(sailed: DataFrame, calls: DataFrame) -> DataFrame:
    """``(mmsi, departure, arrival, from_harbour_id, to_harbour_id, distance_nm, n_positions)`` over :func:`underway`.

    A voyage joins two successive calls of a vessel if at least one point
    between them lies in no harbour area.  ``distance_nm`` adds up the track
    from departure to arrival; ``n_positions`` counts the points strictly
    between.
    """
    ended = F.col("ended")
    sailed = sailed.groupBy("mmsi", "departure").agg(
        F.max(F.when(ended, F.col("event_time"))).alias("arrival"),
        F.sum(haversine_nm("prev_longitude", "prev_latitude", "longitude", "latitude")).alias("distance_nm"),
        F.count_if(~ended).alias("n_positions"),
        F.count_if(~ended & F.col("harbour_id").isNull()).alias("outside"),
    )
    left = calls.select("mmsi", "departure", F.col("harbour_id").alias("from_harbour_id"))
    reached = calls.select("mmsi", "arrival", F.col("harbour_id").alias("to_harbour_id"))
    voyages = sailed.filter("arrival is not null and outside > 0").join(left, ["mmsi", "departure"]).join(reached, ["mmsi", "arrival"])
    return voyages.select("mmsi", "departure", "arrival", "from_harbour_id", "to_harbour_id", "distance_nm", "n_positions")


def mooring_places(points: DataFrame, max_speed: float = 1.0) -> DataFrame:
    """``(cell_x, cell_y, n_cells, n_vessels, n_positions, harbour_ids)``: where vessels lie still.

    Counts the :func:`vessel_points` slower than ``max_speed`` knots in cells of
    0.01 by 0.01 degrees, cut from the coordinates' decimal digits.  Cells with
    at least two vessels form places where they touch, be it at a corner or
    across the 180-degree meridian.  A place is named by its smallest cell;
    ``harbour_ids`` is empty where no harbour area holds any of its points.
    """
    hundredth = lambda c: F.floor(F.col(c).cast("decimal(38,30)") * 100).cast("long")
    cell = F.struct(F.when(F.col("longitude") == 180, -18000).otherwise(hundredth("longitude")).alias("x"), hundredth("latitude").alias("y"))
    still = points.filter(F.col("sog") < max_speed).groupBy(cell.alias("cell"), "mmsi")
    still = still.agg(F.count("*").alias("n"), F.collect_set("harbour_id").alias("harbours"))
    used = still.groupBy("cell").agg(F.min("mmsi").alias("low"), F.max("mmsi").alias("high")).filter("low < high")
    # Cells touch if they share a corner.
    east = F.when(F.col("cell.x") == 17999, -18000).otherwise(F.col("cell.x") + 1)
    corners = F.array(*(F.struct(x.alias("x"), (F.col("cell.y") + up).alias("y")) for x in (F.col("cell.x"), east) for up in (0, 1)))
    places = bipartite_components(used.select("cell", F.explode(corners).alias("corner")), "cell", "corner")
    found = still.join(places, "cell").groupBy("component_id").agg(
        F.count_distinct("cell").alias("n_cells"),
        F.count_distinct("mmsi").alias("n_vessels"),
        F.sum("n").alias("n_positions"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("harbours")))).alias("harbour_ids"),
    )
    return found.select(F.col("component_id.x").alias("cell_x"), F.col("component_id.y").alias("cell_y"), "n_cells", "n_vessels", "n_positions", "harbour_ids")
