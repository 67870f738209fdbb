"""Analytics over typed position reports (see :mod:`driftwood.operators.positions`).

Per-vessel ordered computations (gaps, distances, jumps, status changes,
sessions) use :func:`driftwood.operators.common.with_previous`,
which works in (vessel, hour) slices, so one vessel sending a large share of
the log is still spread over many tasks.  Aggregations rely on Spark's partial
(map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.functions.values import haversine_nm, hour_start
from driftwood.operators.common import with_previous

SESSION_GAP_SECONDS = 1800
TRACK_GAP_SECONDS = 3600
JUMP_KNOTS = 60.0


def daily_fleet_activity(reports: DataFrame) -> DataFrame:
    """``(event_date, n_reports, n_vessels, n_stations)``."""
    return reports.groupBy("event_date").agg(
        F.count("*").alias("n_reports"),
        F.count_distinct("mmsi").alias("n_vessels"),
        F.count_distinct("station").alias("n_stations"),
    )


def station_hourly_load(reports: DataFrame) -> DataFrame:
    """``(station, hour_start, n_reports, n_vessels)`` per UTC clock hour."""
    return reports.groupBy("station", hour_start("event_time").alias("hour_start")).agg(
        F.count("*").alias("n_reports"), F.count_distinct("mmsi").alias("n_vessels")
    )


def vessel_first_last_seen(reports: DataFrame) -> DataFrame:
    """``(mmsi, first_seen, last_seen, n_days, n_stations, n_reports)``."""
    return reports.groupBy("mmsi").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count_distinct("event_date").alias("n_days"),
        F.count_distinct("station").alias("n_stations"),
        F.count("*").alias("n_reports"),
    )


def vessel_daily_summary(reports: DataFrame) -> DataFrame:
    """Per vessel-day: reports, distinct positions and stations, speed figures, moored share."""
    moored = F.when(F.col("status").isNotNull(), (F.col("status") == 5).cast("double"))
    return reports.groupBy("mmsi", "event_date").agg(
        F.count("*").alias("n_reports"),
        F.count_distinct("longitude", "latitude").alias("n_positions"),
        F.count_distinct("station").alias("n_stations"),
        F.avg("sog").alias("avg_sog"),
        F.max("sog").alias("max_sog"),
        F.avg(moored).alias("moored_share"),
    )


def station_pair_overlap(reports: DataFrame) -> DataFrame:
    """``(station_a, station_b, n_vessel_days, n_vessels, jaccard)`` over shared vessel-days.

    Pairs are formed inside one vessel-day from its distinct stations, so the
    fan-out is bounded by the number of stations.  A station paired with itself
    counts its own vessel-days, which saves reading the log again for them.
    """
    seen = reports.groupBy("mmsi", "event_date").agg(F.collect_set("station").alias("stations"))
    pairs = (
        seen.select("mmsi", "stations", F.explode("stations").alias("station_a"))
        .select("mmsi", "station_a", F.explode("stations").alias("station_b"))
        .filter(F.col("station_a") <= F.col("station_b"))
        .groupBy("station_a", "station_b")
        .agg(F.count("*").alias("n_vessel_days"), F.count_distinct("mmsi").alias("n_vessels"))
    )
    own = F.sum(F.when(F.col("station_a") == F.col("station_b"), F.col("n_vessel_days")))
    sized = pairs.withColumn("n_a", own.over(Window.partitionBy("station_a"))).withColumn(
        "n_b", own.over(Window.partitionBy("station_b"))
    )
    return sized.filter(F.col("station_a") < F.col("station_b")).select(
        "station_a",
        "station_b",
        "n_vessel_days",
        "n_vessels",
        (F.col("n_vessel_days") / (F.col("n_a") + F.col("n_b") - F.col("n_vessel_days"))).alias("jaccard"),
    )


_LATEST_PAYLOAD = ("event_time", "station", "longitude", "latitude", "sog", "cog", "heading", "status")


def _nulls_last(c: str):
    return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))


def latest_order_key():
    """Smaller is better: newest time, then smallest station, then smallest values, NULLs last."""
    return F.struct(
        (-F.unix_micros("event_time")).alias("t"),
        F.col("station").alias("s"),
        *[_nulls_last(c).alias(c) for c in ("longitude", "latitude", "sog", "cog", "heading", "status")],
    )


def vessel_latest_position(reports: DataFrame) -> DataFrame:
    """One row per vessel: its latest report (see :func:`latest_order_key`) and ``n_reports``."""
    return (
        reports.groupBy("mmsi")
        .agg(
            F.min_by(F.struct(*_LATEST_PAYLOAD), latest_order_key()).alias("r"),
            F.count("*").alias("n_reports"),
        )
        .select("mmsi", *[F.col("r." + c).alias(c) for c in _LATEST_PAYLOAD], "n_reports")
    )


def merge_latest_positions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert rule for latest-position tables: keep the better row, add ``n_reports``."""
    both = current.unionByName(incoming)
    return (
        both.groupBy("mmsi")
        .agg(
            F.min_by(F.struct(*_LATEST_PAYLOAD), latest_order_key()).alias("r"),
            F.sum("n_reports").alias("n_reports"),
        )
        .select("mmsi", *[F.col("r." + c).alias(c) for c in _LATEST_PAYLOAD], "n_reports")
    )


def vessel_track_gaps(reports: DataFrame, min_gap_seconds: int = TRACK_GAP_SECONDS) -> DataFrame:
    """``(mmsi, gap_start, gap_end, gap_seconds)`` for silences above ``min_gap_seconds``."""
    times = reports.select("mmsi", "event_time").distinct()
    prev = with_previous(times, "mmsi", "event_time", [])
    gap = F.unix_micros("event_time") - F.unix_micros("prev_event_time")
    return prev.filter(gap > min_gap_seconds * 1_000_000).select(
        "mmsi",
        F.col("prev_event_time").alias("gap_start"),
        F.col("event_time").alias("gap_end"),
        (gap / 1_000_000).cast("bigint").alias("gap_seconds"),
    )


def track_points(reports: DataFrame) -> DataFrame:
    """One position per vessel and distinct time: the smallest (longitude, latitude) then."""
    return (
        reports.groupBy("mmsi", "event_time")
        .agg(F.min(F.struct("longitude", "latitude")).alias("p"))
        .select("mmsi", "event_time", "p.longitude", "p.latitude")
    )


def track_legs(reports: DataFrame) -> DataFrame:
    """Consecutive point pairs of each vessel with their great-circle distance."""
    pts = with_previous(track_points(reports), "mmsi", "event_time", ["longitude", "latitude"])
    return pts.withColumn(
        "distance_nm",
        haversine_nm("prev_longitude", "prev_latitude", "longitude", "latitude"),
    )


def vessel_daily_distance(reports: DataFrame) -> DataFrame:
    """``(mmsi, event_date, distance_nm, n_positions)``: distance sailed into each day."""
    legs = track_legs(reports).withColumn(
        "event_date", F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
    )
    return legs.groupBy("mmsi", "event_date").agg(
        F.coalesce(F.sum("distance_nm"), F.lit(0.0)).alias("distance_nm"),
        F.count("*").alias("n_positions"),
    )


def implausible_position_jumps(reports: DataFrame, max_knots: float = JUMP_KNOTS) -> DataFrame:
    """Consecutive positions implying more than ``max_knots``."""
    legs = track_legs(reports).filter(F.col("prev_event_time").isNotNull())
    hours = (F.unix_micros("event_time") - F.unix_micros("prev_event_time")) / 3.6e9
    return (
        legs.withColumn("implied_knots", F.col("distance_nm") / hours)
        .filter(F.col("implied_knots") > max_knots)
        .select(
            "mmsi",
            F.col("prev_event_time").alias("from_time"),
            F.col("event_time").alias("to_time"),
            "distance_nm",
            "implied_knots",
        )
    )


def vessel_status_transitions(reports: DataFrame, codes: DataFrame) -> DataFrame:
    """``(from_status, to_status, from_label, to_label, n_transitions, n_vessels)``.

    Along each vessel's reports ordered by (time, station, status), a change of
    status between consecutive reports is a transition; repeats are no change.
    """
    pts = reports.filter(F.col("status").isNotNull()).select("mmsi", "event_time", "station", "status").distinct()
    seq = with_previous(pts, "mmsi", "event_time", ["status"], order=["event_time", "station", "status"])
    changes = seq.filter(F.col("prev_status").isNotNull() & (F.col("prev_status") != F.col("status")))
    agg = changes.groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count("*").alias("n_transitions"), F.count_distinct("mmsi").alias("n_vessels")
    )
    labels = codes.select("code", "label")
    fl = labels.select(F.col("code").alias("from_status"), F.col("label").alias("from_label"))
    tl = labels.select(F.col("code").alias("to_status"), F.col("label").alias("to_label"))
    return agg.join(fl, "from_status", "left").join(tl, "to_status", "left").select(
        "from_status", "to_status", "from_label", "to_label", "n_transitions", "n_vessels"
    )


def vessel_sessions(reports: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``(mmsi, session_start, session_end, n_reports)``; a gap above ``gap_seconds`` splits.

    Sessions come from distinct report times: a time opens a session when the
    previous time is more than ``gap_seconds`` earlier (or there is none).
    Each time then belongs to the latest opening time not after it, a running
    maximum computed on the same (vessel, hour) slices as the previous-time
    step (no further shuffle of the rows), with slice borders stitched
    through a one-row-per-slice summary.
    """
    counts = reports.groupBy("mmsi", "event_time").agg(F.count("*").alias("_n"))
    prev = with_previous(counts, "mmsi", "event_time", [], keep_bucket=True)
    gap = F.unix_micros("event_time") - F.unix_micros("prev_event_time")
    opens = F.col("prev_event_time").isNull() | (gap > gap_seconds * 1_000_000)
    x = prev.withColumn("_s", F.when(opens, F.col("event_time")))
    x = running_max_by_slice(x, "mmsi", "_bucket", "event_time", {"_s": "session_start"})
    return x.groupBy("mmsi", "session_start").agg(
        F.max("event_time").alias("session_end"), F.sum("_n").cast("bigint").alias("n_reports")
    )


def running_max_by_slice(x: DataFrame, key: str, slice_col: str, time_col: str, cols: dict) -> DataFrame:
    """For each ``src -> dst`` in ``cols``: the running maximum of ``src`` over the
    key's rows in time order, computed inside (key, slice) and carried across
    slices through a one-row-per-slice table."""
    w_in = Window.partitionBy(key, slice_col).orderBy(time_col).rowsBetween(Window.unboundedPreceding, 0)
    for src in cols:
        x = x.withColumn("_l" + src, F.max(src).over(w_in))
    per_slice = x.groupBy(key, slice_col).agg(*[F.max(src).alias("_m" + src) for src in cols])
    w_prev = Window.partitionBy(key).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select(key, slice_col, *[F.max("_m" + src).over(w_prev).alias("_c" + src) for src in cols])
    x = x.join(carry, [key, slice_col], "left")
    for src, dst in cols.items():
        x = x.withColumn(dst, F.greatest(F.col("_l" + src), F.col("_c" + src)))
    return x.drop(*[p + src for src in cols for p in ("_l", "_c")])


def traffic_density_grid(reports: DataFrame, max_step_seconds: int = 3600) -> DataFrame:
    """``(cell_x, cell_y, n_positions, n_vessels, vessel_hours)`` per cell of 0.1 by 0.1 degrees.

    The time from a vessel's position to its next one counts in the earlier
    one's cell; steps above ``max_step_seconds`` are silences and add nothing.
    Cells are cut from the coordinates' decimal digits, not from their doubles.
    """
    track = with_previous(track_points(reports), "mmsi", "event_time", ["longitude", "latitude"])
    tenth = lambda c: F.floor(F.col(c).cast("decimal(38,30)") * 10).cast("long")
    step = F.unix_micros("event_time") - F.unix_micros("prev_event_time")
    none = F.lit(None).cast("long")
    here = F.struct(tenth("longitude").alias("cell_x"), tenth("latitude").alias("cell_y"), F.col("mmsi"), F.lit(0).cast("long").alias("micros"))
    before = F.struct(tenth("prev_longitude").alias("cell_x"), tenth("prev_latitude").alias("cell_y"), none.alias("mmsi"), step.alias("micros"))
    counted = F.when(step <= max_step_seconds * 1_000_000, F.array(here, before)).otherwise(F.array(here))
    return track.select(F.inline(counted)).groupBy("cell_x", "cell_y").agg(
        F.count("mmsi").alias("n_positions"), F.count_distinct("mmsi").alias("n_vessels"), (F.sum("micros") / 3.6e9).alias("vessel_hours")
    )


def fleet_hourly_positions(reports: DataFrame, max_step_seconds: int = 3600) -> DataFrame:
    """``(mmsi, hour, longitude, latitude)``: where each vessel was at every full hour (UTC).

    The place is that of a position at the full hour itself, or lies on the
    straight line, in degrees, between the positions before and after, if these
    are at most ``max_step_seconds`` apart.  The line takes the short way across
    the 180-degree meridian.  With steps of up to one hour, each position closes
    at most one full hour, so every row gives one row or none.
    """
    track = with_previous(track_points(reports), "mmsi", "event_time", ["longitude", "latitude"])
    hour = hour_start("event_time")
    time, before, full = F.unix_micros("event_time"), F.unix_micros("prev_event_time"), F.unix_micros(hour)
    share = (full - before) / (time - before)
    east = F.col("longitude") - F.col("prev_longitude")
    east = F.when(east > 180, east - 360).when(east < -180, east + 360).otherwise(east)
    longitude = F.col("prev_longitude") + east * share
    longitude = F.when(longitude > 180, longitude - 360).when(longitude < -180, longitude + 360).otherwise(longitude)
    latitude = F.col("prev_latitude") + (F.col("latitude") - F.col("prev_latitude")) * share
    passed = (before < full) & (time - before <= max_step_seconds * 1_000_000)
    return track.filter((time == full) | passed).select(
        "mmsi",
        hour.alias("hour"),
        F.when(time == full, F.col("longitude")).otherwise(longitude).alias("longitude"),
        F.when(time == full, F.col("latitude")).otherwise(latitude).alias("latitude"),
    )


def station_coverage_gaps(reports: DataFrame) -> DataFrame:
    """``(station, event_date, n_silent_hours, silent_hours)`` of stations that normally report.

    Log hours are the clock hours (UTC) with a report from any station.  A
    station normally reports if it has reports in more than half of them; those
    without one are its silent hours.  The calendar is one list of hours, which
    grows with the time span alone.
    """
    heard = reports.select("station", F.floor(F.unix_seconds("event_time") / 3600).alias("hour")).distinct()
    calendar = heard.groupBy().agg(F.collect_set("hour").alias("log_hours"))
    stations = heard.groupBy("station").agg(F.collect_set("hour").alias("hours")).join(calendar)
    regular = stations.filter(2 * F.size("hours") > F.size("log_hours"))
    silent = regular.select("station", F.explode(F.array_except("log_hours", "hours")).alias("hour"))
    day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
    return silent.groupBy("station", day.alias("event_date")).agg(
        F.count("*").alias("n_silent_hours"), F.array_sort(F.collect_list(F.pmod("hour", F.lit(24)).cast("int"))).alias("silent_hours")
    )


def encounter_cells(validated: DataFrame, decimals: int = 2) -> DataFrame:
    """Distinct ``(mmsi, cell)`` of kept rows; a cell is the position rounded and the hour.

    Longitude and latitude are rounded from their decimal text (half away
    from zero), not from a binary double, so ``23.505`` goes to ``23.51``.
    """
    kept = validated.filter(F.col("reason").isNull())
    lon = F.round(F.col("longitude").cast("decimal(38,30)"), decimals)
    lat = F.round(F.col("latitude").cast("decimal(38,30)"), decimals)
    cell = F.concat_ws("|", lon.cast("string"), lat.cast("string"), F.unix_seconds(hour_start("t_event_time")).cast("string"))
    return kept.select(F.col("mmsi").cast("bigint").alias("mmsi"), cell.alias("cell")).distinct()
