"""Questions over the raw position log (nine nullable text columns).

These follow the original analysis closely: NULL filters test the raw text,
positions compare as text (``23.5`` is not ``23.50``), numbers are read
leniently (unreadable text becomes NULL), and counts are of reports.
Distinct counts are exact (Spark plans them as a two-level aggregation, so a
hot station or vessel is spread over its distinct values) unless the
function name says ``approx``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.functions.values import abs_difference, cast_float, position_key, to_day
from driftwood.operators.common import global_row_number

DEFAULT_STATIONS = ("8006", "10003")


def _not_null(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def station_daily_positions(ais: DataFrame) -> DataFrame:
    """``(station, date, unique_tracked_pos)``: distinct position texts per station and day.

    Rows need mmsi, station and timestamp text; a junk timestamp forms a NULL day.
    """
    return (
        ais.filter(_not_null("mmsi", "station", "timestamp"))
        .groupBy("station", to_day("timestamp").alias("date"))
        .agg(F.count_distinct(position_key("longitude", "latitude")).alias("unique_tracked_pos"))
    )


def approx_station_daily_positions(ais: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like :func:`station_daily_positions` with HyperLogLog++ estimates (``est_positions``)."""
    return (
        ais.filter(_not_null("mmsi", "station", "timestamp"))
        .groupBy("station", to_day("timestamp").alias("date"))
        .agg(F.approx_count_distinct(position_key("longitude", "latitude"), rsd).alias("est_positions"))
    )


def station_daily_vessels(ais: DataFrame) -> DataFrame:
    """``(station, date, n_vessels)``: distinct mmsi texts per station and day."""
    return (
        ais.filter(_not_null("mmsi", "station", "timestamp"))
        .groupBy("station", to_day("timestamp").alias("date"))
        .agg(F.count_distinct("mmsi").alias("n_vessels"))
    )


def vessel_position_counts(ais: DataFrame) -> DataFrame:
    """``(mmsi, no_tracked_positions)`` over rows with mmsi and both coordinates."""
    return (
        ais.filter(_not_null("mmsi", "longitude", "latitude"))
        .groupBy("mmsi")
        .agg(F.count_distinct(position_key("longitude", "latitude")).alias("no_tracked_positions"))
    )


def most_tracked_vessel(ais: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` vessels with most distinct positions, ties by smallest mmsi text."""
    return vessel_position_counts(ais).orderBy(F.col("no_tracked_positions").desc(), F.col("mmsi")).limit(k)


def vessel_distinct_positions(ais: DataFrame) -> DataFrame:
    """Every vessel's distinct position count with its 1-based rank (ties by mmsi)."""
    return global_row_number(
        vessel_position_counts(ais), [F.col("no_tracked_positions").desc(), F.col("mmsi")]
    ).select("mmsi", "no_tracked_positions", "rank")


def dual_station_vessel_days(ais: DataFrame, stations: Sequence[str] = DEFAULT_STATIONS) -> DataFrame:
    """``(mmsi, date, n_stations)``: vessel-days on which every listed station heard the vessel.

    Only rows with timestamp and speed text (junk speed qualifies) at a listed
    station take part; NULL mmsi and NULL date form groups of their own.
    """
    wanted = sorted(set(stations))
    return (
        ais.filter(_not_null("timestamp", "speedoverground") & F.col("station").isin(wanted))
        .groupBy("mmsi", to_day("timestamp").alias("date"))
        .agg(F.count_distinct("station").cast("int").alias("n_stations"))
        .filter(F.col("n_stations") == len(wanted))
    )


def dual_station_avg_sog(ais: DataFrame, stations: Sequence[str] = DEFAULT_STATIONS) -> DataFrame:
    """``(mmsi, avg_sog)``: mean 32-bit speed over all reports of each qualifying vessel.

    Qualifying vessels come from :func:`dual_station_vessel_days`; the mean
    covers every report of the vessel, any day, any station.  Speeds are
    averaged before the semi join, so no vessel's reports meet in one task.
    """
    vessels = dual_station_vessel_days(ais, stations).filter(F.col("mmsi").isNotNull()).select("mmsi")
    speeds = ais.groupBy("mmsi").agg(F.avg(cast_float("speedoverground")).alias("avg_sog"))
    return speeds.join(vessels, "mmsi", "left_semi")


def dual_station_sameday_sog(ais: DataFrame, stations: Sequence[str] = DEFAULT_STATIONS) -> DataFrame:
    """``(mmsi, n_days, avg_sog)`` over only the listed stations' reports on qualifying days.

    Speeds are doubles; unreadable, NULL and 102.3 (not available) are skipped.
    """
    wanted = sorted(set(stations))
    days = (
        dual_station_vessel_days(ais, wanted)
        .filter(F.col("mmsi").isNotNull() & F.col("date").isNotNull())
        .select("mmsi", "date")
    )
    sog = F.col("speedoverground").try_cast("double")
    rows = ais.filter(F.col("station").isin(wanted) & F.col("mmsi").isNotNull()).select(
        "mmsi", to_day("timestamp").alias("date"), F.when(sog != 102.3, sog).alias("sog")
    )
    speeds = rows.join(days, ["mmsi", "date"], "left_semi").groupBy("mmsi").agg(F.avg("sog").alias("avg_sog"))
    n_days = days.groupBy("mmsi").agg(F.count("*").alias("n_days"))
    return n_days.join(speeds, "mmsi", "left").select("mmsi", "n_days", "avg_sog")


def station_heading_deviation(ais: DataFrame) -> DataFrame:
    """``(station, avg_deviation)``: mean ``|heading - course|`` in 32-bit arithmetic.

    No wrap-around and nothing excluded (heading 511 stays), as in the original.
    """
    dev = abs_difference(cast_float("heading"), cast_float("courseoverground"))
    return ais.filter(F.col("station").isNotNull()).groupBy("station").agg(F.avg(dev).alias("avg_deviation"))


def station_heading_deviation_circular(ais: DataFrame) -> DataFrame:
    """``(station, avg_deviation, n_rows)``: mean angular difference in [0, 180].

    Only rows whose heading and course read as numbers in [0, 360) count, so the
    not-available markers 511 and 360 drop out.
    """
    h = F.col("heading").try_cast("double")
    c = F.col("courseoverground").try_cast("double")
    ok = F.col("station").isNotNull() & h.between(0, 360) & (h < 360) & c.between(0, 360) & (c < 360)
    d = F.abs(h - c)
    return (
        ais.filter(ok)
        .groupBy("station")
        .agg(F.avg(F.least(d, F.lit(360.0) - d)).alias("avg_deviation"), F.count("*").alias("n_rows"))
    )


def status_counts(ais: DataFrame) -> DataFrame:
    """``(status, vessel_amount)``: reports per status over rows with mmsi and status."""
    return (
        ais.filter(_not_null("mmsi", "status"))
        .groupBy("status")
        .agg(F.count("*").alias("vessel_amount"))
    )


def top_statuses(ais: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most reported statuses, ties by smallest status text."""
    return status_counts(ais).orderBy(F.col("vessel_amount").desc(), F.col("status")).limit(k)


def status_lookup(codes: DataFrame) -> DataFrame:
    """Lookup keyed by the canonical decimal text of each code (``5``, not ``05``)."""
    return codes.select(F.col("code").cast("string").alias("status"), "label", "reserved")


def status_labels(df: DataFrame, codes: DataFrame, col: str = "status") -> DataFrame:
    """Adds ``label`` and ``reserved`` for status texts that name a code exactly, else NULL."""
    lookup = status_lookup(codes).withColumnRenamed("status", "_code")
    return df.join(lookup, df[col] == lookup["_code"], "left").drop("_code")


def status_label_counts(ais: DataFrame, codes: DataFrame) -> DataFrame:
    """``(status, label, reserved, n_reports)`` over all rows, NULL status included."""
    counts = ais.groupBy("status").agg(F.count("*").alias("n_reports"))
    return status_labels(counts, codes).select("status", "label", "reserved", "n_reports")


def status_vessel_counts(ais: DataFrame, codes: DataFrame) -> DataFrame:
    """``(status, label, n_vessels, n_reports)`` over rows with mmsi and status."""
    counts = (
        ais.filter(_not_null("mmsi", "status"))
        .groupBy("status")
        .agg(F.count_distinct("mmsi").alias("n_vessels"), F.count("*").alias("n_reports"))
    )
    return status_labels(counts, codes).select("status", "label", "n_vessels", "n_reports")


def station_status_counts(ais: DataFrame, codes: DataFrame) -> DataFrame:
    """``(station, status, label, n_reports, share)``: each station's status mix.

    The share's window runs over the aggregated rows, one per status of a station.
    """
    counts = ais.filter(_not_null("station", "status")).groupBy("station", "status").agg(
        F.count("*").alias("n_reports")
    )
    share = F.col("n_reports") / F.sum("n_reports").over(Window.partitionBy("station"))
    return status_labels(counts.withColumn("share", share), codes).select(
        "station", "status", "label", "n_reports", "share"
    )


def vessel_day_stations(ais: DataFrame) -> DataFrame:
    """``(mmsi, date, stations, n_stations, n_reports)``: sorted station set per vessel-day."""
    return (
        ais.filter(_not_null("mmsi", "station", "timestamp"))
        .groupBy("mmsi", to_day("timestamp").alias("date"))
        .agg(F.array_sort(F.collect_set("station")).alias("stations"), F.count("*").alias("n_reports"))
        .select("mmsi", "date", "stations", F.size("stations").alias("n_stations"), "n_reports")
    )


def approx_sog_quantiles(ais: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``(station, n_values, p50, p90)`` of readable speeds in [0, 102.3) per station."""
    sog = F.col("speedoverground").try_cast("double")
    return (
        ais.filter(F.col("station").isNotNull() & (sog >= 0) & (sog < 102.3))
        .groupBy("station")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx(sog, [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("station", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )
