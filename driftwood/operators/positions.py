"""Validation and typing of the raw position log.

A row is rejected with the first failing check, in this order:

``mmsi``      not exactly nine digits;
``timestamp`` not a valid ``yyyy-mm-dd hh:mm:ss[.f][Z]`` (``T`` allowed);
``station``   NULL or not all digits;
``position``  longitude/latitude missing, unreadable, the 181/91 marker or
              outside [-180, 180] / [-90, 90].

Kept rows are typed; speed, course, heading and status become NULL when
missing, unreadable, equal to the AIS not-available marker (102.3, 360, 511)
or, for status, outside 0..15.  Repeated rows stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.functions.values import decimal_value, event_day, parse_event_time
from driftwood.operators.common import dealt_evenly
from driftwood.sources.position_log import POSITION_COLUMNS

TYPED_COLUMNS = (
    "event_time",
    "event_date",
    "station",
    "mmsi",
    "longitude",
    "latitude",
    "sog",
    "cog",
    "heading",
    "status",
)

REJECT_REASONS = ("mmsi", "timestamp", "station", "position")


def validate_positions(ais: DataFrame) -> DataFrame:
    """The raw columns plus ``reason`` (NULL when kept) and typed ``t_*`` columns."""
    t = parse_event_time("timestamp")
    lon = decimal_value("longitude")
    lat = decimal_value("latitude")
    pos_ok = lon.between(-180, 180) & lat.between(-90, 90)
    reason = (
        F.when(~F.coalesce(F.col("mmsi").rlike(r"^[0-9]{9}$"), F.lit(False)), F.lit("mmsi"))
        .when(t.isNull(), F.lit("timestamp"))
        .when(~F.coalesce(F.col("station").rlike(r"^[0-9]+$"), F.lit(False)), F.lit("station"))
        .when(~F.coalesce(pos_ok, F.lit(False)), F.lit("position"))
    )
    sog = decimal_value("speedoverground")
    cog = decimal_value("courseoverground")
    hdg = decimal_value("heading")
    st = F.when(F.col("status").rlike(r"^[+-]?[0-9]+$"), F.col("status").try_cast("int"))
    return ais.select(
        *POSITION_COLUMNS,
        reason.alias("reason"),
        t.alias("t_event_time"),
        lon.alias("t_longitude"),
        lat.alias("t_latitude"),
        F.when(sog != 102.3, sog).alias("t_sog"),
        F.when(cog != 360, cog).alias("t_cog"),
        F.when((hdg != 511) & (hdg == F.floor(hdg)), hdg.try_cast("int")).alias("t_heading"),
        F.when(st.between(0, 15), st).alias("t_status"),
    )


def typed_rows(validated: DataFrame) -> DataFrame:
    """Kept rows of :func:`validate_positions` in the typed report schema."""
    return validated.filter(F.col("reason").isNull()).select(
        F.col("t_event_time").alias("event_time"),
        event_day("t_event_time").alias("event_date"),
        F.col("station"),
        F.col("mmsi").cast("bigint").alias("mmsi"),
        F.col("t_longitude").alias("longitude"),
        F.col("t_latitude").alias("latitude"),
        F.col("t_sog").alias("sog"),
        F.col("t_cog").alias("cog"),
        F.col("t_heading").alias("heading"),
        F.col("t_status").alias("status"),
    )


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Rejected rows unchanged (nine raw columns) with their ``reason``."""
    return validated.filter(F.col("reason").isNotNull()).select(*POSITION_COLUMNS, "reason")


def clean_positions(ais: DataFrame) -> DataFrame:
    """Typed reports of the rows that pass validation."""
    return typed_rows(validate_positions(ais))


def position_rejects(ais: DataFrame) -> DataFrame:
    """Rows that fail validation, unchanged, with the first failing check."""
    return rejected_rows(validate_positions(ais))


def rejects_by_reason(ais: DataFrame) -> DataFrame:
    """``(reason, n_rows)`` for each reason that occurs."""
    return position_rejects(ais).groupBy("reason").agg(F.count("*").alias("n_rows"))


def dedup_rows(ais: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (NULL equals NULL)."""
    return dealt_evenly(ais, *ais.columns).dropDuplicates()
