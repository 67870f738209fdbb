"""Vessels that came close to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.functions.values import haversine_nm
from driftwood.operators.grid import cells_within, home_cell


def vessel_close_encounters(
    reports: DataFrame, max_distance_nm: float = 1.0, max_seconds: int = 300, min_sog: float = 1.0
) -> DataFrame:
    """``(mmsi_a, mmsi_b, n_close, min_distance_nm, first_time, last_time)``, one row per pair of vessels.

    Points are the distinct times and positions of reports with at least
    ``min_sog`` knots.  Two points of different vessels are close when their
    times differ by at most ``max_seconds`` and their great-circle distance is
    at most ``max_distance_nm``.  ``n_close`` counts such pairs of points.

    One side stays in its own cell and time slot, the other is copied to all
    cells and slots within reach, so the join is on equal keys and no pair is
    lost at an edge.  Pairs are added up where they are found.
    """
    points = reports.filter(F.col("sog") >= min_sog).select("mmsi", "event_time", "longitude", "latitude").distinct()
    micros, reach = F.unix_micros("event_time"), max_seconds * 1_000_000
    slot = lambda time: F.floor(time / (2 * reach))
    place = F.col("longitude"), F.col("latitude")
    a = points.select(*(F.col(c).alias(c + "_a") for c in points.columns), home_cell(*place).alias("cell"), slot(micros).alias("slot"))
    b = points.withColumn("cell", F.explode(cells_within(*place, F.lit(max_distance_nm))))
    b = b.withColumn("slot", F.explode(F.sequence(slot(micros - reach), slot(micros + reach))))
    b = b.select(*(F.col(c).alias(c + "_b") for c in points.columns), "cell", "slot")
    near = (F.col("mmsi_a") < F.col("mmsi_b")) & (F.abs(F.unix_micros("event_time_a") - F.unix_micros("event_time_b")) <= reach)
    distance = haversine_nm("longitude_a", "latitude_a", "longitude_b", "latitude_b")
    close = a.join(b, ["cell", "slot"]).filter(near).withColumn("distance", distance).filter(F.col("distance") <= max_distance_nm)
    return close.groupBy("mmsi_a", "mmsi_b").agg(
        F.count("*").alias("n_close"),
        F.min("distance").alias("min_distance_nm"),
        F.min(F.least("event_time_a", "event_time_b")).alias("first_time"),
        F.max(F.greatest("event_time_a", "event_time_b")).alias("last_time"),
    )
