"""Position-log analyses over the ``position_reports`` and ``nav_status_codes``
tables found in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import audit, encounters, harbours, positions, tracks, vessels
from driftwood.plans import jobs
from driftwood.sources.position_log import POSITION_COLUMNS
from driftwood.sources.tables import read_table
from driftwood.storage import new_work_dir


def position_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log."""
    return read_table(spark, data_dir, "position_reports", list(POSITION_COLUMNS))


def status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "nav_status_codes", ["code", "label", "reserved"])


def harbour_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "harbour_areas", ["harbour_id", "name", "longitude", "latitude", "radius_nm"])


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated reports of the log (rejects left out)."""
    return positions.clean_positions(position_log(spark, data_dir))


def station_daily_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return vessels.station_daily_positions(position_log(spark, data_dir))


def approx_station_daily_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return vessels.approx_station_daily_positions(position_log(spark, data_dir))


def station_daily_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    return vessels.station_daily_vessels(position_log(spark, data_dir))


def most_tracked_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    return vessels.most_tracked_vessel(position_log(spark, data_dir))


def vessel_distinct_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return vessels.vessel_distinct_positions(position_log(spark, data_dir))


def dual_station_vessel_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return vessels.dual_station_vessel_days(position_log(spark, data_dir))


def dual_station_avg_sog(spark: SparkSession, data_dir: str) -> DataFrame:
    return vessels.dual_station_avg_sog(position_log(spark, data_dir))


def dual_station_sameday_sog(spark: SparkSession, data_dir: str) -> DataFrame:
    return vessels.dual_station_sameday_sog(position_log(spark, data_dir))


def station_heading_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return vessels.station_heading_deviation(position_log(spark, data_dir))


def station_heading_deviation_circular(spark: SparkSession, data_dir: str) -> DataFrame:
    return vessels.station_heading_deviation_circular(position_log(spark, data_dir))


def top_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return vessels.top_statuses(position_log(spark, data_dir))


def status_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vessels.status_label_counts(position_log(spark, data_dir), status_codes(spark, data_dir))


def status_vessel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vessels.status_vessel_counts(position_log(spark, data_dir), status_codes(spark, data_dir))


def station_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vessels.station_status_counts(position_log(spark, data_dir), status_codes(spark, data_dir))


def vessel_day_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return vessels.vessel_day_stations(position_log(spark, data_dir))


def approx_sog_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return vessels.approx_sog_quantiles(position_log(spark, data_dir))


def position_log_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.position_log_duplicate_audit(position_log(spark, data_dir))


def position_log_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.position_log_null_audit(position_log(spark, data_dir))


def position_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.position_value_audit(position_log(spark, data_dir))


def position_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.dedup_rows(position_log(spark, data_dir))


def position_log_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.rejects_by_reason(position_log(spark, data_dir))


def _loaded(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The typed table at ``table``; a load that kept no row leaves no file to take the columns from."""
    return spark.read.schema(reports(spark, data_dir).schema).parquet(table).select(*positions.TYPED_COLUMNS)


def position_log_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clean load into a new folder and return the typed table it wrote."""
    out = new_work_dir(spark, "clean-load")
    table, _ = jobs.position_log_clean_load(spark, position_log(spark, data_dir), out)
    return _loaded(spark, data_dir, table)


def position_log_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-load the log, then upsert it day by day, in date order, into a report table."""
    out = new_work_dir(spark, "daily-merge")
    table, _ = jobs.position_log_clean_load(spark, position_log(spark, data_dir), f"{out}/load")
    loaded = _loaded(spark, data_dir, table)
    # One value per calendar day: bounded by the time span, not the row count.
    days = [r[0] for r in loaded.select("event_date").distinct().orderBy("event_date").collect()]
    for day in days:
        batch = loaded.filter(F.col("event_date") == F.lit(day))
        jobs.upsert_report_batch(spark, f"{out}/merged", batch, dates=[day])
    return jobs.read_merged_reports(spark, f"{out}/merged")


def vessel_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every vessel's latest report into a new table and return it."""
    table = new_work_dir(spark, "latest-position")
    jobs.upsert_latest_positions(spark, table, reports(spark, data_dir))
    return jobs.read_latest_positions(spark, table)


def vessel_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.vessel_first_last_seen(reports(spark, data_dir))


def vessel_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.vessel_daily_summary(reports(spark, data_dir))


def daily_fleet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.daily_fleet_activity(reports(spark, data_dir))


def station_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.station_hourly_load(reports(spark, data_dir))


def station_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.station_pair_overlap(reports(spark, data_dir))


def vessel_track_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.vessel_track_gaps(reports(spark, data_dir))


def vessel_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.vessel_daily_distance(reports(spark, data_dir))


def implausible_position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.implausible_position_jumps(reports(spark, data_dir))


def vessel_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.vessel_status_transitions(reports(spark, data_dir), status_codes(spark, data_dir))


def vessel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.vessel_sessions(reports(spark, data_dir))


def vessel_port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of vessels at berths inside the harbour areas."""
    return harbours.port_calls(_vessel_points(spark, data_dir))


def _vessel_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return harbours.vessel_points(reports(spark, data_dir), harbour_areas(spark, data_dir))


def harbour_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write port calls and daily harbour traffic into new tables and return the traffic."""
    points = _vessel_points(spark, data_dir)
    return jobs.harbour_traffic_job(spark, points, harbour_areas(spark, data_dir), new_work_dir(spark, "harbour-traffic"))


def vessel_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voyages between port calls; calls and tracks come from one written table of points."""
    folder = new_work_dir(spark, "vessel-points")
    points = _vessel_points(spark, data_dir)
    points.write.parquet(folder)
    points = spark.read.schema(points.schema).parquet(folder)
    return harbours.vessel_voyages(points, harbours.port_calls(points))


def arrival_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast arrivals of the log's last week from the voyages before it; keeps model and forecasts."""
    folder = new_work_dir(spark, "arrival-forecast")
    points = _vessel_points(spark, data_dir)
    points.write.parquet(f"{folder}/points")
    points = spark.read.schema(points.schema).parquet(f"{folder}/points")
    return jobs.arrival_forecast_job(spark, points, "2026-05-25 00:00:00", folder)


def vessel_close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of moving vessels that came within a nautical mile of each other."""
    return encounters.vessel_close_encounters(reports(spark, data_dir))


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.traffic_density_grid(reports(spark, data_dir))


def fleet_hourly_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each vessel was at every full hour, without the clock default 1970-01-01."""
    return tracks.fleet_hourly_positions(reports(spark, data_dir).filter("event_date <> date '1970-01-01'"))


def mooring_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where vessels lie still, with the harbours known there."""
    return harbours.mooring_places(_vessel_points(spark, data_dir))


def station_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silent hours of stations, without the clock default 1970-01-01, which is no real day."""
    return tracks.station_coverage_gaps(reports(spark, data_dir).filter("event_date <> date '1970-01-01'"))


def vessel_encounter_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessels linked through shared (0.01-degree cell, hour) slots, grouped into components."""
    from driftwood.operators.graph import bipartite_components

    edges = tracks.encounter_cells(positions.validate_positions(position_log(spark, data_dir)))
    comp = bipartite_components(edges, "mmsi", "cell")
    sizes = comp.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return comp.join(sizes, "component_id").filter(F.col("component_size") >= 2).select(
        "mmsi", "component_id", "component_size"
    )


def frequent_vessels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessels sending at least 1% of the reports, from a one-pass bounded-memory summary."""
    from driftwood.operators.sketches import heavy_hitters

    return heavy_hitters(position_log(spark, data_dir), "mmsi", min_share=0.01, capacity=1000)


def vessel_status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy per true status of a random forest on speed, course and heading."""
    from driftwood.operators.learn import status_classifier

    folder = new_work_dir(spark, "status-classifier")
    rows = reports(spark, data_dir).filter(F.col("status").isNotNull() & F.col("sog").isNotNull())
    rows = rows.select("mmsi", "status", "sog", "cog", "heading")
    rows.write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)
    held = F.col("mmsi") % 5 == 0
    scored = status_classifier(rows.filter(~held), rows.filter(held))
    return scored.groupBy("status").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("predicted") == F.col("status")).alias("n_correct")
    )
