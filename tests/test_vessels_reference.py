"""Position-log analyses against their reference SQL on the sf0.01 and odd tables."""

import pytest

from driftwood.plans import vessels as plans
from driftwood.plans import vessels_sql as sql
from tests.compare import assert_same, duck

CASES = [
    ("station_daily_positions", sql.STATION_DAILY_POSITIONS_SQL),
    ("station_daily_vessels", sql.STATION_DAILY_VESSELS_SQL),
    ("most_tracked_vessel", sql.MOST_TRACKED_VESSEL_SQL),
    ("vessel_distinct_positions", sql.VESSEL_DISTINCT_POSITIONS_SQL),
    ("dual_station_vessel_days", sql.DUAL_STATION_VESSEL_DAYS_SQL),
    ("dual_station_avg_sog", sql.DUAL_STATION_AVG_SOG_SQL),
    ("dual_station_sameday_sog", sql.DUAL_STATION_SAMEDAY_SOG_SQL),
    ("station_heading_deviation", sql.STATION_HEADING_DEVIATION_SQL),
    ("station_heading_deviation_circular", sql.STATION_HEADING_DEVIATION_CIRCULAR_SQL),
    ("top_statuses", sql.TOP_STATUSES_SQL),
    ("status_label_counts", sql.STATUS_LABEL_COUNTS_SQL),
    ("status_vessel_counts", sql.STATUS_VESSEL_COUNTS_SQL),
    ("station_status_counts", sql.STATION_STATUS_COUNTS_SQL),
    ("vessel_day_stations", sql.VESSEL_DAY_STATIONS_SQL),
    ("position_log_duplicate_audit", sql.POSITION_LOG_DUPLICATE_AUDIT_SQL),
    ("position_log_null_audit", sql.POSITION_LOG_NULL_AUDIT_SQL),
    ("position_value_audit", sql.POSITION_VALUE_AUDIT_SQL),
    ("position_log_clean_load", sql.POSITION_LOG_CLEAN_LOAD_SQL),
    ("position_log_rejects_by_reason", sql.POSITION_LOG_REJECTS_BY_REASON_SQL),
    ("position_log_dedup", sql.POSITION_LOG_DEDUP_SQL),
    ("daily_fleet_activity", sql.DAILY_FLEET_ACTIVITY_SQL),
    ("station_hourly_load", sql.STATION_HOURLY_LOAD_SQL),
    ("vessel_first_last_seen", sql.VESSEL_FIRST_LAST_SEEN_SQL),
    ("vessel_daily_summary", sql.VESSEL_DAILY_SUMMARY_SQL),
    ("station_pair_overlap", sql.STATION_PAIR_OVERLAP_SQL),
    ("vessel_latest_position", sql.VESSEL_LATEST_POSITION_SQL),
    ("vessel_track_gaps", sql.VESSEL_TRACK_GAPS_SQL),
    ("vessel_daily_distance", sql.VESSEL_DAILY_DISTANCE_SQL),
    ("implausible_position_jumps", sql.IMPLAUSIBLE_POSITION_JUMPS_SQL),
    ("vessel_status_transitions", sql.VESSEL_STATUS_TRANSITIONS_SQL),
    ("vessel_sessions", sql.VESSEL_SESSIONS_SQL),
    ("vessel_close_encounters", sql.VESSEL_CLOSE_ENCOUNTERS_SQL),
    ("traffic_density_grid", sql.TRAFFIC_DENSITY_GRID_SQL),
    ("fleet_hourly_positions", sql.FLEET_HOURLY_POSITIONS_SQL),
    ("station_coverage_gaps", sql.STATION_COVERAGE_GAPS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, statement):
    data_dir = f"{data_root}/{folder}"
    df = getattr(plans, name)(spark, data_dir)
    assert_same(df, duck(data_dir), statement)


def test_daily_merge_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    df = plans.position_log_daily_merge(spark, data_dir)
    assert_same(df, duck(data_dir), sql.POSITION_LOG_DAILY_MERGE_SQL)
