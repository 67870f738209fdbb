"""Reference SQL (DuckDB dialect) for the streaming analyses.

After every row has arrived a stream's result equals the batch answer, so
most statements are the batch ones.
"""

from driftwood.plans import corpus_sql, vessels_sql

STREAM_DEDUP_REPORTS_SQL = vessels_sql.POSITION_LOG_DEDUP_SQL

STREAM_POSITION_REJECTS_SQL = vessels_sql.VALIDATED + """
SELECT timestamp, station, mmsi, longitude, latitude, speedoverground, courseoverground, heading, status, reason
FROM validated WHERE reason IS NOT NULL
"""

STREAM_STATION_DAILY_POSITIONS_SQL = vessels_sql.STATION_DAILY_POSITIONS_SQL

STREAM_STATION_HOURLY_REPORTS_SQL = vessels_sql.VALIDATED + """
SELECT station, time_bucket(INTERVAL 1 HOUR, t) AS window_start,
       time_bucket(INTERVAL 1 HOUR, t) + INTERVAL 1 HOUR AS window_end, count(*) AS n_reports
FROM validated WHERE station IS NOT NULL AND t IS NOT NULL GROUP BY ALL
"""

STREAM_TOP_STATUSES_SQL = vessels_sql.TOP_STATUSES_SQL

STREAM_VESSEL_LATEST_POSITION_SQL = vessels_sql.VESSEL_LATEST_POSITION_SQL

STREAM_VESSEL_SESSIONS_SQL = vessels_sql.VESSEL_SESSIONS_SQL

STREAM_TOPIC_JACCARD_SQL = corpus_sql.TERM_CATEGORY_JACCARD_SQL
