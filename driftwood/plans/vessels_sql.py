"""Reference SQL (DuckDB dialect) for the position-log analyses.

Each constant is a complete statement over ``position_reports`` and
``nav_status_codes``.  Ordered track computations are written the direct
way, with one window over each whole vessel, which is what the Spark plans
reproduce in skew-safe slices.
"""

DAY = r"CASE WHEN regexp_matches(timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( |T|$)') THEN TRY_CAST(substr(timestamp, 1, 10) AS DATE) END"

POS = "concat_ws(',', longitude, latitude)"

STATION_DAILY_POSITIONS_SQL = f"""
SELECT station, {DAY} AS date, count(DISTINCT {POS}) AS unique_tracked_pos
FROM position_reports WHERE mmsi IS NOT NULL AND station IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2
"""

STATION_DAILY_VESSELS_SQL = f"""
SELECT station, {DAY} AS date, count(DISTINCT mmsi) AS n_vessels
FROM position_reports WHERE mmsi IS NOT NULL AND station IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2
"""

VESSEL_POSITIONS = f"""
SELECT mmsi, count(DISTINCT {POS}) AS no_tracked_positions
FROM position_reports WHERE mmsi IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
GROUP BY mmsi
"""

MOST_TRACKED_VESSEL_SQL = f"""
SELECT * FROM ({VESSEL_POSITIONS}) ORDER BY no_tracked_positions DESC, mmsi LIMIT 1
"""

VESSEL_DISTINCT_POSITIONS_SQL = f"""
SELECT mmsi, no_tracked_positions,
       (row_number() OVER (ORDER BY no_tracked_positions DESC, mmsi))::INTEGER AS rank
FROM ({VESSEL_POSITIONS})
"""

DUAL_STATION_VESSEL_DAYS_SQL = f"""
SELECT mmsi, {DAY} AS date, count(DISTINCT station)::INTEGER AS n_stations
FROM position_reports
WHERE timestamp IS NOT NULL AND speedoverground IS NOT NULL AND station IN ('8006', '10003')
GROUP BY 1, 2 HAVING count(DISTINCT station) = 2
"""

DUAL_STATION_AVG_SOG_SQL = f"""
SELECT mmsi, avg(TRY_CAST(speedoverground AS FLOAT)) AS avg_sog
FROM position_reports
WHERE mmsi IN (SELECT mmsi FROM ({DUAL_STATION_VESSEL_DAYS_SQL}) WHERE mmsi IS NOT NULL)
GROUP BY mmsi
"""

DUAL_STATION_SAMEDAY_SOG_SQL = f"""
WITH days AS (SELECT mmsi, date FROM ({DUAL_STATION_VESSEL_DAYS_SQL}) WHERE mmsi IS NOT NULL AND date IS NOT NULL),
rows AS (
  SELECT mmsi, {DAY} AS date, TRY_CAST(speedoverground AS DOUBLE) AS sog FROM position_reports
  WHERE station IN ('8006', '10003') AND mmsi IS NOT NULL
)
SELECT d.mmsi, d.n_days,
       (SELECT avg(sog) FROM rows r WHERE r.mmsi = d.mmsi AND r.sog <> 102.3
          AND r.date IN (SELECT date FROM days x WHERE x.mmsi = d.mmsi)) AS avg_sog
FROM (SELECT mmsi, count(*) AS n_days FROM days GROUP BY mmsi) d
"""

STATION_HEADING_DEVIATION_SQL = """
SELECT station, avg(abs(TRY_CAST(heading AS FLOAT) - TRY_CAST(courseoverground AS FLOAT))) AS avg_deviation
FROM position_reports WHERE station IS NOT NULL GROUP BY station
"""

STATION_HEADING_DEVIATION_CIRCULAR_SQL = """
WITH r AS (
  SELECT station, TRY_CAST(heading AS DOUBLE) AS h, TRY_CAST(courseoverground AS DOUBLE) AS c
  FROM position_reports WHERE station IS NOT NULL
)
SELECT station, avg(least(abs(h - c), 360 - abs(h - c))) AS avg_deviation, count(*) AS n_rows
FROM r WHERE h >= 0 AND h < 360 AND c >= 0 AND c < 360 GROUP BY station
"""

TOP_STATUSES_SQL = """
SELECT status, count(*) AS vessel_amount FROM position_reports
WHERE mmsi IS NOT NULL AND status IS NOT NULL
GROUP BY status ORDER BY vessel_amount DESC, status LIMIT 3
"""

STATUS_LABEL_COUNTS_SQL = """
SELECT r.status, c.label, c.reserved, r.n_reports
FROM (SELECT status, count(*) AS n_reports FROM position_reports GROUP BY status) r
LEFT JOIN nav_status_codes c ON r.status = CAST(c.code AS VARCHAR)
"""

STATUS_VESSEL_COUNTS_SQL = """
SELECT r.status, c.label, r.n_vessels, r.n_reports
FROM (SELECT status, count(DISTINCT mmsi) AS n_vessels, count(*) AS n_reports FROM position_reports
      WHERE mmsi IS NOT NULL AND status IS NOT NULL GROUP BY status) r
LEFT JOIN nav_status_codes c ON r.status = CAST(c.code AS VARCHAR)
"""

STATION_STATUS_COUNTS_SQL = """
SELECT r.station, r.status, c.label, r.n_reports, r.n_reports / sum(r.n_reports) OVER (PARTITION BY r.station) AS share
FROM (SELECT station, status, count(*) AS n_reports FROM position_reports
      WHERE station IS NOT NULL AND status IS NOT NULL GROUP BY ALL) r
LEFT JOIN nav_status_codes c ON r.status = CAST(c.code AS VARCHAR)
"""

VESSEL_DAY_STATIONS_SQL = f"""
SELECT mmsi, {DAY} AS date, list_sort(list(DISTINCT station)) AS stations,
       count(DISTINCT station)::INTEGER AS n_stations, count(*) AS n_reports
FROM position_reports WHERE mmsi IS NOT NULL AND station IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2
"""

POSITION_LOG_DUPLICATE_AUDIT_SQL = """
SELECT 'all_columns' AS scope, count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM position_reports)) AS n_distinct
FROM position_reports
UNION ALL
SELECT 'mmsi_station', count(*), (SELECT count(*) FROM (SELECT DISTINCT mmsi, station FROM position_reports))
FROM position_reports
"""

POSITION_LOG_NULL_AUDIT_SQL = """
WITH n AS (SELECT count(*) AS n_rows FROM position_reports)
SELECT column_set, (SELECT n_rows FROM n) AS n_rows, n_complete FROM (
  SELECT 'mmsi' AS column_set, count(mmsi) AS n_complete FROM position_reports
  UNION ALL SELECT 'station', count(station) FROM position_reports
  UNION ALL SELECT 'mmsi,status', count(*) FILTER (WHERE mmsi IS NOT NULL AND status IS NOT NULL) FROM position_reports
  UNION ALL SELECT 'mmsi,station,timestamp', count(*) FILTER (WHERE mmsi IS NOT NULL AND station IS NOT NULL AND timestamp IS NOT NULL) FROM position_reports
  UNION ALL SELECT 'longitude,latitude', count(*) FILTER (WHERE longitude IS NOT NULL AND latitude IS NOT NULL) FROM position_reports
  UNION ALL SELECT 'timestamp', count(timestamp) FROM position_reports
  UNION ALL SELECT 'longitude', count(longitude) FROM position_reports
  UNION ALL SELECT 'latitude', count(latitude) FROM position_reports
  UNION ALL SELECT 'speedoverground', count(speedoverground) FROM position_reports
  UNION ALL SELECT 'courseoverground', count(courseoverground) FROM position_reports
  UNION ALL SELECT 'heading', count(heading) FROM position_reports
  UNION ALL SELECT 'status', count(status) FROM position_reports
)
"""

DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{DEC}') THEN TRY_CAST({c} AS DOUBLE) END"


EVENT_TIME = f"CASE WHEN regexp_full_match(timestamp, '{TS}') THEN TRY_CAST(regexp_replace(replace(timestamp, 'T', ' '), 'Z$', '') AS TIMESTAMP) END"

STATUS_INT = "CASE WHEN regexp_full_match(status, '[+-]?[0-9]+') THEN TRY_CAST(status AS INTEGER) END"

VALIDATED = f"""
WITH parsed AS (
  SELECT *, {EVENT_TIME} AS t, {_num('longitude')} AS lon, {_num('latitude')} AS lat,
         {_num('speedoverground')} AS sog_v, {_num('courseoverground')} AS cog_v, {_num('heading')} AS hdg_v,
         {STATUS_INT} AS st_v
  FROM position_reports
), validated AS (
  SELECT *, CASE
      WHEN NOT coalesce(regexp_full_match(mmsi, '[0-9]{{9}}'), false) THEN 'mmsi'
      WHEN t IS NULL THEN 'timestamp'
      WHEN NOT coalesce(regexp_full_match(station, '[0-9]+'), false) THEN 'station'
      WHEN NOT coalesce(lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90, false) THEN 'position'
    END AS reason
  FROM parsed
), clean AS (
  SELECT t AS event_time, CAST(t AS DATE) AS event_date, station, CAST(mmsi AS BIGINT) AS mmsi,
         lon AS longitude, lat AS latitude,
         CASE WHEN sog_v <> 102.3 THEN sog_v END AS sog,
         CASE WHEN cog_v <> 360 THEN cog_v END AS cog,
         CASE WHEN hdg_v <> 511 AND hdg_v = floor(hdg_v) THEN CAST(hdg_v AS INTEGER) END AS heading,
         CASE WHEN st_v BETWEEN 0 AND 15 THEN st_v END AS status
  FROM validated WHERE reason IS NULL
)
"""

POSITION_LOG_CLEAN_LOAD_SQL = VALIDATED + "SELECT * FROM clean"

POSITION_LOG_REJECTS_BY_REASON_SQL = VALIDATED + """
SELECT reason, count(*) AS n_rows FROM validated WHERE reason IS NOT NULL GROUP BY reason
"""

POSITION_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM position_reports"


def _audit_row(col: str, bad: str, na: str) -> str:
    return f"""SELECT '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS n_null,
  count(*) FILTER (WHERE {col} IS NOT NULL AND ({bad})) AS n_bad,
  count(*) FILTER (WHERE {col} IS NOT NULL AND NOT ({bad}) AND ({na})) AS n_unavailable,
  count(*) FILTER (WHERE {col} IS NOT NULL AND NOT ({bad}) AND NOT ({na})) AS n_ok
FROM position_reports"""


def _decimal_bad(col: str) -> str:
    return f"NOT regexp_full_match({col}, '{DEC}')"


POSITION_VALUE_AUDIT_SQL = "\nUNION ALL\n".join(
    [
        _audit_row("timestamp", f"({EVENT_TIME}) IS NULL", "false"),
        _audit_row("station", "NOT regexp_full_match(station, '[0-9]+')", "false"),
        _audit_row("mmsi", "NOT regexp_full_match(mmsi, '[0-9]{9}')", "false"),
        _audit_row("longitude", _decimal_bad("longitude"), f"coalesce({_num('longitude')} = 181, false)"),
        _audit_row("latitude", _decimal_bad("latitude"), f"coalesce({_num('latitude')} = 91, false)"),
        _audit_row("speedoverground", _decimal_bad("speedoverground"), f"coalesce({_num('speedoverground')} = 102.3, false)"),
        _audit_row("courseoverground", _decimal_bad("courseoverground"), f"coalesce({_num('courseoverground')} = 360, false)"),
        _audit_row("heading", _decimal_bad("heading"), f"coalesce({_num('heading')} = 511, false)"),
        _audit_row("status", f"NOT coalesce(({STATUS_INT}) BETWEEN 0 AND 15, false)", "false"),
    ]
)

DAILY_FLEET_ACTIVITY_SQL = VALIDATED + """
SELECT event_date, count(*) AS n_reports, count(DISTINCT mmsi) AS n_vessels, count(DISTINCT station) AS n_stations
FROM clean GROUP BY event_date
"""

STATION_HOURLY_LOAD_SQL = VALIDATED + """
SELECT station, date_trunc('hour', event_time) AS hour_start, count(*) AS n_reports, count(DISTINCT mmsi) AS n_vessels
FROM clean GROUP BY 1, 2
"""

VESSEL_FIRST_LAST_SEEN_SQL = VALIDATED + """
SELECT mmsi, min(event_time) AS first_seen, max(event_time) AS last_seen, count(DISTINCT event_date) AS n_days,
       count(DISTINCT station) AS n_stations, count(*) AS n_reports
FROM clean GROUP BY mmsi
"""

VESSEL_DAILY_SUMMARY_SQL = VALIDATED + """
SELECT mmsi, event_date, count(*) AS n_reports, count(DISTINCT (longitude, latitude)) AS n_positions,
       count(DISTINCT station) AS n_stations, avg(sog) AS avg_sog, max(sog) AS max_sog,
       avg(CASE WHEN status IS NOT NULL THEN CASE WHEN status = 5 THEN 1.0 ELSE 0.0 END END) AS moored_share
FROM clean GROUP BY mmsi, event_date
"""

STATION_PAIR_OVERLAP_SQL = VALIDATED + """
, vd AS (SELECT DISTINCT station, mmsi, event_date FROM clean)
, n AS (SELECT station, count(*) AS n FROM vd GROUP BY station)
SELECT a.station AS station_a, b.station AS station_b, count(*) AS n_vessel_days, count(DISTINCT a.mmsi) AS n_vessels,
       count(*) / (any_value(na.n) + any_value(nb.n) - count(*)) AS jaccard
FROM vd a JOIN vd b ON a.mmsi = b.mmsi AND a.event_date = b.event_date AND a.station < b.station
JOIN n na ON na.station = a.station JOIN n nb ON nb.station = b.station
GROUP BY a.station, b.station
"""

VESSEL_LATEST_POSITION_SQL = VALIDATED + """
SELECT mmsi, event_time, station, longitude, latitude, sog, cog, heading, status, n_reports FROM (
  SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY event_time DESC, station,
           longitude NULLS LAST, latitude NULLS LAST, sog NULLS LAST, cog NULLS LAST,
           heading NULLS LAST, status NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY mmsi) AS n_reports
  FROM clean) WHERE rn = 1
"""

POSITION_LOG_DAILY_MERGE_SQL = VALIDATED + """
SELECT mmsi, event_time, station, event_date, longitude, latitude, sog, cog, heading, status FROM (
  SELECT *, row_number() OVER (PARTITION BY mmsi, event_time, station ORDER BY
           longitude NULLS LAST, latitude NULLS LAST, sog NULLS LAST, cog NULLS LAST,
           heading NULLS LAST, status NULLS LAST) AS rn
  FROM clean) WHERE rn = 1
"""

VESSEL_TRACK_GAPS_SQL = VALIDATED + """
, t AS (SELECT DISTINCT mmsi, event_time FROM clean)
, p AS (SELECT mmsi, lag(event_time) OVER (PARTITION BY mmsi ORDER BY event_time) AS gap_start, event_time AS gap_end FROM t)
SELECT mmsi, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
"""

TRACK_LEGS = VALIDATED + """
, pts AS (SELECT mmsi, event_time, min({'longitude': longitude, 'latitude': latitude}) AS p FROM clean GROUP BY mmsi, event_time)
, seq AS (
  SELECT mmsi, event_time, p.longitude AS lon, p.latitude AS lat,
         lag(event_time) OVER w AS prev_time, lag(p.longitude) OVER w AS prev_lon, lag(p.latitude) OVER w AS prev_lat
  FROM pts WINDOW w AS (PARTITION BY mmsi ORDER BY event_time)
)
, legs AS (
  SELECT *, CASE WHEN prev_time IS NOT NULL THEN 2 * 3440.065 * asin(least(1.0, sqrt(
           pow(sin((radians(lat) - radians(prev_lat)) / 2), 2)
           + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(prev_lon)) / 2), 2)))) END AS distance_nm
  FROM seq
)
"""

VESSEL_DAILY_DISTANCE_SQL = TRACK_LEGS + """
SELECT mmsi, CAST(event_time AS DATE) AS event_date, coalesce(sum(distance_nm), 0.0) AS distance_nm, count(*) AS n_positions
FROM legs GROUP BY 1, 2
"""

IMPLAUSIBLE_POSITION_JUMPS_SQL = TRACK_LEGS + """
SELECT mmsi, prev_time AS from_time, event_time AS to_time, distance_nm,
       distance_nm / ((epoch_us(event_time) - epoch_us(prev_time)) / 3.6e9) AS implied_knots
FROM legs WHERE prev_time IS NOT NULL
  AND distance_nm / ((epoch_us(event_time) - epoch_us(prev_time)) / 3.6e9) > 60
"""

VESSEL_STATUS_TRANSITIONS_SQL = VALIDATED + """
, seq AS (
  SELECT mmsi, status, lag(status) OVER (PARTITION BY mmsi ORDER BY event_time, station, status) AS prev
  FROM clean WHERE status IS NOT NULL
)
SELECT prev AS from_status, status AS to_status, f.label AS from_label, t.label AS to_label,
       count(*) AS n_transitions, count(DISTINCT mmsi) AS n_vessels
FROM seq LEFT JOIN nav_status_codes f ON f.code = seq.prev LEFT JOIN nav_status_codes t ON t.code = seq.status
WHERE prev IS NOT NULL AND prev <> status
GROUP BY prev, status, f.label, t.label
"""

VESSEL_SESSIONS_SQL = VALIDATED + """
, t AS (SELECT mmsi, event_time, count(*) AS n FROM clean GROUP BY mmsi, event_time)
, s AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                  OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
  FROM t WINDOW w AS (PARTITION BY mmsi ORDER BY event_time)
)
, g AS (SELECT *, sum(new) OVER (PARTITION BY mmsi ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT mmsi, min(event_time) AS session_start, max(event_time) AS session_end, sum(n)::BIGINT AS n_reports
FROM g GROUP BY mmsi, sid
"""

TRAFFIC_DENSITY_GRID_SQL = TRACK_LEGS + """
, cells AS (
  SELECT mmsi, floor(CAST(lon::VARCHAR AS DECIMAL(30, 20)) * 10)::BIGINT AS cell_x, floor(CAST(lat::VARCHAR AS DECIMAL(30, 20)) * 10)::BIGINT AS cell_y,
         epoch_us(lead(event_time) OVER (PARTITION BY mmsi ORDER BY event_time)) - epoch_us(event_time) AS step
  FROM legs
)
SELECT cell_x, cell_y, count(*) AS n_positions, count(DISTINCT mmsi) AS n_vessels,
       coalesce(sum(step) FILTER (step <= 3600000000), 0) / 3.6e9 AS vessel_hours
FROM cells GROUP BY ALL
"""

FLEET_HOURLY_POSITIONS_SQL = TRACK_LEGS + """
, steps AS (
  SELECT *, date_trunc('hour', event_time) AS hour, CASE WHEN abs(lon - prev_lon) > 180 THEN lon - prev_lon - 360 * sign(lon - prev_lon) ELSE lon - prev_lon END AS east,
         (epoch_us(date_trunc('hour', event_time)) - epoch_us(prev_time)) / (epoch_us(event_time) - epoch_us(prev_time)) AS share
  FROM legs WHERE CAST(event_time AS DATE) <> DATE '1970-01-01'
)
SELECT mmsi, hour, lon AS longitude, lat AS latitude FROM steps WHERE hour = event_time
UNION ALL
SELECT mmsi, hour, prev_lon + east * share - CASE WHEN abs(prev_lon + east * share) > 180 THEN 360 * sign(prev_lon + east * share) ELSE 0 END,
       prev_lat + (lat - prev_lat) * share
FROM steps WHERE prev_time < hour AND hour < event_time AND epoch_us(event_time) - epoch_us(prev_time) <= 3600000000
"""

STATION_COVERAGE_GAPS_SQL = VALIDATED + """
, heard AS (
  SELECT DISTINCT station, date_trunc('hour', event_time) AS hour FROM clean WHERE CAST(event_time AS DATE) <> DATE '1970-01-01'
), hours AS (SELECT DISTINCT hour FROM heard
), regular AS (SELECT station FROM heard GROUP BY station HAVING 2 * count(*) > (SELECT count(*) FROM hours)
), silent AS (
  SELECT station, hour FROM regular CROSS JOIN hours EXCEPT SELECT station, hour FROM heard
)
SELECT station, CAST(hour AS DATE) AS event_date, count(*) AS n_silent_hours, list(extract('hour' FROM hour)::INTEGER ORDER BY hour) AS silent_hours
FROM silent GROUP BY ALL
"""

VESSEL_CLOSE_ENCOUNTERS_SQL = VALIDATED + """
, points AS (
  SELECT DISTINCT mmsi, event_time, epoch_us(event_time) AS t, longitude, latitude FROM clean WHERE sog >= 1
), pairs AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.event_time AS time_a, b.event_time AS time_b,
         2 * 3440.065 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance
  FROM points a JOIN points b ON b.t BETWEEN a.t - 300000000 AND a.t + 300000000 AND a.mmsi < b.mmsi
)
SELECT mmsi_a, mmsi_b, count(*) AS n_close, min(distance) AS min_distance_nm,
       min(least(time_a, time_b)) AS first_time, max(greatest(time_a, time_b)) AS last_time
FROM pairs WHERE distance <= 1 GROUP BY ALL
"""
