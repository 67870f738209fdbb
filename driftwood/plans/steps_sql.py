"""Reference SQL (DuckDB dialect) for the single relational steps."""

from driftwood.plans.corpus_sql import CORPUS_VIEWS
from driftwood.plans.vessels_sql import DAY, DUAL_STATION_VESSEL_DAYS_SQL, POS

PROJECT_COLUMNS_SQL = "SELECT status, mmsi, station FROM position_reports"

DERIVE_COLUMN_SQL = f"SELECT *, {POS} AS tracked_position FROM position_reports"

DROP_COLUMNS_SQL = "SELECT * EXCLUDE (longitude, latitude) FROM position_reports"

RENAME_COLUMNS_SQL = """
SELECT timestamp, station, mmsi, longitude, latitude, speedoverground AS sog, courseoverground AS cog, heading, status
FROM position_reports
"""

FILTER_NOT_NULL_SQL = "SELECT * FROM position_reports WHERE mmsi IS NOT NULL AND station IS NOT NULL AND timestamp IS NOT NULL"

FILTER_ANY_OF_SQL = "SELECT * FROM position_reports WHERE station IN ('8006', '10003')"

FILTER_HAVING_SQL = f"""
SELECT mmsi, {DAY} AS date, count(DISTINCT station) AS n_stations FROM position_reports
WHERE timestamp IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT station) > 1
"""

JOIN_ON_DOCUMENT_SQL = CORPUS_VIEWS + "SELECT doc_id, term_id, category FROM doc_terms JOIN assignments USING (doc_id)"

JOIN_LOOKUP_SQL = CORPUS_VIEWS + "SELECT term_id, n_term, stem FROM n_term JOIN stems USING (term_id)"

JOIN_COMPOSITE_KEY_SQL = CORPUS_VIEWS + """
SELECT term_id, category, c.n_both, d.n_docs FROM cooc c
JOIN (SELECT term_id, category, count(*) AS n_docs FROM
        (SELECT DISTINCT * FROM doc_terms) JOIN (SELECT DISTINCT * FROM assignments) USING (doc_id) GROUP BY ALL) d
USING (term_id, category)
"""

JOIN_CROSS_SQL = CORPUS_VIEWS + """
SELECT t.term_id, c.category
FROM (SELECT DISTINCT term_id FROM doc_terms) t CROSS JOIN (SELECT DISTINCT category FROM assignments) c
"""

JOIN_USING_SEMI_SQL = f"""
SELECT * FROM position_reports
WHERE mmsi IN (SELECT mmsi FROM ({DUAL_STATION_VESSEL_DAYS_SQL}) WHERE mmsi IS NOT NULL)
"""

COUNT_BY_KEY_SQL = "SELECT station, status, count(*) AS n FROM position_reports GROUP BY ALL"

COLLECT_BY_KEY_SQL = CORPUS_VIEWS + "SELECT doc_id, array_to_string(list_sort(list(category)), ' ') AS categories FROM assignments GROUP BY doc_id"

COUNT_DISTINCT_BY_KEY_SQL = "SELECT station, count(DISTINCT mmsi) AS n_vessels FROM position_reports GROUP BY station"

DISTINCT_SET_SIZE_SQL = "SELECT mmsi, count(DISTINCT station)::INTEGER AS n_stations FROM position_reports GROUP BY mmsi"

AVG_BY_KEY_SQL = "SELECT station, avg(TRY_CAST(speedoverground AS FLOAT)) AS avg_sog FROM position_reports GROUP BY station"

GROUP_BY_EXPRESSION_SQL = f"SELECT station, {DAY} AS date, count(*) AS n FROM position_reports GROUP BY 1, 2"

COUNT_ROWS_SQL = "SELECT count(*) AS n_rows FROM position_reports"

DISTINCT_ROWS_SQL = "SELECT DISTINCT mmsi, station FROM position_reports"

SORT_DESC_SQL = "SELECT station, count(*) AS n FROM position_reports GROUP BY station ORDER BY n DESC, station NULLS FIRST"

TOP_K_SQL = "SELECT mmsi, count(*) AS n FROM position_reports GROUP BY mmsi ORDER BY n DESC, mmsi NULLS FIRST LIMIT 5"

PREVIEW_ROWS_SQL = """
SELECT * FROM position_reports
ORDER BY timestamp NULLS FIRST, station NULLS FIRST, mmsi NULLS FIRST, longitude NULLS FIRST, latitude NULLS FIRST,
         speedoverground NULLS FIRST, courseoverground NULLS FIRST, heading NULLS FIRST, status NULLS FIRST
LIMIT 20
"""

SPLIT_WHITESPACE_SQL = CORPUS_VIEWS + """
SELECT file_name, line_no, len(f) AS n_tokens, array_to_string(f, ' ') AS tokens FROM vector_fields
"""

SPLIT_PAIR_SQL = CORPUS_VIEWS + "SELECT file_name, line_no, tok AS token, split_part(tok, ':', 1) AS term_id FROM vec_tokens"

ARRAY_HEAD_TAIL_SQL = CORPUS_VIEWS + """
SELECT file_name, line_no, f[1] AS head, greatest(len(f) - 1, 0) AS n_tail,
       CASE WHEN len(f) >= 2 THEN f[len(f)] END AS last
FROM vector_fields
"""

ARRAY_TRANSFORM_SQL = CORPUS_VIEWS + """
SELECT file_name, line_no, array_to_string(list_transform(tokens, lambda t: split_part(t, ':', 1)), ' ') AS term_ids FROM vec
"""

EXPLODE_ARRAY_SQL = CORPUS_VIEWS + "SELECT doc_id, tok AS token FROM vec_tokens"

EXPLODE_PAIRS_SQL = JOIN_ON_DOCUMENT_SQL

POSITION_KEY_SQL = f"SELECT longitude, latitude, {POS} AS position FROM position_reports"

TO_DAY_SQL = f"SELECT timestamp, {DAY} AS date FROM position_reports"

CAST_FLOAT_SQL = "SELECT speedoverground, TRY_CAST(speedoverground AS FLOAT) AS sog FROM position_reports"

ABS_DIFFERENCE_SQL = """
SELECT heading, courseoverground, abs(TRY_CAST(heading AS FLOAT) - TRY_CAST(courseoverground AS FLOAT)) AS deviation
FROM position_reports
"""

GUARDED_RATIO_SQL = CORPUS_VIEWS + """
SELECT term_id, category,
       CASE WHEN n_term + n_category - n_both = 0 THEN 0.0::DOUBLE
            ELSE n_both::DOUBLE / (n_term + n_category - n_both) END AS jaccard
FROM cooc JOIN n_term USING (term_id) JOIN n_cat USING (category)
"""

FORMAT_FIELDS_SQL = CORPUS_VIEWS + "SELECT '<' || term_id || '>;<' || category || '>;<' || n_both || '>' AS line FROM cooc"

WRITE_CSV_OVERWRITE_SQL = f"""
SELECT station, CAST(date AS VARCHAR) AS date, CAST(unique_tracked_pos AS VARCHAR) AS unique_tracked_pos
FROM (
SELECT station, {DAY} AS date, count(DISTINCT {POS}) AS unique_tracked_pos
FROM position_reports WHERE mmsi IS NOT NULL AND station IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2)
"""
