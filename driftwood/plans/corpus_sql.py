"""Reference SQL (DuckDB dialect) for the corpus analyses.

Each constant is a complete statement over the raw tables ``topic_lines``,
``vector_lines`` and ``stem_lines``; the test suite runs it in DuckDB and
compares the rows with the Spark result.  They state what is computed, not
how Spark computes it.
"""

# Parsed relations shared by the statements below.
CORPUS_VIEWS = r"""
WITH topic_fields AS (
  SELECT file_name, line_no, line, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS f FROM topic_lines
), assignments AS (
  SELECT f[1] AS category, f[2] AS doc_id FROM topic_fields WHERE len(f) >= 2
), vector_fields AS (
  SELECT file_name, line_no, line, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS f FROM vector_lines
), vec AS (
  SELECT file_name, line_no, f[1] AS doc_id, f[2:] AS tokens FROM vector_fields
  WHERE len(f) >= 1 AND len(list_filter(f[2:], lambda t: regexp_full_match(t, ':+'))) = 0
), vec_tokens AS (
  SELECT file_name, line_no, doc_id, unnest(tokens) AS tok FROM vec
), doc_terms AS (
  SELECT doc_id, split_part(tok, ':', 1) AS term_id FROM vec_tokens
), stem_fields AS (
  SELECT file_name, line_no, line, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS f FROM stem_lines
), stems AS (
  SELECT f[2] AS term_id, f[1] AS stem FROM stem_fields WHERE len(f) >= 2
), n_cat AS (
  SELECT category, count(*) AS n_category FROM assignments GROUP BY category
), n_term AS (
  SELECT term_id, count(*) AS n_term FROM doc_terms GROUP BY term_id
), cooc AS (
  SELECT term_id, category, count(*) AS n_both FROM doc_terms JOIN assignments USING (doc_id) GROUP BY ALL
), jaccard AS (
  SELECT category, stem,
         CASE WHEN n_term + n_category - n_both = 0 THEN 0.0::DOUBLE
              ELSE n_both::DOUBLE / (n_term + n_category - n_both) END AS jaccard
  FROM cooc JOIN n_term USING (term_id) JOIN n_cat USING (category) JOIN stems USING (term_id)
), d_terms AS (SELECT DISTINCT doc_id, term_id FROM doc_terms
), d_cats AS (SELECT DISTINCT doc_id, category FROM assignments
), d_stems AS (SELECT DISTINCT term_id, stem FROM stems
), jaccard_distinct AS (
  SELECT category, term_id, stem,
         b.n_both::DOUBLE / (t.n_term + c.n_category - b.n_both) AS jaccard
  FROM (SELECT term_id, category, count(*) AS n_both FROM d_terms JOIN d_cats USING (doc_id) GROUP BY ALL) b
  JOIN (SELECT term_id, count(*) AS n_term FROM d_terms GROUP BY ALL) t USING (term_id)
  JOIN (SELECT category, count(*) AS n_category FROM d_cats GROUP BY ALL) c USING (category)
  JOIN d_stems USING (term_id)
)
"""

PARSE_TOPIC_ASSIGNMENTS_SQL = CORPUS_VIEWS + "SELECT category, doc_id FROM assignments"

PARSE_TERM_VECTORS_SQL = CORPUS_VIEWS + "SELECT doc_id, term_id FROM doc_terms"

PARSE_STEM_DICTIONARY_SQL = CORPUS_VIEWS + "SELECT term_id, stem FROM stems"

CATEGORY_DOC_COUNTS_SQL = CORPUS_VIEWS + "SELECT category, n_category::BIGINT AS n_category FROM n_cat"

TERM_DOC_COUNTS_SQL = CORPUS_VIEWS + "SELECT term_id, n_term::BIGINT AS n_term FROM n_term"

TERM_CATEGORY_COOCCURRENCE_SQL = CORPUS_VIEWS + "SELECT term_id, category, n_both::BIGINT AS n_both FROM cooc"

TERM_CATEGORY_GRID_SQL = CORPUS_VIEWS + """
SELECT t.term_id, c.category
FROM (SELECT DISTINCT term_id FROM doc_terms) t CROSS JOIN (SELECT DISTINCT category FROM assignments) c
"""

TERM_CATEGORY_JACCARD_SQL = CORPUS_VIEWS + "SELECT category, stem, jaccard FROM jaccard"

TERM_CATEGORY_JACCARD_DISTINCT_SQL = CORPUS_VIEWS + "SELECT category, term_id, stem, jaccard FROM jaccard_distinct"

TERM_CATEGORY_JACCARD_FULL_GRID_SQL = CORPUS_VIEWS + """
SELECT g.category, g.term_id, s.stem,
       CASE WHEN t.n_term + c.n_category - coalesce(b.n_both, 0) = 0 THEN 0.0::DOUBLE
            ELSE coalesce(b.n_both, 0)::DOUBLE / (t.n_term + c.n_category - coalesce(b.n_both, 0)) END AS jaccard
FROM (SELECT t.term_id, c.category FROM n_term t CROSS JOIN n_cat c) g
JOIN stems s USING (term_id)
JOIN n_term t USING (term_id)
JOIN n_cat c USING (category)
LEFT JOIN cooc b USING (term_id, category)
"""

TOP_STEMS_PER_CATEGORY_SQL = CORPUS_VIEWS + """
SELECT category, rank::INTEGER AS rank, stem, term_id, jaccard FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY jaccard DESC, stem, term_id) AS rank
  FROM jaccard_distinct) WHERE rank <= 10
"""

TOP_JACCARD_PAIRS_SQL = CORPUS_VIEWS + """
SELECT (row_number() OVER (ORDER BY jaccard DESC, category, stem))::INTEGER AS rank, category, stem, jaccard
FROM (SELECT * FROM jaccard ORDER BY jaccard DESC, category, stem LIMIT 20)
"""

CATEGORY_JACCARD_SUMMARY_SQL = CORPUS_VIEWS + """
SELECT category, count(*) AS n_pairs, avg(jaccard) AS mean_jaccard, max(jaccard) AS max_jaccard,
       count(*) FILTER (WHERE jaccard > 0.5) AS n_above_half
FROM jaccard GROUP BY category
"""

CATEGORY_PAIR_OVERLAP_SQL = CORPUS_VIEWS + """
SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_shared,
       count(*) / (any_value(na.n) + any_value(nb.n) - count(*)) AS jaccard
FROM d_cats a JOIN d_cats b ON a.doc_id = b.doc_id AND a.category < b.category
JOIN (SELECT category, count(*) AS n FROM d_cats GROUP BY ALL) na ON na.category = a.category
JOIN (SELECT category, count(*) AS n FROM d_cats GROUP BY ALL) nb ON nb.category = b.category
GROUP BY a.category, b.category
"""

TERM_CATEGORY_PMI_SQL = CORPUS_VIEWS + """
, docs AS (SELECT DISTINCT doc_id FROM d_terms INTERSECT SELECT DISTINCT doc_id FROM d_cats)
, t AS (SELECT * FROM d_terms WHERE doc_id IN (SELECT doc_id FROM docs))
, c AS (SELECT * FROM d_cats WHERE doc_id IN (SELECT doc_id FROM docs))
SELECT term_id, category, count(*) AS n_tc,
       ln(count(*) * (SELECT count(*) FROM docs) / (any_value(nt.n_t) * any_value(nc.n_c))) AS pmi
FROM t JOIN c USING (doc_id)
JOIN (SELECT term_id, count(*) AS n_t FROM t GROUP BY ALL) nt USING (term_id)
JOIN (SELECT category, count(*) AS n_c FROM c GROUP BY ALL) nc USING (category)
GROUP BY term_id, category
"""

TERM_IDF_RECOMPUTED_SQL = CORPUS_VIEWS + """
, dict AS (
  SELECT f[2] AS term_id, TRY_CAST(f[3] AS DOUBLE) AS v FROM stem_fields WHERE len(f) >= 2
), dict_idf AS (
  SELECT term_id, CASE WHEN count(*) = count(v) AND min(v) = max(v) THEN min(v) END AS dictionary_idf
  FROM dict GROUP BY term_id
)
SELECT term_id, count(*) AS df, ln((SELECT count(DISTINCT doc_id) FROM vec) / count(*)) AS idf, any_value(dictionary_idf) AS dictionary_idf
FROM d_terms LEFT JOIN dict_idf USING (term_id)
GROUP BY term_id
"""

MISSING_STEM_TERMS_SQL = CORPUS_VIEWS + """
SELECT term_id, n_term::BIGINT AS n_term FROM n_term WHERE term_id NOT IN (SELECT term_id FROM stems)
"""

DICTIONARY_CONFLICTS_SQL = CORPUS_VIEWS + """
SELECT 'id_repeated' AS kind, term_id AS value, count(*) AS n_rows, list_sort(list(DISTINCT stem)) AS members
FROM stems GROUP BY term_id HAVING count(*) > 1
UNION ALL
SELECT 'stem_shared', stem, count(*), list_sort(list(DISTINCT term_id))
FROM stems GROUP BY stem HAVING count(DISTINCT term_id) > 1
"""

ORPHAN_DOCUMENTS_SQL = CORPUS_VIEWS + """
, a AS (SELECT DISTINCT doc_id FROM assignments), v AS (SELECT DISTINCT doc_id FROM vec)
SELECT doc_id, 'no_vector' AS side FROM a WHERE doc_id NOT IN (SELECT doc_id FROM v)
UNION ALL
SELECT doc_id, 'no_category' FROM v WHERE doc_id NOT IN (SELECT doc_id FROM a)
"""

CORPUS_CARDINALITIES_SQL = CORPUS_VIEWS + """
SELECT n_terms, n_categories, n_terms * n_categories AS n_grid, n_shared_docs FROM
  (SELECT count(DISTINCT term_id) AS n_terms FROM doc_terms),
  (SELECT count(DISTINCT category) AS n_categories FROM assignments),
  (SELECT count(DISTINCT doc_id) AS n_shared_docs FROM doc_terms WHERE doc_id IN (SELECT doc_id FROM assignments))
"""

CORPUS_DUPLICATE_AUDIT_SQL = CORPUS_VIEWS + """
SELECT 'assignments' AS relation, (SELECT count(*) FROM assignments) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM assignments)) AS n_distinct
UNION ALL SELECT 'doc_terms', (SELECT count(*) FROM doc_terms), (SELECT count(*) FROM (SELECT DISTINCT * FROM doc_terms))
UNION ALL SELECT 'stems', (SELECT count(*) FROM stems), (SELECT count(*) FROM (SELECT DISTINCT * FROM stems))
"""

CORPUS_LINE_REJECTS_SQL = CORPUS_VIEWS + """
SELECT 'topic_lines' AS source, file_name, line_no, line, 'too_few_fields' AS reason FROM topic_fields WHERE len(f) = 1
UNION ALL
SELECT 'vector_lines', file_name, line_no, line, 'empty_term' FROM vector_fields
WHERE len(f) >= 1 AND len(list_filter(f[2:], lambda t: regexp_full_match(t, ':+'))) > 0
UNION ALL
SELECT 'stem_lines', file_name, line_no, line, 'too_few_fields' FROM stem_fields WHERE len(f) = 1
"""

QRELS_RELEVANCE_AUDIT_SQL = CORPUS_VIEWS + """
SELECT f[3] AS relevance, count(*) AS n_rows FROM topic_fields WHERE len(f) >= 2 GROUP BY 1
"""

VECTOR_FILE_STATS_SQL = CORPUS_VIEWS + """
, cls AS (
  SELECT file_name, line, f,
         len(f) = 0 AS blank,
         len(f) >= 1 AND len(list_filter(f[2:], lambda t: regexp_full_match(t, ':+'))) > 0 AS rejected
  FROM vector_fields
)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE blank) AS n_blank,
       count(*) FILTER (WHERE rejected) AS n_rejected,
       count(DISTINCT f[1]) FILTER (WHERE NOT blank AND NOT rejected) AS n_docs,
       coalesce(sum(len(f) - 1) FILTER (WHERE NOT blank AND NOT rejected), 0)::BIGINT AS n_tokens,
       coalesce(max(len(f) - 1) FILTER (WHERE NOT blank AND NOT rejected), 0)::BIGINT AS max_tokens,
       max(length(line))::BIGINT AS max_chars
FROM cls GROUP BY file_name
"""

DOCUMENT_PROFILES_SQL = CORPUS_VIEWS + """
, a AS (SELECT doc_id, list_sort(list(DISTINCT category)) AS categories FROM assignments GROUP BY doc_id)
, l AS (SELECT doc_id, count(*) AS n_vector_lines, list_sort(list(DISTINCT file_name)) AS files FROM vec GROUP BY doc_id)
, t AS (SELECT doc_id, count(DISTINCT term_id) AS n_terms FROM doc_terms GROUP BY doc_id)
SELECT coalesce(a.doc_id, l.doc_id) AS doc_id,
       coalesce(a.categories, []::VARCHAR[]) AS categories,
       coalesce(t.n_terms, 0)::BIGINT AS n_terms,
       coalesce(l.n_vector_lines, 0)::BIGINT AS n_vector_lines,
       coalesce(l.files, []::VARCHAR[]) AS files
FROM a FULL JOIN l ON a.doc_id = l.doc_id
LEFT JOIN t ON t.doc_id = coalesce(a.doc_id, l.doc_id)
"""

CATEGORY_TERM_CENTROIDS_SQL = CORPUS_VIEWS + """
, first_line AS (
  SELECT doc_id, arg_min(tokens, (file_name, line_no)) AS tokens FROM vec GROUP BY doc_id
), weights AS (
  SELECT doc_id, split_part(tok, ':', 1) AS term_id,
         coalesce(CASE WHEN position(':' IN tok) > 0 THEN TRY_CAST(substr(tok, position(':' IN tok) + 1) AS DOUBLE) END, 0.0) AS weight
  FROM (SELECT doc_id, unnest(tokens) AS tok FROM first_line)
), cats AS (
  SELECT * FROM d_cats WHERE doc_id IN (SELECT doc_id FROM vec)
), n AS (SELECT category, count(*) AS n_docs FROM cats GROUP BY ALL)
SELECT category, term_id, any_value(n.n_docs) AS n_docs, sum(weight) / any_value(n.n_docs) AS mean_weight
FROM weights JOIN cats USING (doc_id) JOIN n USING (category)
GROUP BY category, term_id
HAVING sum(weight) / any_value(n.n_docs) > 0
"""

READ_JACCARD_REPORT_SQL = TERM_CATEGORY_JACCARD_SQL

INCREMENTAL_TERM_DOC_COUNTS_SQL = TERM_DOC_COUNTS_SQL

CATEGORY_HIERARCHY_SQL = CORPUS_VIEWS + """
, sizes AS (SELECT category, count(*) AS n FROM d_cats GROUP BY ALL
), shared AS (
  SELECT a.category, b.category AS parent, count(*) AS n_shared
  FROM d_cats a JOIN d_cats b USING (doc_id) WHERE a.category <> b.category GROUP BY ALL
)
SELECT s.category, parent, c.n AS n_docs, n_shared
FROM shared s JOIN sizes c ON c.category = s.category JOIN sizes p ON p.category = s.parent
WHERE p.n > c.n AND 100 * n_shared >= 95 * c.n AND c.n >= 5
QUALIFY row_number() OVER (PARTITION BY s.category ORDER BY p.n, parent) = 1
"""

CORPUS_CLEAN_LOAD_SQL = CORPUS_VIEWS + r"""
, first_lines AS (SELECT doc_id, tokens FROM vec QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY file_name, line_no) = 1
), toks AS (SELECT doc_id, unnest(tokens) AS tok FROM first_lines
), read AS (SELECT doc_id, split_part(tok, ':', 1) AS term_id, regexp_replace(tok, '^[^:]*:?', '') AS w FROM toks)
SELECT doc_id, term_id,
       max(CASE WHEN regexp_full_match(w, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(w AS DOUBLE) ELSE 0 END) AS weight
FROM read GROUP BY ALL
"""
