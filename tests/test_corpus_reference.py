"""Corpus analyses against their reference SQL on the sf0.01 tables."""

import pytest

from driftwood.plans import corpus as plans
from driftwood.plans import corpus_sql as sql
from tests.compare import assert_same, duck

CASES = [
    ("parse_topic_assignments_table", sql.PARSE_TOPIC_ASSIGNMENTS_SQL),
    ("parse_term_vectors_table", sql.PARSE_TERM_VECTORS_SQL),
    ("parse_stem_dictionary_table", sql.PARSE_STEM_DICTIONARY_SQL),
    ("category_doc_counts", sql.CATEGORY_DOC_COUNTS_SQL),
    ("term_doc_counts", sql.TERM_DOC_COUNTS_SQL),
    ("term_category_cooccurrence", sql.TERM_CATEGORY_COOCCURRENCE_SQL),
    ("term_category_grid", sql.TERM_CATEGORY_GRID_SQL),
    ("term_category_jaccard", sql.TERM_CATEGORY_JACCARD_SQL),
    ("term_category_jaccard_distinct", sql.TERM_CATEGORY_JACCARD_DISTINCT_SQL),
    ("term_category_jaccard_full_grid", sql.TERM_CATEGORY_JACCARD_FULL_GRID_SQL),
    ("top_stems_per_category", sql.TOP_STEMS_PER_CATEGORY_SQL),
    ("top_jaccard_pairs", sql.TOP_JACCARD_PAIRS_SQL),
    ("category_jaccard_summary", sql.CATEGORY_JACCARD_SUMMARY_SQL),
    ("category_pair_overlap", sql.CATEGORY_PAIR_OVERLAP_SQL),
    ("term_category_pmi", sql.TERM_CATEGORY_PMI_SQL),
    ("term_idf_recomputed", sql.TERM_IDF_RECOMPUTED_SQL),
    ("missing_stem_terms", sql.MISSING_STEM_TERMS_SQL),
    ("dictionary_conflicts", sql.DICTIONARY_CONFLICTS_SQL),
    ("orphan_documents", sql.ORPHAN_DOCUMENTS_SQL),
    ("corpus_cardinalities", sql.CORPUS_CARDINALITIES_SQL),
    ("corpus_duplicate_audit", sql.CORPUS_DUPLICATE_AUDIT_SQL),
    ("corpus_line_rejects", sql.CORPUS_LINE_REJECTS_SQL),
    ("qrels_relevance_audit", sql.QRELS_RELEVANCE_AUDIT_SQL),
    ("vector_file_stats", sql.VECTOR_FILE_STATS_SQL),
    ("document_profiles", sql.DOCUMENT_PROFILES_SQL),
    ("category_term_centroids", sql.CATEGORY_TERM_CENTROIDS_SQL),
    ("category_hierarchy", sql.CATEGORY_HIERARCHY_SQL),
    ("corpus_clean_load", sql.CORPUS_CLEAN_LOAD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, statement):
    data_dir = f"{data_root}/{folder}"
    df = getattr(plans, name)(spark, data_dir)
    assert_same(df, duck(data_dir), statement)
