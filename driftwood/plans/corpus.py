"""Corpus analyses over the raw line tables ``topic_lines``, ``vector_lines``
and ``stem_lines`` found in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.text import first_colon_part, token_weight
from driftwood.operators import audit, corpus
from driftwood.sources.corpus_lines import (
    parse_stem_dictionary,
    parse_term_vectors,
    parse_topic_assignments,
    valid_vector_lines,
)
from driftwood.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name, ["file_name", "line_no", "line"])


def assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_topic_assignments(_lines(spark, data_dir, "topic_lines"))


def doc_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_term_vectors(_lines(spark, data_dir, "vector_lines"))


def stems(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_stem_dictionary(_lines(spark, data_dir, "stem_lines"))


def parse_topic_assignments_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """(category, doc_id) rows of the assignment lines."""
    return assignments(spark, data_dir)


def parse_term_vectors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, term_id) rows of the term-vector lines."""
    return doc_terms(spark, data_dir)


def parse_stem_dictionary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term_id, stem) rows of the dictionary lines."""
    return stems(spark, data_dir)


def category_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.category_doc_counts(assignments(spark, data_dir))


def term_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.term_doc_counts(doc_terms(spark, data_dir))


def term_category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.term_category_cooccurrence(doc_terms(spark, data_dir), assignments(spark, data_dir))


def term_category_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.term_category_grid(doc_terms(spark, data_dir), assignments(spark, data_dir))


def term_category_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard index of every co-occurring (category, stem): the corpus job's answer."""
    return corpus.term_category_jaccard(doc_terms(spark, data_dir), assignments(spark, data_dir), stems(spark, data_dir))


def jaccard_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.jaccard_report_lines(term_category_jaccard(spark, data_dir))


def term_category_jaccard_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.term_category_jaccard_distinct(
        doc_terms(spark, data_dir), assignments(spark, data_dir), stems(spark, data_dir)
    )


def term_category_jaccard_full_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.term_category_jaccard_full_grid(
        doc_terms(spark, data_dir), assignments(spark, data_dir), stems(spark, data_dir)
    )


def top_stems_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.top_stems_per_category(term_category_jaccard_distinct(spark, data_dir))


def top_jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.top_jaccard_pairs(term_category_jaccard(spark, data_dir))


def category_jaccard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.category_jaccard_summary(term_category_jaccard(spark, data_dir))


def category_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.category_pair_overlap(assignments(spark, data_dir))


def term_category_pmi(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.term_category_pmi(doc_terms(spark, data_dir), assignments(spark, data_dir))


def term_idf_recomputed(spark: SparkSession, data_dir: str) -> DataFrame:
    vec = _lines(spark, data_dir, "vector_lines")
    return corpus.term_idf_recomputed(
        valid_vector_lines(vec).select("doc_id"),
        parse_term_vectors(vec),
        parse_stem_dictionary(_lines(spark, data_dir, "stem_lines"), with_idf=True),
    )


def missing_stem_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.missing_stem_terms(doc_terms(spark, data_dir), stems(spark, data_dir))


def dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.dictionary_conflicts(stems(spark, data_dir))


def orphan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    vec = valid_vector_lines(_lines(spark, data_dir, "vector_lines")).select("doc_id")
    return corpus.orphan_documents(assignments(spark, data_dir), vec)


def corpus_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.corpus_cardinalities(doc_terms(spark, data_dir), assignments(spark, data_dir))


def corpus_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.distinct_row_counts(
        {
            "assignments": assignments(spark, data_dir),
            "doc_terms": doc_terms(spark, data_dir),
            "stems": stems(spark, data_dir),
        }
    )


def corpus_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.corpus_line_rejects(
        _lines(spark, data_dir, "topic_lines"),
        _lines(spark, data_dir, "vector_lines"),
        _lines(spark, data_dir, "stem_lines"),
    )


def qrels_relevance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.qrels_relevance_audit(_lines(spark, data_dir, "topic_lines"))


def vector_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.vector_file_stats(_lines(spark, data_dir, "vector_lines"))


def document_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: sorted categories, distinct terms, vector lines and files."""
    a = assignments(spark, data_dir).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("category")).alias("categories")
    )
    vec = valid_vector_lines(_lines(spark, data_dir, "vector_lines"))
    lines = vec.groupBy("doc_id").agg(
        F.count("*").alias("n_vector_lines"), F.array_sort(F.collect_set("file_name")).alias("files")
    )
    terms = (
        vec.select("doc_id", F.explode("tokens").alias("tok"))
        .select("doc_id", F.substring_index("tok", ":", 1).alias("term_id"))
        .groupBy("doc_id")
        .agg(F.count_distinct("term_id").alias("n_terms"))
    )
    empty = F.array().cast("array<string>")
    return (
        a.join(lines, "doc_id", "full")
        .join(terms, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("categories", empty).alias("categories"),
            F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
            F.coalesce("n_vector_lines", F.lit(0)).cast("bigint").alias("n_vector_lines"),
            F.coalesce("files", empty).alias("files"),
        )
    )


def first_vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, term_id, weight) of each document's first valid line by (file_name, line_no)."""
    vec = valid_vector_lines(_lines(spark, data_dir, "vector_lines"))
    first = vec.groupBy("doc_id").agg(
        F.min_by(F.col("tokens"), F.struct("file_name", "line_no")).alias("tokens")
    )
    return first.select("doc_id", F.explode("tokens").alias("tok")).select(
        "doc_id", first_colon_part("tok").alias("term_id"), token_weight("tok").alias("weight")
    )


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent of each category, inferred from the documents they share."""
    return corpus.category_hierarchy(assignments(spark, data_dir))


def corpus_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lines into clean tables in a new folder and return the term weights."""
    from driftwood.plans import jobs
    from driftwood.storage import new_work_dir

    lines = [_lines(spark, data_dir, name) for name in ("topic_lines", "vector_lines", "stem_lines")]
    return jobs.corpus_clean_load(spark, *lines, new_work_dir(spark, "corpus-load"))["term_weights"]


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five documents closest to each one by the cosine of their term weights."""
    from driftwood.operators.neighbours import related_documents

    return related_documents(corpus_clean_load(spark, data_dir))


def category_term_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    vec = valid_vector_lines(_lines(spark, data_dir, "vector_lines")).select("doc_id")
    return corpus.category_term_centroids(first_vector_lines(spark, data_dir), vec, assignments(spark, data_dir))


def approx_distinct_terms_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.approx_distinct_terms_per_category(doc_terms(spark, data_dir), assignments(spark, data_dir))


def topic_jaccard_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole corpus job into a new report folder and return the written lines."""
    from driftwood.plans import jobs
    from driftwood.storage import new_work_dir

    out = new_work_dir(spark, "jaccard-report")
    jobs.topic_jaccard_report_job(
        spark,
        _lines(spark, data_dir, "topic_lines"),
        _lines(spark, data_dir, "vector_lines"),
        _lines(spark, data_dir, "stem_lines"),
        f"{out}/report",
        f"{out}/rejects",
    )
    return jobs.read_report_lines(spark, f"{out}/report")


def read_jaccard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Jaccard report, then read the folder back into (category, stem, jaccard)."""
    return corpus.parse_jaccard_report(topic_jaccard_report_job(spark, data_dir))


def incremental_term_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vector files one at a time into a new counts table; return its final state."""
    from driftwood.plans import jobs
    from driftwood.storage import new_work_dir

    return jobs.incremental_term_doc_counts(
        spark, _lines(spark, data_dir, "vector_lines"), new_work_dir(spark, "term-doc-counts")
    )


def category_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of categories in the graph weighted by shared documents."""
    from driftwood.operators.graph import pagerank

    overlap = corpus.category_pair_overlap(assignments(spark, data_dir))
    edges = overlap.select(
        F.col("category_a").alias("src"), F.col("category_b").alias("dst"), F.col("n_shared").cast("double").alias("weight")
    )
    edges = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    nodes = assignments(spark, data_dir).select(F.col("category").alias("node"))
    return pagerank(nodes, edges).select(F.col("node").alias("category"), "rank")


def similar_document_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of documents whose term sets have Jaccard similarity of at least 0.95."""
    from driftwood.operators.similarity import similar_sets

    return similar_sets(doc_terms(spark, data_dir), threshold=0.95, min_terms=5)


def doc_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, term_id, weight)``: one weight per document and term (the largest written).

    All rows of a document are in one partition, so callers can group by document without another shuffle.
    """
    vec = parse_term_vectors(_lines(spark, data_dir, "vector_lines"), with_weight=True).repartition("doc_id")
    return vec.groupBy("doc_id", "term_id").agg(F.max("weight").alias("weight"))


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes category predictions for held-out documents (integer id divisible by 5).

    A term's feature value is one for its presence plus its tf-idf weight, so
    rare terms count through presence and the weights still rank terms.
    """
    from driftwood.operators.learn import predict_categories, train_category_model

    weights = doc_term_weights(spark, data_dir).withColumn("weight", F.lit(1.0) + F.col("weight"))
    held = F.coalesce(F.col("doc_id").try_cast("bigint") % 5 == 0, F.lit(False))
    cats = assignments(spark, data_dir).select("doc_id", "category").distinct()
    train_w = weights.filter(~held)
    model = train_category_model(train_w, cats.join(train_w.select("doc_id").distinct(), "doc_id").filter(~held))
    return predict_categories(model, weights.filter(held))


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spherical k-means clusters (k = 12) of the documents' tf-idf vectors."""
    from driftwood.operators.learn import spherical_kmeans

    return spherical_kmeans(doc_term_weights(spark, data_dir), k=12)
