"""Steps that must not put a growing input into one task, or read it once per part."""

import re

from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from driftwood.operators import audit, common, harbours, learn, positions, similarity
from driftwood.plans import jobs
from driftwood.sources.position_log import POSITION_COLUMNS, read_position_files


def _log(spark, n):
    return spark.range(n).select(*((F.col("id") % (n // 2)).cast("string").alias(c) for c in POSITION_COLUMNS)).coalesce(1)


def test_distinct_log_rows_are_found_in_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 100)
    kept = positions.dedup_rows(_log(spark, 1000))
    assert kept.count() == 500
    assert max(map(len, kept.rdd.glom().collect())) < 150


def test_duplicate_audit_counts_in_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 100)
    audited = audit.position_log_duplicate_audit(_log(spark, 1000))
    assert {tuple(r) for r in audited.collect()} == {("all_columns", 1000, 500), ("mmsi_station", 1000, 500)}
    assert "REPARTITION_BY_NUM" in audited._jdf.queryExecution().toString()


def test_status_training_is_dealt_evenly(spark, monkeypatch):
    parts, fit = [], Pipeline.fit
    monkeypatch.setattr(common, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(Pipeline, "fit", lambda self, df: parts.append(df.rdd.getNumPartitions()) or fit(self, df))
    rows = spark.range(1000).select((F.col("id") % 2 * 5).cast("int").alias("status"), (F.col("id") % 2 * 9.0).alias("sog"), F.lit(1.0).alias("cog"), F.lit(None).cast("int").alias("heading"))
    got = learn.status_classifier(rows.coalesce(1), rows)
    assert parts == [10] and got.filter("predicted = status").count() == 1000


def test_headers_are_joined_without_a_shuffle_by_file(spark, scratch):
    spark.createDataFrame([("1",) * 9], ", ".join(f"{c} string" for c in POSITION_COLUMNS)).write.option("header", True).csv(f"{scratch}/log")
    plan = read_position_files(spark, f"{scratch}/log")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_incremental_counts_parse_every_line_once(spark, scratch):
    parsed = spark.sparkContext.accumulator(0)
    see = F.udf(lambda line: parsed.add(1) or line, "string").asNondeterministic()
    lines = spark.createDataFrame([(f"{i % 5}.dat", i, f"{i} a:1 b:1") for i in range(20)], "file_name string, line_no long, line string")
    got = jobs.incremental_term_doc_counts(spark, lines.withColumn("line", see("line")), f"{scratch}/counts")
    assert {tuple(r) for r in got.collect()} == {("a", 20), ("b", 20)}
    assert parsed.value == 20


def test_clustering_keeps_one_row_per_document(spark, monkeypatch):
    rows = [(f"d{i}", f"t{i % 2}{j}", 1.0) for i in range(20) for j in range(10)]
    vectors, kept = spark.createDataFrame(rows, "doc_id string, term_id string, weight double"), []
    checkpoint = type(vectors).checkpoint
    monkeypatch.setattr(type(vectors), "checkpoint", lambda df, **options: kept.append(checkpoint(df, **options)) or kept[-1])
    assert learn.spherical_kmeans(vectors, k=3).count() == 20
    assert kept[0].count() == 20


def _shuffles(df, column):
    """The columns of every shuffle by ``column`` and others."""
    return re.findall(rf"hashpartitioning\(({column}#[^)]*), \d+\)", df._jdf.queryExecution().executedPlan().toString())


def test_category_scores_are_summed_where_the_documents_are(spark):
    rows = [(f"d{i}", f"t{(i + j) % 9}", 1.0) for i in range(20) for j in range(3)]
    weights = spark.createDataFrame(rows, "doc_id string, term_id string, weight double").repartition("doc_id")
    categories = spark.createDataFrame([(f"d{i}", f"c{i % 4}") for i in range(20)], "doc_id string, category string")
    scored = learn.predict_categories(learn.train_category_model(weights, categories), weights)
    assert scored.count() == 20
    assert all("," not in columns for columns in _shuffles(scored, "doc_id"))


def test_only_alike_sets_become_candidates(spark, monkeypatch):
    # All sets of a group share their two rarest terms, but only the last two sets are alike.
    sets = {f"d{i}": {f"rare{i % 5}", f"scarce{i % 5}"} | {f"t{(7 * i + j * j) % 40}" for j in range(30)} for i in range(50)}
    sets["x"] = {f"t{j}" for j in range(40)}
    sets["y"] = sets["x"] | {"rare0"}
    kept, keep = {}, similarity._kept
    monkeypatch.setattr(similarity, "_kept", lambda df, folder: kept.setdefault(folder.rsplit("/", 1)[1], keep(df, folder)))
    rows = [(d, t) for d, terms in sets.items() for t in terms]
    got = similarity.similar_sets(spark.createDataFrame(rows, "doc_id string, term_id string")).collect()
    alike = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.95 * len(sets[a] | sets[b])}
    assert {(r.doc_a, r.doc_b) for r in got} == alike and ("x", "y") in alike
    assert kept["documents"].count() == len(sets)
    assert kept["candidates"].count() <= len(alike) + 5


def test_points_under_way_are_not_shuffled_by_time(spark):
    points = spark.sql("SELECT 1L AS mmsi, timestamp_seconds(id * 600) AS event_time, 1D AS longitude, 2D AS latitude FROM range(60)")
    calls = spark.sql("SELECT 1L AS mmsi, timestamp_seconds(a) AS arrival, timestamp_seconds(a + 3000) AS departure FROM VALUES (0), (30000) AS t(a)")
    sailed = harbours.underway(points, calls)
    assert sailed.count() == 49 and sailed.filter("ended").count() == 1
    assert not any("event_time" in columns for columns in _shuffles(sailed, "mmsi"))
