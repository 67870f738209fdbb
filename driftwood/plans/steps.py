"""The single relational steps the analyses are built from, each run on whole tables.

They show each building block on its own: projections, filters, joins,
aggregations, sorts and the column functions, applied to the position log
and the parsed corpus.  Each takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions import text, values
from driftwood.operators import corpus, vessels
from driftwood.plans import corpus as corpus_plans
from driftwood.plans.vessels import position_log
from driftwood.sources.corpus_lines import VALID, classify_vector_lines


def _vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_vector_lines(corpus_plans._lines(spark, data_dir, "vector_lines")).filter(F.col("status") == VALID)


# Projections, filters and predicates


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep and reorder fields: (status, mmsi, station)."""
    return position_log(spark, data_dir).select("status", "mmsi", "station")


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the position text to every report."""
    return position_log(spark, data_dir).withColumn("tracked_position", values.position_key("longitude", "latitude"))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the coordinate columns."""
    return position_log(spark, data_dir).drop("longitude", "latitude")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename speed and course; a name that is not present is ignored."""
    return position_log(spark, data_dir).withColumnsRenamed(
        {"speedoverground": "sog", "courseoverground": "cog", "count": "n"}
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with mmsi, station and timestamp text."""
    ais = position_log(spark, data_dir)
    return ais.filter(F.col("mmsi").isNotNull() & F.col("station").isNotNull() & F.col("timestamp").isNotNull())


def filter_any_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports received by station 8006 or 10003 (text equality)."""
    return position_log(spark, data_dir).filter(F.col("station").isin("8006", "10003"))


def filter_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vessel-days heard by more than one station (a filter on an aggregate)."""
    ais = position_log(spark, data_dir).filter(F.col("timestamp").isNotNull())
    return (
        ais.groupBy("mmsi", values.to_day("timestamp").alias("date"))
        .agg(F.count_distinct("station").alias("n_stations"))
        .filter(F.col("n_stations") > 1)
    )


# Joins


def join_on_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Many-to-many join of term rows and category rows on the document id."""
    return corpus_plans.doc_terms(spark, data_dir).join(corpus_plans.assignments(spark, data_dir), "doc_id")


def join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term document counts with each dictionary stem attached; a miss drops the term."""
    return corpus.term_doc_counts(corpus_plans.doc_terms(spark, data_dir)).join(corpus_plans.stems(spark, data_dir), "term_id")


def join_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-occurrence over rows beside co-occurrence over distinct rows, joined on (term, category)."""
    terms, cats = corpus_plans.doc_terms(spark, data_dir), corpus_plans.assignments(spark, data_dir)
    rows = corpus.term_category_cooccurrence(terms, cats)
    sets = corpus.term_category_cooccurrence(terms.distinct(), cats.distinct()).withColumnRenamed("n_both", "n_docs")
    return rows.join(sets, ["term_id", "category"])


def join_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct term with every distinct category."""
    return corpus_plans.term_category_grid(spark, data_dir)


def join_using_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reports of vessels that both stations received on one day."""
    ais = position_log(spark, data_dir)
    qualifying = vessels.dual_station_vessel_days(ais).filter(F.col("mmsi").isNotNull()).select("mmsi")
    return ais.join(qualifying, "mmsi", "left_semi").select(*ais.columns)


# Aggregations


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per (station, status), NULL keys included."""
    return position_log(spark, data_dir).groupBy("station", "status").agg(F.count("*").alias("n"))


def collect_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's category rows as a sorted list (repeats kept), joined by spaces."""
    return (
        corpus_plans.assignments(spark, data_dir)
        .groupBy("doc_id")
        .agg(F.array_join(F.array_sort(F.collect_list("category")), " ").alias("categories"))
    )


def count_distinct_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vessel texts per station."""
    return position_log(spark, data_dir).groupBy("station").agg(F.count_distinct("mmsi").alias("n_vessels"))


def distinct_set_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the set of stations per vessel."""
    return position_log(spark, data_dir).groupBy("mmsi").agg(F.size(F.collect_set("station")).alias("n_stations"))


def avg_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 32-bit speed per station; NULLs skipped, all-NULL gives NULL."""
    return position_log(spark, data_dir).groupBy("station").agg(
        F.avg(values.cast_float("speedoverground")).alias("avg_sog")
    )


def group_by_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per station and computed day; the NULL day is a group of its own."""
    return position_log(spark, data_dir).groupBy("station", values.to_day("timestamp").alias("date")).agg(
        F.count("*").alias("n")
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of reports."""
    return position_log(spark, data_dir).agg(F.count("*").alias("n_rows"))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (mmsi, station) pairs."""
    return position_log(spark, data_dir).select("mmsi", "station").distinct()


# Sorts, limits and top-k


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations by report count, largest first (ties by station)."""
    counts = position_log(spark, data_dir).groupBy("station").agg(F.count("*").alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("station").asc_nulls_first())


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vessels with most reports, ties by smallest mmsi text."""
    counts = position_log(spark, data_dir).groupBy("mmsi").agg(F.count("*").alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("mmsi").asc_nulls_first()).limit(5)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 reports in a total order over all columns (repeatable)."""
    ais = position_log(spark, data_dir)
    return ais.orderBy(*[F.col(c).asc_nulls_first() for c in ais.columns]).limit(20)


# Scalar, array and row-generating functions


def split_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each vector line, rejoined with single spaces."""
    lines = corpus_plans._lines(spark, data_dir, "vector_lines")
    toks = text.split_whitespace("line")
    return lines.select("file_name", "line_no", F.size(toks).alias("n_tokens"), F.array_join(toks, " ").alias("tokens"))


def split_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector token with the text before its first colon."""
    v = _vector_lines(spark, data_dir).select("file_name", "line_no", F.explode("tokens").alias("token"))
    return v.select("file_name", "line_no", "token", text.first_colon_part("token").alias("term_id"))


def array_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector line: the first field, the number of later fields and the last one."""
    lines = corpus_plans._lines(spark, data_dir, "vector_lines")
    f = text.split_whitespace("line")
    tail = F.slice(f, 2, F.greatest(F.size(f) - 1, F.lit(0)))
    return lines.select(
        "file_name", "line_no", F.get(f, 0).alias("head"), F.size(tail).alias("n_tail"), F.get(tail, F.size(tail) - 1).alias("last")
    )


def array_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid vector line, its term ids (tokens mapped to their id), joined by spaces."""
    v = _vector_lines(spark, data_dir)
    return v.select("file_name", "line_no", F.array_join(F.transform("tokens", text.first_colon_part), " ").alias("term_ids"))


def explode_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every valid vector line."""
    return _vector_lines(spark, data_dir).select("doc_id", F.explode("tokens").alias("token"))


def explode_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (term, category) pair of a document, from two arrays in one row: a line's terms and the document's categories."""
    lines = _vector_lines(spark, data_dir).select("doc_id", F.transform("tokens", text.first_colon_part).alias("terms"))
    held = corpus_plans.assignments(spark, data_dir).groupBy("doc_id").agg(F.collect_list("category").alias("categories"))
    paired = lines.join(held, "doc_id").select("doc_id", "categories", F.explode("terms").alias("term_id"))
    return paired.select("doc_id", "term_id", F.explode("categories").alias("category"))


def position_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position text of each report (NULL parts skipped)."""
    return position_log(spark, data_dir).select("longitude", "latitude", values.position_key("longitude", "latitude").alias("position"))


def to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar day of each timestamp text, NULL when unreadable."""
    return position_log(spark, data_dir).select("timestamp", values.to_day("timestamp").alias("date"))


def cast_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed text read as a 32-bit float, NULL when unreadable."""
    return position_log(spark, data_dir).select("speedoverground", values.cast_float("speedoverground").alias("sog"))


def abs_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """32-bit |heading - course| of each report."""
    ais = position_log(spark, data_dir)
    dev = values.abs_difference(values.cast_float("heading"), values.cast_float("courseoverground"))
    return ais.select("heading", "courseoverground", dev.alias("deviation"))


def guarded_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard index per (term, category) before stems are attached, 0.0 on a zero denominator."""
    terms, cats = corpus_plans.doc_terms(spark, data_dir), corpus_plans.assignments(spark, data_dir)
    cooc = corpus.term_category_cooccurrence(terms, cats)
    return (
        cooc.join(corpus.term_doc_counts(terms), "term_id")
        .join(corpus.category_doc_counts(cats), "category")
        .select("term_id", "category", values.guarded_ratio("n_both", "n_term", "n_category").alias("jaccard"))
    )


def format_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-occurrence rows formatted as ``<term>;<category>;<count>`` text."""
    cooc = corpus_plans.term_category_cooccurrence(spark, data_dir)
    return cooc.select(F.format_string("<%s>;<%s>;<%s>", "term_id", "category", "n_both").alias("line"))


# Sinks


def write_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Jaccard report lines into a new folder and read the folder back."""
    from driftwood.sources.files import write_text_report as write_report
    from driftwood.storage import new_work_dir

    folder = new_work_dir(spark, "report-lines")
    write_report(corpus_plans.jaccard_report_lines(spark, data_dir).withColumnRenamed("line", "value"), folder)
    return spark.read.text(folder).withColumnRenamed("value", "line")


def write_csv_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the station-day answer twice into one folder and read the CSV text back."""
    from driftwood.sources.files import write_csv_overwrite as write_csv
    from driftwood.storage import new_work_dir

    folder = new_work_dir(spark, "answer-csv")
    answer = vessels.station_daily_positions(position_log(spark, data_dir))
    write_csv(answer, folder)
    write_csv(answer, folder)
    return spark.read.schema("station string, date string, unique_tracked_pos string").csv(folder)
