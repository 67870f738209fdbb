"""Jobs that read inputs and write tables or report folders.

They are written to be rerun safely: report and load folders are created new
(a rerun into an existing one fails and leaves it untouched), the vessel
answer folders are replaced whole as their users expect, per-day upserts
rewrite only the day's partition of the table they maintain from a
checkpointed merge, and incremental loads add version folders that record
which inputs they have taken.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from hashlib import md5
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.text import first_colon_part
from driftwood.functions.values import scientific_value
from driftwood.operators import corpus, forecast, harbours, vessels
from driftwood.operators.positions import rejected_rows, typed_rows, validate_positions
from driftwood.operators.tracks import merge_latest_positions, vessel_latest_position
from driftwood.sources.corpus_lines import (
    BLANK,
    VALID,
    classify_topic_lines,
    classify_vector_lines,
    parse_stem_dictionary,
    parse_term_vectors,
    parse_topic_assignments,
    valid_vector_lines,
)
from driftwood.sources.files import write_csv_overwrite, write_text_report
from driftwood.sources.position_log import read_position_csv
from driftwood.storage import complete_batches, new_work_dir, read_latest_batch, subfolders, write_batch


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _line_rejects(source: str, classified: DataFrame) -> DataFrame:
    return classified.filter(~F.col("status").isin(BLANK, VALID)).select(
        F.lit(source).alias("source"), "file_name", "line_no", "line", F.col("status").alias("reason")
    )


def topic_jaccard_report_job(
    spark: SparkSession,
    topic_lines: DataFrame,
    vector_lines: DataFrame,
    stem_lines: DataFrame,
    report_dir: str,
    rejects_dir: str,
) -> None:
    """Score every co-occurring (category, stem) and write ``<c>;<s>;<j>`` report lines.

    Malformed lines are written to ``rejects_dir`` with file, line number and
    reason and count nowhere.  The report goes into the new folder
    ``report_dir``; if it exists the job fails before writing anything.
    """
    if _path_exists(spark, report_dir):
        raise FileExistsError(f"report folder already exists: {report_dir}")
    rejects = (
        _line_rejects("topic_lines", classify_topic_lines(topic_lines))
        .unionByName(_line_rejects("vector_lines", classify_vector_lines(vector_lines)))
        .unionByName(_line_rejects("stem_lines", classify_topic_lines(stem_lines)))
    )
    rejects.write.mode("errorifexists").parquet(rejects_dir)
    scores = corpus.term_category_jaccard(
        parse_term_vectors(vector_lines), parse_topic_assignments(topic_lines), parse_stem_dictionary(stem_lines)
    )
    write_text_report(corpus.jaccard_report_lines(scores).withColumnRenamed("line", "value"), report_dir)


def corpus_clean_load(
    spark: SparkSession, topic_lines: DataFrame, vector_lines: DataFrame, stem_lines: DataFrame, out_dir: str
) -> dict[str, DataFrame]:
    """Load the raw lines into three clean tables and a quarantine; return the tables by name.

    ``term_weights`` has one row per document and term.  Of several valid
    lines of one document only the first by (file, line number) counts, even
    one without terms.  A term named again on its line keeps the largest weight; a missing or
    unreadable weight is 0.  ``assignments`` and ``stems`` hold distinct rows.
    ``quarantine`` has the rejected lines unchanged, with their reason.  All
    are new folders under ``out_dir``; existing ones are refused.
    """
    valid = classify_vector_lines(vector_lines).filter(F.col("status") == VALID)
    first = valid.groupBy("doc_id").agg(F.min_by("tokens", F.struct("file_name", "line_no")).alias("tokens"))
    terms = first.select("doc_id", F.explode("tokens").alias("token"))
    weight = F.coalesce(scientific_value(F.regexp_replace("token", "^[^:]*:?", "")), F.lit(0.0))
    terms = terms.select("doc_id", first_colon_part("token").alias("term_id"), weight.alias("weight"))
    tables = {
        "term_weights": terms.groupBy("doc_id", "term_id").agg(F.max("weight").alias("weight")),
        "assignments": parse_topic_assignments(topic_lines).distinct(),
        "stems": parse_stem_dictionary(stem_lines).distinct(),
        "quarantine": _line_rejects("topic_lines", classify_topic_lines(topic_lines))
        .unionByName(_line_rejects("vector_lines", classify_vector_lines(vector_lines)))
        .unionByName(_line_rejects("stem_lines", classify_topic_lines(stem_lines))),
    }
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    return {name: spark.read.schema(table.schema).parquet(f"{out_dir}/{name}") for name, table in tables.items()}


def read_report_lines(spark: SparkSession, report_dir: str) -> DataFrame:
    """The lines of a written report folder as ``line``."""
    return spark.read.text(report_dir).withColumnRenamed("value", "line")


VESSEL_ANSWERS = ("q1_station_daily_positions", "q2_most_tracked_vessel", "q3_dual_station_avg_sog",
                  "q4_station_heading_deviation", "q5_top_statuses")


def vessel_questions_job(
    spark: SparkSession,
    log_path: str,
    answers_dir: str,
    stations: Sequence[str] = vessels.DEFAULT_STATIONS,
) -> DataFrame:
    """Answer the five vessel questions from a CSV log and write each as headerless CSV.

    Every answer folder under ``answers_dir`` is replaced whole, so a rerun
    after a stop at any point leaves the same five folders.  Returns the
    heading-deviation answer.
    """
    ais = read_position_csv(spark, log_path)
    answers = {
        "q1_station_daily_positions": vessels.station_daily_positions(ais),
        "q2_most_tracked_vessel": vessels.most_tracked_vessel(ais),
        "q3_dual_station_avg_sog": vessels.dual_station_avg_sog(ais, stations),
        "q4_station_heading_deviation": vessels.station_heading_deviation(ais),
        "q5_top_statuses": vessels.top_statuses(ais),
    }
    for name, df in answers.items():
        write_csv_overwrite(df, f"{answers_dir}/{name}")
    return answers["q4_station_heading_deviation"]


def position_log_clean_load(spark: SparkSession, ais: DataFrame, out_dir: str) -> tuple[str, str]:
    """Validate the log, write typed rows by ``event_date`` and rejects with reasons.

    Returns the typed table and quarantine paths, both new folders under
    ``out_dir``; the job refuses to write where a table already exists.
    The log is read once for either table; caching it would only spill.  Typed
    rows are range-partitioned on (event_date, mmsi, event_time) before the
    write, so each task writes a contiguous slice of one or two days instead
    of one small file per day.
    """
    validated = validate_positions(ais)
    reports, quarantine = f"{out_dir}/reports", f"{out_dir}/quarantine"
    typed = typed_rows(validated).repartitionByRange("event_date", "mmsi", "event_time")
    typed.write.mode("errorifexists").partitionBy("event_date").parquet(reports)
    rejected_rows(validated).write.mode("errorifexists").parquet(quarantine)
    return reports, quarantine


def harbour_traffic_job(spark: SparkSession, points: DataFrame, areas: DataFrame, out_dir: str) -> DataFrame:
    """Write every port call and each harbour's daily traffic; return the traffic.

    Both tables, ``port_calls`` and ``harbour_traffic`` under ``out_dir``, keep
    each run in a folder of its own, and readers take the latest complete one.
    So a rerun leaves the same tables, and a stopped run leaves the old ones.
    ``points`` are those of :func:`driftwood.operators.harbours.vessel_points`.
    """
    calls = _new_version(spark, harbours.port_calls(points), f"{out_dir}/port_calls")
    return _new_version(spark, harbours.harbour_daily_traffic(calls, areas), f"{out_dir}/harbour_traffic")


def arrival_forecast_job(spark: SparkSession, points: DataFrame, learn_until: str, out_dir: str) -> DataFrame:
    """Learn from voyages that end before ``learn_until`` (UTC), forecast those that start later.

    Under ``out_dir`` each run adds a version to ``voyage_positions`` and
    ``arrival_forecasts``, and keeps its model in ``arrival_models``, to be read
    with :meth:`driftwood.operators.forecast.ArrivalModel.load`.  Returns
    ``(mmsi, event_time, hours_left, predicted_hours)``; without a voyage to
    learn from there is no model, and forecasts are NULL.
    """
    # Both are read several times, and each takes sorting all points by vessel and time.
    work = new_work_dir(spark, "voyages")
    calls = _new_version(spark, harbours.port_calls(points), f"{work}/calls")
    sailed = _new_version(spark, harbours.underway(points, calls), f"{work}/underway")
    positions = forecast.voyage_positions(sailed, calls, harbours.voyages_between(sailed, calls))
    rows = _new_version(spark, positions, f"{out_dir}/voyage_positions")
    cut = F.lit(f"{learn_until}Z").cast("timestamp")
    past, later = rows.filter(F.col("arrival") < cut), rows.filter(F.col("departure") >= cut)
    if past.isEmpty():
        forecasts = later.withColumn("predicted_hours", F.lit(None).cast("double"))
    else:
        model = forecast.learn_arrivals(past)
        model.save(f"{out_dir}/arrival_models/{uuid4().hex}")
        forecasts = model.predict(later)
    return _new_version(spark, forecasts.select("mmsi", "event_time", "hours_left", "predicted_hours"), f"{out_dir}/arrival_forecasts")


def _new_version(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    version = max(complete_batches(spark, table), default=-1) + 1
    write_batch(df, table, version)
    return spark.read.schema(df.schema).parquet(f"{table}/batch_id={version}")


MERGE_KEY = ("mmsi", "event_time", "station")
MERGE_ORDER = ("longitude", "latitude", "sog", "cog", "heading", "status")


def _merge_by_key(rows: DataFrame) -> DataFrame:
    order = F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in MERGE_ORDER])
    cols = [c for c in rows.columns if c not in MERGE_KEY]
    return rows.groupBy(*MERGE_KEY).agg(F.min_by(F.struct(*cols), order).alias("r")).select(
        *MERGE_KEY, *[F.col("r." + c).alias(c) for c in cols]
    )


MERGED_SCHEMA = (
    "mmsi bigint, event_time timestamp, station string, event_date date, longitude double, "
    "latitude double, sog double, cog double, heading int, status int"
)


def upsert_report_batch(spark: SparkSession, table_dir: str, batch: DataFrame, dates: Sequence | None = None) -> None:
    """Upsert typed reports into a table keyed by (mmsi, event_time, station).

    A key's ``event_date`` follows from its time, so only the batch's dates are
    read and merged (smallest row wins, NULLs last).  Each date gets a new
    version beside the old ones, and readers take the newest complete one
    (:func:`read_merged_reports`): a stop halfway loses nothing, and loading a
    batch again, or batches in another order, gives the same table.  Naming
    the batch's ``dates`` saves looking for them.
    """
    batch = batch.select(*MERGE_KEY, "event_date", *MERGE_ORDER)
    if dates is None:
        # One value per calendar day: bounded by the time span, not the row count.
        dates = [r[0] for r in batch.select("event_date").distinct().collect()]
    for day in dates:
        folder = f"{table_dir}/event_date={day}"
        versions = complete_batches(spark, folder)
        rows = batch.filter(F.col("event_date") == F.lit(day))
        if versions:
            rows = rows.unionByName(read_latest_batch(spark, folder, MERGED_SCHEMA))
        write_batch(_merge_by_key(rows), folder, versions[-1] + 1 if versions else 0)


def read_merged_reports(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest complete version of every date of a merged report table."""
    folders = [f"{table_dir}/{name}" for name in subfolders(spark, table_dir) if name.startswith("event_date=")]
    newest = [f"{folder}/batch_id={versions[-1]}" for folder in folders if (versions := complete_batches(spark, folder))]
    return spark.read.schema(MERGED_SCHEMA).parquet(*newest) if newest else spark.createDataFrame([], MERGED_SCHEMA)


LATEST_SCHEMA = (
    "mmsi bigint, event_time timestamp, station string, longitude double, latitude double, "
    "sog double, cog double, heading int, status int, n_reports bigint"
)


def upsert_latest_positions(spark: SparkSession, table_dir: str, reports: DataFrame) -> None:
    """Upsert each vessel's latest report (with its report count) into a table keyed by mmsi.

    Each upsert writes the merged table as a new version folder under
    ``table_dir``; earlier versions stay as they are, and readers take the
    newest complete one (:func:`read_latest_positions`).
    """
    versions = complete_batches(spark, table_dir)
    incoming = vessel_latest_position(reports)
    if versions:
        incoming = merge_latest_positions(read_latest_batch(spark, table_dir, LATEST_SCHEMA), incoming)
    write_batch(incoming, table_dir, (versions[-1] + 1) if versions else 0)


def read_latest_positions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest version of a latest-position table."""
    return read_latest_batch(spark, table_dir, LATEST_SCHEMA)


def incremental_term_doc_counts(
    spark: SparkSession, vector_lines: DataFrame, table_dir: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Merge term document frequencies one vector file at a time into ``table_dir``.

    Each merge writes a new version folder holding the counts and the list of
    files they include, and the folder is complete once its marker exists; a
    file already in the newest complete version is skipped, so a rerun after a
    stop counts nothing twice.  Returns the newest counts.

    The lines are parsed once for all files; each merge then reads only its
    own file's counts.
    """
    if files is None:
        # One name per input file: bounded by the number of files, not their size.
        files = [r[0] for r in vector_lines.select("file_name").distinct().orderBy("file_name").collect()]
    _, loaded = _latest_version(spark, table_dir)
    new = [name for name in files if name not in loaded]
    counted = new_work_dir(spark, "counts-by-file")
    if new:
        terms = valid_vector_lines(vector_lines.filter(F.col("file_name").isin(new))).select(
            F.md5("file_name").alias("file"), F.explode("tokens").alias("token")
        )
        terms = terms.groupBy("file", first_colon_part("token").alias("term_id")).agg(F.count("*").alias("n_term"))
        terms.write.partitionBy("file").parquet(counted)
    for name in new:
        version, loaded = _latest_version(spark, table_dir)
        if name in loaded:
            continue
        counts = spark.read.schema("term_id string, n_term bigint, file string").parquet(counted)
        counts = counts.filter(F.col("file") == md5(name.encode()).hexdigest()).drop("file")
        if version is not None:
            current = spark.read.parquet(f"{table_dir}/v{version:06d}/counts")
            counts = (
                current.unionByName(counts).groupBy("term_id").agg(F.sum("n_term").cast("bigint").alias("n_term"))
            )
        nxt = 0 if version is None else version + 1
        target = f"{table_dir}/v{nxt:06d}"
        counts.write.mode("overwrite").parquet(f"{target}/counts")
        spark.createDataFrame([(json.dumps(sorted(loaded | {name})),)], "files string").coalesce(1).write.mode(
            "overwrite"
        ).text(f"{target}/loaded")
    version, _ = _latest_version(spark, table_dir)
    if version is None:
        return spark.createDataFrame([], "term_id string, n_term bigint")
    return spark.read.parquet(f"{table_dir}/v{version:06d}/counts")


def _latest_version(spark: SparkSession, table_dir: str) -> tuple[int | None, set[str]]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None, set()
    versions = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{name}/loaded/_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name[1:]))
    if not versions:
        return None, set()
    v = max(versions)
    text = spark.read.text(f"{table_dir}/v{v:06d}/loaded").first()[0]
    return v, set(json.loads(text))


__all__ = [
    "incremental_term_doc_counts",
    "position_log_clean_load",
    "read_latest_positions",
    "read_report_lines",
    "topic_jaccard_report_job",
    "upsert_latest_positions",
    "read_merged_reports",
    "upsert_report_batch",
    "vessel_questions_job",
]
