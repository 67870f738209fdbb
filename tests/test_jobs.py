"""Jobs: refusing to overwrite, reruns, incremental loads and idempotent upserts."""

import os

import pytest
from pyspark.sql import functions as F

from driftwood.operators import corpus
from driftwood.operators.positions import clean_positions
from driftwood.plans import corpus as corpus_plans
from driftwood.plans import jobs
from driftwood.plans import vessels as vessel_plans
from driftwood.sources.corpus_lines import parse_term_vectors
from driftwood.sources.tables import read_table


def _sorted(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _lines(spark, d, name):
    return read_table(spark, d, name, ["file_name", "line_no", "line"])


def test_report_job_refuses_existing_folder(spark, small, scratch):
    args = [_lines(spark, small, n) for n in ("topic_lines", "vector_lines", "stem_lines")]
    report = os.path.join(scratch, "report")
    jobs.topic_jaccard_report_job(spark, *args, report, os.path.join(scratch, "rejects"))
    first = _sorted(jobs.read_report_lines(spark, report))
    with pytest.raises(FileExistsError):
        jobs.topic_jaccard_report_job(spark, *args, report, os.path.join(scratch, "rejects2"))
    assert _sorted(jobs.read_report_lines(spark, report)) == first
    want = corpus.jaccard_report_lines(corpus_plans.term_category_jaccard(spark, small))
    assert first == _sorted(want)


def test_vessel_job_rerun_gives_same_folders(spark, small, scratch):
    log = os.path.join(scratch, "log")
    read_table(spark, small, "position_reports").write.option("header", True).option("escape", '"').csv(log)
    answers = os.path.join(scratch, "answers")
    first = _sorted(jobs.vessel_questions_job(spark, log, answers))
    folders = {n: _sorted(spark.read.csv(os.path.join(answers, n))) for n in jobs.VESSEL_ANSWERS}
    again = _sorted(jobs.vessel_questions_job(spark, log, answers))
    assert again == first
    assert {n: _sorted(spark.read.csv(os.path.join(answers, n))) for n in jobs.VESSEL_ANSWERS} == folders


def test_incremental_counts_skip_loaded_files(spark, data_root, scratch):
    lines = _lines(spark, os.path.join(data_root, "odd"), "vector_lines")
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    table = os.path.join(scratch, "counts")
    jobs.incremental_term_doc_counts(spark, lines, table, files[:2])
    # An unfinished version folder (no completion marker) must be ignored.
    os.makedirs(os.path.join(table, "v000099", "counts"))
    got = jobs.incremental_term_doc_counts(spark, lines, table, list(reversed(files)))
    got = jobs.incremental_term_doc_counts(spark, lines, table, files)
    assert _sorted(got) == _sorted(corpus.term_doc_counts(parse_term_vectors(lines)))


def test_daily_upserts_any_order_and_repeated(spark, small, scratch):
    rows = clean_positions(vessel_plans.position_log(spark, small))
    days = [r[0] for r in rows.select("event_date").distinct().orderBy("event_date").collect()]
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    for d in days:
        jobs.upsert_report_batch(spark, a, rows.filter(F.col("event_date") == d))
    for d in reversed(days):
        jobs.upsert_report_batch(spark, b, rows.filter(F.col("event_date") == d))
    jobs.upsert_report_batch(spark, b, rows.filter(F.col("event_date") == days[0]))
    # A version without its completion marker comes from a stopped run and must be ignored.
    os.makedirs(os.path.join(b, f"event_date={days[0]}", "batch_id=99"))
    ta, tb = (jobs.read_merged_reports(spark, t) for t in (a, b))
    assert _sorted(ta) == _sorted(tb)
    assert ta.count() == rows.select("mmsi", "event_time", "station").distinct().count()
    whole = os.path.join(scratch, "whole")
    jobs.upsert_report_batch(spark, whole, rows.filter(F.col("event_date").isin(days[:3])))
    assert _sorted(jobs.read_merged_reports(spark, whole)) == _sorted(ta.filter(F.col("event_date").isin(days[:3])))


def test_latest_positions_upsert_adds_counts(spark, small, scratch):
    rows = clean_positions(vessel_plans.position_log(spark, small))
    table = os.path.join(scratch, "latest")
    halves = rows.randomSplit([0.5, 0.5], seed=3)
    for h in halves:
        jobs.upsert_latest_positions(spark, table, h)
    from driftwood.operators.tracks import vessel_latest_position

    assert _sorted(jobs.read_latest_positions(spark, table)) == _sorted(vessel_latest_position(rows))


def test_corpus_job_from_text_files(spark, data_root, scratch):
    """Write the line tables out as text files (vectors over several .dat files),
    read them back with numbered lines and run the job from files."""
    from driftwood.sources.files import read_text_lines

    d = os.path.join(data_root, "odd")
    paths = {}
    for name in ("topic_lines", "vector_lines", "stem_lines"):
        table = _lines(spark, d, name)
        for (fname,) in table.select("file_name").distinct().collect():
            target = os.path.join(scratch, name, fname)
            os.makedirs(os.path.dirname(target), exist_ok=True)
            rows = table.filter(F.col("file_name") == fname).orderBy("line_no").select("line").collect()
            with open(target, "w", encoding="utf-8", newline="\n") as fh:
                for r in rows:
                    fh.write(r.line + "\n")
        paths[name] = os.path.join(scratch, name, "*")
    back = read_text_lines(spark, paths["vector_lines"])
    assert _sorted(back) == _sorted(_lines(spark, d, "vector_lines"))
    report = os.path.join(scratch, "report")
    jobs.topic_jaccard_report_job(
        spark,
        read_text_lines(spark, paths["topic_lines"]),
        back,
        read_text_lines(spark, paths["stem_lines"]),
        report,
        os.path.join(scratch, "rejects"),
    )
    want = corpus.jaccard_report_lines(corpus_plans.term_category_jaccard(spark, d))
    assert _sorted(jobs.read_report_lines(spark, report)) == _sorted(want)
    rejects = spark.read.parquet(os.path.join(scratch, "rejects"))
    assert _sorted(rejects) == _sorted(corpus_plans.corpus_line_rejects(spark, d))
