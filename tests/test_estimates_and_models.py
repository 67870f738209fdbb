"""Approximate, learned and iterative analyses on the real tables: error bounds,
held-out accuracy and brute-force comparisons."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwood.operators import positions, tracks, vessels
from driftwood.plans import corpus as corpus_plans
from driftwood.plans import vessels as vessel_plans


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.1")


def test_approx_positions_within_bounds(spark, sf001):
    exact = {(r.station, r.date): r.unique_tracked_pos for r in vessel_plans.station_daily_positions(spark, sf001).collect()}
    est = {(r.station, r.date): r.est_positions for r in vessel_plans.approx_station_daily_positions(spark, sf001).collect()}
    assert set(est) == set(exact)
    errs = [abs(est[k] - v) / v for k, v in exact.items()]
    assert max(errs) <= 0.25 and np.mean([e <= 0.10 for e in errs]) >= 0.95


def test_approx_quantiles_rank_bounds(spark, sf001):
    log = vessel_plans.position_log(spark, sf001)
    sog = F.col("speedoverground").try_cast("double")
    vals = log.filter(F.col("station").isNotNull() & (sog >= 0) & (sog < 102.3)).select("station", sog.alias("v")).toPandas()
    for r in vessel_plans.approx_sog_quantiles(spark, sf001).collect():
        xs = np.sort(vals[vals.station == r.station].v.values)
        n = len(xs)
        assert r.n_values == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = np.nonzero(xs == got)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


def test_approx_vocabulary_within_bounds(spark, sf001):
    terms = corpus_plans.doc_terms(spark, sf001)
    cats = corpus_plans.assignments(spark, sf001)
    exact = dict(
        terms.join(cats, "doc_id").groupBy("category").agg(F.count_distinct("term_id")).collect()
    )
    est = dict(corpus_plans.approx_distinct_terms_per_category(spark, sf001).collect())
    assert set(est) == set(exact)
    errs = [abs(est[k] - v) / v for k, v in exact.items()]
    assert max(errs) <= 0.15 and np.mean([e <= 0.05 for e in errs]) >= 0.95


def test_frequent_vessels_guarantee(spark, sf001):
    log = vessel_plans.position_log(spark, sf001).filter(F.col("mmsi").isNotNull())
    counts = dict(log.groupBy("mmsi").count().collect())
    n = sum(counts.values())
    got = dict(vessel_plans.frequent_vessels_approx(spark, sf001).collect())
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    assert all(abs(got[k] - counts[k]) <= 0.005 * n for k in got)


def test_encounter_components_match_union_find(spark, sf001):
    cells = tracks.encounter_cells(positions.validate_positions(vessel_plans.position_log(spark, sf001))).toPandas()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent.get(parent[x], parent[x])
            x = parent[x]
        return x

    for _, grp in cells.groupby("cell"):
        ms = list(grp.mmsi)
        for m in ms[1:]:
            a, b = find(m), find(ms[0])
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for m in cells.mmsi.unique():
        comps.setdefault(find(m), set()).add(m)
    want = {m: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for m in c}
    got = {r.mmsi: (r.component_id, r.component_size) for r in vessel_plans.vessel_encounter_components(spark, sf001).collect()}
    assert got == want


def test_category_classifier_beats_majority(spark, sf01):
    pred = corpus_plans.category_classifier(spark, sf01).toPandas()
    cats = corpus_plans.assignments(spark, sf01).select("doc_id", "category").distinct().toPandas()
    own = cats.groupby("doc_id").category.apply(set).to_dict()
    held = pred[pred.doc_id.isin(own.keys())]
    assert len(held) >= 500
    assert pred.score.between(0, 1).all()
    train = cats[~cats.doc_id.map(lambda d: d.isdigit() and int(d) % 5 == 0)]
    top = train.category.value_counts().index[0]
    hit = np.mean([p in own[d] for d, p in zip(held.doc_id, held.predicted)])
    base = np.mean([top in own[d] for d in held.doc_id])
    assert hit >= base + 0.2


def test_status_classifier_beats_majority(spark, sf01):
    rows = vessel_plans.reports(spark, sf01).filter(F.col("status").isNotNull() & F.col("sog").isNotNull())
    train_top = rows.filter(F.col("mmsi") % 5 != 0).groupBy("status").count().orderBy(F.desc("count")).first()["status"]
    res = vessel_plans.vessel_status_classifier(spark, sf01).toPandas()
    total = res.n_rows.sum()
    assert total >= 5000
    share = res[res.status == train_top].n_rows.sum() / total
    assert res.n_correct.sum() / total >= share + 0.15


def test_clusters_cover_documents(spark, sf001):
    clusters = corpus_plans.document_clusters(spark, sf001).toPandas()
    docs = corpus_plans.doc_term_weights(spark, sf001).select("doc_id").distinct().count()
    assert len(clusters) == docs and clusters.doc_id.is_unique
    assert clusters.cluster.between(-1, 11).all() and clusters.cluster.nunique() > 1


def test_port_calls_are_still_runs(spark, sf001):
    reports = vessel_plans.reports(spark, sf001)
    calls = vessel_plans.vessel_port_calls(spark, sf001).toPandas()
    assert (calls.departure >= calls.arrival).all()
    assert ((calls.departure - calls.arrival).dt.total_seconds() >= 1800).all()
    moving = reports.filter(~F.coalesce((F.col("status") == 5) | (F.col("sog") <= 0.5), F.lit(False)))
    moving = moving.select("mmsi", "event_time").toPandas()
    merged = calls.merge(moving, on="mmsi")
    inside = merged[(merged.event_time > merged.arrival) & (merged.event_time < merged.departure)]
    assert inside.empty


def test_sessions_partition_reports(spark, sf001):
    rep = vessel_plans.reports(spark, sf001)
    s = vessel_plans.vessel_sessions(spark, sf001)
    assert s.agg(F.sum("n_reports")).first()[0] == rep.count()


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_questions_same_with_ansi_off(spark, sf001):
    questions = (
        ("q1", vessels.station_daily_positions),
        ("q4", vessels.station_heading_deviation),
        ("clean", positions.clean_positions),
    )
    before = {name: _rows(f(vessel_plans.position_log(spark, sf001))) for name, f in questions}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for name, f in questions:
            assert _rows(f(vessel_plans.position_log(spark, sf001))) == before[name]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_arrival_forecasts_beat_the_median(spark, scratch):
    from driftwood.operators.forecast import ArrivalModel
    from driftwood.operators.harbours import vessel_points
    from driftwood.plans import jobs

    # Made-up ferries: each sails out and back to one harbour, in hours of its own.
    day = dt.datetime(2024, 1, 1)
    rows = []
    for mmsi, hours in ((1, 4), (2, 12), (3, 20)):
        for n in range(20):
            start = day + dt.timedelta(days=n)
            rows += [(mmsi, start + dt.timedelta(minutes=m), 10.0, 50.0, 0.0, 5) for m in range(0, 91, 30)]
            for step in range(1, 4 * hours - 1):
                away = min(step, 4 * hours - step) * 0.05
                rows.append((mmsi, start + dt.timedelta(minutes=90 + 15 * step), 10.0 + away, 50.0, 8.0, 0))
    report = "mmsi long, event_time timestamp, longitude double, latitude double, sog double, status int"
    areas = spark.createDataFrame([(1, "Port", 10.0, 50.0, 1.0)], "harbour_id long, name string, longitude double, latitude double, radius_nm double")
    points = vessel_points(spark.createDataFrame(rows, report), areas)
    got = jobs.arrival_forecast_job(spark, points, "2024-01-15 00:00:00", scratch).toPandas()
    assert len(got) > 300 and (got.predicted_hours >= 0).all() and not got.duplicated(["mmsi", "event_time"]).any()
    error = (got.predicted_hours - got.hours_left).abs().mean()
    assert error < 0.3 * (got.hours_left - got.hours_left.median()).abs().mean()
    (model,) = os.listdir(f"{scratch}/arrival_models")
    positions = spark.read.parquet(f"{scratch}/voyage_positions").filter("departure >= '2024-01-15'")
    again = ArrivalModel.load(spark, f"{scratch}/arrival_models/{model}").predict(positions).toPandas()
    assert again.predicted_hours.sum() == pytest.approx(got.predicted_hours.sum())
    unlearned = jobs.arrival_forecast_job(spark, points, "2023-01-01 00:00:00", scratch)
    assert unlearned.filter("predicted_hours is null").count() == unlearned.count() > 0
