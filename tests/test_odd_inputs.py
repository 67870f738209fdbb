"""Hand-worked distances, and inputs that a load or model must get through."""

import pytest

from driftwood.operators import graph, learn, tracks
from driftwood.operators.positions import clean_positions
from driftwood.plans import vessels
from driftwood.sources import write_csv_overwrite
from tests.helpers import log_table

GOOD = "2026-05-01 08:00:00,8006,200000001,20.0,0.0,10,90,90,0"


def test_daily_distance_by_hand(spark):
    log = log_table(spark, [
        GOOD,
        "2026-05-01 09:00:00,8006,200000002,20.0,0.0,10,90,90,0",
        "2026-05-01 10:00:00,8006,200000002,21.0,0.0,10,90,90,0",
        "2026-05-02 01:00:00,8006,200000002,21.0,2.0,10,90,90,0",
    ])
    got = {(r.mmsi, r.event_date.day): (r.distance_nm, r.n_positions) for r in tracks.vessel_daily_distance(clean_positions(log)).collect()}
    degree = 3440.065 * 3.141592653589793 / 180
    assert got[200000001, 1] == (0.0, 1)
    assert got[200000002, 1] == (pytest.approx(degree), 2)
    assert got[200000002, 2] == (pytest.approx(2 * degree), 1)  # the leg across midnight counts where it ends


def test_oversized_heading_is_unreadable(spark):
    row = clean_positions(log_table(spark, [GOOD.replace(",90,90,", ",90,3000000000,")])).first()
    assert row.heading is None and row.sog == 10


@pytest.mark.parametrize("rows", [[], ["junk,8006,1,,,,,,"]])
def test_clean_load_without_a_good_row(spark, scratch, rows):
    log_table(spark, rows).write.parquet(f"{scratch}/position_reports.parquet")
    assert vessels.position_log_clean_load(spark, scratch).count() == 0
    assert vessels.position_log_clean_load(spark, scratch).columns[0] == "event_time"


def test_csv_keeps_edge_spaces(spark, scratch):
    write_csv_overwrite(spark.createDataFrame([(" 8006 ",)], "station string"), f"{scratch}/out")
    assert [r.value.strip('"') for r in spark.read.text(f"{scratch}/out").collect()] == [" 8006 "]


def test_classifier_answers_for_unknown_terms(spark):
    weights = spark.createDataFrame([("1", "a", 1.0), ("2", "b", 1.0), ("3", "b", 1.0)], "doc_id string, term_id string, weight double")
    categories = spark.createDataFrame([("1", "A"), ("2", "B"), ("3", "B")], "doc_id string, category string")
    model = learn.train_category_model(weights, categories)
    asked = spark.createDataFrame([("8", "new", 1.0), ("9", "a", 1.0)], "doc_id string, term_id string, weight double")
    got = {r.doc_id: r for r in learn.predict_categories(model, asked).collect()}
    assert set(got) == {"8", "9"} and got["9"].predicted == "A"
    assert all(0.5 <= r.score <= 1 for r in got.values())


def test_components_of_a_long_chain(spark):
    edges = spark.range(400).selectExpr("explode(array(id, id + 1)) AS node", "id AS via")
    assert {r.component_id for r in graph.bipartite_components(edges, "node", "via").collect()} == {0}


def test_clusters_part_unlike_documents(spark):
    rows = [(f"{g}{i}", f"{g}{t}", 1.0) for g in "xy" for i in range(6) for t in range(i % 2, 5)]
    clusters = learn.spherical_kmeans(spark.createDataFrame(rows, "doc_id string, term_id string, weight double"), k=12).collect()
    assert len(clusters) == 12 and all(r.similarity > 0.9 for r in clusters)
