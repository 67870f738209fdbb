"""Physical plan shape: no Python evaluation, no nested loops, no global sorts, pushdown."""

import re

import pytest

from driftwood.plans import corpus as corpus_plans
from driftwood.plans import vessels as vessel_plans


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_jaccard_plan_is_jvm_only_without_nested_loops(spark, sf001):
    plan = _plan(corpus_plans.term_category_jaccard(spark, sf001))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "PythonUDF", "ArrowEvalPython", "BatchEvalPython"):
        assert bad not in plan


@pytest.mark.parametrize(
    "query",
    [
        vessel_plans.vessel_daily_distance,
        vessel_plans.vessel_status_transitions,
        vessel_plans.station_pair_overlap,
        vessel_plans.vessel_track_gaps,
        vessel_plans.implausible_position_jumps,
    ],
)
def test_the_log_is_scanned_once(spark, sf001, query):
    answer = query(spark, sf001)
    answer.collect()
    plan = _plan(answer).split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet [^\n]*mmsi", plan)) == 1


def test_top_answers_use_bounded_top_k(spark, sf001):
    for df in (vessel_plans.most_tracked_vessel(spark, sf001), vessel_plans.top_statuses(spark, sf001)):
        plan = _plan(df)
        assert "TakeOrderedAndProject" in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(vessel_plans.station_daily_positions(spark, sf001))
    assert "PushedFilters: [IsNotNull(mmsi), IsNotNull(station), IsNotNull(timestamp)]" in plan
    assert "speedoverground" not in plan.split("ReadSchema:")[1].split("\n")[0]
