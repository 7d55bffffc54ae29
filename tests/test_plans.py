"""Physical plans: built-in expressions only, no pairwise joins, filters reach the scans."""

from __future__ import annotations

import datetime

import pytest

from conftest import data_dir
from roadledger.plans import marts
from roadledger.plans.warehouse import INCREMENTAL_CUTOFF, Warehouse
from roadledger.sources.tables import Tables

PYTHON_EXEC = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
PAIRWISE = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["staged_observations", "location_keyed_snapshot", "change_events",
                                  "latest_observation_per_incident", "staged_current", "history_as_of"])
def test_marts_have_no_python_and_no_pairwise_joins(spark, name):
    text = plan(getattr(marts, name)(spark, data_dir("sf0.001")))
    assert not any(p in text for p in PYTHON_EXEC + PAIRWISE), text


def test_enrichment_is_a_scan_not_a_range_join(spark):
    text = plan(Warehouse(spark, data_dir("sf0.001")).enriched)
    assert not any(p in text for p in PYTHON_EXEC + PAIRWISE)
    assert "Window" in text and "SortMergeJoin" not in text


def test_merge_is_an_aggregation_without_joins(spark):
    text = plan(Warehouse(spark, data_dir("sf0.001")).current_state)
    assert "Join" not in text and "Aggregate" in text


def test_time_filter_reaches_the_scan(spark):
    wh = Warehouse(spark, data_dir("sf0.001"), observations_before=INCREMENTAL_CUTOFF)
    text = plan(wh.observations)
    assert "PushedFilters: [IsNotNull(snapshot_ts), LessThan(snapshot_ts" in text


def test_projection_prunes_columns(spark):
    df = Tables(spark, data_dir("sf0.001")).observations.select("incident_id", "snapshot_ts")
    assert "ReadSchema: struct<snapshot_ts:timestamp,incident_id:string>" in plan(df)


def test_upsert_rejects_repeated_update_keys(spark):
    from roadledger.operators.merge import upsert_by_keys
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    updates = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    assert sorted(map(tuple, upsert_by_keys(target, updates, ["k"]).collect())) == [(1, "a"), (2, "B"), (3, "C")]
    with pytest.raises(ValueError):
        upsert_by_keys(target, updates.union(updates), ["k"])
