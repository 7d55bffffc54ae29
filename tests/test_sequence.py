"""Ordered scans give the same answers whether or not tasks share the rows of a key."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from roadledger.operators.history import change_events
from roadledger.operators.sequence import carry_forward, has_large_key, in_ranges, next_values, previous_values
from roadledger.plans.warehouse import Warehouse


@pytest.fixture
def many_tasks(spark):
    """Keep small inputs on several tasks, which Spark would otherwise join into one."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield spark
    spark.conf.set(name, before)


def _rows(seed=7, keys=("hot", "a", "b"), hot_rows=60):
    rng = random.Random(seed)
    base = datetime(2025, 1, 1)
    rows = []
    for k in keys:
        n = hot_rows if k == "hot" else 5
        times = sorted(rng.sample(range(10_000), n))
        for i, t in enumerate(times):
            value = None if rng.random() < 0.3 else f"v{rng.randint(0, 3)}"
            rows.append((k, base + timedelta(minutes=t), i, value))
    rows.append(("a", None, -1, "null-time"))
    return rows


def _brute(rows):
    by_key = {}
    for k, t, i, v in rows:
        by_key.setdefault(k, []).append((t is not None, t or datetime.min, i, v))
    prev, nxt, carry = {}, {}, {}
    for k, items in by_key.items():
        items.sort()
        last_value = None
        for j, (_, _, i, v) in enumerate(items):
            prev[(k, i)] = items[j - 1][3] if j > 0 else None
            nxt[(k, i)] = items[j + 1][3] if j + 1 < len(items) else None
            last_value = v if v is not None else last_value
            carry[(k, i)] = last_value
    return prev, nxt, carry


@pytest.mark.parametrize("spread", [False, True])
def test_scans_match_brute_force(many_tasks, spread):
    rows = _rows() + [(None, datetime(2025, 1, 1) + timedelta(hours=i), i, "x" if i == 3 else None) for i in range(30)]
    df = many_tasks.createDataFrame(rows, "k string, t timestamp, i int, v string")
    prev, nxt, carry = _brute(rows)
    previous = previous_values(df, ["k"], ["t", "i"], ["v"], spread=spread).collect()
    following = next_values(df, ["k"], ["t", "i"], ["v"], spread=spread).collect()
    carried = carry_forward(df, ["k"], ["t", "i"], ["v"], spread=spread).collect()
    assert {(r.k, r.i): r.prev_v for r in previous} == prev
    assert {(r.k, r.i): r.next_v for r in following} == nxt
    assert {(r.k, r.i): r.carried_v for r in carried} == carry
    assert len(previous) == len(following) == len(carried) == len(rows)
    assert sorted(str(r.k) for r in previous if r._is_first) == ["None", "a", "b", "hot"]
    assert sorted(str(r.k) for r in following if r._is_last) == ["None", "a", "b", "hot"]


def test_scans_of_empty_tables(many_tasks):
    df = many_tasks.createDataFrame([], "k string, t timestamp, v string")
    assert previous_values(df, ["k"], ["t"], ["v"], spread=True).collect() == []
    assert carry_forward(df, ["k"], ["t"], ["v"], spread=True).collect() == []


def test_a_value_is_handed_on_over_several_tasks(many_tasks):
    df = many_tasks.range(4_000).select(F.lit("k").alias("k"), F.col("id").alias("t"), F.when(F.col("id") == 0, "first").alias("v"))
    carried = carry_forward(df, ["k"], ["t"], ["v"], spread=True)
    assert carried.where("carried_v = 'first'").count() == 4_000


def test_an_incident_with_a_third_of_all_rows_is_shared_evenly(many_tasks):
    # The incident never changes: only the time of its snapshots tells its rows apart.
    df = many_tasks.range(30_000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("k"), F.col("id").alias("t"))
    tasks = int(many_tasks.conf.get("spark.sql.shuffle.partitions"))
    shares = [r["count"] for r in in_ranges(df, ["k"], ["t"]).groupBy("_task").count().collect()]
    assert len(shares) == tasks and max(shares) < 2 * 30_000 / tasks
    assert has_large_key(df, ["k"], 9_999) and not has_large_key(df, ["k"], 10_000)


def test_history_and_enrichment_unchanged_by_spreading(many_tasks):
    folder = data_dir("sf0.001")
    plain, shared = Warehouse(many_tasks, folder), Warehouse(many_tasks, folder, rows_per_task=20)
    many_tasks.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # a warehouse turns it on
    assert shared.spread and not plain.spread
    for name in ("change_events", "incident_history", "enriched"):
        a, b = getattr(plain, name), getattr(shared, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_enrichment_keeps_fact_rows(spark):
    wh = Warehouse(spark, data_dir("odd"))
    assert wh.enriched.count() == wh.fact_incident_snapshot.count()
    matched = wh.enriched.where(~F.col("used_current_fallback"))
    assert matched.where(F.col("valid_from") > F.col("snapshot_ts")).count() == 0
    assert matched.where(F.col("valid_to") <= F.col("snapshot_ts")).count() == 0


def test_changes_are_found_without_carrying_the_snapshot(spark):
    schema = "incident_id string, source_updated_at timestamp, incident_info string, description string, snapshot_ts timestamp, snapshot_id string"
    versions = spark.createDataFrame([], schema)
    plan = change_events(versions)._jdf.queryExecution().optimizedPlan().toString()
    assert "snapshot" not in plan[:plan.index("LogicalRDD")]
