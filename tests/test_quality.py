"""Data-quality checks: agreement with SQL, and each check seen to pass and to fail."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from roadledger.operators import quality
from roadledger.plans import quality as Q


def test_report_counts_every_check(spark):
    report = Q.quality_report(spark, data_dir("sf0.001")).toPandas().set_index("check_name")
    assert sorted(report.index) == sorted(Q.CHECKS)
    assert (report["passed"] == (report["violations"] == 0)).all()
    # A snapshot fact built from the observation log repeats records returned twice in one pull.
    assert report.loc["check_unique_snapshot_incident", "violations"] > 0


def ts(text):
    return datetime.fromisoformat(text)


def test_null_and_unique_checks_fail_and_pass(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4), ("b", None)], "k string, v int")
    counts = {r["column_name"]: r["null_rows"] for r in quality.null_counts({"t": (df, ["k", "v"])}).collect()}
    assert counts == {"k": 2, "v": 1}
    assert [tuple(r) for r in quality.repeated_values(df, "k").collect()] == [("a", 2)]
    groups = {r["k"]: r["n"] for r in quality.repeated_combinations(df.select("k"), ["k"]).collect()}
    assert groups == {"a": 2, None: 2}
    clean = df.where("k = 'b'")
    assert quality.repeated_values(clean, "k").count() == 0
    assert quality.repeated_key_counts({"t": (df, ["k"]), "u": (df, ["k", "v"])}).collect()[0]["repeated_keys"] == 1


def test_accepted_values_and_orphans(spark):
    dim = spark.createDataFrame([("NW_1_2", "NW"), ("XX_1_2", "XX"), ("nw_1_2", "nw"), ("n", None)], "location_key string, quadrant string")
    bad = sorted(r["quadrant"] for r in quality.unaccepted_values(dim, "quadrant").collect())
    assert bad == ["XX", "nw"]
    fact = spark.createDataFrame([("s1", "NW_1_2"), ("s1", "SE_0_0"), ("s2", "SE_0_0"), ("s3", None)], "snapshot_id string, location_key string")
    assert quality.orphans(fact, "location_key", dim, "location_key").count() == 2
    assert quality.orphans(fact.where("snapshot_id = 's3'"), "location_key", dim, "location_key").count() == 0


def test_fallback_freshness_and_recent_run(spark):
    enriched = spark.createDataFrame([(True,), (False,)] + [(False,)] * 18, "used_current_fallback boolean")
    assert quality.fallback_rate(enriched, 0.05).count() == 0
    assert quality.fallback_rate(enriched, 0.04).collect()[0].asDict() == {"total_rows": 20, "fallback_rows": 1}
    assert quality.fallback_rate(enriched.where("false"), 0.0).count() == 0
    fact = spark.createDataFrame([(ts("2025-12-31T00:00:00"),)], "snapshot_ts timestamp")
    assert quality.stale_snapshots(fact, ts("2026-01-01T11:59:59"), 36).count() == 0
    assert quality.stale_snapshots(fact, ts("2026-01-01T12:00:01"), 36).count() == 1
    assert quality.stale_snapshots(fact.where("false"), ts("2026-01-01T12:00:01"), 36).count() == 0
    assert quality.no_recent_run(fact, ts("2026-01-01T12:00:00"), 36).count() == 0
    assert quality.no_recent_run(fact, ts("2026-01-03T00:00:00"), 36).collect()[0].asDict() == {"total_rows": 1, "recent_rows": 0}
    assert quality.no_recent_run(fact.where("false"), ts("2026-01-03T00:00:00"), 36).count() == 0


def test_history_checks_and_latest_day(spark):
    hist = spark.createDataFrame([
        ("a", ts("2025-01-01T00:00:00"), ts("2025-01-02T00:00:00"), False),
        ("a", ts("2025-01-02T00:00:00"), None, True),
        ("b", ts("2025-01-05T00:00:00"), ts("2025-01-05T00:00:00"), True),
        ("b", ts("2025-01-06T00:00:00"), None, True),
    ], "incident_id string, valid_from timestamp, valid_to timestamp, is_current boolean")
    assert [tuple(r) for r in quality.several_current(hist).collect()] == [("b", 2)]
    assert quality.empty_validity(hist).collect()[0]["incident_id"] == "b"
    assert quality.several_current(hist.where("incident_id = 'a'")).count() == 0
    fact = spark.createDataFrame([(ts("2025-01-01T10:00:00"),), (ts("2025-01-01T23:00:00"),), (None,)], "snapshot_ts timestamp")
    assert quality.latest_day_volume(fact).count() == 0
    assert quality.latest_day_volume(fact.where("snapshot_ts IS NULL")).collect()[0]["n"] == 0
    assert quality.latest_day_volume(fact.where("false")).collect()[0]["n"] == 0


def test_missing_asof_attributes(spark):
    rows = spark.createDataFrame([("s", "a", "x", None), ("s", "b", "x", "y"), ("s", "a", "x", None)],
                                 "snapshot_id string, incident_id string, incident_info_asof string, description_asof string")
    assert quality.missing_asof_attributes(rows).count() == 2
    assert quality.missing_asof_attributes(rows.where(F.col("incident_id") == "b")).count() == 0
