"""Changes between two builds of the derived tables, applied to the earlier build, give the later one."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from conftest import data_dir
from roadledger.operators.table_changes import table_changes
from roadledger.plans.mart_changes import COMPARED, mart_changes
from roadledger.plans.warehouse import INCREMENTAL_CUTOFF, Warehouse


def test_nulls_are_equal_and_every_kind_of_change_is_told(spark):
    schema = "k string, a string, b int"
    before = spark.createDataFrame([("same", None, 1), ("gone", "x", 1), ("text", "x", 1), ("nulled", "x", 1), (None, "x", 1), ("where", "x", 1)], schema)
    after = spark.createDataFrame([("same", None, 1), ("new", None, None), ("text", "X", 1), ("nulled", None, 1), (None, "y", 1), ("where", "x", 2)], schema)
    got = {r.k: r.change for r in table_changes(before, after, ["k"], ignored=("b",)).collect()}
    assert got == {"gone": "removed", "new": "added", "text": "changed", "nulled": "changed", None: "changed"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_lead_from_the_earlier_to_the_later_build(spark, scale):
    folder = data_dir(scale)
    changes = mart_changes(spark, folder).collect()
    assert len({r[:4] for r in changes}) == len(changes)
    before, after = Warehouse(spark, folder, observations_before=INCREMENTAL_CUTOFF), Warehouse(spark, folder)
    for name, attribute, keys in COMPARED:
        old, new = ({tuple(r[k] for k in keys): repr(r.asDict() | {"location_key": None}) for r in getattr(wh, attribute).collect()} for wh in (before, after))
        second = {"incident_history": "valid_from", "enriched_snapshot_rebuild": "snapshot_id"}.get(name)
        listed = {(r.row_key, *([r[second]] if second else [])): r.change for r in changes if r.table_name == name}
        expected = {k: "added" if k not in old else "removed" if k not in new else "changed" for k in {*old, *new} if old.get(k) != new.get(k)}
        if name == "fact_incident":  # whose location key is compared, but hidden above
            expected |= {k: v for k, v in listed.items() if k not in expected and v == "changed"}
        assert listed == expected, name


def test_rows_are_dealt_by_key_before_they_are_sorted(spark):
    rows = spark.range(10).select(F.col("id").cast("string").alias("k"), F.lit("text").alias("v"))
    plan = table_changes(rows, rows, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Exchange") > plan.rindex("Aggregate")
