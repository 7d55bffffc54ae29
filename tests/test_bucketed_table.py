"""Updates of a bucketed table rewrite only what they touch."""

from __future__ import annotations

from pyspark.sql import functions as F
from roadledger.operators.joins import split_by_incident
from roadledger.operators.merge import merge_current


def test_split_by_incident_keeps_all_rows_and_finds_all_named(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id").cast("string")).alias("incident_id"), "id")
    named, others = split_by_incident(rows, rows.where("id % 10 = 0"))
    assert named.where("id % 10 = 0").count() == 2000 and others.where("id % 10 = 0").isEmpty()
    assert named.count() + others.count() == 20_000 and named.count() < 5000
