"""Withdrawn snapshots leave no trace: compared with tables built without them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck
from roadledger.operators.asof import ENRICHED_COLUMNS
from roadledger.plans import rollback
from roadledger.session import configure, run_folder
from roadledger.sources.tables import Tables

OUTSIDE = "coalesce(snapshot_ts < '2025-12-10' OR snapshot_ts >= '2025-12-13', true)"


def without_period(folder):
    """DuckDB over the folder, with the observations of the faulty period left out."""
    con = duck(folder)
    con.execute(f"CREATE OR REPLACE VIEW incident_observations AS SELECT * FROM read_parquet('{folder}/incident_observations.parquet') WHERE {OUTSIDE}")
    return con


def test_a_withdrawn_load_counts_again_once_it_is_appended_again(spark):
    lake = rollback.Lake(configure(spark), run_folder(spark, "test_withdraw"))
    log = lake.observations
    log.withdraw(rollback.FAULTY_SINCE, rollback.FAULTY_UNTIL)
    assert log.withdrawn().isEmpty() and log.read().isEmpty()
    rows = Tables(spark, data_dir("sf0.001")).observations
    log.append(rows)
    log.withdraw(rollback.FAULTY_SINCE, rollback.FAULTY_UNTIL)
    period = rows.where(f"NOT {OUTSIDE}")
    again = period.agg(F.min("snapshot_id")).collect()[0][0]
    log.append(period.where(F.col("snapshot_id") == again))
    assert {r.snapshot_id for r in log.read().where(f"NOT {OUTSIDE}").select("snapshot_id").distinct().collect()} == {again}
    assert log.withdrawn().where(F.col("snapshot_id") == again).isEmpty()
    assert log.read().count() + log.withdrawn().count() == rows.count()
