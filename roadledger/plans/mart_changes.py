"""What new pulls changed in the derived tables, for consumers that copy them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.operators.table_changes import table_changes
from roadledger.plans.warehouse import INCREMENTAL_CUTOFF, Warehouse
from roadledger.session import run_folder
from roadledger.sinks.table_store import TableStore

# Table name, its attribute of a Warehouse, and the columns that tell its rows apart.
COMPARED = [
    ("dim_incident", "dim_incident", ["incident_id"]),
    ("dim_location", "dim_location", ["location_key"]),
    ("fact_incident", "fact_incident", ["incident_id"]),
    ("incident_history", "incident_history", ["incident_id", "valid_from"]),
    ("enriched_snapshot_rebuild", "enriched", ["incident_id", "snapshot_id"]),
]


def changed_rows(before: Warehouse, after: Warehouse) -> DataFrame:
    """One row per row of a derived table that differs between two builds, with its key and ``change``.

    ``row_key`` is the incident or location; snapshot rows also have their
    ``snapshot_id`` and history rows their ``valid_from``. An incident's observations
    within one snapshot may lie in several cells, so their location isn't compared.
    """
    changes = []
    for name, attribute, keys in COMPARED:
        ignored = ("location_key",) if name == "enriched_snapshot_rebuild" else ()
        found = table_changes(getattr(before, attribute), getattr(after, attribute), keys, ignored)
        more = [F.col(c) if c in keys else F.lit(None).cast(kind).alias(c) for c, kind in (("snapshot_id", "string"), ("valid_from", "timestamp"))]
        changes.append(found.select(F.lit(name).alias("table_name"), F.col(keys[0]).alias("row_key"), *more, "change"))
    return reduce(DataFrame.unionAll, changes)


def mart_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the derived tables that the latest month of pulls added, removed or changed."""
    builds = []
    for name, until in (("before", INCREMENTAL_CUTOFF), ("after", None)):
        wh = Warehouse(spark, folder, observations_before=until)
        store = TableStore(spark, run_folder(spark, f"mart_changes_{name}"))
        for shared in ("current_state", "incident_history"):  # several of the compared tables read these
            wh.use(shared, store.write(shared, getattr(wh, shared)))
        builds.append(wh)
    return changed_rows(*builds)
