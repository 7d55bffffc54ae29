"""Data-quality jobs over the star schema: one query per check, and a report.

Each check returns its violations (no rows means pass). The report evaluates
every check and gives one pass/fail line with the violation count; it runs
over written tables so that the derived tables are computed once and shared
by all checks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.operators import quality
from roadledger.plans.warehouse import CHECK_TIME, Warehouse
from roadledger.session import run_folder, work_root
from roadledger.sinks.table_store import TableStore

FRESHNESS_HOURS = 36
FALLBACK_LIMIT = 0.05

# Required columns, per derived table, of the two NULL checks.
STAGED_REQUIRED = {
    "staged_observations": ["snapshot_id", "incident_id", "source_updated_at"],
    "staged_current": ["incident_id", "source_updated_at"],
}
MART_REQUIRED = {
    "dim_incident": ["incident_id"],
    "incident_history": ["incident_id", "valid_from", "is_current"],
    "dim_location": ["location_key", "quadrant"],
    "fact_incident": ["incident_id"],
    "fact_incident_snapshot": ["snapshot_id", "incident_id", "location_key"],
    "enriched_snapshot_rebuild": ["snapshot_id", "incident_id", "snapshot_ts", "used_current_fallback",
                                  "incident_info_asof", "description_asof"],
    "run_log": ["snapshot_id", "snapshot_ts", "run_type", "query_name", "rows_loaded", "max_source_updated_at"],
}
# Keys whose values must be unique in each table.
UNIQUE_KEYS = {
    "staged_current": ["incident_id"],
    "dim_incident": ["incident_id"],
    "run_log": ["snapshot_id"],
    "incident_history": ["incident_id", "valid_from"],
    "enriched_snapshot_rebuild": ["snapshot_id", "incident_id"],
}


class Marts:
    """The derived tables the checks read, by name."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self.tables = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @classmethod
    def lazy(cls, wh: Warehouse) -> "Marts":
        return cls({
            "staged_observations": wh.staged_observations,
            "staged_current": wh.staged_current,
            "dim_incident": wh.dim_incident,
            "incident_history": wh.incident_history,
            "dim_location": wh.dim_location,
            "fact_incident": wh.fact_incident,
            "fact_incident_snapshot": wh.fact_incident_snapshot,
            "enriched_snapshot_rebuild": wh.enriched,
            "run_log": wh.run_log,
        })


def not_null(m: Marts) -> DataFrame:
    return quality.null_counts({t: (m[t], cols) for t, cols in STAGED_REQUIRED.items()})


def not_null_marts(m: Marts) -> DataFrame:
    return quality.null_counts({t: (m[t], cols) for t, cols in MART_REQUIRED.items()})


def unique_location_key(m: Marts) -> DataFrame:
    return quality.repeated_values(m["dim_location"], "location_key")


def unique_marts(m: Marts) -> DataFrame:
    return quality.repeated_key_counts({t: (m[t], cols) for t, cols in UNIQUE_KEYS.items()})


def unique_snapshot_incident(m: Marts) -> DataFrame:
    return quality.repeated_combinations(m["fact_incident_snapshot"], ["snapshot_id", "incident_id"])


def accepted_quadrant(m: Marts) -> DataFrame:
    return quality.unaccepted_values(m["dim_location"], "quadrant")


def snapshot_location_orphans(m: Marts) -> DataFrame:
    return quality.orphans(m["fact_incident_snapshot"], "location_key", m["dim_location"], "location_key").select(
        "snapshot_id", "incident_id", "location_key")


def snapshot_incident_orphans(m: Marts) -> DataFrame:
    dim = m["dim_incident"]
    snap = quality.orphans(m["fact_incident_snapshot"], "incident_id", dim, "incident_id").select(
        F.lit("fact_incident_snapshot").alias("table_name"), "snapshot_id", "incident_id")
    cur = quality.orphans(m["fact_incident"], "incident_id", dim, "incident_id").select(
        F.lit("fact_incident").alias("table_name"), F.lit(None).cast("string").alias("snapshot_id"), "incident_id")
    return snap.unionByName(cur)


def fallback_rate(m: Marts) -> DataFrame:
    return quality.fallback_rate(m["enriched_snapshot_rebuild"], FALLBACK_LIMIT)


def asof_attributes(m: Marts) -> DataFrame:
    return quality.missing_asof_attributes(m["enriched_snapshot_rebuild"])


def freshness(m: Marts) -> DataFrame:
    return quality.stale_snapshots(m["fact_incident_snapshot"], CHECK_TIME, FRESHNESS_HOURS)


def recent_run(m: Marts) -> DataFrame:
    return quality.no_recent_run(m["run_log"], CHECK_TIME, FRESHNESS_HOURS)


def single_current(m: Marts) -> DataFrame:
    return quality.several_current(m["incident_history"])


def validity_window(m: Marts) -> DataFrame:
    return quality.empty_validity(m["incident_history"])


def latest_day_volume(m: Marts) -> DataFrame:
    return quality.latest_day_volume(m["fact_incident_snapshot"])


# Every check, by the name it reports under.
CHECKS = {
    "check_not_null": not_null,
    "check_not_null_marts": not_null_marts,
    "check_unique_location_key": unique_location_key,
    "check_unique_marts": unique_marts,
    "check_unique_snapshot_incident": unique_snapshot_incident,
    "check_accepted_quadrant": accepted_quadrant,
    "check_snapshot_location_orphans": snapshot_location_orphans,
    "check_snapshot_incident_orphans": snapshot_incident_orphans,
    "check_fallback_rate": fallback_rate,
    "check_asof_attributes": asof_attributes,
    "check_freshness": freshness,
    "check_recent_run": recent_run,
    "check_single_current": single_current,
    "check_validity_window": validity_window,
    "check_latest_day_volume": latest_day_volume,
}
SUMMED = {"check_not_null": "null_rows", "check_not_null_marts": "null_rows", "check_unique_marts": "repeated_keys"}


def write_marts(wh: Warehouse, store: TableStore) -> Marts:
    """Write the derived tables in dependency order, each read back for the next."""
    written: dict[str, DataFrame] = {}
    snap_date = [("snapshot_date", F.to_date("snapshot_ts"))]
    written["incident_current"] = store.write("incident_current", wh.current_state)
    wh.use("current_state", written["incident_current"])
    written["staged_observations"] = wh.staged_observations
    written["staged_current"] = wh.staged_current
    written["dim_incident"] = store.write("dim_incident", wh.dim_incident)
    wh.use("dim_incident", written["dim_incident"])
    written["dim_location"] = store.write("dim_location", wh.dim_location)
    written["fact_incident"] = store.write("fact_incident", wh.fact_incident,
                                           partition_by=[("loaded_date", F.to_date("loaded_at"))])
    written["fact_incident_snapshot"] = store.write("fact_incident_snapshot", wh.fact_incident_snapshot,
                                                    partition_by=snap_date, cluster_by=["incident_id", "location_key"])
    wh.use("fact_incident_snapshot", written["fact_incident_snapshot"])
    written["incident_history"] = store.write("incident_history", wh.incident_history,
                                              partition_by=[("valid_from_date", F.to_date("valid_from"))],
                                              cluster_by=["incident_id"])
    wh.use("incident_history", written["incident_history"])
    written["enriched_snapshot_rebuild"] = store.write("fact_incident_snapshot_enriched", wh.enriched,
                                                       partition_by=snap_date, cluster_by=["incident_id"])
    written["run_log"] = store.write("run_log", wh.run_log)
    return Marts(written)


def report_over(m: Marts) -> DataFrame:
    """(check_name, violations, passed) for every check over the given tables."""
    return quality.report({name: check(m) for name, check in CHECKS.items()}, SUMMED)


def checkpointed_marts(wh: Warehouse) -> Marts:
    """The derived tables, with the ones several checks share checkpointed once.

    Checkpoints go to the session's checkpoint folder, so each shared table is
    computed a single time and the checks read it back instead of recomputing
    its lineage.
    """
    work_root(wh.spark)
    for name in ("current_state", "incident_history", "fact_incident_snapshot", "enriched"):
        wh.use(name, getattr(wh, name).checkpoint(eager=True))
    return Marts.lazy(wh)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the derived tables once, then report every check over them."""
    return report_over(checkpointed_marts(Warehouse(spark, folder)))


def mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the seven derived tables, evaluate every check, and report both.

    One row per written table (kind ``table``, its row count) and per check
    (kind ``check``, its violations and whether it passed).
    """
    wh = Warehouse(spark, folder)
    marts = write_marts(wh, TableStore(spark, run_folder(spark, "mart_refresh")))
    tables = ["dim_incident", "incident_history", "dim_location", "fact_incident", "fact_incident_snapshot",
              "enriched_snapshot_rebuild", "run_log"]
    counts = [marts[t].agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("table").alias("kind"), F.lit(t).alias("name"), F.col("n").alias("rows_or_violations"),
        F.lit(None).cast("boolean").alias("passed")) for t in tables]
    checks = report_over(marts).select(F.lit("check").alias("kind"), F.col("check_name").alias("name"),
                                       F.col("violations").alias("rows_or_violations"), "passed")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.unionByName(checks)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the required columns of the staged log and staged current state."""
    return not_null(Marts.lazy(Warehouse(spark, folder)))


def check_not_null_marts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the required columns of the derived tables."""
    return not_null_marts(Marts.lazy(Warehouse(spark, folder)))


def check_unique_location_key(spark: SparkSession, folder: str) -> DataFrame:
    """Location keys occurring more than once in the location dimension."""
    return unique_location_key(Marts.lazy(Warehouse(spark, folder)))


def check_unique_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Count of repeated keys in each table that must be unique per key."""
    return unique_marts(Marts.lazy(Warehouse(spark, folder)))


def check_unique_snapshot_incident(spark: SparkSession, folder: str) -> DataFrame:
    """(snapshot, incident) pairs occurring more than once in the snapshot fact."""
    return unique_snapshot_incident(Marts.lazy(Warehouse(spark, folder)))


def check_accepted_quadrant(spark: SparkSession, folder: str) -> DataFrame:
    """Quadrants of the location dimension outside NW, NE, SW and SE."""
    return accepted_quadrant(Marts.lazy(Warehouse(spark, folder)))


def check_snapshot_location_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot fact rows whose location key is not in the location dimension."""
    return snapshot_location_orphans(Marts.lazy(Warehouse(spark, folder)))


def check_snapshot_incident_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose incident is not in the incident dimension."""
    return snapshot_incident_orphans(Marts.lazy(Warehouse(spark, folder)))


def check_fallback_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Totals when more than 5% of enriched rows fell back to current attributes."""
    return fallback_rate(Marts.lazy(Warehouse(spark, folder)))


def check_asof_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows missing an as-of location text or description."""
    return asof_attributes(Marts.lazy(Warehouse(spark, folder)))


def check_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """The newest snapshot time when it is older than 36 hours at CHECK_TIME."""
    return freshness(Marts.lazy(Warehouse(spark, folder)))


def check_recent_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run-log totals when no run is from the 36 hours before CHECK_TIME."""
    return recent_run(Marts.lazy(Warehouse(spark, folder)))


def check_single_current(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents with more than one current history row."""
    return single_current(Marts.lazy(Warehouse(spark, folder)))


def check_validity_window(spark: SparkSession, folder: str) -> DataFrame:
    """History rows whose validity interval is empty or reversed."""
    return validity_window(Marts.lazy(Warehouse(spark, folder)))


def check_latest_day_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The row count of the latest snapshot day, reported when it is zero."""
    return latest_day_volume(Marts.lazy(Warehouse(spark, folder)))
