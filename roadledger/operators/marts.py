"""The star schema: incident and location dimensions, current and snapshot facts, run log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_INCIDENT_COLUMNS = [
    "incident_id", "location_key", "start_ts", "modified_ts", "source_created_at", "source_updated_at", "count",
    "source_row_id", "source_version", "last_snapshot_id", "last_snapshot_ts", "last_run_type", "last_query_name",
    "loaded_at",
]
FACT_SNAPSHOT_COLUMNS = [
    "snapshot_id", "snapshot_ts", "incident_id", "location_key", "start_ts", "modified_ts", "source_updated_at",
    "count", "run_type", "query_name",
]
RUN_LOG_COLUMNS = [
    "snapshot_id", "snapshot_ts", "run_type", "query_name", "rows_loaded", "distinct_incidents",
    "min_source_updated_at", "max_source_updated_at", "loaded_at",
]


def dim_incident(staged_state: DataFrame) -> DataFrame:
    """Current location text and description per incident."""
    return staged_state.select("incident_id", "incident_info", "description")


def dim_location(keyed_current: DataFrame) -> DataFrame:
    """Distinct location cells of current incidents (quadrant and both buckets present)."""
    located = keyed_current.where(
        F.col("quadrant").isNotNull() & F.col("latitude_bucket").isNotNull() & F.col("longitude_bucket").isNotNull()
    )
    return located.select(
        "location_key", "quadrant", F.col("latitude_bucket").alias("latitude"),
        F.col("longitude_bucket").alias("longitude"),
    ).distinct()


def fact_incident(keyed_current: DataFrame) -> DataFrame:
    """One row per current incident: location key (may be NULL), times, count, lineage."""
    return keyed_current.select(*FACT_INCIDENT_COLUMNS)


def fact_incident_snapshot(keyed_snapshot: DataFrame) -> DataFrame:
    """One row per located observation, repeats kept."""
    return keyed_snapshot.select(*FACT_SNAPSHOT_COLUMNS)


def run_log(staged_obs: DataFrame, loaded_at: datetime) -> DataFrame:
    """One audit row per snapshot: labels, rows, distinct incidents, change-time range.

    Labels are constant within a snapshot; the least is taken if they are not.
    The distinct count is exact, planned as a two-level aggregation so a large
    snapshot is pre-aggregated per (snapshot, incident) first.
    """
    u = F.col("source_updated_at")
    return staged_obs.groupBy("snapshot_id").agg(
        F.min("snapshot_ts").alias("snapshot_ts"),
        F.min("run_type").alias("run_type"),
        F.min("query_name").alias("query_name"),
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_distinct("incident_id").alias("distinct_incidents"),
        F.min(u).alias("min_source_updated_at"),
        F.max(u).alias("max_source_updated_at"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
    ).select(*RUN_LOG_COLUMNS)
