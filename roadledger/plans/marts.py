"""Jobs that build the star schema from a folder of tables.

Each function takes ``(spark, folder)``, where ``folder`` holds the stored
tables (``incident_observations.parquet`` and so on), and returns a DataFrame.
Jobs whose product is a table write it as a new version under the session's
work folder and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.operators import dedup, history, merge, proximity, reports
from roadledger.plans.warehouse import AS_OF, REPORT_TIME, Warehouse
from roadledger.session import run_folder
from roadledger.sinks.table_store import TableStore


def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, run_folder(spark, job))


def staged_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The observation log with trimmed location text and upper-cased quadrant."""
    return Warehouse(spark, folder).staged_observations


def staged_current(spark: SparkSession, folder: str) -> DataFrame:
    """The rebuilt current state with the same clean-up."""
    return Warehouse(spark, folder).staged_current


def location_keyed_current(spark: SparkSession, folder: str) -> DataFrame:
    """Every current incident with location buckets and key (NULL keys kept)."""
    return Warehouse(spark, folder).keyed_current


def location_keyed_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every located observation with its location key."""
    return Warehouse(spark, folder).keyed_snapshot


def dim_incident(spark: SparkSession, folder: str) -> DataFrame:
    """Current descriptive attributes per incident, written as a table."""
    return _store(spark, "dim_incident").write("dim_incident", Warehouse(spark, folder).dim_incident)


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct location cells of current incidents, written as a table."""
    return _store(spark, "dim_location").write("dim_location", Warehouse(spark, folder).dim_location)


def fact_incident(spark: SparkSession, folder: str) -> DataFrame:
    """One row per current incident, written partitioned by the date of loaded_at."""
    return _store(spark, "fact_incident").write(
        "fact_incident", Warehouse(spark, folder).fact_incident, partition_by=[("loaded_date", F.to_date("loaded_at"))]
    )


def fact_incident_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per located observation, partitioned by snapshot date and clustered."""
    return _store(spark, "fact_incident_snapshot").write(
        "fact_incident_snapshot", Warehouse(spark, folder).fact_incident_snapshot,
        partition_by=[("snapshot_date", F.to_date("snapshot_ts"))], cluster_by=["incident_id", "location_key"],
    )


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per snapshot, written as a table."""
    return _store(spark, "run_log").write("run_log", Warehouse(spark, folder).run_log)


def latest_observation_per_incident(spark: SparkSession, folder: str) -> DataFrame:
    """Each incident's winning observation over the whole log."""
    return dedup.latest_observation_per_incident(Warehouse(spark, folder).observations)


def distinct_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per incident and source change time (the latest observation of it)."""
    return Warehouse(spark, folder).versions


def change_events(spark: SparkSession, folder: str) -> DataFrame:
    """First versions and attribute changes, under three-valued comparison."""
    return Warehouse(spark, folder).change_events


def incident_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history, written partitioned by the date of valid_from."""
    return _store(spark, "incident_history").write(
        "incident_history", Warehouse(spark, folder).incident_history,
        partition_by=[("valid_from_date", F.to_date("valid_from"))], cluster_by=["incident_id"],
    )


def incident_history_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history where NULL equals NULL."""
    return Warehouse(spark, folder).incident_history_null_safe


def history_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each incident's attribute version valid at the fixed instant AS_OF."""
    return history.history_as_of(Warehouse(spark, folder).incident_history, AS_OF)


def history_changes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Opened and closed history versions per day, to spot change storms in a feed."""
    return history.changes_by_day(Warehouse(spark, folder).incident_history)


def enriched_snapshot_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Each located observation with the attributes valid at its snapshot time."""
    return _store(spark, "enriched_snapshot").write(
        "fact_incident_snapshot_enriched", Warehouse(spark, folder).enriched,
        partition_by=[("snapshot_date", F.to_date("snapshot_ts"))], cluster_by=["incident_id"],
    )


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent snapshot of the observation log; an empty log is an error."""
    latest = merge.latest_snapshot(Warehouse(spark, folder).observations)
    if not latest.take(1):
        raise ValueError("the observation log holds no snapshot")
    return latest


def current_state_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """incident_state with every observed snapshot merged, written as a new table version."""
    return _store(spark, "current_state").write("incident_current", Warehouse(spark, folder).current_state)


def _first_snapshot(wh: Warehouse) -> DataFrame:
    first = merge.earliest_snapshot(wh.observations).take(1)
    if not first:
        raise ValueError("the observation log holds no snapshot")
    return wh.observations.where(F.col("snapshot_id") == F.lit(first[0]["snapshot_id"]))


def current_state_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the earliest snapshot into incident_state; write the result as a new version."""
    wh = Warehouse(spark, folder)
    merged = merge.merge_snapshot(wh.state, _first_snapshot(wh), loaded_at=F.lit(REPORT_TIME).cast("timestamp"))
    store = _store(spark, "current_state_merge")
    return store.write("incident_current", merged)


def merge_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """How each incident of the earliest snapshot fares against incident_state."""
    wh = Warehouse(spark, folder)
    return merge.merge_outcomes(wh.state, _first_snapshot(wh))


def incident_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """How each incident unfolded: first and last seen, duration, versions, texts and places."""
    wh = Warehouse(spark, folder)
    return reports.incident_lifecycle(wh.staged_observations, wh.keyed_snapshot)


def location_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Location cells ranked by incidents in each month, with the change from the month before."""
    return reports.location_hotspots(Warehouse(spark, folder).keyed_current)


def secondary_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents that began within two hours and two kilometres of an earlier one, which may have caused them."""
    return proximity.secondary_incidents(Warehouse(spark, folder).current_state)
