"""Take back the snapshots of a faulty period after later ones were merged.

A bad pull can't be undone by restoring an old copy of the tables, because that
would lose everything since. Instead its observations are withdrawn from the log,
and what they had changed is worked out again from the observations that remain:
current rows that came from them, and the history of the incidents they name.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.operators import dedup, history, merge, staging
from roadledger.operators.joins import of_incidents
from roadledger.operators.sequence import has_large_key
from roadledger.plans.ingest import Lake, about_incidents
from roadledger.plans.quality import write_marts
from roadledger.plans.warehouse import REPORT_TIME, Warehouse
from roadledger.schemas import HISTORY
from roadledger.session import configure, run_folder, work_root
from roadledger.sinks.bucketed_table import BucketedTable
from roadledger.sources.tables import Tables

# The faulty period that the registered job takes back.
FAULTY_SINCE = datetime(2025, 12, 10, tzinfo=timezone.utc)
FAULTY_UNTIL = datetime(2025, 12, 13, tzinfo=timezone.utc)


def history_table(lake: Lake) -> BucketedTable:
    return BucketedTable(lake.spark, f"{lake.root}/incident_history", "incident_id", HISTORY)


def history_of(observations: DataFrame, spread: bool) -> DataFrame:
    """The type-2 history that ``observations`` give; ``spread`` lets several tasks share the rows of large incidents."""
    versions = dedup.distinct_versions(staging.staged_observations(observations))
    return history.incident_history(history.change_events(versions, spread=spread), spread=spread)


def withdraw_snapshots(lake: Lake, first_state: DataFrame, since: datetime, until: datetime, loaded_at: datetime) -> DataFrame:
    """Withdraw all snapshots of ``[since, until)`` from the lake's log, state and history.

    ``first_state`` is the state that the log's merges began with. Returns one row
    per incident whose current row came from a withdrawn observation: ``restored``
    with the lineage of the row that takes its place, which is stamped ``loaded_at``
    if it comes from the log, or ``removed``. Other incidents keep their rows: what
    did not win before does not matter when it is gone.
    """
    work_root(lake.spark)
    lake.observations.withdraw(since, until)
    remaining = lake.observations.read()
    inside = (F.col("last_snapshot_ts") >= F.lit(since).cast("timestamp")) & (F.col("last_snapshot_ts") < F.lit(until).cast("timestamp"))
    lost = lake.current.from_log().where(inside).select("incident_id", F.col("last_snapshot_id").alias("withdrawn_snapshot_id")).checkpoint()
    restored = merge.merge_in_any_order(
        of_incidents(first_state, lost).withColumn("from_log", F.lit(False)),
        of_incidents(remaining, lost).withColumn("loaded_at", F.lit(loaded_at))).checkpoint()
    named = lake.observations.withdrawn().select("incident_id").distinct().checkpoint()
    about_named = of_incidents(remaining, named)
    history_table(lake).restate(named, history_of(about_named, has_large_key(about_named, ["incident_id"])))
    lake.current.restate(lost, restored)
    now = restored.select(F.col("incident_id").alias("_id"), F.lit("restored").alias("outcome"), F.col("last_snapshot_id").alias("snapshot_id"),
                          F.col("last_snapshot_ts").alias("snapshot_ts"), "source_updated_at")
    return lost.join(now, F.col("incident_id").eqNullSafe(F.col("_id")), "left").select(
        "incident_id", F.coalesce("outcome", F.lit("removed")).alias("outcome"), "withdrawn_snapshot_id", "snapshot_id", "snapshot_ts", "source_updated_at")


def loaded_lake(spark: SparkSession, folder: str, root: str) -> Lake:
    """A lake that holds the folder's log, the state it leads to and its history."""
    lake, tables = Lake(spark, root), Tables(spark, folder)
    lake.observations.append(tables.observations)
    log = lake.observations.read()
    about = about_incidents(tables.state, log)
    lake.current.begin(tables.state, log.withColumn("loaded_at", F.lit(REPORT_TIME)), about)
    spread = has_large_key(log, ["incident_id"])
    history_table(lake).replace(history_of(log, spread), about=about, grouped=not spread)
    return lake


def snapshot_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Take back three days of faulty snapshots, then bring all derived tables in line with the remaining log."""
    lake = loaded_lake(configure(spark), folder, run_folder(spark, "snapshot_rollback"))
    outcomes = withdraw_snapshots(lake, Tables(spark, folder).state, FAULTY_SINCE, FAULTY_UNTIL, REPORT_TIME)
    wh = Warehouse(spark, folder)
    for name, table in (("observations", lake.observations.read()), ("current_state", lake.state()), ("incident_history", history_table(lake).read())):
        wh.use(name, table)
    write_marts(wh, lake.tables)
    return outcomes
