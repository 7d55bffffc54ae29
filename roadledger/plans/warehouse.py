"""The derived tables of the star schema, built lazily from a table folder.

The chain is

    observations --stage--> staged --key--> snapshot fact
                 \\--versions--> change events --> history
    state + observations --merge--> current --stage/key--> dim_incident, dim_location, fact_incident
    snapshot fact + history + dim_incident --as-of--> enriched snapshot fact
    staged --group--> run log

Each property is computed once per Warehouse and shared by the tables that
depend on it. Nothing runs until a result is written or collected.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.operators import asof, dedup, history, location, marts, merge, staging
from roadledger.operators.joins import of_incidents
from roadledger.operators.sequence import has_large_key
from roadledger.session import configure
from roadledger.sources.tables import Tables

# The fixed clock of the registered reports, so that their results repeat:
# merges and the run log are stamped at REPORT_TIME, freshness is judged at
# CHECK_TIME, point-in-time views look at AS_OF, and incremental maintenance
# starts from a target built before INCREMENTAL_CUTOFF.
REPORT_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)
CHECK_TIME = datetime(2026, 1, 2, tzinfo=timezone.utc)
AS_OF = datetime(2025, 11, 15, tzinfo=timezone.utc)
INCREMENTAL_CUTOFF = datetime(2025, 12, 1, tzinfo=timezone.utc)


class Warehouse:
    """Lazy star schema over one folder of tables.

    ``observations_before`` restricts every input to observations with
    ``snapshot_ts`` before that instant (the state as it was then).
    """

    def __init__(self, spark: SparkSession, folder: str, now: datetime = REPORT_TIME,
                 observations_before: datetime | None = None, rows_per_task: int | None = None):
        self.spark = configure(spark)
        self.tables = Tables(spark, folder)
        self.now = now
        self.before = observations_before
        self.rows_per_task = rows_per_task

    def use(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (typically the read-back of a written table) as the derived table ``name``."""
        self.__dict__[name] = df

    def of_incidents(self, incidents: DataFrame) -> Warehouse:
        """The same tables for some ``incidents`` only, worked out from just their rows."""
        some = Warehouse(self.spark, self.tables.folder, self.now, self.before, self.rows_per_task)
        some.use("observations", of_incidents(self.observations, incidents))
        some.use("state", of_incidents(self.state, incidents))
        return some

    @cached_property
    def observations(self) -> DataFrame:
        obs = self.tables.observations
        if self.before is not None:
            obs = obs.where(F.col("snapshot_ts") < F.lit(self.before).cast("timestamp"))
        return obs

    @cached_property
    def state(self) -> DataFrame:
        return self.tables.state

    @cached_property
    def spread(self) -> bool:
        """Whether ordered scans share the rows of an incident among tasks; decided once, from the log."""
        return has_large_key(self.observations, ["incident_id"], self.rows_per_task)

    @cached_property
    def staged_observations(self) -> DataFrame:
        return staging.staged_observations(self.observations)

    @cached_property
    def current_state(self) -> DataFrame:
        """incident_state with every observed snapshot merged in, oldest first."""
        return merge.merge_current(self.state, self.observations, loaded_at=F.lit(self.now).cast("timestamp"))

    @cached_property
    def staged_current(self) -> DataFrame:
        return staging.staged_current(self.current_state)

    @cached_property
    def keyed_current(self) -> DataFrame:
        return location.location_keyed_current(self.staged_current)

    @cached_property
    def keyed_snapshot(self) -> DataFrame:
        return location.location_keyed_snapshot(self.staged_observations)

    @cached_property
    def dim_incident(self) -> DataFrame:
        return marts.dim_incident(self.staged_current)

    @cached_property
    def dim_location(self) -> DataFrame:
        return marts.dim_location(self.keyed_current)

    @cached_property
    def fact_incident(self) -> DataFrame:
        return marts.fact_incident(self.keyed_current)

    @cached_property
    def fact_incident_snapshot(self) -> DataFrame:
        return marts.fact_incident_snapshot(self.keyed_snapshot)

    @cached_property
    def versions(self) -> DataFrame:
        return dedup.distinct_versions(self.staged_observations)

    @cached_property
    def change_events(self) -> DataFrame:
        return history.change_events(self.versions, spread=self.spread)

    @cached_property
    def incident_history(self) -> DataFrame:
        return history.incident_history(self.change_events, spread=self.spread)

    @cached_property
    def incident_history_null_safe(self) -> DataFrame:
        events = history.change_events(self.versions, null_safe=True, spread=self.spread)
        return history.incident_history(events, spread=self.spread)

    @cached_property
    def enriched(self) -> DataFrame:
        return asof.enrich_as_of(self.fact_incident_snapshot, self.incident_history, self.dim_incident, spread=self.spread)

    @cached_property
    def run_log(self) -> DataFrame:
        return marts.run_log(self.staged_observations, self.now)
