"""Repair the tables after outages and failed runs, with one catch-up pull per feed.

Scheduled pulls ask for recent changes only. What they missed for longer stays
missing until somebody asks for it again. Here the state is compared with what the
source offers, and each feed is pulled once, from the oldest change that is behind.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.operators import live_source as L
from roadledger.operators.joins import checked_broadcast
from roadledger.plans import source_sync
from roadledger.plans.ingest import Lake
from roadledger.session import configure, run_folder, work_root
from roadledger.sources.tables import Tables

# The table that lists the incidents which a repair could not bring up to date.
STILL_BEHIND = "behind_source"


def repair(lake: Lake, changes: DataFrame, instant: datetime) -> DataFrame:
    """Pull again, at ``instant``, what the lake's state lacks; one row per feed with incidents that are behind.

    A feed's pull fails, and leaves no trace, if it takes an invalid record. The
    incidents that are behind afterwards are listed in the lake's table
    ``behind_source``. A second repair finds nothing to do for feeds that were loaded.
    """
    work_root(lake.spark)
    records = L.records_on_offer(changes, instant)
    newest = L.newest_on_offer(records)
    behind = behind_source(newest, lake)
    # An incident is pulled from each feed that has its latest change.
    feeds = behind.join(newest, ["incident_id", "source_updated_at"]).groupBy("feed").agg(
        F.count("*").alias("behind"), F.min("source_updated_at").alias("since")).checkpoint()
    taken = records.join(checked_broadcast(feeds.select("feed", "since")), "feed").where("updated_at >= since")
    found = taken.groupBy("feed").agg(F.count("*").alias("n"), F.count_if(~F.col("valid")).alias("invalid"), F.max("updated_at").alias("latest"))
    loaded = F.col("invalid") == 0
    pulls = feeds.join(found, "feed").select(
        "feed", "behind", "since", F.when(loaded, "loaded").otherwise("failed").alias("status"), F.when(loaded, F.col("n")).alias("rows"),
        F.when(loaded, F.col("latest")).alias("watermark_after"), L.at(instant).alias("scheduled_at")).checkpoint()
    accepted = taken.join(checked_broadcast(pulls.where("status = 'loaded'").select("feed", "scheduled_at")), "feed")
    source_sync.apply_pulls(lake, pulls, source_sync.as_observed(accepted.withColumn("run_type", F.lit(L.DAILY)), "repair"))
    lake.tables.write(STILL_BEHIND, behind_source(newest, lake))
    return pulls.select("feed", "behind", "since", "status", "rows")


def behind_source(newest: DataFrame, lake: Lake) -> DataFrame:
    """The incidents that the lake's state lacks, or has in an older version than the source."""
    return L.reconciled(newest, lake.state()).where("verdict IN ('missing', 'stale')")


def source_repair(spark: SparkSession, folder: str) -> DataFrame:
    """After two weeks of daily pulls with an outage and failed runs, pull again what they left missing or stale."""
    lake = Lake.seeded(configure(spark), folder, run_folder(spark, "source_repair"))
    changes = L.source_versions(Tables(spark, folder).changes)
    source_sync.apply_pulls(lake, *source_sync.scheduled_pulls(changes, source_sync.FIRST_DAILY, source_sync.RECONCILED_AT))
    return repair(lake, changes, source_sync.RECONCILED_AT)
