"""Reports on incidents: how each one unfolded, and where they concentrate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def incident_lifecycle(staged: DataFrame, keyed: DataFrame) -> DataFrame:
    """Per incident: when it was seen and changed, and how many versions, texts and places it had.

    ``staged`` has the staged observations and ``keyed`` the located ones with
    their ``location_key``. Repeated rows change nothing. ``duration_seconds`` runs
    from the earliest start to the last change and is negative if that came first.
    """
    places = keyed.groupBy("incident_id").agg(F.count_distinct("location_key").alias("places"))
    seen = staged.groupBy("incident_id").agg(
        F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen"),
        F.count_distinct("snapshot_id").alias("snapshots"), F.min("start_ts").alias("started_at"),
        F.max("source_updated_at").alias("last_changed"), F.count_distinct("source_updated_at").alias("versions"),
        F.count_distinct(F.struct("incident_info", "description")).alias("texts"))
    duration = (F.unix_micros("last_changed") - F.unix_micros("started_at")) / 1e6
    return seen.join(places, "incident_id", "left").select(
        "incident_id", "first_seen", "last_seen", "snapshots", "started_at", "last_changed", duration.alias("duration_seconds"),
        "versions", "texts", F.coalesce("places", F.lit(0)).alias("places"))


def location_hotspots(keyed: DataFrame) -> DataFrame:
    """Location cells of each month by their number of incidents, with the change from the month before.

    ``keyed`` has one row per incident. Cells with equal numbers share a rank. Ranks
    come from the distinct numbers of a month, which are few, so no task sorts all
    cells of a month.
    """
    counts = (keyed.where("location_key IS NOT NULL").groupBy(F.trunc("start_ts", "month").alias("month"), "location_key")
              .agg(F.count("*").alias("incidents")))
    by_month = Window.partitionBy("location_key").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    changed = counts.withColumn("change", F.col("incidents") - F.when(follows, F.lag("incidents").over(by_month)).otherwise(0))
    ahead = Window.partitionBy("month").orderBy(F.desc("incidents")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (counts.groupBy("month", "incidents").agg(F.count("*").alias("cells"))
             .select("month", "incidents", (F.coalesce(F.sum("cells").over(ahead), F.lit(0)) + 1).alias("place_rank")))
    return changed.join(ranks, ["month", "incidents"]).select("month", "location_key", "incidents", "change", "place_rank")
