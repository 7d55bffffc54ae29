"""Keep the type-2 history from the source's own stream of changes.

Pulls see only the newest version of a record, so a history made from them lacks
what was replaced between two pulls. The source's stream has every version, but
in any order: a late one may split an interval, or decide whether the next one is
a change at all. So all versions are kept, in buckets of incidents, each with the
interval that it opens, if any. A batch works out the intervals of the buckets it
touches anew, and one table version makes versions and intervals visible together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadledger.operators import history
from roadledger.operators import live_source as L
from roadledger.operators import records as R
from roadledger.operators.dedup import nulls_last_desc, pick_max
from roadledger.operators.sequence import has_large_key
from roadledger.schemas import SOURCE_CHANGES
from roadledger.session import work_root
from roadledger.sinks.bucketed_table import BucketedTable
from roadledger.sinks.table_store import FileSystem
from roadledger.streaming.common import run_to_end, table_stream

_KEYS = ["incident_id", "source_updated_at"]
VERSIONS = T.StructType([
    T.StructField("incident_id", T.StringType()), T.StructField("source_updated_at", T.TimestampType()),
    T.StructField("incident_info", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("published_at", T.TimestampType()), T.StructField("change_id", T.LongType()),
    T.StructField("opens", T.BooleanType()), T.StructField("valid_to", T.TimestampType())])
_GIVEN = VERSIONS.fieldNames()[:6]
REJECTED = T.StructType([*SOURCE_CHANGES.fields, T.StructField("errors", T.ArrayType(T.StringType())), T.StructField("batch_id", T.LongType())])


class SourceHistory:
    """All versions that the source has published, the history they give, and the invalid ones apart."""

    def __init__(self, spark: SparkSession, root: str, **table_options: int):
        self.spark, self.rejects = spark, f"{root}/rejected"
        self.versions = BucketedTable(spark, f"{root}/versions", "incident_id", VERSIONS, **table_options)

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Add a batch of source changes. Adding rows again, in this batch or another, changes nothing."""
        work_root(self.spark)
        parsed = L.with_source_record(changes.withColumn("text", F.col("record")))
        fields = [R.incident_id().alias("incident_id"), R.incident_info().alias("incident_info"), R.description().alias("description")]
        read = parsed.select(*[c for c in SOURCE_CHANGES.fieldNames() if c != "record"], F.col("text").alias("record"), "valid",
                             R.errors().alias("errors"), *fields).checkpoint()
        (read.where("NOT valid").withColumn("batch_id", F.lit(batch_id)).select(*REJECTED.fieldNames()).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.rejects))
        new = read.where("valid").withColumnRenamed("updated_at", "source_updated_at").select(*_GIVEN)
        if new.isEmpty():
            return
        buckets = self.versions.touched(new)
        latest = [*nulls_last_desc("published_at"), F.col("change_id").alias("_by_change_id")]
        known = pick_max(self.versions.read(buckets).select(*_GIVEN).unionByName(new), _KEYS, latest, _GIVEN).checkpoint()
        self.versions.replace(with_intervals(known), buckets)

    def read(self) -> DataFrame:
        """The history: one row per change of an incident's texts, with its validity interval."""
        return self.versions.read().where("opens").select(
            "incident_id", "incident_info", "description", F.col("source_updated_at").alias("valid_from"), "valid_to",
            F.col("valid_to").isNull().alias("is_current"))

    def rejected(self) -> DataFrame:
        """The source changes whose record is invalid, with the rules that it breaks."""
        exists = FileSystem(self.spark, self.rejects).exists(self.rejects)
        rows = self.spark.read.schema(REJECTED).parquet(self.rejects) if exists else self.spark.createDataFrame([], REJECTED)
        return rows.drop("batch_id").dropDuplicates(["change_id"])


def with_intervals(versions: DataFrame) -> DataFrame:
    """Add to all ``versions`` of some incidents whether each ``opens`` an interval, and its ``valid_to``."""
    spread = has_large_key(versions, ["incident_id"])
    ordered = versions.withColumns({"snapshot_ts": F.col("published_at"), "snapshot_id": F.col("change_id")})
    intervals = history.incident_history(history.change_events(ordered, spread=spread), spread=spread).select(
        "incident_id", F.col("valid_from").alias("source_updated_at"), "valid_to", F.lit(True).alias("opened"))
    return versions.join(intervals, _KEYS, "left").withColumn("opens", F.col("opened").isNotNull()).select(*VERSIONS.fieldNames())


def maintain_source_history(spark: SparkSession, source_folder: str, root: str, files_per_batch: int | None = None) -> SourceHistory:
    """Run the stream over ``source_changes`` files in ``source_folder``, from where it was left."""
    kept = SourceHistory(spark, root)
    run_to_end(table_stream(spark, source_folder, "source_changes", SOURCE_CHANGES, files_per_batch), kept.add, f"{root}/checkpoint")
    return kept
