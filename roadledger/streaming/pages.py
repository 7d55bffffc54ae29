"""Ingest API pages read as a stream: one snapshot per completed pull and feed.

Pages of a pull may arrive over several micro-batches. Every batch first
parses its pages and appends their records to a store, so no page is ever parsed
again, then finds the runs (pull, feed) whose page
sequence is now complete up to its stop (an empty or unaccepted page, or the
request's page cap) and that were not handled before, and runs them with the
batch ingestion code: validate, land, append observations, merge current
state, advance cursors. Handled runs are recorded, so a replayed batch does
not ingest a run twice, and every write replaces its own snapshot anyway.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.operators.joins import checked_broadcast
from roadledger.plans import sources as S
from roadledger.plans.ingest import Lake, merge_loads, run_backfills, run_incremental_pulls
from roadledger.plans.warehouse import REPORT_TIME
from roadledger.schemas import API_PAGES
from roadledger.sinks.table_store import FileSystem
from roadledger.sources import pages as P
from roadledger.streaming.common import run_to_end, table_stream


def complete_runs(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """(pull_id, feed) whose pages 1..stop are all present among the mapped ``pages``."""
    limits = S.pull_limits(pages, requests)
    present = pages.select(*P.PULL_KEYS, "page_number").distinct()
    counted = present.join(limits, P.PULL_KEYS).where(F.col("page_number") <= F.col("last_page")).groupBy(
        *P.PULL_KEYS, "last_page", "stop_page", "max_pages").agg(F.count(F.lit(1)).alias("_n"))
    ends = F.coalesce(F.col("stop_page") <= F.col("last_page"), F.lit(False)) | F.coalesce(
        F.col("last_page") == F.col("max_pages"), F.lit(False))
    return counted.where((F.col("_n") == F.col("last_page")) & ends).select(*P.PULL_KEYS)


def ingest_page_stream(spark: SparkSession, source_folder: str, requests: DataFrame, lake: Lake,
                       files_per_batch: int | None = None, loaded_at: datetime = REPORT_TIME) -> DataFrame:
    """Run the stream over ``api_pages`` files in ``source_folder``; return the current state.

    All runs that a batch completes are merged in one call, in the order in which
    they were requested, and the rows written are stamped ``loaded_at``.
    """
    page_store = f"{lake.root}/pages"
    handled = f"{lake.root}/handled_runs"

    fs = FileSystem(spark, lake.root)

    def read_handled() -> DataFrame:
        if fs.exists(handled):
            return spark.read.parquet(handled).select(*P.PULL_KEYS)
        return spark.createDataFrame([], "pull_id bigint, feed string")

    def handle(batch: DataFrame, batch_id: int) -> None:
        mapped = S.records_mapped(batch)
        (mapped.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(page_store))
        # Runs that were handled before are left out first, so that their records aren't read again.
        pages = spark.read.schema(mapped.schema).parquet(page_store).join(checked_broadcast(read_handled()), P.PULL_KEYS, "left_anti")
        ready = complete_runs(pages, requests)
        # The runs completed by this batch, materialised once so every step sees the same set.
        ready_df = (ready.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
                    .parquet(f"{lake.root}/ready/{batch_id:012d}"))
        ready_df = spark.read.parquet(f"{lake.root}/ready/{batch_id:012d}").select(*P.PULL_KEYS)
        if not ready_df.take(1):
            return
        these = pages.join(checked_broadcast(ready_df), P.PULL_KEYS, "left_semi")
        loads: list[DataFrame] = []
        run_incremental_pulls(lake, these, requests, loads)
        run_backfills(lake, these, requests, loads)
        merge_loads(lake, loads, F.lit(loaded_at).cast("timestamp"))
        ready_df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(handled)

    stream = table_stream(spark, source_folder, "api_pages", API_PAGES, files_per_batch)
    run_to_end(stream, handle, f"{lake.root}/checkpoint")
    return lake.state()
