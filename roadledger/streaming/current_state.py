"""Keep the current state up to date from the observation log read as a stream.

Each micro-batch is merged into the state table, and only the buckets of its
incidents are rewritten. The table remembers which rows came from the log, so the
result doesn't depend on the order in which snapshots, or parts of them, arrive.
A batch repeated after a restart changes nothing. Rows that a batch writes are
stamped with the batch's latest snapshot time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.schemas import OBSERVATION
from roadledger.sinks.bucketed_table import StateTable
from roadledger.streaming.common import run_to_end, table_stream


def maintain_current_state(spark: SparkSession, source_folder: str, initial_state: DataFrame, root: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over ``incident_observations`` files in ``source_folder``; return the state."""
    state = StateTable(spark, f"{root}/incident_current")
    if not state.exists():
        state.begin(initial_state)

    def handle(batch: DataFrame, batch_id: int) -> None:
        stamp = batch.agg(F.max("snapshot_ts")).collect()[0][0]
        if stamp is not None:
            state.merge(batch.withColumn("loaded_at", F.lit(stamp)))

    run_to_end(table_stream(spark, source_folder, "incident_observations", OBSERVATION, files_per_batch), handle, f"{root}/checkpoint")
    return state.read()
