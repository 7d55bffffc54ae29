"""Helpers shared by the streams: table folders as file streams, runs to their end."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``.

    The table is ``<folder>/<name>.parquet``, one file or a folder of part files;
    part files are picked up as they arrive.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet*")


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()

