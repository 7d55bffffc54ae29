"""Load landed NDJSON files as they arrive, with whole-file acceptance.

Nothing marks the last line of a file, and its lines may arrive in several
batches. So every batch appends its lines to a log, typed if they are good and
with the broken rule if they are bad. A file is rejected as soon as the log has a
bad line of it, which also takes back the good lines that came before. The
accepted rows therefore don't depend on how lines were dealt to batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadledger.operators import landed
from roadledger.operators.joins import checked_broadcast
from roadledger.schemas import LANDED_LINES, OBSERVATION, OBSERVATION_COLUMNS
from roadledger.sinks.table_store import FileSystem
from roadledger.streaming.common import run_to_end, table_stream

PARTITIONS = ["bad", "batch_id"]
LOG = T.StructType([*OBSERVATION.fields, T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
                    T.StructField("reason", T.StringType()), T.StructField("bad", T.BooleanType()), T.StructField("batch_id", T.LongType())])


class LandedLog:
    """All landed lines that have arrived. Bad ones lie apart, so that verdicts are found without reading the rest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def append(self, lines: DataFrame, batch_id: int) -> None:
        """Add a batch; adding it again replaces it."""
        rows = landed.typed_lines(lines).withColumns({"bad": F.col("reason").isNotNull(), "batch_id": F.lit(batch_id)})
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy(*PARTITIONS).parquet(self.root))

    def _lines(self, bad: bool) -> DataFrame:
        exists = FileSystem(self.spark, self.root).exists(self.root)
        log = self.spark.read.schema(LOG).parquet(self.root) if exists else self.spark.createDataFrame([], LOG)
        return log.where(F.col("bad") == bad)

    def rejected_files(self) -> DataFrame:
        """Files with a bad line so far: ``file_name``, the ``first_bad_line`` and its ``reason``."""
        first = F.min(F.struct("line_no", "reason")).alias("first")
        return self._lines(True).groupBy("file_name").agg(first).select("file_name", F.col("first.line_no").alias("first_bad_line"), "first.reason")

    def accepted_rows(self) -> DataFrame:
        """The observations of all files without a bad line so far, repeats kept."""
        rejected = checked_broadcast(self.rejected_files().select("file_name"))
        return self._lines(False).join(rejected, "file_name", "left_anti").select(*OBSERVATION_COLUMNS)


def load_landed_stream(spark: SparkSession, source_folder: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over ``landed_lines`` files in ``source_folder``; return the rows of all files accepted so far.

    ``LandedLog(spark, f"{root}/lines").rejected_files()`` reports the others.
    """
    log = LandedLog(spark, f"{root}/lines")
    run_to_end(table_stream(spark, source_folder, "landed_lines", LANDED_LINES, files_per_batch), log.append, f"{root}/checkpoint")
    return log.accepted_rows()
