"""Read the stored tables of a table folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.schemas import TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` and project it onto the declared schema.

    Columns are selected and cast by name, so a file with extra columns or a
    different physical order still yields the declared layout, and Parquet
    column pruning and filter pushdown apply to whatever the caller keeps.
    """
    schema = TABLES[name]
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy handles on the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        alias = {
            "observations": "incident_observations",
            "state": "incident_state",
            "pages": "api_pages",
            "lines": "landed_lines",
            "requests": "pull_requests",
            "cursors": "cursor_state",
            "changes": "source_changes",
        }
        if name in alias:
            return read_table(self.spark, self.folder, alias[name])
        raise AttributeError(name)
