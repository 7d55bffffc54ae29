"""Versioned Parquet tables: write a new version, then make it current.

Plain Parquet has no atomic update, and overwriting a folder that the same
plan reads destroys it. So each write goes to a fresh version folder
``<root>/<table>/v000001``; only after the write job has committed is an empty
marker ``<root>/<table>/_current/v000001`` created. Readers take the highest
marked version, so they see either the old or the new table, never a partial
one. Old versions are left in place for readers still using them.

Partitioned writes are rebalanced by the partition column (adaptive execution
splits oversized partitions and merges small ones) and sorted within each
task by the partition and clustering columns, so files are few, sorted, and
their statistics let scans skip row groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

_MARKERS = "_current"


class FileSystem:
    """The Hadoop file system of a path, as seen from the Spark driver."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._p(path)))

    def touch(self, path: str) -> None:
        self._fs.create(self._p(path), True).close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._p(path), True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()


    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a new file whose whole text appears at once."""
        folder, name = path.rsplit("/", 1)
        self.write_text(f"{folder}/.{name}", text)
        if not self._fs.rename(self._p(f"{folder}/.{name}"), self._p(path)):
            raise FileExistsError(path)


class TableStore:
    """Named, versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Published versions of a table, oldest first."""
        return [v for v in self.fs.list_names(f"{self._table(name)}/{_MARKERS}") if v.startswith("v")]

    def current_path(self, name: str) -> str | None:
        published = self.versions(name)
        return f"{self._table(name)}/{published[-1]}" if published else None

    def write(self, name: str, df: DataFrame, partition_by: Sequence[tuple[str, Column]] = (),
              cluster_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the next version of ``name``, publish it, and return the read-back.

        ``partition_by`` lists (folder column, expression) pairs, e.g.
        ``("snapshot_date", to_date("snapshot_ts"))``; the folder column is not
        part of the returned columns. ``cluster_by`` orders rows within files.
        """
        existing = [int(v[1:]) for v in self.fs.list_names(self._table(name)) if v.startswith("v") and v[1:].isdigit()]
        version = f"v{(max(existing) + 1 if existing else 1):06d}"
        path = f"{self._table(name)}/{version}"
        columns = df.columns
        out = df
        part_cols = [c for c, _ in partition_by]
        for column, expr in partition_by:
            out = out.withColumn(column, expr)
        if part_cols:
            out = out.hint("rebalance", *part_cols)
        if part_cols or cluster_by:
            out = out.sortWithinPartitions(*part_cols, *cluster_by)
        writer = out.write.mode("errorifexists").option("compression", "zstd")
        if part_cols:
            writer = writer.partitionBy(*part_cols)
        writer.parquet(path)
        self.fs.touch(f"{self._table(name)}/{_MARKERS}/{version}")
        return self.read(name, df.schema, columns, part_cols and out.select(*part_cols).schema)

    def read(self, name: str, schema: T.StructType | None = None, columns: Sequence[str] | None = None,
             partition_schema: T.StructType | None = None) -> DataFrame:
        """The current version of ``name`` (optionally with a declared schema)."""
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no published version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            full = T.StructType(list(schema.fields) + (list(partition_schema.fields) if partition_schema else []))
            reader = reader.schema(full)
        df = reader.parquet(path)
        return df.select(*columns) if columns else df

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))
