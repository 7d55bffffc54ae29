"""What the corpus operators share: reading tables, cutting lineage, running totals, remembered words."""

from __future__ import annotations

import os
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadledger.session import run_folder, work_root

# White space that separates words, as a character class body and as characters.
WHITE = r"\x20\x09-\x0D"
WHITE_CHARS = " \t\n\x0b\f\r"
WORD = f"[^{WHITE}]+"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_package(spark: SparkSession) -> SparkSession:
    """Let Python workers on this machine import the library from where it was loaded here.

    On a cluster, install the library on the executors or pass it with ``--py-files``.
    """
    root, environment = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment
    if root not in environment.get("PYTHONPATH", "").split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [environment.get("PYTHONPATH"), root]))
    return spark


def stored(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def text_hash() -> Column:
    """128 bits that stand for the whole text as stored."""
    return F.unhex(F.md5(whole_text()))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, so lost executors repeat nothing before it.

    Its shuffle files are removed then, as nothing reads them again. Spark takes
    that setting from when a DataFrame is made, hence the ``select``.
    """
    conf = df.sparkSession.conf
    work_root(df.sparkSession)
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def placed_by(key: str, df: DataFrame) -> DataFrame:
    """``df`` computed once and stored by the hash of ``key``, so that grouping by it later moves none of these rows.

    Spark remembers where rows lie only if the plan wasn't adaptive.
    """
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return settled(df.repartition(int(conf.get("spark.sql.shuffle.partitions")), key))
    finally:
        conf.set("spark.sql.adaptive.enabled", before)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` computed once into a compressed table in the shared work folder, for wide rows that are read by column."""
    folder = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def matches(left: DataFrame, right: DataFrame, columns: dict[str, str]) -> Column:
    """Join condition ``left.key = right.key`` for each pair in ``columns``, where NULL equals NULL."""
    condition = F.lit(True)
    for mine, theirs in columns.items():
        condition &= left[mine].eqNullSafe(right[theirs])
    return condition


def with_total_before(df: DataFrame, value: str, order: Sequence[str], group: str | None = None) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows that precede each row in ``order``, per ``group``.

    The rows are range-sorted over all tasks, each task's slice is summed by
    itself, and the slice totals (one row per slice and group) give every slice
    its start. A group of any size is therefore spread over many tasks.
    """
    keys = [group] if group else []
    slices = settled(df.repartitionByRange(*keys, *order).withColumn("slice", F.spark_partition_id()))
    earlier = Window.partitionBy(*keys, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slices.groupBy(*keys, "slice").agg(F.sum(value).alias("slice_total"))
              .select(F.col("slice").alias("of_slice"), *[F.col(k).alias(f"of_{k}") for k in keys],
                      F.coalesce(F.sum("slice_total").over(ahead), F.lit(0)).alias("slice_start")))
    placed = slices.withColumn("in_slice", F.coalesce(F.sum(value).over(earlier), F.lit(0)))
    joined = placed.join(starts, matches(placed, starts, {"slice": "of_slice", **{k: f"of_{k}" for k in keys}}))
    return joined.select(*df.columns, (F.col("in_slice") + F.col("slice_start")).alias("before"))


def with_row_results(docs: DataFrame, results: DataFrame, text_hash: Column, name: str) -> DataFrame:
    """Join ``results`` of single documents (``doc_id``, ``text_hash``, ...) back to the whole documents.

    The other columns of ``results`` arrive as the struct ``name``. Where rows
    repeat both id and text, each of them gets one of the results.
    """
    values = F.struct(*[c for c in results.columns if c not in ("doc_id", "text_hash")])
    by_text = settled(results.groupBy(F.col("doc_id").alias(f"{name}_id"), F.col("text_hash").alias(f"{name}_hash"))
                      .agg(F.collect_list(values).alias(f"{name}_all")))
    keyed = docs.withColumn(f"{name}_key", text_hash)
    if not by_text.where(F.size(f"{name}_all") > 1).isEmpty():
        keyed = keyed.dropDuplicates(["doc_id", f"{name}_key"])
    joined = keyed.join(by_text, matches(keyed, by_text, {"doc_id": f"{name}_id", f"{name}_key": f"{name}_hash"}))
    return joined.select(*docs.columns, F.explode(f"{name}_all").alias(name))


def kept_rows(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judged`` (``doc_id``, ``text_hash``, ``kept``) keeps, with all their columns.

    Ids may be NULL or repeated, so id and text together tell rows apart. Rows that
    repeat both stay once, if one of them is kept.
    """
    texts = settled(judged.groupBy(F.col("doc_id").alias("judged_id"), F.col("text_hash").alias("judged_hash"))
                    .agg(F.bool_or("kept").alias("stays"), F.count("*").alias("together")))
    gone, keyed = texts.where(~F.col("stays")), docs.withColumn("judged_key", text_hash())
    left = keyed.join(gone, matches(keyed, gone, {"doc_id": "judged_id", "judged_key": "judged_hash"}), "left_anti")
    if not texts.where("stays AND together > 1").isEmpty():
        left = left.dropDuplicates(["doc_id", "judged_key"])
    return left.select(*docs.columns)


def with_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    """The texts with each byte of their UTF-8 replaced as ``table`` says, which may map ASCII to ASCII only."""
    _, offsets, data = texts.buffers()
    changed = pa.py_buffer((data.to_pybytes() if data else b"").translate(table))
    return pa.StringArray.from_buffers(len(texts), offsets, changed, offset=texts.offset) if len(texts) else texts


def packed(numbers: np.ndarray) -> bytes:
    """Numbers of 32 bits, compressed."""
    return pa.compress(numbers.astype(np.int32).tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(pa.CompressedInputStream(pa.BufferReader(data), "zstd").read(), np.int32) if data else np.zeros(0, np.int32)


def releasing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches. After the last one, Arrow's unused memory goes back to the system, as Python workers live on."""
    try:
        yield from batches
    finally:
        pa.default_memory_pool().release_unused()


def releasing_groups(work: Callable[[pa.Table, pa.Table], pa.Table]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """``work`` on a pair of groups, after which Arrow's unused memory goes back to the system."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        try:
            return work(left, right)
        finally:
            pa.default_memory_pool().release_unused()

    return run


class Memo(dict):
    """Results per distinct piece of text, computed in batches.

    Words repeat, so most pieces of a batch are already known. When the pieces
    held exceed ``max_chars`` characters, all are forgotten. A Python worker may
    serve one step after another; it remembers words only for the latest.
    """

    latest: Memo | None = None

    def __init__(self, compute: Callable[[list[str]], Iterable], max_chars: int = 60_000_000):
        super().__init__()
        self.compute, self.max_chars, self.chars = compute, max_chars, 0

    def learn(self, pieces: Collection[str]) -> None:
        """Make sure that every one of ``pieces`` (all different) has its result."""
        if Memo.latest is not self:
            Memo.forget()
            Memo.latest = self
        new = [p for p in pieces if p not in self]
        if self.chars > self.max_chars:
            self.clear()
            self.chars, new = 0, list(pieces)
        self.update(zip(new, self.compute(new), strict=True))
        self.chars += sum(map(len, new)) + 50 * len(new)

    @staticmethod
    def forget() -> None:
        """Forget the words of the latest step."""
        if Memo.latest is not None:
            Memo.latest.clear()
            Memo.latest.chars, Memo.latest = 0, None
