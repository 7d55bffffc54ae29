"""Ordered scans within a key (previous row, next row, last non-NULL value).

A window partitioned by the key alone is one shuffle, but sends every row of a
key to one task. If a key has more rows than a task should scan, the rows are
spread instead:

1. all tasks sort together, by range of key and order, so a key of any size lies
   on as many neighbouring tasks as it needs;
2. each task scans its own rows;
3. what a scan needs from the rows before a task is passed on from where the
   tasks before it ended. That is one row per task, so it is safe to broadcast.

Both ways give the same results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.session import work_root

ROWS_PER_TASK = 2_000_000
ROWS_PER_TASK_CONF = "roadledger.sequence.rowsPerTask"
_TASK = "_task"


def has_large_key(df: DataFrame, keys: Sequence[str], rows_per_task: int | None = None) -> bool:
    """Whether any key has more rows than one task should scan.

    The answer also serves scans of tables derived from ``df``, as those hold no
    more rows per key than a small multiple.
    """
    limit = rows_per_task or int(df.sparkSession.conf.get(ROWS_PER_TASK_CONF, str(ROWS_PER_TASK)))
    return not df.groupBy(*keys).count().where(F.col("count") > limit).isEmpty()


def in_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``_task``: consecutive ranges of the rows by ``keys`` and ``order``, of about equal size.

    The result is checkpointed, as sampling the ranges again would move their borders.
    """
    work_root(df.sparkSession)
    return df.repartitionByRange(*keys, *order).withColumn(_TASK, F.spark_partition_id()).checkpoint()


def _row(keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> Column:
    """A struct that sorts like the rows do (NULLs first) and holds ``cols``."""
    return F.struct(F.struct(*keys).alias("key"), F.struct(*order).alias("place"), F.struct(*cols).alias("row"))


def previous_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                    prefix: str = "prev_", spread: bool = False) -> DataFrame:
    """Add ``<prefix><col>`` = the value on the previous row of the key, and ``_is_first``.

    ``order`` names columns sorted ascending (NULLs first) and should be a
    total order within the key. ``spread`` scans large keys in several tasks.
    """
    return _neighbour(df, keys, order, cols, prefix, spread, forward=False)


def next_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                prefix: str = "next_", spread: bool = False) -> DataFrame:
    """Add ``<prefix><col>`` = the value on the next row of the key, and ``_is_last``."""
    return _neighbour(df, keys, order, cols, prefix, spread, forward=True)


def _neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str], prefix: str, spread: bool,
               forward: bool) -> DataFrame:
    flag, shift, end = ("_is_last", F.lead, F.min) if forward else ("_is_first", F.lag, F.max)
    rows = in_ranges(df, keys, order) if spread else df
    w = Window.partitionBy(*([_TASK] if spread else []), *keys).orderBy(*order)
    scanned = rows.withColumns({**{f"{prefix}{c}": shift(c).over(w) for c in cols}, flag: shift(F.lit(True)).over(w).isNull()})
    if not spread:
        return scanned
    # The row next to a task's range is where the neighbouring task's range ends.
    ends = rows.groupBy(_TASK).agg(end(_row(keys, order, cols)).alias("_end"))
    ends = ends.select(_TASK, shift("_end").over(Window.orderBy(_TASK)).alias("_beyond"))
    goes_on = F.col(flag) & F.col("_beyond").isNotNull() & F.col("_beyond.key").eqNullSafe(F.struct(*keys))
    filled = {f"{prefix}{c}": F.when(goes_on, F.col(f"_beyond.row.{c}")).otherwise(F.col(f"{prefix}{c}")) for c in cols}
    return scanned.join(F.broadcast(ends), _TASK).withColumns({**filled, flag: F.col(flag) & ~goes_on}).drop(_TASK, "_beyond")


def carry_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                  prefix: str = "carried_", spread: bool = False) -> DataFrame:
    """Add ``<prefix><col>`` = the last non-NULL value of the column at or before each row of the key."""
    rows = in_ranges(df, keys, order) if spread else df
    w = (Window.partitionBy(*([_TASK] if spread else []), *keys).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = rows.withColumns({f"{prefix}{c}": F.last(c, ignorenulls=True).over(w) for c in cols})
    if not spread:
        return scanned
    # The last value of each column in all tasks before; it counts if it is of the same key.
    ends = rows.groupBy(_TASK).agg(*[F.max(F.when(F.col(c).isNotNull(), _row(keys, order, [c]))).alias(f"_end_{c}") for c in cols])
    before = Window.orderBy(_TASK).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(_TASK, *[F.last(f"_end_{c}", ignorenulls=True).over(before).alias(f"_before_{c}") for c in cols])
    handed_on = {c: F.when(F.col(f"_before_{c}.key").eqNullSafe(F.struct(*keys)), F.col(f"_before_{c}.row.{c}")) for c in cols}
    filled = {f"{prefix}{c}": F.coalesce(F.col(f"{prefix}{c}"), value) for c, value in handed_on.items()}
    return scanned.join(F.broadcast(ends), _TASK).withColumns(filled).drop(_TASK, *[f"_before_{c}" for c in cols])
