"""Which rows differ between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame, keys: list[str], ignored: tuple[str, ...] = ()) -> DataFrame:
    """The ``keys`` of rows that differ, each with its ``change``: added, removed or changed.

    NULL equals NULL, in keys too. ``ignored`` columns are not compared. Where a
    version repeats a key, its greatest row counts. Both versions are grouped
    together, so no join is needed. Rows are dealt evenly by key first: combining them earlier
    would sort all rows of a large incident once more in the task that works them out. The number of
    partitions is given, as rows that are much alike are small when shuffled but not when sorted.
    """
    compared = F.struct(F.lit(True).alias("present"), *[c for c in after.columns if c not in (*keys, *ignored)])
    old = before.select(*keys, compared.alias("old"))
    new = after.select(*keys, compared.alias("new"))
    partitions = int(after.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = old.unionByName(new, allowMissingColumns=True).repartition(partitions, *keys).groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(*keys, change.alias("change"))
