"""Data-quality checks. Each returns its violations as rows; no rows means pass.

Every check is one aggregation or anti join over the checked table, so a
check costs a single pass and only summary rows (or violating keys) leave the
executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCEPTED_QUADRANTS = ("NW", "NE", "SW", "SE")


def null_counts(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """(table_name, column_name, null_rows) for every listed column, zeros included.

    One aggregation per table counts NULLs in all of its listed columns.
    """
    parts = []
    for table, (df, columns) in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
                          for i, c in enumerate(columns)])
        parts.append(counts.select(F.lit(table).alias("table_name"), F.inline(pairs)))
    return reduce(DataFrame.unionByName, parts)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their count ``n``."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def repeated_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` occurring more than once (NULLs group together), with ``n``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def repeated_key_counts(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """(table_name, key_columns, repeated_keys): distinct keys occurring more than once.

    A single-column key ignores NULLs; a composite key groups NULLs together.
    """
    parts = []
    for table, (df, columns) in tables.items():
        groups = repeated_values(df, columns[0]) if len(columns) == 1 else repeated_combinations(df, columns)
        parts.append(groups.agg(F.count(F.lit(1)).alias("repeated_keys")).select(
            F.lit(table).alias("table_name"), F.lit(",".join(columns)).alias("key_columns"), "repeated_keys"))
    return reduce(DataFrame.unionByName, parts)


def unaccepted_values(df: DataFrame, column: str, accepted: Sequence[str] = ACCEPTED_QUADRANTS) -> DataFrame:
    """Non-NULL values outside ``accepted`` (exact text), with their count ``n``."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n")))


def orphans(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no ``field`` value in ``parent`` (repeats kept)."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


def fallback_rate(enriched: DataFrame, limit: float = 0.05) -> DataFrame:
    """(total_rows, fallback_rows) when the fallback share is strictly above ``limit``."""
    totals = enriched.agg(F.count(F.lit(1)).alias("total_rows"),
                          F.count_if(F.col("used_current_fallback")).alias("fallback_rows"))
    return totals.where(F.try_divide(F.col("fallback_rows"), F.col("total_rows")) > F.lit(limit))


def missing_asof_attributes(enriched: DataFrame) -> DataFrame:
    """(snapshot_id, incident_id) of enriched rows with a NULL as-of attribute."""
    return enriched.where(F.col("incident_info_asof").isNull() | F.col("description_asof").isNull()).select(
        "snapshot_id", "incident_id")


def stale_snapshots(fact: DataFrame, now: datetime, hours: int = 36) -> DataFrame:
    """max_snapshot_ts when it is strictly older than ``now - hours``; nothing for an empty table."""
    limit = F.lit(now - timedelta(hours=hours)).cast("timestamp")
    return fact.agg(F.max("snapshot_ts").alias("max_snapshot_ts")).where(F.col("max_snapshot_ts") < limit)


def no_recent_run(log: DataFrame, now: datetime, hours: int = 36) -> DataFrame:
    """(total_rows, recent_rows) when the log has rows but none at or after ``now - hours``."""
    limit = F.lit(now - timedelta(hours=hours)).cast("timestamp")
    counts = log.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("snapshot_ts") >= limit).alias("recent_rows"))
    return counts.where((F.col("total_rows") > 0) & (F.col("recent_rows") == 0))


def several_current(history: DataFrame) -> DataFrame:
    """Incidents with more than one current history row, with the count ``n``."""
    return history.where(F.col("is_current")).groupBy("incident_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def empty_validity(history: DataFrame) -> DataFrame:
    """History rows whose non-NULL ``valid_to`` is at or before ``valid_from``."""
    return history.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from")))


def latest_day_volume(fact: DataFrame) -> DataFrame:
    """``n`` rows on the UTC day of the greatest snapshot_ts, reported only when ``n`` is 0.

    Rows are first counted per day, then the last day's count is taken, so the
    table is read once.
    """
    per_day = fact.where(F.col("snapshot_ts").isNotNull()).groupBy(F.to_date("snapshot_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    last = per_day.agg(F.max(F.struct("day", "n")).alias("_last"))
    return last.select(F.coalesce(F.col("_last.n"), F.lit(0)).cast("bigint").alias("n")).where("n = 0")


def report(checks: Mapping[str, DataFrame], summed: Mapping[str, str] | None = None) -> DataFrame:
    """(check_name, violations, passed): rows per check, or the sum of a count column.

    ``summed`` maps a check name to the column whose sum is its violation count
    (for checks that list counts rather than violating rows).
    """
    summed = dict(summed or {})
    parts = []
    for name, df in checks.items():
        measure = F.coalesce(F.sum(summed[name]), F.lit(0)) if name in summed else F.count(F.lit(1))
        parts.append(df.agg(measure.cast("bigint").alias("violations")).select(
            F.lit(name).alias("check_name"), "violations"))
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("violations") == 0)
