"""Pick one row per key by an ordering, as a partial aggregation.

``max(struct(order..., payload...))`` grouped by the key keeps one row per key
and is combined map-side before the shuffle, so a key that holds a large share
of all rows never lands whole in one task. NULL ordering is spelled out with a
presence flag ahead of each nullable order column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.schemas import OBSERVATION_COLUMNS


def nulls_last_desc(name: str) -> list[Column]:
    """Order terms for ``name DESC NULLS LAST`` inside a max(struct)."""
    return [F.col(name).isNotNull().alias(f"_has_{name}"), F.col(name).alias(f"_by_{name}")]


def pick_max(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` struct is greatest.

    Ties on ``order`` are broken by the remaining ``columns`` themselves, so the
    result is repeatable.
    """
    payload = [F.col(c).alias(c) for c in columns if c not in keys]
    winner = F.max(F.struct(*order, *payload)).alias("_w")
    picked = df.groupBy(*keys).agg(winner)
    return picked.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in columns if c not in keys]).select(*columns)


def latest_observation_per_incident(observations: DataFrame) -> DataFrame:
    """Each incident's winning observation over the whole log.

    Greatest ``source_updated_at`` (NULL last), then greatest ``snapshot_ts``,
    then greatest ``source_version`` as text (NULL last, so "v9" beats "v10").
    """
    order = [*nulls_last_desc("source_updated_at"), F.col("snapshot_ts").alias("_by_snapshot_ts"),
             *nulls_last_desc("source_version")]
    return pick_max(observations, ["incident_id"], order, OBSERVATION_COLUMNS)


VERSION_COLUMNS = ["incident_id", "source_updated_at", "incident_info", "description", "snapshot_ts", "snapshot_id"]


def distinct_versions(staged_obs: DataFrame) -> DataFrame:
    """One row per (incident, source change time): the latest observation of each version.

    Rows without an incident id or change time are dropped. The latest is the
    greatest ``snapshot_ts``, then the greatest ``snapshot_id``.
    """
    versions = staged_obs.where(F.col("incident_id").isNotNull() & F.col("source_updated_at").isNotNull())
    order = [*nulls_last_desc("snapshot_ts"), *nulls_last_desc("snapshot_id")]
    return pick_max(versions, ["incident_id", "source_updated_at"], order, VERSION_COLUMNS)
