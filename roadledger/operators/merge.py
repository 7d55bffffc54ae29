"""Guarded upsert of observations into the current-state table.

Merge rule, for a source row S (one snapshot's pick for an incident) against
the target row T:

* no T: insert;
* T.source_updated_at is NULL: replace;
* S is newer, or equally new and from a later snapshot than T's lineage: replace;
* otherwise (older, equal from the same or an earlier snapshot, or S NULL): keep.

A snapshot is first reduced to one row per incident: greatest
``source_updated_at`` (NULL last), then greatest ``source_version`` as text.

Merging snapshots one at a time, oldest first, is a fold with that rule. The
fold has a closed form, so any number of snapshots merge in one pass: among
T and every snapshot's pick, the winner is the one with the greatest
``(source_updated_at, snapshot time)``, ties going to the earlier of T and the
snapshots; when no candidate has a change time, the latest snapshot wins over
T. Picks and winner come from one order of all rows, so both are found in a single
grouped aggregation, combined map-side: hot incidents and repeated rows never
gather in one task, rows move once, and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.schemas import OBSERVATION_COLUMNS, STATE_COLUMNS

_PAYLOAD = [c for c in OBSERVATION_COLUMNS if c not in ("incident_id", "snapshot_id")]
# Within one snapshot: greatest change time (NULL last), then version (NULL last),
# then the remaining columns, so full ties resolve the same way every time.
_PICK = ("max(struct(source_updated_at IS NOT NULL AS _has_u, source_updated_at AS _by_u, "
         "source_version IS NOT NULL AS _has_v, source_version AS _by_v, "
         + ", ".join(f"`{c}`" for c in _PAYLOAD) + ")) AS _w")
# The winner among an incident's state row and all observations. With a change time: greatest
# (time, snapshot time); ties go to the state row, then to the smallest snapshot id. Without one in any
# row: any snapshot beats the state row, then the latest snapshot. Within a snapshot it is the same row as above.
_TIMED = "source_updated_at IS NOT NULL"
# Sorts snapshot ids backwards: the digits of their bytes, swapped, with an end mark above all digits.
_SMALLEST_ID = "concat(translate(hex(last_snapshot_id), '0123456789ABCDEF', 'FEDCBA9876543210'), 'G')"
_RANKED = ["source_updated_at", "source_version"]
_AFTER_RANK = ["last_snapshot_ts", "last_run_type", "last_query_name", *[c for c in STATE_COLUMNS[1:13] if c not in _RANKED], "loaded_at", "last_snapshot_id"]
_WINNER = (f"max(struct({_TIMED} AS _timed, source_updated_at, IF({_TIMED}, last_snapshot_ts, NULL) AS _ts, IF({_TIMED}, NOT from_log, from_log) AS _first, "
           f"IF({_TIMED} AND from_log, {_SMALLEST_ID}, NULL) AS _smallest, IF({_TIMED}, NULL, last_snapshot_ts) AS _latest, IF({_TIMED}, NULL, last_snapshot_id) AS _greatest, "
           f"source_version IS NOT NULL AS _has_v, source_version, {', '.join(_AFTER_RANK)}, from_log)) AS _w")


def snapshot_picks(observations: DataFrame) -> DataFrame:
    """Reduce each snapshot to one row per incident (the source side of a merge)."""
    picked = observations.groupBy("incident_id", "snapshot_id").agg(F.expr(_PICK))
    return picked.selectExpr(*[c if c in ("incident_id", "snapshot_id") else f"_w.`{c}` AS `{c}`"
                               for c in OBSERVATION_COLUMNS])


def merge_current(state: DataFrame, observations: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """The state after merging every snapshot in ``observations``, oldest first.

    ``loaded_at`` stamps rows a merge writes; by default each written row gets
    the time of the snapshot that wrote it. Rows never written keep every
    value, and no row is deleted.
    """
    stamp = F.col("snapshot_ts") if loaded_at is None else loaded_at
    return _winners(state, observations.withColumn("loaded_at", stamp.cast("timestamp"))).select(*STATE_COLUMNS)


def _winners(state: DataFrame, observations: DataFrame) -> DataFrame:
    """The state rows and observations that win, with ``from_log``: whether an observation won.

    Rows are compared once, so they move once; ``observations`` have ``loaded_at``.
    """
    lineage = {"last_snapshot_id": "snapshot_id", "last_snapshot_ts": "snapshot_ts", "last_run_type": "run_type", "last_query_name": "query_name"}
    rows = observations.select(*[F.col(lineage.get(c, c)).alias(c) for c in STATE_COLUMNS], F.lit(True).alias("from_log"))
    candidates = state.select(*STATE_COLUMNS, F.lit(False).alias("from_log")).unionByName(rows)
    return candidates.groupBy("incident_id").agg(F.expr(_WINNER)).select("incident_id", *[f"_w.{c}" for c in STATE_COLUMNS[1:]], "_w.from_log")


def merge_in_any_order(state: DataFrame, observations: DataFrame) -> DataFrame:
    """Merge ``observations`` into a state that was built up by earlier calls, in whatever order they came.

    ``state`` has the column ``from_log``, false for the rows it began with, and
    ``observations`` the time ``loaded_at`` at which each row is loaded. Rows merged
    before take part as observations of their own snapshot again. Their precedence
    is then the same as if all had been merged together, so neither the order of
    snapshots nor a split within one changes the result; merging rows again
    changes nothing.
    """
    again = {"snapshot_id": "last_snapshot_id", "snapshot_ts": "last_snapshot_ts", "run_type": "last_run_type", "query_name": "last_query_name"}
    earlier = state.where("from_log").select(*[F.col(again.get(c, c)).alias(c) for c in OBSERVATION_COLUMNS], "loaded_at")
    rows = earlier.unionByName(observations.select(*OBSERVATION_COLUMNS, F.col("loaded_at").cast("timestamp").alias("loaded_at")))
    return _winners(state.where("NOT from_log"), rows)


_TIES = ", ".join(f"`{c}`" for c in STATE_COLUMNS[1:13])
_ONE_PAYLOAD = ", ".join(f"`{c}`" for c in STATE_COLUMNS[1:])
# One snapshot against the state in a single aggregation. Rows with a change time:
# greatest (time, snapshot time), the target first on ties, then the greatest version,
# then the remaining record columns. Rows without: the snapshot's rows beat the target.
_ONE_TIMED = ("max(CASE WHEN source_updated_at IS NOT NULL THEN struct(source_updated_at AS _u, "
              "last_snapshot_ts AS _ts, 1 - _from_source AS _target, source_version IS NOT NULL AS _hv, "
              f"source_version AS _v, struct({_TIES}) AS _tie, {_ONE_PAYLOAD}) END) AS _timed")
_ONE_UNTIMED = ("max(CASE WHEN source_updated_at IS NULL THEN struct(_from_source, source_version IS NOT NULL AS _hv, "
                f"source_version AS _v, struct({_TIES}) AS _tie, {_ONE_PAYLOAD}) END) AS _untimed")


def merge_snapshot(state: DataFrame, snapshot: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Merge the rows of a single snapshot into the state in one aggregation.

    Gives the same rows as :func:`merge_current` on one snapshot (the snapshot's
    own reduction and the merge rule are decided together), with one shuffle
    instead of two. ``snapshot`` must hold rows of exactly one snapshot.
    """
    stamp = F.col("snapshot_ts") if loaded_at is None else loaded_at
    source = snapshot.select(
        *[F.col(c) for c in STATE_COLUMNS[:13]],
        F.col("snapshot_id").alias("last_snapshot_id"), F.col("snapshot_ts").alias("last_snapshot_ts"),
        F.col("run_type").alias("last_run_type"), F.col("query_name").alias("last_query_name"),
        stamp.cast("timestamp").alias("loaded_at"), F.lit(1).alias("_from_source"))
    candidates = state.selectExpr(*STATE_COLUMNS, "0 AS _from_source").unionByName(source)
    merged = candidates.groupBy("incident_id").agg(F.expr(_ONE_TIMED), F.expr(_ONE_UNTIMED))
    return merged.selectExpr(
        "incident_id",
        *[f"CASE WHEN _timed IS NOT NULL THEN _timed.`{c}` ELSE _untimed.`{c}` END AS `{c}`" for c in STATE_COLUMNS[1:]],
    )


# One merge by the rule above: the row ``t`` of an incident against ``p``, the pick of the next snapshot.
_MERGE = """CASE WHEN p.row.source_updated_at IS NULL THEN IF(t.source_updated_at IS NULL, p.row, t)
 WHEN t.source_updated_at IS NULL OR p.row.source_updated_at > t.source_updated_at THEN p.row
 WHEN p.row.source_updated_at = t.source_updated_at AND (t.last_snapshot_ts IS NULL OR p.row.last_snapshot_ts > t.last_snapshot_ts) THEN p.row ELSE t END"""


def merge_in_turn(state: DataFrame, observations: DataFrame) -> DataFrame:
    """Merge snapshot after snapshot into the state, with all rows of an incident in one place.

    ``observations`` has, for each row, the number of its merge in ``turn`` and the time
    of that merge in ``loaded_at``. An incident meets its snapshots one by one, in that
    order, so the rows move once and not once per merge. It has at most one pick per
    snapshot, which bounds what a task holds for it.
    """
    source = observations.select(
        *[F.col(c) for c in STATE_COLUMNS[:13]],
        F.col("snapshot_id").alias("last_snapshot_id"), F.col("snapshot_ts").alias("last_snapshot_ts"),
        F.col("run_type").alias("last_run_type"), F.col("query_name").alias("last_query_name"),
        F.col("loaded_at").cast("timestamp").alias("loaded_at"), "turn")
    # The state's own row comes before all snapshots.
    rows = state.select(*STATE_COLUMNS, F.lit(-1).alias("turn")).unionByName(source).repartition("incident_id")
    row = F.struct(*STATE_COLUMNS[1:])
    ranked = F.struct(F.col("source_updated_at").isNotNull(), "source_updated_at", F.when(F.col("source_updated_at").isNotNull(), F.col("last_snapshot_ts")),
                      F.col("source_version").isNotNull(), "source_version", row.alias("row"))
    picks = rows.groupBy("incident_id", "turn").agg(F.max(ranked)["row"].alias("row"))
    in_turn = picks.groupBy("incident_id").agg(F.sort_array(F.collect_list(F.struct("turn", "row"))).alias("picks"))
    merged = in_turn.select("incident_id", F.expr(f"aggregate(slice(picks, 2, size(picks)), picks[0].row, (t, p) -> {_MERGE})").alias("row"))
    return merged.select("incident_id", "row.*")


def merge_outcomes(state: DataFrame, snapshot: DataFrame) -> DataFrame:
    """How each incident of one snapshot fares against the state, by the first rule that applies.

    insert, null_target, newer, same_time_later_snapshot, stale, null_source.
    """
    src = snapshot_picks(snapshot).select(
        "incident_id", F.col("source_updated_at").alias("s_u"), F.col("snapshot_ts").alias("s_ts")
    )
    tgt = state.select(
        "incident_id", F.lit(True).alias("t_exists"), F.col("source_updated_at").alias("t_u"),
        F.col("last_snapshot_ts").alias("t_ts"),
    )
    j = src.join(tgt, "incident_id", "left")
    s_u, t_u = F.col("s_u"), F.col("t_u")
    outcome = (
        F.when(F.col("t_exists").isNull(), "insert")
        .when(t_u.isNull(), "null_target")
        .when(s_u > t_u, "newer")
        .when((s_u == t_u) & (F.col("s_ts") > F.col("t_ts")), "same_time_later_snapshot")
        .when((s_u < t_u) | (s_u == t_u), "stale")
        .when(s_u.isNull(), "null_source")
    )
    return j.select("incident_id", outcome.alias("outcome"), s_u.alias("source_updated_at"), t_u.alias("target_updated_at"))


def earliest_snapshot(observations: DataFrame) -> DataFrame:
    """The snapshot with the earliest ``snapshot_ts`` (ties: greatest id), as one row."""
    return (
        observations.where(F.col("snapshot_id").isNotNull())
        .select("snapshot_id", "snapshot_ts")
        .orderBy(F.col("snapshot_ts").asc_nulls_last(), F.col("snapshot_id").desc())
        .limit(1)
    )


def latest_snapshot(observations: DataFrame) -> DataFrame:
    """The non-NULL snapshot id with the greatest ``snapshot_ts`` (ties: greatest id)."""
    return (
        observations.where(F.col("snapshot_id").isNotNull())
        .select("snapshot_id", "snapshot_ts")
        .orderBy(F.col("snapshot_ts").desc_nulls_last(), F.col("snapshot_id").desc())
        .limit(1)
    )


def upsert_by_keys(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Replace target rows by update rows with the same keys, and add new keys.

    ``updates`` must hold one row per key (reduce it first); the result keeps
    every target row whose key has no update.
    """
    repeated = updates.groupBy(*keys).count().where("count > 1").limit(1).collect()
    if repeated:
        raise ValueError(f"updates repeat the key {tuple(repeated[0][k] for k in keys)}")
    kept = target.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates)
