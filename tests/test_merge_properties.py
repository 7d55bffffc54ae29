"""The one-pass merge equals merging snapshots one at a time, on random inputs."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadledger.operators.merge import merge_current, merge_in_turn, merge_snapshot
from roadledger.schemas import OBSERVATION, STATE, STATE_COLUMNS

BASE = datetime(2025, 1, 1)
INCIDENTS = ["a", "b", "c"]
times = st.one_of(st.none(), st.integers(0, 3).map(lambda h: BASE + timedelta(hours=h)))
versions = st.one_of(st.none(), st.sampled_from(["v1", "v10", "v9"]))


def _obs_row(snapshot, ts, incident, u, version, tag):
    return (snapshot, ts, "daily", "incremental", incident, f"info-{tag}", None, BASE, None, "NW", -97.0, 50.0, 1,
            f"row-{tag}", version, None, u)


@st.composite
def scenario(draw):
    state = []
    for inc in INCIDENTS:
        if draw(st.booleans()):
            last_ts = BASE + timedelta(hours=draw(st.integers(0, 4)))
            state.append((inc, f"state-{inc}", None, BASE, None, "NE", -97.0, 50.0, 1, f"row-s{inc}",
                          draw(versions), None, draw(times), "old", last_ts, "daily", "incremental", BASE))
    snapshots = []
    n = draw(st.integers(1, 4))
    for k in range(n):
        # Snapshot times may tie, so the id decides the order then.
        snapshots.append((f"s{k}", BASE + timedelta(hours=draw(st.integers(0, 4)))))
    rows = []
    for sid, ts in snapshots:
        for j in range(draw(st.integers(0, 4))):
            rows.append(_obs_row(sid, ts, draw(st.sampled_from(INCIDENTS)), draw(times), draw(versions), f"{sid}-{j}"))
    return state, rows


def _key_desc(value):
    return (value is not None, value)


def sequential(state, rows, stamp):
    """Merge snapshots one at a time in (snapshot_ts, snapshot_id) order by the merge rule."""
    current = {r[0]: dict(zip(STATE_COLUMNS, r)) for r in state}
    snaps = sorted({(r[1], r[0]) for r in rows})
    cols = OBSERVATION.fieldNames()
    for ts, sid in snaps:
        picks = {}
        for r in rows:
            if r[0] != sid:
                continue
            rec = dict(zip(cols, r))
            best = picks.get(rec["incident_id"])
            rank = (_key_desc(rec["source_updated_at"]), _key_desc(rec["source_version"]),
                    tuple(_key_desc(rec[c]) for c in cols if c not in ("incident_id", "snapshot_id")))
            if best is None or rank > best[0]:
                picks[rec["incident_id"]] = (rank, rec)
        for inc, (_, s) in picks.items():
            t = current.get(inc)
            take = (t is None or t["source_updated_at"] is None
                    or (s["source_updated_at"] is not None and s["source_updated_at"] > t["source_updated_at"])
                    or (s["source_updated_at"] is not None and s["source_updated_at"] == t["source_updated_at"]
                        and ts > t["last_snapshot_ts"]))
            if take:
                new = {c: s[c] for c in STATE_COLUMNS if c in s}
                new.update(last_snapshot_id=sid, last_snapshot_ts=ts, last_run_type=s["run_type"],
                           last_query_name=s["query_name"], loaded_at=stamp or ts)
                current[inc] = new
    return sorted(tuple(r[c] for c in STATE_COLUMNS) for r in current.values())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(scenario())
def test_one_pass_merge_equals_sequential_merges(spark, case):
    state, rows = case
    state_df = spark.createDataFrame(state, STATE)
    obs_df = spark.createDataFrame(rows, OBSERVATION)
    for stamp in (None, datetime(2026, 1, 1)):
        loaded_at = None if stamp is None else F.lit(stamp).cast("timestamp")
        got = sorted(tuple(r) for r in merge_current(state_df, obs_df, loaded_at=loaded_at).collect())
        assert got == sequential(state, rows, stamp)


def test_remerging_a_snapshot_changes_no_timed_row(spark):
    state = [("a", "x", None, BASE, None, "NE", -97.0, 50.0, 1, "r", "v1", None, BASE, "old", BASE, "daily",
              "incremental", BASE)]
    rows = [_obs_row("s1", BASE + timedelta(hours=1), "a", BASE + timedelta(hours=2), "v2", "1"),
            _obs_row("s1", BASE + timedelta(hours=1), "b", None, None, "2")]
    once = merge_current(spark.createDataFrame(state, STATE), spark.createDataFrame(rows, OBSERVATION))
    twice = merge_current(once, spark.createDataFrame(rows, OBSERVATION))
    timed = F.col("source_updated_at").isNotNull()
    assert once.where(timed).exceptAll(twice.where(timed)).count() == 0


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(scenario())
def test_single_snapshot_merge_equals_general_merge(spark, case):
    state, rows = case
    first = sorted({(r[1], r[0]) for r in rows})
    one = [r for r in rows if first and r[0] == first[0][1]]
    state_df = spark.createDataFrame(state, STATE)
    obs_df = spark.createDataFrame(one, OBSERVATION)
    got = sorted(tuple(r) for r in merge_snapshot(state_df, obs_df).collect())
    assert got == sorted(tuple(r) for r in merge_current(state_df, obs_df).collect())
    assert got == sequential(state, one, None)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(scenario())
def test_merges_in_turn_equal_sequential_merges(spark, case):
    state, rows = case
    order = {snapshot: turn for turn, snapshot in enumerate(sorted({(r[1], r[0]) for r in rows}))}
    turns = spark.createDataFrame([(sid, ts, turn) for (ts, sid), turn in order.items()], "snapshot_id string, loaded_at timestamp, turn int")
    merged = merge_in_turn(spark.createDataFrame(state, STATE), spark.createDataFrame(rows, OBSERVATION).join(turns, "snapshot_id"))
    assert sorted(tuple(r) for r in merged.collect()) == sequential(state, rows, None)
