"""Scheduled pulls from the live source against a plain replay, one pull after the other."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from roadledger.operators import records as R


def replayed(versions):
    """(scheduled_at, feed) -> (run type, taken versions), asking the source at each time what it offers."""
    pulls = {}
    times = [(datetime(2026, 1, 1) + timedelta(days=d), "daily") for d in range(32)] + [(datetime(2026, 2, 1, 0, 10), "monthly")]
    for at, kind in times:
        newest = {}
        for v in versions:
            key = (v.feed, v.row_id)
            if v.published_at <= at and (key not in newest or (v.updated_at, v.change_id) > (newest[key].updated_at, newest[key].change_id)):
                newest[key] = v
        for feed in {v.feed for v in versions}:
            pulls[at, feed] = (kind, [])
        for v in newest.values():
            if (v.updated_at >= at - timedelta(days=1, minutes=5) if kind == "daily"
                    else v.started is not None and datetime(2026, 1, 1) <= v.started < datetime(2026, 2, 1)):
                pulls[at, v.feed][1].append(v)
    return pulls


def cursor_replay(versions, cursors, days):
    """One pull after the other: (pulled_at, feed) -> (status, rows, bound, cursor after), and the change ids taken."""
    pulls, cursors, taken_ids = {}, dict(cursors), []
    for at in days:
        newest = {}
        for v in versions:
            key = (v.feed, v.row_id)
            if v.published_at <= at and (key not in newest or (v.updated_at, v.change_id) > (newest[key].updated_at, newest[key].change_id)):
                newest[key] = v
        for feed in {v.feed for v in versions}:
            cursor = cursors.get(feed)
            since = cursor and cursor - timedelta(minutes=5)
            taken = [v for v in newest.values() if since and v.feed == feed and v.updated_at >= since]
            status = "failed" if not since or any(not v.valid for v in taken) else "loaded" if taken else "empty"
            if status == "loaded":
                cursors[feed] = max(cursor, *(v.updated_at for v in taken))
                taken_ids += [(at, v.change_id) for v in taken]
            pulls[at, feed] = (status, None if status == "failed" else len(taken), since, cursors.get(feed))
    return pulls, taken_ids


@pytest.fixture
def plan_of(spark):
    """Text of a table's optimized plan, with all its columns."""
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    yield lambda df: df._jdf.queryExecution().optimizedPlan().toString().lower()
    spark.conf.unset("spark.sql.debug.maxToStringFields")


def test_members_of_a_record_are_read_once(spark, plan_of):
    records = spark.createDataFrame([("{}",)], "text string").selectExpr("parse_json(text) AS record")
    fields = R.with_members(records).select(R.errors().alias("errors"), *R.to_observation_fields())
    assert plan_of(fields).count("regexp_replace") < 40
