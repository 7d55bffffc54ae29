"""The star-schema jobs against independent DuckDB statements of the same results."""

from __future__ import annotations

import pytest


def test_changes_by_day_counts_each_open_and_close(spark):
    from collections import Counter
    from datetime import datetime

    from roadledger.operators import history

    t = datetime
    rows = [
        ("a", t(2025, 1, 1, 8), t(2025, 1, 1, 9)),    # opened and closed the same day
        ("a", t(2025, 1, 1, 9), t(2025, 1, 3, 0)),
        ("a", t(2025, 1, 3, 0), None),                 # current version: never closes
        ("b", t(2024, 12, 31, 23, 59), t(2025, 1, 3, 12)),
        ("b", t(2025, 1, 3, 12), None),
        ("c", t(2025, 1, 2, 0), t(2025, 1, 5, 0)),    # closing-only day afterwards
    ]
    df = spark.createDataFrame(rows, "incident_id string, valid_from timestamp, valid_to timestamp")
    got = {r.change_date: (r.versions_opened, r.versions_closed) for r in history.changes_by_day(df).collect()}
    opened = Counter(f.date() for _, f, _ in rows)
    closed = Counter(v.date() for _, _, v in rows if v is not None)
    expected = {d: (opened[d], closed[d]) for d in set(opened) | set(closed)}
    assert got == expected
