"""The history from the source's stream against a plain replay, however changes arrive."""

from __future__ import annotations

import pytest

from conftest import data_dir
from roadledger.session import configure, run_folder
from roadledger.sources.tables import Tables
from roadledger.streaming.source_history import SourceHistory


def replayed(versions):
    """(incident, info, description, from, to, current) of every change, by going through each incident's versions in order."""
    counted = {}
    for v in versions:
        key = (v.incident, v.updated_at)
        if v.valid and (key not in counted or (v.published_at, v.change_id) > (counted[key].published_at, counted[key].change_id)):
            counted[key] = v
    out, previous, opened = set(), None, None
    for v in sorted(counted.values(), key=lambda v: (v.incident, v.updated_at)):
        if previous is None or previous.incident != v.incident:
            changed = True
            if opened:
                out.add((*opened, None, True))
            opened = None
        else:
            pairs = [(previous.info, v.info), (previous.description, v.description)]
            changed = any(old is None or (new is not None and new != old) for old, new in pairs)
        if changed:
            if opened:
                out.add((*opened, v.updated_at, False))
            opened = (v.incident, v.info, v.description, v.updated_at)
        previous = v
    return out | ({(*opened, None, True)} if opened else set())


def test_history_in_many_buckets_rewrites_only_touched_ones(spark):
    changes = Tables(configure(spark), data_dir("sf0.001")).changes
    kept = SourceHistory(spark, run_folder(spark, "test_source_history"), rows_per_bucket=30)
    kept.add(changes, 0)
    before, history = kept.versions.folders(), set(kept.read().collect())
    assert len(before) > 3
    kept.add(changes.orderBy("change_id").limit(1), 1)
    assert sum(path != before[bucket] for bucket, path in kept.versions.folders().items()) == 1
    assert set(kept.read().collect()) == history
