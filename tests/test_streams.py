"""Streams agree with the batch jobs, whatever the batching, and survive restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from roadledger.operators import landed
from roadledger.plans import marts, upkeep
from roadledger.session import run_folder
from roadledger.sources.tables import Tables
from roadledger.streaming.current_state import maintain_current_state
from roadledger.streaming.landed import LandedLog, load_landed_stream


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split(df, folder, name, column, parts):
    """Add ``df`` to the table folder as several part files, one group of ``column`` values each."""
    values = sorted(r[0] for r in df.select(column).distinct().collect())
    step = max(1, len(values) // parts)
    for i in range(0, len(values), step):
        df.where(F.col(column).isin(values[i:i + step])).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _deal(df, folder, name, parts, seed):
    """Add single rows of ``df`` at random to ``parts`` files of the table folder."""
    dealt = df.withColumn("part", F.floor(F.rand(seed) * parts)).checkpoint()
    for i in range(parts):
        dealt.where(F.col("part") == i).drop("part").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_current_state_stream_matches_rebuild_however_rows_arrive(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    source, root = run_folder(spark, "test_stream_source"), run_folder(spark, "test_stream_state")
    late = F.pmod(F.xxhash64("incident_id", "snapshot_id"), F.lit(3)) == 0
    _deal(t.observations.where(~late), source, "incident_observations", 3, 1)
    maintain_current_state(spark, source, t.state, root, files_per_batch=1)
    # More rows of the same snapshots arrive; the restarted stream continues from its checkpoint.
    _deal(t.observations.where(late), source, "incident_observations", 2, 2)
    final = maintain_current_state(spark, source, t.state, root, files_per_batch=1)
    rebuilt = marts.current_state_rebuild(spark, folder)
    _same(final.drop("loaded_at"), rebuilt.drop("loaded_at"))
    assert final.where("loaded_at IS NULL OR (last_snapshot_ts > loaded_at AND last_snapshot_ts >= '2025-09-01')").isEmpty()


def test_landed_stream_matches_batch_load_however_lines_arrive(spark):
    folder = data_dir("odd")
    lines = Tables(spark, folder).lines
    source, root = run_folder(spark, "test_landed_source"), run_folder(spark, "test_landed_stream")
    for seed in (1, 2):
        _deal(lines.where(F.pmod("line_id", F.lit(2)) == seed - 1), source, "landed_lines", 2, seed)
        got = load_landed_stream(spark, source, root, files_per_batch=1)
    _same(got, upkeep.landed_file_load(spark, folder))
    check = landed.file_verdicts(lines).where("NOT accepted").select("file_name", "first_bad_line", "reason")
    _same(LandedLog(spark, f"{root}/lines").rejected_files(), check)


def test_landed_stream_matches_batch_load(spark):
    folder = data_dir("odd")
    got = load_landed_stream(spark, folder, run_folder(spark, "test_landed_stream"))
    _same(got, upkeep.landed_file_load(spark, folder))


def test_landed_stream_reads_a_folder_of_part_files(spark):
    folder = data_dir("odd")
    source = run_folder(spark, "test_landed_source")
    _split(Tables(spark, folder).lines, source, "landed_lines", "file_name", 4)
    got = load_landed_stream(spark, source, run_folder(spark, "test_landed_parts"), files_per_batch=1)
    _same(got, upkeep.landed_file_load(spark, folder))
