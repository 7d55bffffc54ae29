"""Shared fixtures: one local Spark session, DuckDB views over the same tables."""

from __future__ import annotations

import datetime
import os
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from roadledger.schemas import TABLES
from roadledger.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return str(Path(DATA_ROOT) / scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session("roadledger-tests", cores=4)
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    """Comparable form: UTC-naive timestamps, lists as tuples, rows sorted."""
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: pd.Timestamp(v) if type(v) is datetime.date else v)
            out[c] = out[c].map(lambda v: tuple(v) if isinstance(v, (list, tuple)) or hasattr(v, "tolist") and not isinstance(v, str) else v)
    out = out.astype(object).where(out.notna(), None)
    return out.sort_values(list(out.columns), key=lambda s: s.map(repr)).reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Equal as multisets of rows, with the same columns in the same order."""
    assert list(actual.columns) == list(expected.columns)
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    mismatch = [(i, x, y) for i, (x, y) in enumerate(zip(a.itertuples(index=False), e.itertuples(index=False))) if tuple(x) != tuple(y)]
    assert not mismatch, f"{len(mismatch)} differing rows, first: {mismatch[:2]}"
