"""Staging: light clean-up of the observation log and the current state.

The location text loses leading and trailing white space (inner runs are kept)
and the quadrant is upper-cased (but not trimmed). Every other column passes
through unchanged, and no row is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.text import trim_space
from roadledger.schemas import OBSERVATION_COLUMNS, STATE_COLUMNS


def _clean(df: DataFrame, columns: list[str]) -> DataFrame:
    cleaned = {"incident_info": trim_space(F.col("incident_info")), "quadrant": F.upper("quadrant")}
    return df.select([cleaned.get(c, F.col(c)).alias(c) for c in columns])


def staged_observations(observations: DataFrame) -> DataFrame:
    """The observation log with cleaned location text and quadrant (17 columns)."""
    return _clean(observations, OBSERVATION_COLUMNS)


def staged_current(state: DataFrame) -> DataFrame:
    """The current-state table with the same clean-up (18 columns)."""
    return _clean(state, STATE_COLUMNS)


# White space in the RE2 syntax of SQL statements, whose \s is ASCII only.
UNICODE_SPACE_RE2 = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
