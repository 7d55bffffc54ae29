"""Reading numbers from JSON text without Spark's lenient casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadledger.functions.text import trim_space

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Spark's own cast also accepts forms such as
# "1d", "Infinity" and "NaN", which a source number must never be.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def decimal_text_to_double(text: Column) -> Column:
    """Trimmed decimal text as a double; NULL when it is not a plain decimal."""
    t = trim_space(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def truncate_to_long(value: Column) -> Column:
    """Truncate a double toward zero (2.9 -> 2, -2.9 -> -2); NULL if it does not fit."""
    return F.when(F.isnan(value), F.lit(None)).otherwise(value.try_cast("bigint"))
