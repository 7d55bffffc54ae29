"""Typed access to members of parsed JSON (Variant) values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.numbers import decimal_text_to_double

# Variant type names of JSON numbers: integers, decimals and doubles.
NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(.*\)|FLOAT|DOUBLE)$"
INTEGER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def with_value(df: DataFrame, text_column: str, name: str) -> DataFrame:
    """Add ``name``: the text as a Variant when it is exactly one JSON value, else NULL.

    The parser ignores what follows the first value. So the text is parsed as the
    first item of a list whose second item is the text's own hash, which is only
    found there when the text is one whole value.
    """
    mark = F.md5(text_column)
    listed = F.try_parse_json(F.concat(F.lit("["), text_column, F.lit(',"'), mark, F.lit('"]')))
    whole = F.try_variant_get("_listed", "$[1]", "string") == mark
    return (df.withColumn("_listed", listed)
            .withColumn(name, F.when(whole, F.variant_get("_listed", "$[0]", "variant"))).drop("_listed"))


def path(name: str) -> str:
    """JSON path of a top-level member; names such as ``:id`` are quoted."""
    return f"$.{name}" if name.isidentifier() else f"$['{name}']"


def member(value: Column, name: str) -> Column:
    """The member as a Variant: SQL NULL when absent, a Variant null for JSON null."""
    return F.variant_get(value, path(name), "variant")


def kind(value: Column) -> Column:
    """Type name of a Variant (STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, ..., VOID for null)."""
    return F.schema_of_variant(value)


def is_present(value: Column) -> Column:
    """True when the value exists and is not JSON null."""
    return kind(value).isNotNull() & (kind(value) != "VOID")


def text(value: Column) -> Column:
    """A JSON string as text; other non-null values as their JSON text; NULL otherwise."""
    k = kind(value)
    return F.when(k == "STRING", F.try_variant_get(value, "$", "string")).when(
        k.isNotNull() & (k != "VOID"), F.to_json(value))


def string(value: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def number(value: Column) -> Column:
    """A JSON number, or numeric text (plain decimal, trimmed), as a double; NULL otherwise."""
    k = kind(value)
    return F.when(k.rlike(NUMBER_KIND), F.try_variant_get(value, "$", "double")).when(
        k == "STRING", decimal_text_to_double(F.try_variant_get(value, "$", "string")))
