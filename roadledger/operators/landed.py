"""Strict loading of landed NDJSON files: whole-file acceptance.

A line is bad unless it is one JSON object whose keys are all observation
columns, with the five lineage/key columns present and non-null, strings as
JSON strings, ``count`` a JSON integer, coordinates JSON numbers and times
ISO-8601 text. Blank lines are skipped. A file with any bad line is rejected
whole; the first bad line and the first rule it breaks are reported.

Files are processed as line rows (file_name, line_no, line), so a large file
is spread over many tasks; per-file verdicts are one grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions import json as J
from roadledger.functions.text import trim_space
from roadledger.functions.timestamps import ISO_PATTERN, parse_iso
from roadledger.schemas import OBSERVATION

REQUIRED = ("snapshot_id", "snapshot_ts", "run_type", "query_name", "incident_id")
# Rules in the order they are checked; a bad line reports the first it breaks.
REASONS = ("not_json", "unknown_field", "missing_required", "wrong_type", "bad_timestamp")
_STRINGS = [f.name for f in OBSERVATION.fields if f.dataType.typeName() == "string"]
_TIMES = [f.name for f in OBSERVATION.fields if f.dataType.typeName() == "timestamp"]
_NUMBERS = ["longitude", "latitude"]
_INTEGERS = ["count"]


def _value(name: str) -> Column:
    return J.member(F.col("_v"), name)


def line_verdicts(lines: DataFrame) -> DataFrame:
    """Per non-blank line: file_name, line_no, ``reason`` (NULL when good) and the parsed value ``_v``."""
    line = F.col("line")
    blank = line.isNull() | (trim_space(line) == "")
    parsed = J.with_value(lines.where(~blank), "line", "_v")
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    known = F.array(*[F.lit(c) for c in OBSERVATION.fieldNames()])
    unknown = F.size(F.array_except(F.json_object_keys(line), known)) > 0
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | ~J.is_present(_value(c))

    def wrong(name: str, pattern: str) -> Column:
        v = _value(name)
        return J.is_present(v) & ~F.coalesce(J.kind(v).rlike(pattern), F.lit(False))

    wrong_type = F.lit(False)
    for c in _STRINGS + _TIMES:
        wrong_type = wrong_type | wrong(c, "^STRING$")
    for c in _NUMBERS:
        wrong_type = wrong_type | wrong(c, J.NUMBER_KIND)
    for c in _INTEGERS:
        wrong_type = wrong_type | wrong(c, J.INTEGER_KIND)
    bad_time = F.lit(False)
    for c in _TIMES:
        v = _value(c)
        text = J.string(v)
        bad_time = bad_time | (J.is_present(v) & (~F.coalesce(text.rlike(ISO_PATTERN), F.lit(False))
                                                 | parse_iso(text).isNull()))
    reason = (F.when(~is_object, F.lit("not_json")).when(unknown, F.lit("unknown_field"))
              .when(missing, F.lit("missing_required")).when(wrong_type, F.lit("wrong_type"))
              .when(bad_time, F.lit("bad_timestamp")))
    return parsed.select("file_name", "line_no", "_v", reason.alias("reason"))


def file_verdicts(lines: DataFrame) -> DataFrame:
    """Per file: accepted, non-blank line count, first bad line and its reason."""
    verdicts = line_verdicts(lines)
    bad = F.col("reason").isNotNull()
    per_file = verdicts.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(F.when(bad, F.struct(F.col("line_no"), F.col("reason")))).alias("_first"),
    )
    files = lines.select("file_name").distinct()
    return files.join(per_file, "file_name", "left").select(
        "file_name",
        F.col("_first").isNull().alias("accepted"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.col("_first.line_no").alias("first_bad_line"),
        F.col("_first.reason").alias("reason"),
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """Per non-blank line: the observation columns, file_name, line_no and ``reason`` (NULL when good)."""
    readers = {"string": J.string, "timestamp": lambda v: parse_iso(J.string(v)),
               "double": lambda v: F.try_variant_get(v, "$", "double"), "long": lambda v: F.try_variant_get(v, "$", "bigint")}
    columns = [readers[f.dataType.typeName()](_value(f.name)).alias(f.name) for f in OBSERVATION.fields]
    return line_verdicts(lines).select(*columns, "file_name", "line_no", "reason")


def accepted_rows(lines: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """The observation rows of accepted files, repeats kept, plus ``file_name``."""
    verdicts = file_verdicts(lines) if verdicts is None else verdicts
    good = verdicts.where(F.col("accepted")).select("file_name")
    return typed_lines(lines.join(good, "file_name", "left_semi")).select(*OBSERVATION.fieldNames(), "file_name")


def load_id_of(file_name: Column) -> Column:
    """A file's load id: its base name, and a hash of the whole path to tell equal names apart."""
    return F.concat_ws("-", F.regexp_extract(file_name, r"([^/]+?)(\.jsonl?)?$", 1), F.md5(file_name))
