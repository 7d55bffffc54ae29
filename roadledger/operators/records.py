"""Source records: normalisation and validation rules as column expressions.

A source record is one JSON object of a response page, held as a Variant in
column ``record``. Each rule reads members with explicit type checks, so a
number given as text, a blank time or an unexpected type is judged exactly,
and every rule runs inside Spark's code generation, never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions import json as J
from roadledger.functions.numbers import truncate_to_long
from roadledger.functions.text import collapse_space, trim_space
from roadledger.functions.timestamps import is_malformed, iso_text, parse_iso, parse_trimmed

RECORD = "record"
POINT_TOLERANCE = 1e-8
TIME_MEMBERS = (("start_dt", "start_ts"), ("modified_dt", "modified_ts"),
                (":created_at", "source_created_at"), (":updated_at", "source_updated_at"))
# Names of the validation rules, in the order they are reported.
RULES = ("id", "incident_info", "start_dt", "modified_dt", "longitude", "latitude", "count", "point", "source_times")


# Members of a source record that the rules read.
MEMBERS = ("id", "incident_info", "description", "start_dt", "modified_dt", "quadrant", "longitude", "latitude",
           "count", "point", ":id", ":version", ":created_at", ":updated_at")


def member_column(name: str) -> str:
    return "m_" + name.replace(":", "sys_")


def read_column(name: str) -> str:
    return member_column(name).replace("m_", "read_", 1)


def with_members(records: DataFrame) -> DataFrame:
    """Add one Variant column per known member, extracted once from ``record``, and what most rules read from it.

    Rules and observation fields use a text or number several times. Each is worked
    out in a step of its own and stored in a column, as an expression used twice
    would be evaluated twice, with all that it is made of.
    """
    if member_column("id") in records.columns:
        return records
    found = records.select("*", *[J.member(F.col(RECORD), n).alias(member_column(n)) for n in MEMBERS])
    times = [name for name, _ in TIME_MEMBERS]
    numbers = ("longitude", "latitude", "count")
    read = found.select("*", *[J.number(m(n)).alias(read_column(n)) for n in numbers], *[J.text(m(n)).alias(f"text_{read_column(n)}") for n in times],
                        collapse_space(J.text(m("incident_info"))).alias(read_column("incident_info")), _coordinates(m("point")).alias(read_column("point")))
    trimmed = read.select("*", *[J.number(F.get(read_column("point"), i)).alias(f"point_{i}") for i in (0, 1)], *[iso_text(F.col(f"text_{read_column(n)}")).alias(f"iso_{read_column(n)}") for n in times])
    return trimmed.select("*", *[parse_trimmed(F.col(f"iso_{read_column(n)}")).alias(read_column(n)) for n in times])


def m(name: str, record: Column | None = None) -> Column:
    """A member of the record: from its extracted column, or from ``record`` when given."""
    return F.col(member_column(name)) if record is None else J.member(record, name)


def incident_id(record: Column | None = None) -> Column:
    """The ``id`` member when it is a JSON string (empty text allowed)."""
    return J.string(m("id", record))


def incident_info(record: Column | None = None) -> Column:
    """Location text with white-space runs collapsed and ends trimmed; NULL when empty."""
    t = F.col(read_column("incident_info")) if record is None else collapse_space(J.text(m("incident_info", record)))
    return F.when(t != "", t)


def quadrant(record: Column | None = None) -> Column:
    """Quadrant trimmed and upper-cased; NULL when absent or empty."""
    t = F.upper(trim_space(J.text(m("quadrant", record))))
    return F.when(t != "", t)


def description(record: Column | None = None) -> Column:
    """Description exactly as given."""
    return J.text(m("description", record))


def coordinate(name: str, record: Column | None = None) -> Column:
    """Longitude, latitude or another number from a JSON number or plain decimal text."""
    return F.col(read_column(name)) if record is None else J.number(m(name, record))


def count(record: Column | None = None) -> Column:
    """1 when absent or null; a number or numeric text truncated toward zero; NULL when unreadable."""
    value = m("count", record)
    return F.when(~J.is_present(value), F.lit(1).cast("bigint")).otherwise(truncate_to_long(coordinate("count", record)))


def time_text(name: str, record: Column | None = None) -> Column:
    return J.text(m(name, record))


def time(name: str, record: Column | None = None) -> Column:
    """The instant that a time member gives; NULL when absent, blank or malformed."""
    return F.col(read_column(name)) if record is None else parse_iso(time_text(name, record))


def time_malformed(name: str, record: Column | None = None) -> Column:
    """Whether a time member has text that gives no instant."""
    if record is not None:
        return is_malformed(time_text(name, record))
    return F.col(f"iso_{read_column(name)}").isNotNull() & time(name).isNull()


def _coordinates(point: Column) -> Column:
    return F.try_variant_get(point, "$.coordinates", "array<variant>")


def point_ok(record: Column | None = None) -> Column:
    """NULL without a point; else whether it is a valid point agreeing with the scalar coordinates."""
    point = m("point", record)
    coords = F.col(read_column("point")) if record is None else _coordinates(point)
    lon, lat = [F.col(f"point_{i}") if record is None else J.number(F.get(coords, i)) for i in (0, 1)]
    type_ok = F.lower(trim_space(J.string(J.member(point, "type")))) == "point"
    shape_ok = F.size(coords) == 2
    range_ok = lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)
    agrees = (F.abs(lon - coordinate("longitude", record)) <= POINT_TOLERANCE) & (
        F.abs(lat - coordinate("latitude", record)) <= POINT_TOLERANCE)
    ok = F.coalesce(type_ok & shape_ok & range_ok & agrees, F.lit(False))
    return F.when(J.is_present(point), ok)


def errors(record: Column | None = None) -> Column:
    """The rules a record breaks, in reporting order (empty when valid)."""
    broken = {
        "id": incident_id(record).isNull(),
        "incident_info": incident_info(record).isNull(),
        "start_dt": time("start_dt", record).isNull(),
        "modified_dt": time_malformed("modified_dt", record),
        "longitude": coordinate("longitude", record).isNull(),
        "latitude": coordinate("latitude", record).isNull(),
        "count": count(record).isNull(),
        "point": F.coalesce(~point_ok(record), F.lit(False)),
        "source_times": time_malformed(":created_at", record) | time_malformed(":updated_at", record),
    }
    return F.array_compact(F.array(*[F.when(broken[rule], F.lit(rule)) for rule in RULES]))


def text_fields(records: DataFrame, keys: list[str]) -> DataFrame:
    return with_members(records).select(*keys, incident_info().alias("incident_info"), quadrant().alias("quadrant"),
                          description().alias("description"))


def numeric_fields(records: DataFrame, keys: list[str]) -> DataFrame:
    c = count()
    return with_members(records).select(*keys, coordinate("longitude").alias("longitude"), coordinate("latitude").alias("latitude"),
                          c.alias("count"), c.isNotNull().alias("count_ok"))


def time_fields(records: DataFrame, keys: list[str]) -> DataFrame:
    malformed = F.array_compact(F.array(*[F.when(time_malformed(src), F.lit(src)) for src, _ in TIME_MEMBERS]))
    return with_members(records).select(*keys, *[time(src).alias(dst) for src, dst in TIME_MEMBERS],
                          malformed.alias("malformed"))


def point_fields(records: DataFrame, keys: list[str]) -> DataFrame:
    return with_members(records).select(*keys, point_ok().alias("point_ok"))


def validated(records: DataFrame, keys: list[str]) -> DataFrame:
    e = errors()
    return with_members(records).select(*keys, incident_id().alias("incident_id"), (F.size(e) == 0).alias("valid"),
                          e.alias("errors"))


def to_observation_fields() -> list[Column]:
    """The 13 record columns of an observation, mapped from a source record."""
    return [
        incident_id().alias("incident_id"),
        incident_info().alias("incident_info"),
        description().alias("description"),
        time("start_dt").alias("start_ts"),
        time("modified_dt").alias("modified_ts"),
        quadrant().alias("quadrant"),
        coordinate("longitude").alias("longitude"),
        coordinate("latitude").alias("latitude"),
        count().alias("count"),
        J.text(m(":id")).alias("source_row_id"),
        J.text(m(":version")).alias("source_version"),
        time(":created_at").alias("source_created_at"),
        time(":updated_at").alias("source_updated_at"),
    ]


class InvalidRecords(ValueError):
    """Raised when a batch holds records that break the source rules."""


def parse_source_rows(records: DataFrame, keys: list[str], on_error: str = "fail") -> tuple[DataFrame, DataFrame]:
    """Split records into valid observation fields and rejected rows with reasons.

    ``on_error="fail"`` (the default) raises :class:`InvalidRecords` when any
    record is invalid, so nothing is written for the batch; ``"quarantine"``
    returns the rejected rows (keys, errors, raw JSON) beside the valid ones.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    recs = with_members(records)
    e = errors()
    rejected = recs.where(F.size(e) > 0).select(*keys, e.alias("errors"), F.to_json(RECORD).alias("record_json"))
    if on_error == "fail":
        first = rejected.limit(1).collect()
        if first:
            raise InvalidRecords(f"invalid record {tuple(first[0][k] for k in keys)}: {first[0]['errors']}")
    valid = recs.where(F.size(e) == 0).select(*keys, *to_observation_fields())
    return valid, rejected
