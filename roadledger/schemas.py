"""Declared schemas of the stored tables. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, D, L, I, B = T.StringType(), T.TimestampType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The 13 record columns an observation carries about its incident.
RECORD_FIELDS = (
    ("incident_id", S),
    ("incident_info", S),
    ("description", S),
    ("start_ts", TS),
    ("modified_ts", TS),
    ("quadrant", S),
    ("longitude", D),
    ("latitude", D),
    ("count", L),
    ("source_row_id", S),
    ("source_version", S),
    ("source_created_at", TS),
    ("source_updated_at", TS),
)

# Lineage of the pull (snapshot) that fetched an observation.
SNAPSHOT_FIELDS = (
    ("snapshot_id", S),
    ("snapshot_ts", TS),
    ("run_type", S),
    ("query_name", S),
)

# Append-only observation log: one row per record fetched by one pull.
OBSERVATION = _schema(*SNAPSHOT_FIELDS, *RECORD_FIELDS)

# Current state: one row per incident with the lineage of the winning observation.
LINEAGE_FIELDS = (
    ("last_snapshot_id", S),
    ("last_snapshot_ts", TS),
    ("last_run_type", S),
    ("last_query_name", S),
    ("loaded_at", TS),
)
STATE = _schema(*RECORD_FIELDS, *LINEAGE_FIELDS)

API_PAGES = _schema(
    ("page_id", L),
    ("pull_id", L),
    ("feed", S),
    ("page_number", I),
    ("fetched_at", TS),
    ("http_status", I),
    ("body", S),
)

LANDED_LINES = _schema(("line_id", L), ("file_name", S), ("line_no", I), ("line", S))

PULL_REQUESTS = _schema(
    ("pull_id", L),
    ("requested_at", TS),
    ("mode", S),
    ("since_ts", TS),
    ("month", S),
    ("page_size", I),
    ("max_pages", I),
    ("do_load", B),
    ("do_merge", B),
)

CURSOR_STATE = _schema(("source_name", S), ("last_source_updated_at", TS), ("updated_at", TS))

# Versions of source records, each with the time from which the live source returns it.
SOURCE_CHANGES = _schema(("change_id", L), ("feed", S), ("row_id", S), ("updated_at", TS), ("published_at", TS), ("record", S))

# Type-2 history of the descriptive attributes of incidents.
HISTORY = _schema(("incident_id", S), ("incident_info", S), ("description", S), ("valid_from", TS), ("valid_to", TS), ("is_current", B))

TABLES = {
    "incident_observations": OBSERVATION,
    "incident_state": STATE,
    "api_pages": API_PAGES,
    "landed_lines": LANDED_LINES,
    "pull_requests": PULL_REQUESTS,
    "cursor_state": CURSOR_STATE,
    "source_changes": SOURCE_CHANGES,
}

OBSERVATION_COLUMNS = OBSERVATION.fieldNames()
STATE_COLUMNS = STATE.fieldNames()
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]
