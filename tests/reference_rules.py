"""Plain-Python statement of the pager and record rules, used to check the Spark jobs.

Each function works on one page or one record (a parsed JSON object), the
slow, obvious way; the tests run it over every page of the test tables and
compare with the distributed jobs.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$")
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
MISSING = object()


def text(v):
    if v is MISSING or v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def number(v):
    if v is MISSING or v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        t = v.strip()
        return float(t) if DECIMAL.match(t) else None
    return None


def timestamp(v):
    """(value, malformed) of a source time member."""
    t = text(v)
    if t is None or not t.strip():
        return None, False
    t = t.strip()
    if not ISO.match(t):
        return None, True
    try:
        dt = datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return None, True
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return dt, False


def incident_info(rec):
    t = text(rec.get("incident_info", MISSING))
    if t is None:
        return None
    t = " ".join(t.split())
    return t or None


def quadrant(rec):
    t = text(rec.get("quadrant", MISSING))
    if t is None:
        return None
    t = t.strip().upper()
    return t or None


def count(rec):
    v = rec.get("count", MISSING)
    if v is MISSING or v is None:
        return 1
    x = number(v)
    if x is None or math.isnan(x) or math.isinf(x) or abs(x) >= 2 ** 63:
        return None
    return int(x)


def point_ok(rec):
    p = rec.get("point", MISSING)
    if p is MISSING or p is None:
        return None
    if not isinstance(p, dict):
        return False
    kind = p.get("type")
    if not isinstance(kind, str) or kind.strip().lower() != "point":
        return False
    coords = p.get("coordinates")
    if not isinstance(coords, list) or len(coords) != 2:
        return False
    lon, lat = number(coords[0]), number(coords[1])
    if lon is None or lat is None or not (-180 <= lon <= 180) or not (-90 <= lat <= 90):
        return False
    rlon, rlat = number(rec.get("longitude", MISSING)), number(rec.get("latitude", MISSING))
    if rlon is None or rlat is None:
        return False
    return abs(lon - rlon) <= 1e-8 and abs(lat - rlat) <= 1e-8


def errors(rec):
    out = []
    if not isinstance(rec.get("id", MISSING), str):
        out.append("id")
    if incident_info(rec) is None:
        out.append("incident_info")
    if timestamp(rec.get("start_dt", MISSING))[0] is None:
        out.append("start_dt")
    if timestamp(rec.get("modified_dt", MISSING))[1]:
        out.append("modified_dt")
    if number(rec.get("longitude", MISSING)) is None:
        out.append("longitude")
    if number(rec.get("latitude", MISSING)) is None:
        out.append("latitude")
    if count(rec) is None:
        out.append("count")
    if point_ok(rec) is False:
        out.append("point")
    if timestamp(rec.get(":created_at", MISSING))[1] or timestamp(rec.get(":updated_at", MISSING))[1]:
        out.append("source_times")
    return out


def page_records(body, status):
    """The page's records, or None when the page is not accepted."""
    if status >= 400:
        return None
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    if isinstance(doc, list):
        return doc
    if isinstance(doc, dict) and "data" in doc and (doc["data"] is None or isinstance(doc["data"], list)):
        return doc["data"] or []
    return None


def read_pull(pages, max_pages):
    """Pages in page order -> (read pages with their records, failed)."""
    read, failed = [], False
    for page_number, status, body in sorted(pages):
        if max_pages is not None and len(read) >= max_pages:
            break
        recs = page_records(body, status)
        if recs is None:
            failed = True
            break
        read.append((page_number, recs))
        if not recs:
            break
    return read, failed


OBSERVATION_KEYS = ("snapshot_id", "snapshot_ts", "run_type", "query_name", "incident_id", "incident_info",
                    "description", "start_ts", "modified_ts", "quadrant", "longitude", "latitude", "count",
                    "source_row_id", "source_version", "source_created_at", "source_updated_at")
REQUIRED = ("snapshot_id", "snapshot_ts", "run_type", "query_name", "incident_id")
TIMES = ("snapshot_ts", "start_ts", "modified_ts", "source_created_at", "source_updated_at")


def _strict_pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def line_reason(line):
    """None for a good line, else the first rule a landed NDJSON line breaks."""
    try:
        doc = json.loads(line, object_pairs_hook=_strict_pairs,
                         parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "not_json"
    if not isinstance(doc, dict):
        return "not_json"
    if set(doc) - set(OBSERVATION_KEYS):
        return "unknown_field"
    if any(doc.get(k) is None for k in REQUIRED):
        return "missing_required"
    for k, v in doc.items():
        if v is None:
            continue
        if k in ("longitude", "latitude"):
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
        elif k == "count":
            ok = isinstance(v, int) and not isinstance(v, bool) and -2 ** 63 <= v < 2 ** 63
        else:
            ok = isinstance(v, str)
        if not ok:
            return "wrong_type"
    for k in TIMES:
        v = doc.get(k)
        if v is not None and (not ISO.match(v) or timestamp(v)[0] is None):
            return "bad_timestamp"
    return None
