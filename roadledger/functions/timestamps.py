"""ISO-8601 timestamp text to UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadledger.functions.text import trim_space

# yyyy-MM-ddTHH:mm:ss, an optional fraction of up to six digits, and an optional
# Z or +hh:mm / -hh:mm offset. Spark's cast alone would also accept "2026",
# "2026-01" and "now", which the source never means as instants.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def iso_text(text: Column) -> Column:
    """The trimmed text, NULL when absent or blank."""
    t = trim_space(text)
    return F.when(t != "", t)


def parse_iso(text: Column) -> Column:
    """Parse ISO text to a timestamp; zone-less text is UTC as written.

    Offsets are converted to UTC. Returns NULL for blank and malformed text;
    use :func:`is_malformed` to tell the two apart. The session time zone must
    be UTC so that zone-less values are not shifted.
    """
    return parse_trimmed(iso_text(text))


def parse_trimmed(t: Column) -> Column:
    """:func:`parse_iso` for a result of :func:`iso_text`."""
    return F.when(t.rlike(ISO_PATTERN), t.try_cast("timestamp"))


def is_malformed(text: Column) -> Column:
    """True when the text is present and non-blank but not a valid ISO instant."""
    t = iso_text(text)
    return t.isNotNull() & parse_iso(text).isNull()
