"""White-space handling that matches Unicode white space, not just ASCII spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character: Unicode White_Space (tabs, line breaks, no-break
# and typographic spaces, ideographic space) plus the separators U+001C..U+001F,
# which is the set that str.split() and str.strip() treat as space.
SPACE_CLASS = r"[\s\x{1C}-\x{1F}]"
_RUN = f"(?U){SPACE_CLASS}+"
_ENDS = f"(?U)^{SPACE_CLASS}+|{SPACE_CLASS}+$"


def trim_space(col: Column) -> Column:
    """Remove leading and trailing white space, keeping inner runs."""
    return F.regexp_replace(col, _ENDS, "")


def collapse_space(col: Column) -> Column:
    """Replace every white-space run with one space and trim both ends."""
    return trim_space(F.regexp_replace(col, _RUN, " "))
