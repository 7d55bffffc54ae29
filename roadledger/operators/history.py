"""Type-2 (SCD2) history of the descriptive attributes of incidents.

distinct versions -> change events -> validity intervals. A version opens when
the location text or description changes from the previous version; its
interval runs to the next version's start, and the last one is current.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.operators.sequence import next_values, previous_values

ATTRIBUTES = ("incident_info", "description")
HISTORY_COLUMNS = ["incident_id", "incident_info", "description", "valid_from", "valid_to", "is_current"]


def change_events(versions: DataFrame, null_safe: bool = False, spread: bool = False) -> DataFrame:
    """Each incident's first version and every version whose attributes changed.

    ``versions`` is the output of ``distinct_versions``, which has each change time of an
    incident once, so that it alone gives their order. The comparison is with
    the previous version (kept or not). By default it follows three-valued
    logic: a NULL previous attribute always opens a version, while a change
    from a value to NULL does not. ``null_safe=True`` treats NULL as a value
    equal only to NULL. ``spread`` lets several tasks share the rows of large incidents.
    """
    scanned = previous_values(versions, ["incident_id"], ["source_updated_at"], list(ATTRIBUTES), spread=spread)
    if null_safe:
        changed = [~F.col(a).eqNullSafe(F.col(f"prev_{a}")) for a in ATTRIBUTES]
    else:
        changed = [F.col(f"prev_{a}").isNull() for a in ATTRIBUTES] + [
            F.coalesce(F.col(a) != F.col(f"prev_{a}"), F.lit(False)) for a in ATTRIBUTES
        ]
    keep = F.col("_is_first")
    for c in changed:
        keep = keep | c
    return scanned.where(keep).select(
        "incident_id", "incident_info", "description", F.col("source_updated_at").alias("valid_from")
    )


def incident_history(events: DataFrame, spread: bool = False) -> DataFrame:
    """Validity intervals ``[valid_from, valid_to)``; the open-ended row is current."""
    scanned = next_values(events, ["incident_id"], ["valid_from"], ["valid_from"], spread=spread)
    return scanned.select(
        "incident_id", "incident_info", "description", "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        F.col("next_valid_from").isNull().alias("is_current"),
    )


def history_as_of(history: DataFrame, instant: datetime) -> DataFrame:
    """Each incident's version valid at ``instant`` (none when it starts later)."""
    t = F.lit(instant).cast("timestamp")
    valid = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    return history.where(valid).select("incident_id", "incident_info", "description", "valid_from", "valid_to")


def changes_by_day(history: DataFrame) -> DataFrame:
    """Per calendar day, how many history versions opened and how many closed.

    A version opens on the day of ``valid_from`` and closes on the day of
    ``valid_to``; current versions have not closed. Each version is spread
    into at most two one-row events that are summed with a partial
    aggregate before the shuffle, so a hot incident or a change storm adds
    nothing beyond a count per day and task. Days with only openings show
    zero closings and the other way round.
    """
    def event(ts: str, opened: int) -> Column:
        return F.struct(F.to_date(ts).alias("change_date"), F.lit(opened).alias("o"), F.lit(1 - opened).alias("c"))

    # Both events come from one read of each version, so the history is computed once.
    events = F.array(event("valid_from", 1), F.when(F.col("valid_to").isNotNull(), event("valid_to", 0)))
    return (
        history.select(F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e"))
        .groupBy(F.col("e.change_date").alias("change_date"))
        .agg(F.sum("e.o").cast("long").alias("versions_opened"), F.sum("e.c").cast("long").alias("versions_closed"))
    )
