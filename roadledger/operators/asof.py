"""Point-in-time enrichment: each snapshot row with the attribute version valid then.

A range join on ``valid_from <= snapshot_ts < valid_to`` compares every fact
row of an incident with every version of it, which is quadratic for an
incident with many rows and versions. Because history intervals are
contiguous, the version valid at ``t`` is the last version starting at or
before ``t``. So facts, versions and the current row are unioned per incident
and ordered by time (current first, versions before facts on ties), and each
fact carries forward the last version and the current attributes. That is one
ordered scan; ``spread`` lets several tasks share the rows of large incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.operators.sequence import carry_forward

FACT_COLUMNS = ["snapshot_id", "incident_id", "snapshot_ts", "location_key", "run_type", "query_name"]
ENRICHED_COLUMNS = [*FACT_COLUMNS, "used_current_fallback", "incident_info_asof", "description_asof",
                    "valid_from", "valid_to"]


def enrich_as_of(facts: DataFrame, history: DataFrame, current: DataFrame, spread: bool = False) -> DataFrame:
    """One row per fact row (repeats kept) with its as-of attributes.

    ``facts`` has the snapshot fact columns, ``history`` the SCD2 rows and
    ``current`` one row per incident (incident_id, incident_info, description).
    The matched version supplies each attribute, falling back per column to
    the current value when it is NULL or nothing matched;
    ``used_current_fallback`` is true exactly when no version matched.
    """
    # Facts are most of the rows and are sorted in memory, so they hold nothing twice: their time is ``_t``.
    ver_struct = F.struct("valid_from", "valid_to", "incident_info", "description")
    rows = (
        current.select("incident_id", F.lit(None).cast("timestamp").alias("_t"), F.lit(0).alias("_kind"), F.struct("incident_info", "description").alias("_cur"))
        .unionByName(history.select("incident_id", F.col("valid_from").alias("_t"), F.lit(1).alias("_kind"), ver_struct.alias("_ver")), allowMissingColumns=True)
        .unionByName(facts.select(*[c for c in FACT_COLUMNS if c != "snapshot_ts"], F.col("snapshot_ts").alias("_t"), F.lit(2).alias("_kind")),
                     allowMissingColumns=True)
    )
    scanned = carry_forward(rows, ["incident_id"], ["_t", "_kind"], ["_ver", "_cur"], spread=spread).withColumnRenamed("_t", "snapshot_ts")
    ver, cur, t = F.col("carried__ver"), F.col("carried__cur"), F.col("snapshot_ts")
    matched = ver.isNotNull() & (ver["valid_from"] <= t) & (ver["valid_to"].isNull() | (t < ver["valid_to"]))
    return scanned.where(F.col("_kind") == 2).select(
        *FACT_COLUMNS,
        (~matched).alias("used_current_fallback"),
        F.coalesce(F.when(matched, ver["incident_info"]), cur["incident_info"]).alias("incident_info_asof"),
        F.coalesce(F.when(matched, ver["description"]), cur["description"]).alias("description_asof"),
        F.when(matched, ver["valid_from"]).alias("valid_from"),
        F.when(matched, ver["valid_to"]).alias("valid_to"),
    )
