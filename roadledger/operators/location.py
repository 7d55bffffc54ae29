"""Location cells: rounded coordinates and a ``<quadrant>_<lat>_<lon>`` key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.location import CELL_DECIMALS, bucket, location_key
from roadledger.schemas import STATE_COLUMNS

SNAPSHOT_KEYED_COLUMNS = [
    "snapshot_id", "snapshot_ts", "run_type", "query_name", "incident_id", "start_ts", "modified_ts",
    "source_created_at", "source_updated_at", "count", "quadrant", "latitude", "longitude",
]


def location_keyed_current(staged_state: DataFrame, decimals: int = CELL_DECIMALS) -> DataFrame:
    """Every current incident with latitude/longitude buckets and its location key.

    No row is dropped: a NULL quadrant or coordinate gives a NULL key.
    """
    lat_b, lon_b = bucket(F.col("latitude"), decimals), bucket(F.col("longitude"), decimals)
    return staged_state.select(
        *STATE_COLUMNS,
        lat_b.alias("latitude_bucket"),
        lon_b.alias("longitude_bucket"),
        location_key(F.col("quadrant"), lat_b, lon_b, decimals).alias("location_key"),
    )


def location_keyed_snapshot(staged_obs: DataFrame, decimals: int = CELL_DECIMALS) -> DataFrame:
    """Located observations (id, snapshot, quadrant and coordinates present) with their key.

    Repeated observations are kept.
    """
    located = staged_obs.where(
        F.col("incident_id").isNotNull() & F.col("snapshot_id").isNotNull() & F.col("quadrant").isNotNull()
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    key = location_key(F.col("quadrant"), bucket(F.col("latitude"), decimals), bucket(F.col("longitude"), decimals), decimals)
    return located.select(*SNAPSHOT_KEYED_COLUMNS, key.alias("location_key"))
