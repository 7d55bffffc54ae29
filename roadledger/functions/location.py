"""Location cells: coordinates rounded to a grid and a readable cell key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_DECIMALS = 3


def bucket(coordinate: Column, decimals: int = CELL_DECIMALS) -> Column:
    """Round a coordinate to ``decimals`` places, halves away from zero."""
    return F.round(coordinate, decimals)


def bucket_text(value: Column, decimals: int = CELL_DECIMALS) -> Column:
    """Shortest decimal text of a bucket: 51.05, 51, -97.071 (never 51.0 or 1.0E-5)."""
    fixed = value.cast(f"decimal(38,{decimals})").cast("string")
    return F.regexp_replace(fixed, r"\.?0+$", "") if decimals > 0 else fixed


def location_key(quadrant: Column, lat_bucket: Column, lon_bucket: Column, decimals: int = CELL_DECIMALS) -> Column:
    """``<quadrant>_<lat>_<lon>``; NULL when any part is NULL."""
    return F.concat(quadrant, F.lit("_"), bucket_text(lat_bucket, decimals), F.lit("_"), bucket_text(lon_bucket, decimals))
