"""Joins against small tables whose size is checked, not assumed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a checked side may have to be broadcast.
BROADCAST_ROWS = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` as a broadcast side when it has at most ``max_rows`` rows, else unchanged.

    At most ``max_rows + 1`` rows are fetched to find out; a small side is then
    rebuilt from those rows, so it is not computed twice. A larger side is
    returned as is and joined with a shuffle.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


# Bits that a filter has for each incident, so that about one other incident in 16 passes it, and bits of one of its pieces.
_BITS_PER_INCIDENT, _PIECE_BITS = 16, 32_768


def of_incidents(rows: DataFrame, incidents: DataFrame) -> DataFrame:
    """The ``rows`` of some ``incidents``; NULL is an incident like any other."""
    ids = incidents.select(F.col("incident_id").alias("_wanted")).distinct()
    wanted = checked_broadcast(ids)
    if wanted is ids:  # too many to broadcast: most rows of other incidents are left out before the shuffle
        rows = split_by_incident(rows, incidents)[0]
    return rows.join(wanted, F.col("incident_id").eqNullSafe(F.col("_wanted")), "left_semi")


def split_by_incident(rows: DataFrame, incidents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two parts of ``rows``: one with all rows of the ``incidents`` and a few others, and the rest.

    Each incident sets one bit, by its hash, in a filter of two bytes per incident, which every task gets. So
    ``rows`` are split without a shuffle, however many incidents there are.
    """
    expected = incidents.agg(F.approx_count_distinct("incident_id")).first()[0] + 1
    pieces = -(-expected * _BITS_PER_INCIDENT // _PIECE_BITS)
    place = F.pmod(F.xxhash64("incident_id"), F.lit(pieces * _PIECE_BITS))
    piece, bit = F.floor(place / _PIECE_BITS).cast("int"), place % _PIECE_BITS
    marks = incidents.select(piece.alias("_piece"), bit.alias("_bit")).groupBy("_piece").agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.expr("shiftright(_byte, _shift) % 2 = 1"), F.lit(False))
    tested = (rows.withColumn("_piece", piece).join(F.broadcast(marks), "_piece", "left")
              .withColumns({"_byte": byte, "_shift": (bit % 8).cast("int")}).withColumn("_marked", marked))
    return tuple(tested.where(F.col("_marked") == held).select(*rows.columns) for held in (True, False))
