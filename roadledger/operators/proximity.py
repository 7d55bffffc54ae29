"""Incidents that began near another one, soon after it.

Places are points in space on a sphere, in cubes of twice the search distance, and
starts are in slots of twice the longest delay. Around any point the search reaches
at most two cubes along each axis and two slots. So every pair meets exactly once,
in the cube and slot of the earlier incident, also at the poles and across the
180th meridian, where cells of latitude and longitude would fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0
NEAR_METRES = 2_000.0
SOON_SECONDS = 7_200
_AXES = ("x", "y", "z")


def _on_sphere(latitude: Column, longitude: Column) -> dict[str, Column]:
    lat, lon = F.radians(latitude), F.radians(longitude)
    return {"x": EARTH_RADIUS * F.cos(lat) * F.cos(lon), "y": EARTH_RADIUS * F.cos(lat) * F.sin(lon), "z": EARTH_RADIUS * F.sin(lat)}


def _cell(value: Column, side: float) -> Column:
    return F.floor(value / F.lit(side))


def secondary_incidents(incidents: DataFrame, metres: float = NEAR_METRES, seconds: int = SOON_SECONDS) -> DataFrame:
    """One row per incident that has an earlier one within ``metres`` and ``seconds``.

    ``earlier`` counts those, ``primary_id`` is the one of them that started last
    (ties: the least id) and ``delay_seconds`` the time since its start.
    ``incidents`` has one row per ``incident_id``. Those without a start or with
    coordinates that are missing or out of range are left out. Incidents that
    share place and start are compared as one, so a large group of them costs
    no more than a single incident.
    """
    located = incidents.where(F.col("start_ts").isNotNull() & F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0))
    spot = ["latitude", "longitude", "start_ts"]
    spots = (located.groupBy(*spot).agg(F.count("*").alias("n"), F.min("incident_id").alias("least_id"))
             .withColumns({**_on_sphere(F.col("latitude"), F.col("longitude")), "started": F.unix_micros("start_ts")}))
    side, slot = 2 * metres, 2 * seconds * 1_000_000
    earlier = spots.select(*[_cell(F.col(a), side).alias(f"cell_{a}") for a in _AXES], _cell(F.col("started"), slot).alias("slot"),
                           *[F.col(a).alias(f"from_{a}") for a in _AXES], F.col("started").alias("from_started"), "n", "least_id")
    later = spots.select(*spot, *_AXES, "started")
    for a in _AXES:
        later = later.withColumn(f"cell_{a}", F.explode(F.sequence(_cell(F.col(a) - metres, side), _cell(F.col(a) + metres, side))))
    later = later.withColumn("slot", F.explode(F.sequence(_cell(F.col("started") - seconds * 1_000_000, slot), _cell(F.col("started"), slot))))
    delay = F.col("started") - F.col("from_started")
    squares = [(F.col(a) - F.col(f"from_{a}")) * (F.col(a) - F.col(f"from_{a}")) for a in _AXES]
    straight = 2 * EARTH_RADIUS * F.sin(F.lit(metres / (2 * EARTH_RADIUS)))  # the straight line below an arc of this length
    near = squares[0] + squares[1] + squares[2] <= straight * straight
    found = (later.join(earlier, [*[f"cell_{a}" for a in _AXES], "slot"]).where((delay > 0) & (delay <= seconds * 1_000_000) & near)
             .groupBy(*spot).agg(F.sum("n").alias("earlier"), F.min(F.struct(delay.alias("delay"), "least_id")).alias("last")))
    return located.select("incident_id", *spot).join(found, spot).select(
        "incident_id", F.col("last.least_id").alias("primary_id"), "earlier", (F.col("last.delay") / 1e6).alias("delay_seconds"))
