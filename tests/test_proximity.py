"""Secondary incidents against a comparison of all pairs, at odd places on the globe."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from roadledger.operators.proximity import secondary_incidents

SCHEMA = "incident_id string, latitude double, longitude double, start_ts timestamp"


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = [(math.radians(r[1]), math.radians(r[2])) for r in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_matches_a_comparison_of_all_pairs(spark):
    draw, day = random.Random(5), datetime(2025, 12, 1)
    rows = []
    # Around a town, across the 180th meridian, and at a pole.
    for lat, lon, spread in ((50.0, -97.1, 0.03), (-16.8, 180.0, 0.03), (89.99, 0.0, 0.0)):
        for _ in range(120):
            east = lon + draw.uniform(-spread, spread) if spread else draw.uniform(-180, 180)
            east = east - 360 if east > 180 else east
            rows.append((f"i{len(rows):03d}", lat + draw.uniform(-0.01, 0.01), east, day + timedelta(seconds=draw.randrange(0, 30_000, 600))))
    rows += [(f"copy{n:02d}", 50.0, -97.1, day + timedelta(hours=n % 2 * 2)) for n in range(40)]
    rows += [("no place", None, -97.1, day), ("no start", 50.0, -97.1, None), ("nan", math.nan, -97.1, day), ("far out", 50.0, 181.0, day)]
    usable = [r for r in rows if r[3] and r[1] is not None and abs(r[1]) <= 90 and abs(r[2]) <= 180]
    expected = {}
    for late in usable:
        found = [(late[3] - r[3], r[0]) for r in usable if timedelta(0) < late[3] - r[3] <= timedelta(hours=2) and metres(late, r) <= 2000]
        if found:
            expected[late[0]] = (min(found)[1], len(found), min(found)[0].total_seconds())
    got = secondary_incidents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(expected) > 200
    assert {r.incident_id: (r.primary_id, r.earlier, r.delay_seconds) for r in got} == expected


def test_no_incidents(spark):
    assert secondary_incidents(spark.createDataFrame([], SCHEMA)).collect() == []
