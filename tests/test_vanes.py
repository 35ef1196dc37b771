"""Vane offsets equal those worked out pair by pair."""

import datetime as dt
import math
import random

from windload.operators.vanes import vane_offsets

START = dt.datetime(2024, 1, 31, 22, 0, tzinfo=dt.timezone.utc)


def test_equals_all_pairs(spark):
    rng = random.Random(2)
    farm = {1: 1, 2: 1, 3: 1, 4: 2, 5: 2, 6: 3}
    rows = []
    for slot in range(24):
        wind = rng.uniform(0, 360)
        for turbine in [*farm, 99]:
            if rng.random() < 0.8:
                slipped = 30 if turbine == 2 else 180 if turbine == 4 else 0
                rows.append((turbine, START + dt.timedelta(minutes=10 * slot), (wind + slipped + (rng.uniform(-5, 5) if turbine < 4 else 0)) % 360))
    odd = [(1, START + dt.timedelta(days=40), None), (2, START + dt.timedelta(days=40), 5.0), (3, START + dt.timedelta(days=40), float("nan"))]
    pairs = {}
    for a, at, x in rows:
        for b, then, y in rows:
            if a != b and at == then and a in farm and farm.get(a) == farm.get(b):
                pairs.setdefault((a, at.month), []).append(math.radians(x - y))
    got = {
        (r.turbine_id, r.month.month): r
        for r in vane_offsets(
            spark.createDataFrame(rows + odd, "turbine_id long, datetime timestamp, wind_direction double"),
            spark.createDataFrame(list(farm.items()), "turbine_id long, site_id long"),
        ).collect()
    }
    assert set(got) == set(pairs) and len(got) == 10
    for key, angles in pairs.items():
        sine, cosine = (sum(map(f, angles)) / len(angles) for f in (math.sin, math.cos))
        row = got[key]
        assert row.n_pairs == len(angles) and abs(row.agreement - math.hypot(sine, cosine)) < 1e-5
        apart = abs(row.offset_deg - math.degrees(math.atan2(sine, cosine)))
        assert min(apart, 360 - apart) < 1e-5 and -180 < row.offset_deg <= 180
