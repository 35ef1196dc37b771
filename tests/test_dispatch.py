"""Load ranges from past errors, and settled days, against plain versions."""

import datetime as dt
import math
import random

from tests import fixtures as fx
from windload.operators import dispatch

UTC = dt.timezone.utc


def test_error_bounds_equal_sorted_errors(spark):
    rng = random.Random(3)
    errors = [(rng.randrange(3), rng.randrange(1000), rng.choice([0.0, -0.25, rng.gauss(0, 0.2), rng.gauss(0, 0.0004)])) for _ in range(3000)]
    asked = [(known_by, lead) for known_by in (0, 3, 400, 2000) for lead in (0, 1, 2, 9)]
    got = dispatch.error_quantiles(
        spark.createDataFrame(errors, "lead_day int, ended long, error double"), spark.createDataFrame(asked, "known_by long, lead_day int")
    )
    want = {}
    for known_by, lead in asked:
        known = sorted(e for day, ended, e in errors if day == lead and ended <= known_by)
        if known:
            want[known_by, lead] = (len(known), *[known[math.ceil(p * len(known)) - 1] for p in (0.1, 0.9)])
    assert {(r.known_by, r.lead_day): (r.n_errors, r.low, r.high) for r in got.collect()} == want and len(want) > 6


def test_days_are_settled_in_local_time(spark):
    """A farm two hours ahead of UTC: the document requested at 22:30 UTC comes after the local day began."""
    at = lambda day, hour, minute=0: dt.datetime(2024, 1, day, hour, minute, tzinfo=UTC)
    epoch = lambda day, hour: int(at(day, hour).timestamp())
    gold = [(1, at(1, 21), 100.0, 600.0), (1, at(1, 22), 100.0, 600.0), (1, at(1, 23), 900.0, 5400.0), (1, at(2, 0), 50.0, 300.0), (2, at(2, 0), 50.0, 300.0)]
    gold = spark.createDataFrame(gold, "turbine_id long, window_start timestamp, energy_kwh double, lv_activepower_kw_hourly_sum double")
    # 36 km/h are 10 m/s; the unknown unit, the null speed and the late document do not count.
    docs = [(1, at(1, 5), "metric", 36.0), (2, at(1, 6), "metric", 72.0), (3, at(1, 7), "metric", None), (4, at(1, 8), "knots", 20.0), (5, at(1, 22, 30), "metric", 18.0)]
    hours = [(d, 7, asked, 0, h, epoch(1, 22) + 3600 * h, speed, unit) for d, asked, unit, speed in docs for h in range(2)]
    hours += [(2, 7, at(1, 6), 0, 2, epoch(2, 0), 7.2, "metric")]
    hours = spark.createDataFrame(
        hours, "doc_id long, site_id long, requested_at timestamp, day_index int, hour_index int, timestamp long, wind_speed_ms_hourly_avg double, unit_group string"
    )
    sites = spark.createDataFrame([(7, "Africa/Johannesburg")], "site_id long, timezone string")
    model = spark.createDataFrame([(1, 60.0, 0.0), (2, None, None)], "turbine_id long, slope double, intercept double")
    turbines = fx.turbines(spark, [(1, "A", 7, "M", 150.0, 3.0, 25.0), (2, "B", 7, "M", None, 3.0, 25.0)])
    got = {str(r.local_day): tuple(r)[2:] for r in dispatch.settled_days(hours, gold, turbines, sites, model).collect()}
    # 20 m/s give 200 kWh, bounded by the rating of 150; 2 m/s give none.
    assert got == {"2024-01-01": (1, 100.0, 0, None, None, None), "2024-01-02": (3, 1050.0, 3, 300.0, 50.0, 800.0)}
