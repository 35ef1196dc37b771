"""The seven-row export through every cleaning and layer step."""

import math

from pyspark.sql import functions as F

from tests import fixtures as fx
from windload.operators import readings as rd
from windload.operators import timeseries as ts
from windload.operators.profile import rounded_frequency
from windload.plans import layers
from windload.spec import MEASURES, POWER


def _by_time(df, col, order="date_time"):
    return [r[col] for r in df.orderBy(order).collect()]


def test_negative_and_null_power(spark):
    r = fx.golden_readings(spark)
    neg = rd.negative_readings(r).collect()
    assert [x.date_time for x in neg] == ["31 01 2018 23:00"]
    nulls = rd.null_measure_readings(r).collect()
    assert [(x.date_time, x.measure) for x in nulls] == [("01 02 2018 00:10", POWER)]


def test_wind_bands(spark):
    r = fx.golden_readings(spark)
    assert rd.open_wind_band(r).count() == 5
    assert rd.operating_range(r).count() == 4


def test_clamp_then_cap(spark):
    r = fx.golden_readings(spark).withColumn("datetime", rd.parse_reading_time("date_time"))
    out = rd.clamp_power(r, fx.turbines(spark))
    assert _by_time(out, POWER, "datetime") == [0.0, 100.0, 400.0, 1000.0, 4000.0, None, 50.0]


def test_floor_cap_count_and_project(spark):
    r = fx.golden_readings(spark).withColumn("datetime", rd.parse_reading_time("date_time"))
    nan = r.withColumn(POWER, F.when(F.col(POWER) == 50, F.lit(float("nan"))).otherwise(F.col(POWER)))
    assert _by_time(rd.floor_power(nan), POWER, "datetime") == [0.0, 100.0, 400.0, 1000.0, 4200.0, None, None]
    assert _by_time(rd.cap_power(nan, 900.0), POWER, "datetime") == [-2.0, 100.0, 400.0, 900.0, 900.0, None, None]
    assert rd.count_readings(r).first().n_readings == 7
    assert rd.count_readings(r, F.col(POWER) > 90, ["turbine_id"]).first().n_readings == 4
    named = rd.project_columns(r, {"power": POWER, "again": POWER, "wind_kmh": F.col("wind_speed_ms") * 3.6})
    assert named.columns == ["power", "again", "wind_kmh"] and named.count() == 7


def test_clamp_is_idempotent(spark):
    r = fx.golden_readings(spark)
    once = rd.clamp_power(r, fx.turbines(spark)).drop("rated_kw_used", "cut_in_used", "is_registered")
    twice = rd.clamp_power(once, fx.turbines(spark))
    assert sorted(map(tuple, once.select(POWER, "line_no").collect()), key=str) == sorted(
        map(tuple, twice.select(POWER, "line_no").collect()), key=str
    )


def test_zero_below_cut_in(spark):
    r = fx.golden_readings(spark).withColumn("datetime", rd.parse_reading_time("date_time"))
    out = rd.zero_below_cut_in(r, fx.turbines(spark))
    assert _by_time(out, POWER, "datetime") == [0.0, 100.0, 400.0, 1000.0, 4200.0, None, 0.0]


def test_rounded_wind_frequency(spark):
    out = rounded_frequency(fx.golden_readings(spark)).orderBy("bucket").collect()
    assert [(x.bucket, x.n_readings) for x in out] == [(2, 1), (3, 1), (4, 1), (6, 1), (8, 1), (25, 1), (26, 1)]


def test_neighbor_interpolation(spark):
    cur = rd.current_readings(fx.golden_readings(spark))
    got = ts.neighbor_interpolation(ts.neighbor_readings(cur)).orderBy("epoch").collect()
    want = [None, 199.0, 325.0, 3250.0, None, 2125.0, None]
    for g, w in zip([x.interpolated for x in got], want):
        assert (g is None and w is None) or math.isclose(g, w)


def _dense(spark, include_end=False):
    cur = layers.clean_current(fx.golden_readings(spark), fx.turbines(spark)).select("turbine_id", "datetime", *MEASURES)
    bounds = ts.time_bounds(cur.withColumn("epoch", rd.epoch_seconds("datetime")))
    return ts.densify(ts.time_grid(bounds, include_end=include_end), cur)


def test_densify_gaps_and_end(spark):
    d = _dense(spark)
    assert d.count() == 8
    assert d.where("is_gap").count() == 2
    assert _dense(spark, include_end=True).count() == 9


def test_silver_medians_and_gold(spark):
    silver = layers.build_silver(fx.golden_readings(spark), fx.turbines(spark))
    gaps = silver.where("is_gap").select(*MEASURES).distinct().collect()
    assert [tuple(g) for g in gaps] == [(400.0, 6.0, 128.0, 20.0)]
    gold = layers.build_gold(silver).orderBy("window_start").collect()
    assert [(g.lv_activepower_kw_hourly_sum, g.n_readings) for g in gold] == [(2300.0, 6), (4400.0, 2)]
    assert math.isclose(gold[0].wind_speed_ms_hourly_avg, 32 / 6)
    assert math.isclose(gold[1].wind_speed_ms_hourly_avg, 25.5)
    assert math.isclose(gold[0].energy_kwh, 2300.0 * 600 / 3600)
    operating = layers.build_gold(silver, operating_only=True).collect()
    assert len(operating) == 1 and operating[0].n_readings == 6


def test_gold_with_further_sums(spark):
    silver = layers.build_silver(fx.golden_readings(spark), fx.turbines(spark))
    gold = layers.build_gold(silver, sums={"theoretical": "theoretical_power_curve_kwh"})
    total = silver.agg(F.sum("theoretical_power_curve_kwh")).first()[0]
    assert math.isclose(sum(g.theoretical for g in gold.collect()), total)
    assert gold.drop("theoretical").columns == layers.build_gold(silver).columns


def test_linear_fill(spark):
    filled = ts.fill_linear(_dense(spark)).orderBy("timestamp").collect()
    power = [r[POWER] for r in filled]
    assert math.isclose(power[3], 600.0) and math.isclose(power[4], 800.0)
    assert power[-1] is None
    end = ts.fill_linear(_dense(spark, include_end=True)).orderBy("timestamp").collect()
    assert math.isclose(end[-2][POWER], 2025.0)


def test_bronze_keeps_rows_and_renames(spark):
    r = fx.golden_readings(spark)
    b = layers.build_bronze(r)
    assert b.count() == r.count()
    assert "datetime" in b.columns and "date_time" not in b.columns
    assert dict(b.dtypes)["datetime"] == "string"


def test_gold_sums_add_up_to_silver(spark):
    silver = layers.build_silver(fx.golden_readings(spark), fx.turbines(spark))
    total = silver.agg(F.sum(POWER)).first()[0]
    gold = layers.build_gold(silver).agg(F.sum("lv_activepower_kw_hourly_sum")).first()[0]
    assert math.isclose(total, gold)


def test_late_arrival_boundary(spark):
    import datetime as dt

    taken = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    limit = taken + dt.timedelta(hours=36)
    rows = [fx.golden_rows()[0][:2] + ("01 01 2024 00:00",) + fx.golden_rows()[0][3:8] + (i, at)
            for i, at in enumerate([limit, limit + dt.timedelta(microseconds=500_000), limit + dt.timedelta(seconds=1)])]
    late = rd.late_arrivals(spark.createDataFrame(rows, fx.READING_SCHEMA)).orderBy("line_no").collect()
    assert [(r.line_no, r.lateness_s) for r in late] == [(1, 129600), (2, 129601)]


def test_session_zone_does_not_change_results(spark):
    from windload.functions.time import utc_day

    def run():
        silver = layers.build_silver(fx.golden_readings(spark), fx.turbines(spark), materialize=False)
        gold = layers.build_gold(silver).select(
            F.unix_timestamp("window_start").alias("start"), "lv_activepower_kw_hourly_sum", "n_readings",
            utc_day("window_start").alias("day"),
        )
        return sorted(tuple(r) for r in gold.collect())

    before = run()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert [r[0] % 3600 for r in before] == [0, 0]


def test_curtailment_hours(spark):
    import datetime as dt

    from windload.operators.rollup import curtailment_hours

    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, base + dt.timedelta(minutes=10 * i), p, 10.0, 1000.0) for i, p in enumerate([500.0, 600.0, 650.0, 900.0, 690.0, 1000.0])]
    rows.append((1, base + dt.timedelta(minutes=65), 100.0, 10.0, 1000.0))
    rows += [(2, base + dt.timedelta(minutes=10 * i), 100.0, 2.0, 1000.0) for i in range(6)]
    nan = float("nan")
    rows += [(1, base + dt.timedelta(minutes=5 + 10 * i), 100.0, 10.0, nan) for i in range(3)]
    rows += [(3, base + dt.timedelta(minutes=10 * i), p, 10.0, t) for i, (p, t) in enumerate([(1.0, nan), (nan, 900.0), (1.0, None), (1.0, 900.0)])]
    df = spark.createDataFrame(rows, "turbine_id long, datetime timestamp, lv_activepower_kw double, wind_speed_ms double, theoretical_power_curve_kwh double")
    out = curtailment_hours(df).collect()
    assert [(r.turbine_id, r.n_usable, r.n_curtailed, r.lost_kw_sum) for r in out] == [(1, 6, 4, 1560.0)]


def test_plain_export_reaches_gold(spark, scratch):
    import os

    from windload.sources.files import normalize_headers, scan_csv

    path = os.path.join(scratch, "export.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(fx.GOLDEN_CSV)
    export = normalize_headers(scan_csv(spark, path))
    for c in MEASURES:
        export = export.withColumn(c, F.col(c).cast("double"))
    silver = layers.build_silver(export, None, keys=(), time_column="datetime")
    assert silver.columns == layers.SILVER_COLUMNS and silver.count() == 8
    gold = layers.build_gold(silver, keys=()).orderBy("window_start").collect()
    # Without a register the standard rating of 4000 kW caps the reading of 4200; the
    # missing value of the same hour is the median, 400.
    assert [(g.lv_activepower_kw_hourly_sum, g.n_readings) for g in gold] == [(2300.0, 6), (4400.0, 2)]
    same = layers.gold_from_readings(export.withColumnRenamed("datetime", "date_time"), None, keys=()).orderBy("window_start").collect()
    assert [g.lv_activepower_kw_hourly_sum for g in same] == [2300.0, 4400.0]
