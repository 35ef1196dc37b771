"""Streams equal their batch counterparts and survive restarts without duplicates."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from tests import fixtures as fx
from windload.streaming import forecasts as sf

UTC = dt.timezone.utc


def _reading(turbine, text, power, loaded, line, file="f.csv"):
    return (turbine, "TST", text, power, 5.0, 100.0, 90.0, file, line, loaded)


def _land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_scored_stream_matches_batch_and_restarts(spark, scratch):
    landing = os.path.join(scratch, "docs")
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    _land(spark, landing, "d1", [(1, 1, t, "a.json", "metric", fx.GOLDEN_FORECAST)], fx.DOC_SCHEMA)
    turbines = fx.turbines(spark, rows=[(1, "A", 1, "m", 4000.0, 3.0, 25.0), (2, "B", 1, "m", 4000.0, 3.0, 25.0), (3, "C", 2, "m", 1.0, 3.0, 25.0)])
    model = spark.createDataFrame([(1, 10.0, 1.0), (2, None, None), (3, 1.0, 0.0)], "turbine_id long, slope double, intercept double")
    src = spark.readStream.schema(fx.DOC_SCHEMA).parquet(os.path.join(landing, "*"))
    out, ck = os.path.join(scratch, "scored"), os.path.join(scratch, "ck")
    sf.run_scored_forecasts(src, turbines, model, out, ck).awaitTermination()
    sf.run_scored_forecasts(src, turbines, model, out, ck).awaitTermination()
    got = sorted((r.turbine_id, r.timestamp, r.prediction) for r in spark.read.parquet(out).collect())
    assert got == [(1, 1704070800, 31.0), (1, 1704153600, 251.0)]


def test_document_landed_again_adds_no_rows(spark, scratch):
    landing, out, ck = (os.path.join(scratch, name) for name in ("docs", "scored", "ck"))
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    turbines = fx.turbines(spark, rows=[(1, "A", 1, "m", 4000.0, 3.0, 25.0)])
    model = spark.createDataFrame([(1, 10.0, 1.0)], "turbine_id long, slope double, intercept double")
    src = spark.readStream.schema(fx.DOC_SCHEMA).parquet(os.path.join(landing, "*"))
    # Document 1 first arrives cut off (made up for this test), then whole, then twice again.
    cut = fx.GOLDEN_FORECAST[:20]
    for part, docs in enumerate([
        [(1, 1, t, "a.json", "metric", cut)],
        [(1, 1, t, "a.json", "metric", fx.GOLDEN_FORECAST), (1, 1, t, "b.json", "metric", fx.GOLDEN_FORECAST)],
        [(1, 1, t, "c.json", "metric", fx.GOLDEN_FORECAST), (2, 1, t, "d.json", "metric", fx.GOLDEN_FORECAST)],
    ]):
        _land(spark, landing, f"d{part}", docs, fx.DOC_SCHEMA)
        sf.run_scored_forecasts(src, turbines, model, out, ck).awaitTermination()
    got = sorted((r.doc_id, r.timestamp) for r in spark.read.parquet(out).collect())
    assert got == [(1, 1704070800), (1, 1704153600), (2, 1704070800), (2, 1704153600)]


def test_latest_upsert_ignores_arrival_order(spark, scratch):
    early = dt.datetime(2024, 1, 1, tzinfo=UTC)
    late = dt.datetime(2024, 1, 2, tzinfo=UTC)
    def body(w):
        return '{"days": [{"hours": [{"datetimeEpoch": 1704067200, "windspeed": %s}]}]}' % w

    landing = os.path.join(scratch, "docs")
    _land(spark, landing, "d2", [(2, 1, late, "b.json", "metric", body(8))], fx.DOC_SCHEMA)
    src = spark.readStream.schema(fx.DOC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(os.path.join(landing, "*"))
    table, ck = os.path.join(scratch, "latest"), os.path.join(scratch, "ck")
    sf.run_latest_upsert(src, table, ck).awaitTermination()
    _land(spark, landing, "d1", [(1, 1, early, "a.json", "metric", body(3))], fx.DOC_SCHEMA)
    sf.run_latest_upsert(src, table, ck).awaitTermination()
    rows = sf.latest_forecasts(spark, table).collect()
    assert [(r.doc_id, r.wind_speed_ms_hourly_avg) for r in rows] == [(2, 8.0)]
    assert sf.latest_forecasts(spark, table).where(F.col("day").isNull()).count() == 0
