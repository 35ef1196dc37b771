"""Forecast documents: validity, flattening, revisions and the operating filter."""

import datetime as dt

from pyspark.sql import functions as F

from tests import fixtures as fx
from windload.operators import forecast as fc

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _docs(spark, extra=()):
    rows = [
        (1, 5, T0, "f1.json", "metric", fx.GOLDEN_FORECAST),
        (2, 5, T0, "f2.json", "metric", '{"days": [{"hours": [{"datetimeEpoch": 1704067200, "windspeed": 4'),
        (3, 5, T0, "f3.json", "metric", '{"address": "x"}'),
        (4, 5, T0, "f4.json", "metric", '[{"days": []}]'),
        (5, 5, T0, "f5.json", "metric", '{"days": []}'),
        *extra,
    ]
    return spark.createDataFrame(rows, fx.DOC_SCHEMA)


def test_document_summary(spark):
    got = {r.doc_id: (r.is_valid, r.n_days, r.n_hours) for r in fc.document_summary(_docs(spark)).collect()}
    assert got == {1: (True, 3, 5), 2: (False, None, None), 3: (True, None, None), 4: (False, None, None), 5: (True, 0, 0)}


def test_only_one_json_object_is_valid(spark):
    one = '{"days": [{"hours": [{"datetimeEpoch": 1, "windspeed": 4}]}]}'
    bodies = [one, f" {one}\n", f"{one} trailing", one + one, f"{one},{one}", one.replace('"windspeed": 4', '"windspeed": 3, "windspeed": 4'),
              '{"days": 1, "days": []}', "{}", "", None, "null", one + "]", one + "}", "{", '{"a": "}"}',
              '{"days":[]},"x":{}', f'{one},"body":{one}', one + "], 1", one + ', 1], "', '{"a": 1}]']
    docs = spark.createDataFrame([(i, 1, T0, "f", "metric", b) for i, b in enumerate(bodies)], fx.DOC_SCHEMA)
    got = {r.doc_id: (r.is_valid, r.n_hours) for r in fc.document_summary(docs).collect()}
    no = (False, None)
    assert [got[i] for i in range(len(bodies))] == [
        (True, 1), (True, 1), no, no, no, (True, 1), (True, 0), (True, None), no, no, no, no, no, no, (True, None), no, no, no, no, no]
    assert sorted((r.doc_id, r.wind_speed_ms_hourly_avg) for r in fc.forecast_hours(docs).collect()) == [(0, 4.0), (1, 4.0), (5, 4.0)]


def test_hours_and_operating_filter(spark):
    hours = fc.forecast_hours(_docs(spark))
    assert hours.count() == 5
    speeds = sorted(r.wind_speed_ms_hourly_avg for r in fc.operating_hours(fc.latest_forecast_hours(hours)).collect())
    assert speeds == [3.0, 25.0]
    pos = sorted((r.day_index, r.hour_index) for r in hours.collect())
    assert pos == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]


def test_latest_revision_wins(spark):
    later = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    body = '{"days": [{"hours": [{"datetimeEpoch": 1704067200, "windspeed": null}, {"datetimeEpoch": 1704067200, "windspeed": 9}]}]}'
    docs = _docs(spark, extra=[(6, 5, later, "f6.json", "metric", body), (7, 6, later, "f7.json", "metric", body)])
    latest = {(r.site_id, r.timestamp): r for r in fc.latest_forecast_hours(fc.forecast_hours(docs)).collect()}
    hour = latest[(5, 1704067200)]
    assert hour.doc_id == 6 and hour.wind_speed_ms_hourly_avg is None and hour.n_revisions == 2
    assert latest[(6, 1704067200)].n_revisions == 1


def test_speed_unit_conversion(spark):
    kmh = fc.forecast_hours(_docs(spark), speed_unit="km/h")
    kept = sorted(r.wind_speed_ms_hourly_avg for r in fc.operating_hours(fc.latest_forecast_hours(kmh)).collect())
    assert [round(v, 6) for v in kept] == [round(25.0 / 3.6, 6), round(25.1 / 3.6, 6)]


def test_forecast_files(spark, scratch):
    import os

    from windload.sources.files import read_forecast_files

    with open(os.path.join(scratch, "f.json"), "w") as f:
        f.write(fx.GOLDEN_FORECAST)
    docs = read_forecast_files(spark, os.path.join(scratch, "*.json"))
    docs = docs.selectExpr("doc_id", "1L as site_id", "current_timestamp() as requested_at", "body")
    assert fc.forecast_hours(docs).count() == 5


def test_landing_skips_documents_already_landed(spark, scratch):
    from windload.plans.forecasts import ingest_documents
    from windload.sources.catalog import scan_appended

    first = ingest_documents(_docs(spark), scratch).count()
    assert first == 5
    again = ingest_documents(_docs(spark), scratch).count()
    assert again == first
    quarantined = sorted(r.doc_id for r in scan_appended(spark, scratch, "windfarm", "forecast_quarantine").collect())
    assert quarantined == [2, 3, 4]


def test_documents_of_one_file_are_parsed_by_several_tasks(spark, capsys):
    body = '{"days": [{"hours": [{"datetimeEpoch": 0, "windspeed": 5}]}]}'
    docs = spark.range(40).coalesce(1).selectExpr("id AS doc_id", "id AS site_id", "timestamp_seconds(id) AS requested_at", f"'{body}' || repeat(' ', int(id)) AS body")
    hours = fc.forecast_hours(docs)
    assert hours.count() == 40 and hours.select(F.spark_partition_id()).distinct().count() > 1
    capsys.readouterr()
    hours.explain()
    dealt, _, read = capsys.readouterr().out.lower().replace("_", "").rpartition("exchange")
    assert "parsejson" in dealt and "parsejson" not in read
