"""Small inputs built by the tests, with the odd rows the operators must handle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

READING_SCHEMA = (
    "turbine_id long, site_code string, date_time string, lv_activepower_kw double, wind_speed_ms double, "
    "theoretical_power_curve_kwh double, wind_direction double, source_file string, line_no int, "
    "ingested_at timestamp"
)

# A seven-row export: a negative value, an over-capacity value, a null, a
# two-slot gap, power below cut-in and a month boundary where text order and
# time order differ.
GOLDEN_CSV = """Date/Time,LV ActivePower (kW),Wind Speed (m/s),Theoretical Power Curve (KWh),Wind Direction (°)
31 01 2018 23:00,-2.0,2.0,0.0,350.0
31 01 2018 23:10,100.0,4.0,128.0,355.0
31 01 2018 23:20,400.0,6.0,432.0,5.0
31 01 2018 23:50,1000.0,8.0,1024.0,10.0
01 02 2018 00:00,4200.0,25.0,3600.0,20.0
01 02 2018 00:10,,26.0,0.0,30.0
01 02 2018 00:20,50.0,2.5,0.0,40.0
"""

LOADED = dt.datetime(2018, 2, 2, 0, 0, tzinfo=dt.timezone.utc)


def golden_rows() -> list[tuple]:
    lines = GOLDEN_CSV.strip().splitlines()[1:]
    rows = []
    for i, line in enumerate(lines, start=2):
        t, p, w, th, d = line.split(",")
        rows.append((1, "TST", t, float(p) if p else None, float(w), float(th), float(d), "golden.csv", i, LOADED))
    return rows


def golden_readings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(golden_rows(), READING_SCHEMA)


def turbines(spark: SparkSession, rows=((1, "WTG-1", 1, "Test", 4000.0, 3.0, 25.0),)) -> DataFrame:
    return spark.createDataFrame(
        list(rows),
        "turbine_id long, turbine_code string, site_id long, model_name string, rated_kw double, "
        "cut_in_ms double, cut_out_ms double",
    )


# A forecast document: an integer speed, a null speed, a speed above 25 and a
# day without hours.
GOLDEN_FORECAST = """{"days": [
  {"hours": [{"datetimeEpoch": 1704067200, "windspeed": 2.9},
             {"datetimeEpoch": 1704070800, "windspeed": 3},
             {"datetimeEpoch": 1704074400, "windspeed": null}]},
  {"hours": [{"datetimeEpoch": 1704153600, "windspeed": 25.0},
             {"datetimeEpoch": 1704157200, "windspeed": 25.1}]},
  {"hours": []}
]}"""

DOC_SCHEMA = "doc_id long, site_id long, requested_at timestamp, file_name string, unit_group string, body string"
