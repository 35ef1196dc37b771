"""How raw readings are brought together to find the current ones."""

from windload.operators import readings as rd


def test_readings_are_dealt_before_they_are_sorted(spark, capsys):
    raw = spark.createDataFrame([(1, "02 01 2024 12:00", "f", 1, 1.0)], "turbine_id long, date_time string, source_file string, line_no int, v double")
    rd.current_readings(raw, measures=["v"]).explain()
    plan = capsys.readouterr().out
    below = plan[plan.index("Exchange"):]
    assert plan.count("Exchange") == 1 and "Aggregate" not in below and "Sort" not in below


def test_reading_times_are_parsed_once(spark, capsys):
    raw = spark.createDataFrame([(1, "02 01 2024 12:00", "f", 1, 1.0)], "turbine_id long, date_time string, source_file string, line_no int, v double")
    rd.current_readings(raw, measures=["v"]).explain()
    assert capsys.readouterr().out.count("make_timestamp(") == 1


def test_readings_are_sorted_by_time_first(spark, capsys):
    raw = spark.createDataFrame([(1, "02 01 2024 12:00", "f", 1, 1.0)], "turbine_id long, date_time string, source_file string, line_no int, v double")
    rd.current_readings(raw, measures=["v"]).explain()
    assert "Sort [datetime#" in capsys.readouterr().out
