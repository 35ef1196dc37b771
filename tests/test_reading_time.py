"""Reading times against Spark's own parser."""

import itertools
import random

from pyspark.sql import functions as F

from windload.functions.time import parse_reading_time


def test_times_equal_the_general_parser(spark, capsys):
    parts = [("01", "29", "31", "00", "32"), ("01", "02", "12", "13", "00"), ("2024", "2023", "0000", "0001", "9999", "1582"), ("00", "23", "24"), ("00", "59", "60")]
    texts = [f"{d} {m} {y} {h}:{i}" for d, m, y, h, i in itertools.product(*parts)]
    texts += [None, "", " ", "01 02 2024", "1 2 2024 00:00", "01 02 2024 00:00 ", " 01 02 2024 00:00", "01-02-2024 00:00", "01 02 2024 00:00:00", "+1 02 2024 00:00", "01 02 2024 00:00\n"]
    rng = random.Random(1)
    texts += ["".join(rng.choices("0123 :", k=16)) for _ in range(200)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    layout = F.col("t").rlike(r"^[0-9]{2} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}\z")
    plain = F.when(layout, F.try_to_timestamp(F.concat("t", F.lit(" UTC")), F.lit("dd MM yyyy HH:mm VV")))
    found = df.select("t", F.unix_micros(parse_reading_time("t")).alias("a"), F.unix_micros(plain).alias("b")).collect()
    assert [r for r in found if r.a != r.b] == [] and len({r.a for r in found}) > 100
    df.select(parse_reading_time("t")).explain()
    assert "gettimestamp" not in capsys.readouterr().out.lower()
