"""Tables that are kept up to date day by day."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from windload.sources.catalog import replace_days, scan_days


def test_a_day_is_written_by_one_task(spark, tmp_path):
    days = F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 5).cast("int"))
    rows = spark.range(0, 400, 1, 8).withColumn("day", days)
    replace_days(rows, str(tmp_path / "t"))
    assert len(list(Path(tmp_path / "t").rglob("*.parquet"))) == 5
    assert scan_days(spark, str(tmp_path / "t"), "id long").count() == 400
