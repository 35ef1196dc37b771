"""Session settings and the shared storage folder jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so timestamps print and truncate in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by spark.checkpoint.dir.

    Tables and stream checkpoints of a job live below it, so any executor can
    reach them and a lost executor loses nothing.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for tables and checkpoints"
        )
    return folder.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/windload/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This computes it once, cuts its lineage and survives lost executors.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Deal rows that each take much work, such as whole documents, evenly over all tasks.

    Many of them fit in one small file, which a single task would read and work through alone.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of short rows for broadcast if it has at most `rows` rows.

    Beyond that it is returned as it is, and the join shuffles.
    """
    return F.broadcast(df) if df.count() <= rows else df


def join_on(df: DataFrame, other: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on the keys of a series; without keys, `other` has one row for all."""
    return df.join(other, keys, how) if keys else df.join(other, F.lit(True), how)
