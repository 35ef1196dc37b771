"""Publishing and reading stored layers.

A table lives in a folder <root>/<database>.db/<name>. Each publish writes a
complete new version into a fresh subfolder, then appends one row naming it
to the folder's manifest (_versions); readers take the newest version the
manifest names. So a publish replaces the table's rows and schema as one
step, a publish stopped part-way leaves the previous version in place, and no
earlier version is ever deleted (retention is left to the operator). The
table is also registered in the session catalog as database.name.

Tables kept up to date by small changes are one Parquet table partitioned by day
and version instead: a change adds a version of the days it touches and leaves
the files of all others as they are.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_versions"
MANIFEST_SCHEMA = "location string, format string, published_at timestamp"


def table_folder(root: str, database: str, name: str) -> str:
    return f"{root.rstrip('/')}/{database}.db/{name}"


def ensure_database(spark: SparkSession, root: str, database: str) -> None:
    """Create the database if absent, located under root."""
    location = f"{root.rstrip('/')}/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def write_version(df: DataFrame, folder: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> str:
    """Write df as a new version under folder and record it; returns its location."""
    stamp = dt.datetime.now(dt.timezone.utc)
    location = f"{folder.rstrip('/')}/v{stamp:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").format(fmt).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    entry = df.sparkSession.createDataFrame([(location, fmt, stamp)], MANIFEST_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{folder.rstrip('/')}/{MANIFEST}")
    return location


def latest_version(spark: SparkSession, folder: str) -> tuple[str, str] | None:
    """(location, format) of the newest recorded version under folder, or None."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder.rstrip('/')}/{MANIFEST}")
        newest = manifest.orderBy(F.col("published_at").desc(), F.col("location").desc()).limit(1).collect()
    except AnalysisException:
        return None
    return (newest[0].location, newest[0].format) if newest else None


def read_latest(spark: SparkSession, folder: str) -> DataFrame | None:
    found = latest_version(spark, folder)
    return None if found is None else spark.read.format(found[1]).load(found[0])


def replace_days(df: DataFrame, folder: str) -> None:
    """Make df the rows of the days that occur in its `day` column; all other days keep their files.

    The rows are appended as a newer version of these days, so whoever reads the
    table meanwhile sees the old ones, and a write that stops half-way changes nothing.
    Rows are brought together by day first, or every task would write a small file for each day.
    """
    version = F.lit(time.time_ns() // 1000).alias("version")
    df.select("*", version).hint("rebalance", "day").write.mode("append").partitionBy("day", "version").parquet(folder)


def scan_days(spark: SparkSession, folder: str, schema: str, days: Sequence[dt.date] | None = None) -> DataFrame:
    """The rows of a table written by replace_days, of all days or the given ones; empty before the first write.

    `schema` lists the columns but for the day, which comes last. Day and version
    are partition columns: files of other days are not opened.
    """
    try:
        table = spark.read.schema(f"{schema}, day date, version long").parquet(folder)
    except AnalysisException:
        table = spark.createDataFrame([], f"{schema}, day date, version long")
    if days is not None:
        table = table.where(F.col("day").isin(list(days)))
    newest = table.groupBy("day").agg(F.max("version").alias("version"))
    return table.join(F.broadcast(newest), ["day", "version"], "left_semi").drop("version")


def publish_table(
    df: DataFrame,
    root: str,
    database: str,
    name: str,
    fmt: str = "parquet",
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Replace the table's rows and schema with df and return the stored table."""
    spark = df.sparkSession
    ensure_database(spark, root, database)
    location = write_version(df, table_folder(root, database, name), fmt, partition_by)
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    spark.sql(f"CREATE TABLE `{database}`.`{name}` USING {fmt} LOCATION '{location}'")
    return spark.read.format(fmt).load(location)


def scan_table(spark: SparkSession, root: str, database: str, name: str) -> DataFrame:
    """Read the newest published version of a stored layer."""
    df = read_latest(spark, table_folder(root, database, name))
    if df is None:
        raise ValueError(f"table {database}.{name} has not been published under {root}")
    return df


def append_location(root: str, database: str, name: str) -> str:
    return f"{table_folder(root, database, name)}/appended"


def append_table(df: DataFrame, root: str, database: str, name: str, fmt: str = "parquet") -> None:
    """Append df's rows to an append-only table, creating it if absent.

    Each append is one committed write: it lands whole or not at all.
    """
    spark = df.sparkSession
    ensure_database(spark, root, database)
    location = append_location(root, database, name)
    df.write.mode("append").format(fmt).save(location)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING {fmt} LOCATION '{location}'")


def scan_appended(spark: SparkSession, root: str, database: str, name: str, fmt: str = "parquet") -> DataFrame | None:
    """An append-only table's rows, or None before its first append."""
    try:
        df = spark.read.format(fmt).load(append_location(root, database, name))
        df.schema
    except AnalysisException:
        return None
    return df
