"""Landed tables of a fleet, read from a folder of Parquet files.

A folder holds one Parquet dataset per table: sites, turbines, scada_readings,
scada_uploads and forecast_docs. Reads are lazy; Catalyst prunes columns and
pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("sites", "turbines", "scada_readings", "scada_uploads", "forecast_docs")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table of the folder."""
    return spark.read.parquet(table_path(folder, name))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scada_readings")


def turbines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "turbines")


def sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sites")


def uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scada_uploads")


def forecast_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forecast_docs")


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a stream of its files as they appear.

    The path is matched as a pattern, so the table may be one Parquet file or a
    folder of them. A micro-batch takes all files that have landed, or at most
    max_files_per_trigger of them.
    """
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(folder, name) + "*")
