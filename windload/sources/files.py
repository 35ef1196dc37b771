"""Landed files: headered CSV, zipped CSV and forecast JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windload.functions.headers import clean_headers
from windload.sources import uploads as up


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Headered CSV files; types are inferred when no schema is given.

    Quoted fields may hold commas, doubled quotes and, with multiline, line
    breaks. A multi-line file cannot be split, so pass a schema and
    multiline=False for large files whose fields hold no line breaks.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def normalize_headers(df: DataFrame) -> DataFrame:
    """All columns renamed by the header-cleaning rule in one projection.

    Raises if two names collide once cleaned or a name cleans to nothing.
    """
    return df.toDF(*clean_headers(df.columns))


def landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed files shaped like upload rows: plain text for .csv, bytes for .zip.

    Each file is one row read by Spark's binary file source, so files spread
    over tasks and none is opened on the driver.
    """
    files = spark.read.format("binaryFile").load(path)
    is_zip = F.lower(F.col("path")).endswith(".zip")
    return files.select(
        F.xxhash64("path").alias("upload_id"),
        F.col("path").alias("file_name"),
        F.lit(None).cast("long").alias("turbine_id"),
        F.col("modificationTime").alias("uploaded_at"),
        F.when(is_zip, F.lit("application/zip")).otherwise(F.lit("text/csv")).alias("content_type"),
        F.when(~is_zip, F.decode("content", "UTF-8")).alias("content"),
        F.when(is_zip, F.col("content")).alias("archive"),
    )


def scan_zipped_csv(spark: SparkSession, path: str) -> DataFrame:
    """Readings from the CSV members of many zip (or plain CSV) files.

    Members are unpacked and tokenised on the executors, headers cleaned and
    bound by name; members lacking a reading column are left out (see
    sources.uploads.rejected_members for the reasons).
    """
    files = landed_files(spark, path)
    records = up.upload_records(files)
    rows = up.upload_rows(records, up.member_layout(records))
    names = files.select("upload_id", "file_name")
    return rows.join(names, "upload_id").drop("turbine_id", "uploaded_at")


def read_forecast_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed forecast JSON files, one row per file with its whole text as body."""
    docs = spark.read.text(path, wholetext=True)
    return docs.select(
        F.xxhash64(F.input_file_name()).alias("doc_id"),
        F.input_file_name().alias("file_name"),
        F.col("value").alias("body"),
    )
