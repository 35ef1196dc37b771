"""Streams over landed forecast documents: scoring and the latest-forecast table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windload.functions.time import from_epoch, utc_day
from windload.operators.forecast import fan_out_to_turbines, forecast_hours, latest_forecast_hours, parse_documents
from windload.operators.model import predict_linear
from windload.operators.readings import operating_range
from windload.session import stored
from windload.sources.catalog import replace_days, scan_days

SCORED_COLUMNS = ["site_id", "turbine_id", "timestamp", "wind_speed_ms_hourly_avg", "doc_id", "prediction", "requested_at"]


def scored_forecast_stream(docs: DataFrame, turbines: DataFrame, linear_model: DataFrame) -> DataFrame:
    """Every in-range hour of each valid landed document, per turbine of its site with a
    fitted line, with the predicted hourly power sum. Revisions are not merged.

    A doc_id that has landed in a valid document before adds nothing, whatever file
    it comes in: the stream keeps the doc_ids it has seen, and only these.
    """
    valid = parse_documents(docs).where("is_valid").select("doc_id", "site_id", "requested_at", "body")
    hours = forecast_hours(valid.dropDuplicates(["doc_id"]), extra=())
    hours = operating_range(hours.where(F.col("timestamp").isNotNull()), "wind_speed_ms_hourly_avg")
    rows = fan_out_to_turbines(hours, turbines)
    scored = predict_linear(rows, linear_model, x="wind_speed_ms_hourly_avg")
    return scored.select(*SCORED_COLUMNS)


def run_scored_forecasts(
    docs: DataFrame,
    turbines: DataFrame,
    linear_model: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append scored hours to a file sink; its commit log makes each document's rows
    appear exactly once across stops, restarts and on-demand reruns."""
    writer = (
        scored_forecast_stream(docs, turbines, linear_model)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(path)


LATEST_SCHEMA = "site_id long, timestamp long, wind_speed_ms_hourly_avg double, doc_id long, requested_at timestamp"


def merge_latest(stored: DataFrame, hours: DataFrame) -> DataFrame:
    """Stored latest forecasts merged with new documents' hours.

    A document's hour replaces the stored row of its site and timestamp only
    if its requested_at is later, or equal with a larger doc_id; so arrival
    order doesn't matter and merging a document twice changes nothing.
    """
    new = latest_forecast_hours(hours).drop("n_revisions")
    new = new.withColumn("day", utc_day(from_epoch("timestamp")))
    both = new.unionByName(stored)
    best = F.max(F.struct("requested_at", "doc_id", "wind_speed_ms_hourly_avg")).alias("_b")
    return both.groupBy("site_id", "timestamp", "day").agg(best).select(
        "site_id", "timestamp", F.col("_b.wind_speed_ms_hourly_avg").alias("wind_speed_ms_hourly_avg"),
        F.col("_b.doc_id").alias("doc_id"), F.col("_b.requested_at").alias("requested_at"), "day",
    )


def latest_forecasts(spark: SparkSession, table_folder: str, days: Sequence[dt.date] | None = None) -> DataFrame:
    """The latest-forecast table as merged so far, of all days or the given ones."""
    return scan_days(spark, table_folder, LATEST_SCHEMA, days)


def upsert_batch(batch: DataFrame, table_folder: str) -> None:
    """Merge one micro-batch of documents into the latest-forecast table.

    Only the days that the documents forecast are read and written (see
    sources.catalog). A merge stopped part-way leaves the table as it was, and
    replaying a batch gives the same rows.
    """
    spark = batch.sparkSession
    hours = forecast_hours(batch.select("doc_id", "site_id", "requested_at", "body"))
    hours = stored(hours.where(F.col("timestamp").isNotNull()), "forecast-batch")
    days = [row.day for row in hours.select(utc_day(from_epoch("timestamp")).alias("day")).distinct().collect()]
    if days:
        replace_days(merge_latest(latest_forecasts(spark, table_folder, days), hours), table_folder)


def run_latest_upsert(docs: DataFrame, table_folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the latest-forecast table current by merging each landed batch into it;
    read it with latest_forecasts."""
    writer = docs.writeStream.foreachBatch(lambda b, _: upsert_batch(b, table_folder)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
