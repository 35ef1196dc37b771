"""Landing forecast documents as a flat table of hours, once per document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windload.operators.forecast import forecast_hours, parse_documents
from windload.sources.catalog import append_table, scan_appended


def ingest_documents(docs: DataFrame, root: str, database: str = "windfarm") -> DataFrame:
    """Append the hours of documents not yet landed, quarantine invalid ones, return the table.

    A document counts as landed once its hours or its quarantine entry are
    stored, so ingesting the same documents again adds nothing. Each append is
    one committed write: a run stopped part-way and started again redoes only
    what was not committed, losing and duplicating nothing.
    """
    spark = docs.sparkSession
    seen = []
    for name in ("forecast_hours", "forecast_quarantine"):
        landed = scan_appended(spark, root, database, name)
        if landed is not None:
            seen.append(landed.select("doc_id"))
    new = docs
    for s in seen:
        new = new.join(s.distinct(), "doc_id", "left_anti")
    new = new.checkpoint()
    parsed = parse_documents(new)
    bad = parsed.where(F.col("_days").isNull()).select(
        "doc_id", "file_name",
        F.when(~F.col("is_valid"), F.lit("invalid_json")).otherwise(F.lit("no_days")).alias("reason"),
    )
    hours = forecast_hours(new, extra=("file_name", "unit_group"))
    append_table(hours, root, database, "forecast_hours")
    append_table(bad, root, database, "forecast_quarantine")
    return scan_appended(spark, root, database, "forecast_hours")
