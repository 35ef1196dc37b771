"""From landed documents to a training mix, in five stages.

Each stage reads what the one before it kept. `run` writes every stage's result
as Parquet to the cluster's shared folder and returns the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windload.llm import decontamination, mixing, ngram_join, pii, quality
from windload.llm.storage import stored, table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality classifier, trained from the labels table, rejects."""
    model = quality.fit_quality_model(docs, table(spark, folder, "labels"))
    return quality.accepted_documents(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    return ngram_join.distinct_documents(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in texts by its kind, and count characters anew."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the mix leaves out, and add how often it takes the rest (`copies`)."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of landed tables."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
