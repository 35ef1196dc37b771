"""The corpus operators applied to a folder of landed tables.

Each function takes (spark, folder), runs one operator over the whole table it
is for, and returns one row per document or page.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windload.llm import (
    centroids,
    decontamination,
    language,
    minhash,
    mixing,
    ngram_join,
    pii,
    quality,
    repeats,
    vector_codes,
    warc,
)
from windload.llm.storage import broadcast_if_small, stored, table
from windload.session import job_folder

URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by at least 90 %."""
    return ngram_join.similar_documents(table(spark, folder, "documents"), width=3, percent=90)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read the archives back and list their records."""
    archives = job_folder(spark, "warc")
    warc.write_archives(table(spark, folder, "pages"), archives)
    records = warc.read_archives(spark, archives).filter("gap IS NULL")
    return records.select(
        F.col("record_id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them.

    The rest, chosen by a checksum of doc_id, is held out to measure accuracy.
    """
    documents = table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    model = language.fit_language_model(documents.filter(~held_out))
    return language.identify_languages(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents so that sources, weighing 1, 2 and 3 in turn, share a budget of all words."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def find_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    return pii.find_personal_data(table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the number of edited words."""
    return decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    documents = table(spark, folder, "documents")
    return quality.score_quality(documents, quality.fit_quality_model(documents, table(spark, folder, "labels")))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """MinHash fingerprints of all documents and of an edited copy of each."""
    return minhash.compare_with_next(table(spark, folder, "documents"))


def _digest(numbers: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four bytes, with the squared error per vector and per label, and a digest of the codebooks."""
    found = vector_codes.compress_vectors(table(spark, folder, "embeddings"))
    byte = F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0")))
    coded = stored(found.codes.select("vec_id", "label", F.array_join(byte, "").alias("code"), "error"), "vector-codes")
    per_label = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(broadcast_if_small(per_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(_digest(found.codebooks)).alias("codebooks_sha256")
    )


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with squared distances per vector, per cluster and in all."""
    found = centroids.cluster_vectors(table(spark, folder, "embeddings"))
    members = stored(found.members, "cluster-members")
    per_cluster = members.groupBy("cluster").agg(F.sum("distance").alias("distance")).collect()  # one row per centroid
    total = sum(row.distance for row in per_cluster)
    facts = spark.createDataFrame(
        [(row.cluster, row.distance, total, _digest(found.centroids[row.cluster])) for row in per_cluster],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return members.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages of 20 words or more that occur earlier, and a digest of the rest."""
    return repeats.remove_repeats(table(spark, folder, "documents"), length=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
