"""The corpus pipeline keeps clean documents and applies every stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import rows
from windload.llm import mixing, ngram_join
from windload.llm.storage import table


def test_stages_on_landed_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents = table(spark, folder, "documents")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*documents.columns, "copies"]
    ids = [r.doc_id for r in result.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0.4 * documents.count() < len(ids) < documents.count()
    assert result.filter("text RLIKE '[0-9a-z]@[a-z0-9]+[.][a-z]'").count() == 0


def test_stages_on_empty_documents(spark, data_dir):
    docs = table(spark, f"{data_dir}/sf0.001", "documents").filter("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
        assert docs.count() == 0


def test_columns_named_like_those_of_stages(spark):
    docs = rows.documents(spark, [" ".join(rows.words(k, 30)) for k in range(4)]).withColumn("number", F.lit("theirs")).withColumn("copies", F.lit("theirs"))
    kept = ngram_join.distinct_documents(docs.unionByName(docs))
    assert kept.columns == docs.columns and {tuple(r) for r in kept.select("number", "copies").collect()} == {("theirs", "theirs")}
    mixed = mixing.mixed_documents(kept).collect()
    assert mixed and all(r.copies >= 1 and r.number == "theirs" for r in mixed)
