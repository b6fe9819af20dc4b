"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns them with
the same columns; the last one returns where each document lies in which sequence.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portflow.llm.batches import use_small_batches
from portflow.llm.benchmark_overlap import benchmark_overlap
from portflow.llm.joins import select_keys
from portflow.llm.packing import pack_documents
from portflow.llm.queries import tokenizer_file
from portflow.llm.secret_scan import train_secrets, without_secrets
from portflow.llm.similar_documents import similar_documents
from portflow.llm.text_quality import quality_score, train_quality
from portflow.llm.token_store import token_count
from portflow.session import work_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier than 0.3 to be labelled good. Null and empty texts
    are scored like any other."""
    use_small_batches(spark)
    model = train_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(quality_score(model, F.col("text")) >= 0.3)


def _key() -> Column:
    """What tells documents apart, also those that share an id or have none."""
    return F.struct("doc_id", F.xxhash64("text").alias("version"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_key().alias("doc_id"), "text")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-identical ones, that with the least id: texts
    are linked from a similarity of 0.8 of their five-word shingles. Of rows that repeat
    an id and its text one stays; other texts without words all stay."""
    use_small_batches(spark)
    groups = similar_documents(_keyed(docs), shingle=5, percent=80).checkpoint()
    others = select_keys(docs, _key(), groups.where("doc_id != component_id").select("doc_id"), "left_anti")
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return others
    once = select_keys(others, _key(), repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return select_keys(others, _key(), repeated, "left_anti").unionByName(once)


def unseen_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no ten consecutive words of a benchmark item."""
    found = benchmark_overlap(_keyed(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return select_keys(docs, _key(), found.where("contaminated").select("doc_id"), "left_anti")


def documents_without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    use_small_batches(spark)
    text = without_secrets(train_secrets(docs), F.col("text"))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document in sequences of 512 to 8192 tokens."""
    use_small_batches(spark)
    return pack_documents(docs.select("doc_id", "text"), token_count(tokenizer_file(), F.col("text")))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark passages", unseen_documents),
    ("secrets", documents_without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, writing what each returns
    to a new folder in the cluster's shared one."""
    folder = work_dir(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
