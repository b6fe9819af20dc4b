"""The operators of this package applied to the corpus tables of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portflow.llm.benchmark_overlap import benchmark_overlap
from portflow.llm.example_pages import example_pages
from portflow.llm.fingerprints import edit_response, train_lexicon
from portflow.llm.hard_negatives import hard_negatives
from portflow.llm.language import language_of, train_languages
from portflow.llm.main_text import main_text, train_main_text
from portflow.llm.packing import pack_documents
from portflow.llm.pattern_packing import pack_texts
from portflow.llm.secret_scan import secrets_in, train_secrets
from portflow.llm.similar_documents import similar_documents
from portflow.llm.text_quality import quality_score, train_quality
from portflow.llm.token_store import read_tokens, token_count, write_tokens
from portflow.llm.vectors import in_steps, is_finite
from portflow.llm.whitening import fit_whitening, whiten
from portflow.session import work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical documents: three-word shingles, similarity 0.9."""
    return similar_documents(_table(spark, data_dir, "documents"), shingle=3, percent=90)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark item."""
    return benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = _held_out(5, 0)
    model = train_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def _held_out(parts: int, part: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of those that state it."""
    docs, held_out = _table(spark, data_dir, "documents"), _held_out(3, 1)
    model = train_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how it responds to replacing half the text."""
    docs = _table(spark, data_dir, "documents")
    return edit_response(docs, train_lexicon(docs))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document to a new token store and describe what the store holds."""
    folder = work_dir(spark, "tokens", uuid.uuid4().hex)
    write_tokens(_table(spark, data_dir, "documents"), folder, tokenizer_file())
    rows = read_tokens(spark, folder).select(
        "part", "place", F.col("id").alias("doc_id"), (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32")).checkpoint()
    # One row per file of the store, so its running total is a small job.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("earlier") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    return rows.join(parts, "part").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: how many each pattern finds, and all spans."""
    docs = _table(spark, data_dir, "documents")
    found = docs.select("doc_id", secrets_in(train_secrets(docs), F.col("text")).alias("found"))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "learned")), 256).alias("base_sha256"), listed("found").alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text(train_main_text(example_pages()), F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 512 to 8192 tokens."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return pack_documents(docs, token_count(tokenizer_file(), F.col("text")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens."""
    return pack_texts(_table(spark, data_dir, "documents"), tokenizer_file())


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings without missing and non-finite components, in steps of 1/256."""
    rows = _table(spark, data_dir, "embeddings").where(is_finite(F.col("embedding")))
    return rows.select("vec_id", "label", in_steps(F.col("embedding")).alias("vector"))


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding. Each seventh has the next label, so
    that some neighbours differ in theirs."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(_vectors(spark, data_dir).withColumn("label", label), F.col("vec_id") % 50 == 0, vector_col="vector")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four leading components of all of them."""
    vectors = _vectors(spark, data_dir)
    return whiten(vectors, fit_whitening(vectors))
