"""Training-data jobs: each applies one operator to a folder of tables, ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import extraction, quality, scoring
from tidemark.llm.decontaminate import contamination
from tidemark.llm.language import learn_languages, with_language
from tidemark.llm.mixing import mix_sources
from tidemark.llm.personal_data import KINDS, span_list, train, with_personal_data
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.simhash import simhash_groups
from tidemark.llm.whitening import whiten
from tidemark.session import table_path


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document (3-word shingles, 3 bits)."""
    return simhash_groups(spark.read.parquet(table_path(tables_dir, "documents")), shingle_words=3, max_distance=3)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document, learned from three quarters of the labelled documents.

    Documents whose id falls into the held-out quarter never teach the model.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_languages(docs.filter(~held_out))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the pattern matches, and all spans."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = with_personal_data(docs, train(docs))

    def number(kind: int) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(span_list("base_spans"), 256).alias("base_sha256"), span_list("spans").alias("spans")
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie inside 13-word passages of benchmark items."""
    docs, items = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return contamination(docs, items)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which to train on all documents, small sources repeated up to twice as often."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return mix_sources(docs.select("doc_id", "source", "text")).drop("text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page, without menus, adverts and other surroundings."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html")
    return extraction.extract_text(pages, extraction.train(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once 50-byte strings that earlier documents have are removed."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of four fifths of them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    model = scoring.train(docs.filter(~held_out))
    return scoring.with_scores(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model[1]).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four strongest directions of the distinct ones, scaled to variance one."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", "embedding")
    return whiten(vectors, components=4, scale=256).select("row.vec_id", "*").drop("row")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them.

    ``predicted`` is 0 for texts to leave out: those less than 30 percent likely to be good.
    """
    docs, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    docs = docs.select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    vectors = quality.word_vectors(docs)
    network = quality.learn_quality(docs, labels.filter(~held_out), vectors)
    return quality.with_quality(docs, vectors, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
