"""Turns a table of raw documents into a training stream, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; what it returns is written
as Parquet and read back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontaminate import drop_contaminated
from tidemark.llm.language import UNDETERMINED, learn_languages, with_language
from tidemark.llm.mixing import mix_sources
from tidemark.llm.personal_data import mask_personal_data
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.session import new_work_dir, table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents written in a language; what has no text or no letter goes."""
    found = with_language(docs, learn_languages(docs))
    return found.filter(found.lang_pred != UNDETERMINED).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that consist of benchmark passages to a twentieth or more."""
    return drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask e-mail addresses, IP addresses, card numbers and phone numbers in the texts."""
    return mask_personal_data(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Order the documents into a stream of blocks with the sources' target weights."""
    return mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", remove_benchmark_passages),
    ("personal data", hide_personal_data),
    ("source weights", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table and return the stored stream."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
