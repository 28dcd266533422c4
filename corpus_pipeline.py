"""From raw documents to training sequences.

Each stage reads the documents that the stage before it left, as a written
table, and leaves documents with the same columns; the last leaves packed
token sequences.  Run it with ``run(spark, base_dir)``, where ``base_dir``
holds the tables ``documents`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkworks.llm import decontamination, near_duplicates, packing, quality, surrogates
from sparkworks.session import materialize
from sparkworks.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Without short, repetitive and noisy documents."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Without passages of the benchmark."""
    return decontamination.remove_leaks(docs, read_table(spark, base_dir, "benchmark"))


def private_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """With stand-ins for personal data."""
    return surrogates.replace_personal_data(docs, surrogates.corpus_key())


def training_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids in sequences of 2048, by piece of document."""
    return packing.pack_sequences(docs, packing.default_vocabulary())


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_of_benchmarks),
    ("personal_data", private_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages in order, each one's result written and read again."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir))
    return docs
