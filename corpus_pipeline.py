"""Prepares a text corpus for training: stages that each read what the one before kept.

``run(spark, folder)`` drops toxic documents, removes exact and near copies, mixes the
sources at target weights and encodes what is left as subword ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medallo.llm import exact_dedup, mixing, pieces, simhash, toxicity
from medallo.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below one half, as the folder's labels teach it."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.deduplicated(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_corpus(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The subword ids of every document."""
    return pieces.encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("subword ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the stages to the folder's documents; each result is stored and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
