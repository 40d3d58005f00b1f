"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns them with
the same columns; the last returns their places in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscriber_analytics.llm import exact_dedup, mixing, packing, simhash, toxicity
from subscriber_analytics.llm.text import read_table
from subscriber_analytics.sources.warehouse import new_work_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that labelled examples vote toxic."""
    return toxicity.drop_toxic(docs, sf_dir)


def reject_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def reject_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar fingerprints."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the sources by their target weights; a document may be left out or repeated."""
    return mixing.repeat_to_mixture(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs, packing.default_vocabulary())


STAGES = [
    ("toxicity", reject_toxic),
    ("exact dedup", reject_exact_copies),
    ("near dedup", reject_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents of ``sf_dir``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        written = new_work_dir(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
