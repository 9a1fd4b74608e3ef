"""From raw documents to packed training sequences.

Each stage takes what the one before kept.  Stages are written to the shared
folder as Parquet, so a lost executor costs the present stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.languages import keep_identified
from tillroll.llm.near_duplicates import keep_one_of_each
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import keep_good
from tillroll.llm.repeated_passages import without_repeats
from tillroll.llm.storage import saved
from tillroll.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good by the labels' standard."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def documents_in_their_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language or in another than they declare."""
    return keep_identified(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def documents_without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    return without_repeats(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("language", documents_in_their_language),
    ("near duplicates", distinct_documents),
    ("repeated passages", documents_without_repeats),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
