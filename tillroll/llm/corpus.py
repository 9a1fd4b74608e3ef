"""Every corpus operator as (spark, folder), over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (languages, licenses, near_duplicates, packing, quality,
                          repeated_passages, sentencepiece, simhash, token_alignment,
                          vector_search, warc, whitening)
from tillroll.session import new_folder
from tillroll.sources.tables import read_table


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha256"))
    encoded = sentencepiece.encode_texts(docs)
    return sentencepiece.decode_texts(encoded.withColumn("kept", F.col("ids"))).select(
        "doc_id", F.col("kept").alias("ids"), F.size("kept").alias("n_ids"),
        (F.sha2("text", 256) == F.col("sha256")).alias("restored"))


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and page."""
    return languages.identify_all(read_table(spark, folder, "documents"),
                                  read_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = vector_search.quantised(read_table(spark, folder, "embeddings"))
    return vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as written to WARC archives in the shared folder and read back."""
    return warc.archive_pages(read_table(spark, folder, "pages"), new_folder(spark, "warc"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), 4, 85)


def passages_seen_before(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return repeated_passages.repeated_passages(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from labels of two thirds of them."""
    return quality.score_held_out(read_table(spark, folder, "documents"),
                                  read_table(spark, folder, "labels"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align on every document."""
    return token_alignment.align_tokens(read_table(spark, folder, "documents"))


def simhash_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits."""
    return simhash.simhash_groups(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 main components, whitened."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))
