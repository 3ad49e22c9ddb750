"""The operators of this package applied to the standard tables.

Every function takes a session and the folder of the tables and reads them whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cilex.llm import (ann, bpe, chat, embedding_dedup, main_text, mixing, pii, quality, secrets, simhash, substrings,
                       token_alignment, whitening)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded: token count and digests of both directions."""
    return bpe.token_digests(_table(spark, folder, "documents"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return embedding_dedup.link_vectors(_table(spark, folder, "embeddings"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, plain and disguised."""
    return pii.personal_data(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture by source weights takes."""
    return mixing.mixture_table(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from the labelled ones."""
    return quality.quality_table(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation with its roles repaired, as one formatted text."""
    return chat.format_conversations(_table(spark, folder, "conversations"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.group_table(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and random strings in every document."""
    return secrets.secret_spans(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones have."""
    return substrings.removal_table(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return ann.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def token_alignment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how usual their links are."""
    return token_alignment.alignment_table(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in its strongest uncorrelated components."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.page_texts(_table(spark, folder, "pages"))
