"""Queries of (spark, data folder) that apply the operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm import near_duplicates as near
from ticksmith.llm import (chat, exact_search, filter_audit, forest_search, html_text, packing, repeated_passages, source_mixing,
                           token_counts, toxicity, vector_duplicates, vectors)
from ticksmith.llm.frames import table


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document, and whether it is the one to keep."""
    return near.near_duplicates(table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, so that sources meet their target weights."""
    return source_mixing.digest(table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from two thirds of the labels."""
    return toxicity.digest(table(spark, folder, "documents"), table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of at most 2048 tokens that hold all documents, without their ids."""
    return packing.digest(table(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    return repeated_passages.digest(table(spark, folder, "documents"))


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest of all vectors, in whole numbers of 1/256, for every fiftieth id."""
    data = vectors.usable(table(spark, folder, "embeddings"), transform=lambda x: F.floor(x * 256).cast("double"))
    found = exact_search.top_k(data.where("id % 50 = 0"), data, 5)
    return found.withColumn("score", F.col("score").cast("long"))


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """20 near vectors for every twentieth id, found in the leaves of a forest."""
    data = vectors.usable(table(spark, folder, "embeddings"))
    return forest_search.search(data.where("id % 20 = 0"), data, 20)


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered text of every conversation that no longer one continues."""
    return chat.maximal_conversations(table(spark, folder, "conversations"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document under the public 32k vocabulary."""
    return token_counts.count_tokens(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.main_texts(table(spark, folder, "pages"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes per language, in every order in which they can run."""
    return filter_audit.digest(table(spark, folder, "documents"), table(spark, folder, "labels"))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every vector within its label, and its number of links."""
    return vector_duplicates.near_duplicates(table(spark, folder, "embeddings"))
