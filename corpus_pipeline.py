"""Cleaning a document corpus for training, stage by stage.

Each stage takes (spark, documents, folder of the other tables) and returns a DataFrame. Its result
is written as Parquet and read back as the next stage's documents. The last stage returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from allelix.llm import leaks, pieces, queries, recompression, simhash, toxicity
from allelix.llm.text import stored
from allelix.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.harmless(docs, queries.toxicity_model(spark, docs, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least id of each group of near duplicates."""
    return simhash.one_of_each(docs, shingle=4, distance=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has too."""
    return recompression.shortened(docs, window=13)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return leaks.without_leaks(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_tokens, the packed token ids and their offsets, and the text decoded from them, of every document."""
    return pieces.encode_pieces(docs, queries.piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), "corpus/" + name.replace(" ", "-"))
    return docs
