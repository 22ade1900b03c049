"""The jobs of this package over a folder of tables; each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from allelix.llm import (chats, edits, filter_audit, hard_negatives, leaks, main_text, neighbours, pieces, recompression, shards, simhash,
                         suffix_tree, toxicity, urls)
from allelix.sources.tables import read_table

#: (host, path, verdict)
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
PIECE_MODEL = "piece_bpe_32k.model"


def _remainder(divisor: int):
    """A fixed split of documents by the checksum of their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 13 words or more that an earlier document has too."""
    kept = recompression.without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), window=13)
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def toxicity_model(spark: SparkSession, documents: DataFrame, folder: str):
    """The toxicity model, fitted to the labels of three quarters of the ids."""
    return toxicity.train(documents, read_table(spark, folder, "labels"), _remainder(4) != 2)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of three quarters of the ids."""
    documents = read_table(spark, folder, "documents")
    model = toxicity_model(spark, documents, folder)
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", "predicted", "offending")


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's piece ids and decoded text."""
    return pieces.piece_digests(pieces.encode_pieces(read_table(spark, folder, "documents"), piece_model()))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in at most four bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, distance=4)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for every page's url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read_table(spark, folder, "pages"), rules)


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts of all logged conversations, without those that another one continues or repeats."""
    return chats.format_chats(read_table(spark, folder, "conversations"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that stands in a document, with its place."""
    return leaks.benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited version, with their likeness."""
    found = edits.edit_fingerprints(read_table(spark, folder, "documents"))
    return found.withColumn("edited", F.sha2(F.col("edited").cast("binary"), 256)).withColumnRenamed("edited", "edited_sha256")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under models learned from six sevenths of the ids."""
    scored = suffix_tree.score_texts(read_table(spark, folder, "documents"), _remainder(7) != 2)
    return scored.select("doc_id", (_remainder(7) == 2).alias("held_out"), *scored.columns[1:])


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, without anything around it."""
    pages = read_table(spark, folder, "pages")
    return main_text.extract_main_text(pages, main_text.train_labeller(pages)).withColumn("n_chars", F.length("text").cast("long"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes in every order, by language."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def hard_negatives_of_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Training triples for every hundredth vector; the labels of every seventh are shifted, as if mislabelled."""
    vectors = read_table(spark, folder, "embeddings").filter(shards.usable("embedding"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return hard_negatives.mine_negatives(vectors.select("vec_id", label.alias("label"), whole.alias("vector")), F.col("vec_id") % 100 == 0)
