"""Toxic documents by multiple-instance learning.

Only documents carry labels. Each sentence gets a probability of being offensive; a document is
toxic unless all its sentences are harmless: 1 - product(1 - p). Fitting that noisy-or to the
document labels teaches the sentence scores, which then also point at the offending sentences.

A word counts as itself and by its first letters, so that inflected and compound forms of an insult, as
common in German or Spanish, teach and betray one another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from allelix.llm.text import Remembered, gathered, records

BUCKETS = 1 << 18
#: Bytes of the beginnings by which a word counts, besides itself.
STEMS = (4, 5)
#: ASCII letters lower-cased; sentence ends become line feeds, other punctuation spaces; all else as it is.
SIGNS = bytes(10 if c in b".!?\n" else c + 32 if 65 <= c <= 90 else 32 if c < 128 and not chr(c).isalnum() else c
              for c in range(256))


def sentences(text: str) -> list[tuple[int, int, list[bytes]]]:
    """(first byte, end, words) of every sentence that has words."""
    found, at = [], 0
    for line in text.encode().translate(SIGNS).split(b"\n"):
        if words := line.split():
            found.append((at, at + len(line), words))
        at += len(line) + 1
    return found


def buckets(word: bytes) -> list[int]:
    """The places of a word's weights: its own and those of its beginnings."""
    return [xxhash.xxh64_intdigest(x) % BUCKETS for x in (word, *(b"%d:" % n + word[:n] for n in STEMS if len(word) >= n))]


def telling(toxic: np.ndarray, fine: np.ndarray, share: float, evidence: float = 12.0) -> np.ndarray:
    """The words that more of the toxic documents have than of the others, by a likelihood-ratio test.

    Given are the documents of each kind that have the word, by its bucket, and the toxic ones' ``share`` of all.
    """
    both = np.maximum(toxic + fine, 1)
    gain = lambda part, expected: part * np.log(np.maximum(part, 1e-9) / np.maximum(expected, 1e-9))
    ratio = 2 * (gain(toxic, both * share) + gain(fine, both * (1 - share)))
    return np.flatnonzero((ratio >= evidence) & (toxic > both * share))


def fit(kept: np.ndarray, bags: list[tuple[int, list[np.ndarray]]], labels: np.ndarray, rounds: int = 400, rate: float = 0.1,
        decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Word weights and bias of the sentence scores, fitted to document labels by gradient steps over all documents.

    Only the ``kept`` words get a weight, so that what merely stands near an insult doesn't. A bag holds the number of
    a document's sentences and, for each sentence that has kept words, their places in ``kept``.
    """
    sizes, count = np.array([size for size, _ in bags]), len(bags)
    spoken = [places for _, sentences in bags for places in sentences]
    document = np.repeat(np.arange(count), [len(sentences) for _, sentences in bags])
    sentence, place = np.repeat(np.arange(len(spoken)), [len(p) for p in spoken]), np.concatenate([np.empty(0, np.int64), *spoken])
    plain = sizes - np.bincount(document, minlength=count)  # sentences without kept words all score the same
    x, mean, spread = np.append(np.zeros(len(kept)), -6.0), np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for turn in range(1, rounds + 1):
        z = np.append(x[-1] + np.bincount(sentence, x[place], len(document)), x[-1])
        p = np.minimum(1 / (1 + np.exp(-np.clip(z, -30, 30))), 1 - 1e-12)
        toxic = -np.expm1(np.bincount(document, np.log1p(-p[:-1]), count) + plain * np.log1p(-p[-1]))
        change = np.where(labels, -(1 - toxic) / np.maximum(toxic, 1e-9), 1.0)
        slope = p[:-1] * change[document]
        step = np.append(np.bincount(place, slope[sentence], len(kept)), slope.sum() + p[-1] * (plain * change).sum()) / count
        step[:-1] += decay * x[:-1]
        mean, spread = 0.9 * mean + 0.1 * step, 0.99 * spread + 0.01 * step * step
        x -= rate * mean / (1 - 0.9 ** turn) / (np.sqrt(spread / (1 - 0.99 ** turn)) + 1e-9)
    weights = np.zeros(BUCKETS)
    weights[kept] = x[:-1]
    return weights, float(x[-1])


def within(rows: list[tuple[int, int, int]], most: int) -> list[tuple[int, int]]:
    """The (doc_id, class) of the first (doc_id, class, words) of each class that have the class's part of ``most`` words.

    The document that crosses the bound is still taken, so no class is left without any.
    """
    total, kept = sum(words for _, _, words in rows), []
    for mark in sorted({mark for _, mark, _ in rows}):
        own = [(doc_id, words) for doc_id, kind, words in rows if kind == mark]
        left = sum(words for _, words in own) * min(most, total) // max(total, 1)
        for doc_id, words in own:
            kept.append((doc_id, mark))
            left -= words
            if left < 0:
                break
    return kept


def train(documents: DataFrame, labels: DataFrame, learn: Column, sample: int = 6000,
          sample_words: int = 4_000_000) -> tuple[np.ndarray, float]:
    """Fit on at most ``sample`` labelled documents chosen by the hash of their id, about ``sample_words`` words in all.

    Where these have more words, each class keeps the same part of its words, in the order of the hash. ``learn`` says
    which label rows may be used. Rows without a label teach nothing. Without both classes the model is its prior: every sentence is harmless.
    """
    chosen = (labels.filter(learn & F.col("toxic").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(sample))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sizes = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(
        F.sum(F.size(F.split(F.coalesce("text", F.lit("")), r"\s+"))).alias("words")).orderBy(F.xxhash64("doc_id"))
    taken = within([tuple(r) for r in sizes.collect()], sample_words)
    # an Arrow table, since Spark starts further Python workers for a list of rows
    taken = documents.sparkSession.createDataFrame(pa.table({
        "doc_id": pa.array([doc_id for doc_id, _ in taken], pa.int64()), "toxic": pa.array([mark for _, mark in taken], pa.int32())}))
    texts = texts.join(F.broadcast(taken), "doc_id")
    having = texts.select("text", "toxic").mapInArrow(_documents_by_word, "word int, toxic long, fine long") \
        .groupBy("word").agg(F.sum("toxic"), F.sum("fine")).toPandas().to_numpy(np.int64)
    toxic, fine = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    toxic[having[:, 0]], fine[having[:, 0]] = having[:, 1], having[:, 2]
    if not (toxic[-1] and fine[-1]):
        return np.zeros(BUCKETS), -30.0
    kept = telling(toxic[:-1], fine[:-1], toxic[-1] / (toxic[-1] + fine[-1]))
    bags, marks = [], []
    for mark, size, lengths, places in texts.select("text", "toxic").mapInArrow(
            _bagged(kept), "toxic int, sentences int, lengths binary, places binary").toLocalIterator():
        ends = np.cumsum(np.frombuffer(lengths, np.int32))
        bags.append((size, np.split(np.frombuffer(places, np.int32), ends[:-1]) if len(ends) else []))
        marks.append(mark)
    return fit(kept, bags, np.array(marks))


def _documents_by_word(batches):
    """How many toxic and other documents have each word; the place after the last word counts all documents."""
    known, found = Remembered(buckets), np.zeros((2, BUCKETS + 1), np.int64)
    for text, toxic in records(batches, "text", "toxic"):
        words = {w for _, _, said in sentences(text or "") for w in said}
        found[int(not toxic), list({BUCKETS, *(x for w in words for x in known[w])})] += 1
    words = np.flatnonzero(found.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int32)), *(pa.array(n[words]) for n in found)], names=["word", "toxic", "fine"])


def _bagged(kept: np.ndarray):
    """Turns texts into the number of their sentences and the places in ``kept`` of each sentence's words, if it has any."""
    schema = pa.schema([("toxic", pa.int32()), ("sentences", pa.int32()), ("lengths", pa.binary()), ("places", pa.binary())])

    def bagged(batches):
        place = {int(bucket): k for k, bucket in enumerate(kept)}
        known = Remembered(lambda word: [place[x] for x in buckets(word) if x in place])

        def rows():
            for text, toxic in records(batches, "text", "toxic"):
                parts = [[x for w in set(words) for x in known[w]] for _, _, words in sentences(text or "")]
                spoken = [p for p in parts if p]
                lengths, places = (np.array(x, np.int32).tobytes() for x in ([len(p) for p in spoken], [x for p in spoken for x in p]))
                yield len(lengths) + len(places), (toxic, len(parts), lengths, places)

        yield from gathered(rows(), schema)

    return bagged


class Judge:
    """Scores texts with a fitted model; holds only the weights that are not zero."""

    def __init__(self, model: tuple[np.ndarray, float]):
        weights, self.bias = model
        self.used = np.flatnonzero(weights)
        self.values = weights[self.used].astype(np.float32)

    def ready(self) -> Judge:
        table = np.zeros(BUCKETS)
        table[self.used] = self.values
        self.weight = Remembered(lambda word: float(table[buckets(word)].sum()))
        return self

    def score(self, text: str) -> tuple[float, list[tuple[int, int, list[bytes]]], np.ndarray]:
        """Probability that the text is toxic, its sentences, and the probability of each."""
        parts = sentences(text)
        z = np.array([sum(map(self.weight.__getitem__, set(words))) for _, _, words in parts])
        p = 1 / (1 + np.exp(-np.clip(self.bias + z, -30, 30)))
        return float(-np.expm1(np.log1p(-np.minimum(p, 1 - 1e-12)).sum())), parts, p


def score_toxicity(documents: DataFrame, model: tuple[np.ndarray, float], threshold: float = 0.3,
                   offending: float = 0.5) -> DataFrame:
    """Score every whole text and name the sentences that make it toxic.

    Returns doc_id, score (0 to 1), predicted (1 from ``threshold`` on) and offending, the original
    sentences that score ``offending`` or more. A null, empty or wordless text scores 0. Repeated
    rows are each scored; further columns are ignored.
    """
    judge = Judge(model)
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("predicted", pa.int32()),
                        ("offending", pa.list_(pa.string()))])

    def scored(batches):
        judge.ready()

        def rows():
            for doc_id, text in records(batches, "doc_id", "text"):
                score, parts, p = judge.score(text or "")
                bad = np.flatnonzero(p >= offending)
                raw = text.encode() if len(bad) else b""
                named = [raw[parts[k][0]:parts[k][1]].decode().strip() for k in bad]
                yield 16 + sum(map(len, named)), (doc_id, score, int(score >= threshold), named)

        yield from gathered(rows(), schema)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scored, "doc_id long, score double, predicted int, offending array<string>")


def harmless(documents: DataFrame, model: tuple[np.ndarray, float], threshold: float = 0.3) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose text scores below ``threshold``."""
    judge = Judge(model)

    def kept(batches):
        judge.ready()
        for batch in batches:
            keep = [judge.score(text or "")[0] < threshold for (text,) in records([batch], "text")]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return documents.mapInArrow(kept, documents.schema)
