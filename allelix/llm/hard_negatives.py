"""Hard negatives by threshold joins over an inverted index with suffix-norm bounds.

An index holds a list of rows for each group of dimensions, heaviest dimensions first. The norms of what
follows a group bound all that it can still add to a score, so rows whose remaining dimensions can't reach
the threshold are left out of the remaining lists. Queries go through the lists many at a time. They add up
partial scores, drop rows whose score can't reach the threshold even with the bound, and score the others
exactly. The scores of a few rows set the threshold: as many of them as are wanted reach it, so that no row
below it can be among the best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from allelix.llm.shards import asked, matrix, shard_count
from allelix.llm.text import Scratch

#: Dimensions of one list.
GROUP = 8
#: Rows that share their lists, and queries that go through them together.
PART, TOGETHER = 1024, 64
#: One row in so many is scored first, for the threshold.
SPARSE = 16


class Lists:
    """The inverted index of some rows, best sorted by falling norms."""

    def __init__(self, vectors: np.ndarray):
        values = vectors.astype(np.float64)
        self.dimensions = np.argsort(-np.square(values).sum(0), kind="stable")
        self.values = values[:, self.dimensions]
        self.rest = self.suffix_norms(self.values)
        self.highest = np.maximum.accumulate(self.rest[::-1])[::-1]  # from each row on

    @staticmethod
    def suffix_norms(values: np.ndarray) -> np.ndarray:
        """The norm of each row from each group on; zero after the last one."""
        after = np.cumsum(np.square(values)[:, ::-1], 1)[:, ::-1][:, ::GROUP]
        return np.concatenate([np.sqrt(after), np.zeros((len(values), 1))], 1) * (1 + 1e-9)

    def reaching(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For each query, which rows may have a score of its ``least`` or more."""
        values = queries[:, self.dimensions].astype(np.float64)
        rest = self.suffix_norms(values)
        least = least - 1e-9 * self.highest[0, 0] * rest[:, 0]  # sums are rounded
        needed = (least[:, None] / np.maximum(rest, 1e-9)).min(0)
        partial, before = np.zeros((len(self.values), len(queries))), len(self.values)
        for k, at in enumerate(range(0, values.shape[1], GROUP)):
            listed = np.searchsorted(-self.highest[:, k], -needed[k], "right")
            partial[listed:before] += np.outer(self.rest[listed:before, k], rest[:, k])
            partial[:listed] += self.values[:listed, at:at + GROUP] @ values[:, at:at + GROUP].T
            before = listed
        return (partial >= least).T


class Index:
    """The rows of one shard, or of one label in it."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(-np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64), kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.parts = [Lists(self.vectors[at:at + PART]) for at in range(0, len(ids), PART)]

    def reaching(self, queries: np.ndarray, least: Callable[[int, np.ndarray, np.ndarray], float]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, all rows that reach its threshold, maybe some others, and their exact scores.

        ``least`` takes a query's number, a few rows and their scores, and returns the threshold.
        """
        few, sparse = np.arange(0, len(self.ids), SPARSE), self.vectors[::SPARSE]
        for at in range(0, len(queries), TOGETHER):
            some = queries[at:at + TOGETHER]
            lowest = np.array([least(at + k, few, scores) for k, scores in enumerate((sparse @ some.T).T)], float)
            for vector, near in zip(some, np.concatenate([part.reaching(some, lowest) for part in self.parts], 1)):
                rows = np.flatnonzero(near)
                yield rows, self.vectors[rows] @ vector

    def best(self, rows: np.ndarray, scores: np.ndarray, most: int) -> list[tuple[int, int]]:
        """(id, score) of the first ``most``: higher scores, then smaller ids."""
        order = np.lexsort([self.ids[rows], -scores])[:most]
        return list(zip(self.ids[rows[order]].tolist(), scores[order].tolist()))

    def positives(self, own: np.ndarray, queries: np.ndarray, most: int) -> Iterator[list[tuple[int, int]]]:
        """For each query, the best rows but its own."""
        least = lambda k, rows, scores: _nth(scores[self.ids[rows] != own[k]], most, -np.inf)
        for k, (rows, scores) in enumerate(self.reaching(queries, least)):
            other = self.ids[rows] != own[k]
            yield self.best(rows[other], scores[other], most)

    def negatives(self, labels: np.ndarray, queries: np.ndarray, windows: list[list[tuple[int, int]]], most: int) -> Iterator[list[list[tuple[int, int]]]]:
        """For each query and each of its windows of scores (lowest, highest), the best rows of other labels inside."""
        def inside(k, rows, scores):
            other = self.labels[rows] != labels[k]
            return [other & (scores >= low) & (scores <= high) for low, high in windows[k]]

        def least(k, rows, scores):
            found = zip(windows[k], inside(k, rows, scores))
            return min((_nth(scores[fits], most, low) for (low, high), fits in found if low <= high), default=np.inf)

        for k, (rows, scores) in enumerate(self.reaching(queries, least)):
            yield [self.best(rows[fits], scores[fits], most) for fits in inside(k, rows, scores)]


def _nth(scores: np.ndarray, n: int, otherwise: float) -> float:
    """The ``n``-th highest score, if there are so many."""
    return np.partition(scores, -n)[-n] if len(scores) >= n else otherwise


def _built(answers, asking: list[str], names: list[str]):
    """An index builder for shards; ``answers`` takes a shard's ids, labels and vectors, sorted by label, and returns
    the function that answers queries, given their vectors and columns ``asking``."""

    def build(table):
        column = lambda rows, name: rows.column(rows.schema.get_field_index(name))
        ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
        labels = table["label"].to_numpy()[first]
        order = np.argsort(labels, kind="stable")
        found = answers(ids[order], labels[order], matrix(table["vector"].chunk(0))[first[order]])

        def answer(batch):
            out = list(found(matrix(column(batch, "vector")), *(column(batch, c) for c in asking)))
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * len(names))], names=names)

        return answer

    return build


def _first(found: DataFrame, group: list[str], score: str, row: str, most: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(score), row))
    return found.withColumn("rank", place).filter(F.col("rank") <= most)


def mine_negatives(vectors: DataFrame, asks: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score clearly lower.

    ``vectors`` has vec_id, label and vector, an array of whole numbers; ``asks`` selects the anchors. Scores
    are inner products with the anchor and have to fit 64 bits. Higher scores come first, then smaller ids. An
    anchor's positives are its first ``positives`` other rows of the same label; a negative scores ``low`` to
    ``high`` percent of the positive. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score. Rows with a null anywhere or an empty vector take no part; rows that
    repeat a vec_id count once. Vectors of different lengths never meet. All results are exact.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
                          & F.forall("vector", lambda x: x.isNotNull())) \
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                F.col("vector").cast("array<long>").alias("vector"), F.coalesce(asks, F.lit(False)).alias("anchor"))
    tables = Scratch(vectors.sparkSession, "negatives")
    anchors = tables.keep("anchors", rows.filter("anchor").dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("anchor_id"), "label", "vector"))
    rows, shards = rows.drop("anchor"), shard_count(rows.count())

    def liked(ids, labels, vectors):
        def answer(queries, anchors, asked_labels):
            anchors, asked_labels = anchors.to_numpy(), asked_labels.to_numpy()
            for label in np.unique(asked_labels):  # only rows of its own label can be an anchor's positives
                same = slice(np.searchsorted(labels, label), np.searchsorted(labels, label, "right"))
                mine = np.flatnonzero(asked_labels == label)
                if same.start < same.stop:
                    index = Index(ids[same], labels[same], vectors[same])
                    for anchor, rows in zip(anchors[mine].tolist(), index.positives(anchors[mine], queries[mine], positives)):
                        yield from ((anchor, *x) for x in rows)

        return answer

    names = ["anchor_id", "positive_id", "positive_score"]
    found = asked(rows, "vec_id", anchors, shards, _built(liked, ["anchor_id", "label"], names), ", ".join(f"{c} long" for c in names))
    best = _first(found, ["anchor_id"], "positive_score", "positive_id", positives).groupBy("anchor_id") \
        .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = tables.keep("positives", anchors.join(best, "anchor_id"))

    def missed(ids, labels, vectors):
        index = Index(ids, labels, vectors)

        def answer(queries, anchors, asked_labels, pairs):
            pairs = pairs.to_pylist()
            windows = [[(-(-low * p["positive_score"] // 100), high * p["positive_score"] // 100) for p in row] for row in pairs]
            for anchor, row, found in zip(anchors.to_pylist(), pairs, index.negatives(asked_labels.to_numpy(), queries, windows, negatives)):
                yield from ((anchor, *pair.values(), *x) for pair, rows in zip(row, found) for x in rows)

        return answer

    names += ["negative_id", "negative_score"]
    found = asked(rows, "vec_id", anchors, shards, _built(missed, ["anchor_id", "label", "positives"], names), ", ".join(f"{c} long" for c in names))
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives) \
        .select("anchor_id", "positive_id", F.col("rank"), "negative_id", "positive_score", "negative_score")
