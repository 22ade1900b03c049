"""Approximate nearest neighbours: a hierarchical navigable small-world graph for each shard of the vectors.

A graph is a flat array of neighbours for each layer. Nodes are in random order and a layer holds the
first of them, sixteen times fewer in each higher one, so that a layer starts as a copy of the one above
and takes in the rest. Nodes are inserted, and queries answered, many at a time: numpy moves all of them
one step at once. Equal vectors are one node, whatever their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from allelix.llm.shards import asked, matrix, shard_count, usable

#: A layer has one node for so many of the layer below.
THINNING = 16
#: Nodes or queries that move together.
TOGETHER = 256


def merged(ids: np.ndarray, far: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest of each row's nodes, nearest first, each once."""
    order = np.argsort(ids, 1, kind="stable")
    ids, far = np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)
    far[:, 1:][ids[:, 1:] == ids[:, :-1]] = np.inf
    order = np.argsort(far, 1, kind="stable")[:, :width]
    ids, far = np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)
    return np.where(np.isfinite(far), ids, -1), far


class Graph:
    """Layers of neighbours over ``points``, found with beams of ``width`` nodes; ``degree`` neighbours a node."""

    def __init__(self, points: np.ndarray, degree: int = 32, width: int = 40):
        self.centre = points.mean(0, dtype=np.float64)
        self.scale = float(np.abs(points - self.centre).max()) or 1.0
        self.points = self.placed(points)
        self.squares = np.einsum("ij,ij->i", self.points, self.points)
        self.degree, self.layers, size = degree, [], len(points)
        sizes = [size]
        while size > 1:
            sizes.append(size := -(-size // THINNING))
        links = np.full((1, degree), -1, np.int32)
        for size in reversed(sizes):
            links = np.concatenate([links, np.full((size - len(links), degree), -1, np.int32)])
            done = len(self.layers[-1]) if self.layers else 1
            while done < size:
                new = np.arange(done, min(size, 2 * done, done + TOGETHER))
                self.insert(links, new, width)
                done += len(new)
            self.layers.append(links)

    def placed(self, points: np.ndarray) -> np.ndarray:
        return ((points - self.centre) / self.scale).astype(np.float32)

    def apart(self, nodes: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Squared distance of each node to the point in the same row."""
        gap = self.points[nodes] - points
        return np.einsum("...j,...j->...", gap, gap)

    def walked(self, links: np.ndarray, points: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For each point, the ``width`` nearest nodes met on the way from its start, and their squared distances."""
        rows, seen = np.arange(len(points)), np.zeros((len(points), len(links)), bool)
        ids, far = np.full((len(points), width), -1, np.int32), np.full((len(points), width), np.inf, np.float32)
        waiting = np.zeros((len(points), width), bool)
        ids[:, 0], far[:, 0], waiting[:, 0], seen[rows, start] = start, self.apart(start, points), True, True
        while len(live := np.flatnonzero(waiting.any(1))):
            at = waiting[live].argmax(1)
            waiting[live, at] = False
            near = links[ids[live, at]]
            row, column = np.nonzero((near >= 0) & ~seen[live[:, None], near])
            found = near[row, column]
            seen[live[row], found] = True
            gap = np.full(near.shape, np.inf, np.float32)
            gap[row, column] = self.apart(found, points[live[row]])
            every = np.concatenate([far[live], gap], 1)
            order = np.argsort(every, 1)[:, :width]
            far[live] = np.take_along_axis(every, order, 1)
            ids[live] = np.take_along_axis(np.concatenate([ids[live], near], 1), order, 1)
            waiting[live] = np.take_along_axis(np.concatenate([waiting[live], np.isfinite(gap)], 1), order, 1)
        return ids, far

    def entry(self, points: np.ndarray) -> np.ndarray:
        """The node at which to enter the layer below those built so far."""
        start = np.zeros(len(points), np.int32)
        for links in self.layers:
            start = self.walked(links, points, start, 1)[0][:, 0]
        return start

    def chosen(self, ids: np.ndarray, far: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` neighbours out of candidates, nearest first: those nearer to the node than to any chosen before."""
        points, squares = self.points[ids], self.squares[ids]
        between = squares[:, :, None] + squares[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
        kept = np.isfinite(far)
        for k in range(1, ids.shape[1]):
            kept[:, k] &= ~(kept[:, :k] & (between[:, k, :k] < far[:, k, None])).any(1)
        order = np.argsort(~kept, 1, kind="stable")[:, :most]
        return np.take_along_axis(np.where(kept, ids, -1), order, 1)

    def insert(self, links: np.ndarray, new: np.ndarray, width: int) -> None:
        """Link the nodes ``new`` with near ones among those before them and among themselves."""
        points = self.points[new]
        ids, far = self.walked(links[:new[0]], points, self.entry(points), width)
        own = self.squares[new][:, None] + self.squares[new] - 2 * points @ points.T
        np.fill_diagonal(own, np.inf)
        ids, far = merged(np.concatenate([ids, np.broadcast_to(new.astype(np.int32), own.shape)], 1), np.concatenate([far, own], 1), width)
        picked = self.chosen(ids, far, self.degree // 2)
        links[new, :picked.shape[1]] = picked
        row, column = np.nonzero(picked >= 0)
        self.link_back(links, picked[row, column], new[row].astype(np.int32))

    def link_back(self, links: np.ndarray, nodes: np.ndarray, others: np.ndarray) -> None:
        """Add ``others`` to the neighbours of ``nodes``; a node whose places don't suffice chooses anew."""
        fresh = (links[nodes] != others[:, None]).all(1)
        nodes, others = nodes[fresh], others[fresh]
        far = self.apart(nodes, self.points[others])
        order = np.lexsort([far, nodes])
        nodes, others, far = nodes[order], others[order], far[order]
        node, first, count = np.unique(nodes, return_index=True, return_counts=True)
        place, used = np.arange(len(nodes)) - np.repeat(first, count), (links[node] >= 0).sum(1)
        fits = used + count <= self.degree
        free = np.repeat(fits, count)
        links[nodes[free], (np.repeat(used, count) + place)[free]] = others[free]
        which, near = np.repeat(np.cumsum(~fits) - 1, count), ~free & (place < self.degree)
        more, more_far = (np.full((int((~fits).sum()), self.degree), x, t) for x, t in ((-1, np.int32), (np.inf, np.float32)))
        more[which[near], place[near]], more_far[which[near], place[near]] = others[near], far[near]
        full = node[~fits]
        old = links[full]
        old_far = np.where(old >= 0, self.apart(old, self.points[full][:, None]), np.inf)
        links[full] = self.chosen(*merged(np.concatenate([old, more], 1), np.concatenate([old_far, more_far], 1), 2 * self.degree), self.degree)

    def search(self, points: np.ndarray, width: int) -> np.ndarray:
        """The nodes met nearest to each point, nearest first; -1 where there are no more."""
        points, found = self.placed(points), [np.empty((0, width), np.int32)]
        for at in range(0, len(points), TOGETHER):
            part = points[at:at + TOGETHER]
            start = np.zeros(len(part), np.int32)
            for links in self.layers[:-1]:
                start = self.walked(links, part, start, 1)[0][:, 0]
            found.append(self.walked(self.layers[-1], part, start, width)[0])
        return np.concatenate(found)


def nearest_vectors(vectors: DataFrame, asks: Column, k: int = 10, width: int = 160) -> DataFrame:
    """The ``k`` vectors nearest to each one that ``asks`` selects, by Euclidean distance.

    ``vectors`` has vec_id and embedding. Returns query_id, rank (from 1), vec_id and score, the distance in
    double precision; ties go to the smaller vec_id. Every vector is indexed and a candidate for all queries
    but its own; a wider beam finds more of the true neighbours. Vectors that are null, empty, zero or hold
    anything but finite numbers take no part, nor do rows without vec_id. Rows that repeat a vec_id with the
    same vector count once. Vectors of different lengths never meet. Without other vectors a query has no rows.
    """
    good = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")) \
        .filter(usable("vector") & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())
    queries = good.join(vectors.filter(asks).select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi") \
        .dropDuplicates(["vec_id"]).withColumnRenamed("vec_id", "query_id")
    # of equal vectors only the first k besides a query's own can be among its nearest
    copies = Window.partitionBy("vector").orderBy("vec_id")
    nodes = good.withColumn("place", F.dense_rank().over(copies)).filter(F.col("place") <= k + 1) \
        .groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))

    def build(table):
        points, ids = matrix(table["vector"].chunk(0)), table["ids"].chunk(0)
        order = np.random.default_rng(len(points)).permutation(np.lexsort(points.T))
        points, ids = points[order], ids.take(pa.array(order))
        first, members = np.append(0, np.cumsum(ids.value_lengths().to_numpy())), ids.flatten().to_numpy()
        graph = Graph(points)

        def answer(batch):
            wanted = matrix(batch.column(batch.schema.get_field_index("vector")))
            own = batch.column(batch.schema.get_field_index("query_id")).to_numpy()
            out = []
            for query, point, nodes in zip(own, wanted.astype(np.float64), graph.search(wanted, width)):
                nodes = nodes[nodes >= 0]
                far = np.sqrt(np.square(points[nodes].astype(np.float64) - point).sum(1))
                found = [(d, i) for d, n in zip(far.tolist(), nodes.tolist()) for i in members[first[n]:first[n + 1]].tolist() if i != query]
                out += [(int(query), i, d) for d, i in sorted(found)[:k]]
            columns = zip(*out) if out else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                              names=["query_id", "vec_id", "score"])

        return answer

    found = asked(nodes, "vector", queries, shard_count(good.count()), build, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
