"""Vectors dealt into shards, each of which is indexed in one task and asked by every query."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def shard_count(rows: int, most: int = 400_000) -> int:
    """Shards for ``rows`` vectors: as many as the square root asks for, none with far more than ``most`` rows.

    Every query visits every shard, so the shards themselves have to grow along with the table.
    """
    return max(1, ceil(sqrt(rows) / 64), ceil(rows / most))


def usable(vector: str) -> Column:
    """Whether a vector has components and all of them are numbers."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(F.col(vector).cast("array<double>"), number), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def asked(rows: DataFrame, key: str, queries: DataFrame, shards: int,
          build: Callable[[pa.Table], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str) -> DataFrame:
    """What every shard of ``rows`` answers to each of the ``queries``.

    Both have a column ``vector``; only vectors of one length meet. ``build`` makes an index of a shard's
    rows, dealt by ``key``, and returns the function that answers a batch of queries. A task holds one
    shard and the batch at hand; queries pass through it.
    """
    shard = F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    both = rows.select("*", shard.alias("shard"), F.lit(0).alias("asks")).unionByName(
        queries.select("*", every.alias("shard"), F.lit(1).alias("asks")), allowMissingColumns=True)
    dealt = both.withColumn("length", F.size("vector")).repartitionById(shards, F.col("shard")).sortWithinPartitions("length", "asks")

    def answered(batches):
        held, length, answer = [], None, None
        for batch in batches:
            kind = np.stack([batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "asks")])
            cuts = [0, *(np.flatnonzero((kind[:, 1:] != kind[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if kind[0, a] != length:
                    held, length, answer = [], kind[0, a], None
                if not kind[1, a]:
                    held.append(part)
                elif held or answer:
                    answer = answer or build(pa.Table.from_batches(held).combine_chunks())
                    held = []
                    yield answer(part)

    return dealt.mapInArrow(answered, schema)
