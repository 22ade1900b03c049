"""Near-duplicate documents by SimHash, searched through per-segment bit counts.

A fingerprint has 32 segments of two bits. The vector of their bit counts differs between two
fingerprints by no more, summed over segments, than the fingerprints differ in bits. Cutting the
vector into parts leaves at least one part in which a linked pair is two steps apart or less, so
both lie within one step of a common grid cell. Cells bring candidates together; their exact bit
distance decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from allelix.llm.graph import components
from allelix.llm.text import LOWER, gathered, records

SEED = 42
EVEN = np.uint64(0x5555555555555555)


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority vote, bit by bit, of the hashes of all word shingles; zero without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    widths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(widths + 1) - 1
    starts = ends - widths
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), "<u8", len(words) - size + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at:at + (1 << 14)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and its 64-bit fingerprint as a long."""
    schema = pa.schema([("doc_id", pa.int64()), ("print", pa.int64())])

    def printed(batches):
        yield from gathered(((16, (i, fingerprint(t, shingle))) for i, t in records(batches, "doc_id", "text")), schema)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(printed, "doc_id long, print long")


def cells(prints: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid cells within one step of each fingerprint's bit counts, part by part: (cell, index of the fingerprint)."""
    counts = (prints & EVEN) + (prints >> np.uint64(1) & EVEN)
    found, owner, every = [], [], np.arange(len(prints))
    for part, segments in enumerate(np.array_split(np.arange(32), parts)):
        mask = np.uint64(sum(3 << 2 * int(s) for s in segments))
        base, tag = counts & mask, np.uint64(xxhash.xxh64_intdigest(bytes([part])))
        near, who = [base], [every]
        for s in segments:
            step, value = np.uint64(1 << 2 * int(s)), base >> np.uint64(2 * int(s)) & np.uint64(3)
            near += [base[value < 2] + step, base[value > 0] - step]
            who += [every[value < 2], every[value > 0]]
        found.append(np.concatenate(near) * np.uint64(0x9E3779B97F4A7C15) ^ tag)
        owner.append(np.concatenate(who))
    return np.concatenate(found), np.concatenate(owner)


def linked(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints within ``distance`` bits, directly or over others of the group.

    Walks from each fingerprint to those not yet reached, so a dense group costs few comparisons.
    """
    rest, links = np.unique(prints), []
    while len(rest) > 1:
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            one = waiting.pop()
            near = np.bitwise_count(rest ^ one) <= distance
            if near.any():
                reached = rest[near]
                links += [(int(one), int(x)) for x in reached]
                waiting += list(reached)
                rest = rest[~near]
    return links


def links_between(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (low, high) of distinct fingerprints that connect everything within ``distance`` bits."""
    parts = distance // 3 + 1
    cell_schema = pa.schema([("cell", pa.int64()), ("print", pa.int64())])
    link_schema = pa.schema([("low", pa.int64()), ("high", pa.int64())])

    def placed(batches):
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(values), 2048):
                cell, owner = cells(part := values[at:at + 2048], parts)
                yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(part[owner].view(np.int64))],
                                                 schema=cell_schema)

    def compared(batches):
        def pairs():
            open_cell, members = None, []
            for batch in batches:
                cell, value = (batch.column(k).to_numpy() for k in (0, 1))
                if not len(cell):
                    continue
                cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
                for a, b in zip(cuts, cuts[1:]):
                    if cell[a] != open_cell:
                        if len(members) > 1 or members and len(members[0]) > 1:
                            yield from linked(np.concatenate(members).view(np.uint64), distance)
                        open_cell, members = cell[a], []
                    members.append(value[a:b])
            if members:
                yield from linked(np.concatenate(members).view(np.uint64), distance)

        signed = lambda x: x - (1 << 64) if x >> 63 else x
        yield from gathered(((16, tuple(sorted(map(signed, p)))) for p in pairs()), link_schema)

    grid = prints.mapInArrow(placed, "cell long, print long")
    return grid.repartition("cell").sortWithinPartitions("cell").mapInArrow(compared, "low long, high long")


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in ``distance`` bits or fewer, over any number of links.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the least doc_id of the
    group. Texts that are null, empty or blank have the fingerprint zero and link like any other.
    Rows without doc_id keep their fingerprint and group but never name one; repeated rows are
    returned as often as they occur. Equal fingerprints are collapsed before any search.
    """
    prints = fingerprints(documents, shingle).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = components(links_between(distinct.select("print"), distance)).withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.select("print", "root").join(least, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``documents`` that are the first of their group of near duplicates."""
    others = near_duplicates(documents, shingle, distance).filter("doc_id <> component_id").select("doc_id")
    return documents.join(others, "doc_id", "left_anti").select(documents.columns)
