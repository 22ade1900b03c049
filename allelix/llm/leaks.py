"""Benchmark items that stand in training documents.

Every stretch of a document as long as an item is compared with the items of that length; a document
shorter than the item is compared as a whole. Stretches
that share no word shingle with any item have similarity zero and are passed over. The others get a
SimHash; fingerprints are cut into one block more than the radius has bits, so any item within the
radius agrees in a whole block and is found there. The exact weighted similarity of the shingles decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from allelix.llm.text import LOWER, gathered, packs, windows, word_hashes

#: Bytes of items that one pass over the documents compares; more items take further passes.
PASS_BYTES = 16 << 20
SCHEMA = pa.schema([("doc_id", pa.int64()), ("item", pa.int64()), ("similarity", pa.float64()),
                    ("first_word", pa.int64()), ("n_words", pa.int64())])


def bit_sums(shingles: np.ndarray) -> np.ndarray:
    """Row i: how often each bit is set in the first i shingles."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.vstack([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def simhash(sums: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """Majority fingerprints of ``count`` shingles from each start on."""
    set_bits = 2 * (sums[starts + count] - sums[starts]) > count
    return np.packbits(set_bits, axis=1, bitorder="little").view("<u8").ravel()


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of the lesser over the sum of the greater counts of all shingles."""
    (x, m), (y, n) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    both = np.minimum(m[i], n[j]).sum()
    return float(both / (len(a) + len(b) - both))


class Items:
    """Items by length, with their shingles and the block index of their fingerprints."""

    def __init__(self, texts: list[tuple[int, str]], shingle: int, radius: int):
        self.shingle, self.radius = shingle, radius
        self.blocks = [(int(b[0]), (1 << len(b)) - 1) for b in np.array_split(np.arange(64), radius + 1)]
        self.names, self.shingles, lengths = [], [], {}
        for name, words in zip([t[0] for t in texts], word_hashes([(t[1] or "").encode().translate(LOWER) for t in texts])):
            if len(words) >= shingle:
                lengths.setdefault(len(words), []).append(len(self.names))
                self.names.append(name)
                self.shingles.append(windows(words, shingle))
        self.known = np.unique(np.concatenate(self.shingles)) if self.shingles else np.empty(0, np.uint64)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.known & np.uint64((1 << 20) - 1)] = True
        self.lengths = {}
        for length, members in lengths.items():
            prints = np.concatenate([simhash(bit_sums(self.shingles[k]), np.zeros(1, int), length - shingle + 1) for k in members])
            order = [np.argsort(self.block(prints, b), kind="stable") for b in range(radius + 1)]
            self.lengths[length] = np.array(members), prints, order, np.unique(np.concatenate([self.shingles[k] for k in members]))

    def block(self, prints: np.ndarray, b: int) -> np.ndarray:
        shift, mask = self.blocks[b]
        return prints >> np.uint64(shift) & np.uint64(mask)

    def near(self, length: int, prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(item, indices of the prints within the radius of its own)."""
        members, own, order, _ = self.lengths[length]
        pairs = []
        for b in range(self.radius + 1):
            values, wanted = self.block(own[order[b]], b), self.block(prints, b)
            low, high = np.searchsorted(values, wanted), np.searchsorted(values, wanted, "right")
            at = np.repeat(np.arange(len(prints)), high - low)
            place = np.arange(len(at)) - np.repeat(np.cumsum(high - low) - high + low, high - low) + np.repeat(low, high - low)
            pairs.append(np.stack([order[b][place], at]))
        item, at = np.unique(np.concatenate(pairs, axis=1), axis=1)
        close = np.bitwise_count(own[item] ^ prints[at]) <= self.radius
        item, at = item[close], at[close]
        for k in np.unique(item):
            yield int(members[k]), at[item == k]

    def found(self, shingles: np.ndarray, similarity: float) -> Iterator[tuple[int, float, int, int]]:
        """(item, similarity, first word, words) of the best place of each item in one document."""
        hits = np.flatnonzero(np.isin(shingles, self.known))
        if not len(hits):
            return
        sums = bit_sums(shingles)
        for length, (_, _, _, known) in self.lengths.items():
            own = length - self.shingle + 1
            count = min(own, len(shingles))
            starts = np.unique((hits[np.isin(shingles[hits], known)][:, None] - np.arange(count)).ravel())
            starts = starts[(starts >= 0) & (starts + count <= len(shingles))]
            if not len(starts):
                continue
            for item, at in self.near(length, simhash(sums, starts, count)):
                common = np.append(0, np.cumsum(np.isin(shingles, self.shingles[item])))
                places = starts[at]
                places = places[common[places + count] - common[places] >= (own + count) * similarity / (1 + similarity) - 1e-9]
                scored = [(weighted_similarity(shingles[p:p + count], self.shingles[item]), -p) for p in places.tolist()]
                if scored and max(scored)[0] >= similarity - 1e-12:
                    best, place = max(scored)
                    yield self.names[item], best, -place, count + self.shingle - 1


def _compared(documents: DataFrame, texts: list[tuple[int, str]], shingle: int, similarity: float, radius: int) -> DataFrame:
    def searched(batches):
        items = Items(texts, shingle, radius)

        def rows():
            for pack in packs(batches, "doc_id", "text"):
                words = word_hashes([text.translate(LOWER) for _, text in pack])
                runs = windows(np.concatenate(words), shingle)
                hit = np.flatnonzero(items.maybe[runs & np.uint64(len(items.maybe) - 1)])
                hit = hit[np.isin(runs[hit], items.known)]
                ends = np.cumsum([len(w) for w in words])
                for k in np.unique(np.searchsorted(ends, hit, "right")).tolist():
                    for item, score, place, length in items.found(windows(words[k], shingle), similarity):
                        yield 40, (pack[k][0], item, score, place, length)

        yield from gathered(rows(), SCHEMA)

    return documents.mapInArrow(searched, "doc_id long, item long, similarity double, first_word long, n_words long")


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, shingle: int = 5, similarity: float = 0.8,
                      radius: int = 22) -> DataFrame:
    """Every benchmark item found in a document: doc_id, item_id, similarity, first_word, n_words.

    A match is a stretch of as many words as the item has, or a whole document of fewer, ASCII case aside, whose weighted shingles
    are similar enough; the best place of each item is reported. Null and empty texts hold nothing,
    items of fewer words than a shingle can't be told from ordinary text and are passed over, as are
    null item_ids. Items are compared in passes of bounded size, so any number of them works.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("item_id is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes, found = int(total) // PASS_BYTES + 1, None
    for k in range(passes):
        part = [tuple(r) for r in items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).distinct().collect()]
        matches = _compared(texts, part, shingle, similarity, radius)
        found = matches if found is None else found.unionByName(matches)
    return found.withColumnRenamed("item", "item_id")


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item."""
    leaking = benchmark_matches(documents, benchmark).select("doc_id").distinct()
    return documents.join(leaking, "doc_id", "left_anti").select(documents.columns)
