"""Text probabilities from a probabilistic suffix tree over words.

The tree holds contexts of up to three words. It is grown from every word sequence that occurs
``LEAST`` times or more, and keeps a context only if its next words are distributed differently from
those after the longest kept suffix (a likelihood-ratio test). Each distribution is smoothed with that
suffix's, down to counts of single words. A word is scored by the longest suffix of the text before it
that the tree knows.

Words are known by 64-bit hashes. Frequent sequences are found in two passes: the first counts hash
buckets, the second only sequences whose bucket is full enough. The tree grows with the corpus and stays
a table. What a sequence adds to the score of single words doesn't depend on its surroundings, so the
tree is joined by hash and summed up by document. Only the commonest words and sequences, whose number
a share of the corpus bounds, are also sent to every task, which saves their rows in the join.

Almost every place of a large corpus has sequences of its own, so what is sent about them takes several times
the room of the texts. Sequences are therefore counted, and documents scored, in a few parts one after the
other, and each part's shuffle files are freed before the next.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from allelix.llm.text import LOWER, STEP, Scratch, forget_shuffles, packs, word_hashes

#: Longest sequence: a context of three words and the next.
LONGEST = 4
#: Occurrences from which on a sequence teaches, in a corpus of any size.
LEAST = 4
#: Parts in which a corpus is counted and scored, and the tokens that are worth a part of their own.
PARTS, PART_TOKENS = 4, 4_000_000
#: Hash buckets of all sequences, and those of one block, in which they are sent.
BUCKETS, BLOCK = 1 << 28, 1 << 22
START, END = np.uint64(1), np.uint64(2)


class Sequences:
    """The words of some documents between start and end marks, and the hashes of all sequences of them."""

    def __init__(self, texts: list[bytes]):
        words = word_hashes([t.translate(LOWER) for t in texts])
        self.values = np.concatenate([x for w in words for x in ([START], w, [END])]).astype(np.uint64)
        sizes = np.array([len(w) + 2 for w in words])
        self.owner = np.repeat(np.arange(len(words)), sizes)
        self.depth = np.arange(len(self.values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.hashes = [self.values]
        for _ in range(2, LONGEST + 1):  # a longer sequence is a shorter one and its last word
            self.hashes.append(np.append(np.uint64(0), self.hashes[-1][:-1]) * STEP + self.values)

    def ending(self, n: int) -> np.ndarray:
        """Places at which a sequence of ``n`` words of one document ends."""
        return np.flatnonzero(self.depth >= n - 1)


class Table:
    """Values by hash, with a quick test for those that aren't there."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], [v[order] for v in values]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[(keys >> np.uint64(42)).astype(np.int64)] = True

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted key, or -1."""
        out = np.full(len(wanted), -1)
        likely = np.flatnonzero(self.maybe[(wanted >> np.uint64(42)).astype(np.int64)])
        if len(likely):
            at = np.minimum(np.searchsorted(self.keys, wanted[likely]), len(self.keys) - 1)
            out[likely] = np.where(self.keys[at] == wanted[likely], at, -1)
        return out


def _summed(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    keys, place = np.unique(keys, return_inverse=True)
    return keys, *(np.bincount(place, c, len(keys)).astype(np.int64) for c in counts)


def _batch(names: list[str], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names=names)


def vocabulary(texts: DataFrame) -> DataFrame:
    """word (hash), trained and total: occurrences in the texts that are ``taught``, and in all."""

    def counted(batches):
        held, size = [], 0

        def merged():
            return _summed(*(np.concatenate(c) for c in zip(*held)))

        for pack in packs(batches, "taught", "text"):
            s = Sequences([text for _, text in pack])
            at = s.ending(2)
            taught = np.array([bool(t) for t, _ in pack])[s.owner[at]]
            held.append(_summed(s.values[at], taught, np.ones(len(at))))
            size += len(held[-1][0])
            if size > 1_500_000:
                held = [merged()]
                size = len(held[0][0])
                if size > 1_000_000:
                    yield _batch(["word", "trained", "total"], *held[0])
                    held, size = [], 0
        if held:
            yield _batch(["word", "trained", "total"], *merged())

    return texts.select("taught", "text").mapInArrow(counted, "word long, trained long, total long") \
        .groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("total").alias("total"))


def part_count(tokens: int) -> int:
    return min(PARTS, 1 + tokens // PART_TOKENS)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.uint32)


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bucket of each hash has its bit set."""
    at = _bucket(hashes)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _blocks(buckets: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Sorted buckets and their counts by block; the bytes of the gaps are sent by their place, as most are zero."""
    first = np.arange(0, BUCKETS, BLOCK)
    borders = np.append(np.searchsorted(buckets, first), len(buckets))
    rows = [(at // BLOCK, np.diff(buckets[a:b], prepend=np.uint32(at)).view(np.uint8).reshape(-1, 4).T.tobytes(), counts[a:b].tobytes())
            for at, a, b in zip(first.tolist(), borders, borders[1:]) if a < b]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))],
                                      names=["block", "gaps", "counts"])


def _full_buckets(blocks: DataFrame, floor: int) -> np.ndarray:
    """A bit for every bucket, set if its counts in all ``blocks`` make up ``floor`` or more."""

    def full(batches):
        sums = {}
        for batch in batches:
            for block, gaps, counts in zip(*(c.to_pylist() for c in batch.columns)):
                total = sums.setdefault(block, np.zeros(BLOCK, np.uint8))
                at = np.cumsum(np.frombuffer(gaps, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel(), dtype=np.int64)
                total[at] = np.minimum(total[at] + np.frombuffer(counts, np.uint8), floor)
        for block, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([np.packbits(total >= floor, bitorder="little").tobytes()])],
                                             names=["block", "bits"])

    found = np.zeros((BUCKETS // BLOCK, BLOCK // 8), np.uint8)
    for block, bits in blocks.repartition("block").mapInArrow(full, "block long, bits binary").toLocalIterator():
        found[block] = np.frombuffer(bits, np.uint8)
    return found.ravel()


def _sequence_buckets(taught: DataFrame) -> np.ndarray:
    """The buckets that hold ``LEAST`` sequences of two words or more."""

    def counted(batches):
        held, size = [], 0
        for pack in packs(batches, "doc_id", "text"):
            s = Sequences([text for _, text in pack])
            held += [_bucket(s.hashes[n - 1][s.ending(n)]) for n in range(2, LONGEST + 1)]
            size += sum(map(len, held[1 - LONGEST:]))
            if size > 4_000_000:
                yield summed(held)
                held, size = [], 0
        if size:
            yield summed(held)

    def summed(held):
        buckets = np.sort(np.concatenate(held))
        first = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
        return _blocks(buckets[first], np.minimum(np.diff(np.append(first, len(buckets))), LEAST).astype(np.uint8))

    return _full_buckets(taught.mapInArrow(counted, "block long, gaps binary, counts binary"), LEAST)


def _merged(sequence: np.ndarray, *more: np.ndarray) -> list[np.ndarray]:
    """Each sequence once, in order, with its other values; the last ones are counts and added up."""
    order = np.argsort(sequence)
    sequence = sequence[order]
    first = np.flatnonzero(np.append(True, sequence[1:] != sequence[:-1])) if len(order) else order
    return [sequence[first], *(x[order[first]] for x in more[:-1]), np.add.reduceat(more[-1][order], first, dtype=more[-1].dtype) if len(order) else more[-1]]


#: What is sent of a sequence, its context, length and occurrences.
SENT = (np.uint64, np.uint64, np.uint8, np.uint32)


def frequent_sequences(taught: DataFrame, tokens: int, tables: Scratch | None = None) -> DataFrame:
    """Sequences of two to four words that occur ``LEAST`` times or more, among about ``tokens`` words.

    Returns length, sequence, context (all but the last word), last (the last word) and n. Tasks send what they
    counted packed by range of hashes, and each range is added up on its own. Each part of the ranges is written
    to ``tables`` as ``frequent-<part>`` before the next is counted.
    """
    tables = tables or Scratch(taught.sparkSession, "sequences")
    # sent once for all parts; its file is deleted afterwards
    full, parts = taught.sparkSession.sparkContext.broadcast(_sequence_buckets(taught)), part_count(tokens)
    ranges = parts * (tokens // 500_000 // parts + 1)
    found = []
    for part in range(parts):
        forget_shuffles(taught.sparkSession)
        found.append(tables.keep(f"frequent-{part}", _frequent_in(taught, full, ranges, ranges // parts * part, ranges // parts * (part + 1))))
    full.destroy()
    return reduce(DataFrame.unionByName, found)


def _frequent_in(taught: DataFrame, full: Broadcast, ranges: int, start: int, end: int) -> DataFrame:
    """The frequent sequences whose hashes lie from range ``start`` to before ``end`` of all ``ranges``."""

    def place(hashes):
        return (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)

    def counted(batches):
        held, size = [], 0

        def packed():
            columns = _merged(*(np.concatenate(c) for c in zip(*held)))
            places = place(columns[0])
            first = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
            rows = [b"".join(c[a:b].tobytes() for c in columns) for a, b in zip(first, np.append(first[1:], len(places)))]
            yield pa.RecordBatch.from_arrays([pa.array(places[first].astype(np.int64)), pa.array(rows, pa.binary())], names=["range", "packed"])

        for pack in packs(batches, "doc_id", "text"):
            s = Sequences([text for _, text in pack])
            for n in range(2, LONGEST + 1):
                hashes, shorter = s.hashes[n - 1], s.hashes[n - 2]
                places = place(hashes)
                at = np.flatnonzero((places >= start) & (places < end) & (s.depth >= n - 1))
                at = at[_marked(full.value, hashes[at])]
                if n > 2:  # a frequent sequence begins and ends with frequent ones
                    at = at[_marked(full.value, shorter[at - 1])]
                    at = at[_marked(full.value, shorter[at])]
                held.append([x.astype(t) for x, t in zip((hashes[at], shorter[at - 1], np.full(len(at), n), np.ones(len(at))), SENT)])
                size += len(at)
            if size > 2_000_000:
                yield from packed()
                held, size = [], 0
        if size:
            yield from packed()

    def summed(batches):
        place, held = None, []

        def added():
            sequence, context, length, n = _merged(*(np.concatenate(c) for c in zip(*held)))
            often = n >= LEAST
            return _batch(["length", "sequence", "context", "last", "n"], length[often].astype(np.int64), sequence[often], context[often],
                          (sequence - context * STEP)[often], n[often].astype(np.int64))

        for batch in batches:
            for at, data in zip(*(c.to_pylist() for c in batch.columns)):
                if at != place and held:
                    yield added()
                    held = []
                count, offset, place = len(data) // sum(np.dtype(t).itemsize for t in SENT), 0, at
                columns = []
                for t in SENT:
                    columns.append(np.frombuffer(data, t, count, offset))
                    offset += columns[-1].nbytes
                held.append(columns)
        if held:
            yield added()

    return taught.mapInArrow(counted, "range long, packed binary").repartition((end - start) // 4 + 1, "range").sortWithinPartitions("range") \
        .mapInArrow(summed, "length long, sequence long, context long, last long, n long")


def grown_tree(tables: Scratch, words: DataFrame, sequences: DataFrame, weight: float, evidence: float) -> DataFrame:
    """What each word or sequence adds to a text's score at each of its occurrences: hash, n (occurrences) and gain.

    ``words`` has the hash, occurrences and probability of single words. Every occurrence of a kept context
    adds what escapes it, every frequent word after one replaces that by its own probability there.
    """
    # what follows the first word of a sequence is found by what follows that of its context, and the last word
    known, gains = words.select("hash", "n", "p", F.lit(0).alias("context"), F.col("hash").alias("last"), F.lit(0).alias("suffix")), []
    for length in range(2, LONGEST + 1):
        rows = sequences.filter(F.col("length") == length) \
            .join(known.select(F.col("hash").alias("context"), F.col("n").alias("total"), F.col("suffix").alias("within")), "context") \
            .join(known.select(F.col("context").alias("within"), "last", F.col("hash").alias("suffix"), F.col("p").alias("below")), ["within", "last"]) \
            .withColumn("p", (F.col("n") + weight * F.col("below")) / (F.col("total") + weight))
        rest = lambda p: F.greatest(1 - F.sum(p), F.lit(1e-9))
        states = rows.groupBy("context", "total").agg(rest("p").alias("rest"), rest("below").alias("rest_below"),
                                                      F.sum(F.col("p") * F.log(F.col("p") / F.col("below"))).alias("apart")) \
            .filter(F.col("total") * (F.col("apart") + F.col("rest") * F.log(F.col("rest") / F.col("rest_below"))) >= evidence) \
            .select("context", F.col("total").alias("n"), F.log10(F.col("rest") / F.col("rest_below")).alias("escape"))
        states = tables.keep(f"states-{length}", states)
        rows = tables.keep(f"sequences-{length}", rows.select("sequence", "context", "last", "suffix", "n", "p", "below")
                           .join(states.select("context", "escape"), "context", "left"))
        forget_shuffles(tables.spark)
        gains += [states.select(F.col("context").alias("hash"), "n", F.col("escape").alias("gain")),
                  rows.filter("escape is not null").select(F.col("sequence").alias("hash"), "n",
                                                           (F.log10(F.col("p") / F.col("below")) - F.col("escape")).alias("gain"))]
        known = rows.select(F.col("sequence").alias("hash"), "n", F.when(F.col("escape").isNull(), F.col("below")).otherwise(F.col("p")).alias("p"),
                            "context", "last", "suffix")
    every = gains[0]
    for more in gains[1:]:
        every = every.unionByName(more)
    return tables.keep("tree", every.groupBy("hash").agg(F.max("n").alias("n"), F.sum("gain").alias("gain")))


def _held_buckets(hashes: DataFrame) -> np.ndarray:
    """The buckets of a column of hashes."""

    def listed(batches):
        for batch in batches:
            buckets = np.unique(_bucket(batch.column(0).to_numpy().view(np.uint64)))
            if len(buckets):
                yield _blocks(buckets, np.ones(len(buckets), np.uint8))

    return _full_buckets(hashes.mapInArrow(listed, "block long, gaps binary, counts binary"), 1)


def score_texts(documents: DataFrame, learn: Column, share: float = 5e-7, weight: float = 2.0, evidence: float = 12.0) -> DataFrame:
    """Score every whole text with a tree and with single-word counts learned from the rows that ``learn`` selects.

    Tokens are the words, ASCII case aside, and one end. Words and sequences that make up ``share`` of all
    tokens are scored in place, all others are joined; results don't depend on it. Returns doc_id, n_tokens,
    n_known (tokens that occur in the learned texts), train_tokens, base_score (word counts plus one) and
    score, both decimal logarithms. A null text counts as empty and has only its end. Rows that repeat a
    doc_id are parts of one document.
    """
    tables = Scratch(documents.sparkSession, "probabilities")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("taught"))
    words = tables.keep("words", vocabulary(texts))
    trained, distinct, tokens, ends = words.agg(F.sum("trained"), F.count_if(F.col("trained") > 0), F.sum("total"),
                                                F.sum(F.when(F.col("word") == int(END), F.col("trained")))).first()
    trained, unit, ends = trained or 0, float((trained or 0) + distinct + 1), ends or 0
    common = (F.col("total") >= share / 2 * (tokens or 0)) | (F.col("trained") >= share * trained) & (F.col("trained") > 0)
    top = words.filter(common).toPandas()
    top_words, top_counts = top.word.to_numpy(np.int64).view(np.uint64), top.trained.to_numpy(float)
    single = words.select(F.col("word").alias("hash"), F.col("trained").alias("n"), ((F.col("trained") + 1) / unit).alias("p"))
    start = documents.sparkSession.range(1).select(F.lit(int(START)).cast("long").alias("hash"), F.lit(ends).cast("long").alias("n"), F.lit(1.0).alias("p"))
    parts = part_count(tokens or 0)
    sequences = frequent_sequences(texts.filter("taught"), trained, tables)
    tables.drop()
    tree = grown_tree(tables, single.unionByName(start), sequences, weight, evidence)
    often = F.col("n") >= share * trained
    top = tree.filter(often).toPandas()
    top_hashes, top_gains = top["hash"].to_numpy(np.int64).view(np.uint64), top.gain.to_numpy(float)
    joined = _held_buckets(tree.filter(~often).select("hash"))
    tables.drop(*(f"frequent-{k}" for k in range(PARTS)), *(f"{kind}-{n}" for kind in ("states", "sequences") for n in range(2, LONGEST + 1)))

    held = tables.spark.sparkContext.broadcast((top_words, top_counts, top_hashes, top_gains, joined))

    def split(batches):
        top_words, top_counts, top_hashes, top_gains, joined = held.value
        known, gains = Table(top_words, top_counts), Table(top_hashes, top_gains)
        for pack in packs(batches, "doc_id", "text"):
            s = Sequences([text for _, text in pack])
            place = np.where(s.depth > 0, known.find(s.values), -2)
            here, rare = place >= 0, np.flatnonzero(place == -1)
            count = np.where(here, known.values[0][place] if len(top_words) else 0, 0)
            total = lambda x: np.bincount(s.owner, x, len(pack))
            gain, owners, keys = np.zeros(len(s.values)), [s.owner[rare]], [s.values[rare]]
            for n in range(1, LONGEST + 1):
                at = s.ending(n)
                found = gains.find(s.hashes[n - 1][at])
                gain[at[found >= 0]] += gains.values[0][found[found >= 0]]
                at = at[found < 0]
                at = at[_marked(joined, s.hashes[n - 1][at])]
                owners.append(s.owner[at])
                keys.append(s.hashes[n - 1][at])
            ids = pa.array([doc_id for doc_id, _ in pack], pa.int64())
            own = np.stack([total(here), total(count > 0), total(np.where(here, np.log10(count + 1), 0)), total(gain)], axis=1)
            asked = sum(map(len, keys))
            # hashes that no word has spread the documents' own rows over all tasks of the join
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([ids, ids.take(pa.array(np.concatenate(owners)))]),
                pa.array(np.concatenate([s.hashes[1][np.flatnonzero(s.depth == 1)], *keys]).view(np.int64)),
                pa.array(np.repeat([0, 1, 2], [len(pack), len(rare), asked - len(rare)]).astype(np.int32)),
                pa.array([*own.tolist(), *[None] * asked], pa.list_(pa.float64()))],
                names=["doc_id", "hash", "kind", "own"])

    rest = words.filter(~common).select(F.col("word").alias("hash"), F.lit(1).alias("kind"), (F.col("trained") > 0).cast("double").alias("has"),
                                        F.log10(F.col("trained") + 1).alias("value")) \
        .unionByName(tree.filter(~often).select("hash", F.lit(2).alias("kind"), F.lit(0.0).alias("has"), F.col("gain").alias("value")))
    width, own = float(np.log10(unit)), lambda k: F.get("own", F.lit(k))
    word, sequence = F.col("kind") == 1, F.col("kind") == 2
    scored = []
    for part in range(parts):
        asked = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == part).select("doc_id", "text") \
            .mapInArrow(split, "doc_id long, hash long, kind int, own array<double>")
        # a table of the tree's part in each task saves sorting the many rows that ask for it
        sums = asked.join(rest.hint("shuffle_hash"), ["hash", "kind"], "left").groupBy("doc_id").agg(
            F.round(F.sum(F.coalesce(own(0), word.cast("double")))).cast("long").alias("n_tokens"),
            F.round(F.sum(F.coalesce(own(1), "has"))).cast("long").alias("n_known"),
            F.sum(F.coalesce(own(2), F.when(word, F.col("value")))).alias("base"),
            F.sum(F.coalesce(own(3), F.when(sequence, F.col("value")))).alias("gain"))
        scored.append(tables.keep(f"scores-{part}", sums))
        forget_shuffles(tables.spark)
    held.destroy()
    tables.drop("words", "tree")
    return reduce(DataFrame.unionByName, scored) \
        .select("doc_id", "n_tokens", "n_known", F.lit(trained).cast("long").alias("train_tokens"),
                (F.col("base") - F.col("n_tokens") * width).alias("base_score"),
                (F.col("base") - F.col("n_tokens") * width + F.col("gain")).alias("score"))
