"""Repeated word passages by recompression.

Rounds of recompression rename the words of every document: runs of one symbol, then pairs whose
first symbol is on the left side of the alphabet and whose second is on the right. A name is derived
from what it stands for, so equal passages get equal symbols everywhere without any exchange, except
near their ends, where the surroundings decide. Every symbol therefore carries the stretch of words
that determined it. Each window of words picks one symbol determined inside it; two equal windows
pick the same one. Only symbols that several documents share can belong to a repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from allelix.llm.text import STEP, Scratch, mix, packs, powers, word_hashes

ROUNDS = 2
FAR = np.int64(1 << 40)
PLACE, NONE = np.uint64((1 << 28) - 1), ~np.uint64(0)


def recompressed(words: np.ndarray, symbols: tuple[np.ndarray, ...], turn: int) -> tuple[np.ndarray, ...]:
    """One round: name the runs, then the pairs.

    A symbol is (name, first word, low, high): the words from ``low`` to ``high`` determined it. A run
    ends where the next symbol differs; a different next word is enough to tell.
    """
    names, starts, low, high = symbols
    n, ends = len(names), np.append(starts[1:], len(words))
    first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    length = np.diff(np.append(first, n))
    last, edge = first + length - 1, np.append(words, np.uint64(0))
    differs = edge[starts[last]] != edge[ends[last]]
    high = np.where(differs, np.maximum(high[last], ends[last] + 1), np.append(high, FAR)[last + 1])
    differs = edge[ends[first] - 1] != edge[starts[first] - 1]
    low = np.where(differs, np.minimum(low[first], starts[first] - 1), np.append(-FAR, low)[first])
    names = np.where(length > 1, mix(names[first] * STEP + length.astype(np.uint64)), names[first])
    left = (mix(names + np.uint64(turn)) & np.uint64(1)).astype(bool)
    joined = np.append(left[:-1] & ~left[1:], False)
    kept = ~np.append(False, joined[:-1])
    after, before = np.append(names[1:], np.uint64(0)), np.append(-FAR, low[:-1])
    names = np.where(joined, mix((names ^ np.uint64(turn)) * STEP + after), names)
    # whether a symbol is joined shows at the neighbour on the side it could be joined with
    wide_low = np.where(left, low, np.minimum(low, before))
    wide_high = np.where(left, np.maximum(high, np.append(high[1:], FAR)), high)
    low = np.where(joined, np.minimum(low, np.append(low[1:], FAR)), wide_low)
    return names[kept], starts[first][kept], low[kept], wide_high[kept]


class Parsed:
    """The words of some documents as hashes, one document after the other, with the anchor that each window picks."""

    def __init__(self, documents: list[np.ndarray], window: int):
        sizes = np.array([len(d) for d in documents])
        borders = mix(np.arange(1, len(documents) + 1, dtype=np.uint64))  # one after each document, all different
        words = np.concatenate([x for d, b in zip(documents, borders) for x in (d, [b])]).astype(np.uint64)
        begins, count = np.cumsum(sizes + 1) - sizes - 1, np.maximum(0, sizes - window + 1)
        self.window, self.owner = window, np.repeat(np.arange(len(documents)), count)
        self.starts = np.arange(count.sum()) + np.repeat(begins - np.cumsum(count) + count, count)
        self.begins, self.sizes = begins, sizes
        power, self.back = powers(len(words) + 1)
        self.sums = np.append(np.uint64(0), np.cumsum(words * power[:-1]))
        at = np.arange(len(words))
        levels = [(words, at, at, at + 1)]
        for turn in range(ROUNDS):
            levels.append(recompressed(words, levels[-1], turn + 1))
        self.anchors, todo = np.zeros(len(self.starts), np.uint64), np.arange(len(self.starts))
        for names, begin, low, high in reversed(levels):
            start = self.starts[todo]
            symbol = np.searchsorted(begin, start)
            # a random rank from the name, then the place: the least one is the same in equal windows
            rank = np.append(mix(names) & ~PLACE | np.arange(len(names), dtype=np.uint64), np.full(window, NONE))
            low, high = np.append(low, np.full(window, -FAR)), np.append(high, np.full(window, FAR))
            best, end = np.full(len(todo), NONE), start + window
            for k in range(window):
                at = symbol + k
                inside = (low[at] >= start) & (high[at] <= end)
                best = np.minimum(best, np.where(inside, rank[at], NONE))
                if k % 4 == 3 and (begin[np.minimum(at, len(begin) - 1)] >= end).all():
                    break
            got = best != NONE
            best = (best[got] & PLACE).astype(np.int64)
            self.anchors[todo[got]] = self.passage(low[best], high[best])
            todo = todo[~got]

    def passage(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from ``start`` to ``end``, the same wherever they stand."""
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))

    def zones(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, anchor, hash of all words of the neighbouring windows that picked it)."""
        if not len(self.anchors):  # no text has a whole window
            return self.owner, self.anchors, self.anchors
        new = (self.anchors[1:] != self.anchors[:-1]) | (self.owner[1:] != self.owner[:-1])
        first = np.flatnonzero(np.append(True, new))
        last = np.append(first[1:], len(self.anchors)) - 1
        return self.owner[first], self.anchors[first], self.passage(self.starts[first], self.starts[last] + self.window)


def _hashes_of(documents: DataFrame, window: int, what: str, schema: str) -> DataFrame:
    """Rows of doc_id and hashes, made from whole texts: the ``zones`` of all anchors, or the ``windows`` of the wanted."""

    def parsed(batches):
        for pack in packs(batches, "doc_id", "text", *(["anchors"] if what == "windows" else [])):
            p = Parsed(word_hashes([row[1] for row in pack]), window)
            ids = np.array([row[0] for row in pack], np.int64)
            if what == "zones":
                owner, *hashes = p.zones()
            else:
                chosen = np.zeros(len(p.anchors), bool)
                for k, row in enumerate(pack):
                    a, b = np.searchsorted(p.owner, [k, k + 1])
                    chosen[a:b] = np.isin(p.anchors[a:b], np.array(row[2], np.int64).view(np.uint64))
                owner, hashes = p.owner[chosen], [p.passage(p.starts[chosen], p.starts[chosen] + window)]
            for at in range(0, len(owner), 1 << 16):
                part = slice(at, at + (1 << 16))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[owner[part]], *(h[part].view(np.int64) for h in hashes))],
                                                 names=["doc_id", "first", "second"][:len(hashes) + 1])

    return documents.mapInArrow(parsed, schema)


def _owners(found: DataFrame, *more) -> DataFrame:
    """The least document that has each hash, for hashes that several have."""
    return found.groupBy("first").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), *more) \
        .filter("least < most").drop("most")


def _shared_anchors(texts: DataFrame, window: int, scratch: Scratch) -> DataFrame:
    """(doc_id, first, settled): anchors of a document that another has too.

    Settled ones also have the same words around them everywhere, and an owner with a smaller id. Owners
    are stored before the join, so that it can split the rows of an anchor that very many documents have.
    """
    anchors = scratch.keep("anchors", _hashes_of(texts, window, "zones", "doc_id long, first long, second long"))
    owners = scratch.keep("owners", _owners(anchors, (F.min("second") == F.max("second")).alias("settled")))
    scratch.drop()
    return scratch.keep("shared", anchors.select("doc_id", "first").join(owners, "first")
                        .filter("not settled or doc_id > least").select("doc_id", "first", "settled"))


def _repeated_windows(texts: DataFrame, found: DataFrame, window: int, scratch: Scratch) -> DataFrame:
    """(doc_id, first): where the words around an anchor differ, the windows that an earlier document has too."""
    wanted = found.filter("not settled").groupBy("doc_id").agg(F.collect_set("first").alias("anchors"))
    windows = scratch.keep("windows", _hashes_of(texts.join(wanted, "doc_id"), window, "windows", "doc_id long, first long"))
    owners = scratch.keep("firsts", _owners(windows))
    return scratch.keep("repeated", windows.join(owners, "first").filter("doc_id > least").select("doc_id", "first"))


def _repeats(documents: DataFrame, window: int) -> DataFrame:
    """(doc_id, first): the anchors and windows of a document that a document with a smaller id has too."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    scratch = Scratch(documents.sparkSession, "repeats")
    found = _shared_anchors(texts, window, scratch)
    scratch.drop("anchors", "owners")
    repeated = _repeated_windows(texts, found, window, scratch)
    scratch.drop("windows", "firsts")
    return found.filter("settled").select("doc_id", "first").unionByName(repeated)


def without_repeats(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove each word covered by ``window`` words in a row that also start in a document with a smaller id.

    Returns the whole input row as the struct ``row``, with n_words, n_removed and kept, the words
    left, joined by one space. All windows are judged on the input. Null and empty texts have no words
    and keep an empty text. Rows without doc_id are returned whole; rows that repeat a doc_id are one
    document and never repeat each other.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    repeats = _repeats(documents, window).groupBy("doc_id").agg(F.collect_set("first").alias("repeats"))
    joined = rows.join(repeats, "doc_id", "left").select("row", F.col("row.text").alias("text"), "repeats")

    def kept(batches):
        for batch in batches:
            at = 0
            for pack in packs([batch], "repeats", "text"):
                marked = [k for k, (repeats, _) in enumerate(pack) if repeats]
                parsed = Parsed(word_hashes([pack[k][1] for k in marked]), window) if marked else None
                out = []
                for k, (repeats, text) in enumerate(pack):
                    words = text.split()
                    total = len(words)
                    if repeats:
                        one = marked.index(k)
                        a, b = np.searchsorted(parsed.owner, [one, one + 1])
                        known, starts = np.array(repeats, np.int64).view(np.uint64), parsed.starts[a:b]
                        hit = starts[np.isin(parsed.anchors[a:b], known)
                                     | np.isin(parsed.passage(starts, starts + window), known)] - parsed.begins[one]
                        depth = np.bincount(hit, minlength=total + 1) - np.bincount(hit + window, minlength=total + 1)
                        words = [w for w, d in zip(words, np.cumsum(depth).tolist()) if not d]
                    out.append((total, total - len(words), b" ".join(words).decode()))
                part = batch.slice(at, len(pack))
                at += len(pack)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string())))],
                    names=["row", "n_words", "n_removed", "kept"])

    schema = T.StructType([rows.schema["row"]]).add("n_words", "long").add("n_removed", "long").add("kept", "string")
    return joined.mapInArrow(kept, schema)


def shortened(documents: DataFrame, window: int = 13) -> DataFrame:
    """``documents`` with the repeats taken out of their texts; a text without any stays as it is."""
    found = without_repeats(documents, window)
    changed = F.col("n_removed") > 0
    new = {"text": F.when(changed, F.col("kept")).otherwise(F.col("row.text")),
           "n_chars": F.when(changed, F.length("kept")).otherwise(F.col("row.n_chars")) if "n_chars" in documents.columns else None}
    return found.select(*((new[c] if c in new else F.col("row").getField(c)).cast(t).alias(c) for c, t in documents.dtypes))
