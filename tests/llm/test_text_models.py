"""Learned text operators against plain counts and held-out labels, and odd texts; all rows are made up for the tests."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter
from math import log10

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from allelix.llm import main_text, recompression, suffix_tree, toxicity
from allelix.llm.text import Scratch


def said(draw, n, words="abcdefgh"):
    return " ".join(draw.choice(words) for _ in range(n))


def test_frequent_sequences_and_base_score(spark):
    draw = random.Random(1)
    texts = [said(draw, 60, "abcdefghijklmnop") for _ in range(80)] + [None, "", "A z"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = {i: [w.lower() for w in (t or "").split()] + [""] for i, t in enumerate(texts)}  # an empty word is the end
    taught = {i for i in words if i % 5}
    single = Counter(w for i in taught for w in words[i])
    total, unit = sum(single.values()), sum(single.values()) + len(single) + 1
    for r in suffix_tree.score_texts(frame, F.col("doc_id") % 5 != 0).collect():
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(single[w] > 0 for w in own), total)
        assert np.isclose(r.base_score, sum(log10((single[w] + 1) / unit) for w in own))
    runs = Counter(tuple(x[k:k + n]) for i in taught for x in [[None, *words[i]]] for n in (2, 3, 4) for k in range(len(x) - n + 1))
    found = suffix_tree.frequent_sequences(frame.filter("doc_id % 5 <> 0"), total).collect()
    assert Counter((r.length, r.n) for r in found) == Counter((len(w), n) for w, n in runs.items() if n >= suffix_tree.LEAST)


def test_large_corpora_are_counted_and_scored_in_parts(spark, monkeypatch):
    """No step writes what it needs for the whole corpus at once, and the parts give the same scores."""
    draw, keep, written = random.Random(6), Scratch.keep, {}
    frame = spark.createDataFrame([(i, said(draw, 60, "abcdefghijklmnop")) for i in range(100)], "doc_id long, text string")

    def counted(self, name, df):
        table = keep(self, name, df)
        written[name] = table.count()
        return table

    def scores():
        return [tuple(r) for r in suffix_tree.score_texts(frame, F.col("doc_id") % 5 != 0).orderBy("doc_id").collect()]

    whole = scores()
    monkeypatch.setattr(suffix_tree, "PART_TOKENS", 1000)
    monkeypatch.setattr(Scratch, "keep", counted)
    assert np.allclose(scores(), whole)
    for kind in ("frequent-", "scores-"):
        rows = [n for name, n in written.items() if name.startswith(kind)]
        assert len(rows) == suffix_tree.PARTS and max(rows) < sum(rows) / 2


def test_inflected_insults(spark):
    """Only the beginning of the made-up insult ``snark`` is the same in all toxic texts."""
    draw = random.Random(2)
    ending = lambda: "".join(draw.choice("aeioulmnt") for _ in range(4))
    texts = [". ".join(said(draw, 8) + (" snark" + ending() if k % 4 == 0 and s == 2 else " " + ending() * 2) for s in range(12)) for k in range(400)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int")
    model = toxicity.train(frame, labels, F.col("doc_id") < 200)
    rows = toxicity.score_toxicity(frame.filter("doc_id >= 200"), model).collect()
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in rows]) > 0.97
    assert all("snark" in s for r in rows for s in r.offending)


def test_repeats_in_short_texts_only(spark):
    for texts in (["one two three four five"], [""], [None], [said(random.Random(3), 12)] * 3):
        frame = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long").coalesce(1)
        assert {r.n_removed for r in recompression.without_repeats(frame).collect()} == {0}
    assert [tuple(r) for r in corpus_pipeline.cut_repeats(spark, frame, "").orderBy("doc_id").collect()] == [tuple(r) for r in frame.collect()]


def test_blocks_are_judged_by_their_whole_text():
    start = "word " * 1000
    short, other, longer = main_text.features([(start + end, ("html", "body", "p"), 0.0) for end in ("one.", "two.", "one " * 2000 + "one.")])
    words, size = slice(main_text.PATH, main_text.PATH + main_text.WORDS), -main_text.OTHER
    assert (short[words] != other[words]).any() and (short[words] != longer[words]).any()
    assert short[size] < longer[size]


def test_toxicity_training_holds_only_telling_words(spark):
    """Made-up texts of words that say nothing, but for one."""
    draw = random.Random(4)
    texts = [" ".join(f"w{draw.randrange(50_000)}" for _ in range(4000)) + " snark" * (k % 2) for k in range(200)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).localCheckpoint()
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, toxic int")
    tracemalloc.start()
    try:
        weights, _ = toxicity.train(frame, labels, F.lit(True))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert weights[toxicity.buckets(b"snark")].max() > 0 and np.count_nonzero(weights) < 100
    assert peak < 48 << 20
