"""Vector searches and the filter audit against brute force, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter
from itertools import permutations
from math import factorial

import numpy as np
import pytest
from pyspark.sql import functions as F

from allelix.llm import filter_audit, hard_negatives, neighbours, shards

VECTORS = "vec_id long, embedding array<float>, label int, score int"
ODD = [(9001, None, 1, 0), (9002, [], 1, 0), (9003, [0.0] * 8, 1, 0), (9004, [None] + [1.0] * 7, 1, 0),
       (9005, [float("nan")] + [1.0] * 7, 1, 0), (9006, [float("inf")] + [1.0] * 7, 1, 0), (None, [1.0] * 8, 1, 0), (9000, [1.0, 2.0], 1, 0)]


def vectors(spark, seed=1):
    """Clusters of points, one vector that a third of the rows share, a repeated row and odd ones."""
    draw = np.random.default_rng(seed)
    points = np.round(draw.normal(size=(12, 8))[draw.integers(0, 12, 1500)] + draw.normal(size=(1500, 8)) / 3, 3)
    points[::3] = points[0]
    rows = [(i, p.tolist(), int(draw.integers(0, 4)), 0) for i, p in enumerate(points)]
    return spark.createDataFrame([*rows, rows[200], *ODD], VECTORS)


@pytest.mark.parametrize("count", [1, 3])
def test_nearest_vectors(spark, monkeypatch, count):
    monkeypatch.setattr(neighbours, "shard_count", lambda rows: count)
    frame = vectors(spark)
    found = {}
    for r in neighbours.nearest_vectors(frame, F.col("vec_id") % 100 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    good = {r.vec_id: np.array(r.embedding) for r in frame.collect() if r.vec_id is not None and r.vec_id < 9000}
    assert set(found) == set(range(0, 1500, 100))
    hits = 0
    for query, rows in found.items():
        true = sorted((float(np.sqrt(np.square(v - good[query]).sum())), i) for i, v in good.items() if i != query)[:10]
        assert [r for r, _, _ in sorted(rows)] == list(range(1, 11))
        assert [(s, i) for _, i, s in sorted(rows)] == sorted((s, i) for _, i, s in rows)
        assert all(np.isclose(s, np.sqrt(np.square(good[i] - good[query]).sum())) for _, i, s in rows)
        hits += len({i for _, i in true} & {i for _, i, _ in rows})
    assert hits >= 0.95 * 10 * len(found)


def test_few_or_no_vectors(spark):
    near = lambda rows: [tuple(r) for r in neighbours.nearest_vectors(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 100 == 0).collect()]
    assert near([]) == [] and near([(0, [1.0, 2.0], 1, 0)]) == []
    assert near([(0, [1.0, 2.0], 1, 0), (5, [1.0, 5.0], 1, 0)]) == [(0, 1, 5, 3.0)]
    mine = lambda rows: hard_negatives.mine_negatives(spark.createDataFrame(rows, "vec_id long, label int, vector array<long>"), F.lit(True)).count()
    assert mine([]) == 0 and mine([(1, 1, [4])]) == 0


@pytest.mark.parametrize("count", [1, 3])
def test_hard_negatives(spark, monkeypatch, count):
    monkeypatch.setattr(hard_negatives, "shard_count", lambda rows: count)
    frame = vectors(spark, 2).filter(shards.usable("embedding")) \
        .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    rows = {r.vec_id: (r.label, np.array(r.vector)) for r in frame.collect() if r.vec_id is not None and r.vec_id < 9000}
    expected = set()
    for anchor in range(0, 1500, 100):
        label, own = rows[anchor]
        scored = sorted((-int(v @ own), i, l) for i, (l, v) in rows.items() if i != anchor)
        for positive, i, _ in [x for x in scored if x[2] == label][:5]:
            inside = [x for x in scored if x[2] != label and 30 * -positive <= 100 * -x[0] <= 90 * -positive][:10]
            expected |= {(anchor, i, k + 1, n, -positive, -s) for k, (s, n, _) in enumerate(inside)}
    found = [tuple(r) for r in hard_negatives.mine_negatives(frame, F.col("vec_id") % 100 == 0).collect()]
    assert len(found) == len(expected) > 500 and set(found) == expected


@pytest.mark.parametrize("size", [300, 1 << 29])
def test_index_goes_over_the_rows_once(monkeypatch, size):
    draw = np.random.default_rng(4)
    rows = (draw.normal(size=(20, 20))[draw.integers(0, 20, 3000)] * size + draw.normal(size=(3000, 20)) * size / 3).astype(np.int64) // 4
    rows[::5], rows[7] = rows[0], 0
    ids, labels, asking = draw.permutation(3000), draw.integers(0, 3, 3000), np.arange(0, 3000, 30)
    index, visits, one_pass = hard_negatives.Index(ids, labels, rows), [], hard_negatives.Lists.reaching
    monkeypatch.setattr(hard_negatives.Lists, "reaching", lambda self, queries, least: visits.append(len(self.values) * len(queries)) or one_pass(self, queries, least))

    def best(query, fits, most):
        return sorted(((int(i), int(s)) for i, s in zip(ids[fits], rows[fits] @ query)), key=lambda x: (-x[1], x[0]))[:most]

    found = list(index.positives(ids[asking], rows[asking], 5))
    assert found == [best(rows[k], np.arange(3000) != k, 5) for k in asking]
    windows = [[(-(-30 * s // 100), 90 * s // 100) for _, s in x] + [(1, 0)] for x in found]
    for k, row, negatives in zip(asking, windows, index.negatives(labels[asking], rows[asking], windows, 10)):
        scores = rows @ rows[k]
        assert negatives == [best(rows[k], (labels != labels[k]) & (scores >= low) & (scores <= high), 10) for low, high in row]
    assert sum(visits) == 2 * len(rows) * len(asking)


def test_filter_audit(spark):
    draw = np.random.default_rng(3)
    text = lambda: " ".join([*(f"w{x}" for x in draw.integers(0, draw.choice([60, 4000]), draw.choice([50, 130]))), *(["#"] if draw.random() < .3 else []),
                             *(["LOUD"] * 30 if draw.random() < .3 else [])])
    texts = [text() for _ in range(150)]
    texts += texts[:60] + texts[:20] * 3 + [None, "", " \t ", "One"]
    rows = [(i, t, [None, "en", "de"][i % 3], 0) for i, t in enumerate(texts)]
    marks = {i: (i % 2, int(i % 5 == 0)) for i in range(0, len(texts), 3)}
    frame = spark.createDataFrame([*rows, rows[7], (None, "x", "en", 0)], "doc_id long, text string, lang string, step int")
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] + [(99999, 1, 1), (4, None, None)], "doc_id long, quality int, toxic int")

    seen, fails, parts = set(), {}, {}
    for i, t, lang, _ in rows:
        words, t = (t or "").split(), t or ""
        fails[i] = {n for n, bad in (("A", len(words) < 100), ("B", 100 * len(set(words)) < 80 * len(words)),
                                     ("C", 100 * sum("A" <= c <= "Z" for c in t) > 10 * len(t)), ("D", any(c in "#$%&*|" for c in t)), ("E", t in seen)) if bad}
        seen.add(t)
        parts.setdefault(lang or "", []).append(i)
    expected, shapley = {}, Counter()
    for part, ids in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, name in enumerate(order, 1):
                failing = {i for i in ids if name in fails[i]}
                gone = left & failing
                left -= gone
                shapley[part, name] += len(gone)
                expected[part, order, step] = (len(left), len(gone), len(failing) - len(gone), sum(fails[i] == {name} for i in ids),
                                               sum(marks.get(i, (0, 0))[0] for i in gone), sum(marks.get(i, (0, 0))[1] for i in gone))
    found = filter_audit.audit_filters(frame, labels).collect()
    assert len(found) == len(expected) == 3 * factorial(5) * 5
    for r in found:
        assert tuple(r)[3:9] == expected[r.part, r.filter_order, r.step]
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]
    assert filter_audit.audit_filters(frame.limit(0), labels).count() == 0
