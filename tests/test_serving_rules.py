"""Serving-feature rules, exact splits, evaluation and reports on hand-built rows."""

from __future__ import annotations

import random

import pytest

from allelix.ml.evaluation import classification_report, exact_auc
from allelix.operators import serving

FEATURES = ", ".join(f"{c} {'double' if c in ('risk_score', 'drug_risk_ratio', 'variant_density') else 'int'}"
                     for c in serving.SERVING_FEATURES)


def test_bands_at_boundaries(spark):
    df = spark.createDataFrame([(p,) for p in (0.2, 0.4, 0.5, 0.6, 0.8)], "p double")
    got = [r.confidence_band for r in serving.probability_bands(df, "p").orderBy("p").collect()]
    assert got == ["HIGH", "MEDIUM", "LOW", "MEDIUM", "HIGH"]


def test_validation_defaults_and_reasons(spark):
    rows = [(1, *([None] * 10)), (2, -1, 0, 1.35, 0.0, 0.0, 0, 0, 0, 0, -2)]
    df = spark.createDataFrame(rows, "row_id long, " + FEATURES)
    got = {r.row_id: r for r in serving.validate_features(df).collect()}
    assert got[1].valid and got[1].risk_score == 0.5 and got[1].reasons == []
    assert got[2].reasons == ["variant_count", "risk_score", "high_significance_interactions"]


def test_all_zero_features_give_high_confidence(spark):
    zeros = [0.0 if c in ("risk_score", "drug_risk_ratio", "variant_density") else 0 for c in serving.SERVING_FEATURES]
    df = spark.createDataFrame([(1, *zeros)], "row_id long, " + FEATURES)
    r = serving.heuristic_scores(df).first()
    assert r.confidence == "HIGH" and r.agreement and r.class_a == 0


def test_stratified_split_counts_and_partition_independence(spark):
    rows = [(i, 1 if i % 4 == 0 else 0) for i in range(1, 1003)]
    df = spark.createDataFrame(rows, "row_id long, label int")
    a = {r.row_id: r.split for r in serving.stratified_split(df).collect()}
    b = {r.row_id: r.split for r in serving.stratified_split(df.repartition(7)).collect()}
    assert a == b
    for label in (0, 1):
        m = sum(1 for i, y in rows if y == label)
        test = sum(1 for i, y in rows if y == label and a[i] == "test")
        assert test == int(0.2 * m + 0.5)


def test_folds_are_balanced(spark):
    df = spark.createDataFrame([(i, i % 3 == 0 and 1 or 0) for i in range(500)], "row_id long, label int")
    counts = serving.stratified_folds(df, k=5).groupBy("label", "fold").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in counts if r.label == label]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_auc_matches_pairwise_count_with_ties(spark):
    rng = random.Random(5)
    rows = [(rng.choice([0.1, 0.2, 0.3, 0.5, 0.9]), rng.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "p double, y int")
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    brute = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert exact_auc(df, "p", "y") == pytest.approx(brute, abs=1e-9)
    assert exact_auc(df.where("y = 1"), "p", "y") == 0.5


def test_classification_report_against_counts(spark):
    rows = [(1, 1)] * 5 + [(1, 0)] * 3 + [(0, 1)] * 2 + [(0, 0)] * 10
    df = spark.createDataFrame(rows, "label int, prediction int")
    got = {r["class"]: r for r in classification_report(df).collect()}
    assert got["1"].precision == pytest.approx(5 / 7) and got["1"].recall == pytest.approx(5 / 8)
    assert got["0"].support == 12 and got["accuracy"].f1 == pytest.approx(15 / 20)
    assert got["weighted avg"].support == 20
