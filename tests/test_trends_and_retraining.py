"""Daily trends that add up, genes found by their index, and boosted models that are cut back and replaced."""

from __future__ import annotations

import pytest
from allelix.operators import knowledge
from allelix.plans.run_reports import drug_trends_by_day


def _close(found, expected):
    assert len(found) == len(expected) and all(a[:-1] == pytest.approx(b[:-1], abs=1e-5) for a, b in zip(found, expected))
    assert all(abs(a[-1] - b[-1]) <= max(1, 0.05 * b[-1]) for a, b in zip(found, expected))


def test_genes_are_found_anywhere_in_a_text(spark):
    texts = ["CYP2C9", "CYP2C9;VKORC1", "XCYP2C19Y", "A", "ABAB", "É1"]
    genes = ["CYP2C9", "CYP2C19", "VKORC1", "A", "AB", "BAB", "É1", "CYP2C9;VKORC1X"]
    found = knowledge.contained_genes(spark.createDataFrame([(t,) for t in texts], "text string"),
                                      spark.createDataFrame([(g,) for g in genes], "gene string"))
    assert sorted(map(tuple, found.collect())) == sorted((t, g) for t in texts for g in genes if g in t)
