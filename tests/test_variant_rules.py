"""Batch ETL rules on the two single-row cases of the original job's unit tests, plus null handling."""

from __future__ import annotations

from allelix.operators.variants import annotate_variants, variant_alternatives

VARIANT_SCHEMA = ("chromosome string, position int, reference_allele string, alternate_allele string, gene string, "
                  "impact string, clinical_significance string, drug_interactions string")


def test_annotate_single_variant(spark):
    df = spark.createDataFrame([("chr1", 1000, "A", "T", "GENE1", "HIGH", "pathogenic", "drug1")], VARIANT_SCHEMA)
    out = annotate_variants(df).collect()
    assert len(out) == 1 and out[0].variant_id == "chr1_1000" and out[0].risk_score == 0.9


def test_alternative_for_pathogenic_variant(spark):
    df = spark.createDataFrame([("GENE1", "drug1", "pathogenic", 0.9)],
                               "gene string, drug_interactions string, clinical_significance string, risk_score double")
    out = variant_alternatives(df).collect()
    assert len(out) == 1 and out[0].alternative_drug == "Alternative_1"


def test_alternative_rules_and_nulls(spark):
    rows = [("c", 1, "A", "T", None, "HIGH", "benign", "x"),        # null gene: reason null
            ("c", 2, "A", "T", "G", "high", "Pathogenic", "y"),     # lower-case impact scores 0.1
            ("c", 3, "A", "T", "G", "LOW", None, ""),               # empty interactions kept
            ("c", 4, "A", "T", "G", "HIGH", None, None)]            # no interactions: no row
    df = spark.createDataFrame(rows, VARIANT_SCHEMA)
    out = {r.confidence_score if r.drug_interactions != "" else -1: r for r in variant_alternatives(df).collect()}
    assert len(out) == 3
    assert out[0.9].alternative_drug == "Alternative_2" and out[0.9].reason is None
    assert out[0.1].alternative_drug == "Standard_Treatment" and out[0.1].reason == "Based on variant in G with Pathogenic"
    assert out[-1].risk_score == 0.3 and out[-1].reason is None
