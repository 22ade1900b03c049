"""VCF parsing and rule-based assessment on small hand-built requests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from allelix.operators import assessment
from allelix.sources.vcf import parse_vcf_requests

HEADER = "##fileformat=VCFv4.2\n#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\n"
SAMPLE = HEADER + (
    "1\t1000\t.\tA\tT\t100\tPASS\tGENE=CYP2C9;IMPACT=HIGH\n"
    "1\t2000\t.\tG\tC\t100\tPASS\tGENE=VKORC1;IMPACT=MODERATE\n"
    "1\t3000\t.\tT\tA\t100\tPASS\tGENE=SLCO1B1;IMPACT=LOW\n")

SCHEMA = "request_id long, user_id string, drug_name string, vcf_content string, created_at timestamp"


def requests(spark, rows):
    ts = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, u, d, c, ts) for i, u, d, c in rows], SCHEMA)


def test_sample_vcf_basic_results(spark):
    df = requests(spark, [(1, "u1", "Warfarin", SAMPLE), (2, "u1", "Simvastatin", SAMPLE),
                          (3, None, "Clopidogrel", SAMPLE), (4, None, "warfarin", SAMPLE)])
    got = {r.request_id: r for r in assessment.assess_requests(df).collect()}
    w = got[1]
    assert (w.variant_count, w.high_risk_variants) == (2, 1)
    assert w.risk_score == Decimal("0.5200") and w.risk_level == "MODERATE" and w.confidence == Decimal("0.6400")
    assert w.alternative_drug == "Apixaban" and w.alternative_confidence == Decimal("0.7500")
    s = got[2]
    assert (s.variant_count, s.risk_score, s.risk_level, s.confidence) == (1, Decimal("0.3100"), "LOW", Decimal("0.6200"))
    assert s.alternative_drug is None
    for rid in (3, 4):
        r = got[rid]
        assert (r.variant_count, r.risk_score, r.risk_level, r.confidence) == (0, Decimal("0.1000"), "LOW",
                                                                                Decimal("0.5000"))


def test_line_rules(spark):
    # made-up VCF text with deliberately broken lines for the test
    text = HEADER + "\n".join([
        "",
        "   ",
        "1\t5\t.\tA\tT\t1\tPASS",                                   # seven fields: skipped
        "1\t10\t.\tA\tA,T\t1\tPASS\tGENE=a;Gene=b",                  # multi-allelic, Gene= wins
        "1\t11\t.\tA\tT\t1\tPASS\tGENE=;IMPACT=HIGH",                # empty value keeps the rest
        "1\tabc\t.\tA\tT\t1\tPASS\tGENE=CYP2C9",                     # bad position: rejected
        "2\t12\t.\tC\tG\t1\tPASS\tSNPEFF_IMPACT=LOW;CLIN_SIG=benign\r",  # CRLF, substring key match
        "2\t13\t.\tC\tG\t1\tPASS\t.\tGT\t0/1",                        # sample columns ignored
    ]) + "\n"
    df = requests(spark, [(7, "u", "Warfarin", text)])
    variants, rejects = parse_vcf_requests(df)
    v = {r.line_no: r for r in variants.collect()}
    assert sorted(v) == [6, 7, 9, 10]
    assert v[6].alternate_allele == "A,T" and v[6].gene == "b"
    assert v[7].gene == ";IMPACT=HIGH" and v[7].impact == "HIGH"
    assert v[9].impact == "LOW" and v[9].clinical_significance == "benign"
    assert v[10].gene is None and v[10].drug_interactions is None
    r = rejects.collect()
    assert [(x.line_no, x.text.split("\t")[1]) for x in r] == [(8, "abc")]


def test_relevance_and_unmapped_drugs(spark):
    text = HEADER + (
        "1\t1\t.\tA\tT\t1\tPASS\tGene=cyp2c9x;Drug=warfarin\n"       # gene and drug both match: kept once
        "1\t2\t.\tA\tT\t1\tPASS\tDrug=Tamoxifen\n"
        "1\t3\t.\tA\tT\t1\tPASS\tGENE=TPMT\n")
    df = requests(spark, [(1, "u", "Warfarin", text), (2, "u", "Tamoxifen", text), (3, "u", " Warfarin ", text)])
    rel = assessment.relevant_variants(df).collect()
    assert [(r.request_id, r.line_no) for r in rel] == [(1, 3)]


@pytest.mark.parametrize("n,h,basic,enhanced,conf_b,conf_e", [
    (10, 0, "0.4000", "0.4000", "0.8000", "0.8000"),
    (20, 1, "0.7000", "0.7000", "0.9500", "0.9000"),
    (50, 0, "0.6000", "0.8000", "0.9500", "0.9000"),
    (0, 0, "0.1000", "0.1000", "0.5000", "0.5000"),
])
def test_score_thresholds(spark, n, h, basic, enhanced, conf_b, conf_e):
    row = spark.range(1).select(F.lit(n).alias("n"), F.lit(h).alias("h"))
    r = row.select(assessment.rule_score(F.col("n"), F.col("h"), "basic").alias("b"),
                   assessment.rule_score(F.col("n"), F.col("h"), "enhanced").alias("e"),
                   assessment.rule_confidence(F.col("n"), "basic").alias("cb"),
                   assessment.rule_confidence(F.col("n"), "enhanced").alias("ce")).first()
    assert (r.b, r.e, r.cb, r.ce) == tuple(Decimal(x) for x in (basic, enhanced, conf_b, conf_e))


def test_invalid_requests_and_anonymous_ids(spark):
    df = requests(spark, [(1, None, "Warfarin", SAMPLE), (2, "u", "", SAMPLE), (3, "u", None, None),
                          (4, "u", "Codeine", ""), (5, "u", "Codeine", " ")])
    got = {r.request_id: r for r in assessment.normalize_requests(df).collect()}
    assert got[1].valid and got[1].user_id.startswith("anonymous-") and len(got[1].user_id) == len("anonymous-") + 8
    assert (got[2].valid, got[2].reason) == (False, "missing drug")
    assert got[3].reason == "missing drug"
    assert (got[4].valid, got[4].reason) == (False, "missing content")
    assert got[5].valid
    again = {r.request_id: r.user_id for r in assessment.normalize_requests(df.repartition(3)).collect()}
    assert again[1] == got[1].user_id


def test_gene_evidence_order_and_fallback(spark):
    text = HEADER + (
        "1\t1\t.\tA\tT\t1\tPASS\tGENE=VKORC1\n"
        "1\t2\t.\tA\tT\t1\tPASS\tGENE=CYP2C9\n"
        "1\t3\t.\tA\tT\t1\tPASS\tGENE=VKORC1\n")
    df = requests(spark, [(1, "u", "Warfarin", text), (2, "u", "Codeine", text)])
    ev = {r.request_id: r.evidence for r in assessment.gene_evidence(df).collect()}
    assert ev[1] == ("Detected variants in genes: VKORC1, CYP2C9. These may affect Warfarin metabolism and "
                     "response.")
    assert ev[2] == "No specific genetic variants detected for Codeine. Standard dosing recommended."


def test_vcf_files_parse_like_vcf_text(spark):
    import os

    from allelix.session import fresh_dir
    from allelix.sources.vcf import read_vcf_files

    folder = fresh_dir(spark, "test_vcf_files")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local)
    with open(os.path.join(local, "upl-a.vcf"), "w", newline="") as fh:
        fh.write(SAMPLE.replace("\n", "\r\n") + "1\tabc\t.\tA\tT\t1\tPASS\tGENE=X\n")
    variants, rejects = read_vcf_files(spark, local)
    got = sorted((r.upload_id, r.position, r.gene, r.impact) for r in variants.collect())
    assert got == [("upl-a", 1000, "CYP2C9", "HIGH"), ("upl-a", 2000, "VKORC1", "MODERATE"),
                   ("upl-a", 3000, "SLCO1B1", "LOW")]
    assert rejects.count() == 1
