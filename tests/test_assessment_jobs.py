"""Assessment jobs over a folder of requests made up here: results and everything that is set aside."""

from __future__ import annotations

import datetime as dt

import pytest

from allelix.plans import assessment_jobs
from allelix.session import fresh_dir

GOOD = "1\t10\t.\tA\tT\t.\t.\tGene=CYP2C9;IMPACT=HIGH"
BAD = "1\tten\t.\tA\tT\t.\t.\tGene=CYP2C9"
OTHER = "2\t20\t.\tA\tT\t.\t.\tGene=BRCA1"


@pytest.fixture(scope="module")
def folder(spark):
    path, t = fresh_dir(spark, "test_requests"), dt.datetime(2025, 1, 1)
    rows = [(1, None, "Warfarin", f"#head\n{GOOD}\r\n{BAD}\n{OTHER}", t), (2, "b", "", GOOD, t), (3, "c", "Codeine", None, t),
            (4, "d", "Codeine", BAD, t), (5, "e", None, BAD, t)]
    spark.createDataFrame(rows, "request_id long, user_id string, drug_name string, vcf_content string, created_at timestamp"
                          ).write.parquet(f"{path}/assessment_requests.parquet")
    return path


@pytest.mark.parametrize("job", [assessment_jobs.assess_requests, assessment_jobs.assess_requests_enhanced])
def test_assessments_and_what_is_set_aside(spark, folder, job):
    out = fresh_dir(spark, "test_assess")
    got = {r.request_id: (r.variant_count, r.high_risk_variants, float(r.risk_score)) for r in job(spark, folder, out).collect()}
    assert got == {1: (1, 1, 0.51), 4: (0, 0, 0.1)}
    refused = {r.request_id: r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert refused == {2: "missing drug", 3: "missing content", 5: "missing drug"}
    rejected = {(r.request_id, r.line_no, r.text) for r in spark.read.parquet(f"{out}/rejected_lines").collect()}
    assert rejected == {(1, 3, BAD), (4, 1, BAD)}


def test_parsed_lines_are_stored_with_the_rejected_ones(spark, folder):
    out = fresh_dir(spark, "test_parse")
    got = assessment_jobs.parse_vcf_requests(spark, folder, out)
    assert {(r.request_id, r.line_no, r.gene) for r in got.collect()} == {(1, 2, "CYP2C9"), (1, 4, "BRCA1"), (2, 1, "CYP2C9")}
    rejected = spark.read.parquet(f"{out}/lines").where("not accepted")
    assert {(r.request_id, r.line_no, r.text) for r in rejected.collect()} == {(1, 3, BAD), (4, 1, BAD), (5, 1, BAD)}
