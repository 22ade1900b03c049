"""Tables that are replaced in one step, numbered lines of VCF files, the quarantine stream and enhanced scoring."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from allelix.operators.assessment import assess_requests
from allelix.plans import model_jobs
from allelix.session import fresh_dir
from allelix.sources import vcf
from allelix.sources.vcf import numbered_lines

RUNS = ("run_id long, user_id string, drug_name string, risk_score decimal(5,4), risk_level string, "
        "explanation string, created_at timestamp, updated_at timestamp")
NOW = dt.datetime(2025, 1, 1)


def land(folder, name, text):
    (folder / "landing").mkdir(exist_ok=True)
    (folder / "landing" / name).write_bytes(text.encode())


def test_lines_are_numbered_across_splits(spark, tmp_path):
    lines = [("" if k % 7 == 0 else f"{k} " + "x" * (k % 90)) + ("\r" if k % 5 == 0 else "") for k in range(1, 4001)]
    land(tmp_path, "a.vcf", "\n".join(lines))
    land(tmp_path, "b.vcf", "one\rstill one\n\nthree\n")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key, value in zip(before, ("9000b", "100b")):
            spark.conf.set(key, value)
        found = numbered_lines(spark, f"file:{tmp_path}/landing/*.vcf")
        assert found.rdd.getNumPartitions() > 5
        rows = {(r.file_name, r.line_no): r.text for r in found.collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert rows == {("a.vcf", k): x.removesuffix("\r") for k, x in enumerate(lines, 1)} | {
        ("b.vcf", 1): "one\rstill one", ("b.vcf", 2): "", ("b.vcf", 3): "three"}


def test_rejected_lines_need_no_info_fields(spark):
    """Made-up texts: null, empty and repeated ones, blank, short and comment lines, and positions of many kinds."""
    line = "chr1\t{}\t.\tA\tT\t.\t.\tGENE=CYP2C9"
    positions = ["5", "x", "", " 7 ", "2147483648", "-1", "1.5"]
    text = "\n".join(["#" + line.format("x"), " \t\t\t\t\t\t\t\t", "chr1\tx", *map(line.format, positions), line.format("y") + "\r", "\r", ""])
    requests = spark.createDataFrame([(1, text), (1, text), (2, None), (3, ""), (None, line.format("z"))], "request_id long, vcf_content string")
    variants, rejects = vcf.parse_vcf_requests(requests)
    parsed = requests.select("request_id", F.explode(vcf.vcf_line_array()).alias("l")).where("l.position is null")
    found = sorted(map(str, rejects.select("request_id", "line_no", "text").collect()))
    assert found == sorted(map(str, parsed.select("request_id", "l.line_no", "l.text").collect())) and len(found) > 9
    parses_genes = lambda df: "GENE=" in df._jdf.queryExecution().optimizedPlan().toString()
    assert parses_genes(variants) and not parses_genes(rejects)


def test_enhanced_model_scores_from_its_path_alone(spark, small, odd):
    path = fresh_dir(spark, "test_enhanced")
    model_jobs.train_enhanced(spark, small, path, ["logistic"])
    model_jobs._enhanced.clear()
    rows = model_jobs.score_with_enhanced(spark, odd, path).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/prescriptions.parquet").count()
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in rows)
    with pytest.raises(Exception, match="nowhere"):
        model_jobs.score_with_enhanced(spark, odd, f"{path}/nowhere")
