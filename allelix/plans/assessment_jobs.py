"""Assessment jobs over the submitted requests of a warehouse folder.

Jobs that must keep what they set aside (invalid requests, unparseable VCF
lines) write it below ``out_dir`` before returning their lazy result; by
default ``out_dir`` is a fresh folder below the cluster's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allelix.operators import assessment as ops
from allelix.operators import knowledge
from allelix.session import fresh_dir
from allelix.sources.tables import Tables, spread
from allelix.sources.vcf import NOT_AN_INTEGER, VARIANT_FIELDS, data_lines


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return spread(Tables(spark, folder).assessment_requests)


def _write_quarantine(normalized: DataFrame, out_dir: str) -> None:
    """Invalid requests with their reason, as Parquet."""
    (normalized.where(~F.col("valid")).select("request_id", "user_id", "drug_name", "reason", "created_at")
     .write.parquet(f"{out_dir}/quarantine"))


def _parsed_once(spark: SparkSession, folder: str, out_dir: str | None, purpose: str) -> DataFrame:
    """Line counts of the valid requests, stored; invalid requests and rejected lines are set aside.

    Each text is read and parsed once; all outputs come from the narrow rows stored then.
    """
    out_dir = out_dir or fresh_dir(spark, purpose)
    ops.parsed_requests(_requests(spark, folder)).write.parquet(f"{out_dir}/parsed_requests")
    parsed = spark.read.parquet(f"{out_dir}/parsed_requests")
    _write_quarantine(parsed, out_dir)
    (parsed.select("request_id", F.explode("rejected").alias("l"))
     .select("request_id", "l.line_no", "l.text", F.lit(NOT_AN_INTEGER).alias("reason"))
     .write.parquet(f"{out_dir}/rejected_lines"))
    return parsed.where("valid")


def normalize_requests(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    normalized = ops.normalize_requests(Tables(spark, folder).assessment_requests)
    _write_quarantine(normalized, out_dir or fresh_dir(spark, "normalize_requests"))
    return normalized


def parse_vcf_requests(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Accepted lines of all texts; the same pass stores rejected ones, marked by ``accepted``, in ``lines``."""
    out_dir = out_dir or fresh_dir(spark, "parse_vcf_requests")
    data_lines(_requests(spark, folder)).write.parquet(f"{out_dir}/lines")
    return spark.read.parquet(f"{out_dir}/lines").where("accepted").select("request_id", "line_no", *VARIANT_FIELDS)


def relevant_variants(spark: SparkSession, folder: str) -> DataFrame:
    return ops.relevant_variants(_requests(spark, folder))


def assess_requests(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return ops.basic_assessments(_parsed_once(spark, folder, out_dir, "assess_requests"))


def assess_requests_enhanced(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return ops.enhanced_assessments(_parsed_once(spark, folder, out_dir, "assess_requests_enhanced"))


def assess_requests_by_knowledge(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Requests assessed by all genes that the knowledge table links to their drug; texts are parsed once and stored."""
    path = f"{out_dir or fresh_dir(spark, 'assess_requests_by_knowledge')}/parsed_lines"
    knowledge.requests_with_lines(_requests(spark, folder)).write.parquet(path)
    return knowledge.assess_by_knowledge(spark.read.parquet(path), Tables(spark, folder).gene_drug_knowledge)


def drug_panel_per_request(spark: SparkSession, folder: str) -> DataFrame:
    return ops.drug_panel(_requests(spark, folder))


def drug_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    return ops.drug_risk_report(_requests(spark, folder))


def run_features(spark: SparkSession, folder: str) -> DataFrame:
    return ops.run_features(_requests(spark, folder))


def count_evidence(spark: SparkSession, folder: str) -> DataFrame:
    return ops.count_evidence(_requests(spark, folder))


def gene_evidence(spark: SparkSession, folder: str) -> DataFrame:
    return ops.gene_evidence(_requests(spark, folder))


def recommendation_text(spark: SparkSession, folder: str) -> DataFrame:
    return ops.recommendation_text(_requests(spark, folder))
