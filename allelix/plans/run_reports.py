"""Reports over the stored runs of a warehouse folder.

Each job takes ``(spark, folder)`` where ``folder`` holds the Parquet tables,
reads only the tables it needs and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from allelix.operators import audit
from allelix.operators import runs as ops
from allelix.operators import trends
from allelix.session import fresh_dir
from allelix.sources.tables import Tables


def level_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return ops.level_distribution(Tables(spark, folder).runs)


def community_analytics(spark: SparkSession, folder: str, drug: str | None = None) -> DataFrame:
    return ops.community_analytics(Tables(spark, folder).runs, drug=drug)


def community_reports_by_drug(spark: SparkSession, folder: str) -> DataFrame:
    return ops.community_reports_by_drug(Tables(spark, folder).runs)


def audit_stored_runs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Counts of every consistency check; ``audit_items`` in ``out_dir`` names the violating ids."""
    t = Tables(spark, folder)
    path = f"{out_dir or fresh_dir(spark, 'audit_stored_runs')}/audit_items"
    audit.audit_items(t.runs, t.run_assessments, t.run_alternatives, t.runs_variants).write.parquet(path)
    return audit.audit_report(spark.read.parquet(path))


def user_analytics(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.user_analytics(t.runs, t.assessment_requests)


def drug_summary(spark: SparkSession, folder: str, drug: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return ops.drug_summary(t.runs, t.run_assessments, drug=drug)


def drug_trends_by_day(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Daily and running figures per drug; the days in the runs table are added to those stored in ``out_dir``."""
    path = f"{out_dir or fresh_dir(spark, 'drug_trends_by_day')}/drug_days"
    trends.store_days(Tables(spark, folder).runs, path)
    return trends.drug_trends(spark, path)


def global_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.global_summary(Tables(spark, folder).runs)


def user_vs_community(spark: SparkSession, folder: str) -> DataFrame:
    return ops.user_vs_community(Tables(spark, folder).runs)


def top_drugs(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return ops.top_drugs(Tables(spark, folder).runs, k)


def top_drugs_per_user(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return ops.top_drugs_per_user(Tables(spark, folder).runs, k)


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.user_history(t.runs, t.run_assessments, t.run_alternatives)


def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    return ops.latest_run(Tables(spark, folder).runs)


def dashboard_mean_score_by_drug(spark: SparkSession, folder: str) -> DataFrame:
    return ops.dashboard_mean_score_by_drug(Tables(spark, folder).runs)


def dashboard_drug_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.dashboard_drug_level_counts(Tables(spark, folder).runs)


def dashboard_score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return ops.dashboard_score_histogram(Tables(spark, folder).runs)


def dashboard_drug_score_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ops.dashboard_drug_score_stats(Tables(spark, folder).runs)


def filter_runs(spark: SparkSession, folder: str, drug: str | None = None, user: str | None = None,
                level: str | None = None, score: float | None = None) -> DataFrame:
    """Runs by the dashboard filters (drug, user, level, one-decimal score); none given keeps all runs."""
    return ops.filter_runs(Tables(spark, folder).runs, drug=drug, user=user, level=level, score=score)


def attach_drug_guidance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.attach_drug_guidance(t.runs, t.drug_guidance)


def gene_from_explanation(spark: SparkSession, folder: str) -> DataFrame:
    return ops.gene_from_explanation(Tables(spark, folder).runs)


def approx_distinct_users_per_drug(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_distinct_users_per_drug(Tables(spark, folder).runs)


def approx_score_quantiles_per_drug(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_score_quantiles_per_drug(Tables(spark, folder).runs)
