"""Jobs over the serving feature rows of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allelix.functions.levels import level_from_probability
from allelix.ml import evaluation
from allelix.operators import serving
from allelix.session import fresh_dir
from allelix.sources.tables import Tables


def validate_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validation result per row; rows that fail are also written with their reasons."""
    checked = serving.validate_features(Tables(spark, folder).feature_rows)
    out_dir = out_dir or fresh_dir(spark, "validate_features")
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out_dir}/rejected_features")
    return checked.select("row_id", "valid", "reasons", F.col("risk_score").alias("filled_risk_score"))


def heuristic_scores(spark: SparkSession, folder: str) -> DataFrame:
    s = serving.heuristic_scores(Tables(spark, folder).feature_rows)
    return s.select("row_id", "prob_a", "prob_b", "class_a", "class_b", "agreement", "confidence")


def assessment_from_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Assessments from the model-free scores (probability a, its confidence label)."""
    return serving.assessment_from_scores(serving.heuristic_scores(Tables(spark, folder).feature_rows))


def _levelled(spark: SparkSession, folder: str) -> DataFrame:
    s = serving.heuristic_scores(Tables(spark, folder).feature_rows)
    return s.withColumn("risk_level", level_from_probability("prob_a"))


def key_factors(spark: SparkSession, folder: str) -> DataFrame:
    s = _levelled(spark, folder)
    return s.select("row_id", "risk_level", serving.key_factors().alias("factors"))


def recommendation_list(spark: SparkSession, folder: str) -> DataFrame:
    return _levelled(spark, folder).select("row_id", "risk_level",
                                           serving.recommendation_list().alias("recommendations"))


def soft_vote(spark: SparkSession, folder: str) -> DataFrame:
    s = serving.heuristic_scores(Tables(spark, folder).feature_rows)
    return serving.soft_vote(s, ["prob_a", "prob_b"]).select("row_id", "vote", "prediction")


def evaluate_models(spark: SparkSession, folder: str) -> DataFrame:
    s = serving.soft_vote(serving.heuristic_scores(Tables(spark, folder).feature_rows), ["prob_a", "prob_b"])
    return evaluation.evaluate_models(s, "label", {"a": "prob_a", "b": "prob_b", "vote": "vote"})


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    s = serving.soft_vote(serving.heuristic_scores(Tables(spark, folder).feature_rows), ["prob_a", "prob_b"])
    return evaluation.classification_report(s, "label", "prediction")


def stratified_split(spark: SparkSession, folder: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    rows = Tables(spark, folder).feature_rows.where(F.col("label").isNotNull()).select("row_id", "label")
    return serving.stratified_split(rows, "label", "row_id", test, seed)
