"""Jobs over the stored variant lines, gene knowledge and prescriptions of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from allelix.operators import associations, training, variants
from allelix.sources.tables import Tables


def variant_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return variants.variant_metrics(Tables(spark, folder).variant_calls)


def upload_variant_counts(spark: SparkSession, folder: str) -> DataFrame:
    return variants.upload_variant_counts(Tables(spark, folder).variant_calls)


def upload_gene_features(spark: SparkSession, folder: str) -> DataFrame:
    return variants.upload_gene_features(Tables(spark, folder).variant_calls)


def gene_interaction_stats(spark: SparkSession, folder: str) -> DataFrame:
    return variants.gene_interaction_stats(Tables(spark, folder).gene_drug_knowledge)


def global_interaction_counts(spark: SparkSession, folder: str) -> DataFrame:
    return variants.global_interaction_counts(Tables(spark, folder).gene_drug_knowledge)


def upload_interactions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return variants.upload_interactions(t.variant_calls, t.gene_drug_knowledge)


def variant_alternatives(spark: SparkSession, folder: str) -> DataFrame:
    """Alternative suggestions for every stored variant line that names a drug interaction."""
    return variants.variant_alternatives(Tables(spark, folder).variant_calls)


def encode_drug(spark: SparkSession, folder: str) -> DataFrame:
    return training.encode_drug(Tables(spark, folder).prescriptions)


def top_drug_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return training.top_drug_indicators(Tables(spark, folder).prescriptions)


def join_upload_features(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return training.join_upload_features(t.prescriptions, t.variant_calls)


def baseline_training_features(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    table, _, _ = training.baseline_training_features(t.prescriptions, t.variant_calls, t.gene_drug_knowledge)
    return table


def enhanced_training_features(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    table, _ = training.enhanced_training_features(t.prescriptions, t.variant_calls, t.gene_drug_knowledge)
    return table


def variant_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return associations.variant_frequencies(Tables(spark, folder).variant_calls)


def gene_outcome_association(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return associations.gene_outcome_association(t.prescriptions, t.variant_calls)


def gene_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return variants.gene_hotspots(Tables(spark, folder).variant_calls)


def drug_interaction_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return variants.drug_interaction_mentions(Tables(spark, folder).variant_calls)


def prescription_gene_alerts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return variants.prescription_gene_alerts(t.prescriptions, t.variant_calls, t.gene_drug_knowledge)
