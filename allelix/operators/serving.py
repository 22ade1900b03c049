"""Rules over serving feature rows: validation, model-free scores, levels, factors and votes.

All rules are column expressions over one row, so they run inside whole-stage
code generation with no shuffle. Ranking-based helpers (exact stratified
splits and folds) split every class into hash buckets first, so a class that
holds most rows is ranked by many tasks rather than one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from allelix.functions.levels import (band_confidence, confidence_band, level_from_probability, round_half_up_4)

# Serving feature order, with the value a missing (null) feature takes.
SERVING_FEATURES = ["variant_count", "high_risk_variants", "risk_score", "drug_risk_ratio", "variant_density",
                    "unique_genes", "high_impact_variants", "pathogenic_variants", "drug_interactions",
                    "high_significance_interactions"]
FEATURE_DEFAULTS = {name: (0.5 if name == "risk_score" else 0) for name in SERVING_FEATURES}

# Text of the rule-based explanations.
FACTOR_HIGH_RISK = "High number of high-risk genetic variants"
FACTOR_PATHOGENIC = "Multiple pathogenic variants detected"
FACTOR_INTERACTIONS = "Significant drug-gene interactions"
FACTOR_HIGH_PROFILE = "Overall high genetic risk profile"
FACTOR_FAVORABLE = "Favorable genetic profile"
RECOMMENDATIONS = {
    "HIGH": ["Consider alternative medications", "Monitor closely for adverse reactions", "Start with lower dosage",
             "Consult with pharmacogenomics specialist"],
    "MODERATE": ["Standard dosing with monitoring", "Watch for early signs of adverse reactions",
                 "Consider genetic testing for specific genes"],
    "OTHER": ["Standard dosing protocol", "Routine monitoring", "Consider standard care guidelines"],
}


# ---------------------------------------------------------------- validation

def fill_features(features: DataFrame) -> DataFrame:
    """Missing features take their defaults (risk_score 0.5, others 0)."""
    return features.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(features.schema[c].dataType))
                                 for c, v in FEATURE_DEFAULTS.items()})


def rejection_reasons() -> Column:
    """Names of failing features in serving order: below 0, or risk_score above 1."""
    checks = []
    for c in SERVING_FEATURES:
        bad = F.col(c) < 0
        if c == "risk_score":
            bad = bad | (F.col(c) > 1)
        checks.append(F.when(bad, F.lit(c)))
    return F.array_compact(F.array(*checks))


def validate_features(features: DataFrame) -> DataFrame:
    """Filled feature rows with ``reasons`` (possibly empty) and ``valid``."""
    filled = fill_features(features)
    return filled.withColumn("reasons", rejection_reasons()).withColumn("valid", F.size("reasons") == 0)


VALIDATE_FEATURES_SQL = """
WITH f AS (SELECT row_id, coalesce(variant_count, 0) AS variant_count, coalesce(high_risk_variants, 0) AS high_risk_variants,
  coalesce(risk_score, 0.5) AS risk_score, coalesce(drug_risk_ratio, 0) AS drug_risk_ratio,
  coalesce(variant_density, 0) AS variant_density, coalesce(unique_genes, 0) AS unique_genes,
  coalesce(high_impact_variants, 0) AS high_impact_variants, coalesce(pathogenic_variants, 0) AS pathogenic_variants,
  coalesce(drug_interactions, 0) AS drug_interactions,
  coalesce(high_significance_interactions, 0) AS high_significance_interactions FROM feature_rows),
r AS (SELECT row_id, risk_score, list_filter([
  CASE WHEN variant_count < 0 THEN 'variant_count' END, CASE WHEN high_risk_variants < 0 THEN 'high_risk_variants' END,
  CASE WHEN risk_score < 0 OR risk_score > 1 THEN 'risk_score' END,
  CASE WHEN drug_risk_ratio < 0 THEN 'drug_risk_ratio' END, CASE WHEN variant_density < 0 THEN 'variant_density' END,
  CASE WHEN unique_genes < 0 THEN 'unique_genes' END, CASE WHEN high_impact_variants < 0 THEN 'high_impact_variants' END,
  CASE WHEN pathogenic_variants < 0 THEN 'pathogenic_variants' END,
  CASE WHEN drug_interactions < 0 THEN 'drug_interactions' END,
  CASE WHEN high_significance_interactions < 0 THEN 'high_significance_interactions' END], lambda x: x IS NOT NULL)
  AS reasons FROM f)
SELECT row_id, len(reasons) = 0 AS valid, reasons, risk_score AS filled_risk_score FROM r
"""


def valid_feature_rows(features: DataFrame) -> DataFrame:
    """Rows that pass validation, with defaults applied."""
    return validate_features(features).where(F.col("valid")).drop("reasons", "valid")


# ---------------------------------------------------------------- model-free scores

def _clamp(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(0.05)), F.lit(0.95))


def heuristic_scores(features: DataFrame) -> DataFrame:
    """Two clamped linear probabilities with classes, agreement and a confidence label.

    a = 0.3 + 0.15h + 0.1p + 0.05i and b = 0.25 + 0.18h + 0.12p + 0.04i in
    double, added left to right, each clamped to [0.05, 0.95].
    """
    h = F.col("high_risk_variants").cast("double")
    p = F.col("pathogenic_variants").cast("double")
    i = F.col("drug_interactions").cast("double")
    a = _clamp(F.lit(0.3) + F.lit(0.15) * h + F.lit(0.1) * p + F.lit(0.05) * i)
    b = _clamp(F.lit(0.25) + F.lit(0.18) * h + F.lit(0.12) * p + F.lit(0.04) * i)
    s = valid_feature_rows(features).withColumn("prob_a", a).withColumn("prob_b", b)
    gap = F.abs(F.col("prob_a") - F.col("prob_b"))
    return s.withColumns({
        "class_a": (F.col("prob_a") > 0.5).cast("int"),
        "class_b": (F.col("prob_b") > 0.5).cast("int"),
        "agreement": gap < 0.1,
        "confidence": F.when(gap < 0.05, "HIGH").otherwise("MEDIUM"),
    })


def assessment_from_scores(scored: DataFrame, probability: str = "prob_a", label: str = "confidence",
                           high_risk: str = "high_impact_variants") -> DataFrame:
    """Decimal score, level and numeric confidence from a probability and a band label."""
    return scored.select("row_id",
                         round_half_up_4(probability).alias("risk_score"),
                         level_from_probability(probability).alias("risk_level"),
                         band_confidence(label).alias("confidence"),
                         F.coalesce(F.col(high_risk), F.lit(0)).cast("int").alias("high_risk_variants"))


def probability_bands(df: DataFrame, probability: str = "p") -> DataFrame:
    """Risk level and confidence band of a probability column."""
    return df.withColumn("risk_level", level_from_probability(probability)).withColumn(
        "confidence_band", confidence_band(probability))


def key_factors(level: str = "risk_level") -> Column:
    """Ordered rule-based factors for a scored feature row (possibly empty)."""
    lv = F.col(level)
    return F.array_compact(F.array(
        F.when(F.col("high_risk_variants") > 5, F.lit(FACTOR_HIGH_RISK)),
        F.when(F.col("pathogenic_variants") > 2, F.lit(FACTOR_PATHOGENIC)),
        F.when(F.col("drug_interactions") > 10, F.lit(FACTOR_INTERACTIONS)),
        F.when(lv == "HIGH", F.lit(FACTOR_HIGH_PROFILE)).when(lv == "LOW", F.lit(FACTOR_FAVORABLE))))


def recommendation_list(level: str = "risk_level") -> Column:
    """Fixed list of recommendations for a risk level."""
    def lits(items):
        return F.array(*[F.lit(x) for x in items])
    lv = F.col(level)
    return (F.when(lv == "HIGH", lits(RECOMMENDATIONS["HIGH"]))
            .when(lv == "MODERATE", lits(RECOMMENDATIONS["MODERATE"]))
            .otherwise(lits(RECOMMENDATIONS["OTHER"])))


def soft_vote(df: DataFrame, members: list[str], out: str = "vote") -> DataFrame:
    """Unweighted mean of member probabilities (added left to right) and class above one half."""
    total = F.col(members[0])
    for m in members[1:]:
        total = total + F.col(m)
    vote = total / F.lit(float(len(members)))
    return df.withColumn(out, vote).withColumn("prediction", (F.col(out) > 0.5).cast("int"))


# ---------------------------------------------------------------- exact stratified ranks

def rank_within_groups(df: DataFrame, groups: list[str], key: str, seed: int, buckets: int = 64) -> DataFrame:
    """Adds ``_rank`` (1-based) and ``_m`` (group size) by a seeded hash order of ``key``.

    Rows are placed in ``buckets`` hash buckets per group; a small table of
    counts per (group, bucket) gives each bucket its starting offset, and
    ``row_number`` runs inside (group, bucket) only. The order depends on the
    key and seed alone, so any partitioning of the input gives the same ranks.
    """
    h = F.xxhash64(F.col(key), F.lit(seed))
    b = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    counts = b.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = counts.select(*groups, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                            F.sum("_n").over(whole).alias("_m"))
    inner = Window.partitionBy(*groups, "_b").orderBy("_h", key)
    return (b.join(offsets, [*groups, "_b"])
            .withColumn("_rank", F.col("_off") + F.row_number().over(inner))
            .drop("_h", "_b", "_off"))


def stratified_split(df: DataFrame, label: str = "label", key: str = "row_id", test: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Adds ``split`` ('train'/'test'): exactly round(test*m), halves up, of each class is test."""
    r = rank_within_groups(df, [label], key, seed)
    n_test = F.floor(F.lit(Decimal(str(test))) * F.col("_m") + F.lit(Decimal("0.5")))
    return r.withColumn("split", F.when(F.col("_rank") <= n_test, "test").otherwise("train")).drop("_rank", "_m")


def stratified_folds(df: DataFrame, label: str = "label", key: str = "row_id", k: int = 5,
                     seed: int = 42) -> DataFrame:
    """Adds ``fold`` in 0..k-1: each class is dealt round-robin, so fold sizes differ by at most one."""
    r = rank_within_groups(df, [label], key, seed)
    return r.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_rank", "_m")


# ---------------------------------------------------------------- DuckDB statements of the same rules

HEURISTIC_BASE_SQL = """
WITH f AS (SELECT row_id, label, coalesce(variant_count, 0) AS variant_count,
  coalesce(high_risk_variants, 0) AS high_risk_variants, coalesce(risk_score, 0.5) AS risk_score,
  coalesce(drug_risk_ratio, 0) AS drug_risk_ratio, coalesce(variant_density, 0) AS variant_density,
  coalesce(unique_genes, 0) AS unique_genes, coalesce(high_impact_variants, 0) AS high_impact_variants,
  coalesce(pathogenic_variants, 0) AS pathogenic_variants, coalesce(drug_interactions, 0) AS drug_interactions,
  coalesce(high_significance_interactions, 0) AS high_significance_interactions FROM feature_rows),
v AS (SELECT * FROM f WHERE variant_count >= 0 AND high_risk_variants >= 0 AND risk_score >= 0 AND risk_score <= 1
  AND drug_risk_ratio >= 0 AND variant_density >= 0 AND unique_genes >= 0 AND high_impact_variants >= 0
  AND pathogenic_variants >= 0 AND drug_interactions >= 0 AND high_significance_interactions >= 0),
s AS (SELECT *,
  least(greatest(0.3::DOUBLE + 0.15::DOUBLE * high_risk_variants + 0.1::DOUBLE * pathogenic_variants
                 + 0.05::DOUBLE * drug_interactions, 0.05::DOUBLE), 0.95::DOUBLE) AS prob_a,
  least(greatest(0.25::DOUBLE + 0.18::DOUBLE * high_risk_variants + 0.12::DOUBLE * pathogenic_variants
                 + 0.04::DOUBLE * drug_interactions, 0.05::DOUBLE), 0.95::DOUBLE) AS prob_b FROM v),
h AS (SELECT *, CASE WHEN prob_a >= 0.7 THEN 'HIGH' WHEN prob_a >= 0.4 THEN 'MODERATE' ELSE 'LOW' END AS risk_level,
             abs(prob_a - prob_b) AS gap, (prob_a + prob_b) / 2.0 AS vote FROM s)"""

HEURISTIC_SCORES_SQL = HEURISTIC_BASE_SQL + """
SELECT row_id, prob_a, prob_b, CAST(prob_a > 0.5 AS INTEGER) AS class_a, CAST(prob_b > 0.5 AS INTEGER) AS class_b,
       gap < 0.1 AS agreement, CASE WHEN gap < 0.05 THEN 'HIGH' ELSE 'MEDIUM' END AS confidence
FROM h
"""

ASSESSMENT_FROM_SCORES_SQL = HEURISTIC_BASE_SQL + """
SELECT row_id, CAST(round(CAST(prob_a AS DECIMAL(38,18)), 4) AS DECIMAL(5,4)) AS risk_score, risk_level,
       CAST(CASE WHEN gap < 0.05 THEN 0.9 ELSE 0.7 END AS DECIMAL(5,4)) AS confidence,
       CAST(high_impact_variants AS INTEGER) AS high_risk_variants
FROM h
"""

KEY_FACTORS_SQL = HEURISTIC_BASE_SQL + """
SELECT row_id, risk_level, list_filter([
  CASE WHEN high_risk_variants > 5 THEN 'High number of high-risk genetic variants' END,
  CASE WHEN pathogenic_variants > 2 THEN 'Multiple pathogenic variants detected' END,
  CASE WHEN drug_interactions > 10 THEN 'Significant drug-gene interactions' END,
  CASE risk_level WHEN 'HIGH' THEN 'Overall high genetic risk profile' WHEN 'LOW' THEN 'Favorable genetic profile' END],
  lambda x: x IS NOT NULL) AS factors
FROM h
"""

RECOMMENDATION_LIST_SQL = HEURISTIC_BASE_SQL + """
SELECT row_id, risk_level, CASE risk_level
  WHEN 'HIGH' THEN ['Consider alternative medications', 'Monitor closely for adverse reactions',
                    'Start with lower dosage', 'Consult with pharmacogenomics specialist']
  WHEN 'MODERATE' THEN ['Standard dosing with monitoring', 'Watch for early signs of adverse reactions',
                        'Consider genetic testing for specific genes']
  ELSE ['Standard dosing protocol', 'Routine monitoring', 'Consider standard care guidelines'] END AS recommendations
FROM h
"""

SOFT_VOTE_SQL = HEURISTIC_BASE_SQL + """
SELECT row_id, vote, CAST(vote > 0.5 AS INTEGER) AS prediction FROM h
"""

CLASSIFICATION_REPORT_SQL = HEURISTIC_BASE_SQL + """,
c AS (SELECT count(*) FILTER (WHERE label = 1 AND vote > 0.5) AS tp, count(*) FILTER (WHERE label = 0 AND vote > 0.5) AS fp,
             count(*) FILTER (WHERE label = 1 AND vote <= 0.5) AS fn, count(*) FILTER (WHERE label = 0 AND vote <= 0.5) AS tn
      FROM h WHERE label IS NOT NULL),
m AS (SELECT *, tp + fn AS s1, tn + fp AS s0, tp + fp + tn + fn AS total,
        coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
        coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0 FROM c),
g AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
        coalesce((tp + tn) / nullif(total, 0), 0) AS acc FROM m)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM g
UNION ALL SELECT '1', p1, r1, f1, s1 FROM g
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM g
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(total, 0), 0),
  coalesce((r0 * s0 + r1 * s1) / nullif(total, 0), 0), coalesce((f0 * s0 + f1 * s1) / nullif(total, 0), 0), total FROM g
UNION ALL SELECT 'accuracy', acc, acc, acc, total FROM g
"""

EVALUATE_MODELS_SQL = HEURISTIC_BASE_SQL + """,
l AS (SELECT label, prob_a, prob_b, vote FROM h WHERE label IS NOT NULL),
u AS (SELECT 'a' AS model, label, prob_a AS p FROM l UNION ALL SELECT 'b', label, prob_b FROM l
      UNION ALL SELECT 'vote', label, vote FROM l),
r AS (SELECT model, label, p, rank() OVER (PARTITION BY model ORDER BY p) AS lo,
             count(*) OVER (PARTITION BY model, p) AS ties FROM u),
z AS (SELECT model, count(*) AS rows, avg(CAST(CAST(p > 0.5 AS INTEGER) = label AS DOUBLE)) AS accuracy,
             count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg,
             sum(CASE WHEN label = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END) AS rank_sum FROM r GROUP BY model)
SELECT model, rows, accuracy,
       CASE WHEN pos = 0 OR neg = 0 THEN 0.5 ELSE (rank_sum - pos * (pos + 1) / 2.0) / (pos * neg) END AS auc
FROM z
"""

STRATIFIED_SPLIT_COUNTS_SQL = """
SELECT label, count(*) AS rows, CAST(floor(0.2 * count(*) + 0.5) AS BIGINT) AS test_rows
FROM feature_rows WHERE label IS NOT NULL GROUP BY label
"""
