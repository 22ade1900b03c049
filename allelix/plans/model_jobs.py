"""Training, scoring and model-management jobs.

Trained bundles are saved below ``out_dir`` (by default a fresh folder below
the cluster's checkpoint folder). Scoring jobs take ``model_path``, the folder of
a bundle saved earlier; without it they train, once per session and set of input files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allelix.functions.levels import (band_confidence, confidence_band, level_from_probability, level_from_score,
                                      mean_as_double, round_half_up_4)
from allelix.ml.members import first_rounds, rounds_to_keep
from allelix.ml.bundle import Bundle, fit_bundle, load_bundle, save_bundle, score, subset
from allelix.ml.cv import cross_validate
from allelix.ml.evaluation import accuracy, exact_auc
from allelix.ml.registry import ModelRegistry
from allelix.ml.selection import select_top_models
from allelix.operators import assessment, serving, training
from allelix.session import fresh_dir
from allelix.sources.tables import Tables, spread

VOTING_MEMBERS = ["boosted", "forest", "logistic"]
CV_CANDIDATES = ["boosted", "forest", "logistic", "svm", "mlp"]
ENHANCED_MEMBERS = ["xgb", "gb", "forest", "logistic", "svm", "mlp"]
SCORING_MODELS = {"ensemble": "ensemble", "default": "ensemble", "xgb": "xgb"}

_trained: dict[tuple, tuple[Bundle, DataFrame, str]] = {}
_enhanced: dict[tuple, tuple[DataFrame, str]] = {}


def _training_key(spark: SparkSession, kind: str, *tables: DataFrame) -> tuple:
    """Tells apart sessions and input files, so that replaced tables are trained on anew."""
    return (spark.sparkContext.applicationId, kind, *sorted(f for t in tables for f in t.inputFiles()))


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat()


def _metrics_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _test_metrics(scored: DataFrame, label: str, cols: dict[str, str]) -> dict[str, tuple[float, float]]:
    data = scored.select(F.col(label).cast("int").alias("y"), *[F.col(c).alias(c) for c in set(cols.values())]).cache()
    try:
        return {name: (exact_auc(data, c, "y"), accuracy(data, c, "y")) for name, c in cols.items()}
    finally:
        data.unpersist()


# ---------------------------------------------------------------- voting ensemble on serving features

def train_voting(spark: SparkSession, labelled: DataFrame, out_dir: str, features: list[str] | None = None,
                 key: str = "row_id", label: str = "label") -> tuple[Bundle, DataFrame]:
    """Boosted trees, forest and logistic regression with a soft vote; saved to ``out_dir``.

    Stratified 80/20 split (seed 42), scaler fitted on the training part.
    Returns the bundle and one metrics row per model.
    """
    features = features or serving.SERVING_FEATURES
    split = serving.stratified_split(labelled, label, key, 0.2, 42).cache()
    try:
        train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
        bundle = fit_bundle(train, features, VOTING_MEMBERS, label)
        scored = score(bundle, test)
        cols = {m: f"p_{m}" for m in VOTING_MEMBERS} | {"ensemble": "vote"}
        metrics = _test_metrics(scored, label, cols)
    finally:
        split.unpersist()
    bundle.metadata = {"trained_at": _now(), "metrics": {k: {"test_auc": a, "test_accuracy": c}
                                                         for k, (a, c) in metrics.items()},
                       "boosted_auc": metrics["boosted"][0], "ensemble_auc": metrics["ensemble"][0]}
    save_bundle(spark, bundle, out_dir)
    rows = [(m, metrics[m][0], metrics[m][1]) for m in [*VOTING_MEMBERS, "ensemble"]]
    return bundle, _metrics_frame(spark, rows, "model string, test_auc double, test_accuracy double")


def _labelled_features(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).feature_rows.where(F.col("label").isNotNull())


def voting_bundle(spark: SparkSession, folder: str, out_dir: str | None = None) -> tuple[Bundle, DataFrame, str]:
    key = _training_key(spark, "voting", Tables(spark, folder).feature_rows)
    if key not in _trained or out_dir:
        path = out_dir or fresh_dir(spark, "voting_model")
        bundle, metrics = train_voting(spark, _labelled_features(spark, folder), path)
        _trained[key] = (bundle, metrics, path)
    return _trained[key]


def train_voting_ensemble(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return voting_bundle(spark, folder, out_dir)[1]


def _voting_model(spark: SparkSession, folder: str, model_path: str | None) -> Bundle:
    return load_bundle(spark, model_path) if model_path else voting_bundle(spark, folder)[0]


def _scoring_rows(spark: SparkSession, folder: str) -> DataFrame:
    return serving.valid_feature_rows(Tables(spark, folder).feature_rows)


def _probability(model: str) -> F.Column:
    if model not in SCORING_MODELS:
        raise ValueError(f"unknown model {model!r}; use 'ensemble', 'default' or 'xgb'")
    return F.col("vote") if SCORING_MODELS[model] == "ensemble" else F.col("p_boosted")


def score_features(spark: SparkSession, folder: str, model: str = "ensemble",
                   model_path: str | None = None) -> DataFrame:
    """Class, probability, level, band and model name for every valid feature row."""
    p = _probability(model)
    bundle = _voting_model(spark, folder, model_path)
    s = score(bundle, _scoring_rows(spark, folder)).withColumn("probability", p)
    return s.select("row_id", (F.col("probability") > 0.5).cast("int").alias("prediction"), "probability",
                    level_from_probability("probability").alias("risk_level"),
                    confidence_band("probability").alias("confidence_band"),
                    F.lit(SCORING_MODELS[model]).alias("model_name"))


def compare_models(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Ensemble and boosted probabilities side by side, with agreement and absolute difference."""
    s = score(_voting_model(spark, folder, model_path), _scoring_rows(spark, folder))
    e, x = F.col("vote"), F.col("p_boosted")
    return s.select("row_id", e.alias("ensemble_probability"), x.alias("xgb_probability"),
                    (e > 0.5).cast("int").alias("ensemble_prediction"), (x > 0.5).cast("int").alias("xgb_prediction"),
                    ((e > 0.5) == (x > 0.5)).alias("agreement"), F.abs(e - x).alias("difference"))


def explain_predictions(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Ensemble score with its level, band, rule-based key factors and recommendations."""
    bundle = _voting_model(spark, folder, model_path)
    s = score(bundle, _scoring_rows(spark, folder)).withColumn("risk_level", level_from_probability("vote"))
    return s.select("row_id", F.col("vote").alias("risk_score"), "risk_level",
                    confidence_band("vote").alias("confidence_band"),
                    serving.key_factors("risk_level").alias("key_factors"),
                    serving.recommendation_list("risk_level").alias("recommendations"))


def model_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Save the trained bundle, load it back and compare probabilities row by row."""
    bundle, _, _ = voting_bundle(spark, folder)
    path = out_dir or fresh_dir(spark, "model_roundtrip")
    save_bundle(spark, bundle, path)
    loaded = load_bundle(spark, path)
    if loaded.features != serving.SERVING_FEATURES:
        raise ValueError("reloaded metadata lists a different feature order")
    rows = _scoring_rows(spark, folder)
    before = score(bundle, rows).select("row_id", F.col("vote").alias("probability_before"))
    after = score(loaded, rows).select("row_id", F.col("vote").alias("probability_after"))
    j = before.join(after, "row_id")
    return j.select("row_id", "probability_before", "probability_after",
                    F.col("probability_before").eqNullSafe(F.col("probability_after")).alias("equal"))


def assess_requests_with_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Assess valid requests with the voting ensemble instead of fixed rules."""
    features = assessment.run_features(spread(Tables(spark, folder).assessment_requests), keep=("high_impact",))
    s = score(_voting_model(spark, folder, model_path), features)
    p = F.col("vote")
    return s.select("request_id", p.alias("probability"), round_half_up_4(p).alias("risk_score"),
                    level_from_probability(p).alias("risk_level"), band_confidence(confidence_band(p)).alias("confidence"),
                    "variant_count", F.col("high_impact").alias("high_risk_variants"))


def model_drift(requests: DataFrame, bundle: Bundle) -> DataFrame:
    """Per drug name as given: rule scores and ensemble probabilities of its valid requests, and how far they differ."""
    features = assessment.run_features(requests, keep=("drug_name",))
    rule = assessment.rule_score(F.col("variant_count"), F.col("high_risk_variants"), "basic")
    s = score(bundle, features).select("drug_name", rule.alias("rule"), F.col("vote").alias("p"))
    changed = level_from_score("rule") != level_from_probability("p")
    means = s.groupBy("drug_name").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("rule").alias("_s"), F.avg("p").alias("mean_probability"),
        F.avg(F.abs(F.col("rule").cast("double") - F.col("p"))).alias("mean_difference"), F.count_if(changed).alias("level_changes"))
    return means.select("drug_name", "requests", mean_as_double("_s", "requests").alias("mean_rule_score"),
                        "mean_probability", "mean_difference", "level_changes")


def model_drift_report(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """:func:`model_drift` of all requests under the ensemble saved at ``model_path`` (by default one trained now)."""
    path = model_path or voting_bundle(spark, folder)[2]
    return model_drift(spread(Tables(spark, folder).assessment_requests), load_bundle(spark, path))


def cross_validate_members(spark: SparkSession, folder: str) -> DataFrame:
    """5-fold stratified AUC per candidate member on labelled feature rows."""
    return cross_validate(_labelled_features(spark, folder), serving.SERVING_FEATURES, CV_CANDIDATES, k=5, seed=42)


# ---------------------------------------------------------------- baseline boosted model on prescriptions

def _baseline_parts(spark: SparkSession, folder: str):
    t = Tables(spark, folder)
    raw = training.baseline_raw_rows(t.prescriptions, t.variant_calls, t.gene_drug_knowledge)
    return t, raw


def _with_validation(train: DataFrame, among: list[str]) -> DataFrame:
    """Mark a tenth of the rows of each group and target as validation rows."""
    ranked = serving.rank_within_groups(train, [*among, "target"], "row_key", 7)
    return ranked.withColumn("is_validation", F.col("_rank") <= F.floor(F.col("_m") * 0.1 + 0.5)).drop("_rank", "_m")


def _fit_checked(train: DataFrame, features: list[str], featurizer) -> Bundle:
    """Boosted trees on the training rows, cut back to the best round on those that are marked ``is_validation``."""
    validation = train.where("is_validation")
    bundle = fit_bundle(train.where("NOT is_validation"), features, ["boosted"], "target", prepare=[featurizer], sampling=True)
    if not validation.isEmpty():
        *base, trees = bundle.model.stages
        checked = PipelineModel(stages=base).transform(validation).withColumn("label", F.col("target").cast("double"))
        bundle.model = PipelineModel(stages=[*base, first_rounds(trees, rounds_to_keep(trees.evaluateEachIteration(checked)))])
    return bundle


def train_baseline(spark: SparkSession, folder: str, out_dir: str) -> tuple[Bundle, DataFrame]:
    """Boosted trees on the baseline table with early stopping and 3-fold CV; saved to ``out_dir``."""
    t, raw = _baseline_parts(spark, folder)
    rows = training.labelled(raw)
    if rows.isEmpty():
        raise ValueError("empty training table")
    drugs = [r.drug_name for r in training.top_drug_indicators(t.prescriptions).orderBy("rank").collect()]
    max_vc = rows.agg(F.coalesce(F.max("variant_count"), F.lit(0))).first()[0]
    featurizer = training.baseline_featurizer(max_vc, drugs)
    labelled, info = training.derive_target(rows)
    keyed = training.stable_row_key(labelled)
    split = serving.stratified_split(keyed, "target", "row_key", 0.2, 42)
    split = _with_validation(split, ["split"]).cache()
    features = training.baseline_feature_order(len(drugs))
    try:
        train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
        bundle = _fit_checked(train, features, featurizer)
        metrics = _test_metrics(score(bundle, test), "target", {"boosted": "p_boosted"})["boosted"]

        cv = cross_validate(train.drop("split", "is_validation"), features, ["boosted"], k=3, seed=42,
                            label="target", key="row_key", prepare=[featurizer], sampling=True, rounds=50)
        cv_rows = sorted(cv.collect(), key=lambda r: r.fold)
    finally:
        split.unpersist()
    importances = bundle.model.stages[-1].featureImportances.toArray().tolist()
    names = [*training.BASELINE_FEATURES,
             *[r.column_name for r in training.top_drug_indicators(t.prescriptions).orderBy("rank").collect()],
             *training.BASELINE_UPLOAD_FEATURES, *training.BASELINE_CONSTANTS]
    out = [("test_auc", metrics[0]), ("test_accuracy", metrics[1])] + [(f"cv_auc_{r.fold}", r.auc) for r in cv_rows]
    bundle.metadata = {"trained_at": _now(), "metrics": dict(out), "feature_names": names,
                       "feature_importances": importances, "top_drugs": drugs,
                       "max_variant_count": max_vc, "fallback_label": info.fallback_used,
                       "label_threshold": info.threshold}
    save_bundle(spark, bundle, out_dir)
    return bundle, spark.createDataFrame(out, "metric string, value double")


def baseline_bundle(spark: SparkSession, folder: str, out_dir: str | None = None) -> tuple[Bundle, DataFrame, str]:
    t = Tables(spark, folder)
    key = _training_key(spark, "baseline", t.prescriptions, t.variant_calls, t.gene_drug_knowledge)
    if key not in _trained or out_dir:
        path = out_dir or fresh_dir(spark, "baseline_model")
        bundle, metrics = train_baseline(spark, folder, path)
        _trained[key] = (bundle, metrics, path)
    return _trained[key]


def train_baseline_model(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return baseline_bundle(spark, folder, out_dir)[1]


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each named feature of the baseline boosted model, in feature order."""
    bundle, _, _ = baseline_bundle(spark, folder)
    names = bundle.metadata["feature_names"]
    imp = bundle.metadata["feature_importances"]
    rows = [(n, i + 1, float(v)) for i, (n, v) in enumerate(zip(names, imp))]
    return spark.createDataFrame(rows, "feature string, position int, importance double")


def _fit_until(spark: SparkSession, raw: DataFrame, until: dt.datetime) -> Bundle:
    """The baseline model of all labelled rows created before ``until``; whatever is fitted sees only these rows."""
    rows = training.labelled(raw).where(F.col("created_at") < F.lit(until))
    if rows.isEmpty():
        raise ValueError(f"no labelled prescriptions before {until}")
    drugs = [r.drug_name for r in training.top_drug_indicators(rows).orderBy("rank").collect()]
    largest = rows.agg(F.coalesce(F.max("variant_count"), F.lit(0))).first()[0]
    labelled, info = training.derive_target(rows)
    train = _with_validation(training.stable_row_key(labelled), []).cache()
    try:
        bundle = _fit_checked(train, training.baseline_feature_order(len(drugs)), training.baseline_featurizer(largest, drugs))
        bundle.metadata = {"trained_at": _now(), "trained_until": until.isoformat(), "training_rows": train.count(), "top_drugs": drugs,
                           "max_variant_count": largest, "fallback_label": info.fallback_used, "label_threshold": info.threshold}
    finally:
        train.unpersist()
    return bundle


def retrain_baseline(spark: SparkSession, folder: str, registry: ModelRegistry, before: dt.datetime, now: dt.datetime) -> DataFrame:
    """Train on the prescriptions up to ``now``, and put the better of this model and the one up to ``before`` into use.

    Both are tested on the labelled prescriptions created since ``now``. The new model must have the
    greater AUC to replace the other. Returns one row per model.
    """
    _, raw = _baseline_parts(spark, folder)
    paths = {name: registry.save(_fit_until(spark, raw, until)) for name, until in (("current", before), ("candidate", now))}
    test, found = training.labelled(raw).where(F.col("created_at") >= F.lit(now)).cache(), {}
    try:
        for name, path in paths.items():
            bundle = load_bundle(spark, path)
            positive = F.col("risk_score") > F.lit(bundle.metadata["label_threshold"]) if bundle.metadata["fallback_label"] \
                else F.col("clinical_outcome") == training.POSITIVE_OUTCOME
            scored = score(bundle, test.withColumn("target", F.coalesce(positive, F.lit(False)).cast("int")))
            found[name] = (bundle.metadata["training_rows"], test.count(), *_test_metrics(scored, "target", {"boosted": "p_boosted"})["boosted"])
    finally:
        test.unpersist()
    better = "candidate" if found["candidate"][2] > found["current"][2] else "current"
    registry.promote(paths[better])
    return spark.createDataFrame([(name, *values, name == better) for name, values in found.items()],
                                 "model string, training_rows long, test_rows long, test_auc double, test_accuracy double, promoted boolean")


def retrain_baseline_model(spark: SparkSession, folder: str, out_dir: str | None = None, before: str = "2026-01-01T00:00:00+00:00",
                           now: str = "2026-07-01T00:00:00+00:00") -> DataFrame:
    """:func:`retrain_baseline` with two times in ISO format and a registry in ``out_dir``."""
    registry = ModelRegistry(spark, out_dir or fresh_dir(spark, "baseline_registry"))
    return retrain_baseline(spark, folder, registry, dt.datetime.fromisoformat(before), dt.datetime.fromisoformat(now))


def score_prescriptions(spark: SparkSession, folder: str, registry_dir: str | None = None) -> DataFrame:
    """Every prescription scored by the model in use in a registry, or else by a baseline model trained in this session."""
    bundle = load_bundle(spark, ModelRegistry(spark, registry_dir).current()) if registry_dir else baseline_bundle(spark, folder)[0]
    _, raw = _baseline_parts(spark, folder)
    s = score(bundle, raw)
    p = F.col("p_boosted")
    pred = (p > 0.5).cast("int")
    return s.select("upload_id", "drug_name", p.alias("probability"), pred.alias("prediction"),
                    F.when(pred == 1, "HIGH_RISK").otherwise("LOW_RISK").alias("outcome"),
                    (F.abs(p - 0.5) * 2).alias("confidence"))


# ---------------------------------------------------------------- enhanced six-member ensemble

def train_enhanced(spark: SparkSession, folder: str, out_dir: str, members: list[str] | None = None) -> DataFrame:
    """All ``members`` (six by default), 5-fold CV on the training part, best four in a soft vote; saved to ``out_dir``.

    The saved model starts with the drug encoder and the scaler, so it scores prescriptions as they come.
    """
    t, members = Tables(spark, folder), members or ENHANCED_MEMBERS
    table, info = training.enhanced_training_features(t.prescriptions, t.variant_calls, t.gene_drug_knowledge)
    keyed = training.stable_row_key(table)
    split = serving.stratified_split(keyed, "target", "row_key", 0.2, 42).cache()
    features = training.ENHANCED_FEATURES
    try:
        train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
        cv = cross_validate(train.drop("split"), features, members, k=5, seed=42, label="target",
                            key="row_key").cache()
        means = {r.model: r.mean for r in cv.groupBy("model").agg(F.avg("auc").alias("mean")).collect()}
        chosen = [r.model for r in select_top_models(cv, members, 4).orderBy("rank").collect()]
        bundle = fit_bundle(train.drop("drug_name_encoded"), features, members, "target", prepare=[training.drug_encoder(t.prescriptions)])
        scored = score(bundle, test.drop("drug_name_encoded"), chosen)
        cols = {m: f"p_{m}" for m in members} | {"ensemble": "vote"}
        metrics = _test_metrics(scored, "target", cols)
    finally:
        split.unpersist()
    bundle.metadata = {"trained_at": _now(), "selected": chosen, "cv_auc": means,
                       "metrics": {k: {"test_auc": a, "test_accuracy": c} for k, (a, c) in metrics.items()},
                       "fallback_label": info.fallback_used}
    save_bundle(spark, subset(bundle, chosen), out_dir)
    rows = [(m, means.get(m), metrics[m][0], metrics[m][1], m in chosen) for m in members]
    rows.append(("ensemble", None, metrics["ensemble"][0], metrics["ensemble"][1], True))
    return spark.createDataFrame(rows, "model string, cv_auc double, test_auc double, test_accuracy double, "
                                       "selected boolean")


def train_enhanced_ensemble(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return enhanced_model(spark, folder, out_dir)[0]


def enhanced_model(spark: SparkSession, folder: str, out_dir: str | None = None) -> tuple[DataFrame, str]:
    """Metrics and path of the enhanced ensemble trained on a folder's tables, once per session unless ``out_dir`` is given."""
    t = Tables(spark, folder)
    key = _training_key(spark, "enhanced", t.prescriptions, t.variant_calls, t.gene_drug_knowledge)
    if key not in _enhanced or out_dir:
        path = out_dir or fresh_dir(spark, "enhanced_model")
        _enhanced[key] = (train_enhanced(spark, folder, path), path)
    return _enhanced[key]


def score_with_enhanced(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """Every prescription, labelled or not, scored with the ensemble saved at ``model_path``; without one this fails."""
    t = Tables(spark, folder)
    rows = training.enhanced_rows(t.prescriptions, t.variant_calls, t.gene_drug_knowledge)
    s = score(load_bundle(spark, model_path), rows).withColumnRenamed("vote", "probability")
    return s.select("upload_id", "drug_name", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"),
                    level_from_probability("probability").alias("risk_level"),
                    confidence_band("probability").alias("confidence_band"))


def score_enhanced_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """All prescriptions scored with the enhanced ensemble that this session saved for the folder's tables."""
    return score_with_enhanced(spark, folder, enhanced_model(spark, folder)[1])
