"""Analytics over stored assessment runs.

Every statistic pre-aggregates before it shuffles: runs are first reduced to
counts and score sums per (key, drug, level) with a map-side partial
aggregate, so a hot key (a clinic account, a common drug) costs one combined
row per map task instead of a third of the table in one reducer. Rankings use
``row_number`` windows, which Spark turns into a window group limit that keeps
only the top rows per key on both sides of the shuffle.

Finished runs have a non-empty trimmed level; levels are compared after
upper-casing, trimming and dropping a ``_RISK`` suffix.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from allelix.functions.levels import is_finished, mean_as_double, normalized_level
from allelix.functions.text import gene_from_text


def finished_runs(runs: DataFrame) -> DataFrame:
    """Finished runs with ``level`` holding the normalised risk level."""
    return runs.where(is_finished("risk_level")).withColumn("level", normalized_level("risk_level"))


def _level_count(level: str) -> F.Column:
    return F.count_if(F.col("level") == level)


# ---------------------------------------------------------------- distributions

def level_distribution(runs: DataFrame) -> DataFrame:
    """Finished runs per (drug, level), plus per level over all drugs (drug null)."""
    f = finished_runs(runs).select("drug_name", F.col("level").alias("risk_level"))
    return (f.groupingSets([["drug_name", "risk_level"], ["risk_level"]], "drug_name", "risk_level")
            .agg(F.count(F.lit(1)).alias("runs")))


LEVEL_DISTRIBUTION_SQL = """
WITH f AS (
  SELECT drug_name, regexp_replace(upper(trim(risk_level)), '_RISK$', '') AS risk_level
  FROM runs WHERE length(trim(risk_level)) > 0)
SELECT drug_name, risk_level, count(*) AS runs
FROM f GROUP BY GROUPING SETS ((drug_name, risk_level), (risk_level))
"""


def _mapped(entries: F.Column) -> F.Column:
    return F.coalesce(F.map_from_entries(entries), F.create_map().cast("map<string,bigint>"))


def _names(ranked: F.Column) -> F.Column:
    """Drug names from (rank, drug_name) entries, in order of rank."""
    return F.coalesce(F.transform(F.sort_array(ranked), lambda x: x["drug_name"]), F.array().cast("array<string>"))


def community_analytics(runs: DataFrame, drug: str | None = None, k: int = 5) -> DataFrame:
    """One-row overview of finished runs: count, mean score, level map, top drugs.

    Levels and drugs are counted by grouped aggregates; only the levels and the
    first k drugs reach the single row. ``drug`` (optional) restricts the overview
    to one exact drug name.
    """
    if drug:
        runs = runs.where(F.col("drug_name") == drug)
    levels = finished_runs(runs).groupBy("level").agg(F.count(F.lit(1)).alias("n"), F.sum("risk_score").alias("s"))
    totals = levels.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_runs"), F.sum("s").alias("_s"),
                        F.collect_list(F.struct("level", "n")).alias("_levels"))
    top = top_drugs(runs, k).agg(F.collect_list(F.struct("rank", "drug_name")).alias("_top"))
    return totals.crossJoin(top).select(
        "total_runs", mean_as_double("_s", "total_runs").alias("mean_score"),
        _mapped(F.col("_levels")).alias("level_counts"), _names(F.col("_top")).alias("top_drugs"))


def community_reports_by_drug(runs: DataFrame, k: int = 5) -> DataFrame:
    """:func:`community_analytics` of all runs (``drug_filter`` '') and of every drug name, compared exactly.

    Runs without a drug name count only in the overall row.
    """
    cells = (finished_runs(runs).where(F.length("drug_name") > 0).groupBy("drug_name", "level")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("risk_score").alias("s")))
    drugs = cells.groupBy("drug_name").agg(F.sum("n").alias("total_runs"), F.sum("s").alias("_s"),
                                           F.collect_list(F.struct("level", "n")).alias("_levels"))
    per_drug = drugs.select(F.col("drug_name").alias("drug_filter"), "total_runs",
                            mean_as_double("_s", "total_runs").alias("mean_score"),
                            _mapped(F.col("_levels")).alias("level_counts"), F.array("drug_name").alias("top_drugs"))
    return community_analytics(runs, k=k).select(F.lit("").alias("drug_filter"), "*").unionByName(per_drug)


COMMUNITY_REPORTS_BY_DRUG_SQL = """
WITH f AS (SELECT drug_name, risk_score, regexp_replace(upper(trim(risk_level)), '_RISK$', '') AS level
           FROM runs WHERE length(trim(risk_level)) > 0),
p AS (SELECT '' AS drug_filter, * FROM f UNION ALL SELECT drug_name, * FROM f WHERE length(drug_name) > 0),
l AS (SELECT drug_filter, level, count(*) AS n FROM p GROUP BY drug_filter, level),
d AS (SELECT drug_filter, drug_name, count(*) AS n FROM p GROUP BY drug_filter, drug_name),
t AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY drug_filter ORDER BY n DESC, drug_name) <= 5)
SELECT k.drug_filter, (SELECT count(*) FROM p WHERE p.drug_filter = k.drug_filter) AS total_runs,
       coalesce((SELECT CAST(avg(risk_score) AS DOUBLE) FROM p WHERE p.drug_filter = k.drug_filter), 0.0) AS mean_score,
       coalesce((SELECT map_from_entries(list((level, n))) FROM l WHERE l.drug_filter = k.drug_filter), MAP {}) AS level_counts,
       coalesce((SELECT list(drug_name ORDER BY n DESC, drug_name) FROM t WHERE t.drug_filter = k.drug_filter), []) AS top_drugs
FROM (SELECT '' AS drug_filter UNION SELECT drug_filter FROM p) k
"""


def top_drugs(runs: DataFrame, k: int = 5) -> DataFrame:
    """The k drugs with most finished runs; ties by name; ranks 1..k without gaps."""
    counts = finished_runs(runs).groupBy("drug_name").agg(F.count(F.lit(1)).alias("runs"))
    top = counts.orderBy(F.col("runs").desc(), F.col("drug_name").asc()).limit(k)
    w = Window.orderBy(F.col("runs").desc(), F.col("drug_name").asc())
    return top.select(F.row_number().over(w).alias("rank"), "drug_name", "runs")


TOP_DRUGS_SQL = """
WITH c AS (SELECT drug_name, count(*) AS runs FROM runs WHERE length(trim(risk_level)) > 0 GROUP BY drug_name)
SELECT CAST(row_number() OVER (ORDER BY runs DESC, drug_name ASC) AS INTEGER) AS rank, drug_name, runs
FROM c ORDER BY runs DESC, drug_name ASC LIMIT 5
"""


def top_drugs_per_user(runs: DataFrame, k: int = 5) -> DataFrame:
    """For every user, up to k drugs by finished-run count, ties by name."""
    counts = (finished_runs(runs).groupBy("user_id", "drug_name")
              .agg(F.count(F.lit(1)).alias("runs")))
    w = Window.partitionBy("user_id").orderBy(F.col("runs").desc(), F.col("drug_name").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("user_id", "rank", "drug_name", "runs"))


TOP_DRUGS_PER_USER_SQL = """
WITH c AS (SELECT user_id, drug_name, count(*) AS runs FROM runs
           WHERE length(trim(risk_level)) > 0 GROUP BY user_id, drug_name),
r AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY runs DESC, drug_name ASC) AS INTEGER) AS rank,
             drug_name, runs FROM c)
SELECT * FROM r WHERE rank <= 5
"""


def user_analytics(runs: DataFrame, requests: DataFrame, k: int = 5) -> DataFrame:
    """Per user (from runs and requests): runs, mean score, level map, top drugs, last time.

    One pass counts runs per (user, drug) and per (user, level), map-side first, so a
    clinic account with a large share of all runs is shuffled as a few combined
    rows; only its levels and first k drugs are then gathered. Users with no
    finished run get 0, 0.0, an empty map, an empty array and null.
    """
    users = (runs.select("user_id").unionByName(requests.select("user_id"))
             .where(F.col("user_id").isNotNull()).distinct())
    counts = (finished_runs(runs).where(F.col("user_id").isNotNull())
              .groupingSets([["user_id", "drug_name"], ["user_id", "level"]], "user_id", "drug_name", "level")
              .agg(F.grouping("level").alias("of_drug"), F.count(F.lit(1)).alias("n"), F.sum("risk_score").alias("s"),
                   F.max("created_at").alias("t")))
    by_count = Window.partitionBy("user_id", "of_drug").orderBy(F.col("n").desc(), F.col("drug_name").asc())
    of_level, of_drug = F.col("of_drug") == 0, F.col("of_drug") == 1
    per_user = (counts.withColumn("rank", F.row_number().over(by_count)).where(of_level | (F.col("rank") <= k))
                .groupBy("user_id").agg(
                    F.sum(F.when(of_level, F.col("n"))).alias("total_runs"),
                    F.sum(F.when(of_level, F.col("s"))).alias("_s"), F.max("t").alias("last_assessment_at"),
                    F.collect_list(F.when(of_level, F.struct("level", "n"))).alias("_levels"),
                    F.collect_list(F.when(of_drug, F.struct("rank", "drug_name"))).alias("_top")))
    total = F.coalesce(F.col("total_runs"), F.lit(0)).cast("bigint")
    return users.join(per_user, "user_id", "left").select(
        "user_id", total.alias("total_runs"), mean_as_double("_s", total).alias("mean_score"),
        _mapped(F.col("_levels")).alias("level_counts"), _names(F.col("_top")).alias("top_drugs"), "last_assessment_at")


# ---------------------------------------------------------------- summaries

def community_runs(runs: DataFrame, assessments: DataFrame) -> DataFrame:
    """Finished runs with their assessment counts (0 when a run has no assessment)."""
    a = assessments.select("run_id", "variant_count", "high_risk_variants")
    return (finished_runs(runs).join(a, "run_id", "left")
            .withColumn("variant_count", F.coalesce("variant_count", F.lit(0)))
            .withColumn("high_risk_variants", F.coalesce("high_risk_variants", F.lit(0))))


def summarize_by_drug(community: DataFrame) -> DataFrame:
    """Per-drug statistics over community runs (see :func:`drug_summary`)."""
    g = community.groupBy("drug_name").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("risk_score").alias("_s"),
        _level_count("HIGH").alias("high"), _level_count("MODERATE").alias("moderate"),
        _level_count("LOW").alias("low"),
        F.sum("variant_count").alias("_v"), F.sum("high_risk_variants").alias("_h"))
    return g.select("drug_name", "runs", mean_as_double("_s", "runs").alias("mean_score"),
                    "high", "moderate", "low",
                    mean_as_double("_v", "runs").alias("mean_variant_count"),
                    mean_as_double("_h", "runs").alias("mean_high_risk"))


def drug_summary(runs: DataFrame, assessments: DataFrame, drug: str | None = None,
                 view_name: str | None = "drug_summary") -> DataFrame:
    """Per drug: runs, mean score, level counts, mean variant and high-risk counts.

    Runs without an assessment count 0 variants. The result is also published as
    a temporary view (``view_name``) for SQL and dashboard readers.
    """
    if drug:
        runs = runs.where(F.col("drug_name") == drug)
    out = summarize_by_drug(community_runs(runs, assessments))
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


DRUG_SUMMARY_SQL = """
WITH c AS (
  SELECT r.drug_name, r.risk_score, regexp_replace(upper(trim(r.risk_level)), '_RISK$', '') AS level,
         coalesce(a.variant_count, 0) AS vc, coalesce(a.high_risk_variants, 0) AS hr
  FROM runs r LEFT JOIN run_assessments a ON r.run_id = a.run_id
  WHERE length(trim(r.risk_level)) > 0)
SELECT drug_name, count(*) AS runs, CAST(avg(risk_score) AS DOUBLE) AS mean_score,
       count_if(level = 'HIGH') AS high, count_if(level = 'MODERATE') AS moderate, count_if(level = 'LOW') AS low,
       CAST(avg(vc) AS DOUBLE) AS mean_variant_count, CAST(avg(hr) AS DOUBLE) AS mean_high_risk
FROM c GROUP BY drug_name
"""


def global_summary(runs: DataFrame) -> DataFrame:
    """One row over finished runs: total, distinct users and drugs, mean score, level counts."""
    g = finished_runs(runs).agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("drug_name").alias("distinct_drugs"),
        F.sum("risk_score").alias("_s"),
        _level_count("HIGH").alias("high"), _level_count("MODERATE").alias("moderate"),
        _level_count("LOW").alias("low"))
    return g.select("total_runs", "distinct_users", "distinct_drugs",
                    mean_as_double("_s", "total_runs").alias("mean_score"), "high", "moderate", "low")


GLOBAL_SUMMARY_SQL = """
WITH f AS (SELECT *, regexp_replace(upper(trim(risk_level)), '_RISK$', '') AS level
           FROM runs WHERE length(trim(risk_level)) > 0)
SELECT count(*) AS total_runs, count(DISTINCT user_id) AS distinct_users, count(DISTINCT drug_name) AS distinct_drugs,
       coalesce(CAST(avg(risk_score) AS DOUBLE), 0.0) AS mean_score,
       count_if(level = 'HIGH') AS high, count_if(level = 'MODERATE') AS moderate, count_if(level = 'LOW') AS low
FROM f
"""


def user_vs_community(runs: DataFrame) -> DataFrame:
    """Each finished run beside its drug cohort: cohort size, cohort mean and difference.

    The cohort statistics are a per-drug aggregate (small, one row per drug), so
    adaptive execution broadcasts it at runtime when it is small and otherwise
    falls back to a skew-aware shuffle join; a hot drug never lands in one task.
    """
    f = finished_runs(runs)
    cohort = (f.groupBy("drug_name").agg(F.count(F.lit(1)).alias("cohort_runs"), F.sum("risk_score").alias("_s"))
              .select("drug_name", "cohort_runs", mean_as_double("_s", "cohort_runs").alias("cohort_mean")))
    return (f.join(cohort, "drug_name")
            .select("run_id", "user_id", "drug_name", "risk_score", "cohort_runs", "cohort_mean",
                    (F.col("risk_score").cast("double") - F.col("cohort_mean")).alias("difference")))


USER_VS_COMMUNITY_SQL = """
WITH f AS (SELECT * FROM runs WHERE length(trim(risk_level)) > 0),
c AS (SELECT drug_name, count(*) AS cohort_runs, CAST(avg(risk_score) AS DOUBLE) AS cohort_mean FROM f GROUP BY drug_name)
SELECT f.run_id, f.user_id, f.drug_name, f.risk_score, c.cohort_runs, c.cohort_mean,
       CAST(f.risk_score AS DOUBLE) - c.cohort_mean AS difference
FROM f JOIN c USING (drug_name)
"""


# ---------------------------------------------------------------- dashboards

def dashboard_mean_score_by_drug(runs: DataFrame) -> DataFrame:
    """Mean risk score and run count per drug over finished runs."""
    g = finished_runs(runs).groupBy("drug_name").agg(F.count(F.lit(1)).alias("runs"), F.sum("risk_score").alias("_s"))
    return g.select("drug_name", "runs", mean_as_double("_s", "runs").alias("mean_score"))


DASHBOARD_MEAN_SCORE_BY_DRUG_SQL = """
SELECT drug_name, count(*) AS runs, CAST(avg(risk_score) AS DOUBLE) AS mean_score
FROM runs WHERE length(trim(risk_level)) > 0 GROUP BY drug_name
"""


def dashboard_drug_level_counts(runs: DataFrame) -> DataFrame:
    """One row per drug with a column per level (fixed pivot) plus other and total."""
    g = finished_runs(runs).groupBy("drug_name").agg(
        _level_count("HIGH").alias("high"), _level_count("MODERATE").alias("moderate"),
        _level_count("LOW").alias("low"),
        F.count_if(~F.col("level").isin("HIGH", "MODERATE", "LOW")).alias("other"))
    return g.withColumn("total", F.col("high") + F.col("moderate") + F.col("low") + F.col("other"))


DASHBOARD_DRUG_LEVEL_COUNTS_SQL = """
WITH f AS (SELECT drug_name, regexp_replace(upper(trim(risk_level)), '_RISK$', '') AS level
           FROM runs WHERE length(trim(risk_level)) > 0)
SELECT drug_name, count_if(level = 'HIGH') AS high, count_if(level = 'MODERATE') AS moderate,
       count_if(level = 'LOW') AS low, count_if(level NOT IN ('HIGH', 'MODERATE', 'LOW')) AS other, count(*) AS total
FROM f GROUP BY drug_name
"""


def score_bucket(score: str | F.Column = "risk_score") -> F.Column:
    """Risk score rounded half up to one decimal, as decimal(2,1)."""
    c = F.col(score) if isinstance(score, str) else score
    return F.round(c.cast("decimal(10,4)"), 1).cast("decimal(2,1)")


def dashboard_score_histogram(runs: DataFrame) -> DataFrame:
    """Finished runs per one-decimal score bucket; empty buckets have no row."""
    return (finished_runs(runs).groupBy(score_bucket().alias("bucket"))
            .agg(F.count(F.lit(1)).alias("runs")))


DASHBOARD_SCORE_HISTOGRAM_SQL = """
SELECT CAST(round(risk_score, 1) AS DECIMAL(2,1)) AS bucket, count(*) AS runs
FROM runs WHERE length(trim(risk_level)) > 0 GROUP BY 1
"""


def dashboard_drug_score_stats(runs: DataFrame) -> DataFrame:
    """Count, min, max, mean and sample standard deviation of scores per drug."""
    g = finished_runs(runs).groupBy("drug_name").agg(
        F.count(F.lit(1)).alias("runs"), F.min("risk_score").alias("min_score"),
        F.max("risk_score").alias("max_score"), F.sum("risk_score").alias("_s"),
        F.stddev_samp(F.col("risk_score").cast("double")).alias("stddev_score"))
    return g.select("drug_name", "runs", "min_score", "max_score",
                    mean_as_double("_s", "runs").alias("mean_score"), "stddev_score")


DASHBOARD_DRUG_SCORE_STATS_SQL = """
SELECT drug_name, count(*) AS runs, min(risk_score) AS min_score, max(risk_score) AS max_score,
       CAST(avg(risk_score) AS DOUBLE) AS mean_score, stddev_samp(CAST(risk_score AS DOUBLE)) AS stddev_score
FROM runs WHERE length(trim(risk_level)) > 0 GROUP BY drug_name
"""


def filter_runs(runs: DataFrame, drug: str | None = None, user: str | None = None,
                level: str | None = None, score: float | str | None = None) -> DataFrame:
    """Runs matching the optional filters, combined with AND.

    An empty or null drug means no drug filter; ``score`` keeps runs whose score
    rounded half up to one decimal equals it.
    """
    cond = F.lit(True)
    if drug:
        cond = cond & (F.col("drug_name") == drug)
    if user is not None:
        cond = cond & (F.col("user_id") == user)
    if level is not None:
        cond = cond & (F.col("risk_level") == level)
    if score is not None:
        cond = cond & (score_bucket() == F.lit(str(score)).cast("decimal(2,1)"))
    return runs.where(cond).select("run_id", "user_id", "drug_name", "risk_score", "risk_level", "created_at")


# ---------------------------------------------------------------- per-run views

def _alternatives_by_run(alternatives: DataFrame, fields: Iterable[str]) -> DataFrame:
    """run_id -> alternatives ordered by alternative_id, stored copies removed.

    Copies of an alternative are identical rows, so ``array_distinct`` over the
    collected structs removes them inside the per-run group; the group of one
    run is small, and no separate de-duplication shuffle is needed.
    """
    fields = list(fields)
    s = F.struct(F.col("alternative_id"), *[F.col(c) for c in fields])
    return (alternatives.groupBy("run_id")
            .agg(F.array_sort(F.array_distinct(F.collect_list(s))).alias("_alts"))
            .select("run_id", F.transform("_alts", lambda x: F.struct(*[x[c].alias(c) for c in fields]))
                    .alias("alternatives")))


def _empty_if_null(col: str, fields: dict[str, str]) -> F.Column:
    typ = "array<struct<" + ",".join(f"{k}:{v}" for k, v in fields.items()) + ">>"
    return F.coalesce(F.col(col), F.array().cast(typ)).alias(col)


def run_details(runs: DataFrame, assessments: DataFrame, alternatives: DataFrame,
                run_ids: DataFrame) -> DataFrame:
    """Requested runs with assessment fields and nested alternatives.

    ``run_ids`` is a one-column DataFrame of ids; unknown ids give no row. The id
    set is applied as a semi-join, so the child tables are filtered on run_id
    before their joins.
    """
    ids = run_ids.select(F.col(run_ids.columns[0]).cast("bigint").alias("run_id")).distinct()
    sel = runs.join(ids, "run_id", "left_semi")
    a = assessments.join(ids, "run_id", "left_semi").select("run_id", "confidence", "variant_count",
                                                            "high_risk_variants")
    alts = _alternatives_by_run(alternatives.join(ids, "run_id", "left_semi"),
                                ["alternative_drug", "reason", "confidence_score"])
    out = sel.join(a, "run_id", "left").join(alts, "run_id", "left")
    return out.select("run_id", "user_id", "drug_name", "risk_score", "risk_level", "confidence",
                      "variant_count", "high_risk_variants",
                      _empty_if_null("alternatives", {"alternative_drug": "string", "reason": "string",
                                                      "confidence_score": "decimal(5,4)"}))


def position_in_group(df: DataFrame, key: str, ts: str, tiebreak: str, out: str = "position",
                      bucket: str = "hour") -> DataFrame:
    """1-based position within ``key`` by ``ts`` then ``tiebreak``, both descending.

    Exact and skew-safe: rows are split into (key, time bucket) groups. A small
    table of counts per bucket gives each bucket the number of newer rows of its
    key (a running sum over at most one row per bucket), and ``row_number``
    runs inside the (key, bucket) groups only. A key holding a third of all rows
    is therefore spread over many tasks instead of being sorted in one.
    """
    b = df.withColumn("_bucket", F.date_trunc(bucket, F.col(ts)))
    counts = b.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(key).orderBy(F.col("_bucket").desc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(key, "_bucket").orderBy(F.col(ts).desc(), F.col(tiebreak).desc())
    return (b.join(offsets, [key, "_bucket"], "left")
            .withColumn(out, (F.col("_offset") + F.row_number().over(inner)).cast("int"))
            .drop("_bucket", "_offset"))


def user_history(runs: DataFrame, assessments: DataFrame, alternatives: DataFrame) -> DataFrame:
    """Every user's runs newest first with confidence and nested alternatives."""
    a = assessments.select("run_id", "confidence")
    alts = _alternatives_by_run(alternatives, ["alternative_drug", "confidence_score"])
    r = runs.select("run_id", "user_id", "drug_name", "risk_score", "risk_level", "created_at")
    ranked = position_in_group(r, "user_id", "created_at", "run_id")
    out = ranked.join(a, "run_id", "left").join(alts, "run_id", "left")
    return out.select("user_id", "position", "run_id", "drug_name", "risk_score", "risk_level", "confidence",
                      "created_at",
                      _empty_if_null("alternatives", {"alternative_drug": "string",
                                                      "confidence_score": "decimal(5,4)"}))


def latest_run(runs: DataFrame) -> DataFrame:
    """The newest run per user (greatest created_at, then greatest run_id); failed runs count."""
    cols = ["run_id", "drug_name", "risk_score", "risk_level", "created_at"]
    g = runs.groupBy("user_id").agg(
        F.max_by(F.struct(*cols), F.struct("created_at", "run_id")).alias("_r"))
    return g.select("user_id", *[F.col("_r")[c].alias(c) for c in cols])


LATEST_RUN_SQL = """
SELECT user_id, run_id, drug_name, risk_score, risk_level, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, run_id DESC) AS rn FROM runs)
WHERE rn = 1
"""


# ---------------------------------------------------------------- enrichment

# Neutral texts used when no guidance row matches a run's drug.
DEFAULT_GUIDANCE = {
    "clinical_evidence": "No curated evidence is on file for this drug.",
    "recommendation": "Follow the standard prescribing information.",
    "alternative_evidence": "No curated alternative is on file for this drug.",
    "dosage_guidance": "Use the labelled dosing.",
}


def attach_drug_guidance(runs: DataFrame, guidance: DataFrame) -> DataFrame:
    """Attach caller-supplied guidance text by ``upper(drug_name) == drug_key``.

    Spark broadcasts the guidance table if its bytes allow and shuffles both sides otherwise.
    """
    g = guidance.select(F.col("drug_key").alias("_key"), F.lit(True).alias("_hit"),
                        *[F.col(c).alias("_g_" + c) for c in DEFAULT_GUIDANCE])
    j = runs.select("run_id", "drug_name").join(g, F.upper(F.col("drug_name")) == F.col("_key"), "left")
    matched = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select("run_id", "drug_name", matched.alias("matched"),
                    *[F.coalesce(F.col("_g_" + c), F.lit(text)).alias(c) for c, text in DEFAULT_GUIDANCE.items()])


def gene_from_explanation(runs: DataFrame) -> DataFrame:
    """The first word of the explanation naming a known pharmacogene, else 'Unknown'."""
    return runs.select("run_id", gene_from_text("explanation").alias("gene"))


GENE_FROM_EXPLANATION_SQL = """
SELECT run_id, coalesce(list_filter(string_split(explanation, ' '),
         lambda x: contains(x, 'CYP') OR contains(x, 'VKORC1') OR contains(x, 'SLCO1B1'))[1], 'Unknown') AS gene
FROM runs
"""


# ---------------------------------------------------------------- approximate

def approx_distinct_users_per_drug(runs: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimated distinct users per drug, from one theta sketch each.

    A sketch keeps up to 2^``log_entries`` hashed users: it counts exactly until it is
    full and has a relative standard deviation of 2^(-``log_entries``/2), 0.8%, beyond.
    """
    users = F.theta_sketch_estimate(F.theta_sketch_agg("user_id", log_entries))
    return finished_runs(runs).groupBy("drug_name").agg(
        F.count(F.lit(1)).alias("runs"), F.coalesce(users, F.lit(0)).cast("bigint").alias("approx_users"))


def approx_score_quantiles_per_drug(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of scores per drug.

    ``percentile_approx`` keeps a bounded quantile summary per drug (rank error
    about 1/accuracy of the group size) and returns actual stored scores.
    """
    f = finished_runs(runs).withColumn("_s", F.col("risk_score").cast("double"))
    q = F.percentile_approx("_s", [0.25, 0.5, 0.75, 0.9], accuracy)
    g = f.groupBy("drug_name").agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
    return g.select("drug_name", "runs", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])])


# DuckDB statements of the nested-output reports (maps and lists of structs).

COMMUNITY_ANALYTICS_SQL = """
WITH f AS (SELECT drug_name, risk_score, regexp_replace(upper(trim(risk_level)), '_RISK$', '') AS level
           FROM runs WHERE length(trim(risk_level)) > 0),
l AS (SELECT level, count(*) AS n FROM f GROUP BY level),
d AS (SELECT drug_name, count(*) AS n FROM f GROUP BY drug_name)
SELECT (SELECT count(*) FROM f) AS total_runs, coalesce((SELECT CAST(avg(risk_score) AS DOUBLE) FROM f), 0.0) AS mean_score,
       (SELECT coalesce(map_from_entries(list(struct_pack(k := level, v := n))), MAP {}) FROM l) AS level_counts,
       (SELECT coalesce(list(drug_name ORDER BY n DESC, drug_name), []) FROM (SELECT * FROM d ORDER BY n DESC, drug_name LIMIT 5))
         AS top_drugs
"""

USER_ANALYTICS_SQL = """
WITH users AS (SELECT user_id FROM runs WHERE user_id IS NOT NULL UNION SELECT user_id FROM assessment_requests
               WHERE user_id IS NOT NULL),
f AS (SELECT user_id, drug_name, risk_score, created_at, regexp_replace(upper(trim(risk_level)), '_RISK$', '') AS level
      FROM runs WHERE length(trim(risk_level)) > 0),
t AS (SELECT user_id, count(*) AS total_runs, CAST(avg(risk_score) AS DOUBLE) AS mean_score, max(created_at) AS last_at
      FROM f GROUP BY user_id),
l AS (SELECT user_id, map_from_entries(list(struct_pack(k := level, v := n))) AS level_counts
      FROM (SELECT user_id, level, count(*) AS n FROM f GROUP BY user_id, level) GROUP BY user_id),
d AS (SELECT user_id, list(drug_name ORDER BY n DESC, drug_name) AS top_drugs FROM (
        SELECT user_id, drug_name, n, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, drug_name) AS rk
        FROM (SELECT user_id, drug_name, count(*) AS n FROM f GROUP BY user_id, drug_name)) WHERE rk <= 5 GROUP BY user_id)
SELECT u.user_id, coalesce(t.total_runs, 0) AS total_runs, coalesce(t.mean_score, 0.0) AS mean_score,
       coalesce(l.level_counts, MAP {}) AS level_counts, coalesce(d.top_drugs, []) AS top_drugs, t.last_at AS last_assessment_at
FROM users u LEFT JOIN t USING (user_id) LEFT JOIN l USING (user_id) LEFT JOIN d USING (user_id)
"""

USER_HISTORY_SQL = """
WITH a AS (SELECT run_id, list(struct_pack(alternative_drug := alternative_drug, confidence_score := confidence_score)
                               ORDER BY alternative_id) AS alternatives
           FROM (SELECT DISTINCT alternative_id, run_id, alternative_drug, confidence_score FROM run_alternatives)
           GROUP BY run_id)
SELECT r.user_id, CAST(row_number() OVER (PARTITION BY r.user_id ORDER BY r.created_at DESC, r.run_id DESC) AS INTEGER)
         AS position, r.run_id, r.drug_name, r.risk_score, r.risk_level, s.confidence, r.created_at,
       coalesce(a.alternatives, []) AS alternatives
FROM runs r LEFT JOIN run_assessments s ON r.run_id = s.run_id LEFT JOIN a ON r.run_id = a.run_id
"""

RUN_DETAILS_SQL = """
WITH ids AS (SELECT run_id FROM runs WHERE run_id % 7 = 0 UNION SELECT -1),
a AS (SELECT run_id, list(struct_pack(alternative_drug := alternative_drug, reason := reason,
                                      confidence_score := confidence_score) ORDER BY alternative_id) AS alternatives
      FROM (SELECT DISTINCT alternative_id, run_id, alternative_drug, reason, confidence_score FROM run_alternatives)
      GROUP BY run_id)
SELECT r.run_id, r.user_id, r.drug_name, r.risk_score, r.risk_level, s.confidence, s.variant_count,
       s.high_risk_variants, coalesce(a.alternatives, []) AS alternatives
FROM runs r JOIN ids ON r.run_id = ids.run_id LEFT JOIN run_assessments s ON r.run_id = s.run_id
     LEFT JOIN a ON r.run_id = a.run_id
"""

ATTACH_DRUG_GUIDANCE_SQL = """
SELECT r.run_id, r.drug_name, g.drug_key IS NOT NULL AS matched,
       coalesce(g.clinical_evidence, 'No curated evidence is on file for this drug.') AS clinical_evidence,
       coalesce(g.recommendation, 'Follow the standard prescribing information.') AS recommendation,
       coalesce(g.alternative_evidence, 'No curated alternative is on file for this drug.') AS alternative_evidence,
       coalesce(g.dosage_guidance, 'Use the labelled dosing.') AS dosage_guidance
FROM runs r LEFT JOIN drug_guidance g ON upper(r.drug_name) = g.drug_key
"""
