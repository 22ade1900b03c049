"""Analytics over runs on hand-built rows: normalisation, empty users, exact positions and top-k ties."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from allelix.operators import runs

RUN_SCHEMA = ("run_id long, user_id string, drug_name string, risk_score decimal(5,4), risk_level string, "
              "explanation string, created_at timestamp, updated_at timestamp")
REQ_SCHEMA = "request_id long, user_id string, drug_name string, vcf_content string, created_at timestamp"


def _runs(spark, rows):
    t0 = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, u, d, Decimal(s), lv, None, t0 + dt.timedelta(hours=h), None)
                                  for i, u, d, s, lv, h in rows], RUN_SCHEMA)


def test_levels_and_failed_runs(spark):
    r = _runs(spark, [(1, "a", "Warfarin", "0.8", "HIGH", 1), (2, "a", "Warfarin", "0.8", " high_risk ", 2),
                      (3, "a", "Codeine", "0", "", 3), (4, "b", "Codeine", "0.2", "LOW_RISK", 4)])
    got = {(x.drug_name, x.risk_level): x.runs for x in runs.level_distribution(r).collect()}
    assert got == {("Warfarin", "HIGH"): 2, ("Codeine", "LOW"): 1, (None, "HIGH"): 2, (None, "LOW"): 1}
    g = runs.global_summary(r).first()
    assert (g.total_runs, g.high, g.low, g.distinct_users) == (3, 2, 1, 2)


def test_user_without_runs_gets_empty_values(spark):
    r = _runs(spark, [(1, "a", "Warfarin", "0.8", "HIGH", 1), (2, "c", "Codeine", "0", "", 1)])
    req = spark.createDataFrame([(9, "b", "Codeine", "x", dt.datetime(2025, 1, 1)), (10, None, "x", "y", None)],
                                REQ_SCHEMA)
    got = {x.user_id: x for x in runs.user_analytics(r, req).collect()}
    assert set(got) == {"a", "b", "c"}
    for u in ("b", "c"):
        assert (got[u].total_runs, got[u].mean_score, got[u].level_counts, got[u].top_drugs,
                got[u].last_assessment_at) == (0, 0.0, {}, [], None)
    assert got["a"].level_counts == {"HIGH": 1} and got["a"].top_drugs == ["Warfarin"]


def test_positions_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        user = "hot" if i % 3 else f"u{i % 7}"       # one user holds two thirds of the rows
        rows.append((i, user, "Warfarin", "0.5", "LOW", rng.randint(0, 200)))   # many equal times
    r = _runs(spark, rows).repartition(5)
    got = {x.run_id: x.position for x in runs.position_in_group(r, "user_id", "created_at", "run_id").collect()}
    by_user = {}
    for i, u, *_, h in rows:
        by_user.setdefault(u, []).append((h, i))
    for u, items in by_user.items():
        for pos, (_, i) in enumerate(sorted(items, reverse=True), start=1):
            assert got[i] == pos


def test_top_drugs_ties_by_name(spark):
    r = _runs(spark, [(1, "a", "b", "0.5", "LOW", 1), (2, "a", "a", "0.5", "LOW", 1), (3, "a", "c", "0.5", "LOW", 1),
                      (4, "a", "c", "0.5", "LOW", 1)])
    assert [(x.rank, x.drug_name) for x in runs.top_drugs(r, 2).orderBy("rank").collect()] == [(1, "c"), (2, "a")]
    per_user = runs.top_drugs_per_user(r, 2).orderBy("rank").collect()
    assert [(x.rank, x.drug_name) for x in per_user] == [(1, "c"), (2, "a")]


def test_approximate_queries(spark):
    rows = [(i, f"u{i % 150}" if i < 3000 else f"v{i}", "big" if i % 2 else "small", f"0.{i % 10}", "LOW", 0)
            for i in range(6000)]
    r = _runs(spark, rows)
    exact = {x.drug_name: x.n for x in runs.finished_runs(r).groupBy("drug_name")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    got = {x.drug_name: x.approx_users for x in runs.approx_distinct_users_per_drug(r).collect()}
    for d, n in exact.items():
        assert got[d] == n if n < 100 else abs(got[d] - n) <= 0.05 * n
    q = runs.approx_score_quantiles_per_drug(r).collect()
    assert all(x.q25 <= x.q50 <= x.q75 <= x.q90 for x in q)


def test_filter_runs_combines_filters(spark):
    r = _runs(spark, [(1, "a", "Warfarin", "0.45", "HIGH", 1), (2, "b", "Warfarin", "0.44", "HIGH", 1),
                      (3, "a", "Codeine", "0.45", "HIGH", 1), (4, "a", "Warfarin", "0.45", "LOW", 1)])
    def ids(df):
        return sorted(x.run_id for x in df.collect())

    assert ids(runs.filter_runs(r)) == [1, 2, 3, 4]
    assert ids(runs.filter_runs(r, drug="", level="HIGH")) == [1, 2, 3]
    assert ids(runs.filter_runs(r, drug="Warfarin", level="HIGH")) == [1, 2]
    assert ids(runs.filter_runs(r, drug="Warfarin", score=0.5)) == [1, 4]
    assert ids(runs.filter_runs(r, user="b")) == [2]


def test_quantiles_and_distinct_users_against_brute_force(spark, small):
    import math

    from allelix.sources.tables import Tables

    r = Tables(spark, small).runs
    finished = [x for x in r.collect() if x.risk_level is not None and x.risk_level.strip()]
    by_drug = {}
    for x in finished:
        by_drug.setdefault(x.drug_name, []).append(x)
    quants = {x.drug_name: x for x in runs.approx_score_quantiles_per_drug(r).collect()}
    users = {x.drug_name: x for x in runs.approx_distinct_users_per_drug(r).collect()}
    assert set(quants) == set(by_drug) == set(users)
    for drug, rows in by_drug.items():
        scores = sorted(float(x.risk_score) for x in rows)
        n = len(scores)
        tol = max(1, math.ceil(0.01 * n))
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            target = math.ceil(q * n)
            v = getattr(quants[drug], name)
            ranks = [i + 1 for i, s in enumerate(scores) if s == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol, (drug, name)
        exact = len({x.user_id for x in rows})
        assert users[drug].approx_users == exact if exact < 100 else abs(users[drug].approx_users - exact) <= 0.05 * exact
        assert quants[drug].runs == n


def test_reports_over_thousands_of_drugs(spark):
    """Drug i of 3,000 has 1 + i % 4 runs, all of one user; names break ties."""
    t = dt.datetime(2025, 1, 1)
    many = spark.range(3000).select(
        F.explode(F.sequence(F.lit(0), F.col("id") % 4)).alias("run_id"), F.lit("a").alias("user_id"),
        F.format_string("drug%04d", "id").alias("drug_name"), F.lit("0.5").cast("decimal(5,4)").alias("risk_score"),
        F.when(F.col("id") < 1000, "HIGH").otherwise("low_risk").alias("risk_level"), F.lit(t).alias("created_at"))
    whole = runs.community_analytics(many).first()
    one, = runs.user_analytics(many, many).collect()
    for got in (whole, one):
        assert (got.total_runs, got.mean_score, got.level_counts) == (7500, 0.5, {"HIGH": 2500, "LOW": 5000})
        assert got.top_drugs == ["drug0003", "drug0007", "drug0011", "drug0015", "drug0019"]
    assert runs.community_analytics(many, drug="drug0002").first().total_runs == 3


def test_distinct_users_are_exact_for_small_groups_and_close_for_large_ones(spark):
    rows = spark.range(100_000).select(F.when(F.col("id") < 198, "few").otherwise("many").alias("drug_name"),
                                       F.lit("LOW").alias("risk_level"), F.floor(F.col("id") / 2).cast("string").alias("user_id"))
    rows = rows.union(spark.createDataFrame([("nobody", "LOW", None)], rows.schema))
    got = {r.drug_name: (r.runs, r.approx_users) for r in runs.approx_distinct_users_per_drug(rows).collect()}
    assert got["few"] == (198, 99) and got["nobody"] == (1, 0)
    assert abs(got["many"][1] / 49_901 - 1) < 0.05
