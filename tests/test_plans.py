"""Physical plans of the jobs: no Python evaluation in the hot path and no Cartesian products."""

from __future__ import annotations

import contextlib
import io

import pytest

from allelix.plans import assessment_jobs, run_reports, serving_jobs, upload_jobs, variant_jobs

JOBS = [
    assessment_jobs.assess_requests_enhanced, assessment_jobs.drug_risk_report, assessment_jobs.run_features,
    assessment_jobs.relevant_variants, assessment_jobs.gene_evidence,
    run_reports.user_analytics, run_reports.community_analytics, run_reports.user_history, run_reports.latest_run,
    run_reports.user_vs_community,
    run_reports.attach_drug_guidance, run_reports.approx_distinct_users_per_drug,
    variant_jobs.upload_interactions, variant_jobs.enhanced_training_features, variant_jobs.baseline_training_features,
    variant_jobs.gene_hotspots, variant_jobs.drug_interaction_mentions,
    serving_jobs.heuristic_scores, serving_jobs.stratified_split, upload_jobs.discover_uploads,
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_on_the_jvm(spark, small, job):
    text = plan_text(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert node not in text


def test_vcf_assessment_needs_no_shuffle(spark, small):
    text = plan_text(assessment_jobs.run_features(spark, small))
    exchanges = [line for line in text.splitlines() if line.strip().startswith(("+- Exchange", "Exchange"))]
    assert len(exchanges) <= 1
    assert "hashpartitioning" not in text.lower()


def test_parquet_scans_are_pruned(spark, small):
    text = plan_text(run_reports.latest_run(spark, small))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schema and all("explanation" not in s and "updated_at" not in s for s in schema)
