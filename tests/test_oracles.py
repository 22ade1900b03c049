"""Every deterministic job against its SQL statement, on the smallest tables and on the odd copy.

The odd copy holds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from allelix.operators import  runs, variants
from allelix.plans import  run_reports, variant_jobs
from allelix.sources.tables import Tables
from tests.helpers import assert_same, duck


def test_variant_alternatives_match_sql(spark, small):
    t = Tables(spark, small)
    out = variants.variant_alternatives(t.variant_calls).drop("created_at")
    assert_same(out, duck(small), variants.VARIANT_ALTERNATIVES_SQL)


NESTED = [
    (run_reports.community_analytics, runs.COMMUNITY_ANALYTICS_SQL),
    (run_reports.community_reports_by_drug, runs.COMMUNITY_REPORTS_BY_DRUG_SQL),
    (variant_jobs.prescription_gene_alerts, variants.PRESCRIPTION_GENE_ALERTS_SQL),
    (run_reports.user_analytics, runs.USER_ANALYTICS_SQL),
    (run_reports.user_history, runs.USER_HISTORY_SQL),
    (run_reports.attach_drug_guidance, runs.ATTACH_DRUG_GUIDANCE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", NESTED, ids=[c[0].__name__ for c in NESTED])
def test_nested_reports_match_sql(spark, data_dir, folder_name, job, sql):
    folder = f"{data_dir}/{folder_name}"
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_run_details_match_sql(spark, data_dir, folder_name):
    from pyspark.sql import functions as F
    folder = f"{data_dir}/{folder_name}"
    t = Tables(spark, folder)
    ids = t.runs.select("run_id").where(F.col("run_id") % 7 == 0).unionByName(
        spark.range(1).select(F.lit(-1).cast("bigint").alias("run_id")))
    assert_same(runs.run_details(t.runs, t.run_assessments, t.run_alternatives, ids), duck(folder), runs.RUN_DETAILS_SQL)
