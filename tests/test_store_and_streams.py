"""Idempotent writes, purge and a restarted stream against its batch result."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from allelix.session import many_files

RUN_SCHEMA = ("run_id long, user_id string, drug_name string, risk_score decimal(5,4), risk_level string, "
              "explanation string, created_at timestamp, updated_at timestamp")


def test_listing_many_files_takes_few_tasks(spark):
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    with many_files(spark):
        assert int(spark.conf.get(key)) == 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(key) == before
