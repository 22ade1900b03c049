"""INFO-key extraction against a plain statement of the rule, on generated INFO strings."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from allelix.functions.info import info_value

KEYS = ["GENE", "Gene", "IMPACT", "SNPEFF_IMPACT", "CLNSIG", "CLIN_SIG", "Drug", "DP"]
TOKENS = st.lists(st.tuples(st.sampled_from(KEYS), st.sampled_from(["", "CYP2C9", "HIGH", "x;y", "a=b", " v "])),
                  max_size=5)


def expected(info: str | None, key: str) -> str | None:
    """First occurrence of key= anywhere; value to the next ';', or the rest when it starts with ';'."""
    if info is None:
        return None
    i = info.find(key + "=")
    if i < 0:
        return None
    rest = info[i + len(key) + 1:]
    if rest.startswith(";"):
        return rest
    return rest.split(";", 1)[0]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=st.lists(TOKENS, min_size=1, max_size=8))
def test_info_value_matches_rule(spark, items):
    infos = [";".join(f"{k}={v}" for k, v in toks) for toks in items] + [None, ".", "GENE="]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(infos)], "id int, info string")
    cols = [info_value(F.col("info"), k).alias(k) for k in KEYS]
    for row in df.select("id", "info", *cols).collect():
        for k in KEYS:
            assert row[k] == expected(row["info"], k), (row["info"], k)


def test_strict_keys_match_whole_keys_only(spark):
    df = spark.createDataFrame([("SNPEFF_IMPACT=LOW;IMPACT=HIGH",), ("GENE=;IMPACT=HIGH",), ("XGENE=a",)], "info string")
    got = df.select(info_value(F.col("info"), "IMPACT", strict=True).alias("impact"),
                    info_value(F.col("info"), "GENE", strict=True).alias("gene")).collect()
    assert [(r.impact, r.gene) for r in got] == [("HIGH", None), ("HIGH", ""), (None, None)]
