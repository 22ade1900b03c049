"""Consistency checks over the stored runs and their child tables.

Every check looks at items (rows, or distinct keys) and finds some of them in violation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allelix.functions.levels import is_finished

CHECKS = ["assessment_without_run", "alternative_without_run", "variant_without_run", "repeated_assessment",
          "repeated_alternative", "repeated_variant", "missing_assessment", "different_result"]


def _found(check: str, items: DataFrame, key: str, violated: Column) -> DataFrame:
    """Items per check: those in order as one row, the others by their id."""
    items = items.select(F.lit(check).alias("check_name"), violated.alias("violated"), F.col(key).cast("bigint").alias("id"))
    return (items.withColumn("id", F.when(F.col("violated"), F.col("id")))
            .groupBy("check_name", "violated", "id").agg(F.count(F.lit(1)).alias("items")))


def audit_items(runs: DataFrame, assessments: DataFrame, alternatives: DataFrame, variants: DataFrame) -> DataFrame:
    """check_name, violated, id and number of items; ``id`` is null for the items in order.

    An orphan is named by its own id, a repeated key by the key. An assessment differs if no stored
    row of its run has the same score and level.
    """
    known = runs.select("run_id").distinct().withColumn("known", F.lit(True))
    orphan = F.col("known").isNull()
    repeated = F.col("copies") > 1

    def copies(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))

    results = runs.select("run_id", "risk_score", "risk_level").distinct().withColumn("same", F.lit(True)).alias("r")
    placed = assessments.join(known, "run_id", "left_semi").alias("a")
    compared = placed.join(results, (F.col("a.run_id") == F.col("r.run_id"))
                           & F.col("a.risk_score").eqNullSafe(F.col("r.risk_score"))
                           & F.col("a.risk_level").eqNullSafe(F.col("r.risk_level")), "left")
    assessed = assessments.select("run_id").distinct().withColumn("assessed", F.lit(True))
    finished = runs.where(is_finished("risk_level")).select("run_id").join(assessed, "run_id", "left")
    return reduce(DataFrame.unionByName, [
        _found("assessment_without_run", assessments.join(known, "run_id", "left"), "assessment_id", orphan),
        _found("alternative_without_run", alternatives.join(known, "run_id", "left"), "alternative_id", orphan),
        _found("variant_without_run", variants.join(known, "run_id", "left"), "run_variant_id", orphan),
        _found("repeated_assessment", copies(assessments, "run_id"), "run_id", repeated),
        _found("repeated_alternative", copies(alternatives, "alternative_id"), "alternative_id", repeated),
        _found("repeated_variant", copies(variants, "run_variant_id"), "run_variant_id", repeated),
        _found("missing_assessment", finished, "run_id", F.col("assessed").isNull()),
        _found("different_result", compared, "assessment_id", F.col("same").isNull())])


def audit_report(items: DataFrame) -> DataFrame:
    """Items checked and violations of every check, 0 where there is nothing to check."""
    names = items.sparkSession.createDataFrame([(c,) for c in CHECKS], "check_name string")
    counts = items.groupBy("check_name").agg(F.sum("items").alias("checked"),
                                             F.sum(F.when(F.col("violated"), F.col("items"))).alias("violations"))
    return names.join(counts, "check_name", "left").na.fill(0, ["checked", "violations"])


AUDIT_STORED_RUNS_SQL = """
WITH has AS (SELECT DISTINCT run_id FROM runs),
copies AS (
  SELECT 'repeated_assessment' AS check_name, count(*) AS n FROM run_assessments GROUP BY run_id
  UNION ALL SELECT 'repeated_alternative', count(*) FROM run_alternatives GROUP BY alternative_id
  UNION ALL SELECT 'repeated_variant', count(*) FROM runs_variants GROUP BY run_variant_id)
SELECT 'assessment_without_run' AS check_name, count(*) AS checked, count(*) FILTER (WHERE h.run_id IS NULL) AS violations
FROM run_assessments c LEFT JOIN has h ON c.run_id = h.run_id
UNION ALL SELECT 'alternative_without_run', count(*), count(*) FILTER (WHERE h.run_id IS NULL)
FROM run_alternatives c LEFT JOIN has h ON c.run_id = h.run_id
UNION ALL SELECT 'variant_without_run', count(*), count(*) FILTER (WHERE h.run_id IS NULL)
FROM runs_variants c LEFT JOIN has h ON c.run_id = h.run_id
UNION ALL SELECT k.check_name, count(c.n), count(*) FILTER (WHERE c.n > 1)
FROM (VALUES ('repeated_assessment'), ('repeated_alternative'), ('repeated_variant')) k(check_name)
LEFT JOIN copies c ON c.check_name = k.check_name GROUP BY k.check_name
UNION ALL SELECT 'missing_assessment', count(*),
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM run_assessments a WHERE a.run_id = r.run_id))
FROM runs r WHERE length(trim(r.risk_level)) > 0
UNION ALL SELECT 'different_result', count(*), count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM runs r WHERE r.run_id = a.run_id AND r.risk_score IS NOT DISTINCT FROM a.risk_score
                         AND r.risk_level IS NOT DISTINCT FROM a.risk_level))
FROM run_assessments a WHERE a.run_id IN (SELECT run_id FROM has)
"""
