"""Risk levels, confidence bands and run-state predicates as Spark column expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

LEVELS = ("HIGH", "MODERATE", "LOW")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finished(level: str | Column = "risk_level") -> Column:
    """A finished run has a non-empty risk level after trimming spaces.

    Failed runs are stored with an empty level and score 0 and are left out of
    every community statistic.
    """
    return F.coalesce(F.length(F.trim(_col(level))) > 0, F.lit(False))


def normalized_level(level: str | Column = "risk_level") -> Column:
    """Upper-cased, trimmed level with a trailing ``_RISK`` dropped (HIGH_RISK -> HIGH)."""
    return F.regexp_replace(F.upper(F.trim(_col(level))), "_RISK$", "")


def level_from_score(score: str | Column) -> Column:
    """HIGH from 0.7, MODERATE from 0.4, else LOW (works on decimals and doubles)."""
    s = _col(score)
    return (F.when(s >= F.lit(Decimal("0.7")), "HIGH")
            .when(s >= F.lit(Decimal("0.4")), "MODERATE")
            .otherwise("LOW"))


def level_from_probability(p: str | Column) -> Column:
    """Risk level of an unrounded double probability."""
    p = _col(p)
    return F.when(p >= 0.7, "HIGH").when(p >= 0.4, "MODERATE").otherwise("LOW")


def confidence_band(p: str | Column) -> Column:
    """HIGH when p >= 0.8 or p <= 0.2, MEDIUM when p >= 0.6 or p <= 0.4, else LOW."""
    p = _col(p)
    return (F.when((p >= 0.8) | (p <= 0.2), "HIGH")
            .when((p >= 0.6) | (p <= 0.4), "MEDIUM")
            .otherwise("LOW"))


def band_confidence(band: str | Column) -> Column:
    """Numeric confidence of a band label: 0.9, 0.7, otherwise 0.5, as decimal(5,4)."""
    b = _col(band)
    return (F.when(b == "HIGH", F.lit(Decimal("0.9")))
            .when(b == "MEDIUM", F.lit(Decimal("0.7")))
            .otherwise(F.lit(Decimal("0.5")))).cast("decimal(5,4)")


def round_half_up_4(p: str | Column) -> Column:
    """A probability rounded half up to four places, as decimal(5,4).

    Going through decimal(38,18) first keeps the rounding decimal, not binary.
    """
    return F.round(_col(p).cast("decimal(38,18)"), 4).cast("decimal(5,4)")


def mean_as_double(value: str | Column, count: str | Column) -> Column:
    """A sum divided by a count, as a double; 0 when the count is 0.

    Decimal sums are divided as decimals, so the mean is the double nearest to
    the exact quotient.
    """
    return F.coalesce(F.try_divide(_col(value), _col(count)).cast("double"), F.lit(0.0))
