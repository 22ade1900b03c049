"""VCF INFO-field extraction as column expressions.

Keys match as case-sensitive substrings anywhere in INFO (so ``SNPEFF_IMPACT=``
also answers ``IMPACT=``), the first occurrence wins, a value ends at the next
``;``, a value that starts with ``;`` is the rest of INFO, and an absent key
gives null. ``strict=True`` matches whole keys only (start of INFO or after a
``;``) and treats an empty value as empty.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def info_value(info: Column, key: str, strict: bool = False) -> Column:
    """Value of ``key=`` in an INFO string, or null when the key is absent."""
    k = re.escape(key + "=")
    if strict:
        pattern = "(?s)(?:^|;)" + k + "([^;]*)"
        return F.when(F.regexp_like(info, F.lit(pattern)), F.regexp_extract(info, pattern, 1))
    pattern = "(?s)" + k + "(;.*|[^;]*)"
    return F.when(info.contains(key + "="), F.regexp_extract(info, pattern, 1))


def info_first(info: Column, keys: tuple[str, ...], strict: bool = False) -> Column:
    """Value of the first key of ``keys`` present in INFO."""
    return F.coalesce(*[info_value(info, k, strict) for k in keys])


# INFO keys read for each variant field, in order of preference.
GENE_KEYS = ("Gene", "GENE")
IMPACT_KEYS = ("IMPACT",)
SIGNIFICANCE_KEYS = ("CLNSIG", "CLIN_SIG")
INTERACTION_KEYS = ("Drug",)
