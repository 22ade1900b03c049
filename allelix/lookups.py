"""Fixed lookups of the assessment rules.

They are small constant tables, so they enter plans as literal maps (constant
folded, no join). Callers can pass their own dictionaries to the operators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Genes whose variants bear on each drug; the drug name is matched exactly.
DRUG_GENES: dict[str, list[str]] = {
    "Warfarin": ["CYP2C9", "VKORC1"],
    "Clopidogrel": ["CYP2C19"],
    "Simvastatin": ["SLCO1B1"],
    "Codeine": ["CYP2D6"],
}

# Suggested alternative for high and moderate risk, basic rule set (exact drug name).
BASIC_ALTERNATIVES: dict[str, str] = {
    "Warfarin": "Apixaban",
    "Clopidogrel": "Ticagrelor",
    "Simvastatin": "Pravastatin",
    "Codeine": "Tramadol",
}
BASIC_FALLBACK_ALTERNATIVE = "Consult healthcare provider for alternatives"

# Suggested alternative, enhanced rule set (upper-cased drug name).
ENHANCED_ALTERNATIVES: dict[str, str] = {
    "WARFARIN": "Apixaban",
    "CLOPIDOGREL": "Ticagrelor",
    "SIMVASTATIN": "Atorvastatin",
    "CODEINE": "Tramadol",
}
ENHANCED_FALLBACK_ALTERNATIVE = "Alternative medication"


def string_map(d: dict[str, str]) -> Column:
    """A literal ``map<string,string>``."""
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def string_list_map(d: dict[str, list[str]]) -> Column:
    """A literal ``map<string,array<string>>``."""
    parts = []
    for k, vs in d.items():
        parts += [F.lit(k), F.array(*[F.lit(v) for v in vs])]
    return F.create_map(*parts)
