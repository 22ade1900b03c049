"""Text columns: gene guesses from free text, evidence and recommendation sentences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that mark a word of free text as naming a pharmacogene (case-sensitive).
GENE_MARKERS = ("CYP", "VKORC1", "SLCO1B1")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gene_from_text(text: str | Column, markers: tuple[str, ...] = GENE_MARKERS) -> Column:
    """First single-space-separated word containing a marker, punctuation kept; else 'Unknown'."""
    def names_gene(word: Column) -> Column:
        cond = None
        for m in markers:
            c = word.contains(m)
            cond = c if cond is None else (cond | c)
        return cond

    words = F.split(_col(text), " ")
    return F.coalesce(F.get(F.filter(words, names_gene), 0), F.lit("Unknown"))


def basic_recommendation(level: str | Column, drug: str | Column) -> Column:
    """One sentence per risk level naming the drug (basic rule set)."""
    lv, d = _col(level), _col(drug)
    return (F.when(lv == "HIGH", F.concat(F.lit("High risk for "), d,
                                          F.lit(". Consider alternative medication or intensive monitoring.")))
            .when(lv == "MODERATE", F.concat(F.lit("Moderate risk for "), d,
                                             F.lit(". Consider dose adjustment and enhanced monitoring.")))
            .otherwise(F.concat(F.lit("Low risk for "), d,
                                F.lit(". Standard dosing recommended with routine monitoring."))))


def enhanced_recommendation(level: str | Column, drug: str | Column) -> Column:
    """One sentence per risk level with the dose-reduction hint (enhanced rule set)."""
    lv, d = _col(level), _col(drug)
    return (F.when(lv == "HIGH", F.concat(F.lit("Consider alternative to "), d,
                                          F.lit(" or start with 50% reduced dose. Monitor closely for adverse reactions.")))
            .when(lv == "MODERATE", F.concat(F.lit("Start "), d,
                                             F.lit(" with 25% reduced dose and monitor for side effects.")))
            .otherwise(F.concat(F.lit("Standard dosing of "), d,
                                F.lit(" is appropriate. Routine monitoring recommended."))))


def count_evidence_sentence(high_impact: str | Column, pathogenic: str | Column, drug: str | Column) -> Column:
    """Enhanced evidence sentence with the high-impact and pathogenic counts."""
    return F.concat(F.lit("Ensemble model analysis identified "), _col(high_impact).cast("string"),
                    F.lit(" high-impact and "), _col(pathogenic).cast("string"),
                    F.lit(" pathogenic variants. Genetic profile suggests "), _col(drug),
                    F.lit(" may require dose adjustment or alternative medication."))


def gene_evidence_sentence(has_annotated: str | Column, genes: str | Column, drug: str | Column) -> Column:
    """Basic evidence sentence listing genes; a fallback sentence when nothing is annotated."""
    d = _col(drug)
    return F.when(_col(has_annotated),
                  F.concat(F.lit("Detected variants in genes: "), F.array_join(_col(genes), ", "),
                           F.lit(". These may affect "), d, F.lit(" metabolism and response."))
                  ).otherwise(F.concat(F.lit("No specific genetic variants detected for "), d,
                                       F.lit(". Standard dosing recommended.")))
