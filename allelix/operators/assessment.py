"""Rule-based drug-risk assessment of VCF requests.

For every valid request the VCF text is parsed in-row (see
:mod:`allelix.sources.vcf`), the lines relevant to the request's drug are kept
with a higher-order ``filter``, and counts, scores, levels, confidence,
alternatives and text are derived with column expressions. The whole plan is
narrow: one scan of the requests, no shuffle and no join, so it scales with
the number of executors and a request with thousands of lines costs only its
own task time.

Two rule sets exist: ``basic`` and ``enhanced`` (different score caps,
confidence caps, alternatives and sentences).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allelix.functions.levels import level_from_score, mean_as_double
from allelix.functions.text import (basic_recommendation, count_evidence_sentence, enhanced_recommendation,
                                    gene_evidence_sentence)
from allelix.lookups import (BASIC_ALTERNATIVES, BASIC_FALLBACK_ALTERNATIVE, DRUG_GENES, ENHANCED_ALTERNATIVES,
                             ENHANCED_FALLBACK_ALTERNATIVE, string_list_map, string_map)
from allelix.sources.vcf import VCF_LINES_SQL, accepted, has_content, vcf_line_array


def D(x: str) -> Column:
    """A decimal literal, so rule arithmetic stays exact."""
    return F.lit(Decimal(x))


# ---------------------------------------------------------------- requests

def anonymous_id(key: str | Column = "request_id") -> Column:
    """'anonymous-' and 8 lower-case hex digits derived only from the request id."""
    k = F.col(key) if isinstance(key, str) else key
    return F.concat(F.lit("anonymous-"), F.substring(F.sha2(k.cast("string"), 256), 1, 8))


def _non_empty(c: str) -> Column:
    return F.col(c).isNotNull() & (F.length(F.col(c)) > 0)


def is_valid_request() -> Column:
    """Drug name and VCF text both present and non-empty (white space counts)."""
    return _non_empty("drug_name") & has_content("vcf_content")


def _normalized() -> list[Column]:
    reason = (F.when(~_non_empty("drug_name"), "missing drug")
              .when(~has_content("vcf_content"), "missing content"))
    return [F.col("request_id"), F.coalesce(F.col("user_id"), anonymous_id()).alias("user_id"), F.col("drug_name"),
            is_valid_request().alias("valid"), reason.alias("reason"), F.col("created_at")]


def normalize_requests(requests: DataFrame) -> DataFrame:
    """One row per request: filled user id, validity and rejection reason."""
    return requests.select(*_normalized())


def valid_requests(requests: DataFrame) -> DataFrame:
    return requests.where(is_valid_request())


# ---------------------------------------------------------------- relevance

def relevant_lines(lines: Column, drug: str = "drug_name", drug_genes: dict[str, list[str]] | None = None) -> Column:
    """Those of the row's accepted VCF ``lines`` that bear on its drug.

    A line is relevant when its gene contains one of the drug's genes or its
    interactions contain the drug name, both ignoring case. The drug is looked
    up exactly; an unmapped drug keeps nothing, whatever its interactions say.
    """
    genes = F.try_element_at(string_list_map(drug_genes or DRUG_GENES), F.col(drug))
    d = F.lower(F.col(drug))

    def relevant(x: Column) -> Column:
        gene_hit = F.exists(genes, lambda g: F.lower(x["gene"]).contains(F.lower(g)))
        drug_hit = F.lower(x["drug_interactions"]).contains(d)
        return genes.isNotNull() & (F.coalesce(gene_hit, F.lit(False)) | F.coalesce(drug_hit, F.lit(False)))

    return F.filter(lines, relevant)


def _count(lines: Column, pred) -> Column:
    return F.size(F.filter(lines, pred))


def _is(c: Column, value: str) -> Column:
    return F.upper(c) == value


def _line_metrics(parsed: DataFrame, drug_genes: dict[str, list[str]] | None = None) -> DataFrame:
    """Per-row counts over the relevant ones of ``lines``, the row's accepted VCF lines.

    Adds n, h (impact or significance HIGH), high_impact, pathogenic,
    interactions (non-empty), high_sig_interactions (contains 'HIGH'),
    unique_genes (null counted as one value), genes (distinct non-null, in order
    of first line) and annotated (some line has a gene or interactions).
    """
    r = parsed.withColumn("_rel", relevant_lines(F.col("lines"), "drug_name", drug_genes))
    rel = F.col("_rel")
    return r.select(
        "*",
        F.size(rel).alias("n"),
        _count(rel, lambda x: _is(x["impact"], "HIGH") | _is(x["clinical_significance"], "HIGH")).alias("h"),
        _count(rel, lambda x: _is(x["impact"], "HIGH")).alias("high_impact"),
        _count(rel, lambda x: _is(x["clinical_significance"], "PATHOGENIC")).alias("pathogenic"),
        _count(rel, lambda x: F.length(x["drug_interactions"]) > 0).alias("interactions"),
        _count(rel, lambda x: x["drug_interactions"].contains("HIGH")).alias("high_sig_interactions"),
        F.size(F.array_distinct(F.transform(rel, lambda x: F.struct(x["gene"].alias("g"))))).alias("unique_genes"),
        F.array_distinct(F.filter(F.transform(rel, lambda x: x["gene"]), lambda g: g.isNotNull())).alias("genes"),
        F.exists(rel, lambda x: x["gene"].isNotNull() | x["drug_interactions"].isNotNull()).alias("annotated"),
    ).drop("_rel")


def with_line_metrics(requests: DataFrame, drug_genes: dict[str, list[str]] | None = None,
                      strict: bool = False, keep_lines: bool = False) -> DataFrame:
    """Valid requests with the counts of :func:`_line_metrics`; ``keep_lines`` keeps the accepted lines too."""
    m = _line_metrics(valid_requests(requests).withColumn("lines", accepted(vcf_line_array("vcf_content", strict))),
                      drug_genes)
    return m if keep_lines else m.drop("lines")


def parsed_requests(requests: DataFrame, drug_genes: dict[str, list[str]] | None = None,
                    strict: bool = False) -> DataFrame:
    """One narrow row per request, valid or not, from a single parse of its text.

    The columns of :func:`normalize_requests`, the counts of :func:`with_line_metrics` (null for an
    invalid request) and ``rejected``, the line number and text of lines without an integer position.
    """
    lines = F.when(is_valid_request(), vcf_line_array("vcf_content", strict))
    r = requests.select(*_normalized(), lines.alias("_all"))
    r = r.withColumn("lines", accepted(F.col("_all"))).withColumn("rejected", F.transform(
        F.filter("_all", lambda x: x["position"].isNull()), lambda x: F.struct(x["line_no"], x["text"])))
    return _line_metrics(r, drug_genes).drop("_all", "lines")


# ---------------------------------------------------------------- rules

def rule_score(n: Column, h: Column, profile: str = "basic") -> Column:
    """Rule score as decimal(5,4): 0.1 without relevant lines, else capped linear.

    basic: min(1, 0.3 + 0.2h + min(0.01n, 0.3)); enhanced: min(0.95, 0.3 + 0.2h + n/100).
    """
    if profile == "basic":
        s = F.least(D("1"), D("0.3") + D("0.2") * h + F.least(D("0.01") * n, D("0.3")))
    elif profile == "enhanced":
        s = F.least(D("0.95"), D("0.3") + D("0.2") * h + D("0.01") * n)
    else:
        raise ValueError(f"unknown profile {profile!r}")
    return F.when(n == 0, D("0.1")).otherwise(s).cast("decimal(5,4)")


def rule_confidence(n: Column, profile: str = "basic") -> Column:
    """0.5 without relevant lines; else 0.6 + 0.02n capped (0.95 basic, in effect 0.90 enhanced)."""
    if profile == "basic":
        c = F.least(D("0.95"), D("0.6") + D("0.02") * n)
    elif profile == "enhanced":
        c = F.least(D("0.95"), D("0.6") + F.least(D("0.3"), D("0.02") * n))
    else:
        raise ValueError(f"unknown profile {profile!r}")
    return F.when(n == 0, D("0.5")).otherwise(c).cast("decimal(5,4)")


def alternative(level: Column, drug: Column, profile: str = "basic") -> tuple[Column, Column]:
    """(alternative drug, confidence) for HIGH and MODERATE; nulls for LOW."""
    at_risk = level.isin("HIGH", "MODERATE")
    if profile == "basic":
        alt = F.coalesce(F.try_element_at(string_map(BASIC_ALTERNATIVES), drug), F.lit(BASIC_FALLBACK_ALTERNATIVE))
        conf = F.when(level == "HIGH", D("0.85")).otherwise(D("0.75")).cast("decimal(5,4)")
        return F.when(at_risk, alt), F.when(at_risk, conf)
    alt = F.coalesce(F.try_element_at(string_map(ENHANCED_ALTERNATIVES), F.upper(drug)),
                     F.lit(ENHANCED_FALLBACK_ALTERNATIVE))
    return F.when(at_risk, alt), F.when(at_risk, D("0").cast("decimal(5,4)"))


def _scored(m: DataFrame, profile: str) -> DataFrame:
    m = m.withColumn("risk_score", rule_score(F.col("n"), F.col("h"), profile))
    m = m.withColumn("risk_level", level_from_score("risk_score"))
    m = m.withColumn("confidence", rule_confidence(F.col("n"), profile))
    alt, conf = alternative(F.col("risk_level"), F.col("drug_name"), profile)
    return m.withColumn("alternative_drug", alt).withColumn("alternative_confidence", conf)


def assess_requests(requests: DataFrame, drug_genes: dict[str, list[str]] | None = None,
                    strict: bool = False) -> DataFrame:
    """Basic-rule assessment: one row per valid request."""
    return basic_assessments(with_line_metrics(requests, drug_genes, strict))


def basic_assessments(metrics: DataFrame) -> DataFrame:
    """Basic-rule assessments of requests whose lines are counted already."""
    m = _scored(metrics, "basic")
    return m.select("request_id", "drug_name", F.col("n").alias("variant_count"),
                    F.col("h").alias("high_risk_variants"), "risk_score", "risk_level", "confidence",
                    "alternative_drug", "alternative_confidence")


def assess_requests_enhanced(requests: DataFrame, drug_genes: dict[str, list[str]] | None = None,
                             strict: bool = False) -> DataFrame:
    """Enhanced-rule assessment with drug-specific alternative and recommendation."""
    return enhanced_assessments(with_line_metrics(requests, drug_genes, strict))


def enhanced_assessments(metrics: DataFrame) -> DataFrame:
    """Enhanced-rule assessments of requests whose lines are counted already."""
    m = _scored(metrics, "enhanced")
    return m.select("request_id", F.col("n").alias("variant_count"), F.col("h").alias("high_risk_variants"),
                    F.col("high_impact").alias("high_impact_variants"),
                    F.col("pathogenic").alias("pathogenic_variants"), "risk_score", "risk_level", "confidence",
                    "alternative_drug",
                    enhanced_recommendation("risk_level", "drug_name").alias("recommendation"))


def scored_requests(requests: DataFrame, profile: str = "basic", drug_genes=None, strict=False,
                    keep_lines: bool = False) -> DataFrame:
    """All request columns plus counts, score, level, confidence, alternative and text columns."""
    m = _scored(with_line_metrics(requests, drug_genes, strict, keep_lines), profile)
    if profile == "basic":
        rec = basic_recommendation("risk_level", "drug_name")
        evidence = gene_evidence_sentence("annotated", "genes", "drug_name")
    else:
        rec = enhanced_recommendation("risk_level", "drug_name")
        evidence = count_evidence_sentence("high_impact", "pathogenic", "drug_name")
    return m.withColumn("recommendation", rec).withColumn("evidence", evidence)


def drug_panel(requests: DataFrame, drug_genes: dict[str, list[str]] | None = None) -> DataFrame:
    """Basic-rule assessment of every VCF text for each drug with known genes, whichever drug was asked for."""
    drugs = F.explode(F.array(*[F.lit(d) for d in drug_genes or DRUG_GENES]))
    parsed = requests.where(has_content()).select("request_id", accepted(vcf_line_array()).alias("lines"))
    scored = _scored(_line_metrics(parsed.withColumn("drug_name", drugs), drug_genes), "basic")
    return scored.select("request_id", F.col("drug_name").alias("panel_drug"), F.col("n").alias("variant_count"),
                         F.col("h").alias("high_risk_variants"), "risk_score", "risk_level")


def drug_risk_report(requests: DataFrame, drug_genes: dict[str, list[str]] | None = None) -> DataFrame:
    """Per drug as given: assessments, level counts, mean score and mean relevant-line count."""
    genes = drug_genes or DRUG_GENES
    a = assess_requests(requests, genes)
    g = a.groupBy("drug_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high"),
        F.count_if(F.col("risk_level") == "MODERATE").alias("moderate"),
        F.count_if(F.col("risk_level") == "LOW").alias("low"),
        F.sum("risk_score").alias("_s"), F.sum("variant_count").alias("_n"))
    return g.select("drug_name", "runs", "high", "moderate", "low",
                    mean_as_double("_s", "runs").alias("mean_score"),
                    mean_as_double("_n", "runs").alias("mean_variant_count"),
                    (~F.col("drug_name").isin(*genes.keys())).alias("unmapped"))


# ---------------------------------------------------------------- features and text

def run_features(requests: DataFrame, drug_genes: dict[str, list[str]] | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """The ten serving features of every valid request, from its relevant lines, and the counts named in ``keep``."""
    m = with_line_metrics(requests, drug_genes)
    n, h = F.col("n"), F.col("h")
    return m.select(
        "request_id",
        n.alias("variant_count"),
        h.alias("high_risk_variants"),
        rule_score(n, h, "enhanced").cast("double").alias("risk_score"),
        F.when(n == 0, F.lit(0.0)).otherwise(h.cast("double") / n).alias("drug_risk_ratio"),
        (n.cast("double") / 1000).alias("variant_density"),
        F.col("unique_genes"),
        h.alias("high_impact_variants"),
        F.col("pathogenic").alias("pathogenic_variants"),
        F.col("interactions").alias("drug_interactions"),
        F.col("high_sig_interactions").alias("high_significance_interactions"), *keep)


def count_evidence(requests: DataFrame) -> DataFrame:
    """Enhanced evidence sentence naming high-impact and pathogenic counts and the drug."""
    m = with_line_metrics(requests)
    return m.select("request_id", count_evidence_sentence("high_impact", "pathogenic", "drug_name").alias("evidence"))


def gene_evidence(requests: DataFrame) -> DataFrame:
    """Basic evidence sentence listing distinct genes of relevant lines in first-seen order."""
    m = with_line_metrics(requests)
    return m.select("request_id", gene_evidence_sentence("annotated", "genes", "drug_name").alias("evidence"))


def recommendation_text(requests: DataFrame) -> DataFrame:
    """Basic recommendation sentence from each request's level and drug."""
    m = _scored(with_line_metrics(requests), "basic")
    return m.select("request_id", "risk_level", basic_recommendation("risk_level", "drug_name").alias("recommendation"))


def relevant_variants(requests: DataFrame, drug_genes: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per relevant accepted line: request, line number, drug and annotations."""
    r = requests.where(has_content()).select(
        "request_id", "drug_name",
        F.explode(relevant_lines(accepted(vcf_line_array()), "drug_name", drug_genes)).alias("l"))
    return r.select("request_id", "l.line_no", "drug_name", "l.gene", "l.impact", "l.clinical_significance",
                    "l.drug_interactions")


# ---------------------------------------------------------------- DuckDB statements of the same rules

_RELEVANT_LINES_SQL = VCF_LINES_SQL + """,
dg(drug, gene) AS (VALUES ('Warfarin', 'CYP2C9'), ('Warfarin', 'VKORC1'), ('Clopidogrel', 'CYP2C19'),
                          ('Simvastatin', 'SLCO1B1'), ('Codeine', 'CYP2D6')),
rel AS (
  SELECT * FROM vl WHERE position IS NOT NULL AND (
    EXISTS (SELECT 1 FROM dg WHERE dg.drug = vl.drug_name AND contains(lower(vl.gene), lower(dg.gene)))
    OR (vl.drug_name IN ('Warfarin', 'Clopidogrel', 'Simvastatin', 'Codeine')
        AND contains(lower(vl.drug_interactions), lower(vl.drug_name))))),
valid AS (SELECT * FROM req WHERE drug_name IS NOT NULL AND length(drug_name) > 0),
m AS (
  SELECT v.request_id, v.drug_name,
         CAST(count(rel.line_no) AS INTEGER) AS n,
         CAST(count(*) FILTER (WHERE upper(rel.impact) = 'HIGH' OR upper(rel.clinical_significance) = 'HIGH') AS INTEGER) AS h,
         CAST(count(*) FILTER (WHERE upper(rel.impact) = 'HIGH') AS INTEGER) AS hi,
         CAST(count(*) FILTER (WHERE upper(rel.clinical_significance) = 'PATHOGENIC') AS INTEGER) AS pa,
         CAST(count(*) FILTER (WHERE length(rel.drug_interactions) > 0) AS INTEGER) AS ia,
         CAST(count(*) FILTER (WHERE contains(rel.drug_interactions, 'HIGH')) AS INTEGER) AS hsi,
         CAST(count(DISTINCT coalesce(rel.gene, chr(0) || 'null')) FILTER (WHERE rel.line_no IS NOT NULL) AS INTEGER) AS ug
  FROM valid v LEFT JOIN rel ON v.request_id = rel.request_id
  GROUP BY v.request_id, v.drug_name),
basic AS (
  SELECT *, CAST(CASE WHEN n = 0 THEN 0.1 ELSE least(1.0, 0.3 + 0.2 * h + least(0.01 * n, 0.3)) END AS DECIMAL(5,4)) AS s,
            CAST(CASE WHEN n = 0 THEN 0.5 ELSE least(0.95, 0.6 + 0.02 * n) END AS DECIMAL(5,4)) AS c FROM m),
basic_l AS (SELECT *, CASE WHEN s >= 0.7 THEN 'HIGH' WHEN s >= 0.4 THEN 'MODERATE' ELSE 'LOW' END AS lv FROM basic)"""

RELEVANT_VARIANTS_SQL = _RELEVANT_LINES_SQL + """
SELECT request_id, line_no, drug_name, gene, impact, clinical_significance, drug_interactions FROM rel
"""

ASSESS_REQUESTS_SQL = _RELEVANT_LINES_SQL + """
SELECT request_id, drug_name, n AS variant_count, h AS high_risk_variants, s AS risk_score, lv AS risk_level,
       c AS confidence,
       CASE WHEN lv IN ('HIGH', 'MODERATE') THEN CASE drug_name WHEN 'Warfarin' THEN 'Apixaban'
            WHEN 'Clopidogrel' THEN 'Ticagrelor' WHEN 'Simvastatin' THEN 'Pravastatin' WHEN 'Codeine' THEN 'Tramadol'
            ELSE 'Consult healthcare provider for alternatives' END END AS alternative_drug,
       CAST(CASE lv WHEN 'HIGH' THEN 0.85 WHEN 'MODERATE' THEN 0.75 END AS DECIMAL(5,4)) AS alternative_confidence
FROM basic_l
"""

ASSESS_REQUESTS_ENHANCED_SQL = _RELEVANT_LINES_SQL + """,
e AS (SELECT *, CAST(CASE WHEN n = 0 THEN 0.1 ELSE least(0.95, 0.3 + 0.2 * h + 0.01 * n) END AS DECIMAL(5,4)) AS es,
             CAST(CASE WHEN n = 0 THEN 0.5 ELSE least(0.95, 0.6 + least(0.3, 0.02 * n)) END AS DECIMAL(5,4)) AS ec
      FROM m),
el AS (SELECT *, CASE WHEN es >= 0.7 THEN 'HIGH' WHEN es >= 0.4 THEN 'MODERATE' ELSE 'LOW' END AS elv FROM e)
SELECT request_id, n AS variant_count, h AS high_risk_variants, hi AS high_impact_variants, pa AS pathogenic_variants,
       es AS risk_score, elv AS risk_level, ec AS confidence,
       CASE WHEN elv IN ('HIGH', 'MODERATE') THEN CASE upper(drug_name) WHEN 'WARFARIN' THEN 'Apixaban'
            WHEN 'CLOPIDOGREL' THEN 'Ticagrelor' WHEN 'SIMVASTATIN' THEN 'Atorvastatin' WHEN 'CODEINE' THEN 'Tramadol'
            ELSE 'Alternative medication' END END AS alternative_drug,
       CASE elv WHEN 'HIGH' THEN 'Consider alternative to ' || drug_name || ' or start with 50% reduced dose. Monitor closely for adverse reactions.'
                WHEN 'MODERATE' THEN 'Start ' || drug_name || ' with 25% reduced dose and monitor for side effects.'
                ELSE 'Standard dosing of ' || drug_name || ' is appropriate. Routine monitoring recommended.' END
         AS recommendation
FROM el
"""

RUN_FEATURES_SQL = _RELEVANT_LINES_SQL + """
SELECT request_id, n AS variant_count, h AS high_risk_variants,
       CAST(CAST(CASE WHEN n = 0 THEN 0.1 ELSE least(0.95, 0.3 + 0.2 * h + 0.01 * n) END AS DECIMAL(5,4)) AS DOUBLE)
         AS risk_score,
       CASE WHEN n = 0 THEN 0.0 ELSE h / n END AS drug_risk_ratio, n / 1000 AS variant_density,
       ug AS unique_genes, h AS high_impact_variants, pa AS pathogenic_variants, ia AS drug_interactions,
       hsi AS high_significance_interactions
FROM m
"""

DRUG_RISK_REPORT_SQL = _RELEVANT_LINES_SQL + """
SELECT drug_name, count(*) AS runs, count_if(lv = 'HIGH') AS high, count_if(lv = 'MODERATE') AS moderate,
       count_if(lv = 'LOW') AS low, CAST(avg(s) AS DOUBLE) AS mean_score, CAST(avg(n) AS DOUBLE) AS mean_variant_count,
       drug_name NOT IN ('Warfarin', 'Clopidogrel', 'Simvastatin', 'Codeine') AS unmapped
FROM basic_l GROUP BY drug_name
"""

COUNT_EVIDENCE_SQL = _RELEVANT_LINES_SQL + """
SELECT request_id, 'Ensemble model analysis identified ' || hi || ' high-impact and ' || pa
       || ' pathogenic variants. Genetic profile suggests ' || drug_name
       || ' may require dose adjustment or alternative medication.' AS evidence
FROM m
"""

GENE_EVIDENCE_SQL = _RELEVANT_LINES_SQL + """,
ann AS (SELECT request_id, count(*) AS k FROM rel WHERE gene IS NOT NULL OR drug_interactions IS NOT NULL
        GROUP BY request_id),
gf AS (SELECT request_id, gene, min(line_no) AS first_line FROM rel WHERE gene IS NOT NULL GROUP BY request_id, gene),
gl AS (SELECT request_id, string_agg(gene, ', ' ORDER BY first_line) AS genes FROM gf GROUP BY request_id)
SELECT m.request_id,
       CASE WHEN ann.k IS NULL THEN 'No specific genetic variants detected for ' || m.drug_name || '. Standard dosing recommended.'
            ELSE 'Detected variants in genes: ' || coalesce(gl.genes, '') || '. These may affect ' || m.drug_name
                 || ' metabolism and response.' END AS evidence
FROM m LEFT JOIN ann ON m.request_id = ann.request_id LEFT JOIN gl ON m.request_id = gl.request_id
"""

RECOMMENDATION_TEXT_SQL = _RELEVANT_LINES_SQL + """
SELECT request_id, lv AS risk_level,
       CASE lv WHEN 'HIGH' THEN 'High risk for ' || drug_name || '. Consider alternative medication or intensive monitoring.'
               WHEN 'MODERATE' THEN 'Moderate risk for ' || drug_name || '. Consider dose adjustment and enhanced monitoring.'
               ELSE 'Low risk for ' || drug_name || '. Standard dosing recommended with routine monitoring.' END
         AS recommendation
FROM basic_l
"""

NORMALIZE_REQUESTS_SQL = """
SELECT request_id, coalesce(user_id, 'anonymous-' || substr(sha256(CAST(request_id AS VARCHAR)), 1, 8)) AS user_id,
       drug_name,
       (drug_name IS NOT NULL AND length(drug_name) > 0 AND vcf_content IS NOT NULL AND length(vcf_content) > 0) AS valid,
       CASE WHEN drug_name IS NULL OR length(drug_name) = 0 THEN 'missing drug'
            WHEN vcf_content IS NULL OR length(vcf_content) = 0 THEN 'missing content' END AS reason,
       created_at
FROM assessment_requests
"""

STREAM_ASSESS_REQUESTS_SQL = _RELEVANT_LINES_SQL + """
SELECT drug_name, count(*) AS assessments, count_if(lv = 'HIGH') AS high, count_if(lv = 'MODERATE') AS moderate,
       count_if(lv = 'LOW') AS low, CAST(avg(s) AS DOUBLE) AS mean_score
FROM basic_l GROUP BY drug_name
"""

DRUG_PANEL_SQL = VCF_LINES_SQL + """,
dg(drug, gene) AS (VALUES ('Warfarin', 'CYP2C9'), ('Warfarin', 'VKORC1'), ('Clopidogrel', 'CYP2C19'),
                          ('Simvastatin', 'SLCO1B1'), ('Codeine', 'CYP2D6')),
panel AS (SELECT request_id, drug FROM req, (SELECT DISTINCT drug FROM dg)),
hit AS (
  SELECT request_id, d.drug, upper(impact) = 'HIGH' OR upper(clinical_significance) = 'HIGH' AS high
  FROM vl, (SELECT DISTINCT drug FROM dg) d
  WHERE position IS NOT NULL AND (contains(lower(drug_interactions), lower(d.drug)) OR EXISTS (
    SELECT 1 FROM dg WHERE dg.drug = d.drug AND contains(lower(vl.gene), lower(dg.gene))))),
c AS (SELECT p.request_id, p.drug, CAST(count(h.drug) AS INTEGER) AS n, CAST(count(*) FILTER (WHERE h.high) AS INTEGER) AS h
      FROM panel p LEFT JOIN hit h ON p.request_id = h.request_id AND p.drug = h.drug GROUP BY p.request_id, p.drug),
s AS (SELECT *, CAST(CASE WHEN n = 0 THEN 0.1 ELSE least(1.0, 0.3 + 0.2 * h + least(0.01 * n, 0.3)) END AS DECIMAL(5,4)) AS score
      FROM c)
SELECT request_id, drug AS panel_drug, n AS variant_count, h AS high_risk_variants, score AS risk_score,
       CASE WHEN score >= 0.7 THEN 'HIGH' WHEN score >= 0.4 THEN 'MODERATE' ELSE 'LOW' END AS risk_level
FROM s
"""
