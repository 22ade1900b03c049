"""Operators over annotated variant lines (one row per line of an uploaded file).

Per-upload aggregates use map-side partial aggregation, so the whole-genome
upload that holds a large share of all lines is combined inside each map task
before the shuffle. Joins to the gene knowledge first reduce the variant side
to counts per (upload, gene), then join that small table to per-gene
statistics; no variant line is shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-variant score by exact impact value; anything else (including 'high') scores 0.1.
IMPACT_SCORES = {"HIGH": 0.9, "MODERATE": 0.6, "LOW": 0.3}
OTHER_IMPACT_SCORE = 0.1

# Fixed texts of the batch job's alternative suggestions.
ALTERNATIVE_EVIDENCE = "Literature-based recommendation"
ALTERNATIVE_DOSAGE = "Adjust based on genetic profile"
ALTERNATIVE_MONITORING = "Enhanced monitoring recommended"

VARIANT_COLUMNS = ["chromosome", "position", "reference_allele", "alternate_allele", "gene", "impact",
                   "clinical_significance", "drug_interactions"]


def impact_score(impact: str | Column = "impact") -> Column:
    c = F.col(impact) if isinstance(impact, str) else impact
    expr = None
    for value, score in IMPACT_SCORES.items():
        expr = (F.when(c == value, F.lit(score)) if expr is None else expr.when(c == value, F.lit(score)))
    return expr.otherwise(F.lit(OTHER_IMPACT_SCORE))


def annotate_variants(variants: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Adds variant_id (chromosome_position), risk_score by exact impact and processed_at.

    ``processed_at`` defaults to the job's start time, one value for all rows.
    """
    ts = processed_at if processed_at is not None else F.current_timestamp()
    keep = [c for c in ["upload_id"] if c in variants.columns]
    return variants.select(
        *keep,
        F.concat(F.col("chromosome"), F.lit("_"), F.col("position").cast("string")).alias("variant_id"),
        *VARIANT_COLUMNS,
        impact_score().alias("risk_score"),
        ts.alias("processed_at"))


def variant_alternatives(annotated: DataFrame, created_at: Column | None = None) -> DataFrame:
    """One suggestion per variant naming a drug interaction (empty strings kept, no dedup).

    'Alternative_1' for exact 'pathogenic' significance, else 'Alternative_2'
    above score 0.7, else 'Standard_Treatment'; the reason is null when gene or
    significance is null.
    """
    ts = created_at if created_at is not None else F.current_timestamp()
    if "risk_score" not in annotated.columns:
        annotated = annotated.withColumn("risk_score", impact_score())
    keep = [c for c in ["upload_id"] if c in annotated.columns]
    alt = (F.when(F.col("clinical_significance") == "pathogenic", "Alternative_1")
           .when(F.col("risk_score") > 0.7, "Alternative_2")
           .otherwise("Standard_Treatment"))
    return annotated.where(F.col("drug_interactions").isNotNull()).select(
        *keep, "gene", "drug_interactions", "clinical_significance", "risk_score",
        alt.alias("alternative_drug"),
        F.concat(F.lit("Based on variant in "), F.col("gene"), F.lit(" with "), F.col("clinical_significance"))
        .alias("reason"),
        F.col("risk_score").alias("confidence_score"),
        F.lit(ALTERNATIVE_EVIDENCE).alias("clinical_evidence"),
        F.lit(ALTERNATIVE_DOSAGE).alias("dosage_recommendation"),
        F.lit(ALTERNATIVE_MONITORING).alias("monitoring_requirements"),
        ts.alias("created_at"))


VARIANT_ALTERNATIVES_SQL = """
WITH a AS (SELECT *, CASE impact WHEN 'HIGH' THEN 0.9 WHEN 'MODERATE' THEN 0.6 WHEN 'LOW' THEN 0.3 ELSE 0.1 END AS risk_score
           FROM variant_calls WHERE drug_interactions IS NOT NULL)
SELECT upload_id, gene, drug_interactions, clinical_significance, risk_score,
       CASE WHEN clinical_significance = 'pathogenic' THEN 'Alternative_1'
            WHEN risk_score > 0.7 THEN 'Alternative_2' ELSE 'Standard_Treatment' END AS alternative_drug,
       'Based on variant in ' || gene || ' with ' || clinical_significance AS reason,
       risk_score AS confidence_score, 'Literature-based recommendation' AS clinical_evidence,
       'Adjust based on genetic profile' AS dosage_recommendation,
       'Enhanced monitoring recommended' AS monitoring_requirements
FROM a
"""


def _ci(col: str, value: str) -> Column:
    return F.count_if(F.upper(F.col(col)) == value)


def variant_metrics(variants: DataFrame) -> DataFrame:
    """Per upload: lines, HIGH/MODERATE/LOW counts for impact and significance (any case), distinct genes."""
    non_empty_gene = F.when(F.length("gene") > 0, F.col("gene"))
    return variants.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("total"),
        _ci("impact", "HIGH").alias("impact_high"), _ci("impact", "MODERATE").alias("impact_moderate"),
        _ci("impact", "LOW").alias("impact_low"),
        _ci("clinical_significance", "HIGH").alias("sig_high"),
        _ci("clinical_significance", "MODERATE").alias("sig_moderate"),
        _ci("clinical_significance", "LOW").alias("sig_low"),
        F.count_distinct(non_empty_gene).alias("distinct_genes"))


VARIANT_METRICS_SQL = """
SELECT upload_id, count(*) AS total,
       count(*) FILTER (WHERE upper(impact) = 'HIGH') AS impact_high,
       count(*) FILTER (WHERE upper(impact) = 'MODERATE') AS impact_moderate,
       count(*) FILTER (WHERE upper(impact) = 'LOW') AS impact_low,
       count(*) FILTER (WHERE upper(clinical_significance) = 'HIGH') AS sig_high,
       count(*) FILTER (WHERE upper(clinical_significance) = 'MODERATE') AS sig_moderate,
       count(*) FILTER (WHERE upper(clinical_significance) = 'LOW') AS sig_low,
       count(DISTINCT CASE WHEN length(gene) > 0 THEN gene END) AS distinct_genes
FROM variant_calls GROUP BY upload_id
"""


def upload_variant_counts(variants: DataFrame) -> DataFrame:
    """Per upload: lines with a gene (empty counts), exact 'HIGH' impacts and significances."""
    return variants.groupBy("upload_id").agg(
        F.count("gene").alias("total_variants"),
        F.count_if(F.col("impact") == "HIGH").alias("high_impact_variants"),
        F.count_if(F.col("clinical_significance") == "HIGH").alias("high_significance_variants"))


UPLOAD_VARIANT_COUNTS_SQL = """
SELECT upload_id, count(gene) AS total_variants,
       count(*) FILTER (WHERE impact = 'HIGH') AS high_impact_variants,
       count(*) FILTER (WHERE clinical_significance = 'HIGH') AS high_significance_variants
FROM variant_calls GROUP BY upload_id
"""


def upload_gene_features(variants: DataFrame) -> DataFrame:
    """Per upload: distinct non-null genes (empty counts), exact 'HIGH' impacts, exact 'Pathogenic'."""
    return variants.groupBy("upload_id").agg(
        F.count_distinct("gene").alias("unique_genes"),
        F.count_if(F.col("impact") == "HIGH").alias("high_impact_variants"),
        F.count_if(F.col("clinical_significance") == "Pathogenic").alias("pathogenic_variants"))


UPLOAD_GENE_FEATURES_SQL = """
SELECT upload_id, count(DISTINCT gene) AS unique_genes,
       count(*) FILTER (WHERE impact = 'HIGH') AS high_impact_variants,
       count(*) FILTER (WHERE clinical_significance = 'Pathogenic') AS pathogenic_variants
FROM variant_calls GROUP BY upload_id
"""


def gene_interaction_stats(knowledge: DataFrame) -> DataFrame:
    """Per non-null gene: distinct ``drugs`` strings (unsplit) and rows with significance exactly 'High'."""
    return knowledge.where(F.col("gene").isNotNull()).groupBy("gene").agg(
        F.count_distinct("drugs").alias("drug_interactions"),
        F.count_if(F.col("significance") == "High").alias("high_significance_interactions"))


GENE_INTERACTION_STATS_SQL = """
SELECT gene, count(DISTINCT drugs) AS drug_interactions,
       count(*) FILTER (WHERE significance = 'High') AS high_significance_interactions
FROM gene_drug_knowledge WHERE gene IS NOT NULL GROUP BY gene
"""


def global_interaction_counts(knowledge: DataFrame) -> DataFrame:
    """One row: knowledge rows with significance exactly 'HIGH' and exactly 'MODERATE'."""
    return knowledge.agg(
        F.count_if(F.col("significance") == "HIGH").alias("high_significance_interactions"),
        F.count_if(F.col("significance") == "MODERATE").alias("moderate_significance_interactions"))


GLOBAL_INTERACTION_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE significance = 'HIGH') AS high_significance_interactions,
       count(*) FILTER (WHERE significance = 'MODERATE') AS moderate_significance_interactions
FROM gene_drug_knowledge
"""


def upload_interactions(variants: DataFrame, knowledge: DataFrame) -> DataFrame:
    """Per upload: sums of the knowledge-side statistics of the gene of every variant line.

    Lines are first counted per (upload, gene) with a partial aggregate; only
    that small table meets the per-gene statistics, and each statistic is
    weighted by its line count. Genes that are null or unknown add 0.
    """
    per_gene = variants.groupBy("upload_id", "gene").agg(F.count(F.lit(1)).alias("_lines"))
    stats = gene_interaction_stats(knowledge)
    j = per_gene.join(stats, "gene", "left")
    return j.groupBy("upload_id").agg(
        F.sum(F.col("_lines") * F.coalesce("drug_interactions", F.lit(0))).cast("bigint").alias("drug_interactions"),
        F.sum(F.col("_lines") * F.coalesce("high_significance_interactions", F.lit(0))).cast("bigint")
        .alias("high_significance_interactions"))


UPLOAD_INTERACTIONS_SQL = """
WITH s AS (SELECT gene, count(DISTINCT drugs) AS di, count(*) FILTER (WHERE significance = 'High') AS hs
           FROM gene_drug_knowledge WHERE gene IS NOT NULL GROUP BY gene)
SELECT v.upload_id, CAST(sum(coalesce(s.di, 0)) AS BIGINT) AS drug_interactions,
       CAST(sum(coalesce(s.hs, 0)) AS BIGINT) AS high_significance_interactions
FROM variant_calls v LEFT JOIN s ON v.gene = s.gene GROUP BY v.upload_id
"""


def upload_gene_rollup(variants: DataFrame, knowledge: DataFrame) -> DataFrame:
    """Per upload, in one pass over the variant lines: the columns of :func:`upload_gene_features`
    and of :func:`upload_interactions`.

    Lines are reduced to (upload, gene) cells with their line, exact 'HIGH'
    impact and exact 'Pathogenic' counts; the cells carry everything both
    per-upload results need, so the largest table is scanned and shuffled once.
    """
    cells = variants.groupBy("upload_id", "gene").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col("impact") == "HIGH").alias("_hi"),
        F.count_if(F.col("clinical_significance") == "Pathogenic").alias("_pa"))
    j = cells.join(gene_interaction_stats(knowledge), "gene", "left")
    return j.groupBy("upload_id").agg(
        F.count("gene").alias("unique_genes"),
        F.sum("_hi").cast("bigint").alias("high_impact_variants"),
        F.sum("_pa").cast("bigint").alias("pathogenic_variants"),
        F.sum(F.col("_lines") * F.coalesce("drug_interactions", F.lit(0))).cast("bigint").alias("drug_interactions"),
        F.sum(F.col("_lines") * F.coalesce("high_significance_interactions", F.lit(0))).cast("bigint")
        .alias("high_significance_interactions"))


def _upload_rollup(items: DataFrame, key: str) -> DataFrame:
    """Per ``key``: lines, distinct uploads and flag counts, pre-aggregated per (key, upload)."""
    cells = items.groupBy(key, "upload_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("_flag").alias("_flagged"))
    return cells.groupBy(key).agg(
        F.sum("_lines").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("uploads"),
        F.sum("_flagged").cast("bigint").alias("flagged"))


def gene_hotspots(variants: DataFrame) -> DataFrame:
    """Per pharmacogene named in the variant lines: lines, uploads and the high-impact share.

    Gene fields may list several genes (``CYP2C9;VKORC1``) in any case with
    stray spaces; each listed gene counts once per line after trimming and
    upper-casing. Lines are reduced per (gene, upload) before the per-gene
    step, so a whole-genome upload costs one row per gene.
    """
    genes = variants.select(
        "upload_id", F.explode(F.array_distinct(F.filter(
            F.transform(F.split(F.col("gene"), ";"), lambda g: F.upper(F.trim(g))), lambda g: F.length(g) > 0)))
        .alias("gene"), (F.upper(F.col("impact")) == "HIGH").cast("int").alias("_flag"))
    g = _upload_rollup(genes.withColumn("_flag", F.coalesce("_flag", F.lit(0))), "gene")
    return g.select("gene", "lines", "uploads", F.col("flagged").alias("high_impact_lines"),
                    (F.col("flagged") / F.col("lines")).alias("high_impact_share"))


GENE_HOTSPOTS_SQL = """
WITH g AS (SELECT upload_id, unnest(list_distinct(list_filter(list_transform(string_split(gene, ';'),
             lambda x: upper(trim(x))), lambda x: length(x) > 0))) AS gene,
             coalesce(CAST(upper(impact) = 'HIGH' AS INTEGER), 0) AS flag
           FROM variant_calls WHERE gene IS NOT NULL)
SELECT gene, count(*) AS lines, count(DISTINCT upload_id) AS uploads, CAST(sum(flag) AS BIGINT) AS high_impact_lines,
       sum(flag) / count(*) AS high_impact_share
FROM g GROUP BY gene
"""


def drug_interaction_mentions(variants: DataFrame) -> DataFrame:
    """Per drug named in the variant lines' interaction field: lines, uploads and HIGH-level mentions.

    The field lists drugs separated by ',' or ';', each optionally followed by
    ':LEVEL'; names are trimmed and lower-cased. A drug counts once per line,
    flagged when any of its mentions on that line has level HIGH.
    """
    items = F.filter(F.transform(F.split(F.col("drug_interactions"), "[,;]"), lambda x: F.struct(
        F.lower(F.trim(F.substring_index(x, ":", 1))).alias("drug"),
        F.coalesce(F.upper(F.trim(F.get(F.split(x, ":"), 1))) == "HIGH", F.lit(False)).alias("high"))),
        lambda i: F.length(i["drug"]) > 0)
    per_line = F.transform(F.array_distinct(F.transform(items, lambda i: i["drug"])), lambda d: F.struct(
        d.alias("drug"), F.exists(items, lambda i: (i["drug"] == d) & i["high"]).cast("int").alias("_flag")))
    exploded = variants.select("upload_id", F.explode(per_line).alias("i")).select("upload_id", "i.drug", "i._flag")
    g = _upload_rollup(exploded, "drug")
    return g.select("drug", "lines", "uploads", F.col("flagged").alias("high_level_mentions"))


DRUG_INTERACTION_MENTIONS_SQL = """
WITH src AS (SELECT upload_id, row_number() OVER () AS line, drug_interactions FROM variant_calls
             WHERE drug_interactions IS NOT NULL),
items AS (
  SELECT upload_id, line, lower(trim(split_part(x, ':', 1))) AS drug,
         coalesce(upper(trim(split_part(x, ':', 2))) = 'HIGH', false) AS high
  FROM (SELECT upload_id, line, unnest(regexp_split_to_array(drug_interactions, '[,;]')) AS x FROM src)),
lines AS (SELECT upload_id, line, drug, max(CAST(high AS INTEGER)) AS flag FROM items WHERE length(drug) > 0
          GROUP BY upload_id, line, drug)
SELECT drug, count(*) AS lines, count(DISTINCT upload_id) AS uploads, CAST(sum(flag) AS BIGINT) AS high_level_mentions
FROM lines GROUP BY drug
"""


def _names(field: str, separators: str) -> F.Column:
    """The distinct names of a field, trimmed and upper-cased."""
    names = F.transform(F.split(F.col(field), separators), lambda x: F.upper(F.trim(x)))
    return F.array_distinct(F.filter(names, lambda x: F.length(x) > 0))


def prescription_gene_alerts(prescriptions: DataFrame, variants: DataFrame, knowledge: DataFrame) -> DataFrame:
    """Per prescription: genes with a high-impact variant in its upload that are strongly linked to its drug.

    Names, impact and significance are compared trimmed and in upper case. Variant lines are reduced to
    distinct genes per upload before they meet the prescribed drugs, and every pair of upload and drug is
    looked up once, however often it was prescribed.
    """
    drug = F.upper(F.trim("drug_name"))
    carried = (variants.where(F.upper(F.trim("impact")) == "HIGH")
               .select("upload_id", F.explode(_names("gene", ";")).alias("gene")).distinct())
    linked = (knowledge.where(F.upper(F.trim("significance")) == "HIGH")
              .select(F.explode(_names("gene", ";")).alias("gene"), "drugs")
              .select("gene", F.explode(_names("drugs", "[,;]")).alias("drug")).distinct())
    alerts = (prescriptions.select("upload_id", drug.alias("drug")).distinct()
              .join(carried, "upload_id").join(linked, ["gene", "drug"])
              .groupBy("upload_id", "drug").agg(F.sort_array(F.collect_set("gene")).alias("alert_genes")))
    return (prescriptions.select("upload_id", "drug_name", "created_at", drug.alias("drug"))
            .join(alerts, ["upload_id", "drug"], "left")
            .select("upload_id", "drug_name", "created_at",
                    F.coalesce("alert_genes", F.array().cast("array<string>")).alias("alert_genes")))


PRESCRIPTION_GENE_ALERTS_SQL = """
WITH v AS (SELECT DISTINCT upload_id, upper(trim(g)) AS gene
           FROM (SELECT upload_id, unnest(string_split(gene, ';')) AS g FROM variant_calls WHERE upper(trim(impact)) = 'HIGH')),
kg AS (SELECT upper(trim(g)) AS gene, drugs FROM (
         SELECT unnest(string_split(gene, ';')) AS g, drugs FROM gene_drug_knowledge WHERE upper(trim(significance)) = 'HIGH')),
k AS (SELECT DISTINCT gene, upper(trim(d)) AS drug FROM (
        SELECT gene, unnest(regexp_split_to_array(drugs, '[,;]')) AS d FROM kg)),
a AS (SELECT v.upload_id, k.drug, list(DISTINCT v.gene ORDER BY v.gene) AS genes
      FROM v JOIN k ON v.gene = k.gene WHERE v.gene <> '' AND k.drug <> '' GROUP BY v.upload_id, k.drug)
SELECT p.upload_id, p.drug_name, p.created_at, coalesce(a.genes, []) AS alert_genes
FROM prescriptions p LEFT JOIN a ON p.upload_id = a.upload_id AND upper(trim(p.drug_name)) = a.drug
"""
