"""Assessment of requests by a knowledge table of drugs and genes instead of a short fixed list.

The genes named inside the gene fields of variant lines are found with an index of short
character runs: only a field and a gene that share the gene's last characters are compared. The
comparison sees each distinct field once, however many lines repeat it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allelix.functions.levels import level_from_score
from allelix.operators.assessment import rule_score, valid_requests
from allelix.sources.vcf import VCF_LINES_SQL, accepted, vcf_line_array

#: Characters at the end of a gene's name that are indexed; names of one family differ there.
RUN = 5


def _names(parts: Column) -> Column:
    return F.filter(F.transform(parts, lambda x: F.upper(F.trim(x))), lambda x: F.length(x) > 0)


def gene_links(knowledge: DataFrame) -> DataFrame:
    """Distinct (drug, gene) pairs, trimmed and upper-cased, named together by a row of significance HIGH."""
    rows = knowledge.where(F.upper("significance") == "HIGH")
    drugs = rows.select(F.explode(_names(F.split("drugs", "[,;]"))).alias("drug"), "gene")
    return drugs.select("drug", F.explode(_names(F.split("gene", ";"))).alias("gene")).distinct()


def contained_genes(texts: DataFrame, genes: DataFrame) -> DataFrame:
    """(text, gene) for every distinct gene that occurs anywhere in a distinct, non-empty text."""
    runs = F.flatten(F.transform(F.sequence(F.lit(1), F.length("text")), lambda i: F.array(
        *[F.substring("text", i, F.lit(n)) for n in range(1, RUN + 1)])))
    indexed = genes.select("gene", F.expr(f"right(gene, {RUN})").alias("run"))
    return texts.select("text", F.explode(F.array_distinct(runs)).alias("run")).join(indexed, "run") \
        .where(F.contains("text", "gene")).select("text", "gene")


def requests_with_lines(requests: DataFrame) -> DataFrame:
    """Valid requests with their accepted lines and a row number that is fixed once the result is stored."""
    return valid_requests(requests).select(F.monotonically_increasing_id().alias("row"), "request_id", "drug_name",
                                           F.upper(F.trim("drug_name")).alias("drug"), accepted(vcf_line_array()).alias("lines"))


def assess_by_knowledge(parsed: DataFrame, knowledge: DataFrame) -> DataFrame:
    """Basic-rule score of every row of ``parsed`` (stored :func:`requests_with_lines`) by the genes linked to its drug.

    A line counts if its gene field contains a linked gene or its interactions name the drug. A drug
    without linked genes has no relevant lines; a blank drug name is linked to nothing.
    """
    links = gene_links(knowledge)
    high = (F.upper("l.impact") == "HIGH") | (F.upper("l.clinical_significance") == "HIGH")
    lines = parsed.select("row", "drug", F.explode("lines").alias("l")).select(
        "row", "drug", F.upper("l.gene").alias("text"), F.coalesce(high, F.lit(False)).alias("high"),
        F.coalesce(F.contains(F.upper("l.drug_interactions"), F.col("drug")), F.lit(False)).alias("named"))
    asked = lines.select("drug", "text").where(F.length("text") > 0).distinct()
    found = asked.join(contained_genes(asked.select("text").distinct(), links.select("gene").distinct()), "text") \
        .join(links, ["drug", "gene"]).groupBy("drug", "text").agg(F.collect_set("gene").alias("found"))
    relevant = F.col("found").isNotNull() | F.col("named")
    counts = lines.join(found, ["drug", "text"], "left").groupBy("row").agg(
        F.count_if(relevant).alias("n"), F.count_if(relevant & F.col("high")).alias("h"), F.collect_set("found").alias("found"))
    linked = links.groupBy("drug").agg(F.count("gene").cast("int").alias("linked_genes"))
    count = lambda c: F.when(F.col("linked_genes").isNull() | F.col(c).isNull(), 0).otherwise(F.col(c)).cast("int")
    scored = parsed.drop("lines").join(linked, "drug", "left").join(counts, "row", "left").select(
        "request_id", "drug_name", F.coalesce("linked_genes", F.lit(0)).alias("linked_genes"),
        F.coalesce(F.array_sort(F.array_distinct(F.flatten("found"))), F.array().cast("array<string>")).alias("found_genes"),
        count("n").alias("variant_count"), count("h").alias("high_risk_variants"))
    return scored.withColumn("risk_score", rule_score(F.col("variant_count"), F.col("high_risk_variants"))) \
        .withColumn("risk_level", level_from_score("risk_score"))


ASSESS_BY_KNOWLEDGE_SQL = VCF_LINES_SQL + """,
named AS (SELECT gene, upper(trim(unnest(regexp_split_to_array(drugs, '[,;]')))) AS drug
          FROM gene_drug_knowledge WHERE upper(significance) = 'HIGH'),
pairs AS (SELECT drug, upper(trim(unnest(string_split(gene, ';')))) AS gene FROM named),
link AS (SELECT DISTINCT drug, gene FROM pairs WHERE drug <> '' AND gene <> ''),
valid AS (SELECT request_id, drug_name, upper(trim(drug_name)) AS drug FROM req WHERE length(drug_name) > 0),
hit AS (SELECT DISTINCT vl.request_id, vl.line_no, link.gene FROM vl JOIN link
        ON link.drug = upper(trim(vl.drug_name)) AND contains(upper(vl.gene), link.gene) WHERE vl.position IS NOT NULL),
rel AS (SELECT * FROM vl WHERE position IS NOT NULL AND upper(trim(drug_name)) IN (SELECT drug FROM link) AND (
          (request_id, line_no) IN (SELECT (request_id, line_no) FROM hit)
          OR contains(upper(drug_interactions), upper(trim(drug_name))))),
m AS (SELECT v.request_id, v.drug_name, (SELECT count(*) FROM link WHERE link.drug = v.drug) AS linked_genes,
             (SELECT coalesce(list_sort(list(DISTINCT gene)), []) FROM hit WHERE hit.request_id = v.request_id) AS found_genes,
             (SELECT count(*) FROM rel WHERE rel.request_id = v.request_id) AS n,
             (SELECT count(*) FROM rel WHERE rel.request_id = v.request_id
                AND (upper(impact) = 'HIGH' OR upper(clinical_significance) = 'HIGH')) AS h FROM valid v),
s AS (SELECT *, CAST(CASE WHEN n = 0 THEN 0.1 ELSE least(1.0, 0.3 + 0.2 * h + least(0.01 * n, 0.3)) END AS DECIMAL(5,4)) AS score FROM m)
SELECT request_id, drug_name, linked_genes, found_genes, n AS variant_count, h AS high_risk_variants, score AS risk_score,
       CASE WHEN score >= 0.7 THEN 'HIGH' WHEN score >= 0.4 THEN 'MODERATE' ELSE 'LOW' END AS risk_level
FROM s
"""
