"""What variants mean across uploads: how common each one is, and which genes go with bad outcomes of a drug."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def variant_frequencies(variants: DataFrame) -> DataFrame:
    """In how many uploads each variant occurs, and their share of all uploads.

    A line with several alternate alleles names several variants. Chromosomes are compared without case, outer
    spaces and a leading 'chr'. Lines without position are left out, but their uploads count in the share.
    """
    total = variants.agg(F.count_distinct("upload_id")).first()[0]
    named = variants.where("position is not null").select(
        "upload_id", F.regexp_replace(F.upper(F.trim("chromosome")), "^CHR", "").alias("chromosome"), "position", "reference_allele",
        F.explode(F.split("alternate_allele", ",")).alias("alternate_allele")).where("alternate_allele not in ('', '.')")
    return named.groupBy("chromosome", "position", "reference_allele", "alternate_allele").agg(F.count_distinct("upload_id").alias("uploads")) \
        .withColumn("frequency", F.col("uploads") / F.lit(total))


VARIANT_FREQUENCIES_SQL = """
SELECT chromosome, position, reference_allele, alternate_allele, count(DISTINCT upload_id) AS uploads,
       count(DISTINCT upload_id) / (SELECT count(DISTINCT upload_id) FROM variant_calls) AS frequency
FROM (SELECT upload_id, regexp_replace(upper(trim(chromosome)), '^CHR', '') AS chromosome, position, reference_allele,
             unnest(string_split(alternate_allele, ',')) AS alternate_allele
      FROM variant_calls WHERE position IS NOT NULL)
WHERE alternate_allele NOT IN ('', '.') GROUP BY ALL
"""


def gene_outcome_association(prescriptions: DataFrame, variants: DataFrame) -> DataFrame:
    """For each drug and gene, how often high-impact variants of the gene go with a bad outcome of the drug.

    Counts the drug's cases with a known outcome and variant lines, by outcome and by whether the upload has a
    high-impact line of the gene; repeated rows count once. Cases are counted per upload before they meet the
    genes, so neither a large upload nor a common drug is joined row by row. odds_ratio adds a half to each count.
    """
    name = lambda c: F.upper(F.trim(c))
    high = F.col("clinical_outcome") == "HIGH_RISK"
    cases = prescriptions.where("clinical_outcome in ('HIGH_RISK', 'LOW_RISK')").distinct() \
        .join(variants.select("upload_id"), "upload_id", "left_semi").withColumn("drug", name("drug_name")).where("drug <> ''") \
        .groupBy("drug", "upload_id").agg(F.count_if(high).alias("high"), F.count_if(~high).alias("low"))
    genes = variants.where("upper(impact) = 'HIGH'").select("upload_id", F.explode(F.split("gene", ";")).alias("gene")) \
        .select("upload_id", name("gene").alias("gene")).where("gene <> ''").distinct()
    carried = cases.join(genes, "upload_id").groupBy("drug", "gene").agg(F.sum("high").alias("a"), F.sum("low").alias("b"))
    totals = cases.groupBy("drug").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    return carried.join(totals, "drug").withColumns({"c": F.col("high") - F.col("a"), "d": F.col("low") - F.col("b")}).select(
        "drug", "gene", F.col("a").alias("carriers_high"), F.col("b").alias("carriers_low"), F.col("c").alias("others_high"),
        F.col("d").alias("others_low"), ((a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5))).alias("odds_ratio"),
        F.coalesce(F.try_divide((a + b + c + d) * (a * d - b * c) * (a * d - b * c), (a + b) * (c + d) * (a + c) * (b + d)), F.lit(0.0))
        .alias("chi_square"))


GENE_OUTCOME_ASSOCIATION_SQL = """
WITH cases AS (SELECT row_number() OVER () AS id, upper(trim(drug_name)) AS drug, upload_id, clinical_outcome = 'HIGH_RISK' AS high
               FROM (SELECT DISTINCT * FROM prescriptions WHERE clinical_outcome IN ('HIGH_RISK', 'LOW_RISK'))
               WHERE trim(drug_name) <> '' AND upload_id IN (SELECT upload_id FROM variant_calls)),
genes AS (SELECT DISTINCT upload_id, upper(trim(gene)) AS gene
          FROM (SELECT upload_id, unnest(string_split(gene, ';')) AS gene FROM variant_calls WHERE upper(impact) = 'HIGH')
          WHERE trim(gene) <> ''),
n AS (SELECT drug, gene, count(*) FILTER (WHERE high) AS a, count(*) FILTER (WHERE NOT high) AS b
      FROM cases JOIN genes USING (upload_id) GROUP BY ALL),
t AS (SELECT drug, count(*) FILTER (WHERE high) AS h, count(*) FILTER (WHERE NOT high) AS l FROM cases GROUP BY drug),
f AS (SELECT drug, gene, a, b, h - a AS c, l - b AS d FROM n JOIN t USING (drug))
SELECT drug, gene, a AS carriers_high, b AS carriers_low, c AS others_high, d AS others_low,
       (a + 0.5::DOUBLE) * (d + 0.5::DOUBLE) / ((b + 0.5::DOUBLE) * (c + 0.5::DOUBLE)) AS odds_ratio,
       coalesce((a + b + c + d)::DOUBLE * (a * d - b * c)::DOUBLE * (a * d - b * c)::DOUBLE
                / nullif((a + b)::DOUBLE * (c + d) * (a + c) * (b + d), 0), 0) AS chi_square
FROM f
"""
