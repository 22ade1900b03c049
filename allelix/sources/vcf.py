"""VCF text → variant rows.

A request carries a whole VCF file in one string column. Parsing happens
in-row: the text is split into lines and every line becomes a struct with
``transform`` (a JVM-side higher-order function), so per-request metrics need
no shuffle and one huge file costs one task its own size, never a group of
other rows. :func:`parse_vcf_requests` explodes the structs when line-level
rows are wanted.

Line rules: split at ``\\n`` and drop one trailing ``\\r``; ``line_no`` is the
1-based position in that split. Blank lines, ``#`` lines and lines with fewer
than eight tab-separated fields are skipped. Fields 1, 2, 4, 5 and 8 are
chromosome, position, REF, ALT and INFO; multi-allelic ALT stays whole and
sample columns are ignored. A line whose position is not an integer is
rejected and never fails its request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from allelix.functions.info import (GENE_KEYS, IMPACT_KEYS, INTERACTION_KEYS, SIGNIFICANCE_KEYS,
                                    info_first)
from allelix.session import many_files

MIN_FIELDS = 8
NOT_AN_INTEGER = "position is not an integer"

VARIANT_FIELDS = ["chromosome", "position", "reference_allele", "alternate_allele", "gene", "impact",
                  "clinical_significance", "drug_interactions"]


def _line_struct(raw: Column, index: Column) -> Column:
    text = F.when(raw.endswith(F.lit("\r")), raw.substr(F.lit(1), F.length(raw) - 1)).otherwise(raw)
    return F.struct(
        (index + 1).cast("int").alias("line_no"),
        text.alias("text"),
        F.split(text, "\t").alias("f"))


def _is_data(x: Column) -> Column:
    return (~F.regexp_like(x["text"], F.lit(r"^\s*$"))) & (~x["text"].startswith("#")) & (F.size(x["f"]) >= MIN_FIELDS)


def _position(x: Column) -> Column:
    return F.get(x["f"], 1).try_cast("int")


def _parse_struct(x: Column, strict: bool) -> Column:
    f = x["f"]
    text = x["text"]
    info = F.get(f, 7)
    return F.struct(
        x["line_no"].alias("line_no"),
        text.alias("text"),
        _is_data(x).alias("is_data"),
        F.get(f, 0).alias("chromosome"),
        _position(x).alias("position"),
        F.get(f, 3).alias("reference_allele"),
        F.get(f, 4).alias("alternate_allele"),
        info_first(info, GENE_KEYS, strict).alias("gene"),
        info_first(info, IMPACT_KEYS, strict).alias("impact"),
        info_first(info, SIGNIFICANCE_KEYS, strict).alias("clinical_significance"),
        info_first(info, INTERACTION_KEYS, strict).alias("drug_interactions"))


def vcf_line_array(content: str | Column = "vcf_content", strict: bool = False) -> Column:
    """Array of parsed line structs (data lines only, accepted and rejected).

    Struct fields: line_no, text, is_data, chromosome, position (null when not
    an integer), reference_allele, alternate_allele, gene, impact,
    clinical_significance, drug_interactions.
    """
    c = F.col(content) if isinstance(content, str) else content
    split = F.transform(F.split(c, "\n"), lambda raw, i: _line_struct(raw, i))
    parsed = F.transform(split, lambda x: _parse_struct(x, strict))
    return F.filter(parsed, lambda x: x["is_data"])


def rejected_lines(content: str = "vcf_content") -> Column:
    """Array of the data lines without an integer position (line_no, text), found without parsing any INFO field."""
    lines = F.transform(F.split(content, "\n"), _line_struct)
    return F.filter(lines, lambda x: _position(x).isNull() & _is_data(x))


def numbered_lines(spark, paths: str | list[str]) -> DataFrame:
    """file_name, line_no (from 1) and text of every line of text files, also of files that many tasks read.

    A first pass counts the lines of each split. Within a split, lines are numbered in reading order; the
    lines of the file's earlier splits are added. Only the counts, one row for each split, are exchanged.
    """
    m, split = F.col("_metadata"), ["file_path", "file_block_start"]
    with many_files(spark):
        read = spark.read.option("lineSep", "\n").text(paths)
    rows = read.select(
        "value", m["file_name"].alias("file_name"), *(m[c].alias(c) for c in split), F.monotonically_increasing_id().alias("row"))
    before = Window.partitionBy("file_path").orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = rows.groupBy(*split).agg(F.min("row").alias("first"), F.count("*").alias("n")) \
        .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    text = F.when(F.col("value").endswith("\r"), F.expr("substr(value, 1, length(value) - 1)")).otherwise(F.col("value"))
    return rows.join(splits, split).select(
        "file_name", (F.col("row") - F.col("first") + F.col("before") + 1).cast("int").alias("line_no"), text.alias("text"))


def read_vcf_files(spark, paths: str | list[str], strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(variants, rejects)`` of VCF files on storage, one upload per file (the file stem), with line numbers.

    Uncompressed files are split, so a whole-genome file is spread over many tasks; the same line rules apply
    as for VCF text held in a column.
    """
    line = F.struct("line_no", "text", F.split("text", "\t").alias("f"))
    parsed = numbered_lines(spark, paths).select("file_name", _parse_struct(line, strict).alias("l")).where("l.is_data") \
        .withColumn("upload_id", F.substring_index("file_name", ".", 1))
    variants = parsed.where("l.position is not null").select("upload_id", "l.line_no", *[F.col("l." + c).alias(c) for c in VARIANT_FIELDS])
    rejects = parsed.where("l.position is null").select("upload_id", "file_name", "l.line_no", "l.text", F.lit(NOT_AN_INTEGER).alias("reason"))
    return variants, rejects


def accepted(lines: Column) -> Column:
    """Data lines with an integer position."""
    return F.filter(lines, lambda x: x["position"].isNotNull())


def has_content(content: str = "vcf_content") -> Column:
    return F.col(content).isNotNull() & (F.length(F.col(content)) > 0)


def data_lines(requests: DataFrame, strict: bool = False) -> DataFrame:
    """Every data line of every request: line_no, the variant fields, whether it is accepted, and its text if not."""
    lines = requests.where(has_content()).select("request_id", F.explode(vcf_line_array("vcf_content", strict)).alias("l"))
    ok = F.col("l.position").isNotNull()
    return lines.select("request_id", "l.line_no", *[F.col("l." + c).alias(c) for c in VARIANT_FIELDS],
                        ok.alias("accepted"), F.when(~ok, F.col("l.text")).alias("text"))


def parse_vcf_requests(requests: DataFrame, strict: bool = False,
                       id_col: str = "request_id") -> tuple[DataFrame, DataFrame]:
    """Variant rows and rejected lines of every request's VCF text.

    Returns ``(variants, rejects)``: variants have ``id_col``, line_no and the
    eight variant fields; rejects have ``id_col``, line_no and the line text
    for data lines whose position is not an integer. Requests with null or
    empty text give nothing. Both are lazy and share one scan when cached by
    the caller; rejects leave the INFO fields alone.
    """
    texts = requests.where(has_content())
    lines = texts.select(id_col, F.explode(vcf_line_array("vcf_content", strict)).alias("l"))
    variants = (lines.where(F.col("l.position").isNotNull())
                .select(id_col, "l.line_no", *[F.col("l." + c).alias(c) for c in VARIANT_FIELDS]))
    rejects = (texts.select(id_col, F.explode(rejected_lines()).alias("l"))
               .select(id_col, "l.line_no", F.col("l.text").alias("text"),
                       F.lit(NOT_AN_INTEGER).alias("reason")))
    return variants, rejects


# DuckDB statement of the same line rules over ``assessment_requests``; other
# SQL texts append their own common table expressions after it.
VCF_LINES_SQL = r"""
WITH req AS (
  SELECT request_id, user_id, drug_name, vcf_content, created_at FROM assessment_requests
  WHERE vcf_content IS NOT NULL AND length(vcf_content) > 0),
raw AS (
  SELECT request_id, drug_name, unnest(string_split(vcf_content, chr(10))) AS raw,
         generate_subscripts(string_split(vcf_content, chr(10)), 1) AS line_no FROM req),
ln AS (
  SELECT request_id, drug_name, CAST(line_no AS INTEGER) AS line_no,
         CASE WHEN suffix(raw, chr(13)) THEN left(raw, length(raw) - 1) ELSE raw END AS text FROM raw),
fl AS (SELECT *, string_split(text, chr(9)) AS f FROM ln),
dl AS (SELECT * FROM fl WHERE NOT regexp_matches(text, '^\s*$') AND NOT starts_with(text, '#') AND len(f) >= 8),
pl AS (SELECT request_id, drug_name, line_no, text, f[1] AS chromosome, TRY_CAST(f[2] AS INTEGER) AS position,
              f[4] AS reference_allele, f[5] AS alternate_allele, f[8] AS info FROM dl),
vl AS (SELECT *,
  CASE WHEN contains(info, 'Gene=') THEN regexp_extract(info, '(?s)Gene=(;.*|[^;]*)', 1)
       WHEN contains(info, 'GENE=') THEN regexp_extract(info, '(?s)GENE=(;.*|[^;]*)', 1) END AS gene,
  CASE WHEN contains(info, 'IMPACT=') THEN regexp_extract(info, '(?s)IMPACT=(;.*|[^;]*)', 1) END AS impact,
  CASE WHEN contains(info, 'CLNSIG=') THEN regexp_extract(info, '(?s)CLNSIG=(;.*|[^;]*)', 1)
       WHEN contains(info, 'CLIN_SIG=') THEN regexp_extract(info, '(?s)CLIN_SIG=(;.*|[^;]*)', 1) END
    AS clinical_significance,
  CASE WHEN contains(info, 'Drug=') THEN regexp_extract(info, '(?s)Drug=(;.*|[^;]*)', 1) END AS drug_interactions
  FROM pl)"""

PARSE_VCF_REQUESTS_SQL = VCF_LINES_SQL + """
SELECT request_id, line_no, chromosome, position, reference_allele, alternate_allele, gene, impact,
       clinical_significance, drug_interactions
FROM vl WHERE position IS NOT NULL
"""
