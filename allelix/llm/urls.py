"""Allow and block rules for web addresses, by a sort-merge range join.

A rule holds for a host, its subdomains and a path prefix. With the host's labels reversed and the
path behind them, everything below a rule is one interval of sorted keys, and intervals are nested or
apart. A sweep over the sorted keys keeps the open rules as a stack: an address takes the rule on top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the path, query or fragment, in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def sort_key(host: Column, path: Column) -> Column:
    """Bytes that sort by reversed host labels, then path; 0xFE and 0xFF never occur in UTF-8."""
    labels = F.array_join(F.reverse(F.split(host, r"\.")), ".")
    return F.concat(F.encode(labels, "UTF-8"), F.unhex(F.lit("FE")), F.encode(path, "UTF-8"))


def rule_segments(rules: DataFrame) -> DataFrame:
    """Cut nested rules into neighbouring segments: from ``key`` on, ``rule`` is the innermost (null: none).

    The stack is kept by depth: closing a rule uncovers the one opened last at the depth below.
    """
    rule = F.struct((F.length("host") + F.length("path")).alias("size"), "host", "path", "verdict")
    opened = rules.select("host", sort_key(F.col("host"), F.col("path")).alias("key"), F.lit(1).alias("step"), rule.alias("rule"))
    closed = opened.select("host", F.concat("key", F.unhex(F.lit("FF"))).alias("key"), F.lit(-1).alias("step"),
                           F.lit(None).cast(opened.schema["rule"].dataType).alias("rule"))
    swept = opened.unionByName(closed).withColumn("depth", F.sum("step").over(Window.partitionBy("host").orderBy("key")))
    top = F.last("rule", ignorenulls=True).over(Window.partitionBy("host", "depth").orderBy("key"))
    return swept.select("key", F.struct(F.when(F.col("depth") > 0, top).alias("rule")).alias("segment"))


def swept_together(addresses: DataFrame, segments: DataFrame) -> DataFrame:
    """For every address key the segment that it falls into, by one sorted sweep in blocks.

    Blocks are key ranges; each takes over the segment that was open at the end of the blocks before it.
    """
    events = addresses.select("key", F.lit(1).alias("kind"), "host", "path", F.lit(None).cast(segments.schema["segment"].dataType).alias("segment")) \
        .unionByName(segments.select("key", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("host"),
                                     F.lit(None).cast("string").alias("path"), "segment"))
    blocks = events.repartitionByRange("key", "kind", "host").withColumn("block", F.spark_partition_id()).checkpoint()
    ends = blocks.groupBy("block").agg(F.max_by("segment", F.when(F.col("kind") == 0, F.col("key"))).alias("end"))
    before = ends.select("block", F.last("end", ignorenulls=True).over(
        Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    inside = F.last("segment", ignorenulls=True).over(
        Window.partitionBy("block").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0))
    return blocks.withColumn("inside", inside).filter("kind = 1").join(F.broadcast(before), "block") \
        .select("host", "path", F.coalesce("inside", "before").getField("rule").alias("rule"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The longest rule that fits each page's url, and its verdict.

    ``rules`` has host, path and verdict; a repeated rule counts once, and block wins over allow. Returns
    page_id, host, path, rule (host and path) and verdict, ``otherwise`` where no rule fits. A null
    url, or one without ``://``, has an empty host and path. Equal addresses are judged once, so a
    host or address that fills a third of the table costs no more than any other.
    """
    rules = rules.filter("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict")) \
        .withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    addresses = judged.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    above = addresses.select("host", "path", F.explode(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest)))).alias("n")) \
        .withColumn("key", sort_key(F.array_join(F.slice(labels, -F.col("n"), F.col("n")), "."), F.col("path")))
    best = swept_together(above, rule_segments(rules)).groupBy("host", "path").agg(F.max("rule").alias("best")).filter("best is not null")
    return judged.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
