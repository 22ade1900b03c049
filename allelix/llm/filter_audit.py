"""How filters interact: what each one removes, in every order in which they could be applied.

One id table for each filter lists the documents that fail it. What is left after some filters doesn't
depend on their order, so survivors are computed once for each set of filters: a left-anti join with the next
filter's ids gives the survivors of the larger set, a left-semi join gives what that filter removes. The
documents that fail nothing survive every order and are only counted.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window, functions as F

from allelix.llm.text import Scratch


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions on which a text fails a filter.

    A: under 100 words. B: fewer than 80% of the words are distinct. C: over 10% of the characters are capital
    letters. D: it holds any of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {"A": F.size(words) < 100,
            "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
            "D": text.rlike(r"[#$%&*|]")}


def _checked(documents: DataFrame, tables: Scratch) -> DataFrame:
    """doc_id, part and a boolean for each filter; E is a text that a smaller doc_id has too."""
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    single = text_failures(F.col("text"))
    found = tables.keep("texts", texts.select("doc_id", "part", F.sha2(F.col("text").cast("binary"), 256).alias("digest"),
                                              *(c.alias(name) for name, c in single.items())))
    # stored before the join, so that it can split the rows of a text that very many documents have
    first = tables.keep("first", found.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                        .filter("first < last").select("digest", "first"))
    return found.join(first, "digest", "left").withColumn("E", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))) \
        .groupBy("doc_id").agg(F.min("part").alias("part"), *(F.max(name).alias(name) for name in [*single, "E"]))


def removals(failing: DataFrame, filters: str, tables: Scratch) -> DataFrame:
    """What each filter removes after each set of others: part, after (the set's letters in order), filter, removed, good and toxic.

    ``failing`` has doc_id, part, good, toxic and a boolean for each filter, for documents that fail any.
    """
    failing = tables.keep("failing", failing)
    for name in filters:
        tables.keep(f"ids/filter={name}", failing.filter(name).select("doc_id"))
    ids = tables.spark.read.schema("doc_id long, filter string").parquet(f"{tables.folder}/ids")
    left, removed = failing.select("doc_id", "part", "good", "toxic", F.lit("").alias("after")), []
    for size in range(len(filters)):
        steps = tables.keep(f"steps-{size}", left.withColumn("filter", F.explode(F.array(*map(F.lit, filters))))
                            .filter(~F.contains("after", "filter")))
        removed.append(tables.keep(f"removed-{size}", steps.join(ids, ["doc_id", "filter"], "left_semi").groupBy("part", "after", "filter")
                                   .agg(F.count("*").alias("removed"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))))
        # letters are added in order only, so each set of filters is reached once
        left = steps.filter(F.col("filter") > F.right("after", F.lit(1))).join(ids, ["doc_id", "filter"], "left_anti") \
            .select("doc_id", "part", "good", "toxic", F.concat("after", "filter").alias("after"))
    return reduce(DataFrame.unionByName, removed)


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Count, for each language and order of the filters A to E, what every step keeps and removes.

    Filters A to D are those of ``text_failures``; E is failed by copies of a text with a smaller doc_id, removed
    or not. Returns part (the language; empty if null), filter_order, step, kept, removed, redundant (fail this
    filter, but were removed before), unique_fails (fail no other), good_lost and toxic_lost (removed here, by
    ``labels``) and shapley (what the filter removes, summed over all orders). Null and empty texts have no
    words. Rows without doc_id take no part; rows that repeat one are a single document, which fails what any of
    them fails. Without documents there are no rows.
    """
    tables, filters = Scratch(documents.sparkSession, "filters"), "ABCDE"
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    checked = tables.keep("documents", _checked(documents, tables))
    failing = checked.filter(F.greatest(*filters)).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    found = removals(failing, filters, tables)

    orders = F.explode(F.array(*(F.lit("".join(p)) for p in permutations(filters))))
    steps = checked.groupBy("part").agg(F.count("*").alias("total")).withColumn("filter_order", orders) \
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters))))) \
        .withColumn("filter", F.substr("filter_order", F.col("step"), F.lit(1))) \
        .withColumn("after", F.array_join(F.array_sort(F.split(F.left("filter_order", F.col("step") - 1), "")), ""))
    counted = steps.join(found, ["part", "after", "filter"], "left").fillna(0, ["removed", "good", "toxic"])
    own, sofar = Window.partitionBy("part", "filter"), Window.partitionBy("part", "filter_order").orderBy("step")
    alone = lambda step: F.max(F.when(F.col("step") == step, F.col("removed"))).over(own)
    return counted.select(
        "part", "filter_order", "step", (F.col("total") - F.sum("removed").over(sofar)).alias("kept"), "removed",
        (alone(1) - F.col("removed")).alias("redundant"), alone(len(filters)).alias("unique_fails"),
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"), F.sum("removed").over(own).alias("shapley"))
