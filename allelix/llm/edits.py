"""Fingerprints that follow the edit distance of texts: Order MinHash in Spark expressions.

The words of a text, each with its follower, are hashed. The hash space has a fixed number of bins; in
every bin the least hashes are taken, put back into text order and hashed together. Repeats of a pair are
numbered and hashed with their number, so that how often a passage is repeated shows too. Texts agree in a bin if they have the same least pairs in the same order, so moved as
well as changed words show.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

BIN_BITS = 6
#: Low bits of a hash that hold its place in the text instead.
PLACE_BITS = 24
NEIGHBOURS = 8  # documents are put in order in groups of 2**8 ids


def _bin(x: Column) -> Column:
    return F.shiftright(x, 64 - BIN_BITS)


def _hash(x: Column) -> Column:
    return F.shiftright(x, PLACE_BITS)


def _place(x: Column) -> Column:
    return x.bitwiseAND((1 << PLACE_BITS) - 1)


def _again(i: Column) -> Column:
    """Whether the pair at place ``i`` of the sorted pairs is the same as the one before it."""
    return F.coalesce(_hash(F.get("_sorted", i)) == _hash(F.get("_sorted", i - 1)), F.lit(False))


def _numbered(first: Column, last: Column) -> Column:
    """The repeats of one pair, hashed with their number; the pair's first occurrence is at ``first``."""
    return F.transform(F.sequence(first + 1, last), lambda i: F.shiftleft(
        _hash(F.xxhash64(_hash(F.get("_sorted", i)), i - first)), PLACE_BITS).bitwiseOR(_place(F.get("_sorted", i))))


def _mark(i: Column, x: Column, before: Column, after: Column) -> Column:
    """Bin number and hash of the one or two pairs that a bin took, in text order; null for the second of two."""
    two = F.when(_place(x) < _place(after), F.xxhash64(_hash(x), _hash(after))).otherwise(F.xxhash64(_hash(after), _hash(x)))
    code = F.when(_bin(after) == _bin(x), two).otherwise(F.xxhash64(_hash(x)))
    number = F.shiftleft(_bin(x).bitwiseAND((1 << BIN_BITS) - 1), 24).bitwiseOR(code.bitwiseAND((1 << 24) - 1))
    return F.when((i > 0) & (_bin(before) == _bin(x)), None).otherwise(number)


def with_marks(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the column ``name``: one number per occupied bin, in the order of the bins. An empty text has none.

    Each step is a column of its own, since an expression inside a lambda is evaluated for every element.
    """
    kept = rows.columns
    words = rows.withColumn("_words", F.when(F.col(text) == "", F.array().cast("array<string>")).otherwise(F.split(text, " ")))
    hashed = words.select(*kept, F.zip_with("_words", F.slice("_words", 2, F.greatest(F.size("_words"), F.lit(1))),
                                            lambda a, b: F.xxhash64(a, b)).alias("_hashes"))
    placed = hashed.select(*kept, F.sort_array(F.transform("_hashes", lambda h, i: F.shiftleft(_hash(h), PLACE_BITS).bitwiseOR(
        _place(i.cast("long"))))).alias("_sorted"))
    places = lambda test: F.filter(F.transform("_sorted", lambda x, i: F.when(test(i), i)), lambda i: i.isNotNull())
    repeated = placed.select(*kept, "_sorted", places(lambda i: ~_again(i) & _again(i + 1)).alias("_firsts"),
                             places(lambda i: _again(i) & ~_again(i + 1)).alias("_lasts"))
    numbered = repeated.select(*kept, F.sort_array(F.concat(F.filter("_sorted", lambda x, i: ~_again(i)), F.flatten(
        F.zip_with("_firsts", "_lasts", _numbered)))).alias("_numbered"))
    least = numbered.select(*kept, F.filter("_numbered", lambda x, i: (i < 2) | (_bin(F.get("_numbered", i - 2)) != _bin(x))).alias("_least"))
    marks = F.transform("_least", lambda x, i: _mark(i, x, F.get("_least", i - 1), F.get("_least", i + 1)))
    return least.select(*kept, F.filter(marks, lambda m: m.isNotNull()).alias(name))


def likeness(a: str, b: str) -> Column:
    """Share of the bins occupied by either text in which both have the same mark; 1 for two empty texts."""
    bins = lambda c: F.transform(c, lambda m: F.shiftright(m, 24))
    either = F.size(F.array_union(bins(a), bins(b)))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def as_text(marks: str) -> Column:
    return F.array_join(F.transform(marks, lambda m: F.lpad(F.lower(F.hex(m)), 8, "0")), "")


def with_next(texts: DataFrame) -> DataFrame:
    """Add each text's marks, and text and marks of the next document by doc_id (after the last, the first).

    Documents are ordered inside groups of neighbouring ids. The last of a group takes the first of
    the next occupied group, found in a table with one row per group that is ordered in the same way.
    """
    order = Window.partitionBy("near").orderBy("doc_id", "text")
    rows = texts.withColumn("near", F.shiftright("doc_id", NEIGHBOURS))
    firsts = with_marks(rows.withColumn("place", F.row_number().over(order)).filter("place = 1").select("near", "text"), "text", "marks")
    led = with_marks(rows, "text", "marks").select("*", F.lead("text").over(order).alias("next_text"),
                                                   F.lead("marks").over(order).alias("next_marks"))
    groups = texts.select(F.shiftright("doc_id", NEIGHBOURS).alias("near")).distinct().withColumn("far", F.shiftright("near", 12))
    tops = groups.groupBy("far").agg(F.min("near").alias("least"))
    after = F.lead("least").over(Window.orderBy("far"))
    tops = tops.select("far", F.coalesce(after, F.min("least").over(Window.partitionBy())).alias("beyond"))
    following = groups.withColumn("follower", F.lead("near").over(Window.partitionBy("far").orderBy("near"))).join(tops, "far") \
        .select("near", F.coalesce("follower", "beyond").alias("follower"))
    beyond = following.join(firsts.withColumnRenamed("near", "follower"), "follower") \
        .select("near", F.col("text").alias("far_text"), F.col("marks").alias("far_marks"), F.lit(True).alias("last"))
    return led.withColumn("last", F.col("next_text").isNull()).join(beyond, ["near", "last"], "left").select(
        "doc_id", "text", "marks", F.coalesce("next_text", "far_text").alias("next_text"), F.coalesce("next_marks", "far_marks").alias("next_marks"))


def edit_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint every whole text and a version of it that ends like the next document begins.

    The last quarter of a text's characters is replaced by as many from the start of the next document.
    Returns doc_id, n_chars, edited (the new text), fingerprint, edited_fingerprint (eight hexadecimal
    digits per occupied bin), near_edited and near_next, the likeness to the edited text and to the next
    document. A null text counts as empty; rows without doc_id have no place in the order and are left
    out; rows that repeat a doc_id follow each other in the order of their texts.
    """
    texts = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts).withColumn("n_chars", F.length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - cut).cast("int")),
                                                F.substring("next_text", F.lit(1), cut)))
    marked = with_marks(edited.drop("text", "next_text"), "edited", "edited_marks")
    return marked.select("doc_id", "n_chars", "edited", as_text("marks").alias("fingerprint"),
                         as_text("edited_marks").alias("edited_fingerprint"), likeness("marks", "edited_marks").alias("near_edited"),
                         likeness("marks", "next_marks").alias("near_next"))
