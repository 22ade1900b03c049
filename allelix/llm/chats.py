"""Chat transcripts for training from logs that save a conversation again after every turn.

A rolling hash over the turns names every beginning of a conversation. A conversation that is the
beginning of a longer one, or a copy of another, adds nothing and is left out before rendering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

TURN = "<|im_start|>{}\n{}<|im_end|>\n"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id and number of turns of the conversations that no other one continues or repeats.

    The hash of the first n turns is the sum of the turns' own hashes, each taken together with its
    place, in two independent halves. Of equal conversations the least conv_id stays.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("n", F.row_number().over(order))
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    content = ["n", F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    halves = [F.sum(F.xxhash64(F.lit(seed), *content).cast("decimal(38,0)")).over(upto) for seed in (1, 2)]
    rolled = placed.select("conv_id", "n", F.struct(F.col("n"), *(h.alias(f"h{i}") for i, h in enumerate(halves))).alias("beginning"),
                           (F.lead("n").over(order).isNull()).alias("whole"))
    longest = rolled.filter("whole").groupBy("beginning").agg(F.min("conv_id").alias("conv_id"))
    continued = rolled.filter("not whole").select("beginning").distinct()
    return longest.join(continued, "beginning", "left_anti").select("conv_id", F.col("beginning.n").cast("long").alias("n_turns"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """One training text per maximal conversation: conv_id, n_turns, text.

    Turns are rendered in order between role markers. Repeated rows count once; turns that share a
    number are ordered by role and text. A null role is written as ``unknown``, a null text as empty,
    a null turn number comes first. Rows without conv_id belong to no conversation and are left out.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").filter("conv_id is not null").distinct()
    before, between, after = TURN.split("{}")
    line = F.concat(F.lit(before), F.coalesce("role", F.lit("unknown")), F.lit(between), F.coalesce("text", F.lit("")), F.lit(after))
    kept = turns.join(maximal_conversations(turns), "conv_id")
    parts = F.sort_array(F.collect_list(F.struct("turn", "role", "text", line.alias("line"))))
    return kept.groupBy("conv_id", "n_turns").agg(F.concat_ws("", parts.getField("line")).alias("text"))
