"""Chat logs as training texts: drop snapshots that longer conversations contain, then render."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.session import stage_parquet

# Turns that are hashed together and rendered as one text.
TURNS_PER_PART = 512


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) of conversations that no other one continues.

    A service that logs the whole conversation after every answer leaves each one many times, as
    ever longer snapshots. A hash of each conversation's turns up to every turn is compared with
    the hashes of whole conversations: one that equals the beginning of a longer conversation is
    dropped, and of equal conversations the smallest ``conv_id`` stays. A null role or text
    equals only null. Repeated rows count once; rows with null conv_id or turn are left out.

    Prefix hashes are running sums of hashes of (turn, role, text). They are summed in blocks of
    turns first, so that a conversation of any length is spread over many tasks."""
    rows = turns.select("conv_id", "turn", "role", "text").dropna(subset=["conv_id", "turn"]).distinct()
    block = F.floor(F.col("turn") / TURNS_PER_PART).cast("long")

    def hashed(seed: int):
        return F.xxhash64(F.lit(seed), "turn", F.col("role").isNull(), "role", F.col("text").isNull(), "text") \
            .cast("decimal(38,0)")

    hashes = stage_parquet(rows.select("conv_id", "turn", block.alias("block"), hashed(1).alias("a"),
                                       hashed(2).alias("b")), "chat-turns")
    sums = [F.sum("a").alias("a"), F.sum("b").alias("b"), F.count(F.lit(1)).alias("n")]
    blocks = hashes.groupBy("conv_id", "block").agg(*sums)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("conv_id", "block", *[
        F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}0") for c in "abn"])
    upto = Window.partitionBy("conv_id", "block").orderBy("turn")
    prefixes = (hashes.withColumns({"n": F.count(F.lit(1)).over(upto), "sa": F.sum("a").over(upto),
                                    "sb": F.sum("b").over(upto)})
                .join(before, ["conv_id", "block"])
                .select("conv_id", "turn", (F.col("n") + F.col("n0")).alias("n"),
                        (F.col("sa") + F.col("a0")).alias("a"), (F.col("sb") + F.col("b0")).alias("b")))
    whole = hashes.groupBy("conv_id").agg(*sums)
    longest = whole.groupBy("a", "b", "n").agg(F.min("conv_id").alias("conv_id"))
    # Prefixes that end a conversation are whole conversations, not beginnings of longer ones.
    ends = whole.select("conv_id", F.col("n").alias("all"))
    beginnings = prefixes.join(ends, "conv_id").where("n < all").select("a", "b", "n").distinct()
    kept = longest.join(beginnings, ["a", "b", "n"], "left_anti").select("conv_id")
    return rows.join(kept, "conv_id", "left_semi")


def render(turns: DataFrame) -> DataFrame:
    """One text of (conv_id, part) with every turn as ``<|role|>``, a line break and its text.

    Conversations are in one part up to TURNS_PER_PART turn numbers; longer ones continue in
    further parts, so no task holds a conversation of any length whole. ``part`` counts from 0
    for turn 0. A null role reads ``unknown`` and a null text is empty."""
    line = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")),
                    F.lit("\n"))
    part = F.floor(F.col("turn") / TURNS_PER_PART).cast("long")
    grouped = turns.groupBy("conv_id", part.alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("turn", line.alias("line")))).alias("lines"))
    return grouped.select("conv_id", "part", F.size("lines").cast("long").alias("turns"),
                          F.array_join("lines.line", "").alias("text"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Maximal conversations, rendered."""
    return render(maximal_conversations(turns))
