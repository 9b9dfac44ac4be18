"""Render logged conversations as training text, without logs that others continue.

Chat services often log a conversation again after every turn.  Such snapshots are prefixes of
the last one.  Each conversation gets a rolling hash after every turn; one whose final hash is
an earlier hash of another conversation is a snapshot and goes, found by an anti-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURNS_PER_PART = 256
_HASHES = ("hash1", "hash2")
_LAST = 2**63 - 1


def _turn_hashes(turns: DataFrame) -> DataFrame:
    """(conv, turn, hash1, hash2): rolling hashes of everything up to each turn.

    Turns are first combined in stretches of TURNS_PER_PART, so that one very long conversation
    is not worked through in one task.
    """
    content = [F.xxhash64(F.lit(i), "turn", F.col("role").isNull(), "role", F.col("text").isNull(), "text") for i in (1, 2)]
    both = lambda df, *keys: df.groupBy(*keys).agg(*(F.bit_xor(h).alias(h) for h in _HASHES))
    each = both(turns.select("conv", "turn", "part", *(c.alias(h) for c, h in zip(content, _HASHES))), "conv", "part", "turn")
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = both(each, "conv", "part").select("conv", "part", *(F.coalesce(F.bit_xor(h).over(earlier), F.lit(0)).alias(f"{h}_before") for h in _HASHES))
    within = Window.partitionBy("conv", "part").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    rolling = each.select("conv", "part", "turn", *(F.bit_xor(h).over(within).alias(h) for h in _HASHES))
    return rolling.join(before, ["conv", "part"]).select("conv", "turn", *(F.col(h).bitwiseXOR(F.col(f"{h}_before")).alias(h) for h in _HASHES))


def format_chats(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", turns_per_row: int | None = None) -> DataFrame:
    """(conversation, part, n_turns, chat) of every conversation that no other one continues.

    Of conversations with equal turns, the one with the smallest id stays.  chat wraps each turn
    as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break, in the
    order of the turn numbers.  Every conversation is one row, part 0; with ``turns_per_row``, long
    ones come in parts of so many turn numbers, from part 0 on, to be joined in order.

    Repeated rows count once.  Different rows with one turn number are ordered by role and text.
    Turns without a number come last; a missing role is written as unknown, a missing text as
    empty.  Rows without a conversation id belong to no conversation and are left out.  Extra
    columns are ignored.
    """
    named = (("conv", conv_col), ("turn", turn_col), ("role", role_col), ("text", text_col))
    turns = conversations.select(*(F.col(f"`{c}`").alias(n) for n, c in named)).filter("conv IS NOT NULL").distinct()
    turns = turns.withColumn("turn", F.coalesce(F.col("turn").cast("long"), F.lit(_LAST)))
    turns = turns.withColumn("part", F.floor(F.col("turn") / TURNS_PER_PART))
    hashes = _turn_hashes(turns)
    final = hashes.groupBy("conv").agg(F.max("turn").alias("turn"))
    whole = hashes.join(final, ["conv", "turn"], "left_semi").groupBy(*_HASHES).agg(F.min("conv").alias("conv"))
    prefixes = hashes.join(final, ["conv", "turn"], "left_anti").select(*_HASHES).distinct()
    kept = whole.join(prefixes, list(_HASHES), "left_anti").select("conv")

    start, end = F.lit("<|im_start|>"), F.lit("<|im_end|>\n")
    line = lambda t: F.concat(start, F.coalesce(t["role"], F.lit("unknown")), F.lit("\n"), F.coalesce(t["text"], F.lit("")), end)
    row = F.floor(F.col("turn") / turns_per_row) if turns_per_row else F.lit(0).cast("long")
    parts = turns.withColumn("part", row).join(kept, "conv", "left_semi").groupBy("conv", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    place = F.row_number().over(Window.partitionBy("conv").orderBy("part")) - 1
    return parts.select(
        F.col("conv").alias(conv_col), place.alias("part"), F.size("turns").alias("n_turns"), F.array_join(F.transform("turns", line), "").alias("chat")
    )


def chat_report(spark: SparkSession, base: str) -> DataFrame:
    """All conversations as chat text, snapshots collapsed."""
    return format_chats(spark.read.parquet(f"{base}/conversations.parquet"))
