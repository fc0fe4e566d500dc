"""Chat logs reduced to maximal conversations and rendered for training.

A chat service that logs the whole history after every reply leaves many
conversations that are the beginning of a longer one. Each turn gets a hash of
its number, role and text; combining them along the conversation gives one
hash per prefix. A conversation whose full hash is a proper prefix of another
is dropped by an anti-join, and of equal conversations the smallest id stays.

All steps are built-in column functions. A conversation of any length is
handled in blocks of ``BLOCK_TURNS`` turn numbers, so none has to fit a task,
and a first turn that most conversations share is one row before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonecast.llm.columns import pinned

BLOCK_TURNS = 256
PREFIX = ["n_turns", "hash_a", "hash_b"]


def _numbered(turns: DataFrame) -> DataFrame:
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    return turns.select(
        "conv_id", turn.alias("turn"), F.floor(F.greatest(turn, F.lit(0)) / BLOCK_TURNS).alias("block"), "role", "text"
    )


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and turn: the hash of everything up to that turn.

    ``n_turns`` counts the turns so far and ``all_turns`` those of the whole
    conversation. A row repeated exactly counts once. Rows of one turn that
    differ all belong to the turn. A null turn number comes first.
    """
    said = [F.isnull("role"), "role", F.isnull("text"), "text"]
    rows = _numbered(turns).select(
        "conv_id",
        "block",
        "turn",
        F.xxhash64(F.lit(1), "turn", *said).alias("a"),
        F.xxhash64(F.lit(2), "turn", *said).alias("b"),
    )
    folded = [F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.count("*").alias("n")]
    by_turn = rows.distinct().groupBy("conv_id", "block", "turn").agg(*folded)
    blocks = by_turn.groupBy("conv_id", "block").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("n").alias("n")
    )
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    starts = blocks.select(
        F.col("conv_id").alias("of_conv"),
        F.col("block").alias("of_block"),
        F.coalesce(F.bit_xor("a").over(before), zero).alias("a0"),
        F.coalesce(F.bit_xor("b").over(before), zero).alias("b0"),
        F.coalesce(F.sum("n").over(before), zero).alias("n0"),
        F.sum("n").over(whole).alias("all_turns"),
    )
    so_far = Window.partitionBy("conv_id", "block").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    same_block = F.col("conv_id").eqNullSafe(F.col("of_conv")) & (F.col("block") == F.col("of_block"))
    return by_turn.join(starts, same_block).select(
        "conv_id",
        "block",
        "turn",
        (F.col("n0") + F.sum("n").over(so_far)).alias("n_turns"),
        F.col("a0").bitwiseXOR(F.bit_xor("a").over(so_far)).alias("hash_a"),
        F.col("b0").bitwiseXOR(F.bit_xor("b").over(so_far)).alias("hash_b"),
        "all_turns",
    )


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``n_copies`` of the conversations that no other one continues."""
    full = F.col("n_turns") == F.col("all_turns")
    kept = prefixes.where(full).groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    continued = prefixes.where(~full).select(*PREFIX).distinct()
    return kept.join(continued, PREFIX, "left_anti").select("conv_id", "n_turns", "n_copies")


def render_maximal(turns: DataFrame) -> DataFrame:
    """Maximal conversations as chat-markup text: ``conv_id``, ``part``, ``n_turns``, ``text``.

    Parts are blocks of turn numbers, nearly always one per conversation;
    joined in order they are the whole conversation. Null roles render as
    ``unknown`` and null texts as empty. No turns give no rows.
    """
    prefixes = pinned(turn_prefixes(turns))
    kept = maximal_conversations(prefixes).select(F.col("conv_id").alias("kept_conv"))
    blocks = prefixes.groupBy("conv_id", "block").agg(F.count("*").alias("turns_in_block"))
    wanted = blocks.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_conv"))).select(
        F.col("kept_conv"), F.col("block").alias("kept_block")
    )
    said = _numbered(turns).select(
        "conv_id",
        "block",
        F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"),
    )
    same_block = F.col("conv_id").eqNullSafe(F.col("kept_conv")) & (F.col("block") == F.col("kept_block"))
    markup = F.transform(
        F.array_sort("said"), lambda t: F.concat(F.lit("<|im_start|>"), t["role"], F.lit("\n"), t["text"], F.lit("<|im_end|>\n"))
    )
    return (
        said.join(wanted, same_block)
        .groupBy("conv_id", "block")
        .agg(F.collect_set("said").alias("said"))
        .select("conv_id", F.col("block").alias("part"), F.size("said").cast("long").alias("n_turns"), F.array_join(markup, "").alias("text"))
    )
