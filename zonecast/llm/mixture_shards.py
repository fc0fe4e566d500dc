"""Shards that all hold the same mixture of sources.

Within each source the documents are shuffled by a seeded hash and ranked. A
document's fractional rank says how far through its source it comes; sorting
all documents by it interleaves the sources in proportion, so that any cut of
the order, and therefore every shard, has the mixture of the whole.

Ranks over an unbounded group never sort that group in one task. Rows are first
counted by (group, slice of the order); the running totals of those few counts
give each slice its first rank, and only the rows of one slice are sorted
together. Slices follow a hash or an even spread, so they are equal in size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonecast.llm.columns import pinned

SLICES = 4096


def _positions(rows: DataFrame, group: list[str], slice_of: Column, order: list[str], name: str) -> DataFrame:
    """Add ``name``, each row's position from 0 in its group, and ``<name>_of``, the group's size.

    ``slice_of`` must not decrease along ``order``.
    """
    cut = rows.withColumn("slice", slice_of)
    counts = cut.groupBy(*group, "slice").agg(F.count("*").alias("in_slice"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select(
        *group,
        "slice",
        F.coalesce(F.sum("in_slice").over(before), F.lit(0)).alias("first"),
        F.sum("in_slice").over(whole).alias(f"{name}_of"),
    )
    within = Window.partitionBy(*group, "slice").orderBy(*order)
    return (
        cut.join(firsts, [*group, "slice"])
        .withColumn(name, F.col("first") + F.row_number().over(within) - 1)
        .drop("slice", "first")
    )


def mixture_shards(docs: DataFrame, n_shards: int, stratum: str = "source", seed: int = 0) -> DataFrame:
    """Place every document in one of ``n_shards`` shards whose row counts differ by one at most.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``shard`` and ``slot``, the place in the shard, gapless from 0. Null text
    counts as empty and null sources form a source of their own. Repeated rows
    each get a slot. The same rows and seed always give the same shards.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        F.xxhash64(F.isnull(stratum), stratum).alias("stratum"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    )
    bits = SLICES.bit_length() - 1
    draw_slice = F.shiftright("draw", 64 - bits)
    ranked = _positions(rows, ["stratum"], draw_slice, ["draw", "doc_id", "text_crc32"], "rank")
    fraction = (F.col("rank") + 0.5) / F.col("rank_of")
    interleaved = pinned(ranked.select("doc_id", "size", "text_crc32", "stratum", fraction.alias("fraction")))
    spread = F.floor(F.col("fraction") * SLICES)
    # Only the counts of the slices, at most SLICES rows, meet in one task here.
    placed = _positions(interleaved.withColumn("all", F.lit(0)), ["all"], spread, ["fraction", "stratum"], "place")
    shard = F.expr(f"place * {n_shards} div place_of")
    first = F.expr(f"(shard * place_of + {n_shards - 1}) div {n_shards}")
    return (
        placed.withColumn("shard", shard)
        .withColumn("slot", F.col("place") - first)
        .select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot")
    )
