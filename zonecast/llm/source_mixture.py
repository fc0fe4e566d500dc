"""Mixing sources to target weights by systematic sampling.

Each source gets a share of all words by its weight, at most ``most`` times its
own words; what a small source cannot take is shared among the others. A
document is then expected ``target / words`` times. These expectations are added
up along the source, beginning at one random offset, and a document is taken once
for every whole number that the sum passes while it is added. So it is taken
either the rounded-down or the rounded-up number of times.

Documents are added up in order of size. The words taken then differ from the
target by about the longest document at most, not by the luck of the draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.columns import pinned
from zonecast.llm.ranks import ranked

WEIGHTS = (5, 2, 1)
MOST = 3
# Expected copies are whole multiples of 2 ** -24, so that sums are exact in any order.
UNIT_BITS = 24


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """``sources`` with ``target``, the number of words to take from each.

    Needs ``unnamed``, ``source`` and ``source_size``. In this order the sources
    take the weights in turn. Only totals reach the driver, once per round of sharing.
    """
    placed = ranked(sources.withColumn("all", F.lit(0)), ["all"], ["unnamed", "source"])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    weighted = pinned(placed.select("unnamed", "source", "source_size", weight.alias("weight")))
    limit = F.col("source_size") * float(most)
    share, n_full = 0.0, -1
    while True:
        full = F.col("weight") * share > limit
        found = weighted.agg(
            F.sum("source_size").alias("size"),
            F.sum(F.when(full, limit)).alias("taken"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
            F.count_if(full).alias("n_full"),
        ).first()
        if found["n_full"] == n_full or not found["open"]:
            break
        n_full, share = found["n_full"], (found["size"] - (found["taken"] or 0)) / found["open"]
    return weighted.withColumn("target", F.least(F.col("weight") * share, limit)).drop("weight")


def document_copies(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST, seed: int = 0
) -> DataFrame:
    """How often the mixture takes each document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words to
    take from the source), ``taken`` (words taken, repeats counted) and
    ``copies``, from 0 to ``most``. Null text has no words; documents without a
    source form the last source. Repeated rows are drawn one by one. The same
    rows and seed always give the same mixture.
    """
    sizes = docs.select(
        "doc_id",
        F.isnull("source").alias("unnamed"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    )
    placed = pinned(ranked(pinned(sizes), ["unnamed", "source"], ["size", "draw", "doc_id"]))
    sources = placed.groupBy("unnamed", "source").agg(F.sum("size").alias("source_size"))
    unit = 1 << UNIT_BITS
    rate = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * unit)).otherwise(0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "unnamed", "source"), F.lit(unit))
    targets = source_targets(sources, weights, most).select(
        "*", F.least(rate.cast("long"), F.lit(most * unit)).alias("rate"), offset.alias("offset")
    )
    passed = F.expr(
        f"shiftright(rate * (place + 1) + offset, {UNIT_BITS}) - shiftright(rate * place + offset, {UNIT_BITS})"
    )
    drawn = placed.join(targets, ["unnamed", "source"]).withColumn("copies", passed.cast("int"))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mixed_corpus(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST, seed: int = 0) -> DataFrame:
    """The mixture itself: the rows of ``docs``, each as often as it is taken.

    Rows that share a ``doc_id`` are one document: one of them stands for all.
    """
    copies = document_copies(docs, weights, most, seed).groupBy(F.col("doc_id").alias("id")).agg(F.sum("copies").alias("n"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.dropDuplicates(["doc_id"]).select(row).join(copies.where("n > 0"), F.expr("row.doc_id <=> id"))
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).select("row.*")
