"""Places of rows in an order, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonecast.llm.columns import pinned


def ranked(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``place``, their position from 0 in their group, and ``places``, the group's size.

    Rows are dealt to ranges of (group, order) first, so that a group of any size
    spreads over many tasks. Counts per range give each its first place, and only
    the rows of one range are sorted together. ``group`` may not hold nulls.
    Rows equal in all of ``order`` get different places.
    """
    spread = pinned(rows.repartitionByRange(*group, *order).withColumn("slice", F.spark_partition_id()))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    firsts = spread.groupBy(*group, "slice").agg(F.count("*").alias("n"))
    firsts = firsts.select(
        *group,
        "slice",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"),
        F.sum("n").over(whole).alias("places"),
    )
    within = Window.partitionBy(*group, "slice").orderBy(*order)
    placed = spread.join(firsts, [*group, "slice"])
    return placed.withColumn("place", F.col("first") + F.row_number().over(within) - 1).drop("slice", "first")
