"""Ordered cuts of a table: first n rows by key, set difference, holdout split.

A distributed table has no "first" rows, so every cut is defined by a key
order. A global sort or a window without partitions would pull all rows
through one task; instead the cut-off key is found exactly by narrowing a key
range over a few aggregation passes (each returns at most ``buckets`` rows to
the driver), and the cut itself is a filter that Parquet can push down.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

_BUCKETS = 1 << 16


@dataclass
class Cut:
    """The key at a rank: ``key`` and the number of rows strictly below it."""

    key: int
    below: int


def key_stats(df: DataFrame, key: str, distinct: bool = False) -> tuple[int, int | None, int | None]:
    """(rows or distinct keys, min key, max key) of the non-null keys in one pass."""
    k = F.col(key)
    n = F.count_distinct(k) if distinct else F.count(k)
    row = df.where(k.isNotNull()).agg(n.alias("n"), F.min(k).alias("lo"), F.max(k).alias("hi")).first()
    lo = None if row["lo"] is None else int(row["lo"])
    hi = None if row["hi"] is None else int(row["hi"])
    return int(row["n"]), lo, hi


def key_at_rank(
    df: DataFrame,
    key: str,
    rank: int,
    distinct: bool = False,
    buckets: int = _BUCKETS,
    stats: tuple[int, int | None, int | None] | None = None,
) -> Cut:
    """Smallest integral key value ``v`` with at least ``rank`` rows at or below it.

    With ``distinct`` the rows counted are distinct key values. Each pass
    splits the remaining key range into ``buckets`` equal-width buckets,
    counts rows per bucket and keeps the bucket holding the rank; a 64-bit
    range needs at most four passes, each a scan of one column with a range
    filter that Parquet can use to skip row groups. ``stats`` reuses a
    :func:`key_stats` result.
    """
    k = F.col(key)

    def count_expr() -> Column:
        return F.count_distinct(k) if distinct else F.count(k)

    total, lo, hi = stats if stats is not None else key_stats(df, key, distinct)
    if rank < 1 or rank > total:
        raise ValueError(f"rank {rank} outside 1..{total}")
    below = 0
    while lo < hi:
        width = (hi - lo) // buckets + 1
        offset = F.col(key).cast("decimal(20,0)") - F.lit(lo).cast("decimal(20,0)")
        bucket = F.floor(offset / F.lit(width).cast("decimal(20,0)")).cast("long")
        rows = (
            df.where(k.between(lo, hi))
            .groupBy(bucket.alias("b"))
            .agg(count_expr().alias("n"))
            .orderBy("b")
            .collect()
        )
        running = below
        for r in rows:
            b, n = int(r["b"]), int(r["n"])
            if running + n >= rank:
                lo, hi = lo + b * width, min(hi, lo + (b + 1) * width - 1)
                below = running
                break
            running += n
    return Cut(lo, below)


def take_rows(df: DataFrame, m: int) -> DataFrame:
    """Any ``m`` rows of ``df`` (all of them if fewer), without a global limit.

    A global ``limit`` funnels rows through one task. Here each partition
    counts its rows (one row per partition reaches the driver), partitions
    get quotas in partition order, and each keeps its first rows up to its
    quota. Meant for rows that are interchangeable, such as copies of one key;
    ``df`` must be partitioned the same way on every evaluation (a file scan
    with filters is).
    """
    if m <= 0:
        return df.limit(0)
    tagged = df.withColumn("_part", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    counts = sorted((int(r[0]), int(r[1])) for r in tagged.groupBy("_part").count().collect())
    quotas, left = [], m
    for part, n in counts:
        take = min(n, left)
        if take > 0:
            quotas += [F.lit(part), F.lit(take)]
        left -= take
    if not quotas:
        return df.limit(0)
    # monotonically_increasing_id holds the partition in its upper 31 bits and
    # the position within the partition in its lower 33 bits.
    index = F.col("_pos") - F.col("_part").cast("long") * F.lit(1 << 33)
    quota = F.coalesce(F.element_at(F.create_map(*quotas), F.col("_part")), F.lit(0))
    return tagged.where(index < quota).drop("_part", "_pos")


def first_n(df: DataFrame, n: int, key: str = "trip_id") -> DataFrame:
    """The ``n`` rows with the smallest keys, repeated rows included.

    Rows below the cut-off key are kept by a filter; at the cut-off key,
    which may repeat, only the rows still needed are taken (:func:`take_rows`).
    """
    stats = key_stats(df, key)
    if n >= stats[0] and df.where(F.col(key).isNull()).limit(1).count() == 0:
        return df
    if n <= 0:
        return df.limit(0)
    cut = key_at_rank(df, key, min(n, stats[0]), stats=stats)
    k = F.col(key)
    below = df.where(k < F.lit(cut.key))
    at = take_rows(df.where(k == F.lit(cut.key)), n - cut.below)
    return below.unionByName(at)


def except_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` equal to no row of ``other`` (SQL ``EXCEPT DISTINCT``).

    All columns are compared and a null equals a null.
    """
    return df.subtract(other)


@dataclass
class HoldoutSplit:
    """Training rows, holdout rows and the key cut-offs that define them."""

    train: DataFrame
    holdout: DataFrame
    train_cut: Cut
    holdout_cut: Cut | None
    n_train: int
    n_holdout: int


def holdout_split(
    raw: DataFrame,
    key: str = "trip_id",
    train_fraction: float = 0.8,
    holdout_fraction: float = 0.02,
) -> HoldoutSplit:
    """Split rows by key order into a training part and a distinct holdout part.

    Train is the first ``floor(train_fraction * R)`` rows, copies included.
    The holdout is the first ``floor(holdout_fraction * R)`` distinct rows
    that equal no training row. Rows sharing a key are copies of one record,
    so a row equals a training row exactly when its key is at or below the
    training cut-off, and distinct rows are distinct keys: the holdout is a
    key range, found without a set difference over the whole table.
    """
    stats = key_stats(raw, key)
    total = stats[0]
    n_train = int(math.floor(train_fraction * total))
    n_holdout = int(math.floor(holdout_fraction * total))
    k = F.col(key)
    if n_train <= 0:
        train_cut = Cut((stats[1] or 0) - 1, 0)
        train = raw.limit(0)
    else:
        train_cut = key_at_rank(raw, key, n_train, stats=stats)
        train = raw.where(k < F.lit(train_cut.key)).unionByName(
            take_rows(raw.where(k == F.lit(train_cut.key)), n_train - train_cut.below)
        )
    rest = raw.where(k > F.lit(train_cut.key))
    holdout_cut = None
    if n_holdout <= 0:
        holdout = rest.limit(0)
    else:
        # Distinct keys past the cut, cached: the rank passes then scan one column.
        rest_keys = rest.select(key).distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rest_stats = key_stats(rest_keys, key)
            if rest_stats[0] == 0:
                holdout = rest.limit(0)
            elif n_holdout >= rest_stats[0]:
                holdout = rest.dropDuplicates([key])
            else:
                holdout_cut = key_at_rank(rest_keys, key, n_holdout, stats=rest_stats)
                holdout = rest.where(k <= F.lit(holdout_cut.key)).dropDuplicates([key])
        finally:
            rest_keys.unpersist()
    return HoldoutSplit(train, holdout, train_cut, holdout_cut, n_train, n_holdout)


