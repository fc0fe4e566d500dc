"""Ordered cuts: exact rank, first n rows, whole-row difference, holdout split."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from zonecast.operators import split

# Rows a, a, b, b, c, c, d, e as (key, value); equal keys are copies.
ROWS = [(1, "a"), (1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "c"), (4, "d"), (5, "e")]


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame(ROWS, "k bigint, v string").repartition(3)


def test_holdout_split_case(rows):
    parts = split.holdout_split(rows, "k", train_fraction=3 / 8, holdout_fraction=2 / 8)
    assert sorted(r["v"] for r in parts.train.collect()) == ["a", "a", "b"]
    assert sorted(r["v"] for r in parts.holdout.collect()) == ["c", "d"]


def test_except_rows_is_distinct(rows, spark):
    other = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    assert sorted(tuple(r) for r in split.except_rows(rows, other).collect()) == [(3, "c"), (4, "d"), (5, "e")]


def test_except_rows_nulls_equal(spark):
    a = spark.createDataFrame([(1, None), (2, "x")], "k bigint, v string")
    b = spark.createDataFrame([(1, None)], "k bigint, v string")
    assert [tuple(r) for r in split.except_rows(a, b).collect()] == [(2, "x")]


@pytest.mark.parametrize("n", [1, 2, 3, 5, 7, 8, 20])
def test_first_n_keeps_copies(rows, n):
    got = sorted(r["k"] for r in split.first_n(rows, n, "k").collect())
    assert got == sorted(k for k, _ in ROWS)[:n]


def test_key_at_rank_brute_force(spark):
    rnd = random.Random(7)
    # Sparse 64-bit keys with repeats, like record ids handed out on arrival.
    keys = [4_000_000_000_000_000_000 + rnd.randrange(0, 10**12) for _ in range(500)]
    keys += keys[:40]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(5)
    ordered = sorted(keys)
    for rank in (1, 2, 17, 250, 539, 540):
        cut = split.key_at_rank(df, "k", rank, buckets=16)
        assert cut.key == ordered[rank - 1]
        assert cut.below == sum(1 for k in keys if k < cut.key)
    distinct = sorted(set(keys))
    for rank in (1, 100, len(distinct)):
        assert split.key_at_rank(df, "k", rank, distinct=True, buckets=16).key == distinct[rank - 1]


def test_split_on_feed_is_disjoint(spark, tiny_dir):
    from zonecast.sources import read_table

    raw = read_table(spark, tiny_dir, "trip_records")
    parts = split.holdout_split(raw)
    total = raw.count()
    assert parts.train.count() == int(0.8 * total)
    hold = parts.holdout.select("trip_id").collect()
    assert len(hold) == int(0.02 * total)
    train_ids = {r[0] for r in parts.train.select("trip_id").distinct().collect()}
    assert not train_ids & {r[0] for r in hold}
    assert parts.holdout.select("trip_id").distinct().count() == len(hold)
    assert min(r[0] for r in hold) > max(train_ids)
    assert parts.train.where(F.col("trip_id") > parts.train_cut.key).count() == 0


def test_take_rows_spreads_over_partitions(spark):
    # One key holding most rows, spread over many partitions.
    df = spark.createDataFrame([(7, "x")] * 500 + [(8, "y")] * 3, "k bigint, v string").repartition(6)
    for m in (0, 1, 250, 500, 503, 900):
        assert split.take_rows(df, m).count() == min(m, 503)
    hot = df.where("k = 7")
    assert split.take_rows(hot, 123).count() == 123
