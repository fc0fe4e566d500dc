"""Mixture shards and collapsed chat logs; the chats are made up for the test."""

from __future__ import annotations

from collections import Counter

from zonecast.llm import mixture_shards, snapshot_collapse


def test_every_shard_has_the_mixture(spark):
    rows = [(i, "é" * (i % 5), "big" if i % 3 else "small", 1) for i in range(600)]
    rows += [(700, None, None, 1), (700, None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    placed = mixture_shards.mixture_shards(docs, 7).collect()
    sizes = Counter(r["shard"] for r in placed)
    assert len(placed) == 602 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in placed if r["shard"] == shard) == list(range(n))
    source = {r[0]: r[2] for r in rows}
    small = Counter(r["shard"] for r in placed if source[r["doc_id"]] == "small")
    assert max(small.values()) - min(small.values()) <= 2
    assert {r["size"] for r in placed} == {8, 10, 12, 14, 16}
    again = mixture_shards.mixture_shards(docs.repartition(5), 7).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, placed))
    assert mixture_shards.mixture_shards(docs.limit(0), 7).count() == 0


def test_only_maximal_conversations_stay(spark):
    first, reply, more = (0, "user", "hi"), (1, "assistant", "hello"), (2, "user", "bye")
    chats = {
        1: [first],
        2: [first, reply],
        3: [first, reply, more],
        4: [first, reply, more],
        5: [first, reply, (2, "user", "wait")],
        6: [(0, "user", None), (1, None, "x")],
        7: [reply],
        None: [(0, "user", "no id")],
        8: [first, first, reply, more, (300, "user", "much later")],
    }
    rows = [(c, *t, c) for c, turns in chats.items() for t in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part long")
    parts = snapshot_collapse.render_maximal(turns).collect()
    # Conversation 8 goes on where 3 and 4 end.
    assert {r["conv_id"] for r in parts} == {5, 6, 7, 8, None}
    eight = sorted((r for r in parts if r["conv_id"] == 8), key=lambda r: r["part"])
    assert [r["n_turns"] for r in eight] == [3, 1]
    assert "".join(r["text"] for r in eight).startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello")
    assert snapshot_collapse.render_maximal(turns.limit(0)).count() == 0
