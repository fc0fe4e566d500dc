"""Near duplicates, repeated passages, copied chunks and benchmark passages against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from zonecast.llm import benchmark_search, chunk_dedup, passage_dedup, prefix_tree_join, suffix_arrays

SCHEMA = "doc_id long, text string, doc string, removed int"


def frame(spark, docs):
    return spark.createDataFrame([(d, t, "x", 1) for d, t in docs], SCHEMA)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def edited_copies(letters, joined, seed=3, n=300, groups=15, longest=60):
    rng = random.Random(seed)
    bases = [[rng.choice(letters) for _ in range(rng.randint(1, longest))] for _ in range(groups)]
    docs = []
    for i in range(n):
        parts = list(rng.choice(bases))
        for _ in range(rng.randint(0, 3)):
            parts[rng.randrange(len(parts))] = rng.choice(letters)
        docs.append((i, joined.join(parts)))
    return docs


def linked_families(docs):
    sets = {}
    for d, t in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets[d] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    family = {d: d for d in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                old, new = max(family[a], family[b]), min(family[a], family[b])
                family = {d: new if f == old else f for d, f in family.items()}
    return sorted((d, len(sets[d]), family[d]) for d, _ in docs)


def test_near_duplicate_families(spark):
    docs = edited_copies([f"W{i}" for i in range(60)], " ")
    docs += [(1000, None), (1001, ""), (1002, " "), (1003, "a"), (1004, "A"), (5, docs[5][1])]
    got = prefix_tree_join.near_duplicates(frame(spark, docs)).collect()
    assert sorted(map(tuple, got)) == linked_families(docs)
    kept = prefix_tree_join.without_near_duplicates(frame(spark, docs)).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted({f for _, _, f in linked_families(docs)})
    assert prefix_tree_join.near_duplicates(frame(spark, [(1, None)])).collect()[0]["component_id"] == 1
    assert prefix_tree_join.near_duplicates(frame(spark, docs).limit(0)).count() == 0


def test_large_group_of_near_copies(spark):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    docs = []
    for i in range(800):
        words = list(base)
        # Up to eight changed words: some copies link with the text itself, others only with each other or not at all.
        for _ in range(rng.choice([0, 1, 2, 3, 5, 8])):
            words[rng.randrange(120)] = f"x{rng.randrange(40)}"
        docs.append((i, " ".join(words)))
    got = prefix_tree_join.near_duplicates(frame(spark, docs).repartition(16)).collect()
    assert sorted(map(tuple, got)) == linked_families(docs)


def test_tree_search_equals_pairwise_comparison():
    rng = np.random.default_rng(1)
    base = rng.choice(1000, 60, replace=False) + 1
    sets = [np.unique(np.where(rng.random(60) < rng.random() / 3, rng.integers(1, 1001, 60), base)).astype(np.uint64) for _ in range(200)]
    probe = np.sort(base).astype(np.uint64)
    want = [i for i, s in enumerate(sets) if 100 * len(np.intersect1d(probe, s)) >= 75 * len(np.union1d(probe, s))]
    assert 0 < len(want) < 200
    tree = prefix_tree_join.PrefixTree(sets)
    assert tree.similar(probe, np.ones(200, bool)).tolist() == want
    assert tree.similar(probe, np.arange(200) % 2 == 0).tolist() == [i for i in want if i % 2 == 0]


def test_sketches_miss_no_link():
    rng = np.random.default_rng(2)
    sets = []
    for size in (3, 40, 70, 300, 70_000):
        base = np.unique(rng.integers(1, 1 << 63, size, dtype=np.uint64)) * np.uint64(2)
        sets += [base, base[: max(3, int(size * 0.76))], base[: size // 2], rng.integers(1, 1 << 63, size, dtype=np.uint64)]
    sets = sorted((np.unique(s) for s in sets), key=len)
    links = [(a, b) for a in range(20) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))]
    kept = prefix_tree_join.may_link(np.array([len(s) for s in sets]), [prefix_tree_join._sketch(s) for s in sets])
    assert {i for pair in links for i in pair} <= set(np.flatnonzero(kept).tolist()) and 5 <= kept.sum() < 20


def kept_bytes(docs, length, keep_first=False):
    """Per document which bytes go and what stays; ``keep_first`` needs documents in order."""
    texts = [(t or "").encode() for _, t in docs]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    met = set()
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            window = text[i : i + length]
            if window in met if keep_first else seen[window] > 1:
                gone[i : i + length] = b"\1" * length
            met.add(window)
        yield gone, bytes(b for b, g in zip(text, gone, strict=True) if not g)


def without_repeats(docs, length):
    for (doc, _), (gone, kept) in zip(docs, kept_bytes(docs, length), strict=True):
        yield doc, len(gone), sum(gone), (b"\0" + gone).count(b"\0\1"), hashlib.sha256(kept).hexdigest()


def test_repeated_passages_go_to_the_byte(spark):
    docs = edited_copies("abé \n", "", n=150, longest=500)
    docs += [(None, "ab" * 90), (None, "x" * 50), (900, None), (901, ""), (902, "z" * 500), (3, docs[3][1])]
    got = passage_dedup.repeat_report(frame(spark, docs), length=60).collect()
    assert sorted(map(tuple, got), key=str) == sorted(without_repeats(docs, 60), key=str)
    cut = passage_dedup.texts_without_repeats(frame(spark, docs), length=60)
    assert cut.columns == ["doc_id", "text", "doc", "removed"]
    assert {r["doc_id"] for r in cut.collect()} >= {900, 901} and cut.where("doc_id = 902").count() == 0
    assert {r["removed"] for r in cut.collect()} == {1}
    assert passage_dedup.repeat_report(frame(spark, [(1, "a")]).limit(0)).count() == 0


def test_first_copies_can_stay(spark):
    docs = edited_copies("ab \n", "", n=150, longest=500)
    docs += [(900, None), (901, "\ufffd" + "z" * 500), (902, docs[3][1] + " and its own \ufffd end")]
    want = {d: kept.decode() for (d, _), (_, kept) in zip(docs, kept_bytes(docs, 60, keep_first=True), strict=True)}
    cut = passage_dedup.texts_without_repeats(frame(spark, docs), length=60, keep_first=True).collect()
    texts = dict(docs)
    assert {r["doc_id"]: r["text"] or "" for r in cut} == {d: t for d, t in want.items() if t.strip(" ") or not texts[d]}
    assert any(0 < len(t) < len(texts[d]) for d, t in want.items() if texts[d])


def test_split_shards_find_the_same_repeats(spark):
    rows = [(1, i, 3, i % 3, i, 0, 0, t) for i, t in enumerate([b"abcdefgh", b"xbcdefgy", b"zzcdefgz", b"qqqqqqqq"])]
    schema = "key long, digest long, shards long, share long, doc long, mark long, start int, piece binary"
    starts = {}
    for keep_first in (False, True):
        found = passage_dedup._shard_runs(spark.createDataFrame(rows, schema), 5, keep_first)
        runs = passage_dedup._merged_runs(found, keep_first).where("size(runs) > 0").collect()
        starts[keep_first] = {(r["digest"], i) for r in runs for s in r["runs"] for i in range(s["start"], s["end"])}
    assert starts[False] == {(0, 1), (0, 2), (1, 1), (1, 2), (2, 2), (3, 0), (3, 1), (3, 2), (3, 3)}
    assert starts[True] == {(1, 1), (1, 2), (2, 2), (3, 1), (3, 2), (3, 3)}


@pytest.mark.parametrize("length", [1, 9, 17])
def test_repeated_starts(length):
    rng = random.Random(length)
    text = bytes(rng.choice(b"ab\0") for _ in range(200))
    text += text[20:90]
    seen = Counter(text[i : i + length] for i in range(len(text) - length + 1))
    want = [i + length <= len(text) and seen[text[i : i + length]] > 1 for i in range(len(text))]
    starts = np.arange(len(text)) <= len(text) - length
    assert suffix_arrays.repeated_starts(np.frombuffer(text, np.uint8), length, starts).tolist() == want


def test_chunks_survive_shifts(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(3000)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs, copied = [], []
    for i in range(0, 90, 3):
        passage = text(55)
        docs += [(i, f"{text(80)} {passage} {text(9)}"), (i + 1, f"{text(33)} {passage}"), (i + 2, text(150))]
        copied.append(i + 1)
    docs += [(500, None), (501, "")]
    found = chunk_dedup.without_copied_chunks(frame(spark, docs).drop("removed")).collect()
    assert sorted(r["doc_id"] for r in found if r["removed"]) == copied
    assert len(found) == len(docs)
    buffer = np.frombuffer(text(200).encode(), np.uint8)
    value = 0
    for byte, hashed in zip(buffer, chunk_dedup.gear_hashes(buffer), strict=True):
        value = (2 * value + int(chunk_dedup._GEAR[byte])) % (1 << 32)
        assert value == hashed


def test_short_copies_of_whole_documents_go(spark):
    docs = [(3, "A short text."), (1, "A short text."), (2, "A short text. And more."), (1, "A short text."), (4, "é" * 40), (5, "é" * 40)]
    docs += [(None, None), (6, ""), (7, "")]
    found = chunk_dedup.without_copied_chunks(frame(spark, docs).drop("removed")).collect()
    kept = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in found)
    short = "A short text."
    assert kept == [(0, ""), (1, short), (1, short), (2, f"{short} And more."), (3, ""), (4, "é" * 40), (5, ""), (6, ""), (7, "")]


def benchmark_hits(docs, items):
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(t))
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(item))
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if owners := windows.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    found |= owners
        yield doc, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_benchmark_occurrences(spark, monkeypatch):
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choice(["a", "b", "é", "C", "ab.", "x-y", "1"]) for _ in range(n))
    docs = [(i, text(rng.randint(0, 80))) for i in range(150)] + [(999, None), (1000, ""), (1, "a")]
    items = [(i, text(n)) for i, n in enumerate([0, 1, 2, 3, 9, 10, 11, 12, 14, 5])] + [(77, None), (78, "...")]
    tests = spark.createDataFrame(items, "item_id long, text string")
    want = sorted(benchmark_hits(docs, items))
    assert sorted(map(tuple, benchmark_search.contamination_report(frame(spark, docs), tests).collect())) == want
    # Several blocks of items give what one gives.
    monkeypatch.setattr(benchmark_search, "BLOCK_BYTES", 40)
    assert sorted(map(tuple, benchmark_search.contamination_report(frame(spark, docs), tests).collect())) == want
    clean = benchmark_search.without_benchmark(frame(spark, docs), tests)
    assert clean.columns == ["doc_id", "text", "doc", "removed"]
    nameless = spark.createDataFrame([(None, items[5][1], "x", 1), (None, "clean", "x", 1)], SCHEMA)
    left = benchmark_search.without_benchmark(frame(spark, docs).union(nameless), tests).collect()
    assert len(left) == len(docs) + 1 - sum(w[-1] for w in want)
    assert [r["text"] for r in left if r["doc_id"] is None] == ["clean"]
    assert benchmark_search.contamination_report(frame(spark, docs), tests.limit(0)).where("contaminated").count() == 0
