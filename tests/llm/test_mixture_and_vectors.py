"""Mixtures of sources and compressed vectors, on rows made up for the test."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from zonecast.llm import source_mixture, vector_codes

DOCS = "doc_id long, text string, source string, copies string"


def _targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Shares by weight; what a full source cannot take is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: set[str | None] = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        target = {s: 3 * sizes[s] if s in full else rest * weight[s] / open_weight for s in order}
        above = {s for s in order if target[s] > 3 * sizes[s] * (1 + 1e-12)}
        if not above:
            return target
        full |= above


def test_mixture_meets_its_targets(spark):
    rows = [(i, "word " * (i % 40), "b", "x") for i in range(900)]
    rows += [(1000 + i, "é\t\tü " * 5, "a", "x") for i in range(12)]
    rows += [(2000 + i, "one two", None, "x") for i in range(300)]
    rows += [(3000, None, "empty", "x"), (3001, " \n", "empty", "x"), (None, "no id", "c", "x"), (None, "no id", "c", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    drawn = source_mixture.document_copies(docs).collect()
    assert len(drawn) == len(rows)
    words = {r[0]: len((r[1] or "").split()) for r in rows}
    source = {r[0]: r[2] for r in rows}
    assert all(r["size"] == words[r["doc_id"]] and r["taken"] == r["size"] * r["copies"] for r in drawn)
    sizes, taken, longest = Counter(), Counter(), Counter()
    for r in drawn:
        of = source[r["doc_id"]]
        sizes[of] += r["size"]
        taken[of] += r["taken"]
        longest[of] = max(longest[of], r["size"])
    wanted = _targets(dict(sizes))
    for r in drawn:
        of = source[r["doc_id"]]
        assert r["source_size"] == sizes[of] and r["target"] == pytest.approx(wanted[of])
        exact = r["target"] / r["source_size"] if r["source_size"] else 0
        assert math.floor(exact) <= r["copies"] <= min(3, math.ceil(exact))
    for of, target in wanted.items():
        assert abs(taken[of] - target) <= 2 * longest[of]
    again = source_mixture.document_copies(docs.repartition(7)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, drawn))


def test_mixed_corpus_repeats_whole_rows(spark):
    rows = [(i, "some words here", "ab"[i % 5 == 0], str(i)) for i in range(100)]
    docs = spark.createDataFrame(rows, DOCS)
    copies = {r["doc_id"]: r["copies"] for r in source_mixture.document_copies(docs).collect()}
    mixed = source_mixture.mixed_corpus(docs)
    assert mixed.columns == docs.columns
    assert Counter(map(tuple, mixed.collect())) == Counter({r: copies[r[0]] for r in rows if copies[r[0]]})
    assert source_mixture.mixed_corpus(docs.limit(0)).count() == 0


def _plain_codes(rows: list[tuple], rounds: int) -> tuple[dict[int, tuple[str, int]], str]:
    """Codes and errors by comparing every part with every entry, and the digest of the codebooks."""
    rows = sorted(rows)
    whole = np.array([[math.floor(1024 * x) for x in r[1]] for r in rows]).reshape(len(rows), 4, -1)
    books = whole[:256].transpose(1, 0, 2).copy()

    def nearest(part: int) -> tuple[np.ndarray, np.ndarray]:
        apart = ((whole[:, part, None] - books[part]) ** 2).sum(2)
        return apart.argmin(1), apart.min(1)

    for _ in range(rounds):
        for part in range(4):
            entry = nearest(part)[0]
            for e in set(entry.tolist()):
                books[part, e] = whole[entry == e, part].sum(0) // (entry == e).sum()
    found = [nearest(p) for p in range(4)]
    codes = {
        r[0]: ("".join(f"{entry[i]:02x}" for entry, _ in found), sum(int(apart[i]) for _, apart in found))
        for i, r in enumerate(rows)
    }
    return codes, hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def test_codes_equal_plain_lloyd_rounds(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 8))
    points = [centres[i % 9] + rng.normal(scale=0.02, size=8) for i in range(900)]
    points += [points[0]] * 400 + [np.round(rng.normal(size=8)) for _ in range(200)]
    labels = [None if i % 7 == 0 else i % 3 for i in range(len(points))]
    good = [(i * 3, [float(x) for x in p], n) for i, (p, n) in enumerate(zip(points, labels, strict=True))]
    bad = [(1, None, 1), (2, [0.1] * 7 + [None], 1), (4, [math.nan] * 8, 1), (5, [math.inf] + [0.0] * 7, None)]
    vectors = spark.createDataFrame(good + bad, "vec_id long, embedding array<double>, label int").repartition(5)
    found = vector_codes.compress_vectors(vectors).collect()
    codes, digest = _plain_codes(good, rounds=4)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == codes and len(found) == len(good)
    by_label = defaultdict(int)
    for vec_id, _, label in good:
        by_label[label] += codes[vec_id][1]
    label_of = {r[0]: r[2] for r in good}
    assert all(r["label_error"] == by_label[label_of[r["vec_id"]]] for r in found)
    assert {r["codebooks_sha256"] for r in found} == {digest}


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>, label string"
    rows = [(1, [0.5, 1.0, 2.0], "a"), (1, [0.5, 1.0, 2.0], "a"), (2, [], None), (3, [1e30] * 5, None)]
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r["vec_id"] for r in found) == [1, 1, 2, 3] and {r["error"] for r in found} == {0}
    assert vector_codes.compress_vectors(spark.createDataFrame([(2, [], None)], schema)).collect()[0]["error"] == 0
    assert vector_codes.compress_vectors(spark.createDataFrame([], schema)).count() == 0


def test_whole_subtrees_are_assigned():
    rng = np.random.default_rng(5)
    entries = np.array([[0, 0], [100_000, 0], [100_000, 0], [0, 100_000]])
    points = entries[rng.integers(0, 4, 1000)] + rng.integers(-50, 50, (1000, 2))
    tree = vector_codes.CoverTree.build(points)
    starts, ends, nearest = tree.assign(entries)
    assert len(starts) < 20 and (ends - starts).sum() == 1000 and 2 not in nearest
    codes, errors = tree.codes(entries)
    assert np.array_equal(codes, ((points[:, None] - entries) ** 2).sum(2).argmin(1))
    assert np.array_equal(errors, ((points[:, None] - entries) ** 2).sum(2).min(1))
    books = np.array([[[1024]], [[512]], [[0]], [[-1024]]])
    assert vector_codes.decode("00000000", books).tolist() == [1, 0.5, 0, -1]
