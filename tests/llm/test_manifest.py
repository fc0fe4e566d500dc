"""The Merkle manifest against plain hashing of whole runs, on rows made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from zonecast.llm import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, seen string, root string"


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row: tuple, text: str | None) -> str:
    values = (*row[:4], text)
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(digests: list[str]) -> list[list[str]]:
    levels = [digests]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_sha("".join(below[i : i + 3])) for i in range(0, len(below), 3)])
    return levels


def _expected(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    ordered = [
        sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r, r[4]))) for s in sources
    ]
    trees = [_tree([_leaf(r, r[4]) for r in of]) for of in ordered]
    whole = _tree([t[-1][0] for t in trees])
    found = []
    for s, of in enumerate(ordered):
        for i, row in enumerate(of):
            node, siblings = _leaf(row, row[5]), ""
            for levels, place in ((trees[s], i), (whole, s)):
                for level in levels[:-1]:
                    first = place // 3 * 3
                    run = level[first : first + 3]
                    slot = place - first
                    siblings += "".join(run[:slot] + run[slot + 1 :])
                    node = _sha("".join([*run[:slot], node, *run[slot + 1 :]]))
                    place //= 3
            root = whole[-1][0]
            found.append((row[0], _leaf(row, row[4]), trees[s][-1][0], root, _sha(siblings), node, node == root))
    return found


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_rows_fold_to_the_root(spark, levels):
    texts = ["a\nb", "", None, "é" * 5000, "same", "same"]
    rows = [(i, "web", "en", i, texts[i % 6], texts[i % 6], "x") for i in range(100)]
    rows += [(200, "news", None, None, "kept", "changed", "x"), (None, "Zeitung", "de", 1, "no id", "no id", "x")]
    rows += [(300 + i, None, "fr", 1, "t", "t" if i else None, "x") for i in range(4)]
    rows += [(400, "dup", "en", 4, "twice", "twice", "x")] * 2
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = merkle_manifest.verify_rows(docs, received={"text": "seen"}, levels=levels).collect()
    assert sorted(map(tuple, found), key=str) == sorted(_expected(rows), key=str)
    assert sum(not r["verified"] for r in found) == 2


def test_small_manifests(spark):
    docs = spark.createDataFrame([(7, "web", "en", 1, "only", "only", "x")], SCHEMA)
    (row,) = merkle_manifest.verify_rows(docs).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"]
    assert row["verified"] and row["proof_sha256"] == _sha("")
    assert merkle_manifest.verify_rows(docs.limit(0)).count() == 0
