"""Finds benchmark passages in documents by Wu-Manber multi-pattern search.

Texts become lower-case words with one space around each. The patterns are all
runs of ``window`` consecutive words of a benchmark item. A table over hashed
blocks of bytes tells how far the search may jump: a block that no pattern
contains lets it skip nearly a whole pattern length. Where no jump is allowed,
the block selects the few patterns that end in it, and these are compared byte
by byte, so every reported occurrence is exact.

Many places of a text buffer are searched at once with NumPy. Benchmark items are
read by the driver in blocks of ``BLOCK_BYTES``, each broadcast by itself, and the
documents pass through one search per block, without a shuffle. Memory does not
grow with the corpus, but a task holds the tables of all blocks: some tens of MB
for every MB of benchmark text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.worker_memory import tidy

WINDOW = 10
BLOCK_BYTES = 1 << 20
TEXT_BYTES = 4 << 20
HASH_BITS = 22
LANE = 1 << 10

SPAN = "array<struct<start: long, end: long>>"
SCHEMA = f"doc_id long, text string, n_words long, spans {SPAN}, items array<string>"
_ARROW = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_words": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "items": pa.list_(pa.string()),
    }
)

# Digits, letters and all bytes beyond ASCII belong to words; the rest separates them.
_WORD_BYTES = {*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)}
_LOWER = bytes(i + 32 if 0x41 <= i <= 0x5A else i if i in _WORD_BYTES else 0x20 for i in range(256))


def spaced_words(texts: list[bytes | None]) -> np.ndarray:
    """One buffer with every text's words, each between single spaces, and a 0 byte after each text."""
    joined = b" \0 ".join([(t or b"").translate(_LOWER) for t in texts])
    buffer = np.frombuffer(b" " + joined + b" \0", np.uint8)
    space = buffer == 0x20
    space[1:] &= space[:-1].copy()
    space[0] = False
    return buffer[~space]


def word_starts(buffer: np.ndarray) -> np.ndarray:
    """Places of the spaces that words follow."""
    return np.flatnonzero((buffer[:-1] == 0x20) & (buffer[1:] > 0x20))


class Patterns:
    """Search tables for patterns of similar length; ``bounds`` are their places in ``buffer``."""

    def __init__(self, buffer: np.ndarray, bounds: np.ndarray, owners: np.ndarray) -> None:
        starts, ends = bounds.T
        self.least = int((ends - starts).min())
        self.block = min(8, self.least - 1)
        self.shifts = np.full(1 << HASH_BITS, self.least - self.block + 1, np.int32)
        blocks = self._blocks(buffer)
        for left in range(self.least - self.block, -1, -1):
            self.shifts[self._hash(blocks[starts + self.least - self.block - left])] = left
        self.by_suffix: dict[int, dict[bytes, set[int]]] = defaultdict(dict)
        raw = buffer.tobytes()
        suffixes = blocks[starts + self.least - self.block] & self._mask()
        for start, end, owner, suffix in zip(starts, ends, owners.tolist(), suffixes.tolist(), strict=True):
            self.by_suffix[suffix].setdefault(raw[start:end], set()).add(owner)

    def _mask(self) -> np.uint64:
        return np.uint64((1 << 8 * self.block) - 1)

    def _blocks(self, buffer: np.ndarray) -> np.ndarray:
        """The eight bytes from every place of a buffer as one number, without copying them."""
        padded = np.concatenate([buffer, np.zeros(8, np.uint8)])
        return np.ndarray(len(buffer), "<u8", padded, strides=(1,))

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        return ((blocks & self._mask()) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)

    def find(self, buffer: np.ndarray) -> Iterator[tuple[int, int, set[int]]]:
        """Start, end and owners of every occurrence of a pattern."""
        last = len(buffer) - self.least
        if last < 0:
            return
        blocks, ahead = self._blocks(buffer), self.least - self.block
        places = np.arange(0, last + 1, LANE)
        ends = np.minimum(places + LANE, last + 1)
        stops: list[np.ndarray] = []
        while len(places):
            jumps = self.shifts[self._hash(blocks[places + ahead])]
            stops.append(places[jumps == 0])
            places = places + np.maximum(jumps, 1)
            going = places < ends
            places, ends = places[going], ends[going]
        found = np.concatenate(stops)
        found = found[buffer[found] == 0x20]
        raw = buffer.tobytes()
        for place, suffix in zip(found.tolist(), (blocks[found + ahead] & self._mask()).tolist(), strict=True):
            for pattern, owners in self.by_suffix.get(suffix, {}).items():
                if raw.startswith(pattern, place):
                    yield place, place + len(pattern), owners


def item_patterns(texts: list[bytes | None], window: int) -> list[Patterns]:
    """Search tables for all word windows of some items; short patterns get tables of their own."""
    buffer = spaced_words(texts)
    starts, ends = word_starts(buffer), np.flatnonzero(buffer == 0)
    first = np.searchsorted(starts, np.concatenate([[0], ends[:-1]]))
    count = np.diff(np.append(first, len(starts)))
    bounds, owners = [], []
    for item, (a, n) in enumerate(zip(first, count, strict=True)):
        if n:
            k = np.arange(a, a + max(1, n - window + 1))
            after = np.append(starts[a : a + n], ends[item] - 1)
            bounds.append(np.stack([starts[k], after[k - a + min(n, window)] + 1], axis=1))
            owners.append(np.full(len(k), item))
    if not bounds:
        return []
    both, owner = np.concatenate(bounds), np.concatenate(owners)
    kind = np.digitize(both[:, 1] - both[:, 0], [9, 32])
    return [Patterns(buffer, both[kind == k], owner[kind == k]) for k in np.unique(kind)]


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _search(names: list[str], patterns: list[Patterns], batch: pa.RecordBatch) -> pa.RecordBatch:
    """Add the occurrences of one block of items to what earlier blocks found."""
    buffer = spaced_words(batch.column("text").cast(pa.binary()).to_pylist())
    starts, ends = word_starts(buffer), np.flatnonzero(buffer == 0)
    first = np.searchsorted(starts, np.concatenate([[0], ends[:-1]]))
    spans = [[(s["start"], s["end"]) for s in x or ()] for x in batch.column("spans").to_pylist()]
    items = [set(x or ()) for x in batch.column("items").to_pylist()]
    hits = [hit for p in patterns for hit in p.find(buffer)]
    places = np.array([h[:2] for h in hits], np.int64).reshape(-1, 2)
    docs = np.searchsorted(ends, places[:, 0])
    words = np.searchsorted(starts, places - [0, 1]) - first[docs][:, None]
    for doc, (start, end), (_, _, owners) in zip(docs.tolist(), words.tolist(), hits, strict=True):
        spans[doc].append((start, end))
        items[doc].update(names[o] for o in owners)
    columns = [
        batch.column("doc_id"),
        batch.column("text"),
        np.diff(np.append(first, len(starts))),
        [[{"start": a, "end": b} for a, b in _union(s)] for s in spans],
        [sorted(i) for i in items],
    ]
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) if not isinstance(c, pa.Array) else c for c, t in zip(columns, _ARROW, strict=True)], schema=_ARROW)


def item_blocks(items: DataFrame) -> Iterator[tuple[list[str], list[bytes]]]:
    """Benchmark ids and texts in blocks of at most ``BLOCK_BYTES`` of text, or one longer item."""
    names: list[str] = []
    texts: list[bytes] = []
    rows = items.where("text is not null").select(F.col("item_id").cast("string"), F.encode("text", "utf-8"))
    for name, text in rows.toLocalIterator():
        if texts and sum(map(len, texts)) + len(text) > BLOCK_BYTES:
            yield names, texts
            names, texts = [], []
        names.append(name if name is not None else "null")
        texts.append(bytes(text))
    if texts:
        yield names, texts


def benchmark_occurrences(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where items of a benchmark (``item_id``, ``text``) occur in documents.

    Returns ``doc_id``, ``text``, ``n_words``, ``spans`` (disjoint runs of hit
    words, end exclusive) and ``items``, the ids with an occurring window. An
    item shorter than ``window`` is one pattern; an item without words is none.
    Null text has no words. Repeated rows are each searched.
    """
    empty: Callable[[str], Column] = lambda kind: F.array().cast(kind)
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.lit(0).cast("long").alias("n_words"),
        empty(SPAN).alias("spans"),
        empty("array<string>").alias("items"),
    )
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(b) for b in item_blocks(items)] or [context.broadcast(([], []))]
    for block in blocks:

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            names, texts = block.value
            patterns = item_patterns(texts, window)
            for batch in batches:
                rows = max(1, int(batch.num_rows * min(1, TEXT_BYTES / max(1, batch.nbytes))))
                for i in range(0, batch.num_rows, rows):
                    yield _search(names, patterns, batch.slice(i, rows))

        found = found.mapInArrow(tidy(search), SCHEMA)
    return found


def contamination_report(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, words inside benchmark passages, and which items it holds."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return benchmark_occurrences(docs, items, window).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def without_benchmark(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, also where these have no id."""
    found = benchmark_occurrences(docs, items, window).where(F.size("spans") > 0)
    hits = found.select(F.col("doc_id").alias("hit doc_id"), F.xxhash64("text").alias("hit text")).distinct()
    same = F.expr("cast(doc_id as long) <=> `hit doc_id` and xxhash64(text) = `hit text`")
    return docs.join(hits, same, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
