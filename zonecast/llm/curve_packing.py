"""Documents packed into training sequences along a space-filling curve.

Each document's token ids are hashed into a vector, projected to a few
dimensions and given its place on a Hilbert curve, on which near places are
near in the projection. Sorting by that place and filling sequences in order
puts related documents into the same context window.

The documents are range-partitioned by curve place, so each task packs one
stretch of the curve; equal places are spread by document id. What is left at
the end of a stretch is cut into sequences whose lengths are powers of two, so
nothing is padded.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from zonecast.llm.columns import pinned
from zonecast.llm.token_ids import tokenizer_file, word_encoder
from zonecast.llm.worker_memory import tidy

DIMENSIONS = 4
BITS = 15
HASH_BITS = 12

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def document_points(ids: np.ndarray, counts: np.ndarray, seed: int = 0) -> np.ndarray:
    """Grid points of documents, one row each; ``counts`` says how many of ``ids`` each has (1 at least)."""
    signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), (1 << HASH_BITS, DIMENSIONS))
    buckets = (ids.astype(np.uint32) * np.uint32(2654435769)) >> np.uint32(32 - HASH_BITS)
    sums = np.add.reduceat(signs[buckets], np.cumsum(counts) - counts, axis=0)
    means = sums / counts[:, None]
    # Means of many signs lie close to 0: tanh spreads that region over the grid and bounds the rest.
    return ((np.tanh(4 * means) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)


def hilbert_places(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places of grid points (one row each) on the Hilbert curve through a cube of side ``2**bits``."""
    x = [c.copy() for c in points.T]
    # Turn each level's sub-cube back to the curve's first orientation, highest bit first.
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(len(x)):
            flip = (x[axis] >> level & 1).astype(bool)
            swapped = np.where(flip, 0, (x[0] ^ x[axis]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swapped)
            x[axis] = x[axis] ^ swapped
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    parity = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        parity ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for c in x:
            place = place << 1 | ((c ^ parity) >> level & 1)
    return place


def curve_order(docs: DataFrame, end_id: int, tokenizer: str | None = None, keep_words: bool = True) -> DataFrame:
    """``doc_id``, ``place`` on the curve and ``ids`` (16-bit where they fit, else 32-bit) of every document."""
    file = tokenizer_file(docs.sparkSession, tokenizer)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(file.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                some = batch.slice(i, 500)
                ids, counts = encoder.encode_ended(some.column(1).to_pylist(), end_id)
                places = hilbert_places(document_points(ids, counts))
                wide = len(encoder.ends_word) > 1 << 16
                parts = np.split(ids.astype("<u4" if wide else "<u2"), np.cumsum(counts)[:-1])
                columns = [some.column(0), pa.array(places), pa.array([p.tobytes() for p in parts], pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([4 if wide else 2] * len(parts), pa.int32())],
                    ["doc_id", "place", "ids", "width"],
                )
        if not keep_words:
            del encoder
            word_encoder.cache_clear()

    return docs.select("doc_id", "text").mapInArrow(tidy(encoded), "doc_id long, place long, ids binary, width int")


def fill_sequences(docs: Iterator[tuple[int | None, np.ndarray]], length: int) -> Iterator[list[tuple]]:
    """Cut consecutive documents into sequences; each is a list of (doc_id, start, ids, doc_tokens).

    All have ``length`` ids but the last few, whose lengths are powers of two.
    """
    waiting: deque[tuple] = deque()
    held = 0

    def take(n: int) -> list[tuple]:
        sequence = []
        while n:
            doc, start, ids, total = waiting.popleft()
            if len(ids) > n:
                waiting.appendleft((doc, start + n, ids[n:], total))
                ids = ids[:n]
            sequence.append((doc, start, ids, total))
            n -= len(ids)
        return sequence

    for doc, ids in docs:
        waiting.append((doc, 0, ids, len(ids)))
        held += len(ids)
        while held >= length:
            yield take(length)
            held -= length
    while held:
        part = 1 << (held.bit_length() - 1)
        yield take(part)
        held -= part


def pack_along_curve(
    docs: DataFrame, length: int, end_id: int, tokenizer: str | None = None, keep_words: bool = True
) -> DataFrame:
    """Pack all documents into sequences of ``length`` ids; one row per piece of a document.

    Every id, the end id included, is in exactly one piece. Null and empty
    texts are packed as their end id. Repeated rows are packed as often as they
    come. ``offset`` is the piece's place in its sequence.

    Python workers remember the ids of words from task to task, and after the last
    one too. Without ``keep_words`` they forget them after each task, which takes
    longer but leaves the memory to other jobs of the session.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = TaskContext.get().partitionId() << 33

        def documents() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                for doc, ids, width in zip(*(batch.column(i) for i in (0, 2, 3)), strict=True):
                    yield doc.as_py(), np.frombuffer(ids.as_buffer(), f"<u{width.as_py()}")

        rows: list[tuple] = []
        for sequence in fill_sequences(documents(), length):
            offset = 0
            for doc, start, ids, total in sequence:
                rows.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4")), total, sequence_id, offset))
                offset += len(ids)
            sequence_id += 1
            if len(rows) > 10_000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    # The range partitioning reads its input twice, so the encoded documents are written first.
    placed = pinned(curve_order(docs, end_id, tokenizer, keep_words))
    ordered = placed.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    return ordered.mapInArrow(tidy(packed), PIECE_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)
