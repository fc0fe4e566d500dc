"""Removes passages that an earlier document already has, chunk by chunk.

Texts are cut where a gear rolling hash over the last 32 bytes is smaller than
at all places around. A cut depends on nearby bytes only, so the same passage is
cut alike wherever it stands, and an insertion moves the cuts next to it alone.
Chunks are compared by digest. The first copy in order of document id stays;
later ones go where they form a run of ``LEAST_RUN`` bytes or more, which leaves
short phrases that repeat by chance in place. A shorter text goes if an earlier
document is the same as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.columns import pinned
from zonecast.llm.spans import cut_spans, document_key, joined_spans

REACH = 16
LEAST_RUN = 120
_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hashes(buffer: np.ndarray) -> np.ndarray:
    """The gear hash at every place: each byte's random number, doubled once per byte that follows.

    After 32 doublings a byte is shifted out. Sums over 2, 4, ... 32 bytes are
    made from the ones before, all places at once.
    """
    hashes = _GEAR[buffer]
    for span in (1, 2, 4, 8, 16):
        if len(hashes) > span:
            hashes[span:] = hashes[span:] + (hashes[:-span] << np.uint32(span))
    return hashes


def chunk_ends(buffer: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Where chunks end: behind places whose hash is the first smallest among ``reach`` to either side."""
    hashes = gear_hashes(buffer)
    n = len(hashes)
    if n <= 2 * reach:
        return np.array([n]) if n else np.zeros(0, np.int64)
    least = hashes
    width, span = 2 * reach + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: n - width + 1], least[width - span :])
    ends = np.flatnonzero(hashes[reach : n - reach] == least) + reach + 1
    return np.append(ends, n)


def _chunks(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                some = batch.slice(i, 500)
                texts = [t or b"" for t in some.column(2).cast(pa.binary()).to_pylist()]
                ends = [chunk_ends(np.frombuffer(t, np.uint8)) for t in texts]
                starts = [np.concatenate([[0], e[:-1]])[: len(e)] for e in ends]
                digests = [
                    xxhash.xxh3_64_intdigest(t[a:b])
                    for t, s, e in zip(texts, starts, ends, strict=True)
                    for a, b in zip(s.tolist(), e.tolist(), strict=True)
                ]
                row = pa.array(np.repeat(np.arange(len(texts)), [len(e) for e in ends]))
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column(0).take(row),
                        some.column(1).take(row),
                        pa.array(np.concatenate(starts).astype(np.int32)),
                        pa.array(np.concatenate(ends).astype(np.int32)),
                        pa.array(np.array(digests, np.uint64).view(np.int64)),
                    ],
                    ["doc", "mark", "start", "end", "digest"],
                )

    rows = docs.select(*document_key(), "text")
    return rows.mapInArrow(find, "doc long, mark long, start int, end int, digest long")


def _short_copies(docs: DataFrame, least_run: int) -> DataFrame:
    """``doc``, ``mark`` and the whole range of texts under ``least_run`` bytes that an earlier document has too."""
    short = docs.where(F.octet_length("text").between(1, least_run - 1)).select(*document_key(), "text")
    place = F.struct("doc", "mark")
    firsts = pinned(short.groupBy("text").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last"))
    return short.join(firsts, "text").where(place != F.col("first")).select(
        "doc", "mark", F.lit(0).alias("start"), F.octet_length("text").alias("end")
    )


def without_copied_chunks(docs: DataFrame, least_run: int = LEAST_RUN) -> DataFrame:
    """``docs`` with ``removed``, the byte ranges of later copies, and ``kept``, the bytes that stay.

    Null text counts as empty. Rows repeated exactly are one document here: each
    keeps what the first of them keeps. Text repeated inside a document goes too.
    """
    chunks = _chunks(docs)
    # Pinned, so that the join reads two plain shuffles and Spark can split the rows of a frequent chunk.
    often = pinned(chunks.groupBy("digest").agg(F.count("*").alias("times")).where("times > 1").select("digest"))
    shared = pinned(chunks.join(often, "digest"))
    place = F.struct("doc", "mark", "start")
    firsts = pinned(shared.groupBy("digest").agg(F.min(place).alias("first")))
    later = shared.join(firsts, "digest").where(place != F.col("first"))
    found = later.select("doc", "mark", "start", "end", F.lit(False).alias("whole")).union(
        _short_copies(docs, least_run).withColumn("whole", F.lit(True))
    )
    spans = found.groupBy("doc", "mark").agg(F.collect_set(F.struct("start", "end", "whole")).alias("spans"))

    def long_or_whole(text: bytes, found: list[dict] | None) -> list[dict]:
        whole = [s for s in found or () if s["whole"]]
        return whole or [{"start": a, "end": b} for a, b in joined_spans(found, least_run)]

    return cut_spans(docs, spans, in_bytes=long_or_whole)
