"""Tokenized corpora in wavelet-matrix shards.

A shard stores the ids of consecutive documents as bit-planes, highest bit
first. Below each plane the ids are ordered with the 0 bits before the 1 bits,
so that with running counts of the 1 bits the id at any place, the number of
times an id occurs before a place, and the place of its k-th occurrence are
each found by one step per plane, without decoding the shard.

A corpus is a Parquet table with one row per shard: Spark commits it, reads it
from any store, and compresses the planes. Shards follow ascending ``doc_id``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonecast.llm.token_ids import tokenizer_file, word_encoder

# Small enough for a plane's ids to stay in the processor's cache.
SHARD_TOKENS = 1 << 19
BLOCK_BITS = 512

SHARD_SCHEMA = (
    "shard long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "zeros array<long>, planes array<binary>, ranks array<binary>"
)


class WaveletMatrix:
    """Bit-planes over a sequence of ids with rank and select."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]) -> None:
        self.n, self.zeros = n, zeros
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, np.uint32) for r in ranks]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        zeros, planes, ranks = [], [], []
        for bit in range(bits - 1, -1, -1):
            ones = (ids >> bit & 1).astype(bool)
            plane = np.packbits(ones)
            per_block = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), BLOCK_BITS // 8), dtype=np.uint32) if len(plane) else np.zeros(0, np.uint32)
            planes.append(plane.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(per_block)]).astype(np.uint32).tobytes())
            zeros.append(len(ids) - int(np.count_nonzero(ones)))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), zeros, planes, ranks)

    def decode(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, (plane, z) in enumerate(zip(self.planes[::-1], self.zeros[::-1], strict=True)):
            ones = np.unpackbits(plane, count=self.n).view(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[:z]
            above[ones] = ids[z:] | ids.dtype.type(1 << bit)
            ids = above
        return ids

    def _ones(self, level: int, end: int) -> int:
        """1 bits of a plane before a place."""
        block = end // BLOCK_BITS
        first = block * BLOCK_BITS // 8
        rest = np.unpackbits(self.planes[level][first : (end + 7) // 8], count=end - first * 8)
        return int(self.ranks[level][block]) + int(np.count_nonzero(rest))

    def access(self, place: int) -> int:
        """The id at a place."""
        value = 0
        for level, z in enumerate(self.zeros):
            before = self._ones(level, place)
            one = self._ones(level, place + 1) - before
            place = z + before if one else place - before
            value = value << 1 | one
        return value

    def _follow(self, value: int, place: int) -> int:
        """Where ids equal to ``value`` from before ``place`` end, below the last plane."""
        for level, z in enumerate(self.zeros):
            before = self._ones(level, place)
            one = value >> (len(self.zeros) - 1 - level) & 1
            place = z + before if one else place - before
        return place

    def count(self, value: int, end: int | None = None) -> int:
        """How often an id occurs before ``end``."""
        if value >> len(self.planes):
            return 0
        return self._follow(value, self.n if end is None else end) - self._follow(value, 0)

    def locate(self, value: int, k: int) -> int:
        """The place of the k-th occurrence of an id, from 0."""
        if not 0 <= k < self.count(value):
            raise IndexError(f"id {value} has no occurrence {k}")
        low, high = 0, self.n
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(value, middle) > k else (middle, high)
        return low


def write_shards(docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None) -> None:
    """Encode every text, end it with ``end_id`` and write the shards to the folder ``path``.

    Null and empty texts have the end id alone. Repeated rows are stored as
    often as they come, and null document ids come first.
    """
    file = tokenizer_file(docs.sparkSession, tokenizer)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(file.value)
        number = TaskContext.get().partitionId() << 32
        names: list[int | None] = []
        ids: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        size = 0

        def shard() -> pa.RecordBatch:
            m = WaveletMatrix.of(np.concatenate(ids))
            row = {
                "shard": number,
                "n_tokens": m.n,
                "doc_ids": names,
                "doc_lengths": np.concatenate(lengths).tolist(),
                "zeros": m.zeros,
                "planes": [p.tobytes() for p in m.planes],
                "ranks": [r.tobytes() for r in m.ranks],
            }
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                some = batch.slice(i, 500)
                got, counts = encoder.encode_ended(some.column(1).to_pylist(), end_id)
                names += some.column(0).to_pylist()
                ids.append(got.astype(np.uint16) if len(got) and got.max() < 1 << 16 else got)
                lengths.append(counts)
                size += len(got)
                if size >= SHARD_TOKENS:
                    yield shard()
                    names, ids, lengths, size = [], [], [], 0
                    number += 1
        if names:
            yield shard()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it. The checksum is over
    the document's ids as little-endian 32-bit numbers.
    """
    shards = spark.read.parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"]).decode().astype("<u4")
                ends = np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                columns = [np.full(len(sums), row["shard"]), row["doc_ids"], starts, row["doc_lengths"], sums]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["in_shard", "doc_id", "at", "n_tokens", "ids_crc32"]
                )

    schema = "in_shard long, doc_id long, at long, n_tokens long, ids_crc32 long"
    # One number per shard: the only rows that meet in one task.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    return (
        shards.mapInArrow(documents, schema)
        .join(firsts, F.col("in_shard") == F.col("shard"))
        .select("doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
    )
