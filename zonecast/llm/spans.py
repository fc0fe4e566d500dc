"""Byte ranges of documents and their removal."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.worker_memory import tidy

SPANS = "array<struct<start: int, end: int>>"


def document_key() -> list[Column]:
    """``doc`` and ``mark``, which tell documents apart even if an id is null or repeated."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"),
        F.xxhash64(F.isnull("doc_id"), F.coalesce("text", F.lit(""))).alias("mark"),
    ]


def joined_spans(spans: list[dict[str, int]] | None, least: int = 1) -> list[tuple[int, int]]:
    """The union of ranges as disjoint ones in order, without those shorter than ``least``."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return [(a, b) for a, b in merged if b - a >= least]


def cut_spans(
    docs: DataFrame, spans: DataFrame, least: int = 1, in_bytes: Callable[[bytes, list[dict] | None], list[dict]] | None = None
) -> DataFrame:
    """``docs`` with ``removed``, the joined spans of at least ``least`` bytes, and ``kept``, all other bytes.

    ``spans`` has the columns of ``document_key`` and ``spans``. Columns of
    ``docs`` keep their names, also those that this function uses. Where
    given, ``in_bytes`` turns the spans of a text into the byte ranges to remove.
    """
    span_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            *own, text_column, span_column = batch.columns
            for text, found in zip(text_column.cast(pa.binary()), span_column.to_pylist(), strict=True):
                text = text.as_py() or b""
                ranges = joined_spans(in_bytes(text, found) if in_bytes else found, least)
                edges = [0, *(x for r in ranges for x in r), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"start": a, "end": b} for a, b in ranges])
            names = [*batch.schema.names[:-2], "removed", "kept"]
            yield pa.RecordBatch.from_arrays([*own, pa.array(removed, span_type), pa.array(kept, pa.binary())], names)

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    joined = docs.select(row, *document_key()).join(spans, ["doc", "mark"], "left")
    own = [c for c in docs.columns if c not in ("removed", "kept")]
    flat = joined.select(*[F.col(f"row.`{c}`") for c in own], F.col("row.text").alias("cut_text"), "spans")
    kinds = dict(docs.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in own)
    return flat.mapInArrow(tidy(cut), f"{schema}, removed {SPANS}, kept binary")
