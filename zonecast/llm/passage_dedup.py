"""Removes passages that occur more than once in a corpus, to the byte.

A byte goes if any ``length`` bytes around it also start at another place, in
the same document or in another one. Suffix arrays find such repeats, but one
over a whole corpus cannot be built in pieces that fit a task. So the corpus is
dealt to shards in which equal strings are sure to meet:

1. Of the hashes of the short strings inside a window of ``length`` bytes, the
   smallest is the window's key. Equal windows have equal keys, and neighbouring
   windows mostly share theirs, so a document is a few stretches of windows.
2. A key that occurs once needs no further look, which settles most text. Equal
   stretches repeat as a whole. Where one key has different stretches, one copy
   of each goes to the shard of the key.
3. Each shard sorts its text into a suffix array; shared prefixes of ``length``
   bytes or more mark the windows that repeat. A key with very many stretches
   has several shards, which are merged: the hashed windows of each are looked
   up by binary search among those of the others.

Nothing is gathered but the spans of one document and the text of one shard.

Passages can also be counted in words, whatever bytes these take. Every word is
then written as a code of ``CODE_BYTES`` characters, and the same search runs over
the codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.columns import bind, pinned
from zonecast.llm.shingles import RangeHashes
from zonecast.llm.spans import SPANS, cut_spans, document_key, joined_spans
from zonecast.llm.suffix_arrays import repeated_starts
from zonecast.llm.worker_memory import tidy

LENGTH = 400
KEY_BYTES = 200
# A suffix array takes about a hundred times its text in memory.
SHARD_BYTES = 1 << 20
SHARD_STRETCHES = 1500
CODE_BYTES = 8


def window_keys(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every place the place of the smallest of the next ``width`` hashes, the first if several are."""
    bits = np.uint64(max(1, len(hashes).bit_length()))
    least = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def text_stretches(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Starts, window counts, keys and digests of a text's stretches of windows with one key."""
    buffer = np.frombuffer(text, np.uint8)
    short = min(KEY_BYTES, length)
    places = np.arange(len(buffer) - short + 1)
    hashes = RangeHashes(buffer)(places, places + short)
    keys = window_keys(hashes, length - short + 1)
    starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    counts = np.diff(np.append(starts, len(keys)))
    ends = (starts + counts + length - 1).tolist()
    digests = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), ends, strict=True)]
    return starts, counts, hashes[keys[starts]], digests


def _stretches(rows: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                some = batch.slice(i, 500)
                texts = some.column(2).cast(pa.binary()).to_pylist()
                long = [k for k, t in enumerate(texts) if t is not None and len(t) >= length]
                found = [text_stretches(texts[k], length) for k in long]
                if not found:
                    continue
                row = pa.array(np.repeat(long, [len(f[0]) for f in found]))
                starts, counts, keys = (np.concatenate([f[j] for f in found]) for j in range(3))
                digests = np.array([d for f in found for d in f[3]], np.uint64)
                columns = [starts.astype(np.int32), counts.astype(np.int32), keys.view(np.int64), digests.view(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(row), some.column(1).take(row), *map(pa.array, columns)],
                    ["doc", "mark", "start", "n", "key", "digest"],
                )

    return rows.mapInArrow(tidy(find), "doc long, mark long, start int, n int, key long, digest long")


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]


def _shard_runs(pieces: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeated windows of every stretch, found in the suffix array of its shard.

    ``windows`` has the hashes of all windows where the key has other shards.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shard(rows: list[dict]) -> pa.RecordBatch:
            buffer = np.frombuffer(b"".join(r["piece"] for r in rows), np.uint8)
            sizes = np.array([len(r["piece"]) for r in rows])
            # A window must lie inside one stretch: the last places of each begin none.
            left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(buffer))
            repeated = repeated_starts(buffer, length, left >= length, keep_first)
            hashes = RangeHashes(buffer) if any(r["shards"] > 1 for r in rows) else None
            out, at = [], 0
            for row in rows:
                n = len(row["piece"]) - length + 1
                places = np.arange(at, at + n)
                windows = hashes(places, places + length).tobytes() if row["shards"] > 1 else None
                out.append({**row, "runs": _runs(repeated[at : at + n]), "windows": windows})
                at += len(row["piece"])
            return pa.RecordBatch.from_pylist(out, schema)

        # A shard ends between two groups of one key and share, before it would grow too large.
        full: list[dict] = []
        group: dict[int, dict] = {}
        place = None
        size = group_size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if (row["key"], row["share"]) != place:
                    if full and size + group_size > SHARD_BYTES:
                        yield shard(full)
                        full, size = [], 0
                    full += group.values()
                    size += group_size
                    place, group, group_size = (row["key"], row["share"]), {}, 0
                if row["digest"] not in group:
                    group[row["digest"]] = row
                    group_size += len(row["piece"])
        for rows in (full, [*group.values()]) if size + group_size > SHARD_BYTES else ([*full, *group.values()],):
            if rows:
                yield shard(rows)

    span = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    at = {"doc": pa.int64(), "mark": pa.int64(), "start": pa.int32()}
    schema = pa.schema({"key": pa.int64(), "digest": pa.int64(), "shards": pa.int64(), **at, "runs": span, "windows": pa.binary()})
    order = ["key", "share", "doc", "mark", "start"]
    dealt = pieces.select(*order, "digest", "shards", "piece").repartition("key", "share")
    return dealt.sortWithinPartitions(*order).mapInArrow(
        tidy(search), f"key long, digest long, shards long, doc long, mark long, start int, runs {SPANS}, windows binary"
    )


def _merged_runs(found: DataFrame, keep_first: bool) -> DataFrame:
    """Windows that repeat between the shards of one key.

    Every shard's hashes are dealt by value to as many merging groups as the
    key has shards. There each stretch's hashes are searched among the sorted
    ones of all, where a window that repeats spans more than one place.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                hashes = np.frombuffer(row["windows"], np.uint64)
                group = hashes % np.uint64(row["shards"])
                for g in np.unique(group):
                    at = np.flatnonzero(group == g)
                    out.append({**row, "part": int(g), "at": at.astype(np.int32).tobytes(), "hashes": hashes[at].tobytes()})
            yield pa.RecordBatch.from_pylist(out, dealt_schema)

    def merge(part: pa.Table) -> pa.Table:
        part = part.sort_by([(c, "ascending") for c in ("doc", "mark", "start")])
        each = [np.frombuffer(h.as_buffer(), np.uint64) for h in part.column("hashes")]
        together = np.concatenate(each)
        everything = np.sort(together)
        earlier = np.ones(len(together), bool)
        earlier[np.unique(together, return_index=True)[1]] = False
        runs, first = [], 0
        for hashes, at in zip(each, part.column("at"), strict=True):
            several = np.searchsorted(everything, hashes, "right") - np.searchsorted(everything, hashes, "left") > 1
            if keep_first:
                several &= earlier[first : first + len(hashes)]
            first += len(hashes)
            places = np.frombuffer(at.as_buffer(), np.int32)[several]
            flags = np.zeros(int(places.max()) + 1 if len(places) else 0, bool)
            flags[places] = True
            runs.append(_runs(flags))
        return part.select(own).append_column("runs", pa.array(runs, span))

    own = ["key", "digest", "doc", "mark", "start"]
    span = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    longs = {c: pa.int64() for c in ("key", "part", "digest", "doc", "mark")}
    dealt_schema = pa.schema({**longs, "start": pa.int32(), "at": pa.binary(), "hashes": pa.binary()})
    several = found.where("shards > 1").select(*own, "shards", "windows")
    dealt = several.mapInArrow(
        tidy(deal), "key long, part long, digest long, doc long, mark long, start int, at binary, hashes binary"
    )
    return dealt.groupBy("key", "part").applyInArrow(
        merge, f"key long, digest long, doc long, mark long, start int, runs {SPANS}"
    )


def repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """``doc``, ``mark`` (see ``document_key``) and ``spans``: byte ranges of repeats, which may overlap.

    With ``keep_first`` the first of equal passages, by document and place, is no repeat.
    """
    return _repeats(docs.select(*document_key(), "text"), length, keep_first)


def _repeats(rows: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``repeated_spans`` of rows with the columns ``doc``, ``mark`` and ``text``."""
    found = _stretches(rows, length)
    # Pinned, so that the join reads two plain shuffles and Spark can split the rows of a frequent key.
    often = pinned(found.groupBy("key").agg(F.count("*").alias("times")).where("times > 1").select("key"))
    shared = pinned(found.join(often, "key"))

    at = F.struct("doc", "mark", "start", "n")
    distinct = pinned(shared.groupBy("key", "digest").agg(F.count("*").alias("times"), F.min(at).alias("at")))
    kinds = pinned(distinct.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1"))
    shards = F.ceil(F.col("kinds") / SHARD_STRETCHES)
    stretch = F.struct("key", "digest", shards.alias("shards"), F.pmod("digest", shards).alias("share"), "at.start", "at.n")
    wanted = distinct.join(kinds, "key").groupBy("at.doc", "at.mark").agg(F.collect_list(stretch).alias("stretches"))
    # All stretches of a text are cut from it at once.
    cut = bind(
        F.encode("text", "utf-8"),
        lambda text: F.transform(
            "stretches", lambda s: F.struct(s.alias("of"), F.substring(text, s["start"] + 1, s["n"] + (length - 1)).alias("piece"))
        ),
    )
    long = rows.where(F.octet_length("text") >= length).join(wanted, ["doc", "mark"])
    pieces = long.select("doc", "mark", F.explode(cut).alias("cut")).select("doc", "mark", "cut.of.*", "cut.piece")
    in_shards = pinned(_shard_runs(pieces, length, keep_first))
    own = ["key", "digest", "doc", "mark", "start", "runs"]
    runs = in_shards.select(*own).union(_merged_runs(in_shards, keep_first).select(*own)).where(F.size("runs") > 0)

    end = length - 1
    several = distinct.where("times > 1")
    if keep_first:
        # The first copy of a stretch loses what came before it, all others go.
        partly = runs.select("doc", "mark", "start", F.inline("runs").alias("a", "b"))
        whole = shared.join(several.select("key", "digest", "at"), ["key", "digest"]).where(at != F.col("at"))
    else:
        ranges = runs.select("key", "digest", F.inline("runs").alias("a", "b"))
        partly = shared.join(ranges, ["key", "digest"])
        whole = shared.join(several.select("key", "digest"), ["key", "digest"])
    partly = partly.select("doc", "mark", (F.col("start") + F.col("a")).alias("start"), (F.col("start") + F.col("b") + end).alias("end"))
    whole = whole.select("doc", "mark", "start", (F.col("start") + F.col("n") + end).alias("end"))
    return partly.union(whole).groupBy("doc", "mark").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a text, which lie between ASCII white space."""
    buffer = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], (buffer != 0x20) & ((buffer < 0x09) | (buffer > 0x0D)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_codes(text: bytes) -> str:
    """A text with each word replaced by ``CODE_BYTES`` characters that hold 48 bits of its hash."""
    hashes = RangeHashes(np.frombuffer(text, np.uint8))(*word_places(text))
    shifts = np.arange(CODE_BYTES, dtype=np.uint64) * np.uint64(6)
    return ((hashes[:, None] >> shifts & np.uint64(63)) + np.uint64(0x30)).astype(np.uint8).tobytes().decode("ascii")


def repeated_word_spans(docs: DataFrame, words: int, keep_first: bool = False) -> DataFrame:
    """``repeated_spans`` for passages of at least ``words`` words, as ranges of the text's ``word_codes``."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [word_codes(t or b"") for t in batch.column(2).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(codes, pa.string())], batch.schema.names)

    rows = docs.select(*document_key(), "text")
    return _repeats(rows.mapInArrow(tidy(code), "doc long, mark long, text string"), words * CODE_BYTES, keep_first)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The columns of ``docs`` and ``removed`` (disjoint byte ranges) and ``kept``, the bytes that stay.

    Null text counts as empty. Repeated rows repeat each other's text, so all of
    them lose it if it has ``length`` bytes. Texts shorter than that stay whole.
    """
    return cut_spans(docs, repeated_spans(docs, length))


def repeat_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document how many bytes and runs were removed, and the digest of what stays."""
    cut = without_repeats(docs.select("doc_id", "text"), length)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _whole_words(text: bytes, spans: list[dict], words: int) -> list[dict]:
    """Ranges of word codes as the byte ranges of at least ``words`` words; one may begin or end inside a code."""
    starts, ends = word_places(text)
    ranges = [(-(-s["start"] // CODE_BYTES), s["end"] // CODE_BYTES) for s in spans]
    return [{"start": int(starts[a]), "end": int(ends[b - 1])} for a, b in ranges if b - a >= words]


def _whole_characters(text: bytes, spans: list[dict]) -> list[dict]:
    """Byte ranges widened to the characters that they split."""
    ranges = []
    for start, end in joined_spans(spans):
        while start and text[start] & 0xC0 == 0x80:
            start -= 1
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        ranges.append({"start": start, "end": end})
    return ranges


def texts_without_repeats(
    docs: DataFrame, length: int | None = LENGTH, words: int | None = None, keep_first: bool = False
) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars`` counted again.

    A passage is cut if it has ``length`` bytes or ``words`` words, where these
    are given; with ``keep_first`` its first copy, by ``doc_id`` and place, stays.
    Characters that a cut splits go entirely. Documents that had text and have
    none left are dropped. Null text stays null.
    """

    def in_bytes(text: bytes, found: list[dict] | None) -> list[dict]:
        found = found or []
        coded = [s for s in found if s["coded"]]
        return _whole_characters(text, [s for s in found if not s["coded"]]) + (_whole_words(text, coded, words) if coded else [])

    names = docs.columns
    docs = docs.withColumnsRenamed({c: f"own {c}" for c in ("removed", "kept")})
    searches = []
    if length is not None:
        searches.append((False, repeated_spans(docs, length, keep_first)))
    if words is not None:
        searches.append((True, repeated_word_spans(docs, words, keep_first)))
    each = [spans.select("doc", "mark", F.inline("spans")).withColumn("coded", F.lit(coded)) for coded, spans in searches]
    both = reduce(DataFrame.union, each).groupBy("doc", "mark")
    cut = cut_spans(docs, both.agg(F.collect_list(F.struct("start", "end", "coded")).alias("spans")), in_bytes=in_bytes)
    changed = F.size("removed") > 0
    rest = F.col("kept").cast("string")
    text = F.when(changed, rest).otherwise(F.col("text"))
    kept = cut.where(~changed | (F.trim(rest) != "")).withColumn("text", text)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(dict(docs.dtypes)["n_chars"]))
    return kept.select(*docs.columns).toDF(*names)
