"""Near-duplicate documents by an exact Jaccard join over n-gram sets.

A document is the set of its distinct word n-grams. Two documents link when
the sets' intersection is at least ``LEAST_PERCENT`` of their union.

All sets are kept in one global order, rare n-grams first. Similar sets then
share one of their first ``n/4 + 1`` n-grams. The smallest document with an
n-gram stands for it, so all documents with that n-gram meet in one group, and
a document joins as many groups as its first n-grams have such leaders: few,
since copies of a text have most n-grams in common.

Many documents share a passage and little else. A sketch of each set, which bounds
from below how far two sets differ, removes those from their groups before any set
is moved.

The sets of a group are stored in a prefix tree. Walking it counts the overlap of
a common beginning once for all sets below, and leaves a subtree as soon as the
n-grams that remain cannot make up what is missing. Only links that join two
families leave the task, at most one per document.

Large groups never meet in one task. Equal sets are one row from the start, and a
group beyond ``BLOCK_KEYS`` is cut into blocks that all hold its first document.
In a first round every document joins only the group of its smallest leader, which
links nearly all copies of a text. The second round takes all groups that still
hold several families. There documents of another family than the first one's are
compared with every block, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonecast.llm.columns import pinned
from zonecast.llm.components import connected_components
from zonecast.llm.shingles import shingle_hashes
from zonecast.llm.worker_memory import tidy

WORDS = 5
LEAST_PERCENT = 75
TEXT_BYTES = 1 << 20

# The n-gram frequencies are estimated in a table of fixed size, whatever the corpus.
SLOT_BITS = 20
PART_BITS = 15
MERGES = 256
# The tables that spare tasks n-grams and documents without a partner; beyond some millions of rows they spare fewer.
FILTER_BITS = 25
# N-grams of the sets that are compared in one tree, about.
BLOCK_KEYS = 1 << 17
# Sketches have at most this many bits of places.
SKETCH_BITS = 13
# N-grams in the first level of a tree.
FIRST_LEVEL = 16


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Batches of bounded text size with the n-gram hashes of their second column."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * min(1, TEXT_BYTES / max(1, batch.nbytes))))
        for i in range(0, batch.num_rows, rows):
            some = batch.slice(i, rows)
            yield some, shingle_hashes(some.column(1).cast(pa.binary()).to_pylist(), WORDS)


def frequency_ranks(docs: DataFrame) -> Broadcast:
    """For every slot of the frequency table the number of binary digits of its count.

    Counts come from all documents and only set the order of n-grams; the
    join is exact for any order.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.uint32)
        for _, sets in _text_batches(batches):
            if sets:
                slots = np.concatenate(sets) >> np.uint64(64 - SLOT_BITS)
                counts += np.bincount(slots.astype(np.int64), minlength=len(counts)).astype(np.uint32)
        parts = counts.reshape(-1, 1 << PART_BITS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
            ["part", "counts"],
        )

    def total(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, part = np.zeros(1 << PART_BITS, np.uint64), None
        for batch in parts:
            part = batch.column(0)[:1]
            for some in batch.column(1):
                counts += np.frombuffer(some.as_buffer(), np.uint32)
        merged = np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)
        yield pa.RecordBatch.from_arrays([part, pa.array([merged.tobytes()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    counted = docs.select("doc_id", "text").mapInArrow(tidy(count), schema)
    # The tables of many tasks are added up in two steps.
    some = counted.groupBy("part", F.spark_partition_id() % MERGES).applyInArrow(total, schema)
    parts = some.groupBy("part").applyInArrow(total, schema).orderBy("part").collect()
    counts = np.frombuffer(b"".join(bytes(p["counts"]) for p in parts) or bytes(4 << SLOT_BITS), np.uint32)
    digits = np.ceil(np.log2(counts + 1.0)).astype(np.uint8)
    return docs.sparkSession.sparkContext.broadcast(digits.tobytes())


def _ordered(hashes: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """The distinct n-grams as sorted keys: frequency digits above 58 bits of the hash."""
    rank = digits[(hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)].astype(np.uint64)
    return np.unique(rank << np.uint64(58) | hashes >> np.uint64(6))


def _sketch(distinct: np.ndarray) -> bytes:
    """How many n-grams of a set fall into each of about half as many ranges of hashes; empty if a count needs two bytes."""
    bits = min(SKETCH_BITS, max(4, (len(distinct) - 1).bit_length() - 1))
    counts = np.bincount((distinct >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else b""


def set_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` (set size), the 128-bit digest ``set_a``, ``set_b`` and the ``sketch`` of every document's set."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, hashes in _text_batches(batches):
            distinct = [np.unique(h) for h in hashes]
            digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(d) for d in distinct), np.int64).reshape(-1, 2)
            columns = [pa.array(c, pa.int64()) for c in ([len(d) for d in distinct], digests[:, 0], digests[:, 1])]
            sketches = pa.array([_sketch(d) for d in distinct], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), *columns, sketches], ["doc_id", "n", "set_a", "set_b", "sketch"]
            )

    return docs.select("doc_id", "text").mapInArrow(tidy(sets), "doc_id long, n long, set_a long, set_b long, sketch binary")


def _bit_table(slots: DataFrame) -> Broadcast:
    """A table of ``2**FILTER_BITS`` bits for the tasks, with those set that the column ``slot`` names."""
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    words = slots.groupBy(F.expr("slot div 64").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << FILTER_BITS - 6, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return slots.sparkSession.sparkContext.broadcast(table.tobytes())


def _is_set(table: Broadcast, slots: np.ndarray) -> np.ndarray:
    return np.frombuffer(table.value, np.uint8)[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1


def _sets_of(docs: DataFrame, ranks: Broadcast, wanted: DataFrame, emit: Callable, schema: str) -> DataFrame:
    """What ``emit`` makes of the ordered sets of the documents whose ids are in ``wanted.doc``, and of a few more.

    Which documents are meant goes to the tasks as a table of bits of fixed
    size, so no text is shuffled. More documents than it can tell apart only
    make the result larger.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << FILTER_BITS))
    chosen = _bit_table(wanted.select(slot("doc").alias("slot")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.frombuffer(ranks.value, np.uint8)
        some = (b.filter(pa.array(_is_set(chosen, b.column(2).to_numpy()))) for b in batches)
        for batch, hashes in _text_batches(b for b in some if b.num_rows):
            yield emit(batch.column(0), [_ordered(h, digits) for h in hashes])

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.withColumn("slot", slot("doc_id")).mapInArrow(tidy(sets), schema)


def first_keys(docs: DataFrame, ranks: Broadcast, wanted: DataFrame, often: DataFrame | None = None) -> DataFrame:
    """``doc``, ``n``, ``at``, ``key``: a set's first keys in the global order, one of which every similar set shares.

    With ``often`` only the keys in that table, and a few more.
    """
    chosen = None if often is None else _bit_table(often.select(F.expr(f"key & {(1 << FILTER_BITS) - 1}").alias("slot")))

    def emit(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(k) for k in sets], np.int64)
        firsts = np.where(sizes > 0, sizes - -(-LEAST_PERCENT * sizes // 100) + 1, 0)
        at = np.arange(firsts.sum()) - np.repeat(np.cumsum(firsts) - firsts, firsts)
        keys = np.concatenate([k[:n] for k, n in zip(sets, firsts, strict=True)]).view(np.int64)
        row = np.repeat(np.arange(len(sets)), firsts)
        if chosen is not None:
            some = _is_set(chosen, keys & (1 << FILTER_BITS) - 1)
            row, at, keys = row[some], at[some], keys[some]
        columns = [ids.take(pa.array(row)), pa.array(sizes[row]), pa.array(at), pa.array(keys)]
        return pa.RecordBatch.from_arrays(columns, ["doc", "n", "at", "key"])

    return _sets_of(docs, ranks, wanted, emit, "doc long, n long, at long, key long")


def _packed(keys: np.ndarray) -> bytes:
    """The upper 48 bits of sorted keys, which keep their order; that two n-grams share them is as good as ruled out."""
    return (keys >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(stored: pa.Scalar) -> np.ndarray:
    packed = np.frombuffer(stored.as_buffer(), np.uint8).reshape(-1, 6)
    keys = np.zeros((len(packed), 8), np.uint8)
    keys[:, :6] = packed
    return keys.view(np.uint64).ravel()


def whole_sets(docs: DataFrame, ranks: Broadcast, wanted: DataFrame) -> DataFrame:
    """``doc`` and ``keys``, the whole set in order as one binary value, of the documents in ``wanted.doc``."""
    emit = lambda ids, sets: pa.RecordBatch.from_arrays(
        [ids, pa.array([_packed(k) for k in sets], pa.binary())], ["doc", "keys"]
    )
    return _sets_of(docs, ranks, wanted, emit, "doc long, keys binary")


class PrefixTree:
    """Sets of keys in ascending order, stored by their common beginnings.

    A level covers a range of places in the sets, twice as wide as the last. Sets
    that are equal up to the end of a level share one node there.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        order = np.array(sorted(range(len(sets)), key=lambda i: sets[i].byteswap().tobytes()), np.int64)
        self.sizes = np.array([len(s) for s in sets])
        self.levels = []
        above = np.zeros(len(sets), np.int64)
        start, end = 0, FIRST_LEVEL
        while len(order := order[self.sizes[order] > start]):
            keys = np.zeros((len(order), end - start), np.uint64)
            for row, i in enumerate(order):
                part = sets[i][start:end]
                keys[row, : len(part)] = part
            new = np.ones(len(order), bool)
            new[1:] = (above[order[1:]] != above[order[:-1]]) | (keys[1:] != keys[:-1]).any(axis=1)
            above[order] = np.cumsum(new) - 1
            self.levels.append((end, order, above[order], keys[new]))
            start, end = end, 3 * end - 2 * start

    def similar(self, probe: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Positions of the ``wanted`` sets that link with ``probe``.

        Goes down level by level. What a node has in common with the probe is
        counted once for all sets below it, and a set is given up when the keys
        that it has left cannot make up what is missing.
        """
        need = -(-LEAST_PERCENT * (len(probe) + self.sizes) // (100 + LEAST_PERCENT))
        wanted = wanted & (np.minimum(self.sizes, len(probe)) >= need)
        overlaps = np.zeros(len(self.sizes), np.int64)
        for end, sets, node_of, keys in self.levels:
            alive = wanted[sets]
            if not alive.any():
                continue
            sets = sets[alive]
            nodes, below = np.unique(node_of[alive], return_inverse=True)
            place = np.minimum(np.searchsorted(probe, keys[nodes]), len(probe) - 1)
            overlaps[sets] += (probe[place] == keys[nodes]).sum(axis=1)[below]
            wanted[sets] = overlaps[sets] + np.maximum(self.sizes[sets] - end, 0) >= need[sets]
        return np.flatnonzero(wanted)


def joining_links(sets: list[np.ndarray], families: list[int], home: list[bool]) -> list[tuple[int, int]]:
    """Links that are enough to join the families of all sets that link, if one of the two is at ``home``.

    The first set is compared with all others at home. Only those that stay in
    another family are compared with the rest, each with what is not in its own.
    """
    at_home = np.flatnonzero(home)
    tree = PrefixTree([sets[i] for i in at_home])
    family = np.unique(families, return_inverse=True)[1]
    links = []
    for probe, keys in enumerate(sets):
        if probe and family[probe] == family[0]:
            continue
        for i in at_home[tree.similar(keys, family[at_home] != family[probe])].tolist():
            if family[i] != family[probe]:
                links.append((probe, i))
                family[family == family[i]] = family[probe]
    return links


def _runs_of_rows(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Neighbouring rows that are equal in the first ``keys`` columns, which hold whole numbers."""
    waiting: list[pa.RecordBatch] = []
    place = None
    for batch in batches:
        values = np.stack([batch.column(c).to_numpy() for c in range(keys)])
        edges = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for first, last in zip(edges[:-1], edges[1:], strict=True):
            if first == last:
                continue
            if waiting and values[:, first].tolist() != place:
                yield pa.Table.from_batches(waiting)
                waiting = []
            place = values[:, first].tolist()
            waiting.append(batch.slice(first, last - first))
    if waiting:
        yield pa.Table.from_batches(waiting)


def may_link(sizes: np.ndarray, sketches: list[bytes]) -> np.ndarray:
    """Which sets may link with another one, by their sketches. Sizes must be in ascending order.

    Sketches differ by no more than the sets do, so none that links is missed.
    """
    found = np.zeros(len(sizes), bool)
    ends = np.searchsorted(sizes, sizes * 100 // LEAST_PERCENT, "right")
    counts = [np.frombuffer(s, np.uint8).astype(np.int32) for s in sketches]
    for i, end in enumerate(ends.tolist()):
        for j in range(i + 1, end):
            if found[i] and found[j]:
                continue
            a, b = counts[i], counts[j]
            if len(a) and len(b):
                both = int(sizes[i] + sizes[j])
                apart = np.abs(a - b.reshape(len(a), -1).sum(axis=1)).sum()
                if apart > both - 2 * -(-LEAST_PERCENT * both // (100 + LEAST_PERCENT)):
                    continue
            found[i] = found[j] = True
    return found


def _screened(members: DataFrame, digests: DataFrame) -> DataFrame:
    """``members`` without those whose sketch fits no other of their group; groups of several blocks stay whole."""

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _runs_of_rows(batches, keys=1):
            kept = may_link(group["n"].to_numpy(), group["sketch"].to_pylist())
            yield from group.select(["leader", "doc", "n"]).filter(pa.array(kept)).combine_chunks().to_batches()

    groups = members.groupBy("leader").agg(F.count("*").alias("size"), F.sum(F.col("n") + 256).alias("weight"))
    sized = pinned(members.join(groups.where("size > 1"), "leader"))
    small = sized.where(F.col("weight") <= BLOCK_KEYS)
    sketched = small.join(digests.select(F.col("doc_id").alias("doc"), "sketch"), "doc").select("leader", "doc", "n", "sketch")
    together = sketched.repartition("leader").sortWithinPartitions("leader", "n", "doc")
    kept = together.mapInArrow(tidy(screen), "leader long, doc long, n long").distinct()
    return pinned(kept.union(sized.where(F.col("weight") > BLOCK_KEYS).select("leader", "doc", "n")))


def _linked(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a``-``b`` that join the families within each block of ``members``.

    ``members`` holds ``leader``, ``block``, ``doc``, ``family`` and ``home``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = []
        for block in _runs_of_rows(batches, keys=2):
            docs, families, home = (block[c].to_pylist() for c in ("doc", "family", "home"))
            found = joining_links([_unpacked(k) for k in block["keys"]], families, home)
            links += [(docs[a], docs[b]) for a, b in found]
        sides = zip(*links, strict=True) if links else ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in sides], ["a", "b"])

    rows = members.join(sets, "doc").select("leader", "block", "doc", "family", "home", "keys")
    together = rows.repartition("leader", "block").sortWithinPartitions("leader", "block", "doc")
    return together.mapInArrow(tidy(compare), "a long, b long")


def groups_by_leader(docs: DataFrame, ranks: Broadcast, nodes: DataFrame) -> DataFrame:
    """``leader``, ``doc`` and ``n``: documents that may link have a leader in common.

    The first key that two similar sets share leaves enough keys behind it in
    both, so less than a seventh of their keys may come before it. The least such
    share of a key tells how late in a set the key may still count.
    """
    p = LEAST_PERCENT / 100
    spare = (1 - p) / (1 + p) + 1e-6
    share = (F.col("at") / F.col("n")).cast("float")
    keys = first_keys(docs, ranks, nodes).groupBy("key")
    often = keys.agg(F.count("*").alias("times"), F.min("doc").alias("leader"), F.min(share).alias("least"))
    often = pinned(often.where((F.col("times") > 1) & (F.col("least") <= spare)).drop("times"))
    useful = share <= spare + (spare - F.col("least")) / p
    shared = first_keys(docs, ranks, nodes, often).join(often, "key").where(useful)
    return pinned(shared.select("leader", "doc", "n").distinct())


def _in_blocks(members: DataFrame, thorough: bool) -> DataFrame:
    """The groups of ``members`` (``leader``, ``doc``, ``n``, ``family``) that hold several families, in blocks.

    The first document of a group is in all its blocks, and with ``thorough`` so
    is every document of another family than that one's.
    """
    groups = members.groupBy("leader").agg(
        F.min("doc").alias("head"),
        F.min_by("family", "doc").alias("main"),
        F.min("family").alias("low"),
        F.max("family").alias("high"),
        F.ceil(F.sum(F.col("n") + 256) / BLOCK_KEYS).alias("blocks"),
    )
    rows = members.join(groups.where("low < high"), "leader").withColumn("own", F.expr("pmod(xxhash64(doc), blocks)"))
    everywhere = F.col("doc") == F.col("head")
    if thorough:
        everywhere |= F.col("family") != F.col("main")
    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - F.lit(1).cast("long"))
    spread = rows.withColumn("block", F.explode(F.when(everywhere, all_blocks).otherwise(F.array("own"))))
    return pinned(spread.select("leader", "block", "doc", "family", (F.col("block") == F.col("own")).alias("home")))


def linked_documents(docs: DataFrame, nodes: DataFrame, digests: DataFrame) -> DataFrame:
    """``node`` and ``component`` for the documents ``nodes.doc`` that link with another of them."""
    ranks = frequency_ranks(docs)
    members = _screened(groups_by_leader(docs, ranks, nodes), digests)
    # Most copies of a text have their smallest leader in common, so their sets move once.
    nearest = members.groupBy("doc", "n").agg(F.min("leader").alias("leader")).withColumn("family", F.col("doc"))
    first = _in_blocks(nearest, thorough=False)
    links = pinned(_linked(first, whole_sets(docs, ranks, first)))
    found = connected_components(links)
    # Whatever is still apart in any group is compared there.
    known = members.join(found.withColumnRenamed("node", "doc"), "doc", "left")
    rest = _in_blocks(known.withColumn("family", F.coalesce("component", "doc")).drop("component"), thorough=True)
    if rest.isEmpty():
        return found
    return connected_components(links.union(_linked(rest, whole_sets(docs, ranks, rest))))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Documents without words link with nothing and are their own component, as
    is a null id. Repeated rows each come back once per row. Rows that share an
    id count as one document, which links with what any of them links with.
    """
    digests = pinned(set_digests(docs))
    same = ["set_a", "set_b"]
    classes = pinned(digests.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("doc")))
    groups = linked_documents(docs, classes.where("doc is not null"), digests)
    named = classes.join(groups, F.col("doc") == F.col("node"), "left").select(
        *same, F.coalesce("component", "doc").alias("component")
    )
    found = digests.drop("sketch").join(named, same, "left")
    own = F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("component"))
    return found.select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce(own, F.col("doc_id")).alias("component_id")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id.

    Rows with a null id stay. Of rows repeated exactly one stays.
    """
    families = near_duplicates(docs)
    others = families.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti")
    copy = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id"))
    numbered = kept.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), copy.alias("copy"))
    return numbered.where("copy = 1").select("row.*")
