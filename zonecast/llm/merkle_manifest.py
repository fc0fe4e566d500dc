"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf. The leaves of a source, in ``doc_id`` order, are hashed in
runs of three, then their digests, until one digest is left; the digests of the
sources are joined in the same way. A row can then be checked on its own: its
digest and those of its siblings on each level must fold to the root.

A parent keeps a copy of its SHA-256 state before each of its children. Folding a
row resumes that state with the row's digest and the siblings to its right, so
nothing to its left is hashed again.

A task holds a subtree of at most ``3 ** levels`` nodes. Its digest is a leaf of
the next tier, so a source of any size takes a few tiers, and each row of a lower
tier needs only the one path that lies above its subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.columns import pinned
from zonecast.llm.ranks import ranked

RUN = 3
LEVELS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A level of a path: the digests to the left and to the right of the node, each joined.
_STEP = pa.struct({"left": pa.string(), "right": pa.string()})
_PATHS = "tree string, block long, path array<struct<left: string, right: string>>, subroot string, root string"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of the values, each written as its length in bytes, a colon and itself, or ``-`` if null."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(c) for c in columns]), 256)


def _height(nodes: int, levels: int) -> int:
    """How many of ``levels`` levels lead from so many nodes to one."""
    height = 0
    while nodes > 1 and height < levels:
        nodes, height = -(-nodes // RUN), height + 1
    return height


class _Subtree:
    """The levels above some neighbouring nodes: digests, and per node its parent's state before it."""

    def __init__(self, digests: list[str], levels: int) -> None:
        self.levels = []
        for _ in range(levels):
            states, parents = [], []
            for first in range(0, len(digests), RUN):
                state = hashlib.sha256()
                for digest in digests[first : first + RUN]:
                    states.append(state.copy())
                    state.update(digest.encode())
                parents.append(state.hexdigest())
            self.levels.append((digests, states))
            digests = parents
        self.top = digests[0]

    def above(self, place: int) -> list[tuple[str, str, "hashlib._Hash"]]:
        """Per level the siblings to the left and right of the node's branch, and the state between them."""
        steps = []
        for digests, states in self.levels:
            first = place // RUN * RUN
            left, right = digests[first:place], digests[place + 1 : first + RUN]
            steps.append(("".join(left), "".join(right), states[place]))
            place //= RUN
        return steps


def _ordered(nodes: pa.Table, levels: int) -> tuple[pa.Table, _Subtree]:
    nodes = nodes.sort_by("place")
    return nodes, _Subtree(nodes["digest"].to_pylist(), _height(nodes["places"][0].as_py(), levels))


def _tops(nodes: pa.Table, levels: int) -> pa.Table:
    """The node that a subtree is in the next tier."""
    nodes, subtree = _ordered(nodes, levels)
    size = RUN**levels
    first = nodes.slice(0, 1)
    row = {
        "tree": first["tree"],
        "place": first["block"],
        "places": [-(-first["places"][0].as_py() // size)],
        "block": [first["block"][0].as_py() // size],
        "digest": [subtree.top],
    }
    return pa.table(row)


def _paths(nodes: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """The whole path of every node of a subtree; its place is the block of the nodes below it."""
    nodes, subtree = _ordered(nodes, levels)
    upper = above["path"][0].as_py()
    paths = [
        [{"left": left, "right": right} for left, right, _ in subtree.above(i)] + upper for i in range(nodes.num_rows)
    ]
    ends = above.select(["subroot", "root"]).take([0] * nodes.num_rows)
    return pa.table(
        {"tree": nodes["tree"], "block": nodes["place"], "path": pa.array(paths, pa.list_(_STEP)), **_columns(ends)}
    )


def _columns(table: pa.Table) -> dict[str, pa.ChunkedArray]:
    return dict(zip(table.column_names, table.columns, strict=True))


def _folded(leaves: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """Proof of every row of a subtree, and the root that its received digest folds to."""
    leaves, subtree = _ordered(leaves, levels)
    upper = above["path"][0].as_py()
    upper_siblings = "".join(s["left"] + s["right"] for s in upper).encode()
    upper_states = [(hashlib.sha256(s["left"].encode()), s["right"]) for s in upper]
    proofs, roots = [], []
    for place, node in enumerate(leaves["received"].to_pylist()):
        proof = hashlib.sha256()
        for left, right, state in subtree.above(place):
            proof.update((left + right).encode())
            node = _resumed(state, node + right)
        for state, right in upper_states:
            node = _resumed(state, node + right)
        proof.update(upper_siblings)
        proofs.append(proof.hexdigest())
        roots.append(node)
    ends = above.select(["subroot", "root"]).take([0] * leaves.num_rows)
    found = {"doc_id": leaves["doc_id"], "leaf": leaves["digest"], **_columns(ends)}
    return pa.table(found | {"proof_sha256": pa.array(proofs), "folded_root": pa.array(roots)})


def _resumed(state: "hashlib._Hash", rest: str) -> str:
    state = state.copy()
    state.update(rest.encode())
    return state.hexdigest()


def _source_paths(sources: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """The path above each source's tree."""
    paths = _paths(sources, above, levels)
    sources = sources.sort_by("place")
    return pa.table(
        {
            "tree": sources["source"],
            "block": pa.array([0] * sources.num_rows, pa.int64()),
            "path": paths["path"],
            "subroot": sources["digest"],
            "root": paths["root"],
        }
    )


def _tiers(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes of each tier, from the leaves to one node for every tree."""

    def climb(nodes: pa.Table) -> pa.Table:
        return _tops(nodes, levels)

    tiers = [leaves]
    nodes = leaves.agg(F.max("places")).first()[0] or 1
    while nodes > 1 or len(tiers) == 1:
        up = tiers[-1].groupBy("tree", "block").applyInArrow(
            climb, "tree string, place long, places long, block long, digest string"
        )
        tiers.append(pinned(up))
        nodes = -(-nodes // RUN**levels)
    return tiers


def _descend(nodes: DataFrame, above: DataFrame, step: Callable[..., pa.Table], levels: int, schema: str) -> DataFrame:
    """Apply ``step`` to every subtree together with the path above it."""

    def descend(nodes: pa.Table, above: pa.Table) -> pa.Table:
        return step(nodes, above, levels)

    keys = ["tree", "block"]
    return nodes.groupBy(*keys).cogroup(above.groupBy(*keys)).applyInArrow(descend, schema)


def _all_paths(tiers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Paths above the blocks of the lowest tier, from the ``above`` of each tree."""
    for nodes in reversed(tiers[1:-1]):
        above = _descend(nodes, above, _paths, levels, _PATHS)
    return above


def _in_blocks(rows: DataFrame, order: list[str], levels: int) -> DataFrame:
    placed = ranked(rows, ["tree"], order)
    return pinned(placed.withColumn("block", F.expr(f"place div {RUN**levels}")))


def verify_rows(
    docs: DataFrame, received: dict[str, str] | None = None, fields: tuple[str, ...] = FIELDS, levels: int = LEVELS
) -> DataFrame:
    """Build the manifest of ``docs`` and check every row, as it was received, against its root.

    ``received`` names for some fields the column that holds the value to check;
    all others are checked as they are. Returns one row per document: ``doc_id``,
    ``leaf``, ``subroot`` (of its source), ``root``, ``proof_sha256`` (of all its
    siblings, level by level), ``folded_root`` and ``verified``.

    Rows without a source form a source of their own, before all others. Rows
    without an id come first in theirs; equal ids are ordered by digest, and
    repeated rows are leaves of their own. An empty table gives no rows.
    """
    arrived = {f: f for f in fields} | (received or {})
    leaves = docs.select(
        F.col("doc_id").cast("long"),
        F.when(F.isnull("source"), "-").otherwise(F.concat(F.lit("="), "source")).alias("tree"),
        row_digest([F.col(f"`{f}`") for f in fields]).alias("digest"),
        row_digest([F.col(f"`{arrived[f]}`") for f in fields]).alias("received"),
    )
    tiers = _tiers(_in_blocks(pinned(leaves), ["doc_id", "digest"], levels), levels)
    sources = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    source_tiers = _tiers(_in_blocks(sources, ["source"], levels), levels)
    no_steps = F.expr("cast(array() as array<struct<left: string, right: string>>)").alias("path")
    top = source_tiers[-1].select("tree", "block", no_steps, F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    above_sources = _all_paths(source_tiers, top, levels)
    over_sources = pinned(_descend(source_tiers[0], above_sources, _source_paths, levels, _PATHS))
    folded = _descend(
        tiers[0],
        _all_paths(tiers, over_sources, levels),
        _folded,
        levels,
        "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string",
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
