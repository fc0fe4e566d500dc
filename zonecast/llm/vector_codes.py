"""Vectors compressed to one byte per part, with codebooks fitted by Lloyd rounds over cover trees.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its position. A round of the fit assigns every
part and moves each entry to the mean of its parts.

Tasks keep their vectors in small cover trees, built once: a node covers a
contiguous run of parts within a known radius of its first one, and halves that
radius for its children. If the nearest entry is nearer to the node's centre than
the second by more than twice the radius, the whole run belongs to it, and its
sum is a difference of two cumulative sums. Only the other nodes are descended,
down to exact comparisons of single parts.

Everything is whole numbers, so results don't depend on how rows are dealt to
tasks. A task sends one sum per entry and the driver holds only the codebooks.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.columns import pinned

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Scaled components beyond this count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 27
TREE_VECTORS = 1024
LEAF = 8


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two matrices of whole numbers."""
    largest = max(int(np.abs(x).max(initial=0)) for x in (points, others))
    if 4 * largest * largest * points.shape[1] < 1 << 53:
        points, others = points.astype(np.float64), others.astype(np.float64)
    return (points * points).sum(1)[:, None] + (others * others).sum(1) - 2 * (points @ others.T)


@dataclass
class CoverTree:
    """Points in the order of the tree, and its nodes as runs of them, parents before children."""

    order: np.ndarray
    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        points = points.astype(np.int64)
        apart = np.sqrt(squared_distances(points, points))
        order = np.arange(len(points))
        nodes, children = [(0, len(points))], []
        radii = []
        for start, end in nodes:
            run = order[start:end]
            radius = apart[run[0], run].max()
            radii.append(radius)
            first = len(nodes)
            if radius > 0 and len(run) > LEAF:
                split = []
                while len(run):
                    near = apart[run[0], run] <= radius / 2
                    split.append(run[near])
                    run = run[~near]
                order[start:end] = np.concatenate(split)
                edges = start + np.cumsum([0, *map(len, split)])
                nodes += zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)
            children.append((first, len(nodes)))
        starts, ends = np.array(nodes).T
        return cls(order, points[order].astype(np.int32), starts, ends, np.array(radii), np.array(children))

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of points (starts and ends) and the nearest entry of each; ties go to the lower index."""
        # Of equal entries only the first can be nearest.
        distinct = np.sort(np.unique(entries, axis=0, return_index=True)[1])
        entries = entries[distinct]
        runs = []
        nodes = np.zeros(1, np.int64)
        while len(nodes):
            starts, ends, radii = self.starts[nodes], self.ends[nodes], self.radii[nodes]
            distances = squared_distances(self.points[starts].astype(np.int64), entries).astype(np.float64)
            nearest = distances.argmin(1)
            rows = np.arange(len(nodes))
            least = np.sqrt(distances[rows, nearest])
            distances[rows, nearest] = np.inf
            second = np.sqrt(distances.min(1))
            # The margin outweighs any rounding of the roots.
            whole = (radii == 0) | ((least + 2 * radii) * (1 + 1e-9) < second)
            runs.append((starts[whole], ends[whole], nearest[whole]))
            first, last = self.children[nodes[~whole]].T
            leaf = first == last
            single = _ranges(starts[~whole][leaf], ends[~whole][leaf])
            found = squared_distances(self.points[single].astype(np.int64), entries).argmin(1)
            runs.append((single, single + 1, found))
            nodes = _ranges(first, last)
        starts, ends, nearest = (np.concatenate(x) for x in zip(*runs, strict=True))
        return starts, ends, distinct[nearest]

    def entry_sums(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the points nearest to each entry."""
        starts, ends, nearest = self.assign(entries)
        cumulated = np.zeros((len(self.points) + 1, self.points.shape[1]), np.int64)
        np.cumsum(self.points, axis=0, out=cumulated[1:])
        counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
        np.add.at(counts, nearest, ends - starts)
        np.add.at(sums, nearest, cumulated[ends] - cumulated[starts])
        return counts, sums

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of each point, in the order they were given."""
        starts, ends, nearest = self.assign(entries)
        by_place = np.empty(len(self.points), np.int64)
        by_place[_ranges(starts, ends)] = np.repeat(nearest, ends - starts)
        codes = np.empty_like(by_place)
        codes[self.order] = by_place
        errors = np.empty_like(by_place)
        errors[self.order] = ((self.points - entries[by_place]) ** 2).sum(1)
        return codes, errors


def _ranges(firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """All whole numbers from each first to before its last, one range after the other."""
    sizes = lasts - firsts
    ends = np.cumsum(sizes)
    return np.arange(sizes.sum()) + np.repeat(firsts - ends + sizes, sizes)


def _whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """Scaled and rounded down components, with zeros after the end of shorter vectors."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    found = np.zeros((len(vectors), width), np.int64)
    scaled = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST)
    found[np.repeat(np.arange(len(sizes)), sizes), _ranges(np.zeros_like(sizes), sizes)] = scaled
    return found


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: F.isnull(x) | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.isnotnull(vector) & ~bad


def grow_trees(vectors: DataFrame, width: int) -> DataFrame:
    """Blocks of vectors: their ``ids`` and ``labels``, and a cover tree for each part."""
    label_type = dict(vectors.dtypes)["label"]

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, TREE_VECTORS):
                ids, labels, found = batch.slice(first, TREE_VECTORS).columns
                parts = np.split(_whole_numbers(found, width), PARTS, axis=1)
                trees = pickle.dumps([CoverTree.build(p) for p in parts])
                lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (ids, labels)]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([trees])], ["ids", "labels", "trees"])

    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    return pinned(rows.mapInArrow(grow, f"ids array<long>, labels array<{label_type}>, trees binary"))


def moved_entries(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One Lloyd round: every entry at the mean of its parts, rounded down; unused ones stay."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for stored in batch.column(0):
                for part, tree in enumerate(pickle.loads(stored.as_py())):
                    n, total = tree.entry_sums(codebooks[part])
                    counts[part] += n
                    sums[part] += total
        used = np.argwhere(counts)
        totals = pa.array(sums[counts > 0].tolist(), pa.list_(pa.int64()))
        columns = [pa.array(used[:, 0]), pa.array(used[:, 1]), pa.array(counts[counts > 0]), totals]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "sums"])

    local = trees.select("trees").mapInArrow(add, "part long, entry long, n long, sums array<long>")
    whole = local.groupBy("part", "entry").agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(width)])
    moved = codebooks.copy()
    for part, entry, n, *sums in whole.collect():
        moved[part, entry] = [s // n for s in sums]
    return moved


def encode(trees: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits per part) and ``error``, the squared distance it costs."""
    label_type = dict(trees.dtypes)["labels"].removeprefix("array<").removesuffix(">")

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, stored = batch.columns
            for row in range(batch.num_rows):
                found = [t.codes(codebooks[p]) for p, t in enumerate(pickle.loads(stored[row].as_py()))]
                code = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
                error = sum(e for _, e in found)
                columns = [ids[row].values, labels[row].values, pa.array([c.tobytes().hex() for c in code]), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return trees.mapInArrow(codes, f"vec_id long, label {label_type}, code string, error long")


def decode(code: str, codebooks: np.ndarray) -> np.ndarray:
    """The vector that a code stands for, in the scale of the original."""
    return np.concatenate([codebooks[p, e] for p, e in enumerate(bytes.fromhex(code))]) / SCALE


def fit_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The trees of all vectors and the codebooks, begun at the ``ENTRIES`` vectors with the smallest ids."""
    width = -(-(vectors.agg(F.max(F.size("embedding"))).first()[0] or 0) // PARTS) * PARTS
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(ENTRIES).collect()
    seeds = _whole_numbers(pa.array([r["embedding"] for r in first], pa.list_(pa.float64())), width)
    codebooks = np.stack(np.split(seeds, PARTS, axis=1))
    trees = grow_trees(vectors, width)
    for _ in range(rounds if width and first else 0):
        codebooks = moved_entries(trees, codebooks)
    return trees, codebooks


def compress_vectors(embeddings: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Fit codebooks to all vectors and encode them.

    Returns ``vec_id``, ``code``, ``error``, ``label_error`` (the error summed over
    the vectors with the same label, those without one together) and
    ``codebooks_sha256``. Vectors that are null or hold null or non-finite
    components are left out. Shorter vectors count as filled up with zeros, and
    components beyond ``LARGEST / SCALE`` as that value. Repeated rows are kept.
    """
    vectors = embeddings.where(usable(F.col("embedding"))).select("vec_id", "label", "embedding")
    trees, codebooks = fit_codebooks(vectors, rounds)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    codes = pinned(encode(trees, codebooks))
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(by_label, F.expr("label <=> of"))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
