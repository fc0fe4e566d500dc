"""Pickup zones by k-means on raw (lat, lon) degrees.

Model: ``k`` centroids, seeded with the points of the first ``k`` trips in key
order (repeated points stay separate zones) or with a seeded random sample.
A round assigns each point to its nearest centroid (lowest zone on equal
distance) and moves each zone that got points to their mean; a zone without
points keeps its centroid. Rounds are a fixed count; an optional early stop
happens only at an exact fixed point, which cannot change the result.

Execution: the points are packed and cached once, sorted into the cells of a grid
with the sums of each cell. Each round is one pass over them: a cell that lies
within one zone counts as a whole, and only near the borders of zones a task finds
the nearest centroid of every point with NumPy. It emits ``k`` rows
of partial sums (count, sum of lat, sum of lon, squared error, moved points),
so what moves per round is ``k`` rows per partition whatever the data size,
and a hot pickup point (a taxi stand) is summed inside its task like any
other. Partial rows are merged by zone in Spark, so ``k`` rows return, and
coordinates are summed exactly, so the number of partitions and the order of
rows cannot change a centroid. The centroids are the whole loop state, so a round can be recorded and a stopped fit resumed exactly.

The NumPy kernel replaces a native ``transform`` over a centroid array because
higher-order functions are interpreted per element: measured on 177k points
with k = 80, a native pass took about 2.5 s and the Arrow pass about 0.3 s,
with identical assignments.
"""

from __future__ import annotations

from collections.abc import Sequence
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from zonecast.sources.stored import read_if_present

Centroids = list[tuple[int, float, float]]
# Ascending latitudes and longitudes between the cells of a grid.
Lines = tuple[np.ndarray, np.ndarray]
NO_LINES: Lines = (np.zeros(0), np.zeros(0))

PARTIALS_SCHEMA = T.StructType(
    [
        T.StructField("zone", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("sum_lat", T.LongType()),
        T.StructField("sum_lon", T.LongType()),
        T.StructField("sse", T.DoubleType()),
        T.StructField("moved", T.LongType()),
    ]
)

CENTROID_SCHEMA = T.StructType(
    [
        T.StructField("zone", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

# Rows handled at once inside a task; sums of so many coordinates in ``DEGREE_UNITS`` are exact in a double.
_BLOCK = 8192
# Cells along an axis of the grid into which packed points are sorted, and points that are sorted together.
_CELLS = 256
_SORTED = 1 << 20
# Lines of the map's grid along an axis, and zones that are listed for a cell.
_LINES = 128
_LISTED = 8


def seed_first_k(points: DataFrame, k: int = 80, order_by: str = "trip_id") -> DataFrame:
    """Zones 1..k seeded with the points of the k smallest keys.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k, so only ``k``
    rows per partition leave their task. Fewer than ``k`` points give one
    zone per point. Columns: zone, <order_by>, lat, lon.
    """
    first = points.select(order_by, "lat", "lon").orderBy(order_by).limit(k)
    return first.select(
        F.row_number().over(Window.orderBy(order_by)).cast("bigint").alias("zone"),
        order_by,
        "lat",
        "lon",
    )


def seed_random(points: DataFrame, k: int = 80, seed: int = 42, key: str = "trip_id") -> DataFrame:
    """k seeds drawn as a seeded random sample of whole points.

    Each point is ranked by a hash of (seed, key), so the draw gives every
    point the same chance and does not depend on partitioning, file layout or
    input order; the same seed and points give the same seeds.
    """
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    drawn = points.select(key, "lat", "lon", h.alias("_draw")).orderBy("_draw", key).limit(k)
    return drawn.select(
        F.row_number().over(Window.orderBy("_draw", key)).cast("bigint").alias("zone"),
        key,
        "lat",
        "lon",
    )


def collect_centroids(seeds: DataFrame) -> Centroids:
    """The (zone, lat, lon) list of a seed or centroid table, ordered by zone."""
    rows = seeds.select("zone", "lat", "lon").orderBy("zone").collect()
    return [(int(r["zone"]), float(r["lat"]), float(r["lon"])) for r in rows]


def centroids_frame(spark: SparkSession, centroids: Centroids) -> DataFrame:
    """A small DataFrame (zone, lat, lon) from a centroid list."""
    return spark.createDataFrame([(int(z), float(a), float(o)) for z, a, o in centroids], CENTROID_SCHEMA)


def _axis_lines(places: np.ndarray) -> np.ndarray:
    """Ascending grid lines along one axis: close together where centroids are, and a few around them."""
    if not len(places) or not np.isfinite(places).all():
        return np.zeros(1)
    places = np.unique(places)
    lines = np.unique(np.concatenate([places, (places[1:] + places[:-1]) / 2]))
    if len(lines) > _LINES:
        lines = lines[np.linspace(0, len(lines) - 1, _LINES).astype(int)]
    margins = (lines[-1] - lines[0] or 1.0) * np.array([1 / 64, 1 / 8, 1, 8])
    return np.concatenate([lines[0] - margins[::-1], lines, lines[-1] + margins])


def _zone_map(clat: np.ndarray, clon: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The grid lines of both axes and, for every cell between them, how many centroids may be nearest there and which.

    A centroid is left out of a cell only if another one is nearer to all of it.
    Cells with more than ``_LISTED`` such centroids, and the space around the
    grid, count as having all.
    """
    lat, lon = _axis_lines(clat), _axis_lines(clon)
    count = np.full((len(lat) + 1, len(lon) + 1), len(clat), np.int32)
    listed = np.zeros((len(lat) + 1, len(lon) + 1, _LISTED), np.int32)

    def squares(places, lines):
        low, high = places[:, None] - lines[None, :-1], places[:, None] - lines[None, 1:]
        least = np.maximum(np.maximum(-low, high), 0)
        return least * least, np.maximum(np.abs(low), np.abs(high)) ** 2

    (lat_least, lat_most), (lon_least, lon_most) = squares(clat, lat), squares(clon, lon)
    for row in range(len(lat) - 1):
        # A little more than the bound, for what distances lose in rounding.
        bound = (lat_most[:, row, None] + lon_most).min(axis=0) * (1 + 1e-9)
        cell, zone = np.nonzero((lat_least[:, row, None] + lon_least <= bound).T)
        found = np.bincount(cell, minlength=len(lon) - 1)
        at = np.arange(len(cell)) - np.repeat(np.cumsum(found) - found, found)
        # Unused places repeat the first centroid, which changes no minimum.
        listed[row + 1, 1:-1] = zone[np.cumsum(found) - found][:, None]
        short = at < _LISTED
        listed[row + 1, 1 + cell[short], at[short]] = zone[short]
        count[row + 1, 1:-1] = found
    return lat, lon, count.ravel(), listed.reshape(-1, _LISTED)


def _nearest(clat: np.ndarray, clon: np.ndarray):
    """A function that gives the position of every point's nearest centroid and the squared distance.

    Most points lie in a cell of the map with one or few centroids to compare.
    """
    # Of centroids at one place only the first can win.
    first = np.sort(np.unique(np.stack([clat, clon]), axis=1, return_index=True)[1])
    clat, clon = clat[first], clon[first]
    lat_lines, lon_lines, count, listed = _zone_map(clat, clon)
    columns, most = len(lon_lines) + 1, _LISTED

    def compared(lat, lon, zones):
        dlat, dlon = lat[:, None] - clat[zones], lon[:, None] - clon[zones]
        return np.argmin(np.sqrt(dlat * dlat + dlon * dlon), axis=1)

    def nearest(lat, lon):
        cell = np.searchsorted(lat_lines, lat, "right") * columns + np.searchsorted(lon_lines, lon, "right")
        n = count[cell]
        idx = listed[cell, 0].astype(np.int64)
        for fewer, few in ((1, 2), (2, most)):
            some = np.flatnonzero((n > fewer) & (n <= few))
            zones = listed[cell[some], :few]
            idx[some] = zones[np.arange(len(some)), compared(lat[some], lon[some], zones)]
        rest = np.flatnonzero(n > most)
        idx[rest] = compared(lat[rest], lon[rest], np.arange(len(clat))[None, :])
        dlat, dlon = lat - clat[idx], lon - clon[idx]
        return first[idx], dlat * dlat + dlon * dlon

    return nearest


def _whole_cells(clat: np.ndarray, clon: np.ndarray, lines: Lines) -> np.ndarray:
    """For every grid cell the position of the centroid that is nearest to all of it, or -1.

    The points nearest to a centroid form a convex region, so a cell lies in it
    if its corners do. Corners where another centroid is as near, but for rounding,
    decide nothing, and neither does the space around the grid.
    """
    # Of centroids at one place only the first can win.
    first = np.sort(np.unique(np.stack([clat, clon]), axis=1, return_index=True)[1])
    lat, lon = lines
    cells = np.full((len(lat) + 1, len(lon) + 1), -1, np.int32)
    if min(len(lat), len(lon)) < 2 or not (np.isfinite(clat).all() and np.isfinite(clon).all()):
        return cells.ravel()
    lat_squares, lon_squares = (clat[first, None] - lat) ** 2, (clon[first, None] - lon) ** 2
    widest = np.diff(lat).max() ** 2 + np.diff(lon).max() ** 2
    corners = np.empty((len(lat), len(lon)), np.int32)
    columns = np.arange(len(lon))
    for row in range(len(lat)):
        squares = lat_squares[:, row, None] + lon_squares
        nearest = squares.argmin(axis=0)
        least = squares[nearest, columns]
        squares[nearest, columns] = np.inf
        clear = squares.min(axis=0) - least > 1e-12 * (least + widest)
        corners[row] = np.where(clear, first[nearest], -1)
    one = corners[:-1, :-1]
    same = (one == corners[1:, :-1]) & (one == corners[:-1, 1:]) & (one == corners[1:, 1:])
    cells[1:-1, 1:-1] = np.where(same, one, -1)
    return cells.ravel()


def _kernels(centroids: Centroids, previous: Centroids | None = None, lines: Lines = NO_LINES):
    """Worker-side functions for one centroid set, closed over plain arrays.

    Distances are compared after the square root, as the model defines them;
    ``argmin`` keeps the first (lowest) zone on equal distances, matching
    :func:`zonecast.functions.nearest_zone`.
    """
    places = lambda c: [np.array([x[i] for x in c], dtype=np.float64) for i in (1, 2)]
    zones = np.array([c[0] for c in centroids], dtype=np.int64)
    k = len(centroids)
    nearest = _nearest(*places(centroids))
    nearest_before = _nearest(*places(previous)) if previous is not None else None
    block, unit = _BLOCK, float(DEGREE_UNITS)
    clat, clon = places(centroids)
    whole = _whole_cells(clat, clon, lines)
    whole_before = _whole_cells(*places(previous), lines) if previous is not None else whole

    def column(batch, name):
        return batch.column(name).to_numpy(zero_copy_only=False).astype(np.float64)

    def partials(batches):
        n = np.zeros(k, dtype=np.int64)
        s_lat = np.zeros(k, dtype=np.int64)
        s_lon = np.zeros(k, dtype=np.int64)
        sse = np.zeros(k)
        moved = np.zeros(k, dtype=np.int64)

        def coordinates():
            for batch in batches:
                if batch.schema.names == PACKED:
                    for row in zip(*batch.columns, strict=True):
                        yield outside_whole_cells(*[np.frombuffer(v.as_buffer(), t) for v, t in zip(row, _TYPES, strict=True)])
                else:
                    yield column(batch, "lat"), column(batch, "lon")

        def outside_whole_cells(lat, lon, cells, sizes, cell_lat, cell_lon, spread):
            """Counts the cells that lie in one zone, and returns the points of the others."""
            idx = whole[cells]
            sure = (idx >= 0) & (whole_before[cells] >= 0)
            idx, size = idx[sure], sizes[sure]
            np.add.at(n, idx, size)
            np.add.at(s_lat, idx, cell_lat[sure])
            np.add.at(s_lon, idx, cell_lon[sure])
            dlat, dlon = cell_lat[sure] / unit / size - clat[idx], cell_lon[sure] / unit / size - clon[idx]
            np.add.at(sse, idx, spread[sure] + size * (dlat * dlat + dlon * dlon))
            if nearest_before is not None:
                np.add.at(moved, idx, np.where(whole_before[cells[sure]] != idx, size, 0))
            rest = np.repeat(~sure, sizes)
            return lat[rest], lon[rest]

        for lat_all, lon_all in coordinates():
            for start in range(0, len(lat_all), block):
                lat = lat_all[start : start + block]
                lon = lon_all[start : start + block]
                idx, d2 = nearest(lat, lon)
                n += np.bincount(idx, minlength=k)
                s_lat += np.bincount(idx, weights=np.rint(lat * unit), minlength=k).astype(np.int64)
                s_lon += np.bincount(idx, weights=np.rint(lon * unit), minlength=k).astype(np.int64)
                sse += np.bincount(idx, weights=d2, minlength=k)
                if nearest_before is not None:
                    pidx, _ = nearest_before(lat, lon)
                    moved += np.bincount(idx, weights=(pidx != idx), minlength=k).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(zones), pa.array(n), pa.array(s_lat), pa.array(s_lon), pa.array(sse), pa.array(moved)],
            names=["zone", "n", "sum_lat", "sum_lon", "sse", "moved"],
        )

    def label(lat_name, lon_name, out_name):
        def fn(batches):
            for batch in batches:
                lat_all, lon_all = column(batch, lat_name), column(batch, lon_name)
                out = np.zeros(len(lat_all), dtype=np.int64)
                valid = ~(np.isnan(lat_all) | np.isnan(lon_all))
                for start in range(0, len(lat_all), block):
                    lat = lat_all[start : start + block]
                    lon = lon_all[start : start + block]
                    idx, _ = nearest(lat, lon)
                    out[start : start + block] = zones[idx]
                mask = None if valid.all() else ~valid
                yield pa.RecordBatch.from_arrays(
                    list(batch.columns) + [pa.array(out, mask=mask)],
                    names=list(batch.schema.names) + [out_name],
                )

        return fn

    return partials, label


def assign_zones(df: DataFrame, centroids: Centroids, lat: str = "lat", lon: str = "lon", name: str = "zone") -> DataFrame:
    """Add the zone of the nearest centroid (lowest zone on ties) to every row.

    One Arrow-batched pass with the centroids shipped in the task closure: no
    join and no shuffle. A row with a null coordinate gets a null zone.
    """
    _, label = _kernels(centroids)
    schema = T.StructType(df.schema.fields + [T.StructField(name, T.LongType())])
    return df.mapInArrow(label(lat, lon, name), schema)


def attach_zones(trips: DataFrame, assignments: DataFrame, key: str = "trip_id") -> DataFrame:
    """Join stored zone assignments (key, zone) to trips by key.

    For assignments computed earlier and kept as a table; labelling trips
    from centroids needs no join (:func:`assign_zones`). Both sides are large,
    so this is a shuffle join on the key, which is unique in the assignments.
    """
    return trips.join(assignments.select(key, "zone"), key, "inner")


# Coordinates are summed as whole multiples of this part of a degree (about a
# tenth of a millimetre), so sums are exact and no order of rows, partitions or
# resumed rounds can change a centroid.
DEGREE_UNITS = 1 << 30


# Columns of packed points, each value an array: the coordinates of many points in the
# order of their cells, and of every cell its number, its points, the sums of their
# coordinates in ``DEGREE_UNITS`` and that of their squared distances to their mean.
PACKED = ["lats", "lons", "cells", "sizes", "cell_lats", "cell_lons", "spreads"]
_TYPES = [np.float64, np.float64, np.int32, np.int64, np.int64, np.int64, np.float64]


def _points(df: DataFrame) -> DataFrame:
    return df.select("lat", "lon").where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def grid_lines(points: DataFrame) -> Lines:
    """Lines of a grid whose rows and columns hold about as many points each.

    They come from about every 32nd place, and only decide how fast a round is.
    """
    shares = [i / _CELLS for i in range(_CELLS + 1)]
    some = _points(points).where("xxhash64(lat, lon) % 32 = 0 AND abs(lat) < 1e6 AND abs(lon) < 1e6")
    row = some.agg(*[F.percentile_approx(c, shares).alias(c) for c in ("lat", "lon")]).first()
    return tuple(np.unique(np.array(row[c] or [], np.float64)) for c in ("lat", "lon"))


def _sorted_into_cells(lat: np.ndarray, lon: np.ndarray, lines: Lines) -> list[np.ndarray]:
    """The values of one row of ``PACKED`` columns."""
    cell = np.searchsorted(lines[0], lat, "right") * (len(lines[1]) + 1) + np.searchsorted(lines[1], lon, "right")
    order = np.argsort(cell, kind="stable")
    lat, lon, cell = lat[order], lon[order], cell[order]
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    sizes = np.diff(starts, append=len(cell))
    sums = [np.add.reduceat(np.rint(x * DEGREE_UNITS).astype(np.int64), starts) for x in (lat, lon)]
    apart = [x - np.repeat(s / DEGREE_UNITS / sizes, sizes) for x, s in zip((lat, lon), sums, strict=True)]
    spreads = np.add.reduceat(apart[0] ** 2 + apart[1] ** 2, starts)
    return [x.astype(t, copy=False) for x, t in zip((lat, lon, cell[starts], sizes, *sums, spreads), _TYPES, strict=True)]


def packed_points(points: DataFrame, lines: Lines = NO_LINES) -> DataFrame:
    """The points of ``points`` (``lat``, ``lon``) with very many of them in each row, sorted into the cells between ``lines``.

    Rounds read these without turning every point into a row again, which takes
    longer than finding its zone.
    """

    def pack(batches):
        waiting, rows = [], 0

        def packed():
            lat, lon = (np.concatenate([w[i] for w in waiting]) for i in range(2))
            values = _sorted_into_cells(lat, lon, lines)
            return pa.RecordBatch.from_arrays([pa.array([v.tobytes()], pa.binary()) for v in values], PACKED)

        for batch in batches:
            if batch.num_rows:
                waiting.append([batch.column(i).to_numpy(zero_copy_only=False).astype(np.float64) for i in range(2)])
                rows += batch.num_rows
            if rows >= _SORTED:
                yield packed()
                waiting, rows = [], 0
        if waiting:
            yield packed()

    return _points(points).mapInArrow(pack, ", ".join(f"{c} binary" for c in PACKED))


def lloyd_partials(
    points: DataFrame, centroids: Centroids, previous: Centroids | None = None, lines: Lines = NO_LINES
) -> DataFrame:
    """Per-zone sums for one assignment pass: zone, n, sum_lat, sum_lon, sse, moved.

    One row per zone and partition; coordinate sums are in ``DEGREE_UNITS``; ``sse`` sums squared distances to the
    nearest centroid; ``moved`` counts points whose nearest zone under
    ``previous`` differs (0 without it). Rows with a null coordinate are not
    points and are skipped. ``points`` may be packed between ``lines`` (:func:`packed_points`).
    """
    pts = points if points.columns == PACKED else _points(points)
    partials, _ = _kernels(centroids, previous, lines)
    return pts.mapInArrow(partials, PARTIALS_SCHEMA)


def merged_partials(
    points: DataFrame, centroids: Centroids, previous: Centroids | None = None, lines: Lines = NO_LINES
) -> list:
    """The ``k`` per-zone sums of one pass: zone, n, sum_lat, sum_lon, sse, moved.

    Every partition sends ``k`` rows, which are merged by zone in Spark, so the
    driver receives ``k`` rows whatever the size of the feed.
    """
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    rows = (
        lloyd_partials(points, centroids, previous, lines)
        .groupBy("zone")
        .agg(F.sum("n").alias("n"), exact("sum_lat"), exact("sum_lon"), F.sum("sse").alias("sse"), F.sum("moved").alias("moved"))
        .collect()
    )
    degrees = lambda x: int(x) / DEGREE_UNITS
    return sorted(
        (int(r["zone"]), int(r["n"]), degrees(r["sum_lat"]), degrees(r["sum_lon"]), float(r["sse"]), int(r["moved"]))
        for r in rows
    )


@dataclass
class RoundStats:
    """What one assignment pass saw: points per zone, objective and moves."""

    counts: dict[int, int]
    sums: dict[int, tuple[float, float]]
    objective: float
    moved: int | None


def _run_pass(points: DataFrame, centroids: Centroids, previous: Centroids | None, lines: Lines = NO_LINES) -> RoundStats:
    rows = merged_partials(points, centroids, previous, lines)
    counts = {z: n for z, n, _, _, _, _ in rows}
    sums = {z: (a, o) for z, _, a, o, _, _ in rows}
    objective = float(sum(e for _, _, _, _, e, _ in rows))
    moved = int(sum(m for *_, m in rows)) if previous is not None else None
    return RoundStats(counts, sums, objective, moved)


def _moved_centroids(centroids: Centroids, stats: RoundStats) -> Centroids:
    out = []
    for z, lat, lon in centroids:
        n = stats.counts.get(z, 0)
        if n > 0:
            s_lat, s_lon = stats.sums[z]
            out.append((z, s_lat / n, s_lon / n))
        else:
            out.append((z, lat, lon))
    return out


def kmeans_step(points: DataFrame, centroids: Centroids) -> tuple[Centroids, dict[int, int]]:
    """One Lloyd round: new centroids and the points each zone received."""
    stats = _run_pass(points, centroids, None)
    return _moved_centroids(centroids, stats), stats.counts


@dataclass
class KMeansFit:
    """Result of a zone fit: final centroids, rounds run and per-round history."""

    centroids: Centroids
    rounds_run: int
    n_points: dict[int, int] = field(default_factory=dict)
    history: list[tuple[int, float, int, int | None]] = field(default_factory=list)
    shifts: list[tuple[int, float, float]] = field(default_factory=list)

    def frame(self, spark: SparkSession) -> DataFrame:
        """zone, lat, lon, n_points as a DataFrame."""
        rows = [(z, a, o, int(self.n_points.get(z, 0))) for z, a, o in self.centroids]
        schema = "zone bigint, lat double, lon double, n_points bigint"
        return spark.createDataFrame(rows, schema)


class RoundStore:
    """Records the centroids after each round under one folder, for resuming.

    Each round is an appended Parquet partition ``round=R``; a round counts as
    recorded only when all its ``k`` zones are present, so a write cut short
    by a crash is ignored and that round is simply run again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def last(self, k: int) -> tuple[int, Centroids] | None:
        df = read_if_present(self.spark, self.path, "round int, zone bigint, lat double, lon double")
        if df is None:
            return None
        done = df.groupBy("round").agg(F.count_distinct("zone").alias("z")).where(F.col("z") == k)
        best = done.agg(F.max("round").alias("r")).first()
        if best is None or best["r"] is None:
            return None
        r = int(best["r"])
        rows = df.where(F.col("round") == r).dropDuplicates(["zone"]).orderBy("zone").collect()
        return r, [(int(x["zone"]), float(x["lat"]), float(x["lon"])) for x in rows]

    def record(self, round_no: int, centroids: Centroids) -> None:
        rows = [(int(round_no), z, a, o) for z, a, o in centroids]
        df = self.spark.createDataFrame(rows, "round int, zone bigint, lat double, lon double")
        df.coalesce(1).write.mode("append").partitionBy("round").parquet(self.path)


def fit_kmeans(
    points: DataFrame,
    seeds: Centroids,
    rounds: int = 30,
    until_fixed_point: bool = False,
    track_history: bool = False,
    store: RoundStore | None = None,
    stop_after: int | None = None,
    count_final: bool = True,
) -> KMeansFit:
    """Run Lloyd rounds from ``seeds`` over ``points`` (columns lat, lon).

    * ``rounds`` exact number of rounds (or the cap with ``until_fixed_point``).
    * ``until_fixed_point`` stop after the first round that moves no centroid.
    * ``track_history`` record objective, empty zones and moved points for the
      seeds and after every round (one extra distance evaluation per point).
    * ``store`` record centroids after each round and resume after the last
      recorded one; a finished round is never run again.
    * ``stop_after`` stop once that many rounds are recorded (an interruption,
      for resuming later); the fit returned is then partial.
    * ``count_final`` one more pass to count points per final centroid.

    The packed points are cached for the loop and released afterwards. Stopping at an exact fixed point cannot change the result: a
    round that leaves every centroid as it was repeats forever.
    """
    spark = points.sparkSession
    k = len(seeds)
    lines = grid_lines(points)
    # A round is short, so a few tasks per core are enough. More points in a part also share more cells.
    cached = packed_points(points.coalesce(3 * spark.sparkContext.defaultParallelism), lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        current: Centroids = list(seeds)
        previous: Centroids | None = None
        start = 0
        if store is not None:
            found = store.last(k)
            if found is not None:
                start, current = found
        history: list[tuple[int, float, int, int | None]] = []
        shifts: list[tuple[int, float, float]] = []
        rounds_run = start
        for r in range(start, rounds):
            if stop_after is not None and r >= stop_after:
                return KMeansFit(current, rounds_run)
            stats = _run_pass(cached, current, previous if track_history else None, lines)
            if track_history:
                empty = k - sum(1 for z, _, _ in current if stats.counts.get(z, 0) > 0)
                history.append((r, stats.objective, empty, stats.moved))
            moved = _moved_centroids(current, stats)
            if track_history:
                d = [math.hypot(a1 - a0, o1 - o0) for (_, a0, o0), (_, a1, o1) in zip(current, moved)]
                shifts.append((r + 1, max(d), sum(d) / len(d)))
            rounds_run = r + 1
            if store is not None:
                store.record(rounds_run, moved)
            unchanged = moved == current
            previous, current = current, moved
            if until_fixed_point and unchanged:
                break
        fit = KMeansFit(current, rounds_run)
        if count_final or track_history:
            stats = _run_pass(cached, current, previous if track_history else None, lines)
            fit.n_points = stats.counts
            if track_history:
                empty = k - sum(1 for z, _, _ in current if stats.counts.get(z, 0) > 0)
                history.append((rounds_run, stats.objective, empty, stats.moved))
        fit.history = history
        fit.shifts = shifts
        return fit
    finally:
        cached.unpersist()


def history_frame(spark: SparkSession, fit: KMeansFit) -> DataFrame:
    """round, objective, empty_zones, moved (null for the seeds) as a DataFrame."""
    rows = [(int(r), float(o), int(e), (None if m is None else int(m))) for r, o, e, m in fit.history]
    rows = [(r, o, e, (None if r == 0 else m)) for r, o, e, m in rows]
    return spark.createDataFrame(rows, "round int, objective double, empty_zones int, moved bigint")


def convergence_frame(spark: SparkSession, fit: KMeansFit) -> DataFrame:
    """Per round: objective after it, largest and mean centroid shift in it, points moved."""
    hist = {r: (o, m) for r, o, _, m in fit.history}
    rows = [
        (int(r), float(hist[r][0]), float(mx), float(mean), None if hist[r][1] is None else int(hist[r][1]))
        for r, mx, mean in fit.shifts
        if r in hist
    ]
    schema = "round int, objective double, max_shift double, mean_shift double, moved bigint"
    return spark.createDataFrame(rows, schema)


def zone_means(zoned: DataFrame, zone: str = "zone") -> DataFrame:
    """zone, n_trips, mean_lat, mean_lon over the rows of each zone that has any."""
    return zoned.groupBy(zone).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg("lat").alias("mean_lat"),
        F.avg("lon").alias("mean_lon"),
    )


def first_k_seeds(points: DataFrame, k: int = 80, order_by: str = "trip_id") -> Centroids:
    """Seed list for :func:`fit_kmeans` from the first ``k`` points by key."""
    return collect_centroids(seed_first_k(points, k, order_by))


def seeds_list(seeds: DataFrame | Sequence[tuple[int, float, float]]) -> Centroids:
    """Accept a seed table or a list and return the (zone, lat, lon) list."""
    if isinstance(seeds, DataFrame):
        return collect_centroids(seeds)
    return [(int(z), float(a), float(o)) for z, a, o in seeds]
