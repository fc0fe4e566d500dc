"""Places where pickups crowd together, found by density instead of a fixed number of zones.

Comparing every trip with all trips around it would cost the square of the
density. Here a fine grid decides most of it. For two of its cells the distance of
any two points is known to be within reach, known to be beyond it, or open:

- Counts of cells bound how many trips are near any point of a cell. Points are
  compared only where these bounds leave open whether a trip is core, and only
  with those in cells at about the reach's distance. The grid is finer for more
  points, so both become a smaller part of them.
- Wider cells, still narrower than the reach, hold core trips of one cluster each,
  and clusters are chains of such cells. Points are compared only with chains that
  the cells leave open.

Both work in square tiles of the map with all that may be near their points.
Trips at one point are one row throughout.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.plans.common import kept, usable_trips

# Wide cells in a reach, and reaches in a tile.
WIDE = 4
TILE = 4
# Points around a tile that are compared in one task; of more, each task takes a share.
MOST_POINTS = 1 << 21
# Distances that are computed at once.
_BLOCK = 1 << 20


def fineness(points: int) -> int:
    """Fine cells in a reach, a multiple of ``WIDE``, for a number of different points."""
    return WIDE * min(max(round(points ** (1 / 3) / 16), 2), 32)


def _offsets() -> list[tuple[int, int, bool]]:
    """Steps to all wide cells that may hold a point within reach, and whether all their points are."""
    steps = range(-WIDE - 1, WIDE + 2)
    least = lambda dx, dy: math.hypot(max(abs(dx) - 1, 0), max(abs(dy) - 1, 0))
    most = lambda dx, dy: math.hypot(abs(dx) + 1, abs(dy) + 1)
    return [(dx, dy, most(dx, dy) < WIDE) for dx in steps for dy in steps if least(dx, dy) <= WIDE]


def _spans(fine: int, side: int) -> tuple[list, list, list]:
    """Runs of cells around a cell of a tile whose rows have ``side`` cells.

    Those that may hold a point within reach, those that are within reach as a whole, and the rest of the first.
    """
    maybe, sure, open_ = [], [], []
    for dx in range(-fine - 1, fine + 2):
        row = dx * side
        far = max(d for d in range(fine + 2) if d < 2 or math.hypot(max(abs(dx) - 1, 0), d - 1) <= fine)
        whole = [d for d in range(fine) if math.hypot(abs(dx) + 1, d + 1) < fine]
        maybe.append((row - far, row + far + 1))
        if whole:
            sure.append((row - whole[-1], row + whole[-1] + 1))
            open_ += [(row - far, row - whole[-1]), (row + whole[-1] + 1, row + far + 1)]
        else:
            open_.append(maybe[-1])
    return maybe, sure, open_


def _kernels(reach: float, fine: int, enough: int):
    """Worker-side functions for one tile: bounds of its cells, and trips near its points."""
    margin, width, block = fine + 1, TILE * fine, _BLOCK
    side = width + 2 * margin
    maybe, sure, open_ = _spans(fine, side)
    spans = np.array(open_)

    def numbered(key, table):
        """The cells of the rows, numbered row by row in the tile and its margin."""
        x, y = (table[c].to_numpy() - k.as_py() * width + margin for c, k in zip("xy", key))
        return x * side + y

    def before(cells, n=None):
        """For every cell the sum of ``n`` in all cells before it."""
        return np.concatenate([[0], np.cumsum(np.bincount(cells, n, side * side)).astype(np.int64)])

    def near(sums, cells):
        """The least and the most that can be near a point of each cell."""
        return [sum((sums[cells + b] - sums[cells + a] for a, b in s), np.zeros(len(cells), np.int64)) for s in (sure, maybe)]

    def bound(key, table):
        cells = numbered(key, table)
        own = np.logical_and.reduce([(c >= margin) & (c < margin + width) for c in np.divmod(cells, side)])
        least, most = near(before(cells, table["n"].to_numpy()), cells[own])
        found = table.select(["x", "y"]).filter(pa.array(own)).append_column("sure", pa.array(least >= enough))
        return found.filter(pa.array(most >= enough))

    def count(key, table):
        cells, asks = numbered(key, table), table["n"].is_null().to_numpy()
        lat, lon = table["lat"].to_numpy(), table["lon"].to_numpy()
        order = np.argsort(np.where(asks, side * side, 0) + cells, kind="stable")
        order, askers = np.split(order, [len(cells) - asks.sum()])
        n = table["n"].fill_null(0).to_numpy()[order]
        other_lat, other_lon, starts = lat[order], lon[order], before(cells[order])
        lat, lon = lat[askers], lon[askers]
        places, first = np.unique(cells[askers], return_index=True)
        ends = np.append(first, len(askers))
        least, most = near(before(cells[order], n), places)
        found = np.repeat(least, np.diff(ends))
        for i in np.flatnonzero((least < enough) & (most > least)):
            begin, end = starts[places[i] + spans].T
            sizes = end - begin
            some = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            some_lat, some_lon, some_n = other_lat[some], other_lon[some], n[some].astype(np.float64)
            step = max(block // len(some), 1)
            for at in range(ends[i], ends[i + 1], step):
                part = slice(at, min(at + step, ends[i + 1]))
                dlat, dlon = lat[part, None] - some_lat, lon[part, None] - some_lon
                found[part] += ((np.sqrt(dlat * dlat + dlon * dlon) <= reach) @ some_n).astype(np.int64)
        about = pa.array(np.full(len(found), key[2].as_py(), np.int64))
        return pa.table({"lat": lat, "lon": lon, "about": about, "near": found})

    return bound, count


def _in_tiles(cells: DataFrame, fine: int) -> DataFrame:
    """Every row of ``cells`` once for each tile that it lies in or around."""
    tiles = lambda c: F.array_distinct(F.array(*[_tile(F.col(c) + d, fine) for d in (-fine - 1, fine + 1)]))
    return cells.withColumn("tile_x", F.explode(tiles("x"))).withColumn("tile_y", F.explode(tiles("y")))


def _tile(place: Column, fine: int) -> Column:
    return F.floor(place / (TILE * fine))


def _wide(points: DataFrame, fine: int) -> DataFrame:
    """``points`` with their wide cell ``wide_x``, ``wide_y``."""
    return points.withColumns({f"wide_{c}": F.floor(F.col(c) / (fine // WIDE)) for c in "xy"})


def near_trips(asking: DataFrame, others: DataFrame, reach: float, fine: int, enough: int) -> DataFrame:
    """``lat``, ``lon``, ``about`` of ``asking`` and ``near``: the trips of ``others`` with the same ``about`` within reach.

    Both have these columns and the fine cell ``x``, ``y``, ``others`` also the
    trips ``n``. Counting may end at ``enough`` trips.
    """
    group = ["tile_x", "tile_y", "about"]
    asking, others = asking.select("lat", "lon", "x", "y", "about"), others.select("lat", "lon", "x", "y", "about", "n")
    asking = asking.withColumns({"tile_x": _tile(F.col("x"), fine), "tile_y": _tile(F.col("y"), fine)})
    around = _in_tiles(others, fine).join(F.broadcast(asking.select(group).distinct()), group)
    shares = around.groupBy(group).agg(F.ceil(F.count("*") / MOST_POINTS).alias("shares"))
    columns = ["lat", "lon", "x", "y", *group]
    dealt = around.join(F.broadcast(shares), group).select(*columns, "n", F.expr("pmod(xxhash64(lat, lon), shares)").alias("share"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share")
    asked = asking.join(F.broadcast(shares), group).select(*columns, F.lit(None).cast("long").alias("n"), every)
    _, count = _kernels(reach, fine, enough)
    counted = dealt.unionByName(asked).groupBy(*group, "share").applyInArrow(count, "lat double, lon double, about long, near long")
    return counted.groupBy("lat", "lon", "about").agg(F.sum("near").alias("near"))


def core_points(points: DataFrame, reach: float, fine: int, enough: int) -> DataFrame:
    """``points`` with ``core``: whether at least ``enough`` trips are near.

    ``points`` has ``lat``, ``lon``, its number of trips ``n`` and its fine cell ``x``, ``y``.
    """
    cells = _in_tiles(points.groupBy("x", "y").agg(F.sum("n").alias("n")), fine)
    # A trip is around four tiles at most, so few tiles have enough trips, however many trips there are.
    crowded = cells.groupBy("tile_x", "tile_y").agg(F.sum("n").alias("all")).where(F.col("all") >= enough).drop("all")
    bound, _ = _kernels(reach, fine, enough)
    bounds = cells.join(F.broadcast(crowded), ["tile_x", "tile_y"]).groupBy("tile_x", "tile_y").applyInArrow(bound, "x long, y long, sure boolean")
    bounded = kept(points.sparkSession, points.join(bounds, ["x", "y"], "left").withColumn("about", F.lit(0).cast("long")))
    counted = near_trips(bounded.where("NOT sure"), bounded, reach, fine, enough).drop("about")
    core = F.coalesce(F.col("sure") | (F.col("near") >= enough), F.lit(False))
    return bounded.join(counted, ["lat", "lon"], "left").select(*points.columns, core.alias("core"))


class _Chains:
    """Groups joined to clusters; a cluster goes by its smallest trip id."""

    def __init__(self, firsts: dict) -> None:
        self.first = firsts
        self.above = {cell: cell for cell in firsts}

    def top(self, cell):
        while self.above[cell] != cell:
            self.above[cell] = cell = self.above[self.above[cell]]
        return cell

    def join(self, a, b) -> None:
        a, b = sorted((self.top(a), self.top(b)), key=self.first.__getitem__)
        self.above[b] = a

    def cluster(self, cell) -> int:
        return self.first[self.top(cell)]


def _table(spark: SparkSession, rows: list[tuple], *columns: str) -> DataFrame:
    """A small table of whole numbers."""
    return spark.createDataFrame(pa.table({c: pa.array([r[i] for r in rows], pa.int64()) for i, c in enumerate(columns)}))


def cell_chains(core: DataFrame) -> DataFrame:
    """``wide_x``, ``wide_y`` and ``chain`` of every wide cell with a core point; all points of neighbours in a chain are near.

    However many trips there are, such cells are few: core points further than two
    reaches apart share no trip near them, so with two thousandths each there are
    500 of them at most, and all others lie around these, in some 300 cells each.
    That is why the cells are joined in one place.
    """
    rows = core.groupBy("wide_x", "wide_y").agg(F.min("first").alias("first")).collect()
    chains = _Chains({(r["wide_x"], r["wide_y"]): r["first"] for r in rows})
    ahead = [(dx, dy) for dx, dy, sure in _offsets() if sure and (dx, dy) > (0, 0)]
    for x, y in chains.first:
        for dx, dy in ahead:
            if (x + dx, y + dy) in chains.first:
                chains.join((x, y), (x + dx, y + dy))
    return _table(core.sparkSession, [(*c, chains.cluster(c)) for c in chains.first], "wide_x", "wide_y", "chain")


def point_clusters(marked: DataFrame, reach: float, fine: int) -> DataFrame:
    """``lat``, ``lon``, ``core`` and ``cluster`` of all points of ``marked``, which has the columns of :func:`core_points`."""
    spark, place = marked.sparkSession, ["wide_x", "wide_y"]
    marked = _wide(marked, fine)
    chains = cell_chains(marked.where("core"))
    core = marked.where("core").join(F.broadcast(chains), place)
    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(s).alias("sure")) for dx, dy, s in _offsets()])
    around = chains.select("*", F.inline(steps)).groupBy((F.col("wide_x") + F.col("dx")).alias("wide_x"), (F.col("wide_y") + F.col("dy")).alias("wide_y"), "chain")
    around = around.agg(F.bool_or("sure").alias("sure")).withColumnRenamed("chain", "about")
    reached = marked.join(F.broadcast(around), place)
    near = near_trips(reached.where("NOT sure"), core.withColumnRenamed("chain", "about"), reach, fine, 1)
    near = kept(spark, near.where("near > 0").drop("near"))
    # Chains with core points near each other are one cluster.
    clusters = _Chains({r["chain"]: r["chain"] for r in chains.select("chain").distinct().collect()})
    for r in core.join(near, ["lat", "lon"]).select("chain", "about").distinct().collect():
        clusters.join(r["chain"], r["about"])
    named = _table(spark, [(c, clusters.cluster(c)) for c in clusters.first], "about", "cluster")
    touched = reached.where("sure").select("lat", "lon", "about").union(near).join(F.broadcast(named), "about")
    return marked.select("lat", "lon", "core").join(touched.groupBy("lat", "lon").agg(F.min("cluster").alias("cluster")), ["lat", "lon"], "left")


def density_clusters(trips: DataFrame, reach: float, per_mille: int) -> DataFrame:
    """``trip_id``, ``core`` and ``cluster`` of trips with ``trip_id``, ``lat`` and ``lon``.

    A trip is core if at least ``per_mille`` thousandths of all trips, itself
    included, begin within ``reach`` degrees. Core trips near each other share a
    cluster, named by its smallest core trip. Other trips take the smallest cluster
    with a core trip near them, or null.
    """
    spark = trips.sparkSession
    points = kept(spark, trips.groupBy("lat", "lon").agg(F.count("*").alias("n"), F.min("trip_id").alias("first")))
    size = points.agg(F.count("*").alias("points"), F.coalesce(F.sum("n"), F.lit(0)).alias("trips")).first()
    fine = fineness(size["points"])
    cell = lambda c: F.floor(F.col(c) * fine / reach).cast("long")
    enough = max(-(-per_mille * size["trips"] // 1000), 1)
    marked = kept(spark, core_points(points.withColumns({"x": cell("lat"), "y": cell("lon")}), reach, fine, enough))
    found = point_clusters(marked, reach, fine)
    return trips.select("trip_id", "lat", "lon").join(found, ["lat", "lon"]).select("trip_id", "core", "cluster")


def pickup_density_clusters(spark: SparkSession, data_dir: str, reach: float = 0.005, per_mille: int = 2) -> DataFrame:
    """The places where pickups crowd together, whatever their number and shape, with the trips of each."""
    return density_clusters(usable_trips(spark, data_dir), reach, per_mille)
