"""Rides under way: how many taxis they keep busy, and which of them could share one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonecast.functions.geometry import planar_distance
from zonecast.functions.time import epoch_seconds, from_epoch_seconds, parse_trip_time
from zonecast.operators.features import one_per_trip
from zonecast.sources.tables import read_table

HOUR = 3600
# A cell is this many times as wide as trips may lie apart.
CELL_REACHES = 4


def busiest_moments(rides: DataFrame) -> DataFrame:
    """``hour``, ``peak_trips`` and ``peak_at`` of every clock hour with a ride; all times in epoch seconds.

    ``rides`` has ``begin`` and ``end``, the first second after the ride. Each hour
    is counted on its own: a ride that began earlier enters it at its first second.
    Changes are summed per second before they are put in order, so an hour has at
    most 3600 rows however many rides it saw.
    """
    first = F.floor(F.col("begin") / HOUR) * HOUR
    inside = rides.select("begin", "end", F.explode(F.sequence(first, F.col("end") - 1, F.lit(HOUR))).alias("hour"))
    enters = F.struct(F.greatest("begin", "hour").alias("at"), F.lit(1).alias("change"))
    leaves = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    changes = inside.select("hour", F.inline(F.array(enters, leaves))).where(F.col("at") < F.col("hour") + HOUR)
    changes = changes.groupBy("hour", "at").agg(F.sum("change").alias("change"))
    under_way = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    # The earliest moment wins among equals.
    peak = F.max(F.struct(F.col("n"), (-F.col("at")).alias("before")))
    found = changes.withColumn("n", under_way).groupBy("hour").agg(peak.alias("peak"))
    return found.select("hour", F.col("peak.n").alias("peak_trips"), (-F.col("peak.before")).alias("peak_at"))


def taxis_needed_by_hour(spark: SparkSession, data_dir: str, longest_hours: int = 24) -> DataFrame:
    """The most trips under way at one moment of each hour, the number of taxis that demand kept busy.

    Trips without both times, that end before they begin or that take longer than
    ``longest_hours`` are meter errors and left out.
    """
    times = [parse_trip_time(f"lpep_{c}_datetime").alias(c) for c in ("pickup", "dropoff")]
    # Rows are deduplicated before the times are used, so that each text is parsed once.
    rides = one_per_trip(read_table(spark, data_dir, "trip_records").select("trip_id", *times))
    begin, end = (epoch_seconds(c).cast("long") for c in ("pickup", "dropoff"))
    length = F.col("end") - F.col("begin")
    rides = rides.select(begin.alias("begin"), end.alias("end")).where((length > 0) & (length <= longest_hours * HOUR))
    return busiest_moments(rides).select(
        from_epoch_seconds("hour").alias("hour_start"), "peak_trips", from_epoch_seconds("peak_at").alias("peak_at")
    )


def _cell(value: Column, reach: float) -> Column:
    return F.floor(value / (CELL_REACHES * reach))


def count_partners(trips: DataFrame, seconds: int, pickup_degrees: float, dropoff_degrees: float) -> DataFrame:
    """``trip_id`` and ``n_partners``: the other trips that begin and end near each trip at about its time.

    ``trips`` has one row per ``trip_id`` with ``at`` in seconds and the points
    ``lat``, ``lon``, ``to_lat`` and ``to_lon``. Every trip lies in one cell of a grid
    over time and both points, and meets the trips of all cells that it reaches
    into, eight on average. Pairs are counted where they are found; a crowded cell
    is split by the adaptive skew join.
    """
    reaches = {
        "at": seconds,
        "lat": pickup_degrees,
        "lon": pickup_degrees,
        "to_lat": dropoff_degrees,
        "to_lon": dropoff_degrees,
    }
    cells = [f"{c}_cell" for c in reaches]
    placed = trips.select("trip_id", *reaches, *[_cell(F.col(c), r).alias(f"{c}_cell") for c, r in reaches.items()])
    reaching = trips.select(F.col("trip_id").alias("of"), *[F.col(c).alias(f"of_{c}") for c in reaches])
    for c, r in reaches.items():
        # A little further than the reach, so that rounding loses no pair on a border.
        low, high = (_cell(F.col(f"of_{c}") + side * 1.001 * r, r) for side in (-1, 1))
        reaching = reaching.withColumn(f"{c}_cell", F.explode(F.sequence(low, high)))
    near = (
        (F.abs(F.col("at") - F.col("of_at")) <= seconds)
        & (planar_distance("lat", "lon", F.col("of_lat"), F.col("of_lon")) <= pickup_degrees)
        & (planar_distance("to_lat", "to_lon", F.col("of_to_lat"), F.col("of_to_lon")) <= dropoff_degrees)
    )
    # Every trip finds itself too, so trips without partners stay in the result.
    found = reaching.join(placed, cells).where(near).groupBy("of").agg((F.count("*") - 1).alias("n_partners"))
    return found.select(F.col("of").alias("trip_id"), "n_partners")


def shareable_trips(
    spark: SparkSession, data_dir: str, minutes: int = 10, pickup_degrees: float = 0.005, dropoff_degrees: float = 0.01
) -> DataFrame:
    """For every trip the number of others that could have shared its taxi, to judge whether shared rides would pay.

    Trips without a pickup time or a coordinate, and those with a point at exactly
    (0, 0), are left out.
    """
    trips = read_table(spark, data_dir, "trip_records").select(
        "trip_id",
        parse_trip_time("lpep_pickup_datetime").alias("pickup"),
        F.col("pickup_latitude").alias("lat"),
        F.col("pickup_longitude").alias("lon"),
        F.col("dropoff_latitude").alias("to_lat"),
        F.col("dropoff_longitude").alias("to_lon"),
    )
    placed = "(lat != 0 OR lon != 0) AND (to_lat != 0 OR to_lon != 0)"
    trips = one_per_trip(trips.dropna(subset=["lat", "lon", "to_lat", "to_lon"]).where(placed)).where("pickup IS NOT NULL")
    trips = trips.withColumn("at", epoch_seconds("pickup").cast("long"))
    return count_partners(trips, minutes * 60, pickup_degrees, dropoff_degrees)
