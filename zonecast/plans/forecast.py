"""Hourly demand of every zone, a week ahead."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonecast.functions.time import epoch_seconds, from_epoch_seconds, parse_trip_time
from zonecast.operators.features import demand_features
from zonecast.plans.common import K_ZONES, ROUNDS, build_zone_model, kept
from zonecast.sources.tables import read_table

log = logging.getLogger(__name__)

WEEK = 168
# Weeks of its own history that outweigh what a zone's size alone suggests for an hour.
PRIOR_WEEKS = 3.0


def _hour_number(moment: datetime) -> int:
    return int((moment - datetime(1970, 1, 1)).total_seconds()) // 3600


def seasonal_forecast(trips: DataFrame, k: int, first: int, start: int, prior_weeks: float = PRIOR_WEEKS) -> DataFrame:
    """Pickups of zones 1 to ``k`` in each hour of the week from ``start``: actual, a week before, and forecast.

    ``trips`` has ``zone`` and ``hour``; hours are numbered from 1970 on. History
    begins with the hour ``first``, at least a week before ``start``. The forecast is
    the zone's mean in the same hour of earlier weeks, drawn towards its share of
    all pickups in that hour: a few weeks say little about a quiet zone. Hours
    without trips count 0. The trips are counted in one pass; all that follows has
    ``k`` times 168 rows.
    """
    if start - first < WEEK:
        raise ValueError("a forecast needs a week of history at least")
    spark = trips.sparkSession
    hour = F.col("hour")
    target = F.lit(start) + F.pmod(hour - start, F.lit(WEEK))
    count = lambda condition: F.count(F.when(condition, 1))
    counts = (
        trips.where(hour.between(first, start + WEEK - 1))
        .withColumn("target", target)
        .groupBy("zone", "target")
        .agg(
            count(hour == F.col("target")).alias("n_trips"),
            count(hour == F.col("target") - WEEK).alias("last_week"),
            count(hour < start).alias("past"),
        )
    )
    grid = spark.range(1, k + 1).withColumnRenamed("id", "zone").crossJoin(spark.range(start, start + WEEK).withColumnRenamed("id", "target"))
    cells = grid.join(counts, ["zone", "target"], "left").fillna(0)
    weeks = F.floor((F.col("target") - first) / WEEK)
    total = lambda *keys: F.sum("past").over(Window.partitionBy(*keys))
    share = F.coalesce(F.try_divide(total("zone"), total()), F.lit(0.0))
    expected = total("target") / weeks * share
    forecast = (F.col("past") + prior_weeks * expected) / (weeks + prior_weeks)
    return cells.select("zone", from_epoch_seconds(F.col("target") * 3600).alias("hour_start"), "n_trips", "last_week", forecast.alias("forecast"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Mean squared error of the forecast, and of naming last week's pickups again."""
    error = lambda c: F.avg((F.col(c) - F.col("n_trips")) * (F.col(c) - F.col("n_trips")))
    return forecast.agg(error("forecast").alias("forecast_error"), error("last_week").alias("last_week_error"))


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    history_from: datetime = datetime(2025, 6, 1),
    week_from: datetime = datetime(2025, 6, 24),
    k: int = K_ZONES,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Forecast the pickups of every zone for each hour of a week, beside what came and what came a week before.

    Logs the mean squared error of both.
    """
    hour = F.floor(epoch_seconds(parse_trip_time("lpep_pickup_datetime")) / 3600).cast("long")
    records = read_table(spark, data_dir, "trip_records").withColumn("hour", hour)
    m = build_zone_model(kept(spark, demand_features(records, keep=("hour",))), k, rounds)
    found = kept(spark, seasonal_forecast(m.zoned, m.k, _hour_number(history_from), _hour_number(week_from)))
    log.info("Mean squared errors: %s", forecast_errors(found).first().asDict())
    return found


def zone_demand_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the hourly forecast was off, against naming last week's pickups again."""
    return forecast_errors(zone_demand_forecast(spark, data_dir))
