"""Holdout evaluation of the demand-zone model and the ordered cuts it uses.

The feed is ordered by trip_id: the first 80 % of rows train the model, and
the next distinct rows, up to 2 % of the feed, form the holdout. The split is
made on raw rows before any row is dropped for a bad time or coordinate.
Zones are fitted on training trips only; a holdout trip's true zone is its
nearest training centroid. A holdout trip is predicted the lowest zone tied
for the best score of its (slot, weekday), with counts from training trips.

Accuracy needs no per-trip join: holdout trips are reduced to counts per
(zone, slot, weekday), and each smoothing value's predictions (84 rows) are
matched against those counts, so the sweep over smoothing values costs one
small join whatever the number of trips or values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators import bayes, kmeans, split
from zonecast.operators.features import demand_features
from zonecast.plans.common import ALPHA, K_ZONES, ROUNDS, ZoneModel, build_zone_model, kept
from zonecast.sources.tables import read_table

TRAIN_FRACTION = 0.8
HOLDOUT_FRACTION = 0.02

FIRST_N_COLUMNS = ("trip_id", "lpep_pickup_datetime", "pickup_longitude", "pickup_latitude", "improvement_surcharge")


@dataclass
class DemandEvaluation:
    """The model fitted on training trips and the holdout trips with true zones."""

    model: ZoneModel
    holdout: DataFrame
    split: split.HoldoutSplit


def prepare(
    spark: SparkSession,
    data_dir: str,
    k: int = K_ZONES,
    rounds: int = ROUNDS,
    train_fraction: float = TRAIN_FRACTION,
    holdout_fraction: float = HOLDOUT_FRACTION,
) -> DemandEvaluation:
    """Split the feed, fit zones on training trips and label the holdout trips."""
    raw = read_table(spark, data_dir, "trip_records")
    parts = split.holdout_split(raw, "trip_id", train_fraction, holdout_fraction)
    train = kept(spark, demand_features(parts.train))
    model = build_zone_model(train, k, rounds)
    hold = demand_features(parts.holdout)
    hold_zoned = kept(spark, kmeans.assign_zones(hold, model.centroids))
    return DemandEvaluation(model, hold_zoned, parts)


def predictions(ev: DemandEvaluation, alpha=ALPHA) -> DataFrame:
    """Per (slot, weekday) [and alpha]: best_zones and the predicted (lowest) zone."""
    scores = bayes.score_zones(ev.model.counts, ev.model.k, alpha)
    by = ["slot", "weekday"] if isinstance(alpha, (int, float)) else ["alpha", "slot", "weekday"]
    return bayes.predicted_zone(bayes.best_zones(scores, by))


def predict_zones(spark: SparkSession, data_dir: str, alpha: float = ALPHA, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """Every holdout trip with its true zone, the tied best zones and the prediction."""
    ev = prepare(spark, data_dir, k, rounds)
    pred = F.broadcast(predictions(ev, alpha))  # at most 84 rows
    return ev.holdout.join(pred, ["slot", "weekday"], "left").select(
        "trip_id", F.col("slot").cast("int").alias("slot"), "weekday", "zone", "best_zones", "predicted"
    )


def mark_correct(spark: SparkSession, data_dir: str, alpha: float = ALPHA, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """trip_id, correct: whether the holdout trip's first predicted zone is its zone."""
    pz = predict_zones(spark, data_dir, alpha, k, rounds)
    return pz.select("trip_id", F.coalesce(F.col("zone") == F.col("predicted"), F.lit(False)).alias("correct"))


def _accuracy(ev: DemandEvaluation, alphas) -> DataFrame:
    return sweep_alpha(ev.model.counts, ev.model.k, ev.holdout, alphas)


def sweep_alpha(train_counts: DataFrame, k: int, holdout: DataFrame, alphas=bayes.SWEEP_ALPHAS) -> DataFrame:
    """Holdout accuracy for each smoothing value, every value scored independently.

    ``train_counts`` is the training count cube (zone, slot, weekday, n) and
    ``holdout`` has each holdout trip's true zone, slot and weekday. Columns:
    alpha, n_holdout, n_correct, accuracy_pct. The holdout is reduced to
    counts per (zone, slot, weekday) and matched to 84 predictions per value,
    so the work does not grow with the number of values beyond 84 rows each.
    """
    cells = holdout.groupBy("zone", "slot", "weekday").agg(F.count(F.lit(1)).alias("n"))
    # Predictions: 84 rows per smoothing value; holdout cells: at most k x 84 rows.
    scores = bayes.score_zones(train_counts, k, list(alphas))
    best = bayes.predicted_zone(bayes.best_zones(scores, ["alpha", "slot", "weekday"]))
    pred = F.broadcast(best.select("alpha", "slot", "weekday", "predicted"))
    alpha_list = F.broadcast(train_counts.sparkSession.createDataFrame([(float(a),) for a in alphas], "alpha double"))
    per_alpha = (
        cells.join(pred, ["slot", "weekday"], "inner")
        .select("alpha", "n", (F.col("zone") == F.col("predicted")).alias("hit"))
        .groupBy("alpha")
        .agg(F.sum("n").alias("n_holdout"), F.sum(F.when(F.col("hit"), F.col("n")).otherwise(0)).alias("n_correct"))
    )
    total = holdout.count()
    out = alpha_list.join(per_alpha, "alpha", "left").select(
        "alpha",
        F.lit(total).cast("bigint").alias("n_holdout"),
        F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"),
    )
    return out.withColumn(
        "accuracy_pct", F.when(F.col("n_holdout") > 0, F.lit(100.0) * F.col("n_correct") / F.col("n_holdout"))
    )


def zone_accuracy(spark: SparkSession, data_dir: str, alpha: float = ALPHA, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """n_holdout, n_correct, accuracy_pct for one smoothing value."""
    ev = prepare(spark, data_dir, k, rounds)
    return _accuracy(ev, [alpha]).select("n_holdout", "n_correct", "accuracy_pct")


def evaluate_demand_model(
    spark: SparkSession,
    data_dir: str,
    alphas=bayes.SWEEP_ALPHAS,
    k: int = K_ZONES,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Holdout accuracy for each smoothing value: alpha, accuracy_pct, n_holdout."""
    ev = prepare(spark, data_dir, k, rounds)
    return _accuracy(ev, alphas).select("alpha", "accuracy_pct", "n_holdout")


def select_alpha(spark: SparkSession, data_dir: str, alphas=bayes.SWEEP_ALPHAS, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """The smoothing value with the best holdout accuracy (smallest on ties)."""
    sweep = evaluate_demand_model(spark, data_dir, alphas, k, rounds)
    return sweep.orderBy(F.col("accuracy_pct").desc_nulls_last(), F.col("alpha").asc()).limit(1).select(
        "alpha", "accuracy_pct"
    )


def zone_holdout(spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """Holdout trips per training zone: zone, n_points, mean_lat, mean_lon."""
    ev = prepare(spark, data_dir, k, rounds)
    return kmeans.zone_means(ev.holdout).withColumnRenamed("n_trips", "n_points")


def zone_centroid_drift(spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """Distance between each zone's holdout mean and its training centroid."""
    ev = prepare(spark, data_dir, k, rounds)
    means = kmeans.zone_means(ev.holdout)
    cent = F.broadcast(kmeans.centroids_frame(spark, ev.model.centroids))  # k rows
    d_lat = F.col("mean_lat") - F.col("lat")
    d_lon = F.col("mean_lon") - F.col("lon")
    return means.join(cent, "zone", "inner").select(
        "zone", F.col("n_trips").alias("n_points"), F.sqrt(d_lat * d_lat + d_lon * d_lon).alias("drift")
    )


# ---------------------------------------------------------------- ordered cuts


def first_n(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The n raw trip rows with the smallest trip_id, copies as separate rows."""
    raw = read_table(spark, data_dir, "trip_records").select(*FIRST_N_COLUMNS)
    return split.first_n(raw, n, "trip_id")


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    train_fraction: float = TRAIN_FRACTION,
    holdout_fraction: float = HOLDOUT_FRACTION,
) -> DataFrame:
    """trip_id and split ('train' or 'holdout') of every row of both parts."""
    raw = read_table(spark, data_dir, "trip_records")
    parts = split.holdout_split(raw, "trip_id", train_fraction, holdout_fraction)
    return parts.train.select("trip_id", F.lit("train").alias("split")).unionByName(
        parts.holdout.select("trip_id", F.lit("holdout").alias("split"))
    )


def except_rows(spark: SparkSession, data_dir: str, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """trip_id of each distinct raw row that equals no row of the training part.

    Every row below the training cut-off key is a training row, so only rows
    from the cut-off on take part in the whole-row comparison.
    """
    raw = read_table(spark, data_dir, "trip_records")
    parts = split.holdout_split(raw, "trip_id", train_fraction, 0.0)
    k = F.col("trip_id")
    t = F.lit(parts.train_cut.key)
    return split.except_rows(raw.where(k >= t), parts.train.where(k >= t)).select("trip_id")
