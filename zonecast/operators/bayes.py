"""Smoothed naive Bayes ranking of demand zones for (slot, weekday) requests.

With ``N`` trips, ``n(z)`` trips in zone ``z`` and vocabulary sizes ``V``
(distinct slots and weekdays seen among the trips)::

    score(z | s, w) = n(z)/N * (n(z,s) + a)/(n(z) + a*V_slot) * (n(z,w) + a)/(n(z) + a*V_weekday)

The prior is not smoothed and scores are not normalised; an empty zone scores
0; a value never seen counts 0 and does not enlarge ``V``; ``a`` must be > 0.
The three factors are multiplied in that order so ties between zones are
decided on reproducible doubles.

Execution: the trips are reduced once to a count cube with one row per
(zone, slot, weekday) that occurs. The cube has at most ``k * 12 * 7`` rows
whatever the number of trips, so every table derived from it (priors,
likelihoods, scores for all requests and smoothing values) is small and is
broadcast into joins. The cube's aggregation combines map-side, so a zone
holding a large share of all trips (a taxi stand) does not skew the shuffle.
Requests are scored on the fixed 12 x 7 grid of (slot, weekday), generated by
``explode`` rather than by joining tables, and then looked up by equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from zonecast.functions.time import WEEKDAY_NAMES

SLOTS = tuple(range(1, 13))
# The eight smoothing values of the holdout sweep.
SWEEP_ALPHAS = (0.001, 0.01, 0.2, 5.0, 10.0, 20.0, 30.0, 35.0)

# Weekday names in calendar order starting Monday, for listing requests.
REQUEST_WEEKDAYS = WEEKDAY_NAMES[1:] + WEEKDAY_NAMES[:1]


def demand_counts(zoned: DataFrame) -> DataFrame:
    """The count cube: zone, slot, weekday, n for every combination that occurs."""
    return zoned.groupBy("zone", "slot", "weekday").agg(F.count(F.lit(1)).alias("n"))


def vocabulary_sizes(counts: DataFrame) -> DataFrame:
    """One row: n_trips, n_slots, n_weekdays (distinct non-null values seen)."""
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_trips"),
        F.count_distinct("slot").cast("bigint").alias("n_slots"),
        F.count_distinct("weekday").cast("bigint").alias("n_weekdays"),
    )


def _stats(counts: DataFrame) -> tuple[int, int, int]:
    row = vocabulary_sizes(counts).first()
    return int(row["n_trips"]), int(row["n_slots"]), int(row["n_weekdays"])


def zone_ids(spark: SparkSession, k: int) -> DataFrame:
    """zone 1..k as bigint."""
    return spark.range(1, k + 1).select(F.col("id").alias("zone"))


def zone_counts(counts: DataFrame, k: int) -> DataFrame:
    """zone 1..k, n_trips (0 for an empty zone)."""
    per_zone = counts.groupBy("zone").agg(F.sum("n").alias("n_trips"))
    return (
        zone_ids(counts.sparkSession, k)
        .join(F.broadcast(per_zone), "zone", "left")
        .select("zone", F.coalesce("n_trips", F.lit(0)).cast("bigint").alias("n_trips"))
    )


def zone_feature_counts(counts: DataFrame) -> DataFrame:
    """zone, feature ('slot' or 'weekday'), value as text, n; only combinations that occur."""
    by_slot = counts.groupBy("zone", "slot").agg(F.sum("n").alias("n")).select(
        "zone", F.lit("slot").alias("feature"), F.col("slot").cast("string").alias("value"), "n"
    )
    by_weekday = counts.groupBy("zone", "weekday").agg(F.sum("n").alias("n")).select(
        "zone", F.lit("weekday").alias("feature"), F.col("weekday").alias("value"), "n"
    )
    return by_slot.unionByName(by_weekday).select(
        "zone", "feature", "value", F.col("n").cast("bigint").alias("n")
    )


def zone_priors(counts: DataFrame, k: int) -> DataFrame:
    """zone 1..k, prior = n(z) / N; no smoothing, empty zones 0."""
    total, _, _ = _stats(counts)
    return zone_counts(counts, k).select(
        "zone", F.try_divide(F.col("n_trips"), F.lit(total)).cast("double").alias("prior")
    )


def _seen_values(counts: DataFrame) -> tuple[list[int], list[str]]:
    slots = sorted(int(r[0]) for r in counts.select("slot").distinct().collect() if r[0] is not None)
    days = sorted(str(r[0]) for r in counts.select("weekday").distinct().collect() if r[0] is not None)
    return slots, days


def smoothed_likelihoods(counts: DataFrame, k: int, alpha: float = 5.0) -> DataFrame:
    """zone 1..k x each seen value: (n(z, value) + a) / (n(z) + a * V_feature).

    Columns: zone, feature, value, likelihood. An empty zone gets 1 / V.
    """
    _check_alpha(alpha)
    slots, days = _seen_values(counts)
    zones = zone_counts(counts, k)
    fc = F.broadcast(zone_feature_counts(counts))
    a = F.lit(float(alpha))
    parts = []
    for feature, values in (("slot", [str(s) for s in slots]), ("weekday", days)):
        if not values:
            continue
        grid = zones.select(
            "zone", "n_trips", F.lit(feature).alias("feature"), F.explode(F.array(*[F.lit(v) for v in values])).alias("value")
        )
        v = F.lit(float(len(values)))
        parts.append(
            grid.join(fc, ["zone", "feature", "value"], "left").select(
                "zone",
                "feature",
                "value",
                ((F.coalesce("n", F.lit(0)) + a) / (F.col("n_trips") + a * v)).alias("likelihood"),
            )
        )
    if not parts:
        return counts.sparkSession.createDataFrame([], "zone bigint, feature string, value string, likelihood double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _check_alpha(alpha: float) -> None:
    if not alpha > 0:
        raise ValueError("smoothing alpha must be > 0")


def request_grid(spark: SparkSession) -> DataFrame:
    """All 84 (slot, weekday) requests."""
    return spark.range(1).select(
        F.explode(F.array(*[F.lit(s) for s in SLOTS])).alias("slot"),
    ).select(
        F.col("slot").cast("int").alias("slot"),
        F.explode(F.array(*[F.lit(d) for d in REQUEST_WEEKDAYS])).alias("weekday"),
    )


@dataclass
class Marginals:
    """The counts a naive Bayes score needs: n(z), n(z, slot), n(z, weekday).

    Three small tables (zone, n_z), (zone, slot, n_zs), (zone, weekday, n_zw),
    built from the count cube or from a stored model table.
    """

    n_z: DataFrame
    n_zs: DataFrame
    n_zw: DataFrame


def marginals_from_counts(counts: DataFrame) -> Marginals:
    """Marginal counts of a (zone, slot, weekday, n) cube."""
    return Marginals(
        counts.groupBy("zone").agg(F.sum("n").alias("n_z")),
        counts.groupBy("zone", "slot").agg(F.sum("n").alias("n_zs")),
        counts.groupBy("zone", "weekday").agg(F.sum("n").alias("n_zw")),
    )


def marginals_from_table(model: DataFrame) -> Marginals:
    """Marginal counts of a stored (zone, feature, value, n) model table."""
    return Marginals(
        model.where(F.col("feature") == "zone").select("zone", F.col("n").alias("n_z")),
        model.where(F.col("feature") == "slot").select(
            "zone", F.col("value").cast("int").alias("slot"), F.col("n").alias("n_zs")
        ),
        model.where(F.col("feature") == "weekday").select(
            "zone", F.col("value").alias("weekday"), F.col("n").alias("n_zw")
        ),
    )


def _marginal_stats(m: Marginals) -> tuple[int, int, int]:
    """N, V_slot and V_weekday in one job over the (small) marginal tables."""
    total = m.n_z.agg(F.coalesce(F.sum("n_z"), F.lit(0)).cast("bigint").alias("v")).select(F.lit("N").alias("k"), "v")
    v_slot = m.n_zs.where(F.col("n_zs") > 0).agg(F.count_distinct("slot").cast("bigint").alias("v")).select(
        F.lit("S").alias("k"), "v"
    )
    v_day = m.n_zw.where(F.col("n_zw") > 0).agg(F.count_distinct("weekday").cast("bigint").alias("v")).select(
        F.lit("W").alias("k"), "v"
    )
    got = {r["k"]: int(r["v"]) for r in total.unionByName(v_slot).unionByName(v_day).collect()}
    return got["N"], got["S"], got["W"]


def score_zones(
    counts: DataFrame | Marginals,
    k: int,
    alpha: float | Sequence[float] = 5.0,
) -> DataFrame:
    """Score every zone 1..k for all 84 (slot, weekday) requests.

    ``counts`` is the count cube or its :class:`Marginals`. ``alpha`` may be
    one value or several (a sweep); with several the result has an ``alpha``
    column. Columns: [alpha,] slot, weekday, zone, score.
    """
    sweep = not isinstance(alpha, (int, float))
    alphas = [float(a) for a in (alpha if sweep else [alpha])]
    for a in alphas:
        _check_alpha(a)
    m = counts if isinstance(counts, Marginals) else marginals_from_counts(counts)
    spark = m.n_z.sparkSession
    total, v_slot, v_weekday = _marginal_stats(m)

    # Each marginal has at most k x 12 rows, so broadcasting is bounded.
    n_z, n_zs, n_zw = F.broadcast(m.n_z), F.broadcast(m.n_zs), F.broadcast(m.n_zw)

    grid = zone_ids(spark, k).select(
        "zone",
        F.explode(F.array(*[F.lit(float(a)) for a in alphas])).alias("alpha"),
    ).select(
        "zone",
        "alpha",
        F.explode(F.array(*[F.lit(s) for s in SLOTS])).alias("slot"),
    ).select(
        "zone",
        "alpha",
        F.col("slot").cast("int").alias("slot"),
        F.explode(F.array(*[F.lit(d) for d in REQUEST_WEEKDAYS])).alias("weekday"),
    )
    joined = (
        grid.join(n_z, "zone", "left")
        .join(n_zs, ["zone", "slot"], "left")
        .join(n_zw, ["zone", "weekday"], "left")
    )
    nz = F.coalesce("n_z", F.lit(0)).cast("double")
    nzs = F.coalesce("n_zs", F.lit(0)).cast("double")
    nzw = F.coalesce("n_zw", F.lit(0)).cast("double")
    a = F.col("alpha")
    prior = F.try_divide(nz, F.lit(float(total)))
    lik_slot = (nzs + a) / (nz + a * F.lit(float(v_slot)))
    lik_weekday = (nzw + a) / (nz + a * F.lit(float(v_weekday)))
    score = prior * lik_slot * lik_weekday
    cols = (["alpha"] if sweep else []) + ["slot", "weekday", "zone"]
    return joined.select(*cols, score.alias("score"))


def best_zones(scores: DataFrame, by: Sequence[str] = ("slot", "weekday")) -> DataFrame:
    """Per request: best_zones (ascending) tied for the maximum score, and best_score.

    Ties are judged on the unrounded scores. Columns: <by>, best_zones, best_score.
    """
    by = list(by)
    w = Window.partitionBy(*by)
    top = scores.withColumn("_max", F.max("score").over(w)).where(F.col("score") == F.col("_max"))
    return top.groupBy(*by).agg(
        F.sort_array(F.collect_list("zone")).alias("best_zones"),
        F.max("score").alias("best_score"),
    )


def top_zones(scores: DataFrame, by: Sequence[str] = ("slot", "weekday"), k: int = 3) -> DataFrame:
    """The k best zones per request: <by>, rank, zone, score, best.

    rank orders by score descending then zone ascending; best marks zones whose
    score equals the request's maximum.
    """
    by = list(by)
    w = Window.partitionBy(*by).orderBy(F.col("score").desc(), F.col("zone").asc())
    ranked = scores.select(
        *by,
        F.row_number().over(w).alias("rank"),
        "zone",
        "score",
        (F.col("score") == F.max("score").over(Window.partitionBy(*by))).alias("best"),
    )
    return ranked.where(F.col("rank") <= k)


def hotspots(scores: DataFrame, top_k: int = 3) -> DataFrame:
    """Zones ranked within one request: rank, zone, score, best; rows with rank <= top_k or best."""
    # One request's k rows: the window without partitions runs over a table bounded by k.
    w = Window.orderBy(F.col("score").desc(), F.col("zone").asc())
    ranked = scores.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "zone",
        "score",
        (F.col("score") == F.max("score").over(Window.partitionBy())).alias("best"),
    )
    return ranked.where((F.col("rank") <= top_k) | F.col("best"))


def predicted_zone(best: DataFrame) -> DataFrame:
    """The first (lowest) of the tied best zones as ``predicted``."""
    return best.withColumn("predicted", F.get(F.col("best_zones"), 0))


def busiest_zone_log(
    zoned: DataFrame,
    weekday: str,
    hours: float,
    alpha: float = 5.0,
) -> DataFrame:
    """Single busiest zone for a weekday and an exact fractional hour, in log space.

    Uses hours itself as the second feature: V_hours is the number of distinct
    hours values among the trips and n(z, hours) counts exact matches. Only
    zones with trips take part; the lowest zone wins ties. Columns: zone, log_score.
    """
    _check_alpha(alpha)
    # One pass labels and counts the trips; everything else follows from the cells.
    cells = zoned.groupBy("zone", "weekday", "hours").agg(F.count(F.lit(1)).alias("c"))
    cells = cells.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = cells.agg(F.sum("c").alias("N"), F.count_distinct("weekday").alias("vw"), F.count_distinct("hours").alias("vh"))
    per_zone = cells.groupBy("zone").agg(
        F.sum("c").alias("n"),
        F.sum(F.when(F.col("weekday") == F.lit(weekday), F.col("c")).otherwise(0)).alias("n_w"),
        F.sum(F.when(F.col("hours") == F.lit(float(hours)), F.col("c")).otherwise(0)).alias("n_h"),
    )
    found, zones = sizes.first(), per_zone.collect()
    cells.unpersist()
    total, vw, vh = int(found["N"] or 0), float(found["vw"]), float(found["vh"])
    a = F.lit(float(alpha))
    # One row per zone.
    per_zone = zoned.sparkSession.createDataFrame(zones, per_zone.schema)
    log_score = (
        F.ln(F.col("n") / F.lit(float(total)))
        + F.ln((F.col("n_w") + a) / (F.col("n") + a * F.lit(vw)))
        + F.ln((F.col("n_h") + a) / (F.col("n") + a * F.lit(vh)))
    )
    scored = per_zone.select("zone", log_score.alias("log_score"))
    return scored.orderBy(F.col("log_score").desc(), F.col("zone").asc()).limit(1)
