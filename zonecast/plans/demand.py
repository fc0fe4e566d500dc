"""Demand-zone jobs: zone fits, zone counts, naive Bayes scores and rankings.

Every job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame; ``data_dir`` holds the Parquet tables (``trip_records.parquet``,
``demand_requests.parquet``, ...). Trips are the usable rows of the feed: a
parsed pickup time, both pickup coordinates, one row per trip_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonecast.functions.time import normalize_weekday
from zonecast.operators import bayes, kmeans, seeding
from zonecast.operators.features import demand_features
from zonecast.plans.common import (
    ALPHA,
    K_ZONES,
    ROUNDS,
    build_zone_model,
    usable_trips,
    zone_model,
)
from zonecast.sources.sinks import write_partitioned
from zonecast.sources.stored import files_version, read_if_present
from zonecast.sources.tables import read_table
from zonecast.sources.workspace import fingerprint, table_path, work_path


# ---------------------------------------------------------------- zone fitting


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable trips for one-pass jobs (no cache, no fixed partitioning)."""
    return demand_features(read_table(spark, data_dir, "trip_records"))


def seed_first_k(spark: SparkSession, data_dir: str, k: int = K_ZONES) -> DataFrame:
    """The k-means seeds: points of the k trips with the smallest trip ids, as zones 1..k."""
    return kmeans.seed_first_k(_features(spark, data_dir), k)


def seed_random(spark: SparkSession, data_dir: str, k: int = K_ZONES, seed: int = 42) -> DataFrame:
    """k seeds drawn as a seeded random sample of whole pickup points."""
    return kmeans.seed_random(_features(spark, data_dir), k, seed)


def seed_spread(spark: SparkSession, data_dir: str, k: int = K_ZONES, seed: int = 42) -> DataFrame:
    """k well-spread seeds at different pickup points, so that the zone fit wastes none and ends with tighter zones."""
    seeds = seeding.spread_seeds(usable_trips(spark, data_dir), k, seed)
    rows = [(zone, *s) for zone, s in enumerate(seeds, start=1)]
    return spark.createDataFrame(rows, "zone bigint, trip_id bigint, lat double, lon double")


def assign_zones(spark: SparkSession, data_dir: str, k: int = K_ZONES) -> DataFrame:
    """Every usable trip labelled with its nearest seed centroid, before any round."""
    trips = usable_trips(spark, data_dir)
    seeds = kmeans.first_k_seeds(trips, k)
    return kmeans.assign_zones(trips.select("trip_id", "lat", "lon"), seeds).select("trip_id", "zone")


def kmeans_step(spark: SparkSession, data_dir: str, k: int = K_ZONES) -> DataFrame:
    """One Lloyd round from the first-k seeds: zone, lat, lon, n_points."""
    trips = usable_trips(spark, data_dir)
    seeds = kmeans.first_k_seeds(trips, k)
    moved, counts = kmeans.kmeans_step(trips, seeds)
    return kmeans.KMeansFit(moved, 1, counts).frame(spark)


def fit_zones(spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """Zones by k-means with first-k seeds and exactly ``rounds`` rounds.

    Columns: zone, lat, lon, n_points (points nearest to the final centroid).
    """
    trips = usable_trips(spark, data_dir)
    seeds = kmeans.first_k_seeds(trips, k)
    return kmeans.fit_kmeans(trips, seeds, rounds=rounds).frame(spark)


def zone_fit_store(spark: SparkSession, data_dir: str, k: int, rounds: int, run: str | None = None) -> kmeans.RoundStore:
    """Where a resumable zone fit of this feed records its rounds."""
    source = table_path(data_dir, "trip_records")
    key = fingerprint(source, files_version(spark, source), k, rounds, run)
    return kmeans.RoundStore(spark, work_path(spark, "zone_fits", key))


def fit_zones_resumable(
    spark: SparkSession,
    data_dir: str,
    k: int = K_ZONES,
    rounds: int = ROUNDS,
    stop_after: int | None = None,
    run: str | None = None,
) -> DataFrame:
    """``fit_zones`` that records centroids after every round and resumes.

    Started again while a record exists, the fit continues after the last
    recorded round; after the last round it runs none. ``stop_after`` ends a
    run early (as an interruption would) and returns the partial centroids.
    """
    trips = usable_trips(spark, data_dir)
    seeds = kmeans.first_k_seeds(trips, k)
    store = zone_fit_store(spark, data_dir, k, rounds, run)
    fit = kmeans.fit_kmeans(trips, seeds, rounds=rounds, store=store, stop_after=stop_after)
    if stop_after is not None and fit.rounds_run < rounds:
        counts = kmeans.kmeans_step(trips, fit.centroids)[1]
        fit.n_points = counts
    return fit.frame(spark)


def fit_zones_to_fixed_point(spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """Zones fitted until a round moves no centroid, at most ``rounds`` rounds.

    Columns: zone, lat, lon, rounds_run.
    """
    trips = usable_trips(spark, data_dir)
    seeds = kmeans.first_k_seeds(trips, k)
    fit = kmeans.fit_kmeans(trips, seeds, rounds=rounds, until_fixed_point=True, count_final=False)
    return kmeans.centroids_frame(spark, fit.centroids).withColumn("rounds_run", F.lit(fit.rounds_run).cast("int"))


def kmeans_objective_history(spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """Objective, empty zones and moved points for the seeds and after each round."""
    trips = usable_trips(spark, data_dir)
    seeds = kmeans.first_k_seeds(trips, k)
    fit = kmeans.fit_kmeans(trips, seeds, rounds=rounds, track_history=True)
    return kmeans.history_frame(spark, fit)


def zone_fit_convergence_report(spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """How far centroids still move in each round, next to the objective after it.

    One row per round 1..rounds: objective (sum of squared distances to the
    nearest centroid after the round), max_shift and mean_shift (centroid
    movement in degrees during the round) and moved (points that changed
    zone). Small late shifts mean more rounds would barely change the zones.
    """
    trips = usable_trips(spark, data_dir)
    seeds = kmeans.first_k_seeds(trips, k)
    fit = kmeans.fit_kmeans(trips, seeds, rounds=rounds, track_history=True)
    return kmeans.convergence_frame(spark, fit)


def demand_requests_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand requests per channel and asked slot: how many can be answered and how many are rejected.

    Uses the same usability rule as the request answers (slot 1..12 and a
    full weekday name after trimming and ignoring case); a null slot forms
    its own group. Needs no zone model.
    """
    requests = read_table(spark, data_dir, "demand_requests")
    ok = answerable()
    return requests.groupBy("channel", F.col("slot").cast("int").alias("slot")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum(ok.cast("long")).alias("n_answered"),
        F.sum((~ok).cast("long")).alias("n_rejected"),
    )


def sampled_fit_zones(
    spark: SparkSession,
    data_dir: str,
    k: int = K_ZONES,
    rounds: int = ROUNDS,
    fraction: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Zones fitted on a seeded sample of trips; n_points counts all trips.

    The sample keeps a trip when a hash of (seed, trip_id) falls below
    ``fraction``, so it does not depend on partitioning and a trip's copies
    are kept or dropped together. Seeds are the first k sampled trips. Every
    trip is then labelled with the fitted centroids, so the counts are whole.
    """
    trips = usable_trips(spark, data_dir)
    h = F.abs(F.xxhash64(F.lit(int(seed)), F.col("trip_id")) % F.lit(1_000_000)) / F.lit(1_000_000.0)
    sample = trips.where(h < F.lit(float(fraction)))
    seeds = kmeans.first_k_seeds(sample, k)
    fit = kmeans.fit_kmeans(sample, seeds, rounds=rounds, count_final=False)
    counts = kmeans.merged_partials(trips, fit.centroids)
    fit.n_points = {z: n for z, n, *_ in counts}
    return fit.frame(spark)


# ---------------------------------------------------------------- zoned trips


def zoned_trips(spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """Every usable trip with the zone of its nearest final centroid."""
    return zone_model(spark, data_dir, k, rounds).zoned


def zone_centroids(spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """zone, n_trips, mean_lat, mean_lon for each zone that has trips."""
    return kmeans.zone_means(zone_model(spark, data_dir, k, rounds).zoned)


def distinct_zones(spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """The zones that label at least one trip."""
    m = zone_model(spark, data_dir, k, rounds)
    return m.counts.select("zone").distinct()


def zone_counts(spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """Trips per zone 1..k, empty zones included with 0."""
    m = zone_model(spark, data_dir, k, rounds)
    return bayes.zone_counts(m.counts, m.k)


def zone_feature_counts(spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """Trips per (zone, slot) and per (zone, weekday): zone, feature, value, n."""
    return bayes.zone_feature_counts(zone_model(spark, data_dir, k, rounds).counts)


def zone_slot_weekday_counts(spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """Trips per (zone, slot, weekday) and their share of the zone's trips."""
    counts = zone_model(spark, data_dir, k, rounds).counts
    per_zone = F.sum("n").over(_zone_window())
    return counts.select(
        "zone",
        F.col("slot").cast("int").alias("slot"),
        "weekday",
        F.col("n").cast("bigint").alias("n_trips"),
        (F.col("n") / per_zone).alias("share_of_zone"),
    )


def _zone_window():
    return Window.partitionBy("zone")


def vocabulary_sizes(spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """n_trips, n_slots, n_weekdays among the trips the zone model counts.

    The sizes do not depend on the zones, so no zone fit is needed: the trips
    are reduced to their distinct (slot, weekday) cells and counted.
    """
    cells = _features(spark, data_dir).groupBy("slot", "weekday").agg(F.count(F.lit(1)).alias("n"))
    return bayes.vocabulary_sizes(cells)


def zone_priors(spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """prior = n(z) / N for zones 1..k; no smoothing."""
    m = zone_model(spark, data_dir, k, rounds)
    return bayes.zone_priors(m.counts, m.k)


def smoothed_likelihoods(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA, k: int = K_ZONES, rounds: int = ROUNDS
) -> DataFrame:
    """Smoothed P(slot | zone) and P(weekday | zone) for every zone and seen value."""
    m = zone_model(spark, data_dir, k, rounds)
    return bayes.smoothed_likelihoods(m.counts, m.k, alpha)


def score_zones(spark: SparkSession, data_dir: str, alpha: float = ALPHA, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """Naive Bayes demand score of every zone for all 84 (slot, weekday) requests."""
    m = zone_model(spark, data_dir, k, rounds)
    return bayes.score_zones(m.counts, m.k, alpha)


def best_zones(spark: SparkSession, data_dir: str, alpha: float = ALPHA, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """Per request, every zone tied for the highest score (ascending) and that score."""
    return bayes.best_zones(score_zones(spark, data_dir, alpha, k, rounds))


def top_zones(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA, top_k: int = 3, k: int = K_ZONES, rounds: int = ROUNDS
) -> DataFrame:
    """Per request, the ``top_k`` highest-scoring zones, best first."""
    ranked = bayes.top_zones(score_zones(spark, data_dir, alpha, k, rounds), k=top_k)
    return ranked.select("slot", "weekday", F.col("rank").cast("int").alias("rank"), "zone", "score")


def trips_in_zone(spark: SparkSession, data_dir: str, zone: int = 1, slot: int = 10, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """The zoned trips of one zone in one slot, selected with bound parameters."""
    m = zone_model(spark, data_dir, k, rounds)
    # The DataFrames are passed in, so no session-wide view name is taken; zone
    # and slot are bound as typed parameters, never spliced into the text. Only
    # trips of the slot are labelled with their zone.
    in_slot = spark.sql("SELECT * FROM {trips} WHERE slot = :slot", args={"slot": int(slot)}, trips=m.trips)
    zoned = kmeans.assign_zones(in_slot, m.centroids)
    return spark.sql("SELECT * FROM {zoned_trips} WHERE zone = :zone", args={"zone": int(zone)}, zoned_trips=zoned)


def demand_hotspots(
    spark: SparkSession,
    data_dir: str,
    slot: int = 10,
    weekday: str = "Friday",
    alpha: float = ALPHA,
    k: int = K_ZONES,
    rounds: int = ROUNDS,
    top_k: int = 3,
) -> DataFrame:
    """Zones ranked by demand for one slot and weekday.

    Rows: the ``top_k`` best zones and every zone tied for the best score,
    with rank, zone, score, n_trips (trips in the zone) and best.
    """
    m = zone_model(spark, data_dir, k, rounds)
    marg = bayes.marginals_from_counts(m.counts)
    scores = bayes.score_zones(marg, m.k, alpha).where(
        (F.col("slot") == F.lit(int(slot))) & (F.col("weekday") == F.lit(weekday))
    )
    ranked = bayes.hotspots(scores.select("zone", "score"), top_k)
    n_z = F.broadcast(marg.n_z)  # one row per zone
    return ranked.join(n_z, "zone", "left").select(
        "rank",
        "zone",
        "score",
        F.coalesce("n_z", F.lit(0)).cast("bigint").alias("n_trips"),
        "best",
    )


def answerable() -> Column:
    """Whether a request names a slot from 1 to 12 and a weekday."""
    return F.coalesce(F.col("slot").between(1, 12), F.lit(False)) & normalize_weekday("weekday").isNotNull()


def usable_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split requests into usable ones (slot 1..12, a weekday name) and rejects.

    The weekday is normalised (white space trimmed, case ignored); a request
    is rejected when its slot is missing or out of range or its weekday is not
    a full English weekday name. Returns (usable, rejected request_ids); the
    usable ones also have the columns named in ``keep``.
    """
    usable = requests.where(answerable()).select(
        "request_id",
        F.col("slot").cast("int").alias("slot"),
        normalize_weekday("weekday").alias("weekday"),
        *keep,
    )
    return usable, requests.where(~answerable()).select("request_id")


def answer_requests(requests: DataFrame, top: DataFrame) -> DataFrame:
    """Join usable requests to the per-(slot, weekday) top zones.

    ``top`` has at most 84 x top_k rows, so it is broadcast and the requests
    are never shuffled.
    """
    return requests.join(F.broadcast(top), ["slot", "weekday"], "inner").select(
        "request_id", F.col("rank").cast("int").alias("rank"), "zone", "score", "best"
    )


def demand_hotspots_for_requests(
    spark: SparkSession,
    data_dir: str,
    alpha: float = ALPHA,
    k: int = K_ZONES,
    rounds: int = ROUNDS,
    top_k: int = 3,
) -> DataFrame:
    """Answer every demand request with its top zones from one fitted model.

    Unusable requests get no rows; their ids are written to a rejects table
    under the work folder (``requests_rejected``).
    """
    m = zone_model(spark, data_dir, k, rounds)
    top = bayes.top_zones(bayes.score_zones(m.counts, m.k, alpha), k=top_k)
    usable, rejected = usable_requests(read_table(spark, data_dir, "demand_requests"))
    rejected.write.mode("overwrite").parquet(work_path(spark, "requests_rejected", fingerprint(data_dir)))
    return answer_requests(usable, top)


def demand_heatmap(spark: SparkSession, data_dir: str, alpha: float = ALPHA, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """For every (slot, weekday): best zone, its centroid, score, cell trips and share."""
    m = zone_model(spark, data_dir, k, rounds)
    all_scores = bayes.score_zones(m.counts, m.k, alpha)
    best = bayes.predicted_zone(bayes.best_zones(all_scores))
    scores = all_scores.withColumnRenamed("zone", "predicted")
    # Centroids (k rows), cell totals (84 rows) and the cube (k x 84 rows) are bounded by the model.
    cent = F.broadcast(kmeans.centroids_frame(spark, m.centroids).withColumnRenamed("zone", "predicted"))
    cells = F.broadcast(m.counts.groupBy("slot", "weekday").agg(F.sum("n").alias("cell_trips")))
    in_zone = F.broadcast(
        m.counts.select(F.col("zone").alias("predicted"), "slot", "weekday", F.col("n").alias("zone_trips"))
    )
    out = (
        best.select("slot", "weekday", "predicted")
        .join(scores, ["slot", "weekday", "predicted"], "left")
        .join(cent, "predicted", "left")
        .join(cells, ["slot", "weekday"], "left")
        .join(in_zone, ["predicted", "slot", "weekday"], "left")
    )
    cell = F.coalesce("cell_trips", F.lit(0)).cast("bigint")
    return out.select(
        F.col("slot").cast("int").alias("slot"),
        "weekday",
        F.col("predicted").alias("zone"),
        "lat",
        "lon",
        "score",
        cell.alias("cell_trips"),
        F.when(cell > 0, F.coalesce("zone_trips", F.lit(0)) / cell).alias("zone_share"),
    )


def busiest_zone_log(
    spark: SparkSession,
    data_dir: str,
    weekday: str = "Friday",
    hours: float = 18.5,
    alpha: float = ALPHA,
    k: int = K_ZONES,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Single busiest zone for a weekday and exact fractional hour, log-space variant."""
    return bayes.busiest_zone_log(zone_model(spark, data_dir, k, rounds).zoned, weekday, hours, alpha)


def zone_surcharge_mix(spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """Mix of surcharge labels among each zone's trips (null label its own group).

    The label is carried with the demand features, so labelling trips with
    zones needs no join back to the feed.
    """
    trips = usable_trips(spark, data_dir, keep=("improvement_surcharge",))
    m = build_zone_model(trips, k, rounds)
    mix = m.zoned.groupBy("zone", F.col("improvement_surcharge").alias("surcharge")).agg(
        F.count(F.lit(1)).alias("n_trips")
    )
    return mix.select(
        "zone",
        "surcharge",
        "n_trips",
        (F.col("n_trips") / F.sum("n_trips").over(_zone_window())).alias("share_of_zone"),
    )


def zone_trip_flows(spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """Trips from each pickup zone to each dropoff zone, to see where the demand of a zone leads.

    Zones are fitted on pickups; a dropoff belongs to the nearest one, and
    trips without a dropoff point form a group with a null dropoff_zone.
    """
    ends = ("dropoff_latitude", "dropoff_longitude")
    m = build_zone_model(usable_trips(spark, data_dir, keep=ends), k, rounds)
    both = kmeans.assign_zones(m.zoned.withColumnRenamed("zone", "pickup_zone"), m.centroids, *ends, name="dropoff_zone")
    flows = both.groupBy("pickup_zone", "dropoff_zone").agg(F.count(F.lit(1)).alias("n_trips"))
    # At most k + 1 rows per pickup zone.
    of_zone = F.sum("n_trips").over(Window.partitionBy("pickup_zone"))
    return flows.withColumn("share_of_pickups", F.col("n_trips") / of_zone)


def zone_taxi_balance(spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """Dropoffs against pickups per zone, slot and weekday: where free taxis pile up or run short.

    Each side counts the trips that are usable for it, in the slot and weekday
    of its own time.
    """
    m = zone_model(spark, data_dir, k, rounds)
    raw = read_table(spark, data_dir, "trip_records").select(
        "trip_id",
        F.col("lpep_dropoff_datetime").alias("lpep_pickup_datetime"),
        F.col("dropoff_longitude").alias("pickup_longitude"),
        F.col("dropoff_latitude").alias("pickup_latitude"),
    )
    # A dropoff is usable by the same rules as a pickup.
    dropoffs = demand_features(raw).select("lat", "lon", "slot", "weekday")
    ended = bayes.demand_counts(kmeans.assign_zones(dropoffs, m.centroids)).withColumnRenamed("n", "n_dropoffs")
    both = m.counts.withColumnRenamed("n", "n_pickups").join(ended, ["zone", "slot", "weekday"], "full")
    n = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return both.select(
        "zone",
        F.col("slot").cast("int").alias("slot"),
        "weekday",
        n("n_pickups").alias("n_pickups"),
        n("n_dropoffs").alias("n_dropoffs"),
        (n("n_dropoffs") - n("n_pickups")).alias("net"),
    )


# ---------------------------------------------------------------- stored model

MODEL_COUNTS = "zone bigint, feature string, value string, n bigint"


def demand_model_path(spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS) -> str:
    """Folder of the stored demand model of a feed (``centroids/`` and ``counts/``)."""
    source = table_path(data_dir, "trip_records")
    return work_path(spark, "demand_models", fingerprint(source, files_version(spark, source), k, rounds))


def model_table(counts: DataFrame, k: int) -> DataFrame:
    """The demand model as one table (zone, feature, value, n) from its count cube.

    Feature 'zone' (value '') holds n(z) for every zone 1..k, empty ones too;
    'slot' and 'weekday' rows hold the per-zone counts that occur.
    """
    zones = bayes.zone_counts(counts, k).select(
        "zone", F.lit("zone").alias("feature"), F.lit("").alias("value"), F.col("n_trips").alias("n")
    )
    return zones.unionByName(bayes.zone_feature_counts(counts))


def demand_model_tables(
    spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS, path: str | None = None
) -> DataFrame:
    """Fit once and store the demand model: centroid table and count table.

    Later requests are answered from the stored tables without refitting
    zones or rescanning trips. Returns the stored count table.
    """
    path = path or demand_model_path(spark, data_dir, k, rounds)
    m = zone_model(spark, data_dir, k, rounds)
    kmeans.centroids_frame(spark, m.centroids).coalesce(1).write.mode("overwrite").parquet(f"{path}/centroids")
    model_table(m.counts, m.k).coalesce(1).write.mode("overwrite").parquet(f"{path}/counts")
    return spark.read.parquet(f"{path}/counts")


def load_demand_model(
    spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS, path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """(centroids, counts) of the stored model, building and storing it if absent.

    ``path`` names a stored model to use as it is; by default it is the one of
    the feed's present files, so a feed that changed gets a new model. Only a
    missing model is built; a model that cannot be read raises.
    """
    path = path or demand_model_path(spark, data_dir, k, rounds)
    # The counts are written last.
    counts = read_if_present(spark, f"{path}/counts", MODEL_COUNTS)
    if counts is None or counts.isEmpty():
        counts = demand_model_tables(spark, data_dir, k, rounds, path)
    return spark.read.parquet(f"{path}/centroids"), counts


def top_zones_from_model(counts: DataFrame, k: int, alpha: float = ALPHA, top_k: int = 3) -> DataFrame:
    """Per-(slot, weekday) top zones computed from a stored count table."""
    return bayes.top_zones(bayes.score_zones(bayes.marginals_from_table(counts), k, alpha), k=top_k)


# ---------------------------------------------------------------- feed-level demand


def slot_weekday_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable trips per (slot, weekday) cell and their share of all trips."""
    cells = _features(spark, data_dir).groupBy("slot", "weekday").agg(F.count(F.lit(1)).alias("n_trips"))
    # At most 84 cells: the global window runs in one task over a bounded table.
    total = F.sum("n_trips").over(Window.partitionBy())
    return cells.select(F.col("slot").cast("int").alias("slot"), "weekday", "n_trips", (F.col("n_trips") / total).alias("share"))


def write_demand_features(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the usable trips as a table partitioned by weekday and slot; read it back.

    Writing again replaces the table. ``path`` defaults to a folder under
    the shared work folder.
    """
    trips = demand_features(read_table(spark, data_dir, "trip_records"))
    out = path or work_path(spark, "demand_features", fingerprint(data_dir.rstrip("/")))
    write_partitioned(trips, out, ["weekday", "slot"])
    back = spark.read.parquet(out)
    return back.select("trip_id", "lon", "lat", "hours", "weekday", F.col("slot").cast("int").alias("slot"))
