"""Feed jobs: typed trips, time features, deduplication, cleaning and monitoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.storagelevel import StorageLevel

from zonecast.functions.time import epoch_seconds, parse_trip_time
from zonecast.operators import features as feat
from zonecast.operators import sketches
from zonecast.plans.common import K_ZONES, ROUNDS, zone_model
from zonecast.sources.tables import read_table
from zonecast.sources.workspace import fingerprint, work_path

FEED = "trip_records"
# Labels the surcharge model knows, in class order.
LISTED_SURCHARGES = (0.3, 0.0, -0.3)


def canonical_trips(spark: SparkSession, data_dir: str, table: str = FEED) -> DataFrame:
    """trip_id, pickup_ts, lon, lat, surcharge for every row, copies included."""
    return feat.canonical_trips(read_table(spark, data_dir, table))


def drop_missing_pickups(spark: SparkSession, data_dir: str, table: str = FEED) -> DataFrame:
    """Canonical rows that have a pickup time."""
    return feat.drop_missing_pickups(canonical_trips(spark, data_dir, table))


def split_pickup_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """trip_id, date_part, time_part of the raw pickup text."""
    return feat.split_pickup_text(read_table(spark, data_dir, FEED))


def pickup_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """trip_id, pickup_date, weekday, hours, slot for every row (null when unparsed)."""
    return feat.pickup_time_features(canonical_trips(spark, data_dir))


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand model's input: trip_id, lon, lat, hours, weekday, slot per usable trip."""
    return feat.demand_features(read_table(spark, data_dir, FEED))


def with_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """trip_id and a unique, pinned 64-bit row_id for every raw row."""
    return feat.with_row_id(read_table(spark, data_dir, FEED).select("trip_id"))


def dedupe_trip_copies(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the feed with one row per trip_id (all columns) and read it back."""
    raw = read_table(spark, data_dir, FEED)
    path = output or work_path(spark, "trips_deduplicated", fingerprint(data_dir.rstrip("/")))
    feat.one_per_trip(raw).write.mode("overwrite").parquet(path)
    return spark.read.schema(raw.schema).parquet(path)


def load_trip_records(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Read the feed with declared types, keep one copy per trip, quarantine the unusable.

    Writes ``clean/`` (trip_id, pickup_ts, lon, lat, surcharge) and
    ``quarantine/`` (trip_id, reason: 'bad_pickup_time' or
    'missing_coordinate'); every distinct trip_id lands in exactly one.
    Returns the clean table as written.
    """
    raw = read_table(spark, data_dir, FEED)
    # Deduplicate the fixed-width canonical columns (a hash aggregate), then
    # derive the quarantine reason from them.
    one = (
        feat.one_per_trip(feat.canonical_trips(raw))
        .withColumn(
            "reason",
            F.when(F.col("pickup_ts").isNull(), F.lit("bad_pickup_time")).when(
                F.col("lon").isNull() | F.col("lat").isNull(), F.lit("missing_coordinate")
            ),
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    base = output or work_path(spark, "trips_loaded", fingerprint(data_dir.rstrip("/")))
    try:
        one.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{base}/clean")
        one.where(F.col("reason").isNotNull()).select("trip_id", "reason").write.mode("overwrite").parquet(
            f"{base}/quarantine"
        )
    finally:
        one.unpersist()
    return spark.read.parquet(f"{base}/clean")


def trip_record_quality_report(
    spark: SparkSession,
    data_dir: str,
    span_start: dt.datetime = dt.datetime(2025, 6, 1),
    span_end: dt.datetime = dt.datetime(2025, 7, 1),
    late_after_minutes: int = 60,
) -> DataFrame:
    """Rows failing each defect check, and their share of all rows, in one pass."""
    raw = read_table(spark, data_dir, FEED)
    pickup = parse_trip_time("lpep_pickup_datetime")
    dropoff = parse_trip_time("lpep_dropoff_datetime")
    lon, lat, s = F.col("pickup_longitude"), F.col("pickup_latitude"), F.col("improvement_surcharge")
    # Wall-clock bounds as text, so no time zone is applied to them.
    start = F.lit(span_start.isoformat(sep=" ")).cast("timestamp_ntz")
    end = F.lit(span_end.isoformat(sep=" ")).cast("timestamp_ntz")
    late = F.col("received_at") > dropoff + F.expr(f"INTERVAL {int(late_after_minutes)} MINUTES")
    checks = {
        "null_pickup": F.col("lpep_pickup_datetime").isNull(),
        "bad_pickup": F.col("lpep_pickup_datetime").isNotNull() & pickup.isNull(),
        "pickup_outside_span": pickup.isNotNull() & ((pickup < start) | (pickup >= end)),
        "null_coordinate": lon.isNull() | lat.isNull(),
        "zero_coordinate": (lon == F.lit(0.0)) & (lat == F.lit(0.0)),
        "null_surcharge": s.isNull(),
        "unlisted_surcharge": s.isNotNull() & ~s.isin(*[F.lit(v) for v in LISTED_SURCHARGES]),
        "late_arrival": F.coalesce(late, F.lit(False)),
    }
    agg = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("trip_id").alias("trips"),
        *[F.sum(F.coalesce(c, F.lit(False)).cast("long")).alias(n) for n, c in checks.items()],
    ).first()
    total = int(agg["rows"])
    counts = {"repeated_copy": total - int(agg["trips"])}
    counts.update({n: int(agg[n] or 0) for n in checks})
    out = [(n, c, (c / total) if total else None) for n, c in counts.items()]
    return spark.createDataFrame(out, "check_name string, n_rows bigint, share double")


def approx_distinct_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct pickup points among usable trips, and the trip count."""
    return sketches.approx_distinct_points(feat.demand_features(read_table(spark, data_dir, FEED)))


def approx_top_pickup_points(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Pickup points holding at least ``min_share`` of usable trips, with counts."""
    trips = feat.demand_features(read_table(spark, data_dir, FEED)).persist(StorageLevel.MEMORY_AND_DISK)
    return sketches.heavy_points(trips, min_share)


def approx_hours_quantiles_by_zone(spark: SparkSession, data_dir: str, k: int = K_ZONES, rounds: int = ROUNDS) -> DataFrame:
    """Per demand zone: n_trips, approximate median and 90th percentile of hours."""
    return sketches.hours_quantiles(zone_model(spark, data_dir, k, rounds).zoned)


def feed_outages(spark: SparkSession, data_dir: str, minutes: int = 60) -> DataFrame:
    """Periods of more than ``minutes`` in which a meter vendor sent no record, to tell a broken feed from low demand.

    ``silent_until`` is null where the vendor was still silent at the end of the
    feed. The first and last record of each clock hour say all there is to know
    about longer silences, so only these, a few per day, are put in order.
    """
    if minutes < 60:
        raise ValueError("silences are only seen between clock hours")
    records = read_table(spark, data_dir, "trip_records").select("vendor_id", "received_at")
    hours = records.groupBy("vendor_id", F.to_date("received_at"), F.hour("received_at")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    following = F.lead("first").over(Window.partitionBy("vendor_id").orderBy("first"))
    feed_end = F.max("last").over(Window.partitionBy())
    gaps = hours.select("vendor_id", F.col("last").alias("silent_from"), following.alias("silent_until"), feed_end.alias("feed_end"))
    silent = epoch_seconds(F.coalesce("silent_until", "feed_end")) - epoch_seconds("silent_from")
    found = gaps.withColumn("minutes", (silent * 1_000_000).cast("double") / 60e6).where(F.col("minutes") > minutes)
    return found.select("vendor_id", "silent_from", "silent_until", "minutes")
