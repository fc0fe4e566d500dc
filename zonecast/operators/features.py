"""Trip features: canonical rows, demand-model input and surcharge-model input.

The raw feed carries copies of re-sent records (rows that share a trip_id are
equal in every column). Jobs that count trips keep one row per trip_id; the
deduplication runs after the row filter and column projection so the shuffle
moves only the few columns a model needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from zonecast.functions.time import (
    fractional_hour,
    parse_trip_time,
    split_datetime,
    time_slot,
    weekday_name,
)

DEMAND_COLUMNS = ("trip_id", "lon", "lat", "hours", "weekday", "slot")


def canonical_trips(raw: DataFrame) -> DataFrame:
    """Typed trip rows: trip_id, pickup_ts, lon, lat, surcharge; copies kept.

    ``pickup_ts`` is the parsed pickup text (null when it does not parse);
    coordinates and label are passed through unchanged, nulls included.
    """
    return raw.select(
        "trip_id",
        parse_trip_time("lpep_pickup_datetime").alias("pickup_ts"),
        F.col("pickup_longitude").alias("lon"),
        F.col("pickup_latitude").alias("lat"),
        F.col("improvement_surcharge").alias("surcharge"),
    )


def drop_missing_pickups(trips: DataFrame, ts: str = "pickup_ts") -> DataFrame:
    """Keep rows that have a pickup time; coordinates and labels may be null."""
    return trips.where(F.col(ts).isNotNull())


def split_pickup_text(raw: DataFrame) -> DataFrame:
    """trip_id, date_part and time_part of the raw pickup text, split on spaces."""
    date_part, time_part = split_datetime("lpep_pickup_datetime")
    return raw.select("trip_id", date_part.alias("date_part"), time_part.alias("time_part"))


def pickup_time_features(trips: DataFrame, ts: str = "pickup_ts") -> DataFrame:
    """trip_id, pickup_date, weekday, hours and slot of each canonical trip row."""
    t = F.col(ts)
    return trips.select(
        "trip_id",
        F.to_date(t).alias("pickup_date"),
        weekday_name(t).alias("weekday"),
        fractional_hour(t).alias("hours"),
        time_slot(t).alias("slot"),
    )


def one_per_trip(df: DataFrame, key: str = "trip_id", partitions: int | None = None) -> DataFrame:
    """Keep one row per key. Rows sharing a key are copies, so any survivor will do.

    With ``partitions`` the rows are hash-partitioned by key first; the
    deduplication then reuses that partitioning (one shuffle) and the result
    has a fixed, known number of partitions for iterative jobs.
    """
    if partitions:
        df = df.repartition(partitions, key)
    return df.dropDuplicates([key])


def demand_features(raw: DataFrame, partitions: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The demand model's input: one row per usable trip.

    Usable means the pickup text parses and both pickup coordinates are
    present; (0, 0), swapped and far points are kept as they are.
    Columns: trip_id, lon, lat, hours, weekday, slot, then any raw columns
    named in ``keep`` (carried along so later steps need no join back).
    """
    ts = parse_trip_time("lpep_pickup_datetime")
    rows = (
        raw.where(F.col("pickup_longitude").isNotNull() & F.col("pickup_latitude").isNotNull())
        .select(
            "trip_id",
            F.col("pickup_longitude").alias("lon"),
            F.col("pickup_latitude").alias("lat"),
            ts.alias("pickup_ts"),
            *keep,
        )
        .where(F.col("pickup_ts").isNotNull())
    )
    # Deduplicate while every carried column is fixed-width (a hash aggregate,
    # no sort), then derive the features, the weekday name among them.
    return one_per_trip(rows, partitions=partitions).select(
        "trip_id",
        "lon",
        "lat",
        fractional_hour("pickup_ts").alias("hours"),
        weekday_name("pickup_ts").alias("weekday"),
        time_slot("pickup_ts").alias("slot"),
        *keep,
    )


def surcharge_features(raw: DataFrame) -> DataFrame:
    """The surcharge model's input: trip_id, label, lon, lat, hours as doubles.

    One row per trip whose pickup text parses; null labels and coordinates
    stay null here (fits skip them, scoring predicts null for them).
    """
    rows = (
        raw.select(
            "trip_id",
            F.col("improvement_surcharge").cast("double").alias("label"),
            F.col("pickup_longitude").cast("double").alias("lon"),
            F.col("pickup_latitude").cast("double").alias("lat"),
            parse_trip_time("lpep_pickup_datetime").alias("pickup_ts"),
        )
        .where(F.col("pickup_ts").isNotNull())
        .select("trip_id", "label", "lon", "lat", fractional_hour("pickup_ts").alias("hours"))
    )
    return one_per_trip(rows)


def binarize_label(features: DataFrame, target_class: float, label: str = "label") -> DataFrame:
    """One-vs-rest target: 1.0 when the label equals ``target_class`` exactly, else 0.0.

    Rows with a null label or coordinate are skipped, as a fit needs them
    complete. Labels outside the class list (a mis-keyed 0.5) are negatives.
    """
    return features.where(
        F.col(label).isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull()
    ).select(
        "trip_id",
        (F.col(label) == F.lit(float(target_class))).cast("double").alias("target"),
        "lon",
        "lat",
        "hours",
    )


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a unique 64-bit id per row, copies included, fixed for the rest of the job.

    ``monotonically_increasing_id`` depends on how rows are partitioned, so
    the numbered rows are checkpointed to the shared checkpoint folder: every
    later use reads the stored ids instead of renumbering a recomputed plan.
    """
    from zonecast.sources.workspace import shared_root

    shared_root(df.sparkSession)
    return df.withColumn(name, F.monotonically_increasing_id()).checkpoint(eager=True)


def persist(df: DataFrame) -> DataFrame:
    """Cache a table that an iterative job scans many times (memory, then disk)."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
