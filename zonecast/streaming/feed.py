"""Structured Streaming jobs over the trip feed and the demand-request feed.

Every job reads its table as a file stream, keeps its offsets and operator
state in a checkpoint folder, and writes to sinks under the shared work
folder; started again, it continues from the checkpoint, so no record is lost
or written twice. ``availableNow`` processes what has arrived and stops,
which suits scheduled runs; pass ``trigger`` for a long-running stream.

Re-sent copies of a record carry the ``received_at`` of the first one, however
late they come. Every deduplicating job therefore keeps the trip ids it has
passed on by arrival day, and a batch is compared with the days it touches:
nothing is dropped for being late, and no state is held in memory. What a batch
itself recorded is ignored, so a batch that is replayed gives the same rows.
Event-time columns for watermarks are the wall-clock value read as UTC, so
no session time zone or daylight-saving rule moves them.

Sinks that receive two outputs per batch (main and rejects) are written in
``foreachBatch`` into one folder per batch id, overwritten if a batch is
replayed after a failure, which keeps them exactly-once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.window import Window

from zonecast.functions.time import fractional_hour, parse_trip_time, time_slot, weekday_name
from zonecast.operators import bayes, kmeans, logistic
from zonecast.plans.common import ALPHA, K_ZONES, ROUNDS
from zonecast.plans.demand import answer_requests, demand_model_path, load_demand_model, usable_requests
from zonecast.plans.surcharge import scored_rows
from zonecast.sources.schemas import DEMAND_REQUESTS, TRIP_RECORDS
from zonecast.sources.stored import input_files, read_if_present
from zonecast.sources.tables import read_table
from zonecast.sources.workspace import fingerprint, table_path, work_path

# Files per batch: bounds what a first run over a long backlog handles at once.
FILES_PER_BATCH = 64
# After this many batches their running counts are summed up in one table.
COUNTS_PER_TOTAL = 100
_EPOCH = "1970-01-01 00:00:00"


def event_time(ts: Column | str) -> Column:
    """A TIMESTAMP_NTZ as a TIMESTAMP for watermarks: the wall-clock read as UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c))


def stream_path(path: str) -> str:
    """A path a file stream can watch: a folder as is, a single local file as a glob of itself."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files at ``path`` with a declared schema."""
    reader: DataStreamReader = spark.readStream.schema(schema).option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(path))


class StreamRun:
    """Folders of one streaming job on one input: checkpoint and sinks."""

    def __init__(self, spark: SparkSession, job: str, source: str, folder: str | None = None, params: tuple = ()):
        self.spark = spark
        # Parameters are part of the key: a checkpoint never resumes under other settings.
        self.base = folder or work_path(spark, "streams", job, fingerprint(source, *params))

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("checkpoint")


def _run(run: StreamRun, stream: DataFrame, write: Callable[[DataFrame, int], None], trigger: dict | None):
    """Start ``stream`` with a batch function; without ``trigger`` process what is there and stop."""
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint)
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if trigger is None:
        query.awaitTermination()
    return query


def check_unchanged(run: StreamRun, source: str) -> None:
    """Raise if a file that the stream has seen was replaced; a stream reads each file once.

    Files seen at the start of a run are recorded with their size and time.
    """
    now = input_files(run.spark, source)
    seen = read_if_present(run.spark, run.path("files"), "file string, length long, modified long, batch_id long")
    if seen is not None:
        old = seen.select("file", F.col("length").alias("was"), F.col("modified").alias("then"))
        changed = now.join(old, "file").where("length != was OR modified != then").first()
        if changed is not None:
            raise ValueError(f"{changed['file']} was replaced after the stream had read it; start a new run folder")
        now = now.join(old, "file", "left_anti")
    now.write.mode("append").parquet(run.path("files"))


def new_trips(run: StreamRun, batch: DataFrame, batch_id: int) -> DataFrame:
    """The trips of a batch that no earlier batch had, one row each; records their ids."""
    day = F.coalesce(F.col("received_at").cast("date").cast("string"), F.lit("none"))
    rows = batch.dropDuplicates(["trip_id"]).withColumn("arrival_day", day)
    seen = read_if_present(run.spark, run.path("seen"), "trip_id long, batch_id long, arrival_day string")
    if seen is not None:
        days = [r[0] for r in rows.select("arrival_day").distinct().collect()]
        earlier = seen.where(F.col("arrival_day").isin(days) & (F.col("batch_id") < batch_id)).select("trip_id")
        known = earlier.withColumnRenamed("trip_id", "known")
        rows = rows.join(known, F.col("trip_id").eqNullSafe(F.col("known")), "left_anti")
    rows = rows.persist()
    ids = rows.select("trip_id", "arrival_day")
    ids.write.mode("overwrite").partitionBy("arrival_day").parquet(f"{run.path('seen')}/batch_id={batch_id}")
    return rows.drop("arrival_day")


def _trip_writer(run: StreamRun, split: dict[str, Callable[[DataFrame], DataFrame]]) -> Callable[[DataFrame, int], None]:
    """Batch function that writes outputs over a batch's new trips to <name>/batch_id=<id>."""

    def write(batch: DataFrame, batch_id: int) -> None:
        trips = new_trips(run, batch, batch_id)
        try:
            for name, select in split.items():
                select(trips).write.mode("overwrite").parquet(f"{run.path(name)}/batch_id={batch_id}")
        finally:
            trips.unpersist()

    return write


def _count_writer(run: StreamRun, count: Callable[[DataFrame], DataFrame], schema: str) -> Callable[[DataFrame, int], None]:
    """Batch function that writes the counts of a batch's new trips, and now and then their totals."""
    write_counts = _trip_writer(run, {"counts": count})

    def write(batch: DataFrame, batch_id: int) -> None:
        write_counts(batch, batch_id)
        if batch_id % COUNTS_PER_TOTAL == COUNTS_PER_TOTAL - 1:
            total = _total_counts(run, schema, batch_id)
            total.coalesce(1).write.mode("overwrite").parquet(f"{run.path('totals')}/batch_id={batch_id}")

    return write


def _total_counts(run: StreamRun, schema: str, before: int | None = None) -> DataFrame:
    """Counts summed over all batches: the last totals (of batches before ``before``) and what came after them."""
    counts = _read(run, "counts", f"{schema}, batch_id long")
    totals = _read(run, "totals", f"{schema}, batch_id long")
    if before is not None:
        totals = totals.where(F.col("batch_id") < before)
    last = totals.agg(F.max("batch_id")).first()[0]
    if last is not None:
        counts = counts.where(F.col("batch_id") > last).unionByName(totals.where(F.col("batch_id") == last))
    keys = [c.split()[0] for c in schema.split(", ")][:-1]
    return counts.groupBy(*keys).agg(F.sum("n_trips").alias("n_trips"))


def _batch_writer(run: StreamRun, split: dict):
    """foreachBatch function writing each named output to <name>/batch_id=<id>."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, select in split.items():
                select(batch).write.mode("overwrite").parquet(f"{run.path(name)}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


def _read(run: StreamRun, name: str, schema: str) -> DataFrame:
    """A sink of the run; without rows if no batch has written it yet."""
    found = read_if_present(run.spark, run.path(name), schema)
    if found is None:
        return run.spark.createDataFrame([], schema)
    # Partition folders add a batch_id column, which only some readers ask for.
    return found.select(*[column.split()[0] for column in schema.split(", ")])


def _model_of_run(run: StreamRun, data_dir: str, k: int, rounds: int) -> tuple[DataFrame, DataFrame]:
    """The demand model a stream started with: a restart keeps it even if the feed has grown."""
    noted = read_if_present(run.spark, run.path("model"), "path string")
    path = demand_model_path(run.spark, data_dir, k, rounds) if noted is None else noted.first()["path"]
    model = load_demand_model(run.spark, data_dir, k, rounds, path)
    if noted is None:
        run.spark.createDataFrame([(path,)], "path string").coalesce(1).write.parquet(run.path("model"))
    return model


# ---------------------------------------------------------------- jobs


def streaming_trip_dedup(
    spark: SparkSession, data_dir: str, folder: str | None = None, trigger: dict | None = None, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Pass each trip of the feed on once; later copies never reach the sink."""
    source = table_path(data_dir, "trip_records")
    run = StreamRun(spark, "trip_dedup", source, folder)
    check_unchanged(run, source)
    schema = (
        "trip_id bigint, lpep_pickup_datetime string, pickup_longitude double, pickup_latitude double, "
        "improvement_surcharge double, received_at timestamp_ntz"
    )
    columns = [c.split()[0] for c in schema.split(", ")]
    stream = read_stream(spark, source, TRIP_RECORDS, max_files_per_trigger).select(*columns)
    _run(run, stream, _trip_writer(run, {"sink": lambda trips: trips}), trigger)
    return _read(run, "sink", schema)


def _usable(stream: DataFrame) -> DataFrame:
    ts = parse_trip_time("lpep_pickup_datetime")
    return (
        stream.select(
            "trip_id",
            F.col("pickup_longitude").alias("lon"),
            F.col("pickup_latitude").alias("lat"),
            ts.alias("pickup_ts"),
        )
        .where(F.col("pickup_ts").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .select(
            "trip_id",
            "lon",
            "lat",
            fractional_hour("pickup_ts").alias("hours"),
            weekday_name("pickup_ts").alias("weekday"),
            time_slot("pickup_ts").alias("slot"),
            "pickup_ts",
        )
    )


def streaming_zone_demand_counts(
    spark: SparkSession,
    data_dir: str,
    k: int = K_ZONES,
    rounds: int = ROUNDS,
    folder: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Running trips per (zone, slot, weekday) with a stored, fixed zone model.

    Late store-and-forward records count in their own pickup slot and weekday.
    Each batch stores the counts of its new trips; reading sums them.
    """
    source = table_path(data_dir, "trip_records")
    run = StreamRun(spark, "zone_demand_counts", source, folder, (k, rounds))
    check_unchanged(run, source)
    centroids = kmeans.collect_centroids(_model_of_run(run, data_dir, k, rounds)[0])

    def count(trips: DataFrame) -> DataFrame:
        zoned = kmeans.assign_zones(_usable(trips), centroids)
        return zoned.groupBy("zone", "slot", "weekday").agg(F.count(F.lit(1)).alias("n_trips"))

    schema = "zone bigint, slot int, weekday string, n_trips bigint"
    stream = read_stream(spark, source, TRIP_RECORDS, max_files_per_trigger)
    _run(run, stream, _count_writer(run, count, schema), trigger)
    return _total_counts(run, schema)


def surge_alerts(counts: DataFrame, days: int = 7) -> DataFrame:
    """Zones and hours with far more pickups than the same hour of the ``days`` before: more than three deviations.

    ``counts`` has ``zone``, ``hour_start`` and ``n_trips``, one row per zone and hour
    with trips. Days on which no zone had a trip say nothing about what is usual,
    so an hour with such a day before it raises no alert.
    """
    day = F.datediff(F.to_date("hour_start"), F.lit("1970-01-01").cast("date"))
    hours = counts.withColumn("day", day)
    before = Window.orderBy("day").rangeBetween(-days, -1)
    # One row per day of the feed.
    followed = hours.select("day").distinct().withColumn("known", F.count("*").over(before)).where(F.col("known") == days)
    same_hour = Window.partitionBy("zone", F.hour("hour_start")).orderBy("day").rangeBetween(-days, -1)
    usual = F.coalesce(F.sum("n_trips").over(same_hour), F.lit(0)) / F.lit(float(days))
    found = hours.withColumn("usual", usual).where(F.col("n_trips") > F.col("usual") + 3 * F.sqrt(F.col("usual") + 1))
    return found.join(followed, "day", "left_semi").select("zone", "hour_start", "n_trips", "usual")


def demand_surge_alerts(
    spark: SparkSession,
    data_dir: str,
    k: int = K_ZONES,
    rounds: int = ROUNDS,
    folder: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Watch the feed for zones with far more pickups in an hour than usual, with a stored, fixed zone model.

    Every batch writes the whole list of alerts that stand after it to
    ``alerts/batch_id=<id>``: a late trip counts in its own hour and may add,
    change or withdraw alerts. The result is the latest list.
    """
    source = table_path(data_dir, "trip_records")
    run = StreamRun(spark, "demand_surge_alerts", source, folder, (k, rounds))
    check_unchanged(run, source)
    centroids = kmeans.collect_centroids(_model_of_run(run, data_dir, k, rounds)[0])

    def count(trips: DataFrame) -> DataFrame:
        zoned = kmeans.assign_zones(_usable(trips), centroids)
        hour = F.window("pickup_ts", "1 hour").start.alias("hour_start")
        return zoned.groupBy("zone", hour).agg(F.count(F.lit(1)).alias("n_trips"))

    schema = "zone bigint, hour_start timestamp_ntz, n_trips bigint"
    write_counts = _count_writer(run, count, schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_counts(batch, batch_id)
        alerts = surge_alerts(_total_counts(run, schema))
        alerts.coalesce(1).write.mode("overwrite").parquet(f"{run.path('alerts')}/batch_id={batch_id}")

    _run(run, read_stream(spark, source, TRIP_RECORDS, max_files_per_trigger), write, trigger)
    alerts = _read(run, "alerts", "zone bigint, hour_start timestamp_ntz, n_trips bigint, usual double, batch_id bigint")
    latest = _read(run, "counts", f"{schema}, batch_id bigint").agg(F.max("batch_id")).first()[0]
    return alerts.where(F.col("batch_id") == F.lit(latest)).drop("batch_id")


def streaming_surcharge_scoring(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "no_intercept_v1",
    folder: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score each arriving trip with a given model; unparsable pickups go to rejects."""
    model = logistic.model_rows(logistic.named_model(read_table(spark, data_dir, "surcharge_weights"), model_name))
    source = table_path(data_dir, "trip_records")
    run = StreamRun(spark, f"surcharge_scoring_{model_name}", source, folder)
    check_unchanged(run, source)
    rows = read_stream(spark, source, TRIP_RECORDS, max_files_per_trigger).select(
        "trip_id",
        "received_at",
        F.col("improvement_surcharge").alias("label"),
        F.col("pickup_longitude").alias("lon"),
        F.col("pickup_latitude").alias("lat"),
        "lpep_pickup_datetime",
        parse_trip_time("lpep_pickup_datetime").alias("pickup_ts"),
    )

    def scored(batch: DataFrame) -> DataFrame:
        ok = batch.where(F.col("pickup_ts").isNotNull()).withColumn("hours", fractional_hour("pickup_ts"))
        return scored_rows(ok, model)

    def rejects(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("pickup_ts").isNull()).select("trip_id", "lpep_pickup_datetime")

    _run(run, rows, _trip_writer(run, {"sink": scored, "rejects": rejects}), trigger)
    return _read(run, "sink", "trip_id bigint, actual double, predicted double, correct boolean")


def streaming_late_trip_quarantine(
    spark: SparkSession,
    data_dir: str,
    late_after_minutes: float = 60.0,
    folder: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Flag records that reach the feed more than an hour after the trip ended.

    Late records go to the ``quarantine`` sink, the rest to ``sink``; the
    result is both, one row per trip.
    """
    source = table_path(data_dir, "trip_records")
    run = StreamRun(spark, "late_trip_quarantine", source, folder, (float(late_after_minutes),))
    dropoff = parse_trip_time("lpep_dropoff_datetime")
    delay = F.timestamp_diff("MICROSECOND", dropoff, F.col("received_at")) / F.lit(60_000_000.0)
    check_unchanged(run, source)
    rows = read_stream(spark, source, TRIP_RECORDS, max_files_per_trigger).select(
        "trip_id", "received_at", "store_and_fwd_flag", delay.alias("delay_minutes")
    ).withColumn("late", F.coalesce(F.col("delay_minutes") > F.lit(float(late_after_minutes)), F.lit(False)))
    outputs = {
        "quarantine": lambda trips: trips.where("late").drop("received_at"),
        "sink": lambda trips: trips.where("NOT late").drop("received_at"),
    }
    _run(run, rows, _trip_writer(run, outputs), trigger)
    schema = "trip_id bigint, store_and_fwd_flag string, delay_minutes double, late boolean"
    return _read(run, "sink", schema).unionByName(_read(run, "quarantine", schema))


def streaming_hourly_pickups(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Trips per pickup hour; late records update the hour they belong to, however late."""
    source = table_path(data_dir, "trip_records")
    run = StreamRun(spark, "hourly_pickups", source, folder)
    check_unchanged(run, source)

    def count(trips: DataFrame) -> DataFrame:
        hours = trips.select(parse_trip_time("lpep_pickup_datetime").alias("pickup_ts")).where("pickup_ts IS NOT NULL")
        return hours.groupBy(F.window("pickup_ts", "1 hour").start.alias("hour_start")).agg(F.count(F.lit(1)).alias("n_trips"))

    schema = "hour_start timestamp_ntz, n_trips bigint"
    stream = read_stream(spark, source, TRIP_RECORDS, max_files_per_trigger)
    _run(run, stream, _count_writer(run, count, schema), trigger)
    return _total_counts(run, schema)


def streaming_hourly_pickups_watermark(
    spark: SparkSession,
    data_dir: str,
    delay: str = "2 hours",
    folder: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Hourly pickup counts with a watermark on pickup time.

    A window is written once the watermark passes its end and never changes;
    records whose pickup is older than the watermark when they arrive are
    dropped. State stays bounded by the open windows.
    """
    source = table_path(data_dir, "trip_records")
    run = StreamRun(spark, f"hourly_pickups_watermark_{delay.replace(' ', '_')}", source, folder)
    ts = parse_trip_time("lpep_pickup_datetime")
    rows = (
        read_stream(spark, source, TRIP_RECORDS, max_files_per_trigger)
        .select("trip_id", event_time(ts).alias("pickup_time"))
        .where(F.col("pickup_time").isNotNull())
        .withWatermark("pickup_time", delay)
        .dropDuplicates(["trip_id", "pickup_time"])
    )
    counts = rows.groupBy(F.window("pickup_time", "1 hour")).agg(F.count(F.lit(1)).alias("n_trips"))
    out = counts.select(
        F.timestamp_add("MICROSECOND", F.unix_micros(F.col("window.start")), F.lit(_EPOCH).cast("timestamp_ntz")).alias(
            "hour_start"
        ),
        "n_trips",
    )
    writer = (
        out.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", run.checkpoint)
        .option("path", run.path("sink"))
    )
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if trigger is None:
        query.awaitTermination()
    return _read(run, "sink", "hour_start timestamp_ntz, n_trips bigint")


def streaming_demand_request_answers(
    spark: SparkSession,
    data_dir: str,
    alpha: float = ALPHA,
    k: int = K_ZONES,
    rounds: int = ROUNDS,
    top_k: int = 3,
    folder: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Answer demand requests as they arrive from the stored demand model.

    The model is loaded (or built and stored once); its top zones per
    (slot, weekday) are at most 84 x top_k rows and are joined to each batch
    by broadcast. Unusable requests go to the ``rejects`` sink.
    """
    source = table_path(data_dir, "demand_requests")
    run = StreamRun(spark, "demand_request_answers", source, folder, (float(alpha), k, rounds, top_k))
    check_unchanged(run, source)
    _, counts = _model_of_run(run, data_dir, k, rounds)
    n_zones = int(counts.where(F.col("feature") == "zone").count())
    top_rows = bayes.top_zones(bayes.score_zones(bayes.marginals_from_table(counts), n_zones, alpha), k=top_k).collect()
    top = spark.createDataFrame(top_rows, "slot int, weekday string, rank int, zone bigint, score double, best boolean")
    requests = read_stream(spark, source, DEMAND_REQUESTS, max_files_per_trigger)

    def answers(batch: DataFrame) -> DataFrame:
        return answer_requests(usable_requests(batch)[0], top)

    def rejects(batch: DataFrame) -> DataFrame:
        return usable_requests(batch)[1]

    _run(run, requests, _batch_writer(run, {"sink": answers, "rejects": rejects}), trigger)
    return _read(run, "sink", "request_id bigint, rank int, zone bigint, score double, best boolean")
