"""Streaming jobs: batch boundaries, late copies and restarts from the checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from zonecast.operators.features import one_per_trip
from zonecast.plans.common import K_ZONES
from zonecast.sources import read_table
from zonecast.streaming import feed as streams


def arriving_copy(spark, src_dir, dest, parts):
    """Copy the feed into ``dest/trip_records.parquet`` as ``parts`` files in file order."""
    raw = read_table(spark, src_dir, "trip_records")
    rows = raw.withColumn("_pos", F.monotonically_increasing_id()).orderBy("_pos").drop("_pos").collect()
    n = len(rows)
    target = os.path.join(dest, "trip_records.parquet")
    os.makedirs(target, exist_ok=True)
    chunks = [rows[i * n // parts : (i + 1) * n // parts] for i in range(parts)]
    return raw.schema, target, chunks


def write_chunk(spark, schema, target, i, chunk):
    spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(f"{target}/_tmp{i}")
    part = next(f for f in os.listdir(f"{target}/_tmp{i}") if f.endswith(".parquet"))
    os.rename(f"{target}/_tmp{i}/{part}", f"{target}/part-{i:04d}.parquet")


@pytest.fixture()
def feed_dir(spark, tiny_dir, scratch):
    schema, target, chunks = arriving_copy(spark, tiny_dir, scratch, 4)
    return scratch, schema, target, chunks


def test_dedup_across_batches_and_restart(spark, tiny_dir, feed_dir):
    data, schema, target, chunks = feed_dir
    folder = os.path.join(data, "run")
    for i in (0, 1):
        write_chunk(spark, schema, target, i, chunks[i])
    streams.streaming_trip_dedup(spark, data, folder=folder, max_files_per_trigger=1)
    for i in (2, 3):
        write_chunk(spark, schema, target, i, chunks[i])
    got = streams.streaming_trip_dedup(spark, data, folder=folder, max_files_per_trigger=1)
    again = streams.streaming_trip_dedup(spark, data, folder=folder)
    expected = one_per_trip(read_table(spark, tiny_dir, "trip_records")).select(*got.columns)
    assert got.count() == expected.count() == got.select("trip_id").distinct().count()
    assert got.exceptAll(expected).count() == 0
    assert again.count() == got.count()


def test_zone_counts_equal_batch_counts(spark, tiny_dir, feed_dir):
    from zonecast.plans.demand import zone_slot_weekday_counts

    data, schema, target, chunks = feed_dir
    for i, chunk in enumerate(chunks):
        write_chunk(spark, schema, target, i, chunk)
    # The stored model is built from the same copied feed, then held fixed.
    got = streams.streaming_zone_demand_counts(spark, data, folder=os.path.join(data, "zc"), max_files_per_trigger=1)
    exp = zone_slot_weekday_counts(spark, tiny_dir).select("zone", "slot", "weekday", "n_trips")
    assert got.count() == exp.count()
    assert got.exceptAll(exp).count() == 0
    assert got.agg(F.max("zone")).first()[0] <= K_ZONES


def test_late_quarantine_splits_all_trips(spark, tiny_dir, scratch):
    got = streams.streaming_late_trip_quarantine(spark, tiny_dir, folder=os.path.join(scratch, "late"))
    n_trips = read_table(spark, tiny_dir, "trip_records").select("trip_id").distinct().count()
    assert got.count() == got.select("trip_id").distinct().count() == n_trips
    late = got.where("late").collect()
    assert all(r["delay_minutes"] > 60 for r in late)
    assert got.where("NOT late AND delay_minutes > 60").count() == 0


def test_hourly_pickups_match_batch(spark, tiny_dir, scratch):
    from zonecast.plans.feed import drop_missing_pickups

    got = streams.streaming_hourly_pickups(spark, tiny_dir, folder=os.path.join(scratch, "hours"))
    trips = drop_missing_pickups(spark, tiny_dir).select("trip_id", "pickup_ts").distinct()
    exp = trips.groupBy(F.date_trunc("hour", "pickup_ts").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_trips")
    )
    assert got.count() == exp.count()
    assert got.agg(F.sum("n_trips")).first()[0] == trips.count()


def test_request_answers_equal_batch(spark, tiny_dir, scratch):
    from zonecast.plans.demand import demand_hotspots_for_requests

    got = streams.streaming_demand_request_answers(spark, tiny_dir, folder=os.path.join(scratch, "req"))
    exp = demand_hotspots_for_requests(spark, tiny_dir)
    assert got.count() == exp.count()
    assert got.exceptAll(exp).count() == 0


def test_request_answers_across_files_and_restart(spark, tiny_dir, scratch):
    from zonecast.plans.demand import demand_hotspots_for_requests

    # Requests copied into three arriving files; the trip feed is the tiny one.
    data = os.path.join(scratch, "feed")
    os.makedirs(data)
    os.symlink(os.path.join(tiny_dir, "trip_records.parquet"), os.path.join(data, "trip_records.parquet"))
    os.symlink(os.path.join(tiny_dir, "surcharge_weights.parquet"), os.path.join(data, "surcharge_weights.parquet"))
    requests = read_table(spark, tiny_dir, "demand_requests")
    rows = requests.orderBy("request_id").collect()
    target = os.path.join(data, "demand_requests.parquet")
    os.makedirs(target)
    thirds = [rows[i * len(rows) // 3 : (i + 1) * len(rows) // 3] for i in range(3)]
    folder = os.path.join(scratch, "answers")
    write_chunk(spark, requests.schema, target, 0, thirds[0])
    streams.streaming_demand_request_answers(spark, data, folder=folder, max_files_per_trigger=1)
    for i in (1, 2):
        write_chunk(spark, requests.schema, target, i, thirds[i])
    got = streams.streaming_demand_request_answers(spark, data, folder=folder, max_files_per_trigger=1)
    exp = demand_hotspots_for_requests(spark, tiny_dir)
    assert got.count() == exp.count()
    assert got.exceptAll(exp).count() == 0
    rejects = spark.read.parquet(os.path.join(folder, "rejects")).select("request_id")
    assert rejects.count() + got.select("request_id").distinct().count() == len(rows)


def test_scoring_copies_across_batches(spark, tiny_dir, feed_dir):
    from zonecast.operators import logistic
    from zonecast.operators.features import surcharge_features
    from zonecast.plans.surcharge import scored_rows

    data, schema, target, chunks = feed_dir
    for i, chunk in enumerate(chunks):
        write_chunk(spark, schema, target, i, chunk)
    os.symlink(os.path.join(tiny_dir, "surcharge_weights.parquet"), os.path.join(data, "surcharge_weights.parquet"))
    got = streams.streaming_surcharge_scoring(spark, data, folder=os.path.join(data, "score"), max_files_per_trigger=1)
    model = logistic.model_rows(logistic.named_model(read_table(spark, tiny_dir, "surcharge_weights"), "no_intercept_v1"))
    exp = scored_rows(surcharge_features(read_table(spark, tiny_dir, "trip_records")), model)
    assert got.count() == got.select("trip_id").distinct().count() == exp.count()
    assert got.exceptAll(exp).count() == 0


@pytest.fixture()
def odd_feed(spark, odd_dir, scratch):
    """The odd feed in four files in its own row order, which is far from arrival order."""
    schema, target, chunks = arriving_copy(spark, odd_dir, scratch, 4)
    for name in ("surcharge_weights", "demand_requests"):
        os.symlink(os.path.join(odd_dir, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    return scratch, schema, target, chunks


@pytest.mark.parametrize("job", ["trip_dedup", "hourly_pickups", "late_trip_quarantine", "surcharge_scoring"])
def test_no_trip_is_lost_out_of_order(spark, odd_dir, odd_feed, job):
    data, schema, target, chunks = odd_feed
    stream = getattr(streams, f"streaming_{job}")
    folder = os.path.join(data, "run")
    for i in (0, 1):
        write_chunk(spark, schema, target, i, chunks[i])
    stream(spark, data, folder=folder, max_files_per_trigger=1)
    for i in (2, 3):
        write_chunk(spark, schema, target, i, chunks[i])
    got = stream(spark, data, folder=folder, max_files_per_trigger=1)
    # One batch over the whole feed has nothing to compare with, so it cannot lose a trip.
    whole = stream(spark, odd_dir, folder=os.path.join(data, "whole"))
    assert got.count() == whole.count() > 0
    assert got.exceptAll(whole).count() == 0
    if job == "trip_dedup":
        assert got.count() == read_table(spark, odd_dir, "trip_records").select("trip_id").distinct().count()


def test_totals_replace_old_counts(spark, tiny_dir, feed_dir, monkeypatch):
    data, schema, target, chunks = feed_dir
    monkeypatch.setattr(streams, "COUNTS_PER_TOTAL", 2)
    for i, chunk in enumerate(chunks):
        write_chunk(spark, schema, target, i, chunk)
    got = streams.streaming_hourly_pickups(spark, data, folder=os.path.join(data, "run"), max_files_per_trigger=1)
    whole = streams.streaming_hourly_pickups(spark, tiny_dir, folder=os.path.join(data, "whole"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect()))
    assert os.path.isdir(os.path.join(data, "run", "totals", "batch_id=3"))


def test_replaced_file_raises(spark, tiny_dir, feed_dir):
    data, schema, target, chunks = feed_dir
    write_chunk(spark, schema, target, 0, chunks[0])
    streams.streaming_trip_dedup(spark, data, folder=os.path.join(data, "run"))
    write_chunk(spark, schema, target, 0, chunks[1])
    with pytest.raises(ValueError, match="replaced"):
        streams.streaming_trip_dedup(spark, data, folder=os.path.join(data, "run"))


def test_surge_alerts_do_not_depend_on_batches_or_restarts(spark, tiny_dir, feed_dir):
    data, schema, target, chunks = feed_dir
    # Few zones, so that the small feed has hours with many trips in one.
    fit = {"k": 2, "rounds": 2}
    for i, chunk in enumerate(chunks):
        write_chunk(spark, schema, target, i, chunk)
    whole = streams.demand_surge_alerts(spark, data, folder=os.path.join(data, "whole"), **fit)
    cut = streams.demand_surge_alerts(spark, data, folder=os.path.join(data, "cut"), max_files_per_trigger=1, **fit)
    again = streams.demand_surge_alerts(spark, data, folder=os.path.join(data, "cut"), **fit)
    assert whole.count() > 0
    assert sorted(whole.collect()) == sorted(cut.collect()) == sorted(again.collect())
