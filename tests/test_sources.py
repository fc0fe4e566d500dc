"""Readers, sinks and the work folder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from zonecast.sources import fingerprint, prediction_line, shared_root, table_path, work_path, write_partitioned
from zonecast.streaming.feed import stream_path


def test_stream_path_globs_a_single_file(tmp_path):
    f = tmp_path / "trips.parquet"
    f.write_bytes(b"x")
    assert stream_path(str(f)).endswith("trips.parque[t]")
    assert stream_path(str(tmp_path)) == str(tmp_path)


def test_fingerprint_and_paths(spark):
    assert fingerprint("a", 1) == fingerprint("a", 1) != fingerprint("a", 2)
    assert table_path("/data/x/", "trip_records") == "/data/x/trip_records.parquet"
    root = shared_root(spark)
    assert work_path(spark, "models", "k").startswith(root + "/zonecast/models/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_prediction_line_formats(spark):
    rows = [(0.3, 0.3), (0.0, -0.3), (None, 0.3), (0.5, None)]
    df = spark.createDataFrame(rows, "actual double, predicted double")
    got = [r[0] for r in df.select(prediction_line("actual", "predicted")).collect()]
    assert got == ["[0.3, 0.3]", "[0.0, -0.3]", "[null, 0.3]", "[0.5, null]"]


def test_partitioned_write_replaces(spark, scratch):
    path = os.path.join(scratch, "parts")
    df = spark.range(20).select(F.col("id"), (F.col("id") % 3).alias("g"))
    write_partitioned(df, path, ["g"])
    write_partitioned(df.where("id < 5"), path, ["g"])
    back = spark.read.parquet(path)
    assert back.count() == 5
    assert sorted(d for d in os.listdir(path) if d.startswith("g=")) == ["g=0", "g=1", "g=2"]


def test_files_version_follows_the_files(spark, tmp_path):
    from zonecast.sources.stored import files_version, read_if_present

    (tmp_path / "a").write_text("1")
    first = files_version(spark, str(tmp_path))
    assert files_version(spark, str(tmp_path)) == first
    (tmp_path / "a").write_text("22")
    assert files_version(spark, str(tmp_path)) != first
    assert read_if_present(spark, str(tmp_path / "none"), "x int") is None
