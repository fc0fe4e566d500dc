"""Pickup-time parsing and time-of-day features on hand-sized rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from zonecast.functions import fractional_hour, normalize_weekday, parse_trip_time, split_datetime, time_slot, weekday_name

# (text, weekday, hours, slot); made-up pickup texts covering both layouts and malformed ones.
CASES = [
    ("2016-06-01 00:00:59", "Wednesday", 0.0, 1),
    ("2016-06-01 01:45:00", "Wednesday", 1.75, 1),
    ("2016-06-04 12:30:45", "Saturday", 12.5, 7),
    ("6/15/2016 2:00", "Wednesday", 2.0, 2),
    ("6/30/2016 23:45:10", "Thursday", 23.75, 12),
    ("2016-03-13 02:30:00", "Sunday", 2.5, 2),
    ("2025-06-04 08:45:59", "Wednesday", 8.75, 5),
    ("05/07/2025 18:05", "Wednesday", 18.0 + 5 / 60, 10),
    ("2009-01-01 00:05:00", "Thursday", 5 / 60, 1),
    ("junk", None, None, None),
    (None, None, None, None),
    ("", None, None, None),
    ("NULL", None, None, None),
    ("n/a", None, None, None),
    ("0000-00-00 00:00:00", None, None, None),
    ("2025-06-31 08:15:00", None, None, None),
    ("2025-06-12 24:10:00", None, None, None),
    ("2025-13-02 10:00:00", None, None, None),
    ("2025-06-1708:44:10", None, None, None),
    (" 2025-06-01 10:00:00", None, None, None),
    ("2025-06-01 10:00:00\n", None, None, None),
    ("6/7/2025 18:05:60", None, None, None),
    ("6/7/2025 18:5", None, None, None),
    ("2/29/2023 10:00", None, None, None),
    ("2/29/2024 10:00", "Thursday", 10.0, 6),
    ("2025-06-22 16:06:49,N,1,-73.908859,40.773087", None, None, None),
]


def test_parse_and_features(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, t string")
    ts = parse_trip_time("t")
    rows = df.select("i", weekday_name(ts).alias("w"), fractional_hour(ts).alias("h"), time_slot(ts).alias("s")).collect()
    got = {r["i"]: (r["w"], r["h"], r["s"]) for r in rows}
    for i, (text, w, h, s) in enumerate(CASES):
        assert got[i][0] == w, text
        assert (got[i][1] is None and h is None) or abs(got[i][1] - h) < 1e-12, text
        assert got[i][2] == s, text


def test_parse_is_wall_clock(spark):
    # 02:30 on 2016-03-13 does not exist in New York; the session zone must not move it.
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    row = spark.createDataFrame([("2016-03-13 02:30:00",)], "t string").select(parse_trip_time("t").alias("ts")).first()
    assert row["ts"] == dt.datetime(2016, 3, 13, 2, 30)


def test_split_datetime(spark):
    texts = ["2025-06-01 10:00:00", "a b c", "nospace", "", None, "a  b"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    d, t = split_datetime("t")
    got = [tuple(r) for r in df.select(d, t).collect()]
    assert got == [("2025-06-01", "10:00:00"), ("a", "b"), ("nospace", None), ("", None), (None, None), ("a", "")]


def test_normalize_weekday(spark):
    # Made-up request weekday texts with odd case and spacing.
    texts = [" friday ", "FRIDAY", "Fri", "\tMonday\n", "someday", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(normalize_weekday("t")).collect()]
    assert got == ["Friday", "Friday", None, "Monday", None, None]


def test_slot_bounds(spark):
    df = spark.range(24).select(F.make_timestamp_ntz(F.lit(2025), F.lit(6), F.lit(1), F.col("id").cast("int"), F.lit(0), F.lit(0)).alias("ts"))
    slots = [r[0] for r in df.select(time_slot("ts")).collect()]
    assert slots == [h // 2 + 1 for h in range(24)]
