"""Plan shape: native expressions, pruned and pushed-down scans, no needless shuffles."""

from __future__ import annotations

from zonecast.operators import logistic
from zonecast.plans import feed, surcharge
from zonecast.plans.surcharge import scored_rows, surcharge_features


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_is_one_projection(spark, tiny_dir):
    model = logistic.model_rows(logistic.named_model(feed.read_table(spark, tiny_dir, "surcharge_weights"), "no_intercept_v1"))
    rows = feed.read_table(spark, tiny_dir, "surcharge_test_trips").select(
        "trip_id",
        feed.F.col("improvement_surcharge").alias("label"),
        feed.F.col("pickup_longitude").alias("lon"),
        feed.F.col("pickup_latitude").alias("lat"),
        feed.F.lit(10.0).alias("hours"),
    )
    p = plan(scored_rows(rows, model))
    assert "Exchange" not in p
    assert "BatchEvalPython" not in p
    assert p.startswith("*(")  # whole-stage codegen span


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    p = plan(surcharge_features(spark, tiny_dir, "surcharge_test_trips"))
    assert "ReadSchema: struct<trip_id:bigint,lpep_pickup_datetime:string,pickup_longitude:double," in p
    for unused in ("fare_amount", "dropoff_longitude", "payment_type", "total_amount"):
        assert unused not in p


def test_no_row_at_a_time_python(spark, tiny_dir):
    for df in (
        feed.demand_features(spark, tiny_dir),
        feed.canonical_trips(spark, tiny_dir),
        surcharge.predict_class(spark, tiny_dir),
    ):
        assert "BatchEvalPython" not in plan(df)


def test_range_filter_is_pushed(spark, tiny_dir):
    from zonecast.operators.split import first_n
    from zonecast.sources import read_table

    df = first_n(read_table(spark, tiny_dir, "trip_records").select("trip_id"), 10)
    assert "PushedFilters: [IsNotNull(trip_id), LessThan(trip_id," in plan(df)


def test_register_views_and_bound_parameters(spark):
    from zonecast.sources import register_views

    # Made-up zoned rows.
    df = spark.createDataFrame([(1, 10, 1), (2, 10, 2), (3, 9, 1)], "trip_id bigint, slot int, zone bigint")
    register_views(spark, {"zoned_rows_case": df}, cache=("zoned_rows_case",))
    assert spark.catalog.isCached("zoned_rows_case")
    got = spark.sql("SELECT trip_id FROM zoned_rows_case WHERE zone = :z AND slot = :s", args={"z": 1, "s": 10}).collect()
    assert [r[0] for r in got] == [1]
    spark.catalog.uncacheTable("zoned_rows_case")
