"""Declared schemas of the input tables.

Reading with a declared schema means a drifted file fails at the scan instead
of silently changing types downstream, and CSV input needs no inference pass.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TRIP_FIELDS = [
    T.StructField("trip_id", T.LongType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("lpep_pickup_datetime", T.StringType()),
    T.StructField("lpep_dropoff_datetime", T.StringType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("ratecode_id", T.IntegerType()),
    T.StructField("pickup_longitude", T.DoubleType()),
    T.StructField("pickup_latitude", T.DoubleType()),
    T.StructField("dropoff_longitude", T.DoubleType()),
    T.StructField("dropoff_latitude", T.DoubleType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("ehail_fee", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("trip_type", T.IntegerType()),
]

# The raw trip feed: one row per record received, in arrival order.
TRIP_RECORDS = T.StructType(_TRIP_FIELDS + [T.StructField("received_at", T.TimestampNTZType())])

# Labelled trip files for the surcharge model (no arrival time).
SURCHARGE_TRIPS = T.StructType(list(_TRIP_FIELDS))

# Questions "where is demand highest in this slot on this weekday?".
DEMAND_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("weekday", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]
)

# Given one-vs-rest surcharge models, three rows (classes) per model.
SURCHARGE_WEIGHTS = T.StructType(
    [
        T.StructField("weight_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("class_index", T.IntegerType()),
        T.StructField("surcharge_class", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("trained_at", T.TimestampNTZType()),
    ]
)

TABLE_SCHEMAS = {
    "trip_records": TRIP_RECORDS,
    "surcharge_train_trips": SURCHARGE_TRIPS,
    "surcharge_test_trips": SURCHARGE_TRIPS,
    "demand_requests": DEMAND_REQUESTS,
    "surcharge_weights": SURCHARGE_WEIGHTS,
}
