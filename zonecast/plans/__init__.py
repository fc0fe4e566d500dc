"""End-to-end jobs, each a function ``(spark, data_dir, **params) -> DataFrame``.

``feed`` (typed trips, cleaning, monitoring), ``demand`` (zones and the demand
model), ``evaluation`` (holdout split and accuracy) and ``surcharge`` (fitting,
scoring and measuring surcharge models); ``sql`` holds DuckDB SQL stating what
many of them return.
"""
