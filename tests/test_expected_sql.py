"""Every job with expected SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from compare import canon, run_duckdb, spark_rows
from zonecast.plans import demand, evaluation, feed, live, rides, surcharge
from zonecast.plans.sql import expected_sql
from zonecast.streaming import feed as streams

JOB_MODULES = (feed, demand, live, rides, evaluation, surcharge, streams)
EXPECTED = expected_sql()


def job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_job_matches_expected_sql(spark, tiny_dir, name):
    cols, got = spark_rows(job(name)(spark, tiny_dir))
    exp_cols, expected = run_duckdb(EXPECTED[name], tiny_dir)
    assert cols == exp_cols
    assert len(got) == len(expected)
    assert canon(got) == canon(expected)


# Jobs that need no zone fit; they also run over the copy of the tables with
# nulls, repeated rows and repeated keys.
FAST = sorted(
    n
    for n, sql in EXPECTED.items()
    if "zoned" not in sql and n not in ("streaming_demand_request_answers", "demand_hotspots_for_requests")
)


@pytest.mark.parametrize("name", FAST)
def test_job_matches_expected_sql_on_odd_rows(spark, odd_dir, name):
    cols, got = spark_rows(job(name)(spark, odd_dir))
    exp_cols, expected = run_duckdb(EXPECTED[name], odd_dir)
    assert cols == exp_cols
    assert canon(got) == canon(expected)
