"""Helpers to compare a Spark result with rows from DuckDB or Python."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("trip_records", "surcharge_train_trips", "surcharge_test_trips", "demand_requests", "surcharge_weights")


def run_duckdb(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, float(f"{v:.{digits}g}"))
    if isinstance(v, int):
        return (2, float(v)) if abs(v) < 2**53 else (3, v)
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x, digits) for x in v))
    if isinstance(v, dt.datetime):
        return (5, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (6, v.isoformat())
    return (7, str(v))


def canon(rows, digits: int = 10) -> list[tuple]:
    """Rows as sortable tuples: floats rounded to ``digits`` significant digits."""
    return sorted(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]
