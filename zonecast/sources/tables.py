"""Readers for the trip, request and model tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.sources.schemas import TABLE_SCHEMAS
from zonecast.sources.workspace import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared column types.

    Only the columns a plan uses are read: Catalyst prunes the declared schema
    down to them and pushes filters into the Parquet scan.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, views: dict[str, DataFrame], cache: tuple[str, ...] = ()) -> None:
    """Expose DataFrames to SQL under the given names; cache the ones named in ``cache``.

    Queries over the views should bind values with parameter markers
    (``spark.sql(text, args={...})``) rather than splicing them into the text.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for name in cache:
        spark.catalog.cacheTable(name)
