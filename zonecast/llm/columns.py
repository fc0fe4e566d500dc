"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.sources.workspace import shared_root


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it.

    Inside higher-order functions an ordinary column expression would be
    evaluated again for every array element; a lambda variable is not.
    """
    return F.transform(F.array(value), body)[0]


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that are defined and run inside leave no shuffle files on the executors' disks.

    Spark otherwise keeps them until the driver collects garbage, so the steps of
    a long job would add up. For results that are written and not computed again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def pinned(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, its lineage cut."""
    shared_root(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        # A query takes the setting over when it is defined.
        return df.select("*").checkpoint()


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
