"""Reading what earlier runs stored, and telling whether input files have changed."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such path.

    Any other failure raises: a store that cannot be read is not an empty one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def input_files(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``length`` and ``modified`` of the files at ``path``; their content is not read."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(F.col("path").alias("file"), "length", F.unix_micros("modificationTime").alias("modified"))


def files_version(spark: SparkSession, path: str) -> str:
    """A text that changes whenever a file at ``path`` is added, removed or replaced."""
    row = input_files(spark, path).agg(F.count("*"), F.bit_xor(F.xxhash64("file", "length", "modified"))).first()
    return f"{row[0]}-{row[1]}"
