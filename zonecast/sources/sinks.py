"""Sinks: prediction text, model tables and partitioned feature tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODEL_COLUMNS = ("class_index", "surcharge_class", "intercept", "weights")

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("class_index", T.IntegerType()),
        T.StructField("surcharge_class", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
    ]
)


def _text(c: Column) -> Column:
    # Doubles print as the shortest decimal that reads back as the same value.
    return F.coalesce(c.cast("string"), F.lit("null"))


def prediction_line(actual: Column | str, predicted: Column | str) -> Column:
    """The text line ``[actual, predicted]``; a null prints as ``null``."""
    a = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    return F.concat(F.lit("["), _text(a), F.lit(", "), _text(p), F.lit("]"))


def write_prediction_lines(predictions: DataFrame, path: str) -> DataFrame:
    """Write one ``[actual, predicted]`` line per row as a text folder.

    Returns ``(trip_id, line)`` for the rows written. The folder is replaced
    on every run so a rerun never appends a second copy of the lines.
    """
    lines = predictions.select("trip_id", prediction_line("actual", "predicted").alias("line"))
    lines.select("line").write.mode("overwrite").text(path)
    return lines


def save_model(model: DataFrame, path: str) -> None:
    """Store a one-vs-rest model table (class_index, surcharge_class, intercept, weights).

    Parquet keeps doubles bit for bit, so scoring with the stored table gives
    the same predictions as scoring with the fitted one.
    """
    model.select(*MODEL_COLUMNS).coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored model table back with its declared types."""
    return spark.read.schema(MODEL_SCHEMA).parquet(path).orderBy("class_index")


def write_partitioned(df: DataFrame, path: str, by: list[str]) -> None:
    """Write ``df`` as Parquet partitioned by ``by``, replacing what was there.

    Rows are first rebalanced by the partition columns: a small cell is one
    file, and Spark splits a large one by its size, so the number of files
    follows the data rather than the number of tasks.
    """
    df.hint("rebalance", *by).write.mode("overwrite").partitionBy(*by).parquet(path)
