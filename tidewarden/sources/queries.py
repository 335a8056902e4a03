"""SQL text as the input of a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def from_query(spark: SparkSession, query: str, parameters: dict | None = None, **inputs: DataFrame) -> DataFrame:
    """The rows of a SQL ``query`` over named ``inputs``.

    The text refers to an input as ``{name}`` and to a value as ``:name``. Values are bound, never
    pasted into the text, so quotes in them are safe.
    """
    return spark.sql(query, args=parameters or {}, **inputs)
