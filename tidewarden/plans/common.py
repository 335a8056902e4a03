"""Helpers shared by the jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewarden.session import ensure_utc


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<data_dir>/<name>.parquet`` in UTC."""
    ensure_utc(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
