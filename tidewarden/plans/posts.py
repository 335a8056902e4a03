"""Landing of social posts and their hashtags."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewarden.plans.common import read_landed
from tidewarden.session import new_work_dir
from tidewarden.sources import posts as S


def flatten_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts parsed with the declared schema, reposts dropped, flattened and appended to the landing set."""
    parsed = S.parse_posts(read_landed(spark, data_dir, "post_json")).persist()
    try:
        root = new_work_dir(spark, "posts_landing")
        parsed.where(~F.col("_valid")).select("file_name", "line_no", "line").write.mode("append").parquet(
            os.path.join(root, "quarantine"))
        S.flatten(parsed).write.mode("append").parquet(os.path.join(root, "landing"))
    finally:
        parsed.unpersist()
    return spark.read.parquet(os.path.join(root, "landing"))


def post_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag occurrence in post texts, exactly as written."""
    return S.hashtags(S.parse_posts(read_landed(spark, data_dir, "post_json")))
