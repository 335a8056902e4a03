"""Connected components of a graph given as pairs of ids, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewarden.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Name the smallest id that each linked id can reach.

    ``links`` holds two long columns ``a`` and ``b``; direction, repeats and links of an
    id to itself don't matter, and links with a NULL end are left out. Returns ``node``
    and ``component`` for every id with a link to another one. Each pass hangs all
    neighbours of an id on the smallest of them, first the larger and then the smaller
    ones, until nothing moves; the passes grow with the logarithm of the longest chain.
    """
    pairs = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    seen = None
    while (now := _signature(pairs)) != seen:
        seen = now
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = (both.join(lowest, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = stored(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _signature(pairs: DataFrame) -> tuple:
    """Count and order-free hash of the pairs; equal when a pass has changed nothing."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
