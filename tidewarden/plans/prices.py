"""Prices over time: the periods in which each product had one price, and what sales charged beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewarden.functions.parse import parse_date
from tidewarden.plans import products as P
from tidewarden.plans.common import read_landed
from tidewarden.plans.product_store import MasterStore, patch_events
from tidewarden.plans.txn_loads import partition_replace_state
from tidewarden.session import new_work_dir


def price_periods(prices: DataFrame) -> DataFrame:
    """Unbroken periods of one price per product.

    ``prices`` holds ``product_code``, ``since`` (NULL for the price held at the start),
    ``unit_price`` and ``source``; of several prices since one time, the last ``source`` counts.
    """
    in_order = Window.partitionBy("product_code").orderBy("since")
    settled = (prices.groupBy("product_code", "since").agg(F.max_by("unit_price", "source").alias("unit_price"))
               .withColumn("place", F.row_number().over(in_order))
               .withColumn("before", F.lag("unit_price").over(in_order)))
    return (settled.where((F.col("place") == 1) | ~F.col("unit_price").eqNullSafe(F.col("before")))
            .select("product_code", F.row_number().over(in_order).alias("period"), "unit_price",
                    F.col("since").alias("valid_from"), F.lead("since").over(in_order).alias("valid_to")))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each product had one price while the quarter's snapshots and corrections were applied.

    A snapshot's prices are those of the products that its replayed load inserted or updated. The
    replayed loads also decide which correction files are applied.
    """
    store = MasterStore.start(spark, new_work_dir(spark, "product_prices"), P.master(spark, data_dir))
    store.replay(data_dir)
    corrections = (patch_events(read_landed(spark, data_dir, "product_patches")).where("_set_unit_price")
                   .join(store.applied_patch_files(), "patch_file", "left_semi")
                   .select("product_code", F.col("_stamp").alias("since"), "unit_price", F.col("patch_file").alias("source")))
    given = P.master(spark, data_dir).select(
        "product_code", F.lit(None).cast("timestamp").alias("since"), "unit_price", F.lit("").alias("source"))
    prices = given.unionByName(corrections)
    for when in P.SNAPSHOT_DATES:
        since = F.lit(P.load_run(when).ts_literal).cast("timestamp").alias("since")
        prices = prices.unionByName(store.snapshot_rows(when).select("product_code", since, "unit_price", F.lit("").alias("source")))
    return price_periods(prices)


def list_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, what its sales charged beside the list price at the end of each day.

    Sales are summed per product and day before they meet the prices, so a product sold very
    often costs no more than another.
    """
    sales = partition_replace_state(spark, data_dir, materialize=True)[1]
    charged = F.col("cantidad").cast("bigint") * F.col("precio")
    daily = (sales.groupBy("producto", "periodo")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("cantidad").cast("bigint")).alias("units"),
                  F.sum(charged).alias("amount"))
             .withColumn("day_end", F.date_add(parse_date("periodo"), 1).cast("timestamp")))
    in_force = ((F.col("producto") == F.col("product_code"))
                & (F.col("valid_from").isNull() | (F.col("valid_from") < F.col("day_end")))
                & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("day_end"))) & F.col("day_end").isNotNull())
    priced = F.col("product_code").isNotNull()
    none = F.lit(0).cast("decimal(38,4)")
    listed = F.sum(F.when(priced, F.col("units").cast("decimal(19,0)") * F.col("unit_price")))
    priced_amount = F.sum(F.when(priced, F.col("amount").cast("decimal(19,0)")))
    return (daily.join(price_history(spark, data_dir), in_force, "left").groupBy("producto")
            .agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"),
                 F.coalesce(F.sum(F.when(~priced, F.col("lines"))), F.lit(0)).alias("unpriced_lines"),
                 F.coalesce(listed.cast("decimal(38,4)"), none).alias("list_amount"),
                 F.coalesce((priced_amount - listed).cast("decimal(38,4)"), none).alias("difference")))
