"""Derived views of the product master and its storage round trips."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewarden.functions.text import row_hash, value_as_text
from tidewarden.operators import quality as Q
from tidewarden.plans import products as P
from tidewarden.session import new_work_dir
from tidewarden.sinks.catalog import register_table
from tidewarden.sinks.files import read_table, store_table
from tidewarden.spec import Codes, Severity


def string_fns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case forms, lengths, prefix tests and word splits of master products."""
    m = P.master(spark, data_dir)
    words = F.split("product_name", " ", -1)
    return m.select(
        "product_code",
        F.lower("product_code").alias("code_lower"),
        F.upper("product_name").alias("name_upper"),
        F.length("product_name").alias("name_length"),
        F.col("product_code").startswith("P").alias("starts_p"),
        F.get(words, 0).alias("first_word"),
        F.get(words, 1).alias("second_word"),
        F.col("product_name").rlike("[^\\x00-\\x7F]").alias("non_ascii"))


def date_fns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch year and month, a three-month review date and timestamp comparisons, in UTC."""
    m = P.master(spark, data_dir)
    return m.select(
        "product_code",
        F.year("launch_ts").alias("launch_year"),
        F.month("launch_ts").alias("launch_month"),
        F.add_months(F.to_date("launch_ts"), 3).alias("review_date"),
        (F.col("launch_ts") >= F.lit("2021-01-01 00:00:00").cast("timestamp")).alias("launched_2021_on"),
        F.trunc(F.to_date("mdm_fhchange"), "month").alias("first_change_month"))


def conditional_fns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null replacement, price bands, casts, differences and negation."""
    m = P.master(spark, data_dir)
    stock0 = F.coalesce("stock", F.lit(0))
    return m.select(
        "product_code",
        stock0.alias("stock_or_zero"),
        F.when(F.col("unit_price") < 10, "low").when(F.col("unit_price") < 100, "mid").otherwise("high")
        .alias("price_band"),
        (F.col("unit_price") * 100).cast("bigint").alias("price_cents"),
        (F.lit(5000) - stock0).alias("stock_gap"),
        (-F.col("unit_price")).cast("decimal(10,4)").alias("neg_price"),
        F.coalesce("weight_kg", F.lit(1.0)).alias("weight_or_default"))


def row_hashes_of(m: DataFrame) -> DataFrame:
    types = {f.name: f.dataType for f in m.schema.fields}
    return m.select("product_code", row_hash([(F.col(c), types[c]) for c in P.DATA_COLUMNS]).alias("mdm_hash"))


def row_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hash of every master row's data columns for cheap change detection."""
    return row_hashes_of(P.master(spark, data_dir))


def unique_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active master rows whose name another active row shares (2006)."""
    active = P.master(spark, data_dir).where(F.col("mdm_statusreg") == 1)
    rule = Q.unique(1, ["product_name"], Severity.ERROR, code=Codes.UNIQUE)
    flagged = Q.flag(active, [rule])
    dup = flagged.where(F.col(Q.FLAG.format(1)))
    counts = dup.groupBy("product_name").agg(F.count(F.lit(1)).alias("name_rows"))
    return dup.join(counts, "product_name").select("product_code", "product_name", "name_rows",
                                                    F.lit(Codes.UNIQUE).alias("dq_error_code"))


def cells_of(m: DataFrame, key: str = "product_code") -> DataFrame:
    types = {f.name: f.dataType for f in m.schema.fields}
    cols = [c for c in m.columns if c != key]
    entries = [F.struct(F.lit("m" if c.startswith("mdm_") else "d").alias("family"), F.lit(c).alias("qualifier"),
                        value_as_text(F.col(c), types[c]).alias("value")) for c in cols]
    return (m.select(F.col(key).alias("row_key"), F.inline(F.array(*entries)))
            .withColumn("delete_cell", F.col("value").isNull()))


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master as (row key, family, qualifier, value) cells; NULL cells are marked for deletion.

    The cells to write are range-partitioned and sorted by row key, as a
    wide-column store's bulk loader expects; the NULL cells go to a separate
    delete list.
    """
    c = cells_of(P.master(spark, data_dir))
    root = new_work_dir(spark, "product_cells")
    (c.where(~F.col("delete_cell")).repartitionByRange("row_key").sortWithinPartitions("row_key", "qualifier")
     .write.parquet(os.path.join(root, "put")))
    c.where(F.col("delete_cell")).select("row_key", "family", "qualifier").write.parquet(os.path.join(root, "delete"))
    return c


def _round_trip(spark: SparkSession, data_dir: str, fmt: str, options: dict[str, str] | None = None) -> DataFrame:
    path = os.path.join(new_work_dir(spark, f"product_{fmt.split('.')[-1].lower()}"), "table")
    store_table(P.master(spark, data_dir), path, fmt, options)
    return read_table(spark, path, fmt, P.MASTER_SCHEMA, options)


def store_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master stored as ORC and read back with its declared schema."""
    return _round_trip(spark, data_dir, "orc")


def store_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master stored as Avro and read back with its declared schema."""
    return _round_trip(spark, data_dir, "avro")


def store_connector(spark: SparkSession, data_dir: str, fmt: str = "json",
                    options: dict[str, str] | None = None) -> DataFrame:
    """The master stored through a caller-named format with its options, read back."""
    opts = options if options is not None else {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return _round_trip(spark, data_dir, fmt, opts)


def catalog_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the master, its violations and its history as catalog tables with comments and properties."""
    root = new_work_dir(spark, "product_catalog")
    m = P.master(spark, data_dir)
    master_path = os.path.join(root, "master")
    store_table(m, master_path, "parquet", partition_by=["mdm_statusreg"])
    rules = P.feed_rules()
    v = Q.violations(Q.flag(m, rules), rules, P.MASTER_COLUMNS, run_id="catalog_register")
    v.write.parquet(os.path.join(root, "violations"))
    hist_schema = ("product_code string, mdm_columnname string, mdm_oldvalue string, mdm_newvalue string, "
                   "mdm_fhchange timestamp, mdm_processchange string")
    spark.createDataFrame([], hist_schema).write.parquet(os.path.join(root, "oldvalue"))
    props = {"data_owner": "product data", "frequency": "monthly"}
    register_table(spark, "product_master", master_path, P.MASTER_SCHEMA, ["mdm_statusreg"],
                   comment="Product master, one row per product code", properties=props)
    register_table(spark, "product_master_dq", os.path.join(root, "violations"),
                   ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in v.schema.fields),
                   comment="Rows of product_master failing quality rules", properties=props)
    register_table(spark, "product_master_oldvalue", os.path.join(root, "oldvalue"), hist_schema,
                   comment="Changed cells of product_master", properties=props)
    rows = []
    for name in ("product_master", "product_master_dq", "product_master_oldvalue"):
        parts = spark.sql(f"SHOW PARTITIONS {name}").count() if name == "product_master" else 0
        rows.append((name, spark.table(name).count(), parts))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, partitions bigint")
