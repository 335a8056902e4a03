"""Monthly sales of the whole group, own companies and partner shops together, by product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewarden.functions.parse import parse_date
from tidewarden.plans import partners, txn_sql
from tidewarden.plans import products as P
from tidewarden.plans.partners_sql import SALES_LOAD_SQL
from tidewarden.plans.product_sql import FULL_LOAD_CTE
from tidewarden.plans.txn_loads import partition_replace_state
from tidewarden.session import new_work_dir, written
from tidewarden.sinks.partitions import PartitionedTable
from tidewarden.sources.queries import from_query

REPORT_SCHEMA = ("month string, empresa string, category string, lines bigint, units bigint, amount bigint, "
                 "amount_share double")

SUMS_PER_TASK = 200_000

# The report over daily sales with their category; without a month it covers all of them.
CATEGORY_REPORT = """
SELECT month, empresa, category, sum(lines) AS lines, sum(units) AS units, sum(amount) AS amount,
  try_divide(sum(amount), sum(sum(amount)) OVER (PARTITION BY month, empresa)) AS amount_share
FROM {sales} WHERE :month IS NULL OR month = :month GROUP BY month, empresa, category
"""


def categories_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """``product_code``, ``category`` and the day ``since`` which it holds; NULL for products stored before the first snapshot.

    Corrections never touch the category, and deleted products keep theirs, so the rows that the
    snapshot loads keep tell it all.
    """
    found = P.master(spark, data_dir).select("product_code", "category", F.lit(None).cast("date").alias("since"))
    for when in P.SNAPSHOT_DATES:
        kept = P.checked_feed(spark, data_dir, when).kept
        found = found.unionByName(kept.select("product_code", "category", F.lit(when).alias("since")))
    return found


def categorised_sales(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Sales per day, seller and category; ``unknown`` where the product wasn't stored by the end of a real day.

    Sales are summed per product before they meet the categories, so a product sold very often
    costs no more than another. Each sum then meets one row with all categories that its product
    had, in tasks of about ``SUMS_PER_TASK`` sums.
    """
    daily = written(sales.groupBy("periodo", "empresa", "producto").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("cantidad").cast("bigint")).alias("units"),
        F.sum(F.col("cantidad").cast("bigint") * F.col("precio")).alias("amount")), "daily-sales")
    first = F.lit("0001-01-01").cast("date")
    held = (categories.groupBy(F.col("product_code").alias("producto"), F.coalesce("since", first).alias("since"))
            .agg(F.max("category").alias("category"))
            .groupBy("producto").agg(F.array_sort(F.collect_list(F.struct("since", "category"))).alias("held")))
    last = F.try_element_at(F.filter("held", lambda h: h["since"] <= F.col("day")), F.lit(-1))["category"]
    return (daily.withColumn("day", parse_date("periodo")).repartition(1 + daily.count() // SUMS_PER_TASK, "producto").join(held, "producto", "left")
            .select(F.substring("periodo", 1, 6).alias("month"), "empresa", F.coalesce(last, F.lit("unknown")).alias("category"),
                    "lines", "units", "amount"))


def store_report(spark: SparkSession, sales: DataFrame, table: str, query: str = CATEGORY_REPORT, month: str | None = None) -> DataFrame:
    """Run the report's ``query`` for a ``month``, or for all, store it and return the stored report.

    ``query`` reads ``{sales}`` and may use ``:month``. Only the months reported are replaced.
    """
    report = PartitionedTable(spark, table, REPORT_SCHEMA, ["month"])
    asked = None if month is None else spark.createDataFrame([(month,)], "month string")
    report.publish(from_query(spark, query, {"month": month}, sales=sales), asked)
    return report.read()


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group's monthly sales by seller and the category that each product had on the day."""
    columns = ["periodo", "empresa", "producto", "cantidad", "precio"]
    own = partition_replace_state(spark, data_dir, materialize=True)[1].select(*columns)
    sales = categorised_sales(own.unionByName(partners.sales_load(spark, data_dir).select(*columns)), categories_over_time(spark, data_dir))
    return store_report(spark, written(sales, "categorised-sales"), new_work_dir(spark, "category-sales") + "/report")


def _kept(day: str) -> str:
    return f"SELECT product_code, category, DATE '{day}' AS since FROM ({FULL_LOAD_CTE.replace('prod_20240101', 'prod_' + day.replace('-', ''))} SELECT * FROM kept)"


CATEGORY_SALES_SQL = f"""
WITH sales AS (SELECT periodo, empresa, producto, cantidad, precio FROM ({txn_sql.PARTITION_REPLACE_SQL})
  UNION ALL SELECT periodo, empresa, producto, cantidad, precio FROM ({SALES_LOAD_SQL})),
categories AS (SELECT product_code, category, DATE '0001-01-01' AS since FROM product_master
  UNION ALL {_kept('2024-01-01')} UNION ALL {_kept('2024-02-01')} UNION ALL {_kept('2024-03-01')}),
dated AS (SELECT *, CASE WHEN regexp_full_match(periodo, '[0-9]{{8}}') THEN try_strptime(periodo, '%Y%m%d')::DATE END AS day FROM sales),
found AS (SELECT substr(periodo, 1, 6) AS month, empresa, coalesce(c.category, 'unknown') AS category, cantidad::BIGINT AS units,
    cantidad::BIGINT * precio AS amount
  FROM dated d ASOF LEFT JOIN categories c ON d.producto = c.product_code AND d.day >= c.since),
totals AS (SELECT month, empresa, category, count(*) AS lines, sum(units)::BIGINT AS units, sum(amount)::BIGINT AS amount FROM found GROUP BY 1, 2, 3)
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY month, empresa), 0) AS amount_share FROM totals
"""
