"""The category report, its stored months and queries with bound values (sales made up for the tests)."""

import tempfile

from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidewarden.plans import group_sales as G
from tidewarden.sources.queries import from_query


def test_report_matches_reference_sql(spark, small_dir):
    assert assert_same(G.category_sales(spark, small_dir), small_dir, G.CATEGORY_SALES_SQL) > 0


def test_rerun_of_a_month_replaces_only_that_month(spark):
    table = tempfile.mkdtemp(prefix="run-") + "/report"

    def sales(*rows):
        return spark.createDataFrame(rows, "month string, empresa string, category string, lines bigint, units bigint, amount bigint")

    def stored(report):
        return sorted((r.month, r.category, r.amount, r.amount_share) for r in report.collect())

    first = sales(("202401", "E1", "a", 1, 1, 10), ("202401", "E1", "b", 1, 1, 30), ("202402", "E1", "a", 1, 0, 0), ("202403", "E1", "a", 1, 1, 5))
    assert stored(G.store_report(spark, first, table)) == [
        ("202401", "a", 10, 0.25), ("202401", "b", 30, 0.75), ("202402", "a", 0, None), ("202403", "a", 5, 1.0)]
    later = sales(("202401", "E1", "a", 1, 1, 7), ("202402", "E1", "a", 1, 1, 99))
    G.store_report(spark, later, table, month="202401")
    got = stored(G.store_report(spark, later, table, month="202403"))  # it has no sales any more
    assert got == [("202401", "a", 7, 1.0), ("202402", "a", 0, None)]


def test_query_values_are_bound(spark):
    names = spark.createDataFrame([("O'Hara \"x\"",), ("b",)], "name string")
    query = "SELECT name FROM {people} WHERE name = :name"
    assert [r.name for r in from_query(spark, query, {"name": "O'Hara \"x\""}, people=names).collect()] == ["O'Hara \"x\""]
    assert from_query(spark, query, {"name": "' OR '1'='1"}, people=names).count() == 0


def test_daily_sums_meet_their_categories_in_tasks_of_limited_size(spark, monkeypatch):
    monkeypatch.setattr(G, "SUMS_PER_TASK", 10)
    sales = spark.range(2000).selectExpr("if(id % 2 = 0, '20240110', '20240220') periodo", "'E1' empresa", "concat('P', id) producto",
                                         "1 cantidad", "2 precio")
    held = spark.range(1999).selectExpr("concat('P', id) product_code", "explode(array(struct('old' category, date(null) since), "
                                        "struct('new' category, date'2024-02-01' since))) c").select("product_code", "c.*")
    found = G.categorised_sales(sales, held).withColumn("task", F.spark_partition_id())
    assert found.groupBy("task").count().agg(F.max("count")).first()[0] <= 40
    assert {(r.month, r.category): r["count"] for r in found.groupBy("month", "category").count().collect()} == {
        ("202401", "old"): 1000, ("202402", "new"): 999, ("202402", "unknown"): 1}
