"""Tasks stay small however well the rows compress (rows made up for the tests)."""

from pyspark.sql import functions as F

from tidewarden.operators import quality as Q
from tidewarden.plans import txn as T
from tidewarden.session import written


def sales(spark, n):
    return spark.range(0, n, 1, 1).select(
        F.lit("txn_20240101_E0001.txt").alias("file_name"), F.col("id").alias("line_no"), F.lit("20240101").alias("periodo"),
        F.lit("E0001").alias("empresa"), F.lit("web").alias("app"), F.lit("P1").alias("producto"), F.lit(1).alias("cantidad"),
        F.lit(2).alias("precio"), F.concat(F.lit("T"), F.floor(F.col("id") / 2)).alias("idtx"))


def test_stored_rows_are_split_into_files_by_their_number(spark):
    back = written(sales(spark, 1000), "rows", 100)
    assert len(back.inputFiles()) == 10 and back.count() == 1000


def test_repeated_keys_are_found_without_moving_the_stored_rows(spark):
    rows = written(sales(spark, 1000), "rows")
    rules = [Q.unique(1, T.KEY, Q.Severity.EXCLUDE), Q.not_null(2, "precio")]
    settled, plain = (Q.run_rules(rows, rules, settle_keys=s) for s in (True, False))
    assert "Exchange hashpartitioning" not in settled.violations._jdf.queryExecution().executedPlan().toString()
    assert sorted(settled.violations.collect()) == sorted(plain.violations.collect())
    assert settled.violations.count() == 1000


def test_rows_are_dealt_out_before_they_are_collapsed(spark):
    found = T.collapse(sales(spark, 1000), ["file_name"])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [line_no" in plan
    assert found.agg(F.count("*"), F.sum("copies"), F.min("copies"), F.sum("line_no")).first()[:] == (500, 1000, 2, 249500)
