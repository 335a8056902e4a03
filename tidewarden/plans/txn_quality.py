"""Quality runs over a month of sales: user-written rules and the two-phase severity order."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewarden.operators import quality as Q
from tidewarden.plans import txn as T
from tidewarden.plans.txn_loads import TABLE_SCHEMA
from tidewarden.session import ROWS_PER_FILE, new_work_dir, written
from tidewarden.sinks.partitions import PartitionedTable
from tidewarden.spec import Codes, Severity


def february_originals(spark: SparkSession, data_dir: str, month: str = "202402") -> DataFrame:
    rows = T.conformed(spark, data_dir)
    return rows.where(F.col("file_name").startswith(f"txn_{month}") & ~T.is_redelivery())


def custom_rules() -> list[Q.Rule]:
    """User-written rules with tolerances; row rules fail on a NULL result."""
    channels = ", ".join(f"'{c}'" for c in T.CHANNELS)
    return [
        Q.row_rule(1, "cantidad > 0", 1, tolerance_fraction=0.02, column="cantidad"),
        Q.row_rule(2, "precio BETWEEN 1 AND 10000", 2, tolerance_rows=100, column="precio"),
        Q.row_rule(3, f"app IN ({channels})", 3, tolerance_rows=50, tolerance_fraction=0.001, column="app"),
        Q.aggregate_rule(4, "sum(cantidad) > 0 AND count(DISTINCT empresa) >= 2", 4),
    ]


def custom_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and aggregate rules with row-count and fraction tolerances on February's original files."""
    rows = february_originals(spark, data_dir)
    rules = custom_rules()
    return Q.summary(Q.flag(rows, rules), rules, source=rows).select(
        "dq_id", "dq_error_code", "rows_total", "rows_ok", "rows_error", "is_error")


def two_phase_rules() -> list[Q.Rule]:
    """Exclusion rules first; the rule's own severity decides its phase."""
    return [
        Q.between(1, "cantidad", 1, 100, Severity.EXCLUDE, code=Codes.NUMBER_RANGE),
        Q.unique(2, T.KEY, Severity.EXCLUDE),
        Q.matches(3, "producto", r"^P[0-9]{9}$", Severity.WARNING),
        Q.not_null(4, "precio", Severity.ERROR),
        Q.matches(5, "empresa", r"^E[0-9]{4}$", Severity.WARNING),
    ]


def load_month_rows(rows: DataFrame, month: str, table: str) -> DataFrame:
    """Check one month's rows by ``two_phase_rules`` and, if no ERROR rule fails, make the kept rows that month in ``table``.

    Violations are appended to ``<table>_dq`` before anything else. A failed ERROR rule then stops
    the load, which leaves the table as it was. ``<table>_loads`` gets the month with the failed
    rule's code, or NULL for a month that loaded. Returns the summary, one row per rule.
    """
    spark = rows.sparkSession
    res = Q.run_rules(written(rows, "month-rows", ROWS_PER_FILE), two_phase_rules(), run_id=f"sales-{month}", settle_keys=True)
    res.violations.write.mode("append").parquet(table + "_dq")
    summary = written(res.summary, "month-summary")
    failed = summary.where("is_error").orderBy("dq_id").first()
    if failed is None:
        month_table(spark, table).publish(res.kept.select(F.lit(month).alias("load_month"), *T.FIELDS), spark.createDataFrame([(month,)], "load_month string"))
    spark.createDataFrame([(month, failed.dq_error_code if failed else None)], "month string, error_code int") \
        .write.mode("append").parquet(table + "_loads")
    return summary


def month_table(spark: SparkSession, path: str) -> PartitionedTable:
    """The sales table at ``path`` that whole months are loaded into."""
    return PartitionedTable(spark, path, "load_month string, " + TABLE_SCHEMA, ["load_month"])


def severity_two_phase(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load February's original sales and report what each rule saw, exclusion rules before warning and error rules.

    ``table`` gets the month if it loads, by default in a folder of its own.
    """
    rows = T.collapse(february_originals(spark, data_dir), ["file_name"]).select("file_name", "line_no", *T.FIELDS)
    table = table or os.path.join(new_work_dir(spark, "txn_quality"), "table")
    return load_month_rows(rows, "202402", table).select(
        "dq_id", "dq_error_code", "dq_notification", "rows_total", "rows_ok", "rows_error")
