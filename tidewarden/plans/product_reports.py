"""Reports for data stewards: quality issues from snapshot to snapshot, and the master beside its source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewarden.operators import quality as Q
from tidewarden.plans import products as P
from tidewarden.plans.product_sql import CONFORM_SQL, DQ_VIOLATIONS_SQL
from tidewarden.plans.product_store import MasterStore
from tidewarden.session import new_work_dir, written


def snapshot_issues(spark: SparkSession, data_dir: str, when: date) -> DataFrame:
    """``product_code`` and ``dq_dq_id`` of every rule that a product fails in the snapshot dated ``when``."""
    rules = [r for r in P.quality_rules(f"{when} 00:00:00") if r.dq_id > 1]  # rule 1 finds rows without a code
    rows = P.dq_snapshot_rows(spark, data_dir, when)
    return Q.violations(Q.flag(rows, rules), rules, ["product_code"]).select("product_code", "dq_dq_id").where("product_code IS NOT NULL").distinct()


def track_issues(issues: DataFrame, delivered: DataFrame, dates: list[date]) -> DataFrame:
    """Unbroken runs of snapshots in which a product has one issue, and how each run ended.

    ``issues`` holds ``product_code``, ``dq_dq_id`` and the snapshot's ``place`` in ``dates``,
    ``delivered`` the ``product_code`` and ``place`` of every product.
    """
    by_issue = Window.partitionBy("product_code", "dq_dq_id").orderBy("place")
    days = F.array(*[F.lit(d) for d in dates])
    runs = (issues.withColumn("run", F.col("place") - F.row_number().over(by_issue)).groupBy("product_code", "dq_dq_id", "run")
            .agg(F.min("place").alias("first"), F.count(F.lit(1)).cast("int").alias("snapshots"), (F.max("place") + 1).alias("place")))
    there = delivered.distinct().withColumn("there", F.lit(True))
    return (runs.join(there, ["product_code", "place"], "left")
            .select("product_code", "dq_dq_id", F.get(days, F.col("first")).alias("opened"), F.get(days, F.col("place")).alias("closed"), "snapshots",
                    F.when(F.col("place") == len(dates), "open").when(F.col("there"), "fixed").otherwise("gone").alias("resolution")))


def issue_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's quality issues over the monthly snapshots: when they came up, and whether they were fixed."""
    dates = list(P.SNAPSHOT_DATES)
    issues = delivered = None
    for i, when in enumerate(dates):
        found = snapshot_issues(spark, data_dir, when).withColumn("place", F.lit(i))
        codes = P.dq_snapshot_rows(spark, data_dir, when).select("product_code", F.lit(i).alias("place"))
        issues, delivered = (found, codes) if issues is None else (issues.unionByName(found), delivered.unionByName(codes))
    return track_issues(issues, delivered, dates)


def reconcile(master: DataFrame, feed: Q.QualityResult) -> DataFrame:
    """Why each product of the master or the feed differs between both; ``feed`` is the checked snapshot."""
    counted = feed.source.where("product_code IS NOT NULL").groupBy("product_code").agg(F.count(F.lit(1)).alias("feed_rows"))
    failed = feed.violations.where("product_code IS NOT NULL").groupBy("product_code").agg(F.min("dq_error_code").alias("dq_error_code"))
    stored = master.select("product_code", F.col("mdm_statusreg").alias("status"), F.struct(*P.DATA_COLUMNS).alias("old"))
    kept = feed.kept.select("product_code", F.struct(*P.DATA_COLUMNS).alias("new"))
    names = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in P.DATA_COLUMNS]))
    outcome = (F.when(F.col("old").isNull(), "not_stored").when(F.col("status") == 0, "deleted").when(F.col("new").isNull(), "excluded")
               .when(F.size(names) > 0, "corrected").otherwise("equal"))
    return (stored.join(counted, "product_code", "full_outer").join(kept, "product_code", "left").join(failed, "product_code", "left")
            .withColumn("outcome", outcome)
            .select("product_code", "outcome", F.coalesce("feed_rows", F.lit(0)).alias("feed_rows"), "dq_error_code",
                    F.when(F.col("outcome") == "corrected", F.array_join(names, ",")).alias("differing")))


def source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master after the quarter's loads and corrections beside the last snapshot, with the reason for each difference."""
    store = MasterStore.start(spark, new_work_dir(spark, "product_reconcile"), P.master(spark, data_dir))
    store.replay(data_dir)
    feed = P.checked_feed(spark, data_dir, P.SNAPSHOT_DATES[-1], materialize=True)
    return written(reconcile(store.current(), feed), "reconciled")


def _issues(place: int, day: str) -> str:
    return f"SELECT DISTINCT product_code, dq_dq_id, {place} AS place FROM ({DQ_VIOLATIONS_SQL.replace('2024-02-01', day)}) WHERE dq_dq_id > 1 AND product_code IS NOT NULL"


ISSUE_TRACKING_SQL = f"""
WITH conformed_rows AS ({CONFORM_SQL}),
issues AS ({_issues(0, '2024-01-01')} UNION ALL {_issues(1, '2024-02-01')} UNION ALL {_issues(2, '2024-03-01')}),
dates AS (SELECT * FROM (VALUES (0, DATE '2024-01-01'), (1, DATE '2024-02-01'), (2, DATE '2024-03-01')) v(place, day)),
runs AS (SELECT product_code, dq_dq_id, min(place) AS first, max(place) + 1 AS after, count(*)::INT AS snapshots
  FROM (SELECT *, place - row_number() OVER (PARTITION BY product_code, dq_dq_id ORDER BY place) AS run FROM issues) GROUP BY product_code, dq_dq_id, run)
SELECT r.product_code, dq_dq_id, o.day AS opened, c.day AS closed, snapshots, CASE WHEN c.day IS NULL THEN 'open'
  WHEN EXISTS (SELECT 1 FROM conformed_rows f WHERE f.product_code = r.product_code AND f.file_date = c.day) THEN 'fixed' ELSE 'gone' END AS resolution
FROM runs r JOIN dates o ON o.place = r.first LEFT JOIN dates c ON c.place = r.after
"""
