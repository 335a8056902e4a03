"""Each job equals its reference SQL on the smallest landed tables."""

import glob
import os
import tempfile

import pytest

from tests.oracle import assert_same
from tidewarden.plans import  product_sql, \
    product_views, products, txn_loads, txn_sql


def test_backfill_matches_reference_sql(spark, small_dir):
    """The first months may all fail, which leaves no rows."""
    assert_same(txn_loads.month_backfill(spark, small_dir), small_dir, txn_sql.MONTH_BACKFILL_SQL)


def test_shared_names_match_reference_sql(spark):
    """Products made up for the test, as stored ones may all have names of their own."""
    rows = [("P1", "Lamp", 1), ("P2", "Lamp", 1), ("P3", "lamp", 1), ("P4", "Desk", 1), ("P5", "Desk", 0), ("P6", None, 1), ("P7", None, 1)]
    folder = tempfile.mkdtemp(prefix="run-")
    made = spark.createDataFrame([(*r[:2], *[None] * 10, r[2]) for r in rows], products.MASTER_SCHEMA).coalesce(1)
    made.write.parquet(f"{folder}/made")
    os.rename(glob.glob(f"{folder}/made/*.parquet")[0], f"{folder}/product_master.parquet")
    assert assert_same(product_views.unique_names(spark, folder), folder, product_sql.UNIQUE_NAMES_SQL) == 2
