"""Correction files applied in one batch equal applying them one file at a time (rows made up for the tests)."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tidewarden.plans.product_store import patch_master
from tidewarden.plans.products import MASTER_SCHEMA

T0 = datetime(2023, 1, 1)
PATCH_SCHEMA = "patch_file string, line_no bigint, product_code string, unit_price decimal(10,4), stock int"


def master(spark):
    rows = [("P1", "a", "C", Decimal("1.0000"), 10, 1.0, T0, "", T0, None, "p", None, 1),
            ("P2", "b", "C", Decimal("2.0000"), 20, 1.0, T0, "", T0, None, "p", None, 1),
            ("P3", "c", "C", Decimal("3.0000"), None, 1.0, T0, "", T0, None, "p", None, 0)]
    return spark.createDataFrame(rows, MASTER_SCHEMA)


PATCHES = [
    ("patch_price_20240210_S00.csv", 0, "P1", Decimal("1.5000"), None),
    ("patch_stock_20240215_S00.csv", 0, "P1", None, 11), ("patch_stock_20240215_S00.csv", 1, "P3", None, None),
    ("patch_price_20240220_S00.csv", 0, "P2", Decimal("2.5000"), None),
    ("patch_price_20240220_S00.csv", 1, "P2", Decimal("2.6000"), None),  # listed twice: 1046
    ("patch_price_20240221_S00.csv", 0, "p1", Decimal("9.0000"), None),  # unknown code: 1045
    ("patch_price_20240222_S00.csv", 0, "P2", None, None),  # missing price: 1023
    ("patch_price_20240301_S00.csv", 0, "P1", Decimal("1.5000"), None),  # same value: no change stamp
]


def test_outcomes_and_values(spark):
    new, outcomes = patch_master(master(spark), spark.createDataFrame(PATCHES, PATCH_SCHEMA))
    got = {r.patch_file: r.outcome for r in outcomes.collect()}
    assert got == {"patch_price_20240210_S00.csv": "applied", "patch_stock_20240215_S00.csv": "applied",
                   "patch_price_20240220_S00.csv": "1046", "patch_price_20240221_S00.csv": "1045",
                   "patch_price_20240222_S00.csv": "1023", "patch_price_20240301_S00.csv": "applied"}
    sizes = {r.patch_file: (r.file_date.isoformat(), r.patch_rows) for r in outcomes.collect()}
    assert sizes["patch_price_20240220_S00.csv"] == ("2024-02-20", 2)
    assert sizes["patch_stock_20240215_S00.csv"] == ("2024-02-15", 2)
    assert sizes["patch_price_20240301_S00.csv"] == ("2024-03-01", 1)
    rows = {r.product_code: r for r in new.collect()}
    assert rows["P1"].unit_price == Decimal("1.5000") and rows["P1"].stock == 11
    assert rows["P1"].mdm_fhchange == datetime(2024, 2, 15, 7) and rows["P1"].mdm_processchange == "patch_products"
    assert rows["P2"].unit_price == Decimal("2.0000") and rows["P2"].mdm_fhchange is None
    assert rows["P3"].stock is None and rows["P3"].mdm_fhchange is None  # NULL to NULL is no change


def test_batch_equals_one_file_at_a_time(spark):
    patches = spark.createDataFrame(PATCHES, PATCH_SCHEMA)
    batch, _ = patch_master(master(spark), patches)
    current = master(spark)
    for name in sorted({p[0] for p in PATCHES}, key=lambda n: (n.split("_")[2], n)):
        current, _ = patch_master(current, patches.where(F.col("patch_file") == name))
        current = spark.createDataFrame(current.collect(), MASTER_SCHEMA)
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, current.collect()))
