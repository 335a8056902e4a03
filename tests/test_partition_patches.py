"""Patching one day's partition, emptied months and kept violations (rows made up for the tests)."""

import tempfile

import pytest

from tidewarden.plans import txn_loads as L
from tidewarden.spec import LoadFailed

HEADER = "periodo|empresa|app|producto|cantidad|precio|idTx"


def sales(spark, table):
    return {(r.periodo, r.idtx): r.cantidad for r in L.daily_table(spark, table).read().collect()}


def test_patch_names_its_partition_and_changes_only_listed_keys(spark):
    table = tempfile.mkdtemp(prefix="run-") + "/daily"
    rows = [("20240101", "E0001", "web", "P1", 1, 10, "a"), ("20240101", "E0001", "web", "P1", 2, 10, "b"),
            ("20240102", "E0001", "web", "P1", 3, 10, "a")]
    L.daily_table(spark, table).publish(spark.createDataFrame(rows, L.TABLE_SCHEMA))
    before = sales(spark, table)

    def patch(*rows):
        return spark.createDataFrame(list(rows), "periodo string, idtx string, cantidad int")

    good = patch(("20240101", "a", 7), ("20240101", "a", 7))
    for frame, day, code in [(good.drop("idtx"), "20240101", 1017), (good, None, 1044), (good, "20240102", 1045),
                             (patch(("20240101", "z", 1)), "20240101", 1045),
                             (patch(("20240101", "a", 1), ("20240101", "a", 2)), "20240101", 1046)]:
        with pytest.raises(LoadFailed) as failure:
            L.patch_partition(spark, table, frame, day)
        assert failure.value.code == code
        assert sales(spark, table) == before
    L.patch_partition(spark, table, good, "20240101")
    assert sales(spark, table) == before | {("20240101", "a"): 7}


def test_month_reloaded_without_kept_rows_is_empty(spark):
    table = tempfile.mkdtemp(prefix="run-") + "/monthly"

    def land(*lines):
        folder = tempfile.mkdtemp(prefix="run-")
        rows = [(f"txn_{day}_E0001.txt", i, text) for day, line in lines for i, text in enumerate([HEADER, line])]
        spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(f"{folder}/txn_lines.parquet")
        return folder

    first = land(("20240105", "20240105|E0001|web|P1|1|10|a"), ("20240205", "20240205|E0001|web|P1|1|10|b"))
    L.load_month(spark, first, "202401", table)
    L.load_month(spark, first, "202402", table)
    L.load_month(spark, land(("20240105", "20240105|E0001|web|P1|x|10|a")), "202401", table)
    left = spark.read.schema("load_month string, " + L.TABLE_SCHEMA).parquet(table).collect()
    assert [(r.load_month, r.idtx) for r in left] == [("202402", "b")]


def test_violations_accumulate_over_runs(spark, small_dir):
    path = tempfile.mkdtemp(prefix="run-") + "/violations"
    first = L.quarantine(spark, small_dir, path, "run-1").count()
    assert first > 0 and L.quarantine(spark, small_dir, path, "run-2").count() == first
    assert spark.read.parquet(path).count() == 2 * first
