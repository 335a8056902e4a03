"""Loading partner files one at a time (files made up for the test)."""

import tempfile
from datetime import date

import pytest

from tidewarden.plans import partners as P
from tidewarden.spec import LoadFailed

HEADER = "periodo|empresa|app|producto|cantidad|precio|idTx"
FILES = {
    "partner_20240105_F0001.txt": [" PERIODO |empresa|app|producto|cantidad|precio|idtx", "20240105|F0001|web|P1|2|10|a",
                                   "20240105|F0001|web|P1|2|10|a", "20240105|F0001||P2|1|5|b"],
    "partner_20240105_F0002.txt": [HEADER, "20240105|F0002|web|P1|3|10|c"],
    "partner_20240106_F0001.txt": [HEADER.replace("app", "channel"), "20240106|F0001|web|P1|2|10|d"],
    "partner_20240107_F0001.txt": [HEADER, "20240107|F0001|web|P1|x|10|e", "20240107|F0001|web|P1|1|10|f"],
    "partner_20240108_F0001.txt": [HEADER, "20240108|F0001|web|P1|1|10|g", "20240108|F0001|web|P1|2|10|g"],
    "partner_20240109_F0001.txt": [HEADER, HEADER],
}


@pytest.fixture(scope="module")
def landed(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [(name, i, line) for name, lines in FILES.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(f"{folder}/partner_lines.parquet")
    return folder


def stored(spark, table):
    return sorted((r.file_name, r.app, r.cantidad, r.idtx) for r in spark.read.schema(P.TABLE_SCHEMA).parquet(table).collect())


def test_failed_loads_raise_and_leave_the_table(spark, landed):
    table = tempfile.mkdtemp(prefix="run-") + "/sales"
    assert P.load_partner_file(spark, landed, table, date(2024, 1, 5), "F0001") == 2
    assert P.load_partner_file(spark, landed, table, date(2024, 1, 5), "F0002") == 1
    before = stored(spark, table)
    assert before == [("partner_20240105_F0001.txt", "", 1, "b"), ("partner_20240105_F0001.txt", "web", 2, "a"),
                      ("partner_20240105_F0002.txt", "web", 3, "c")]
    for day, code in [(4, 1003), (6, P.LAYOUT_DIFFERS), (7, 1023), (8, 1018), (9, P.ROW_COUNT)]:
        with pytest.raises(LoadFailed) as failure:
            P.load_partner_file(spark, landed, table, date(2024, 1, day), "F0001")
        assert failure.value.code == code
        assert stored(spark, table) == before
    assert P.load_partner_file(spark, landed, table, date(2024, 1, 5), "F0001") == 2
    assert stored(spark, table) == before
    violations = sorted((r.idtx, r.dq_dq_id, r.dq_error_code) for r in spark.read.parquet(table + "_dq").collect())
    assert violations == [("e", 5, 1023), ("g", 8, 1018), ("g", 8, 1018)]


def test_batch_load_stores_the_same_rows(spark, landed):
    rows = P.sales_load(spark, landed).collect()
    assert sorted((r.file_name[8:22], r.idtx) for r in rows) == [
        ("20240105_F0001", "a"), ("20240105_F0001", "b"), ("20240105_F0002", "c")]
    days = {(r.partner, r.day.day): (r.outcome, r.data_rows, r.failed_rows, r.stored_rows)
            for r in P.delivery_calendar(spark, landed).collect()}
    assert len(days) == 10
    assert days["F0001", 5] == ("loaded", 3, 0, 2)
    assert days["F0001", 6] == ("layout", None, None, 0)
    assert days["F0001", 8] == ("error", 2, 2, 0)
    assert days["F0001", 9] == ("rows", 0, None, 0)
    assert days["F0002", 9] == ("missing", None, None, 0)


def test_any_layout_load_finds_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    files = {
        "partner_20240105_F0001.txt": [HEADER, "20240105|F0001|web|P1|2|10|a", HEADER],
        "partner_20240105_F0002.txt": ["folio; Socio ;PERIODO;unidades;precio;producto;moneda", "c;F0002;20240105;3;10;P1;EUR", "d;F0002;20240105;3;10;P1;null"],
        "partner_20240105_F0003.txt": ["20240105|F0003|web|P1|1|10|e", "20240105|F0003|web|P1|1|10|f"],
        "partner_20240105_F0004.txt": [HEADER + "|color", "20240105|F0004|web|P1|1|10|g|red"],
        "partner_20240105_F0005.txt": [HEADER + "|folio", "20240105|F0005|web|P1|1|10|g|g"],
        "partner_20240105_F0006.txt": [HEADER.replace("precio|", ""), "20240105|F0006|web|P1|1|g"],
        "partner_20240105_F0007.txt": [HEADER, "20240105|F0007||P1|1|10|h", "20240105|F0007|null|P1|1|10|i"],
    }
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(f"{folder}/partner_lines.parquet")
    got = sorted((r.file_name[17:22], r.idtx, r.app, r.cantidad, r.moneda) for r in P.any_layout_load(spark, folder).collect())
    assert got == [("F0001", "a", "web", 2, None), ("F0002", "c", None, 3, "EUR"), ("F0002", "d", None, 3, None),
                   ("F0003", "e", "web", 1, None), ("F0003", "f", "web", 1, None)]
    outcomes = {r.file_name[17:22]: (r.outcome, r.layout) for r in P.check_files_by_name(spark.read.parquet(f"{folder}/partner_lines.parquet")).outcomes.collect()}
    assert [outcomes[f"F000{i}"][0] for i in range(1, 8)] == ["loaded", "loaded", "loaded", "layout", "layout", "layout", "error"]
    assert outcomes["F0002"][1] == "idtx,empresa,periodo,cantidad,precio,producto,moneda" and outcomes["F0004"][1].endswith("idtx,?")


def test_any_layout_load_holds_all_rows_of_the_agreed_layout(spark, small_dir):
    agreed = P.sales_load(spark, small_dir)
    whole = P.any_layout_load(spark, small_dir)
    assert agreed.exceptAll(whole.where("moneda IS NULL").drop("moneda")).isEmpty() and whole.count() > agreed.count()
