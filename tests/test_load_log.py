"""The daily sales load log counts lines, distinct rows and kept rows per file (lines made up for the test)."""

from tidewarden.plans import txn as T
from tidewarden.plans import txn_loads as L

HEADER = "periodo|empresa|app|producto|cantidad|precio|idTx"
LINES = [
    ("txn_20240101_E0001.txt", 0, HEADER),
    ("txn_20240101_E0001.txt", 1, "20240101|E0001|web|P1|2|10|t1"),
    ("txn_20240101_E0001.txt", 2, "20240101|E0001|web|P1|2|10|t1"),  # repeated line
    ("txn_20240101_E0001.txt", 3, "20240101|E0001|web|P2|1||t2"),  # missing price: excluded
    ("txn_20240101_E0001.txt", 4, "20240101|E0001|store|P3|1|5|t3"),
    ("txn_20240102_E0001.txt", 0, HEADER),
    ("txn_20240102_E0001.txt", 1, "20240102|E0001|web|P1|1|1|t1"),
    ("txn_20240102_E0001.txt", 2, "20240103|E0001|web|P1|1|1|t2"),  # a second day: the file is refused
    ("txn_20240103_E0002.txt", 0, HEADER),  # header only
]


def test_load_log_counts_and_outcomes(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")
    loads = L.check_daily_loads(T.conform(lines))
    log = {r.file_name: tuple(r)[1:] for r in L.load_log_of(loads, lines.select("file_name").distinct()).collect()}
    assert log == {
        "txn_20240101_E0001.txt": (4, 3, 2, 1, None, "applied"),
        "txn_20240102_E0001.txt": (2, 2, 2, 2, 1015, "1015"),
        "txn_20240103_E0002.txt": (0, 0, 0, 0, None, "applied"),
    }
    guard = {r.file_name: (r.kept_rows, r.periodo_values, r.error_code) for r in loads.guard.collect()}
    assert all(log[f][2:5] == g for f, g in guard.items())
