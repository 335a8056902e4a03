"""Partitioned tables: stopped loads, merges that move rows, and the batch jobs against loads run one by one (rows made up)."""

import os
import tempfile
import uuid
from datetime import date

import pytest

from tidewarden.plans import txn as T
from tidewarden.plans import txn_loads as L

HEADER = "periodo|empresa|app|producto|cantidad|precio|idTx"
FILES = {
    "txn_20240105_E0001.txt": ["20240105|E0001|web|P1|1|10|a", "20240105|E0001|store|P1|2|10|b", "20240104|E0001|web|P1|1|10|z"],
    "txn_20240105_E0002.txt": ["20240105|E0002|web|P1|3|10|c", "20240105|E0002|we:b b%|P1|3|10|d"],
    "txn_20240105_E0001_r1.txt": ["20240105|E0001|web|P1|1|10|a", "20240105|E0001|phone|P1|2|10|b", "20240105|E0002|web|P1|4|10|c"],
    "txn_20240106_E0001.txt": ["20240106|E0001|web|P2|1|10|a", "20240106|E0001|web|P2|x|10|b"],
    "txn_20240210_E0001.txt": ["20240210|E0001|web|P2|1|10|a"],
    "txn_20240301_E0001.txt": ["20240229|E0001|web|P2|1|10|a", "20240301|E0001|web|P2|null|10|b"],
}


@pytest.fixture(scope="module")
def landed(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [(name, i, line) for name, lines in FILES.items() for i, line in enumerate([HEADER, *lines])]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(f"{folder}/txn_lines.parquet")
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()))


def load(name):
    _, day, company, *again = name[:-4].split("_")
    return date(int(day[:4]), int(day[4:6]), int(day[6:])), company, bool(again)


def most_tasks(spark, job):
    """What ``job`` returns, and the number of tasks in its largest stage."""
    sc, group = spark.sparkContext, uuid.uuid4().hex
    sc.setJobGroup(group, "")
    try:
        result = job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    return result, max(s.numTasks for s in stages if s)


def test_partitions_are_not_looked_up_in_a_task_each(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    parts = [("20240105", f"E{i // 3:04d}", f"web{i % 3}") for i in range(60)]
    lines = [f"{'|'.join(p)}|P1|1|10|{i}" for i, p in enumerate(parts)]
    again = [f"{'|'.join(p)}|P1|7|10|{i}" for i, p in enumerate(parts[:20])]
    made = [(name, i, line) for name, found in (("txn_20240105_E0001.txt", lines), ("txn_20240105_E0001_r1.txt", again))
            for i, line in enumerate([HEADER, *found])]
    landed = spark.createDataFrame(made, "file_name string, line_no bigint, line string")
    landed.write.parquet(f"{folder}/patched/txn_lines.parquet")
    landed.where("file_name NOT LIKE '%r1.txt'").write.parquet(f"{folder}/txn_lines.parquet")
    report, tasks = most_tasks(spark, lambda: rows(L.partition_report(spark, folder)))
    assert report == [(*p, 1) for p in parts] and tasks < 60
    patched, tasks = most_tasks(spark, lambda: L.selective_partition(spark, f"{folder}/patched").collect())
    assert sorted(r.cantidad for r in patched) == [1] * 40 + [7] * 20 and tasks < 60


def test_merging_files_one_by_one_gives_the_batch_results(spark, landed):
    path = tempfile.mkdtemp(prefix="run-") + "/master"
    table, changes, before = L.daily_table(spark, path), [], {}
    for name in sorted(FILES):
        found = rows(L.merge_daily_file(spark, landed, path, *load(name)))
        now = {r[:3]: r.folder for r in table.partitions().collect()}
        assert {p for p in before.keys() | now.keys() if before.get(p) != now.get(p)} == {r[1:4] for r in found}  # others keep their files
        changes, before = changes + found, now
    assert changes == rows(L.changed_partitions(spark, landed))
    assert ("txn_20240105_E0001_r1.txt", "20240105", "E0001", "store", 0, 0, 0, 1) in changes
    assert any(c[6] for c in changes) and any(c[7] for c in changes)
    assert rows(table.read()) == rows(L.partitioned_master(spark, landed))
    assert L.merge_daily_file(spark, landed, path, *load(sorted(FILES)[-1])).count() == 0  # a rerun changes nothing


def test_backfill_stops_at_the_first_failed_month(spark, landed):
    path = tempfile.mkdtemp(prefix="run-") + "/months"
    got = L.month_backfill(spark, landed, date(2024, 1, 1), 4, path)
    assert {r.load_month for r in got.collect()} == {"202401", "202402"} and got.count() == 7
    assert rows(spark.read.parquet(path + "_loads").fillna(0)) == [("202401", 0), ("202402", 0), ("202403", 1015)]
    assert rows(spark.read.parquet(path + "_dq").select("month", "dq_dq_id")) == [("202401", 5), ("202403", 5)]
    assert L.month_backfill(spark, landed, date(2023, 12, 1), 2).count() == 0  # no files
    assert L.month_backfill(spark, landed, date(2024, 3, 1), 1).count() == 0


def test_redelivery_with_a_header_only_still_shows_its_original(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [("txn_20240105_E0001.txt", 0, HEADER), ("txn_20240105_E0001.txt", 1, "20240105|E0001|web|P1|1|10|a"),
            ("txn_20240105_E0001_r1.txt", 0, HEADER), ("txn_20240105_E0002.txt", 0, HEADER), ("txn_20240105_E0002.txt", 1, "20240105|E0002|web|P1|1|10|b")]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(f"{folder}/txn_lines.parquet")
    assert [(r.idtx, r.delivery) for r in T.union_deliveries(spark, folder).collect()] == [("a", "original")]
