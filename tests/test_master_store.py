"""Versioned master loads on the smallest landed tables: failures change nothing, reruns resume."""

import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tidewarden.operators import quality as Q
from tidewarden.plans import products as P
from tidewarden.plans.product_store import MasterStore
from tidewarden.sinks.versions import VersionedTable
from tidewarden.spec import Codes, LoadFailed, Severity


def test_failed_load_leaves_master_and_rerun_resumes(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-")
    store = MasterStore.start(spark, root, P.master(spark, small_dir))
    before = sorted(map(tuple, store.current().collect()))
    try:
        store.load_snapshot(small_dir, date(2024, 1, 1), max_new_fraction=0.0)
    except LoadFailed as e:
        assert e.code == 1006
    else:
        raise AssertionError("limit not enforced")
    assert sorted(map(tuple, store.current().collect())) == before
    assert store.table.current_version() == 1

    assert store.backfill(small_dir, date(2024, 1, 1), 2, None) is None
    done = store.table.current_version()
    again = MasterStore.start(spark, root, P.master(spark, small_dir))
    assert again.backfill(small_dir, date(2024, 1, 1), 2, None) is None
    assert again.table.current_version() == done  # nothing reloaded
    assert again.table.read(1).count() == len(before)  # the first version stays as backup


def test_date_without_files_fails_and_changes_nothing(spark, small_dir):
    store = MasterStore.start(spark, tempfile.mkdtemp(prefix="run-"), P.master(spark, small_dir))
    assert store.backfill(small_dir, date(2024, 4, 1), 1, None) == date(2024, 4, 1)
    assert store.table.current_version() == 1


def test_failed_error_rule_and_row_limit_stop_a_load(spark, small_dir):
    store = MasterStore.start(spark, tempfile.mkdtemp(prefix="run-"), P.master(spark, small_dir))
    rule = Q.matches(7, "category", "^no such category$", Severity.ERROR)
    for options, code in (({"rules": [rule]}, rule.code), ({"max_new_rows": 0}, Codes.MAX_NEW_ROWS)):
        with pytest.raises(LoadFailed) as stopped:
            store.load_snapshot(small_dir, date(2024, 1, 1), **options)
        assert stopped.value.code == code
    assert store.table.current_version() == 1
    assert spark.read.parquet(f"{store.root}/rule_violations").count() > 0


def test_replay_restarted_after_corrections_applies_nothing_twice(spark, small_dir, monkeypatch):
    whole = MasterStore.start(spark, tempfile.mkdtemp(prefix="run-"), P.master(spark, small_dir))
    whole.replay(small_dir)
    stopped = MasterStore.start(spark, tempfile.mkdtemp(prefix="run-"), P.master(spark, small_dir))
    load = MasterStore.load_snapshot

    def stop_in_march(self, data_dir, when, *args, **kwargs):
        if when == date(2024, 3, 1):
            raise KeyboardInterrupt
        return load(self, data_dir, when, *args, **kwargs)

    monkeypatch.setattr(MasterStore, "load_snapshot", stop_in_march)
    with pytest.raises(KeyboardInterrupt):
        stopped.replay(small_dir)
    monkeypatch.undo()
    stopped.replay(small_dir)
    assert stopped.replay(small_dir) == []
    columns = [c for c in P.MASTER_COLUMNS if c in ("product_code", "unit_price", "stock", "mdm_statusreg")]
    rows = [sorted(map(tuple, s.current().select(*columns).collect()), key=str) for s in (whole, stopped)]
    assert rows[0] == rows[1]


def test_retain_keeps_the_current_version_and_backups_besides(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="run-"))
    for i in range(4):
        table.commit(spark.range(i), f"load {i}", "test", datetime(2024, 1, 1))
    assert table.retain(2) == [1]
    assert table.retain(0) == [2, 3]
    assert table.read().count() == 3


def test_load_stopped_while_writing_can_be_repeated(spark, small_dir, monkeypatch):
    whole = MasterStore.start(spark, tempfile.mkdtemp(prefix="run-"), P.master(spark, small_dir))
    whole.load_snapshot(small_dir, date(2024, 1, 1))
    stopped = MasterStore.start(spark, tempfile.mkdtemp(prefix="run-"), P.master(spark, small_dir))

    def stop_after_writing(self, *args):
        raise KeyboardInterrupt

    monkeypatch.setattr(VersionedTable, "_append_log", stop_after_writing)
    with pytest.raises(KeyboardInterrupt):
        stopped.load_snapshot(small_dir, date(2024, 1, 1))
    monkeypatch.undo()
    assert stopped.table.current_version() == 1
    again = MasterStore.start(spark, stopped.root, P.master(spark, small_dir))
    assert again.backfill(small_dir, date(2024, 1, 1), 1, None) is None
    assert sorted(map(str, again.current().collect())) == sorted(map(str, whole.current().collect()))


def test_rules_on_the_merged_master_refuse_a_load(spark, small_dir):
    store = MasterStore.start(spark, tempfile.mkdtemp(prefix="run-"), P.master(spark, small_dir))
    shared = Q.unique(1, ["category"], Severity.ERROR, code=Codes.UNIQUE)  # no master has a category for each product
    dates = [date(2024, 1, 1), date(2024, 5, 1)]
    assert store.load_all(small_dir, dates, master_rules=[shared]) == dict(zip(dates, (Codes.UNIQUE, Codes.NO_SOURCE_FILE)))
    assert store.table.current_version() == 1
    violations = spark.read.parquet(f"{store.root}/rule_violations")
    assert {r.dq_error_code for r in violations.collect()} == {Codes.UNIQUE}
    stored_only = P.master(spark, small_dir).join(P.product_lines(spark, small_dir).select(F.trim(F.substring("line", 1, 12)).alias("product_code")), "product_code", "left_anti")
    assert violations.join(stored_only, "product_code", "left_semi").isEmpty()  # products in no snapshot are marked as deleted
    assert sorted(r.outcome for r in spark.read.parquet(f"{store.root}/load_log").collect()) == ["1003", "2006"]
