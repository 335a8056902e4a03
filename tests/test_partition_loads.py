"""Batch replay of per-file loads equals running the loads one by one (rows made up for the tests)."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidewarden.operators import partitions
from tidewarden.operators.partitions import replay_keyed_merge, replay_replace_prefix, write_partitioned

SCHEMA = "file_name string, periodo string, empresa string, app string, idtx string, cantidad int"
LOADS = [
    ("f1", "20240101", "E1", "web", "t1", 1), ("f1", "20240101", "E1", "store", "t2", 2),
    ("f1", "20240101", "E2", "web", "t3", 3),
    ("f2", "20240102", "E1", "web", "t4", 4),
    ("f3", "20240101", "E1", "web", "t1", 5),  # re-delivery of day 1, company E1, drops the store channel
    ("f4", "20240101", "E2", "web", "t9", 9), ("f4", "20240102", "E2", "web", "t8", 8),  # two days: rejected
]


def test_keyed_merge_keeps_last_load(spark):
    kept = spark.createDataFrame(LOADS, SCHEMA)
    out = {(r.periodo, r.idtx): r.cantidad for r in replay_keyed_merge(kept, ["periodo", "idtx"], "file_name").collect()}
    assert out[("20240101", "t1")] == 5 and out[("20240101", "t2")] == 2 and len(out) == 6


def test_a_new_table_never_replaces_another(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    rows = spark.createDataFrame(LOADS, SCHEMA)
    write_partitioned(rows, path, ["periodo", "empresa"], mode="errorifexists")
    with pytest.raises(AnalysisException):
        write_partitioned(rows, path, ["periodo", "empresa"], mode="errorifexists")
    assert spark.read.parquet(path).count() == len(LOADS)


def files_of(path):
    return sorted(str(f.parent.relative_to(path)) for f in path.rglob("*.parquet"))


def test_each_partition_folder_gets_one_file_however_the_shuffle_is_split(spark, tmp_path):
    rows = spark.range(0, 40_000, 1, 8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), (F.col("id") % 7).alias("part"))
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "64k")
    try:
        write_partitioned(rows, str(tmp_path / "table"), ["part"])
    finally:
        spark.conf.set(name, before)
    assert files_of(tmp_path / "table") == [f"part={i}" for i in range(7)]
    assert sorted(spark.read.parquet(str(tmp_path / "table")).select(*rows.columns).collect()) == sorted(rows.collect())


def test_a_large_partition_folder_is_written_in_even_pieces(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_PIECE", 100)
    part = F.when(F.col("id") >= 1000, F.lit("small")).otherwise(F.lit(None))
    rows = spark.range(0, 1050, 1, 1).select("id", part.alias("part"))
    write_partitioned(rows, str(tmp_path / "table"), ["part"])
    files = [(str(f), spark.read.parquet(str(f)).count()) for f in (tmp_path / "table").rglob("*.parquet")]
    assert sum(n for _, n in files) == 1050 and spark.read.parquet(str(tmp_path / "table")).distinct().count() == 1050
    assert [n for f, n in files if "part=small" in f] == [50]
    assert 1 < len([n for f, n in files if "part=small" not in f]) <= 10


def test_replaced_rows_are_found_without_moving_the_others(spark):
    rows = [("f1", None, "E1", 1), ("f1", "d1", "E1", 2), ("f2", "d1", "E1", 3), ("f2", "d1", "E2", 4), ("f3", "d1", "E2", 5),
            ("f4", None, "E1", 6), ("f4", None, "E1", 6)]
    kept = spark.createDataFrame(rows, "file_name string, periodo string, empresa string, n int")
    ok = spark.createDataFrame([("f1",), ("f2",), ("f4",)], "file_name string")
    left = replay_replace_prefix(kept, "file_name", ["periodo", "empresa"], ok)
    assert "Exchange hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.n for r in left.collect()) == [3, 4, 6, 6]
