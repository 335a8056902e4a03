"""Loading daily files one at a time through the entry point gives the batch job's table."""

import os
import tempfile
from datetime import date

from pyspark.sql import functions as F

from tidewarden.plans import txn as T
from tidewarden.plans import txn_loads as L


def test_per_file_loads_match_batch_replay(spark, small_dir):
    names = sorted(r.file_name for r in T.txn_lines(spark, small_dir)
                   .where(F.col("file_name").startswith("txn_2024033")).select("file_name").distinct().collect())
    table = os.path.join(tempfile.mkdtemp(prefix="run-"), "daily")
    for name in names:
        parts = name[:-4].split("_")
        when = date(int(parts[1][:4]), int(parts[1][4:6]), int(parts[1][6:]))
        L.load_daily_file(spark, small_dir, table, when, parts[2], redelivery=name.endswith("_r1.txt"))
    again = L.load_daily_file(spark, small_dir, table, date(2024, 3, 30), "E0000")  # a rerun changes nothing
    assert again["outcome"] in ("applied", "1015")
    got = sorted(map(tuple, L.daily_table(spark, table).read().collect()))
    _, final = L.partition_replace_state(spark, small_dir, F.col("file_name").isin(names))
    assert got == sorted(map(tuple, final.collect()))
