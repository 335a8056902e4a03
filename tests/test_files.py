"""Tables of a fixed number of files (rows made up for the tests)."""

import os
import tempfile

from pyspark.sql import functions as F

from tidewarden.sinks.files import deal, store_table


def test_numbered_rows_reach_every_file(spark):
    rows = spark.range(0, 1000, 1, 1)
    parts = deal(rows, 8, F.col("id")).select("id", F.spark_partition_id().alias("part")).collect()
    assert all(r.part == r.id % 8 for r in parts) and len(parts) == 1000
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    store_table(rows, path, "parquet", num_files=8, number=F.lit(3))  # one number for all rows would fill one file only
    back = spark.read.parquet(path)
    assert len(back.inputFiles()) == 8 and back.count() == 1000
