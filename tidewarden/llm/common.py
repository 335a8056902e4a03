"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewarden.plans.common import read_landed
from tidewarden.session import new_work_dir

BATCH_ROWS = 500


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and keep the batches sent to Python small, as texts can be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return read_landed(spark, data_dir, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: computed once, and safe when executors are lost."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def texts_of(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """The column's texts, NULL as the empty text."""
    return ["" if x is None else x for x in column.to_pylist()]


def key_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that never split rows of equal ``keys``.

    Keys are integer columns without NULL. Memory is bounded by a batch and the longest run.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        end = tuple(c[-1] for c in cols)
        start = int(np.argmax(np.logical_and.reduce([c == e for c, e in zip(cols, end)])))
        if start or end != last:
            if start:
                held.append(batch.slice(0, start))
            if held:
                yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(start))
        last = end
    if held:
        yield pa.Table.from_batches(held)


def run_bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Start of each run of equal keys, and the row count at the end."""
    n = table.num_rows
    change = np.zeros(max(n - 1, 0), bool)
    for k in keys:
        c = table.column(k).to_numpy()
        change |= c[1:] != c[:-1]
    return np.concatenate([[0], np.flatnonzero(change) + 1, [n]])


def tile_pairs(rows: DataFrame, keys: list[str], spread: str, tile_rows: int) -> DataFrame:
    """Deal the rows of each key into groups small enough for one task, so that any two rows meet in a group.

    A key with more than ``tile_rows`` rows is cut into tiles by a hash of ``spread``; each
    pair of tiles is one group (``tile_a`` <= ``tile_b``), and ``tile`` tells a row's own.
    Two rows of one tile meet in the group whose two tiles are equal, and again in the
    others of that tile. Keys with a single row are left out. Keys must not be NULL.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    dealt = (rows.join(counts, keys)
             .withColumn("tiles", F.ceil(F.col("n") / tile_rows).cast("int"))
             .withColumn("tile", F.pmod(F.xxhash64(spread), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumn("tile_a", F.least("tile", "other")).withColumn("tile_b", F.greatest("tile", "other"))
             .drop("n", "tiles", "other"))
    group = [*keys, "tile_a", "tile_b"]
    return dealt.repartition(*group).sortWithinPartitions(*group)


def groups_of_matrix(linked: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric boolean matrix with the first row it is connected to."""
    n = len(linked)
    label = np.full(n, -1)
    for i in range(n):
        if label[i] >= 0:
            continue
        label[i] = i
        front = np.array([i])
        while len(front):
            found = linked[front].any(axis=0) & (label < 0)
            label[found] = i
            front = np.flatnonzero(found)
    return label
