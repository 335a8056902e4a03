"""Exact top-k search by inner product, reading sorted lists without random access (the NRA method)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewarden.llm.common import read_table

TOP = 10
BLOCK_ROWS = 4096
QUERY_ROWS = 512
SCALE = 1024
BLOCK = "block long, ids binary, matrix binary"


def no_random_access(matrix: np.ndarray, queries: np.ndarray, need: np.ndarray, first: int = 64) -> list[np.ndarray]:
    """For each query, the rows of ``matrix`` that can be among its ``need`` best by inner product.

    Each column is one list sorted by value, read from the top where a query's weight is
    positive and from the bottom where it is negative. A value not read yet lies between
    the last one read and the list's far end, which bounds each row's score from below and
    above. Reading goes on, at first twice as far each time and then by half of what is left,
    until few rows outside the answer can reach the lower bound of the query's last answer, or
    all but a sixty-fourth of the lists is read. The rows left are a superset of the answer, as
    ties at that bound stay in; their scores are then resolved. Vectors that spread their
    weight evenly over many components need most of each list: of 64 such lists about nine
    tenths are read before the bounds leave few rows.
    """
    n = len(matrix)
    lists = np.sort(matrix, axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    left, found, depth = np.arange(len(queries)), [np.arange(n)] * len(queries), min(first, n)
    while len(left) and n - depth > n // 64:
        top, bottom = lists[n - depth], lists[depth - 1]
        high, low = matrix >= top, matrix <= bottom  # values read from each end so far
        # each value's known range, for lists read downwards and upwards
        upper = up[left] @ np.where(high, matrix, top).T + down[left] @ np.where(low, matrix, bottom).T
        lower = up[left] @ np.where(high, matrix, lists[0]).T + down[left] @ np.where(low, matrix, lists[-1]).T
        k = np.minimum(need[left], n)
        ordered = np.partition(lower, n - np.unique(k), axis=1)
        bar = ordered[np.arange(len(left)), n - k]
        can = upper >= bar[:, None]
        few = can.sum(axis=1) <= np.maximum(2 * k, n // 16)
        for q, row in zip(left[few], can[few]):
            found[q] = np.flatnonzero(row)
        left, depth = left[~few], min(2 * depth, (depth + n + 1) // 2)
    return found


def _pack(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join batches of ``vec_id`` and ``vector`` into blocks of up to ``rows`` ids and their matrix, vectors of one length each."""
    held: dict[int, pa.Table] = {}
    for b in batches:
        lengths = pc.list_value_length(b.column("vector"))
        for length in pc.unique(lengths).to_pylist():
            own = pa.Table.from_batches([b.filter(pc.equal(lengths, length))])
            own = pa.concat_tables([held[length], own]) if length in held else own
            while own.num_rows >= rows:
                yield _matrix(own.slice(0, rows))
                own = own.slice(rows)
            held[length] = own
    yield from (_matrix(t) for t in held.values() if t.num_rows)


def _matrix(t: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = pa.concat_arrays([c.flatten() for c in t.column("vector").chunks]).to_numpy(zero_copy_only=False)
    return t.column("vec_id").to_numpy(), flat.reshape(t.num_rows, -1)


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """One row per block of vectors of equal length, as bytes of 64-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _pack(batches, rows):
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(ids[0])]), pa.array([ids.tobytes()]), pa.array([matrix.astype(np.int64).tobytes()])],
                ["block", "ids", "matrix"])

    return vectors.mapInArrow(run, BLOCK)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """Each query's ``k`` best vectors by inner product, ties to the smaller ``vec_id``, never the query itself.

    Both inputs hold ``vec_id`` and ``vector``, an array of long; only vectors of one length
    are compared, and rows with a NULL in either are left out. Blocks of queries meet blocks of
    vectors, and every pair of blocks gives at most ``k`` rows for a query. Repeated rows
    count as several vectors, but those with the query's own id never answer it. An empty input
    gives an empty result. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    whole = "vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    asked = _blocks(queries.where(whole).select("vec_id", "vector"), QUERY_ROWS).toDF("asked", "query_ids", "query_matrix")
    pairs = _blocks(vectors.where(whole).select("vec_id", "vector"), BLOCK_ROWS).crossJoin(asked)  # of blocks, not of rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                yield _best(*(np.frombuffer(row[c], np.int64) for c in ("ids", "matrix", "query_ids", "query_matrix")), k)

    best = pairs.mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _best(ids: np.ndarray, flat: np.ndarray, query_ids: np.ndarray, query_flat: np.ndarray, k: int) -> pa.RecordBatch:
    """The best rows of one block for one block of queries."""
    # as doubles, in which products and sums of these integers are exact, for fast matrix products
    matrix, queries = flat.reshape(len(ids), -1).astype(float), query_flat.reshape(len(query_ids), -1).astype(float)
    if matrix.shape[1] != queries.shape[1]:
        return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 3, ["query_id", "vec_id", "score"])
    ordered = np.sort(ids)
    own = np.searchsorted(ordered, query_ids, "right") - np.searchsorted(ordered, query_ids)  # leave room for the query's own rows
    out = []
    for q, rows in enumerate(no_random_access(matrix, queries, np.full(len(queries), k) + own)):
        rows = rows[ids[rows] != query_ids[q]]
        scores = (matrix[rows] @ queries[q]).astype(np.int64)
        top = np.lexsort((ids[rows], -scores))[:k]
        out.append((np.full(len(top), query_ids[q]), ids[rows][top], scores[top]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])


def integer_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down; unusable vectors are left out.

    Unusable are NULL vectors and those that hold a NULL or non-finite component.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (embeddings.where(F.col("embedding").isNotNull() & ~F.coalesce(bad, F.lit(False)))
            .select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar vectors of every hundredth vector, as a sample to judge the embeddings by."""
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"))
    return (top_k(vectors, vectors.where("vec_id % 100 = 0"))
            .select("query_id", F.col("rank").cast("int"), "vec_id", "score"))
