"""Near-duplicate embeddings, found among neighbours in several random sort orders."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewarden.llm.common import groups_of_matrix, key_runs, read_table, run_bounds, stored, tile_pairs
from tidewarden.llm.components import connected_components

LEAST_COSINE = 0.98
PASSES = 16
WINDOW = 128
BITS = 63
TILE_ROWS = 1024


def matrix_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The column's vectors as rows of doubles, shorter ones filled up with zeros."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat, lengths = rows.flatten().to_numpy(zero_copy_only=False), rows.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    return out


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a @ b.T / np.linalg.norm(a, axis=1)[:, None] / np.linalg.norm(b, axis=1)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of the rows that can link, with ``x`` and ``y``, two hashes of label and vector.

    Left out are rows without id, label or vector, zero vectors and vectors with a NULL or non-finite component.
    """
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (embeddings.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
            .where(~F.coalesce(bad, F.lit(False)) & F.coalesce(F.exists("embedding", lambda v: v != 0), F.lit(False)))
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").alias("vector"),
                    F.xxhash64("label", "embedding").alias("x"), F.xxhash64("embedding", "label").alias("y")))


def sorted_passes(classes: DataFrame, passes: int, seed: int = 5) -> DataFrame:
    """``classes`` (``rep``, ``label``, ``vector``) once for each pass, in the order of label and a random hash.

    A hash joins the signs of the vector's projections on ``BITS`` random directions, the
    first one most significant, so that near vectors mostly share a long beginning.
    """
    kind = classes.schema["vector"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, rng = matrix_of(b.column("vector")), np.random.default_rng(seed)
            # drawn component by component, so that batches with longer vectors get the same ones for shorter vectors
            directions = rng.normal(size=(x.shape[1], passes, BITS))
            for p in range(passes):
                code = (x @ directions[:, p] > 0).astype(np.int64) @ (1 << np.arange(BITS)[::-1])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), p, np.int32)), pa.array(code), *b.columns],
                                                 ["pass", "code", *b.schema.names])

    order = ["pass", "label", "code", "rep"]
    return (classes.select("rep", "label", "vector").mapInArrow(run, f"pass int, code long, rep long, label long, vector {kind}")
            .repartitionByRange(*order).sortWithinPartitions(*order))


def near_in_order(rows: pa.Table, least: float, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect sorted rows of equal pass and label wherever a verified pair stands at most ``window`` places apart."""
    x, rep = matrix_of(rows.column("vector")), rows.column("rep").to_numpy()
    group = np.stack([rows.column("pass").to_numpy(), rows.column("label").to_numpy(),
                      rows.column("vector").combine_chunks().value_lengths().to_numpy()])
    a, b = [rep[:0]], [rep[:0]]
    for s in range(0, len(x), window):
        i, j = np.nonzero(cosines(x[s:s + window], x[s:s + 2 * window]) >= least)
        keep = (j > i) & (j - i <= window) & (group[:, s + i] == group[:, s + j]).all(axis=0)
        i, j = i[keep], j[keep]
        if len(i) > 4 * window:  # a dense group: a star holds it together as well as all its pairs
            rows_in, ends = np.unique(np.concatenate([i, j]), return_inverse=True)
            linked = np.zeros((len(rows_in), len(rows_in)), bool)
            linked[ends[:len(i)], ends[len(i):]] = linked[ends[len(i):], ends[:len(i)]] = True
            i, j = rows_in, rows_in[groups_of_matrix(linked)]
        a.append(rep[s + i])
        b.append(rep[s + j])
    return np.concatenate(a), np.concatenate(b)


def window_links(passes: DataFrame, least: float = LEAST_COSINE, window: int = WINDOW) -> DataFrame:
    """Links ``a``, ``b`` that connect all verified pairs of rows standing near each other in a pass.

    Each partition also hands on its first and last rows, which meet those of the
    neighbouring partitions in a second, small step.
    """
    kind = passes.schema["vector"].dataType.simpleString()
    names = ["pass", "code", "rep", "label", "vector"]

    def links(t: pa.Table) -> pa.Table:
        a, b = near_in_order(t, least, window)
        return pa.table({"a": a, "b": b})

    def handed_on(t: pa.Table, rows: pa.Schema, border: int | None = None) -> list[pa.RecordBatch]:
        """``t``, which holds links or a border's rows, with the columns of both."""
        kinds = {"a": pa.int64(), "b": pa.int64()} | {f.name: f.type for f in rows}
        return pa.table({"border": pa.array([border] * t.num_rows, pa.int32())} | {
            c: t.column(c) if c in t.column_names else pa.nulls(t.num_rows, k) for c, k in kinds.items()}).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, held = TaskContext.get().partitionId(), None, None
        for b in batches:
            now = pa.Table.from_batches([b])
            if first is None or first.num_rows < window:
                first = now.slice(0, window) if first is None else pa.concat_tables([first, now.slice(0, window - first.num_rows)])
            now = now if held is None else pa.concat_tables([held, now])
            yield from handed_on(links(now), b.schema)
            held = now.slice(max(0, now.num_rows - window))
        if held is not None:
            yield from handed_on(first, held.schema, part - 1)
            yield from handed_on(held, held.schema, part)

    found = stored(passes.select(*names).mapInArrow(
        run, f"border int, a long, b long, pass int, code long, rep long, label long, vector {kind}"), "window-links")
    borders = (found.where("border IS NOT NULL").select("border", *names)
               .groupBy("border").applyInArrow(lambda t: links(t.sort_by([(c, "ascending") for c in ("pass", "label", "code", "rep")])),
                                               "a long, b long"))
    return found.where("border IS NULL").select("a", "b").unionByName(borders).distinct()


def count_links(members: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """How many vectors each class links with directly, copies counted each: ``rep`` and ``others``.

    ``members`` holds ``component``, ``rep``, ``copies``, ``label`` and ``vector`` of each class. All
    pairs inside a component are compared, in tiles where it is large.
    """
    group = ["component", "tile_a", "tile_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in key_runs(batches, group):
            bounds = run_bounds(t, group)
            for lo, hi in zip(bounds, bounds[1:]):
                one = t.slice(lo, hi - lo)
                x, copies = matrix_of(one.column("vector")), one.column("copies").to_numpy()
                kind = np.stack([one.column("label").to_numpy(), one.column("vector").combine_chunks().value_lengths().to_numpy()])
                near = (cosines(x, x) >= least) & (kind[:, :, None] == kind[:, None]).all(axis=0)
                tile = one.column("tile").to_numpy()
                if one.column("tile_a")[0] == one.column("tile_b")[0]:
                    np.fill_diagonal(near, False)
                else:  # pairs of one tile are counted in its own group
                    near &= tile[:, None] != tile
                yield pa.RecordBatch.from_arrays([one.column("rep").combine_chunks(), pa.array(near @ copies)], ["rep", "others"])

    dealt = tile_pairs(members, ["component"], "rep", TILE_ROWS)
    return (dealt.select(*group, "tile", "rep", "copies", "label", "vector").mapInArrow(run, "rep long, others long")
            .groupBy("rep").agg(F.sum("others").alias("others")))


def near_duplicates(embeddings: DataFrame, least: float = LEAST_COSINE, passes: int = PASSES, window: int = WINDOW) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``, and name each group by its smallest id.

    ``embeddings`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Equal vectors form one class first, however many there are. The classes are sorted in
    ``passes`` random orders, and those near each other are compared; the pairs found are
    united across passes, and inside each group all links are counted. No pair under
    ``least`` links; a pair above is missed only if no pass brings it, or a chain of others
    between the two, within ``window`` places. Returns ``vec_id``, ``n_links`` and
    ``component_id`` for every row; unusable vectors link with nothing, and a row with a
    NULL id has a NULL ``component_id``.
    """
    rows = stored(usable_vectors(embeddings), "vectors")
    classes = stored(rows.groupBy("x", "y").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"),
                                                F.first("label").alias("label"), F.first("vector").alias("vector")), "classes")
    parts = connected_components(window_links(sorted_passes(classes, passes), least, window))
    members = classes.join(parts, F.col("rep") == F.col("node")).select("component", "rep", "copies", "label", "vector")
    known = (classes.select("x", "y", "rep", "copies").join(parts, F.col("rep") == F.col("node"), "left")
             .join(count_links(members, least), "rep", "left")
             .select("x", "y", F.coalesce("component", "rep").alias("component_id"),
                     (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    linked = rows.select("vec_id", "x", "y").join(known, ["x", "y"]).select("vec_id", "n_links", "component_id")
    others = (embeddings.select(F.col("vec_id").cast("long")).exceptAll(linked.select("vec_id"))
              .select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return linked.unionByName(others)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding, and whether it is the one kept of its group."""
    return (near_duplicates(read_table(spark, data_dir, "embeddings"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
