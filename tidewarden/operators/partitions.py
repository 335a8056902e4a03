"""Loads into partitioned tables.

A transaction table is loaded one delivery at a time. Running thousands of
deliveries as thousands of Spark jobs would serialise the cluster, so the
batch functions here compute the state that the sequence of loads leaves
behind in one distributed pass, using the fact that each load's effect only
depends on its own rows and its position in the sequence:

* replace-by-prefix: a stored prefix (e.g. day and company) holds the rows of
  the last successful load that touched it;
* keyed merge: a key holds the row of the last load that kept it;
* append: every load's kept rows.

``tidewarden.sinks.partitions`` writes a single load into an existing table, which is
what an incremental scheduler calls for each new delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewarden.functions.text import value_as_text
from tidewarden.session import broadcast_if_small, written
from tidewarden.spec import Codes

ROWS_PER_PIECE = 1_000_000  # of a partition directory that one task writes
FILES_PER_TASK = 50


def guard_one_value(kept: DataFrame, load_col: str, column: str) -> DataFrame:
    """Per load: kept rows, distinct values of ``column`` and error 1015 when several."""
    return (kept.groupBy(load_col)
            .agg(F.count(F.lit(1)).alias("kept_rows"), F.count_distinct(column).alias("periodo_values"))
            .withColumn("error_code", F.when(F.col("periodo_values") > 1, F.lit(Codes.ONE_VALUE_PARTITION))))


def replay_replace_prefix(kept: DataFrame, load_col: str, prefix: list[str], load_ok: DataFrame | None = None,
                          order_col: str | None = None, touched: DataFrame | None = None) -> DataFrame:
    """Rows left by replacing each prefix with the rows of the last load touching it.

    ``kept`` holds the kept rows of every load, tagged by ``load_col``;
    ``load_ok`` lists the loads that succeeded (others change nothing). Loads
    run in ``order_col`` order (default ``load_col``). The last load per prefix is settled
    first and broadcast if there are few, so the rows themselves need no shuffle and a hot
    prefix costs nothing extra. ``touched`` may give the loads with the prefixes they hold, if
    those are known already.
    """
    order_col = order_col or load_col
    place = list(dict.fromkeys([load_col, order_col, *prefix]))
    touched = written((kept if touched is None else touched).select(*place).distinct(), "touched-prefixes")
    if load_ok is not None:
        touched = touched.join(load_ok, on=load_col, how="left_semi")
    last = touched.groupBy(*[F.col(c).alias(f"_of_{c}") for c in prefix]).agg(F.max(order_col).alias("_last"))
    current = touched.join(last, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in prefix] + [F.col(order_col) == F.col("_last")],
                           "left_semi").select(*[F.col(c).alias(f"_at_{c}") for c in place])
    current = broadcast_if_small(written(current, "last-loads"))
    return kept.join(current, [F.col(c).eqNullSafe(F.col(f"_at_{c}")) for c in place], "left_semi")


def replay_keyed_merge(kept: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """Rows left by merging loads in order: each key keeps its last loaded row."""
    w = Window.partitionBy(*key).orderBy(F.col(order_col).desc())
    return kept.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def replay_change_trace(kept: DataFrame, key: list[str], order_col: str, tracked: list[str]) -> DataFrame:
    """Cells changed when a later load replaces a key's stored row.

    One row per (load, key, column) where the value differs NULL-safely from
    the row stored by the previous load of that key. First inserts give none.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order_col))
    schema = {f.name: f.dataType for f in kept.schema.fields}
    prev = kept.select(*kept.columns, *[F.lag(c).over(w).alias(f"_prev_{c}") for c in tracked],
                       F.lag(F.lit(1)).over(w).alias("_has_prev"))
    cells = [
        F.when(F.col("_has_prev").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_prev_{c}")),
               F.struct(F.lit(c.lower()).alias("mdm_columnname"),
                        value_as_text(F.col(f"_prev_{c}"), schema[c]).alias("mdm_oldvalue"),
                        value_as_text(F.col(c), schema[c]).alias("mdm_newvalue")))
        for c in tracked
    ]
    return (prev.select(order_col, *key, F.explode(F.array_compact(F.array(*cells))).alias("_c"))
            .select(order_col, *key, "_c.*"))


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], mode: str = "errorifexists",
                      fmt: str = "parquet", dynamic: bool = True) -> None:
    """Write Hive-style partition directories; overwrite touches only written partitions.

    A dynamic overwrite ends by moving one directory after the other, which takes long for
    many of them. So a new table is written plainly, which is the default.

    Rows are stored and counted first. Then each directory is written by one task, as one file,
    unless it holds over ``ROWS_PER_PIECE`` rows: those are dealt evenly to as many tasks as it
    takes. So the number of files follows the directories and rows, not the shuffle's settings.
    A task gets about ``FILES_PER_TASK`` files, since opening one can take longer than its rows.
    """
    rows = written(df, "rows-to-write")
    pieces = F.ceil(F.count(F.lit(1)) / ROWS_PER_PIECE).alias("_pieces")
    sizes = rows.groupBy(*[F.col(c).alias(f"_of_{c}") for c in partition_by]).agg(F.count(F.lit(1)).alias("_rows"), pieces)
    total, files, most = sizes.agg(F.sum("_rows"), F.sum("_pieces"), F.max("_pieces")).first()
    piece = F.lit(0)
    if most and most > 1:
        large = F.broadcast(sizes.where("_pieces > 1").drop("_rows"))
        rows = rows.join(large, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in partition_by], "left")
        piece = F.monotonically_increasing_id() % F.coalesce("_pieces", F.lit(1))
    tasks = 1 + (total or 0) // ROWS_PER_PIECE + (files or 0) // FILES_PER_TASK
    dealt = rows.withColumn("_piece", piece).repartition(tasks, *partition_by, "_piece").select(*df.columns)
    w = dealt.write.mode(mode).format(fmt).partitionBy(*partition_by)
    if mode == "overwrite" and dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.save(path)


CHANGES = ["inserted", "updated", "moved_in", "moved_out"]


def partition_changes(pairs: DataFrame, partition_by: list[str], by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Count, per partition, the rows that a merge inserts, updates in place and moves in or out.

    ``pairs`` holds each key's stored row ``old`` and merged row ``new`` as structs; a missing
    one is NULL. Equal rows count nowhere, and partitions without any change have no row.
    ``by`` names columns of ``pairs`` to count separately, such as the load.
    """
    def part(side: str) -> Column:
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in partition_by])

    def event(side: str, what: str) -> Column:
        return F.struct(part(side).alias("part"), F.lit(what).alias("what"))

    events = (F.when(F.col("old").isNull(), F.array(event("new", "inserted")))
              .when(part("old") == part("new"), F.array(event("new", "updated")))
              .otherwise(F.array(event("old", "moved_out"), event("new", "moved_in"))))
    return (pairs.where(F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).select(*by, F.explode(events).alias("e"))
            .groupBy(*by, "e.part").agg(*[F.count_if(F.col("e.what") == w).alias(w) for w in CHANGES])
            .select(*by, "part.*", *CHANGES))
