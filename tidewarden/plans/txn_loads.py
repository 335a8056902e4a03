"""Loads of the daily sales files into the governed sales tables.

Every delivered file is one load: its conformed rows with repeated lines
collapsed, checked by excluding rules, then written. The batch jobs compute
what the sequence of per-file loads (in file name order) leaves behind in one
distributed pass and write it once; see ``tidewarden.operators.partitions``.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewarden.operators import quality as Q
from tidewarden.operators.partitions import guard_one_value, partition_changes, replay_change_trace, replay_keyed_merge, \
    replay_replace_prefix, write_partitioned
from tidewarden.plans import txn as T
from tidewarden.plans.common import read_landed
from tidewarden.session import ROWS_PER_FILE, broadcast_if_small, new_work_dir, written
from tidewarden.sinks.catalog import register_table
from tidewarden.sinks.files import store_table
from tidewarden.sinks.partitions import PartitionedTable
from tidewarden.sources.text import render_template
from tidewarden.spec import Codes, LoadFailed, Severity

TABLE_SCHEMA = "periodo string, empresa string, app string, producto string, cantidad int, precio int, idtx string"


@dataclass
class DailyLoads:
    """Per-file loads checked but not yet written."""

    kept: DataFrame  # kept rows tagged with file_name
    violations: DataFrame  # one row per (row, failed rule) per load
    guard: DataFrame  # per load: kept rows, periodo values, error 1015
    checked: DataFrame  # every distinct row per load: first line, copies, day, company and whether it is kept


def check_daily_loads(rows: DataFrame, extra_rules: list[Q.Rule] = (), scope: str = "file_name",
                      materialize: bool = False) -> DailyLoads:
    """Collapse and check each load's rows; ``scope`` names the load column.

    With ``materialize`` the collapsed rows are written once as Parquet, so the
    table, the violations and the load log are all derived from one parse of the
    raw lines, and each reads only its own columns.
    """
    collapsed = T.collapse(rows, [scope])
    if materialize:
        collapsed = written(collapsed, "checked-rows", ROWS_PER_FILE)
    rules = T.load_rules() + list(extra_rules)
    flagged = Q.flag(collapsed, rules, [scope], settle_keys=materialize)
    kept = Q.drop_flags(flagged.where(~Q.any_failed(rules))).select(scope, "line_no", *T.FIELDS)
    violations = Q.violations(flagged, rules, [scope, "line_no", *T.FIELDS])
    guard = guard_one_value(kept, scope, "periodo")
    checked = flagged.select(scope, "line_no", "copies", "periodo", "empresa", (~Q.any_failed(rules)).alias("kept"))
    return DailyLoads(kept=kept, violations=violations, guard=guard, checked=checked)


def load_log_of(loads: DailyLoads, files: DataFrame | None = None, scope: str = "file_name") -> DataFrame:
    """Per load: lines read, distinct rows, rows kept, days held and the outcome.

    A load whose kept rows span several days is refused (1015); every other
    load is applied. ``files`` lists loads to report even when they hold no
    data rows (an empty load replaces nothing). All counts come from one
    map-side-combined aggregate over the checked rows.
    """
    periodo_values = F.count_distinct(F.when(F.col("kept"), F.col("periodo")))
    log = loads.checked.groupBy(scope).agg(
        F.sum("copies").alias("data_rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if("kept").alias("kept_rows"), periodo_values.alias("periodo_values"))
    if files is not None:
        log = files.join(log, scope, "left")
    error = F.when(F.col("periodo_values") > 1, F.lit(Codes.ONE_VALUE_PARTITION))
    return log.select(scope, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                               for c in ("data_rows", "distinct_rows", "kept_rows", "periodo_values")],
                      error.alias("error_code"),
                      F.coalesce(error.cast("string"), F.lit("applied")).alias("outcome"))


def replace_final(loads: DailyLoads) -> DataFrame:
    """Table left by replacing each (periodo, empresa) with the last successful load touching it."""
    # which loads failed and which came last both follow from the few days and companies of each load
    touched = written(loads.kept.select("file_name", "periodo", "empresa").distinct(), "touched-days")
    ok = guard_one_value(touched, "file_name", "periodo").where(F.col("error_code").isNull()).select("file_name")
    return replay_replace_prefix(loads.kept, "file_name", ["periodo", "empresa"], ok, touched=touched).select(*T.FIELDS)


def read_sales_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a sales table written with periodo/empresa/app directories.

    Partition values are read as text with the declared schema. An empty
    channel is stored as the default partition and reads back as NULL; loads
    never keep a NULL channel, so NULL is turned back into the empty string.
    """
    df = spark.read.schema(TABLE_SCHEMA).parquet(path)
    return df.withColumn("app", F.coalesce("app", F.lit(""))).select(*T.FIELDS)


def partition_replace_state(spark: SparkSession, data_dir: str, files: Column | None = None,
                            extra_rules: list[Q.Rule] = (), materialize: bool = False) -> tuple[DailyLoads, DataFrame]:
    rows = T.conformed(spark, data_dir)
    if files is not None:
        rows = rows.where(files)
    loads = check_daily_loads(rows, extra_rules, materialize=materialize)
    return loads, replace_final(loads)


def write_daily_table(spark: SparkSession, loads: DailyLoads, final: DataFrame, name: str,
                      run_id: str) -> str:
    """Write the table, append violations and the load log; return the table path."""
    root = new_work_dir(spark, name)
    table = os.path.join(root, "table")
    write_partitioned(final, table, T.PARTITIONS)
    (loads.violations.withColumn("dq_control_id", F.lit(run_id))
     .write.mode("append").parquet(os.path.join(root, "violations")))
    log = load_log_of(loads)
    log.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(os.path.join(root, "load_log"))
    return table


def partition_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily file loaded in order into the periodo/empresa/app table, replacing its day's company."""
    loads, final = partition_replace_state(spark, data_dir, materialize=True)
    path = write_daily_table(spark, loads, final, "txn_daily", "txn_partition_replace")
    return read_sales_table(spark, path)


def quarantine(spark: SparkSession, data_dir: str, violations: str | None = None,
               run_id: str | None = None) -> DataFrame:
    """Rows the daily loads exclude, once per failed rule, appended to the violations table with the run's id.

    ``violations`` is the table's folder, where earlier runs keep their rows; by default the
    run gets a folder of its own. Returns the rows of this run.
    """
    run_id = run_id or f"txn_quarantine-{uuid.uuid4().hex[:12]}"
    path = violations or os.path.join(new_work_dir(spark, "txn_quarantine"), "violations")
    loads = check_daily_loads(T.conformed(spark, data_dir))
    found = loads.violations.withColumn("dq_control_id", F.lit(run_id))
    found.write.mode("append").parquet(path)
    return spark.read.schema(found.schema).parquet(path).where(F.col("dq_control_id") == run_id).select("file_name", "line_no", *T.FIELDS, "dq_dq_id", "dq_error_columnname",
                                   "dq_error_code", "dq_error_notification")


def one_value_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: kept rows, their distinct days and error 1015 when there are several."""
    lines = T.txn_lines(spark, data_dir)
    files = lines.select("file_name").distinct()
    guard = check_daily_loads(T.conform(lines)).guard
    return (files.join(guard, "file_name", "left")
            .select("file_name", F.coalesce("kept_rows", F.lit(0)).alias("kept_rows"),
                    F.coalesce("periodo_values", F.lit(0)).alias("periodo_values"), "error_code"))


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily loads' log: one row per delivered file with its row counts and outcome."""
    lines = T.txn_lines(spark, data_dir)
    return load_log_of(check_daily_loads(T.conform(lines)), lines.select("file_name").distinct())


def daily_company_totals_of(table: DataFrame) -> DataFrame:
    amount = F.col("cantidad").cast("bigint") * F.col("precio").cast("bigint")
    return table.groupBy("periodo", "empresa").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("cantidad").cast("bigint")).alias("units"),
        F.sum(amount).alias("amount"))


def daily_company_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and amount per day and company of the governed daily table."""
    return daily_company_totals_of(partition_replace_state(spark, data_dir, materialize=True)[1])


def global_totals_of(table: DataFrame) -> DataFrame:
    amount = F.col("cantidad").cast("bigint") * F.col("precio").cast("bigint")
    return table.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("cantidad").cast("bigint")).alias("units"),
                     F.sum(amount).alias("amount"), F.count_distinct("periodo").alias("days"),
                     F.count_distinct("empresa").alias("companies"))


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table totals of the governed daily table."""
    return global_totals_of(partition_replace_state(spark, data_dir, materialize=True)[1])


def partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf partitions of the written daily table with row counts, checked against the catalog.

    Rows are counted once and from the table's folder: a read through the catalog would look up
    every partition in a task of its own.
    """
    loads, final = partition_replace_state(spark, data_dir, materialize=True)
    path = write_daily_table(spark, loads, final, "txn_daily", "txn_partition_report")
    name = register_table(spark, "txn_daily", path, TABLE_SCHEMA, T.PARTITIONS,
                          comment="Daily sales by day, company and channel")
    counts = written(read_sales_table(spark, path).groupBy(*T.PARTITIONS).agg(F.count(F.lit(1)).alias("rows")), "partition-rows")
    listed = spark.sql(f"SHOW PARTITIONS {name}").count()
    on_storage = counts.count()
    if listed != on_storage:
        raise RuntimeError(f"catalog lists {listed} partitions, storage holds {on_storage}")
    return counts


def fk_exclude_load(spark: SparkSession, data_dir: str, day: str = "20240315") -> DataFrame:
    """One day's files loaded while excluding rows whose product the master does not hold active."""
    master = read_landed(spark, data_dir, "product_master").where(F.col("mdm_statusreg") == 1)
    fk = Q.foreign_key(9, ["producto"], master, ["product_code"], Severity.EXCLUDE, broadcast=True)
    files = F.col("file_name").startswith(f"txn_{day}_")
    loads, final = partition_replace_state(spark, data_dir, files, [fk], materialize=True)
    path = write_daily_table(spark, loads, final, "txn_daily_fk", "txn_fk_exclude_load")
    return read_sales_table(spark, path)


def partition_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every load's kept rows appended to an accumulating periodo/empresa/app table."""
    loads = check_daily_loads(T.conformed(spark, data_dir), materialize=True)
    root = new_work_dir(spark, "txn_daily_acum")
    table = os.path.join(root, "table")
    write_partitioned(loads.kept.select(*T.FIELDS), table, T.PARTITIONS, mode="append")
    return read_sales_table(spark, table)


def partitioned_master_state(spark: SparkSession, data_dir: str,
                             materialize: bool = False) -> tuple[DailyLoads, DataFrame]:
    loads = check_daily_loads(T.conformed(spark, data_dir), materialize=materialize)
    final = replay_keyed_merge(loads.kept, T.KEY, "file_name").select(*T.FIELDS)
    return loads, final


def partitioned_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily files merged in order into a master keyed by (periodo, idtx), partitioned by day, company, channel."""
    loads, final = partitioned_master_state(spark, data_dir, materialize=True)
    root = new_work_dir(spark, "txn_master")
    table = os.path.join(root, "table")
    write_partitioned(final, table, T.PARTITIONS)
    change_trace_of(loads).write.mode("append").parquet(os.path.join(root, "oldvalue"))
    return read_sales_table(spark, table)


def change_trace_of(loads: DailyLoads) -> DataFrame:
    tracked = ["empresa", "app", "producto", "cantidad", "precio"]
    return replay_change_trace(loads.kept, T.KEY, "file_name", tracked).select(
        "file_name", "periodo", "idtx", "mdm_columnname", "mdm_oldvalue", "mdm_newvalue")


def change_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells the transaction master loads change, per load, with old and new values as text."""
    return change_trace_of(check_daily_loads(T.conformed(spark, data_dir)))


def month_overwrite(spark: SparkSession, data_dir: str,
                    months: tuple[str, ...] = ("202401", "202402", "202403", "202402")) -> DataFrame:
    """Original files loaded a month at a time into a load_month table, replacing only that month."""
    root = new_work_dir(spark, "txn_monthly")
    table = os.path.join(root, "table")
    for month in months:
        load_month(spark, data_dir, month, table)
    df = spark.read.schema("load_month string, " + TABLE_SCHEMA).parquet(table)
    return df.select("load_month", *T.FIELDS)


def load_month(spark: SparkSession, data_dir: str, month: str, table: str) -> None:
    """Load one month of original files as one input and overwrite its load_month partition.

    A month of which no row is kept is left empty.
    """
    rows = (T.conformed(spark, data_dir)
            .where(F.col("file_name").startswith(f"txn_{month}") & ~T.is_redelivery())
            .withColumn("load_month", F.lit(month)))
    loads = check_daily_loads(rows.drop("file_name"), scope="load_month")
    kept = loads.kept.select("load_month", *T.FIELDS)
    seen = Observation()
    write_partitioned(kept.observe(seen, F.count(F.lit(1)).alias("rows")), table, ["load_month"], mode="overwrite")
    if not seen.get["rows"]:
        # a dynamic overwrite without rows leaves every partition as it was
        (spark.createDataFrame([], TABLE_SCHEMA).write.mode("overwrite")
         .parquet(os.path.join(table, f"load_month={month}")))


def write_file_count(spark: SparkSession, data_dir: str, files: int = 8) -> DataFrame:
    """The conformed rows written as a table of exactly ``files`` data files, then read back."""
    path = os.path.join(new_work_dir(spark, "txn_files"), "table")
    store_table(T.conformed(spark, data_dir), path, "parquet", num_files=files, number=F.col("line_no") + F.hash("file_name"))
    back = spark.read.parquet(path)
    written = back.select(F.input_file_name()).distinct().count()
    if written != files:
        raise RuntimeError(f"expected {files} data files, found {written}")
    return back


def selective_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities of one day's partition patched from each re-delivered file, after key checks.

    The target is the daily table built from the original files. Every re-delivered file names
    its partition by the date in its name and maps periodo, idtx and cantidad. Returns the
    partitions that the files name.
    """
    _, final = partition_replace_state(spark, data_dir, ~T.is_redelivery(), materialize=True)
    table = os.path.join(new_work_dir(spark, "txn_daily_patch"), "table")
    daily_table(spark, table).publish(final)
    lines = T.txn_lines(spark, data_dir).where(T.is_redelivery())
    day = F.regexp_extract("file_name", r"^txn_(\d{8})_", 1)
    patch_quantities(spark, table, T.conform(lines).select("file_name", *T.KEY, "cantidad", day.alias("partition_value")))
    days = lines.select(day.alias("periodo")).distinct()
    return daily_table(spark, table).read(days)


def patch_partition(spark: SparkSession, table: str, patch: DataFrame, day: str | None, name: str = "patch") -> None:
    """Set the quantities of one day's partition from ``patch`` (periodo, idtx and cantidad).

    Raises ``LoadFailed`` and changes nothing when a key column is not mapped (1017), no day is
    given (1044), a key is listed twice (1046) or a key is not in the partition (1045).
    """
    if missing := [c for c in T.KEY if c not in patch.columns]:
        raise LoadFailed(Codes.KEY_NOT_MAPPED, f"key columns not mapped: {', '.join(missing)}")
    if not day:
        raise LoadFailed(Codes.NO_PARTITION_VALUE, "the partition to patch is not named")
    rows = patch.select(F.lit(name).alias("file_name"), *T.KEY, "cantidad", F.lit(day).alias("partition_value"))
    failed = patch_quantities(spark, table, rows).where(F.col("error_code").isNotNull()).first()
    if failed:
        raise LoadFailed(failed.error_code, f"{name} does not fit the partition {day}")


def patch_quantities(spark: SparkSession, table: str, patches: DataFrame) -> DataFrame:
    """Apply patch files in name order, rewriting only the days that an accepted file names; returns the outcomes.

    Rows of a file that are equal in key and quantity count once. The checks only depend on the
    stored keys, which patches never change, so all files are judged at once. Outcomes are
    appended to ``<table>_patches``.
    """
    patches = written(patches.distinct(), "patches")
    stored = daily_table(spark, table)
    target = stored.read(patches.select(F.col("partition_value").alias("periodo")).distinct())
    outcomes = written(selective_checks(patches, target), "patch-outcomes")
    applied = patches.join(outcomes.where("outcome = 'applied'"), "file_name", "left_semi")
    days = broadcast_if_small(applied.select(F.col("partition_value").alias("periodo")).distinct())
    last = replay_keyed_merge(applied, T.KEY, "file_name").select(*T.KEY, F.col("cantidad").alias("_new"),
                                                                  F.lit(True).alias("_patched"))
    patched = (target.join(days, "periodo", "left_semi").join(last, T.KEY, "left")
               .withColumn("cantidad", F.when(F.col("_patched"), F.col("_new")).otherwise(F.col("cantidad")))
               .select(*T.FIELDS))
    stored.publish(patched)
    outcomes.write.mode("append").parquet(table + "_patches")
    return outcomes


def selective_checks(patch: DataFrame, target: DataFrame) -> DataFrame:
    """Outcome per patch file: 1046 for a key listed twice, then 1045 for a key not in its partition."""
    dup = (patch.where(F.col("periodo").isNotNull() & F.col("idtx").isNotNull())
           .groupBy("file_name", *T.KEY).count().groupBy("file_name").agg(F.max(F.col("count") > 1).alias("_dup")))
    known = target.select(*T.KEY).distinct().withColumn("_known", F.lit(True))
    unknown = (patch.join(known, T.KEY, "left").groupBy("file_name").agg(
        F.bool_or(F.col("_known").isNull() | ~F.col("periodo").eqNullSafe(F.col("partition_value"))).alias("_unknown")))
    return (unknown.join(dup, "file_name", "left")
            .select("file_name",
                    F.when(F.coalesce("_dup", F.lit(False)), F.lit(Codes.DUPLICATE_KEY))
                    .when(F.col("_unknown"), F.lit(Codes.UNKNOWN_KEY)).alias("error_code"))
            .withColumn("outcome", F.coalesce(F.col("error_code").cast("string"), F.lit("applied"))))


def daily_table(spark: SparkSession, path: str) -> PartitionedTable:
    """The sales table at ``path`` that single files are loaded into."""
    return PartitionedTable(spark, path, TABLE_SCHEMA, T.PARTITIONS)


def check_daily_file(spark: SparkSession, data_dir: str, table: str, when: date, company: str, redelivery: bool,
                     run_id: str) -> tuple[str, DailyLoads]:
    """The named file's name and checked rows; its violations are appended to ``<table>_dq``. A missing file fails with 1003."""
    name = render_template(T.FILE_TEMPLATE, when, company=company)
    if redelivery:
        name = name.replace(".txt", "_r1.txt")
    lines = T.txn_lines(spark, data_dir).where(F.col("file_name") == name)
    if lines.isEmpty():
        raise LoadFailed(Codes.NO_SOURCE_FILE, f"{name} was not delivered")
    loads = check_daily_loads(T.conform(lines), materialize=True)
    loads.violations.withColumn("dq_control_id", F.lit(run_id or name)).write.mode("append").parquet(table + "_dq")
    return name, loads


def load_daily_file(spark: SparkSession, data_dir: str, table: str, when: date, company: str,
                    redelivery: bool = False, run_id: str = "") -> dict:
    """Load one delivered daily file, named by its date and company, into the table at ``table``.

    This is the incremental entry point a scheduler calls for each new delivery: the file is
    conformed, collapsed and checked, and each (periodo, empresa) it holds is replaced in
    ``daily_table``. A file whose kept rows span several days fails with 1015, which is
    returned and logged. A file that was not delivered raises ``LoadFailed`` (1003). A load that
    fails or stops at any point leaves the table as it was, and so does running it twice.
    """
    name, loads = check_daily_file(spark, data_dir, table, when, company, redelivery, run_id)
    guard = loads.guard.first()  # one row for the one file, none if it keeps no row
    outcome = {"file_name": name, "kept_rows": guard.kept_rows if guard else 0, "error_code": guard.error_code if guard else None}
    if outcome["error_code"] is None and outcome["kept_rows"] > 0:
        daily_table(spark, table).replace_prefixes(loads.kept.select(*T.FIELDS), ["periodo", "empresa"])
    outcome["outcome"] = "applied" if outcome["error_code"] is None else str(outcome["error_code"])
    spark.createDataFrame([(name, outcome["kept_rows"], outcome["error_code"], outcome["outcome"])],
                          "file_name string, kept_rows bigint, error_code int, outcome string") \
        .write.mode("append").parquet(table + "_loads")
    return outcome


def merge_daily_file(spark: SparkSession, data_dir: str, table: str, when: date, company: str,
                     redelivery: bool = False, run_id: str = "") -> DataFrame:
    """Merge one delivered daily file into the transaction master at ``table``, keyed by (periodo, idtx).

    Kept rows with new keys are inserted, and stored rows of known keys replaced, even where that
    moves them to another partition. Partitions without any of the file's keys are neither read
    nor written. Returns the partitions changed (see ``PartitionedTable.merge``), which are also
    appended to ``<table>_changes`` with the file's name. A missing file fails with 1003.
    """
    name, loads = check_daily_file(spark, data_dir, table, when, company, redelivery, run_id)
    changes = daily_table(spark, table).merge(loads.kept.select(*T.FIELDS), T.KEY).select(F.lit(name).alias("file_name"), "*")
    changes.write.mode("append").parquet(table + "_changes")
    return changes


def changed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partitions that each daily file changes in the transaction master, so that later jobs refresh only those.

    This is what ``merge_daily_file`` reports for every file in name order, found in one pass: the
    row stored for a key is the one that the last file before had kept.
    """
    kept = check_daily_loads(T.conformed(spark, data_dir)).kept
    by_key = Window.partitionBy(*T.KEY).orderBy("file_name")
    pairs = (kept.select("file_name", *T.KEY, F.struct(*T.FIELDS).alias("new"))
             .select("file_name", "new", F.lag("new").over(by_key).alias("old")))
    return partition_changes(pairs, T.PARTITIONS, ["file_name"])


def month_backfill(spark: SparkSession, data_dir: str, first: date = date(2024, 1, 1), months: int = 3,
                   table: str | None = None) -> DataFrame:
    """Load several months of original sales files in one run and keep the months before the first one that fails.

    A month's files are one input, which may only hold rows of that month (else 1015); a month
    without files fails with 1003. All months are read and checked in one pass. Excluded rows of
    every month tried are appended to ``<table>_dq`` and each month's outcome to
    ``<table>_loads``. ``table`` gets the months that loaded, by default in a folder of its own.
    Returns the table, which is empty if the first month fails.
    """
    table = table or os.path.join(new_work_dir(spark, "txn_backfill"), "table")
    wanted = [f"{y}{m + 1:02d}" for y, m in (divmod(12 * first.year + first.month - 1 + i, 12) for i in range(months))]
    month = F.regexp_extract("file_name", r"^txn_(\d{6})", 1)
    lines = T.txn_lines(spark, data_dir).where(month.isin(wanted) & ~T.is_redelivery())
    loads = check_daily_loads(T.conform(lines).withColumn("month", month).drop("file_name"), scope="month", materialize=True)
    own = F.substring("periodo", 1, 6)
    delivered = {r.month for r in lines.select(month.alias("month")).distinct().collect()}
    foreign = {r.month for r in loads.kept.where(own != F.col("month")).select("month").distinct().collect()}
    outcomes: list[tuple[str, int | None]] = []
    for m in wanted:
        outcomes.append((m, Codes.NO_SOURCE_FILE if m not in delivered else Codes.ONE_VALUE_PARTITION if m in foreign else None))
        if outcomes[-1][1]:
            break
    loaded = [m for m, code in outcomes if code is None]
    (loads.violations.where(F.col("month").isin([m for m, _ in outcomes])).withColumn("dq_control_id", F.concat(F.lit("backfill-"), "month"))
     .write.mode("append").parquet(table + "_dq"))
    store = PartitionedTable(spark, table, "load_month string, " + TABLE_SCHEMA, ["load_month"])
    if loaded:
        store.publish(loads.kept.where(F.col("month").isin(loaded)).select(own.alias("load_month"), *T.FIELDS))
    spark.createDataFrame(outcomes, "month string, error_code int").write.mode("append").parquet(table + "_loads")
    return store.read()
