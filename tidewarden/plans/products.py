"""Monthly product snapshots: fixed-width text files, one per source system.

Line 0 of each file is a control record ``CTL|<yyyymmdd>|<rows>|S<nn>``; the
other lines are cut at fixed positions, with a layout chosen by the file's
date. The jobs conform the lines and load them into the product master.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewarden.functions.parse import clean_text, parse_bigint, parse_date, parse_decimal, parse_double, \
    parse_int32, parse_timestamp
from tidewarden.operators import quality as Q
from tidewarden.operators.merge import FULL, check_mapping, INSERT_ONLY, UPDATE_ONLY, MergeResult, merge, outcome_counts
from tidewarden.plans.common import read_landed
from tidewarden.session import new_work_dir
from tidewarden.sinks.files import export_csv
from tidewarden.sources.text import FixedField, FixedLayout, cut_fixed_width, file_date_from_name
from tidewarden.spec import AuditNames, ColumnMapping, Codes, LoadFailed, Run, Severity

DATA_COLUMNS = ["product_name", "category", "unit_price", "stock", "weight_kg", "launch_ts", "description"]
KEY = ["product_code"]
TEXT_COLUMNS = ["product_code", "product_name", "category", "description"]
MASTER_SCHEMA = ("product_code string, product_name string, category string, unit_price decimal(10,4), stock int, "
                 "weight_kg double, launch_ts timestamp, description string, mdm_fhnew timestamp, "
                 "mdm_fhchange timestamp, mdm_processnew string, mdm_processchange string, mdm_statusreg int")
MASTER_COLUMNS = [c.split()[0] for c in MASTER_SCHEMA.split(", ")]
SNAPSHOT_DATES = (date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1))

# Field positions (0-based start, exclusive end; -1 = to the end of the line).
LAYOUT_40 = FixedLayout((
    FixedField("product_code", 0, 12), FixedField("product_name", 12, 52), FixedField("category", 52, 62),
    FixedField("unit_price", 62, 76), FixedField("stock", 76, 86), FixedField("weight_kg", 86, 96),
    FixedField("launch_ts", 96, 115), FixedField("description", 115, -1),
), valid_to=date(2024, 3, 1))
LAYOUT_60 = FixedLayout((
    FixedField("product_code", 0, 12), FixedField("product_name", 12, 72), FixedField("category", 72, 82),
    FixedField("unit_price", 82, 96), FixedField("stock", 96, 106), FixedField("weight_kg", 106, 116),
    FixedField("launch_ts", 116, 135), FixedField("description", 135, -1),
), valid_from=date(2024, 3, 1))
LAYOUTS = [LAYOUT_40, LAYOUT_60]


def file_date(file_col: str = "file_name") -> Column:
    return file_date_from_name(file_col, r"^prod_(\d{8})")


def conform(lines: DataFrame, trim: bool = True) -> DataFrame:
    """Typed snapshot rows; the control record is skipped.

    With ``trim`` off, text fields keep their padding and only a field that
    is exactly a null token becomes NULL; typed fields always parse the
    value without its surrounding spaces.
    """
    body = lines.where(F.col("line_no") > 0).withColumn("file_date", file_date())
    cut = cut_fixed_width(body, LAYOUTS, F.col("file_date"), keep=["file_name", "line_no", "file_date"])
    typed = {
        "unit_price": parse_decimal(clean_text("unit_price")),
        "stock": parse_int32(clean_text("stock")),
        "weight_kg": parse_double(clean_text("weight_kg")),
        "launch_ts": parse_timestamp(clean_text("launch_ts")),
    }
    text = {c: clean_text(c, trim=trim) for c in TEXT_COLUMNS}
    return cut.withColumns({**text, **typed}).select("file_name", "line_no", "file_date", "product_code",
                                                     *DATA_COLUMNS)


def product_lines(spark: SparkSession, data_dir: str, when: date | None = None) -> DataFrame:
    lines = read_landed(spark, data_dir, "product_lines")
    if when is not None:
        lines = lines.where(F.col("file_name").startswith(f"prod_{when:%Y%m%d}_"))
    return lines


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "product_master").select(*MASTER_COLUMNS)


def control_records_of(lines: DataFrame) -> DataFrame:
    """Per file: the control record's declared date, rows and source against the delivered lines."""
    parts = F.split(F.col("line"), r"\|", -1)
    ctl = lines.where(F.col("line_no") == 0).select(
        "file_name",
        parse_date(F.get(parts, 1)).alias("declared_date"),
        parse_bigint(F.get(parts, 2)).alias("declared_rows"),
        F.trim(F.get(parts, 3)).alias("source_system"))
    actual = lines.groupBy("file_name").agg(F.count_if(F.col("line_no") > 0).alias("actual_rows"))
    return (actual.join(ctl, "file_name", "left")
            .select("file_name", "declared_date", "declared_rows", "source_system", "actual_rows",
                    F.coalesce(F.col("declared_rows") == F.col("actual_rows"), F.lit(False)).alias("matches")))


# Feed and rules -------------------------------------------------------------------

def feed_rules() -> list[Q.Rule]:
    ex = Severity.EXCLUDE
    return [
        Q.matches(1, "product_code", r"^P[0-9]{9}$", ex),
        Q.unique(2, ["product_code"], ex),
        Q.not_null(3, "product_code", ex),
        Q.not_null(4, "product_name", ex),
        Q.not_null(5, "category", ex),
        Q.not_null(6, "unit_price", ex),
        Q.not_null(7, "launch_ts", ex),
    ]


def collapse_feed(rows: DataFrame, scope: list[str] = ()) -> DataFrame:
    """Identical snapshot rows (file and line ignored) collapsed to one."""
    return rows.select(*scope, "product_code", *DATA_COLUMNS).distinct()


def resolved_feed(feed: DataFrame, stored: DataFrame, updates: dict[str, str], inserts: dict[str, str] | None = None) -> DataFrame:
    """The feed with the values that a load would store.

    ``updates`` holds SQL expressions for rows whose code is stored, which see the delivered row as
    ``new`` and the stored one as ``old``; ``inserts`` hold those for new codes. Other columns stay.
    """
    types = dict(feed.dtypes)
    pairs = feed.alias("new").join(stored.select(*KEY, *DATA_COLUMNS).alias("old"), F.expr("new.product_code = old.product_code"), "left")

    def value(c: str) -> Column:
        return F.when(F.col("old.product_code").isNotNull(), F.expr(updates.get(c, f"new.{c}"))).otherwise(
            F.expr((inserts or {}).get(c, f"new.{c}"))).cast(types[c]).alias(c)

    return pairs.select(*[value(c) if c in DATA_COLUMNS else F.col(f"new.{c}") for c in feed.columns])


def checked_feed(spark: SparkSession, data_dir: str, when: date, run_id: str = "",
                 materialize: bool = False, expressions: dict[str, str] | None = None,
                 resolve: Callable[[DataFrame], DataFrame] = lambda feed: feed) -> Q.QualityResult:
    """The snapshot of ``when`` conformed, collapsed and checked by the feed rules.

    ``expressions`` replace columns, keys included, before rows are collapsed and checked;
    ``resolve`` may change the collapsed rows' values before they are checked.

    With ``materialize`` the collapsed feed is checkpointed once, so the kept
    rows, the violations and the delivered keys all come from one parse.
    """
    rows = conform(product_lines(spark, data_dir, when))
    feed = resolve(collapse_feed(rows.withColumns({c: F.expr(e) for c, e in (expressions or {}).items()})))
    if materialize:
        feed = feed.checkpoint(eager=True)
    return Q.run_rules(feed, feed_rules(), run_id=run_id or None)


def default_mappings() -> list[ColumnMapping]:
    return [ColumnMapping(c, source=c) for c in DATA_COLUMNS]


def load_run(when: date, process: str = "load_products", hour: int = 6) -> Run:
    return Run(process=process, run_time=datetime(when.year, when.month, when.day, hour, tzinfo=timezone.utc),
               run_id=f"{process}-{when:%Y%m%d}")


def snapshot_merge(stored: DataFrame, checked: Q.QualityResult, run: Run, mode: str = FULL,
                   mappings: list[ColumnMapping] | None = None, audit: AuditNames = AuditNames(),
                   keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> MergeResult:
    present = None
    if mode == FULL:
        # every delivered code counts as present, including codes whose rows were excluded
        present = checked.source.select("product_code")
    return merge(stored, checked.kept, KEY, mappings or default_mappings(), run, mode, present, audit, keep)


# Jobs ------------------------------------------------------------------------------

def conform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot data line cut by the layout of its file's date, trimmed and typed."""
    return conform(product_lines(spark, data_dir))


def conform_untrimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot data lines cut with trimming off; text fields keep their padding."""
    return conform(product_lines(spark, data_dir), trim=False)


def control_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared and delivered data rows of every snapshot file."""
    return control_records_of(product_lines(spark, data_dir))


def quality_rules(launched_by: str = "2024-02-01 00:00:00") -> list[Q.Rule]:
    """Built-in checks of a snapshot run outside any load."""
    err, warn = Severity.ERROR, Severity.WARNING
    return [
        Q.not_null(1, "product_code", err),
        Q.matches(2, "product_code", r"^P[0-9]{9}$", err),
        Q.unique(3, ["product_code"], err),
        Q.length_between(4, "product_name", 3, 40, warn),
        Q.between(5, "unit_price", "0.0100", "99999.9999", warn, cast="decimal(10,4)"),
        Q.between(6, "launch_ts", "2015-01-01 00:00:00", launched_by, warn, cast="timestamp"),
        Q.not_null(7, "category", warn),
        Q.not_null(8, "stock", warn),
    ]


def dq_snapshot_rows(spark: SparkSession, data_dir: str, when: date = date(2024, 2, 1)) -> DataFrame:
    return conform(product_lines(spark, data_dir, when))


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One result per built-in rule over the February snapshot, nothing aborted."""
    rows = dq_snapshot_rows(spark, data_dir)
    flagged = Q.flag(rows, quality_rules())
    return Q.summary(flagged, quality_rules()).select(
        "dq_id", "column_name", "dq_error_code", "dq_notification", "rows_total", "rows_ok", "rows_error",
        "is_error", "is_warning")


def dq_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each February snapshot row failing a built-in rule, once per failed rule."""
    rows = dq_snapshot_rows(spark, data_dir)
    rules = quality_rules()
    v = Q.violations(Q.flag(rows, rules), rules, ["file_name", "line_no", "product_code"],
                     run_id="dq_products-20240201")
    root = new_work_dir(spark, "product_dq")
    v.write.mode("append").parquet(os.path.join(root, "violations"))
    return spark.read.parquet(os.path.join(root, "violations")).select(
        "file_name", "line_no", "product_code", "dq_dq_id", "dq_error_columnname", "dq_error_code",
        "dq_error_notification")


def declared_rules() -> list[Q.Rule]:
    """The product table's declared rules, with the codes its users know; severities come per rule, column or by default."""
    return Q.with_severities([
        Q.unique(1, ["product_code"], Severity.EXCLUDE, external_code="ERROR_PK"),
        Q.length_between(2, "product_name", low=10, severity=None, external_code="ERROR_LEN_MIN"),
        Q.length_between(3, "product_name", high=40, severity=Severity.WARNING, external_code="ERROR_LEN_MAX"),
        Q.not_null(4, "unit_price", Severity.ERROR, external_code="ERROR_NULL"),
        Q.between(5, "unit_price", high=100, severity=None, external_code="ERROR_DECIMAL_MAX"),
        Q.not_null(6, "category", None, external_code="ERROR_NULL"),
    ], columns={"product_name": Severity.EXCLUDE, "unit_price": Severity.WARNING})


def severity_levels(spark: SparkSession, data_dir: str, when: date = date(2024, 3, 1)) -> DataFrame:
    """The March snapshot checked by the declared rules: what each rule saw and with which severity it counted.

    Violations are stored with the users' own codes.
    """
    rows = collapse_feed(conform(product_lines(spark, data_dir, when)))
    result = Q.run_rules(rows, declared_rules(), run_id=f"product_rules-{when:%Y%m%d}")
    result.violations.write.mode("append").parquet(os.path.join(new_work_dir(spark, "product_rules"), "violations"))
    return result.summary.select("dq_id", "column_name", "dq_error_code", "dq_external_code", "dq_notification",
                                 "rows_total", "rows_error", "is_error")


def dq_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-rule results written as one CSV file with a header line, read back."""
    summ = dq_summary(spark, data_dir)
    path = os.path.join(new_work_dir(spark, "dq_export"), "dq_summary")
    export_csv(summ, path)
    schema = ("dq_id int, column_name string, dq_error_code int, dq_notification string, rows_total bigint, "
              "rows_ok bigint, rows_error bigint, is_error boolean, is_warning boolean")
    back = spark.read.schema(schema).option("header", True).csv(path)
    files = back.select(F.input_file_name()).distinct().count()
    if files != 1:
        raise RuntimeError(f"expected one CSV file, found {files}")
    return back


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the January snapshot load does to the master, counted by outcome."""
    when = date(2024, 1, 1)
    checked = checked_feed(spark, data_dir, when)
    result = snapshot_merge(master(spark, data_dir), checked, load_run(when))
    bad = checked.violations.select("product_code", *DATA_COLUMNS).dropDuplicates()
    return outcome_counts(result.merged, bad)


def full_load_result(spark: SparkSession, data_dir: str, when: date = date(2024, 1, 1),
                     mappings: list[ColumnMapping] | None = None, stored: DataFrame | None = None,
                     audit: AuditNames = AuditNames()) -> tuple[Q.QualityResult, MergeResult]:
    checked = checked_feed(spark, data_dir, when)
    stored = master(spark, data_dir) if stored is None else stored
    return checked, snapshot_merge(stored, checked, load_run(when), FULL, mappings, audit)


def change_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell the January snapshot load changes, with old and new value as text."""
    _, result = full_load_result(spark, data_dir)
    return result.changes


def audit_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """The January merge into a master whose audit columns have table-specific names."""
    names = AuditNames(fh_new="created_at", fh_change="changed_at", process_new="created_by",
                       process_change="changed_by", status="row_status")
    renames = dict(zip(AuditNames().as_list(), names.as_list()))
    stored = master(spark, data_dir).withColumnsRenamed(renames)
    _, result = full_load_result(spark, data_dir, stored=stored, audit=names)
    return result.table()


def insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only load of the February snapshot; each inserted code is also logged as a 1055 warning."""
    when = date(2024, 2, 1)
    run = load_run(when, "load_products_new")
    checked = checked_feed(spark, data_dir, when, run.run_id)
    result = snapshot_merge(master(spark, data_dir), checked, run, INSERT_ONLY)
    root = new_work_dir(spark, "product_insert")
    merged = result.merged
    new_rows = (merged.where(F.col("_action") == "insert")
                .select("product_code", F.lit(0).alias("dq_dq_id"), F.lit("product_code").alias("dq_error_columnname"),
                        F.lit(Codes.NEW_ROW_WARNING).alias("dq_error_code"),
                        F.lit(Severity.WARNING).alias("dq_error_notification"), F.lit(run.run_id).alias("dq_control_id")))
    excluded = checked.violations.select("product_code", "dq_dq_id", "dq_error_columnname", "dq_error_code",
                                         "dq_error_notification", "dq_control_id")
    excluded.unionByName(new_rows).write.mode("append").parquet(os.path.join(root, "violations"))
    return result.table()


def update_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update-only load of the February snapshot with per-column history of price and stock."""
    when = date(2024, 2, 1)
    mappings = [ColumnMapping(c, source=c, track=c in ("unit_price", "stock")) for c in DATA_COLUMNS]
    checked = checked_feed(spark, data_dir, when)
    result = snapshot_merge(master(spark, data_dir), checked, load_run(when, "load_products_upd"), UPDATE_ONLY,
                            mappings)
    return result.table()


def mapping_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """February merge with an insert-only launch time, a defaulted description and a weight fallback."""
    mappings = [
        ColumnMapping("product_name", source="product_name"),
        ColumnMapping("category", source="category"),
        ColumnMapping("unit_price", source="unit_price"),
        ColumnMapping("stock", source="stock"),
        ColumnMapping("weight_kg", source="weight_kg", insert_expr="coalesce(weight_kg, 0.0D)"),
        ColumnMapping("launch_ts", source="launch_ts", keep_on_update=True),
        ColumnMapping("description", source=None, default="'n/a'"),
    ]
    _, result = full_load_result(spark, data_dir, when=date(2024, 2, 1), mappings=mappings)
    return result.table()


def new_rows_limit(spark: SparkSession, data_dir: str, max_rows: int = 2000, max_fraction: float = 0.05) -> DataFrame:
    """Per snapshot date, the new codes a load onto the given master would insert, against the limits."""
    rows = conform(product_lines(spark, data_dir)).withColumnRenamed("file_date", "snapshot_date")
    feed = collapse_feed(rows, ["snapshot_date"])
    res = Q.run_rules(feed, feed_rules(), scope=["snapshot_date"])
    stored = master(spark, data_dir)
    new = (res.kept.join(stored.select("product_code"), "product_code", "left_anti")
           .groupBy("snapshot_date").agg(F.count_distinct("product_code").alias("new_rows")))
    dates = rows.select("snapshot_date").distinct()
    active = stored.agg(F.count_if(F.col("mdm_statusreg") == 1).alias("active_rows"))
    out = dates.join(new, "snapshot_date", "left").crossJoin(active)  # one-row side
    new_rows = F.coalesce("new_rows", F.lit(0))
    frac = F.lit(Decimal(str(max_fraction)))
    return out.select("snapshot_date", new_rows.alias("new_rows"), "active_rows",
                      F.when(new_rows > max_rows, F.lit(Codes.MAX_NEW_ROWS))
                      .when(new_rows.cast("decimal(20,0)") > F.col("active_rows").cast("decimal(20,0)") * frac,
                            F.lit(Codes.MAX_NEW_FRACTION)).alias("error_code"))


# Columns a snapshot load must map: the key and every column the master
# declares NOT NULL without a default.
REQUIRED_COLUMNS = ["product_code", "product_name", "category", "unit_price", "launch_ts"]


def unmapped_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """A load whose mapping leaves ``category`` unmapped is rejected (1016) before reading data.

    The master is left exactly as stored; the rejection is recorded in the load log.
    """
    mappings = [m for m in default_mappings() if m.name != "category"]
    stored = master(spark, data_dir)
    root = new_work_dir(spark, "product_unmapped")
    try:
        check_mapping(mappings, KEY, REQUIRED_COLUMNS)
        checked = checked_feed(spark, data_dir, date(2024, 1, 1))
        stored = snapshot_merge(stored, checked, load_run(date(2024, 1, 1)), FULL, mappings).table()
        outcome = ("applied", None, "")
    except LoadFailed as e:
        outcome = ("rejected", e.code, str(e))
    spark.createDataFrame([outcome], "outcome string, error_code int, message string").write.mode("append").parquet(
        os.path.join(root, "load_log"))
    return stored.select(*MASTER_COLUMNS)
