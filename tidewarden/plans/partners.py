"""Daily sales files of partner shops, loaded into one table if their layout and rows are right.

A file whose first line does not declare the agreed fields is rejected, and so is one with too
few or too many rows. One row that breaks a rule stops its file's load. Such files store nothing;
the failing rows go to the violations table and every file's outcome to the load log.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewarden.functions.parse import clean_text, parse_int32
from tidewarden.operators import quality as Q
from tidewarden.operators.partitions import write_partitioned
from tidewarden.plans import txn as T
from tidewarden.plans.common import read_landed
from tidewarden.session import broadcast_if_small, new_work_dir, written
from tidewarden.sinks.files import read_if_written
from tidewarden.sources.text import render_template, split_delimited
from tidewarden.spec import Codes, LoadFailed

FILE_TEMPLATE = "partner_{yyyy}{MM}{dd}_{partner}.txt"
FILE_PATTERN = r"^partner_(\d{8})_(F\d{4})\.txt$"
ACCEPTED_ROWS = (1, 6000)
TABLE_SCHEMA = ("file_name string, periodo string, empresa string, app string, producto string, cantidad int, "
                "precio int, idtx string, day string")

# Codes of this load's own checks, from the range left to users.
LAYOUT_DIFFERS = 1
ROW_COUNT = 2


@dataclass
class PartnerLoads:
    """Files checked but not yet stored."""

    stored: DataFrame  # distinct rows of the files that pass
    violations: DataFrame  # one row per (row, failed rule) of the files a rule stopped
    outcomes: DataFrame  # per file: outcome, data rows, failed rows and stored rows


@dataclass(frozen=True)
class NamedLayouts:
    """Every layout made of known columns: fields are found by the names in a file's first line.

    ``names`` gives each column's names, all in lower case; ``optional`` columns may be missing
    and are then NULL. Files are cut at the first of ``separators`` that their first line holds,
    or at the last one. A file whose first line has no known name has no header: it holds the
    ``agreed`` columns in their order.
    """

    names: tuple[tuple[str, tuple[str, ...]], ...]
    optional: tuple[str, ...]
    agreed: tuple[str, ...]
    separators: tuple[str, ...] = ("|", ";")

    @property
    def columns(self) -> list[str]:
        return [c for c, _ in self.names]

    def split(self, line: Column, by: Column) -> Column:
        """``line`` cut where the separator of the line ``by`` stands."""
        parts = F.split(line, re.escape(self.separators[-1]), -1)
        for x in self.separators[-2::-1]:
            parts = F.when(by.contains(x), F.split(line, re.escape(x), -1)).otherwise(parts)
        return parts

    def header(self, first_line: Column) -> Column:
        """The columns that a first line names, NULL for unknown names; NULL if it names none."""
        known = F.create_map(*[F.lit(x) for column, names in self.names for name in names for x in (name, column)])
        found = F.transform(self.split(first_line, first_line), lambda x: F.get(F.array(known[F.lower(F.trim(x))]), F.lit(0)))
        return F.when(F.exists(found, lambda x: x.isNotNull()), found)

    def fits(self, header: Column) -> Column:
        """Whether a header names known columns only, none twice and all that aren't optional."""
        needed = F.array(*[F.lit(c) for c in self.columns if c not in self.optional])
        right = (~F.exists(header, lambda x: x.isNull()) & (F.size(F.array_distinct(header)) == F.size(header))
                 & (F.size(F.array_except(needed, header)) == 0))
        return F.coalesce(right, F.lit(True))


KNOWN_LAYOUTS = NamedLayouts(
    names=(("periodo", ("periodo",)), ("empresa", ("empresa", "socio")), ("app", ("app",)), ("producto", ("producto",)),
           ("cantidad", ("cantidad", "unidades")), ("precio", ("precio",)), ("idtx", ("idtx", "folio")), ("moneda", ("moneda",))),
    optional=("app", "moneda"), agreed=tuple(T.FIELDS))


def load_rules() -> list[Q.Rule]:
    """Every field is filled and no transaction of a file is repeated; a failure stops the file's load."""
    return [Q.not_null(i, c) for i, c in enumerate(T.FIELDS, 1)] + [Q.unique(8, T.KEY)]


def declares_fields(header: str | Column) -> Column:
    """True when the header line names the agreed fields in order, in any case and padding."""
    names = F.transform(F.split(header, r"\|", -1), lambda n: F.lower(F.trim(n)))
    return F.coalesce(names == F.array(*[F.lit(n) for n in T.FIELDS]), F.lit(False))


def check_files(lines: DataFrame) -> PartnerLoads:
    """Check every file in ``lines`` by itself: the agreed layout, number of rows, then the rules."""
    files = written(lines.groupBy("file_name").agg(F.max(F.when(F.col("line_no") == 0, F.col("line"))).alias("header"))
                    .withColumn("layout_ok", declares_fields("header")), "partner-files")
    agreed = broadcast_if_small(files.where("layout_ok").select("file_name", "header"))
    data = lines.join(agreed, "file_name").where("line <> header")
    rows = T.typed_fields(split_delimited(data, T.TXN_LAYOUT, keep=["file_name", "line_no"]))
    return judge_files(files, T.collapse(rows, ["file_name"]), load_rules(), T.FIELDS)


def check_files_by_name(lines: DataFrame, layouts: NamedLayouts = KNOWN_LAYOUTS) -> PartnerLoads:
    """Check every file in ``lines`` like ``check_files``, with the columns found by name in any known layout.

    A column that a file doesn't have is NULL in its rows and isn't checked. ``outcomes`` also tell each file's ``layout``.
    """
    first = F.max(F.when(F.col("line_no") == 0, F.col("line"))).alias("first_line")
    files = written(lines.groupBy("file_name").agg(first).withColumn("header", layouts.header(F.col("first_line")))
                    .withColumn("layout_ok", layouts.fits(F.col("header")))
                    .withColumn("fields", F.coalesce("header", F.array(*[F.lit(c) for c in layouts.agreed])))
                    .withColumn("layout", F.array_join("fields", ",", "?")), "partner-files")
    known = broadcast_if_small(files.where("layout_ok").select("file_name", "first_line", "header", "fields"))
    data = (lines.join(known, "file_name").where("header IS NULL OR line <> first_line")
            .withColumn("parts", layouts.split(F.col("line"), F.coalesce("first_line", F.lit("")))))
    text = {c: clean_text(F.get("parts", F.array_position("fields", F.lit(c)).cast("int") - 1)) for c in layouts.columns}
    numbers = {c: parse_int32(c) for c in ("cantidad", "precio")}
    has_app = F.array_contains("fields", "app").alias("has_app")
    rows = (data.select("file_name", "line_no", has_app, *[v.alias(c) for c, v in text.items()]).withColumns(numbers)
            .groupBy("file_name", "has_app", *layouts.columns).agg(F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("copies")))
    rules = [Q.row_rule(r.dq_id, "app IS NOT NULL OR NOT has_app", r.code, column="app") if r.column == "app" else r for r in load_rules()]
    return judge_files(files, rows, rules, layouts.columns, ["layout"])


def judge_files(files: DataFrame, collapsed: DataFrame, rules: list[Q.Rule], columns: list[str], keep: list[str] = []) -> PartnerLoads:
    """What becomes of each file: its ``layout_ok``, then the number of its rows, then ``rules`` decide."""
    flagged = Q.flag(written(collapsed, "partner-rows"), rules, ["file_name"], settle_keys=True)
    counts = flagged.groupBy("file_name").agg(
        F.sum("copies").alias("data_rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(Q.any_failed(rules)).alias("failed_rows"))
    outcome = (F.when(~F.col("layout_ok"), "layout").when(~F.col("data_rows").between(*ACCEPTED_ROWS), "rows")
               .when(F.col("failed_rows") > 0, "error").otherwise("loaded"))
    outcomes = written(
        files.join(counts, "file_name", "left").fillna(0, ["data_rows", "distinct_rows", "failed_rows"])
        .withColumn("outcome", outcome)
        .select("file_name", *keep, "outcome", F.when(F.col("layout_ok"), F.col("data_rows")).alias("data_rows"),
                F.when(F.col("outcome").isin("error", "loaded"), F.col("failed_rows")).alias("failed_rows"),
                F.when(F.col("outcome") == "loaded", F.col("distinct_rows")).otherwise(0).alias("stored_rows")),
        "partner-outcomes")

    def rows_with(value: str) -> DataFrame:
        chosen = outcomes.where(F.col("outcome") == value).select("file_name")
        return flagged.join(broadcast_if_small(chosen), "file_name", "left_semi")

    return PartnerLoads(
        stored=rows_with("loaded").select("file_name", *columns),
        violations=Q.violations(rows_with("error"), rules, ["file_name", "line_no", *columns]),
        outcomes=outcomes)


def store_files(lines: DataFrame, table: str, run_id: str, check: Callable[[DataFrame], PartnerLoads] = check_files,
                schema: str = TABLE_SCHEMA) -> PartnerLoads:
    """Load the files in ``lines`` into the table at ``table``, next to those of earlier files.

    The table has one folder per delivery day. Rows that a file stored earlier are replaced, so
    loading it again leaves the table as it was. Violations are appended to ``<table>_dq``
    before the table changes, and outcomes to ``<table>_loads`` after it has.
    """
    loads = check(lines)
    loads.violations.withColumn("dq_control_id", F.lit(run_id)).write.mode("append").parquet(table + "_dq")
    in_name = F.regexp_extract("file_name", FILE_PATTERN, 1)
    day = F.when(in_name == "", "undated").otherwise(in_name).alias("day")
    rows = loads.stored.select("*", day)
    earlier = read_if_written(lines.sparkSession, table, schema)
    if earlier is not None:
        loaded = loads.outcomes.where("outcome = 'loaded'").select("file_name")
        others = (earlier.join(loaded.select(day).distinct(), "day", "left_semi")
                  .join(loaded, "file_name", "left_anti"))
        rows = written(others.unionByName(rows), "partner-days")
    write_partitioned(rows, table, ["day"], mode="overwrite")
    loads.outcomes.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(table + "_loads")
    return loads


def load_partner_file(spark: SparkSession, data_dir: str, table: str, when: date, partner: str,
                      run_id: str = "") -> int:
    """Load the one file of a partner and day and return the number of rows stored.

    Raises ``LoadFailed`` and leaves the table as it is when the file is missing (1003), has
    another layout (1) or too few or too many rows (2), or when a rule fails (that rule's code).
    """
    name = render_template(FILE_TEMPLATE, when, partner=partner)
    lines = read_landed(spark, data_dir, "partner_lines").where(F.col("file_name") == name)
    if lines.isEmpty():
        raise LoadFailed(Codes.NO_SOURCE_FILE, f"{name} was not delivered")
    loads = store_files(lines, table, run_id or name)
    result = loads.outcomes.first()
    if result.outcome == "layout":
        raise LoadFailed(LAYOUT_DIFFERS, f"{name} does not declare the agreed fields")
    if result.outcome == "rows":
        raise LoadFailed(ROW_COUNT, f"{name} holds {result.data_rows} rows")
    if result.outcome == "error":
        rule = loads.violations.orderBy("dq_dq_id").first()
        raise LoadFailed(rule.dq_error_code, f"{name}: {result.failed_rows} rows break a rule", rule)
    return result.stored_rows


def sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every partner's daily file loaded into one table; files that fail a check store nothing."""
    table = new_work_dir(spark, "partner-sales") + "/table"
    store_files(read_landed(spark, data_dir, "partner_lines"), table, "partner-sales")
    return spark.read.schema(TABLE_SCHEMA).parquet(table).select("file_name", *T.FIELDS)


def any_layout_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partners' files of every known layout loaded into one table, so that moved, renamed or missing columns lose no file."""
    table, schema = new_work_dir(spark, "partner-layouts") + "/table", TABLE_SCHEMA + ", moneda string"
    store_files(read_landed(spark, data_dir, "partner_lines"), table, "partner-layouts", check_files_by_name, schema)
    return spark.read.schema(schema).parquet(table).select("file_name", *KNOWN_LAYOUTS.columns)


def delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every partner and day, whether the sales file arrived and what its load made of it."""
    loads = check_files(read_landed(spark, data_dir, "partner_lines"))
    named = (loads.outcomes.where(F.col("file_name").rlike(FILE_PATTERN))
             .withColumn("partner", F.regexp_extract("file_name", FILE_PATTERN, 2))
             .withColumn("day", F.try_to_date(F.regexp_extract("file_name", FILE_PATTERN, 1), "yyyyMMdd")))
    first, last = named.agg(F.min("day"), F.max("day")).first()
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    grid = named.select("partner").distinct().select("partner", F.explode(days).alias("day"))
    return (grid.join(named, ["partner", "day"], "left")
            .select("partner", "day", F.coalesce("outcome", F.lit("missing")).alias("outcome"), "data_rows",
                    "failed_rows", F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows")))
