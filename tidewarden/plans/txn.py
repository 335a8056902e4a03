"""Daily sales files: pipe-separated text, one file per company and day.

Every file starts with a header line naming its fields. A corrected
re-delivery of a whole file carries the suffix ``_r1``. The jobs here parse
the lines into typed rows and load them into the governed sales tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewarden.functions.parse import clean_text, parse_int32, strict_int_text
from tidewarden.operators import quality as Q
from tidewarden.plans.common import read_landed
from tidewarden.sources.text import DelimitedLayout, drop_header_copies, file_date_from_name, render_template, \
    split_delimited
from tidewarden.spec import Codes, Severity

# Field names of the sales files, as their header line declares them.
TXN_HEADER = "periodo;empresa;app;producto;cantidad;precio;idTx"
TXN_LAYOUT = DelimitedLayout.from_header(TXN_HEADER)
FIELDS = list(TXN_LAYOUT.names)
KEY = ["periodo", "idtx"]
PARTITIONS = ["periodo", "empresa", "app"]
FILE_TEMPLATE = "txn_{yyyy}{MM}{dd}_{company}.txt"
CHANNELS = ["web", "mobile", "store", "phone", "kiosk"]


def is_redelivery(file_col: str = "file_name") -> Column:
    return F.col(file_col).endswith("_r1.txt")


def file_date(file_col: str = "file_name") -> Column:
    return file_date_from_name(file_col, r"^txn_(\d{8})")


def raw_fields(lines: DataFrame) -> DataFrame:
    """Lines without header copies, split into the seven raw text fields."""
    body = drop_header_copies(lines)
    return split_delimited(body, TXN_LAYOUT, keep=["file_name", "line_no"])


def conform(lines: DataFrame) -> DataFrame:
    """Typed sales rows of the lines that are no header copies."""
    return typed_fields(raw_fields(lines))


def typed_fields(raw: DataFrame) -> DataFrame:
    """Raw text fields trimmed, null tokens as NULL, integers where they parse."""
    cleaned = {n: clean_text(n) for n in FIELDS}
    typed = raw.withColumns(cleaned).withColumns({
        "cantidad": parse_int32("cantidad"),
        "precio": parse_int32("precio"),
    })
    return typed.select("file_name", "line_no", *FIELDS)


def collapse(rows: DataFrame, scope: list[str]) -> DataFrame:
    """One row per distinct row within each ``scope`` value, keeping the lowest line number.

    Rows are dealt out by line number first: a split of well compressed text can hold more
    different rows than a task's memory. Duplicates are then combined before the next shuffle,
    so a hot file costs no more than its distinct rows.
    """
    return rows.repartition("line_no").groupBy(*scope, *FIELDS).agg(F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("copies"))


def load_rules() -> list[Q.Rule]:
    """The eight excluding rules every daily sales load applies."""
    ex = Severity.EXCLUDE
    return [
        Q.matches(1, "periodo", r"^20[0-9]{6}$", ex),
        Q.matches(2, "empresa", r"^E[0-9]{4}$", ex),
        Q.not_null(3, "app", ex),
        Q.not_null(4, "producto", ex),
        Q.not_null(5, "cantidad", ex),
        Q.not_null(6, "precio", ex),
        Q.not_null(7, "idtx", ex),
        Q.unique(8, KEY, ex),
    ]


def txn_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "txn_lines")


def conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(txn_lines(spark, data_dir))


# Jobs --------------------------------------------------------------------------

def raw_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line split into its seven raw text fields."""
    return raw_fields(txn_lines(spark, data_dir))


def conform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line as typed transaction fields."""
    return conformed(spark, data_dir)


def file_for_date(spark: SparkSession, data_dir: str, when: date = date(2024, 2, 14),
                  company: str = "E0000") -> DataFrame:
    """The conformed rows of the one file the path template names for a date and company."""
    name = render_template(FILE_TEMPLATE, when, company=company)
    lines = txn_lines(spark, data_dir).where(F.col("file_name") == name)
    return conform(lines)


def file_row_counts(spark: SparkSession, data_dir: str, low: int = 1, high: int = 6000) -> DataFrame:
    """Data rows per file and whether the count lies in the accepted interval."""
    lines = txn_lines(spark, data_dir)
    files = lines.select("file_name").distinct()
    counts = conform(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("data_rows"))
    return (files.join(counts, "file_name", "left")
            .select("file_name", F.coalesce("data_rows", F.lit(0)).alias("data_rows"))
            .withColumn("in_range", F.col("data_rows").between(low, high)))


def strict_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, the integer fields a load without automatic casting would reject (1013)."""
    lines = txn_lines(spark, data_dir)
    raw = raw_fields(lines)

    def bad(c: str) -> Column:
        v = clean_text(c)
        return (v.isNotNull() & ~strict_int_text(v)).cast("int")

    files = lines.select("file_name").distinct()
    per_file = raw.groupBy("file_name").agg(F.sum(bad("cantidad") + bad("precio")).cast("bigint").alias("bad_values"))
    return (files.join(per_file, "file_name", "left")
            .select("file_name", F.coalesce("bad_values", F.lit(0)).cast("bigint").alias("bad_values"))
            .withColumn("error_code", F.when(F.col("bad_values") > 0, F.lit(Codes.TYPE_MISMATCH))))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated lines of each file collapsed to one row with their number of copies."""
    c = collapse(conformed(spark, data_dir), ["file_name"])
    return c.select("file_name", *FIELDS, "copies")


def pk_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every collapsed row of each (periodo, idtx) pair repeated within its file."""
    c = collapse(conformed(spark, data_dir), ["file_name"])
    keyed = c.where(F.col("periodo").isNotNull() & F.col("idtx").isNotNull())
    groups = (keyed.groupBy("file_name", *KEY).agg(F.count(F.lit(1)).alias("group_rows"))
              .where(F.col("group_rows") > 1))
    return keyed.join(groups, ["file_name", *KEY]).select("file_name", "line_no", "periodo", "idtx", "group_rows")


def conditional_counts(spark: SparkSession, data_dir: str, hot_product: str = "P000000001") -> DataFrame:
    """Per delivered company value: lines, returns, missing prices and hot-product presence."""
    return (conformed(spark, data_dir).groupBy("empresa").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("cantidad") < 0).alias("returns"),
        F.count_if(F.col("precio").isNull()).alias("missing_price"),
        F.coalesce(F.bool_or(F.col("producto") == hot_product), F.lit(False)).alias("sells_hot")))


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products per day across the original deliveries."""
    rows = conformed(spark, data_dir).where(~is_redelivery()).where(F.col("periodo").isNotNull())
    return rows.groupBy("periodo").agg(F.count_distinct("producto").alias("products"))


def filter_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the first March week matching comparisons, exclusions and null tests."""
    rows = conformed(spark, data_dir)
    cond = (F.col("periodo").between("20240301", "20240307")
            & F.col("app").isNotNull() & ~F.col("app").isin("phone", "kiosk")
            & F.col("cantidad").isNotNull()
            & ((F.col("precio") > 100) | (F.col("producto") == "P000000001")))
    return rows.where(F.coalesce(cond, F.lit(False)))


def union_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original and re-delivered lines of re-delivered days, stacked and marked."""
    lines = txn_lines(spark, data_dir)
    rows = conform(lines)
    redelivered = (lines.where(is_redelivery()).select("file_name").distinct()  # also those that hold a header only
                   .select(F.regexp_replace("file_name", "_r1\\.txt$", ".txt").alias("original")))
    originals = (rows.join(redelivered, rows.file_name == redelivered.original, "left_semi")
                 .withColumn("delivery", F.lit("original")))
    again = rows.where(is_redelivery()).withColumn("delivery", F.lit("redelivery"))
    return originals.unionByName(again).select("file_name", "line_no", "delivery", *FIELDS)


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose day is earlier than the date of the file that delivered them."""
    rows = conformed(spark, data_dir)
    day = F.when(F.col("periodo").rlike(r"^[0-9]{8}$"), F.try_to_date(F.col("periodo"), "yyyyMMdd"))
    out = rows.select("file_name", "line_no", "periodo", file_date().alias("file_date"), day.alias("_day"))
    return (out.where(F.col("_day") < F.col("file_date"))
            .select("file_name", "line_no", "periodo", "file_date",
                    F.datediff("file_date", "_day").alias("days_late")))


def fk_orphans_of(rows: DataFrame, master: DataFrame) -> DataFrame:
    """Rows whose product is not an active master product (1024); NULL fails."""
    rule = Q.foreign_key(1, ["producto"], master.where(F.col("mdm_statusreg") == 1), ["product_code"],
                         Severity.EXCLUDE, broadcast=True)
    flagged = Q.flag(rows, [rule])
    return (flagged.where(F.col(Q.FLAG.format(1)))
            .select("file_name", "line_no", "producto", F.lit(Codes.FOREIGN_KEY).alias("dq_error_code")))


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line whose product is not an active product of the master."""
    return fk_orphans_of(conformed(spark, data_dir), read_landed(spark, data_dir, "product_master"))


def known_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct delivered product codes, split into known and unknown to the master."""
    rows = conformed(spark, data_dir).where(F.col("producto").isNotNull())
    per_code = rows.groupBy("producto").agg(F.count(F.lit(1)).alias("lines"))
    codes = (read_landed(spark, data_dir, "product_master").select(F.col("product_code").alias("producto"))
             .distinct().withColumn("known", F.lit(True)))
    return (per_code.join(codes, "producto", "left")
            .select("producto", F.coalesce("known", F.lit(False)).alias("known"), "lines"))
