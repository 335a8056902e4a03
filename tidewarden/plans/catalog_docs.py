"""Catalogue documents: numbered lines, the group-code section and the code table."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewarden.operators.merge import FULL, merge
from tidewarden.plans.common import read_landed
from tidewarden.session import new_work_dir
from tidewarden.sources import documents as D
from tidewarden.spec import ColumnMapping, Run

START_MARKER = "Group code list"
END_MARKER = "Measures and remarks"
# Page header printed on every page of the catalogue.
PAGE_LINES = ["Norvale Goods Registry"]
CODE_TABLE_SCHEMA = ("doc_path string, line_no bigint, codigo string, grupo string, mdm_fhnew timestamp, "
                     "mdm_fhchange timestamp, mdm_processnew string, mdm_processchange string, mdm_statusreg int")


def doc_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "catalog_doc_lines")


def line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue line with its length and trimmed length."""
    return D.line_lengths(doc_lines(spark, data_dir))


def sections_with_report(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = doc_lines(spark, data_dir)
    bounds = D.section_bounds(lines, START_MARKER, END_MARKER)
    return D.section_lines(lines, bounds), D.missing_headings(bounds)


def sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document's group-code section; documents missing a heading are reported."""
    rows, report = sections_with_report(spark, data_dir)
    report.write.mode("append").parquet(os.path.join(new_work_dir(spark, "doc_sections"), "missing_headings"))
    return rows


def extract_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes and labels of every document's section, loaded as a governed code table."""
    rows, report = sections_with_report(spark, data_dir)
    codes = D.code_records(rows, PAGE_LINES)
    root = new_work_dir(spark, "catalog_codes")
    report.write.mode("append").parquet(os.path.join(root, "missing_headings"))
    run = Run("load_catalog_codes", datetime.now(timezone.utc).replace(microsecond=0))
    empty = spark.createDataFrame([], CODE_TABLE_SCHEMA)
    mappings = [ColumnMapping("codigo", source="codigo"), ColumnMapping("grupo", source="grupo")]
    result = merge(empty, codes, ["doc_path", "line_no"], mappings, run, FULL, present=codes)
    result.table().write.parquet(os.path.join(root, "code_table"))
    return spark.read.parquet(os.path.join(root, "code_table")).select("doc_path", "line_no", "codigo", "grupo")


def group_changes_of(codes: DataFrame) -> DataFrame:
    """What changed from each document to the next of its folder that has codes: added, removed or relabelled ones."""
    first = codes.groupBy("doc_path", "codigo").agg(F.min_by("grupo", "line_no").alias("grupo"))
    in_folder = Window.partitionBy(F.regexp_extract("doc_path", "(?s)^(.*)/", 1)).orderBy("doc_path")
    steps = (codes.select("doc_path").distinct().select("doc_path", F.lag("doc_path").over(in_folder).alias("previous_doc"))
             .where("previous_doc IS NOT NULL"))
    before = (first.withColumnsRenamed({"doc_path": "previous_doc", "grupo": "old_grupo"}).join(steps, "previous_doc")
              .select("doc_path", "codigo", "old_grupo", F.lit(True).alias("was")))
    now = first.join(steps, "doc_path", "left_semi").withColumnRenamed("grupo", "new_grupo").withColumn("is", F.lit(True))
    change = (F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed")
              .when(~F.col("old_grupo").eqNullSafe(F.col("new_grupo")), "relabelled"))
    return (before.join(now, ["doc_path", "codigo"], "full_outer").withColumn("change", change).where("change IS NOT NULL")
            .join(steps, "doc_path").select("doc_path", "codigo", "previous_doc", "change", "old_grupo", "new_grupo"))


def group_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes added, removed or relabelled from one catalogue document to the next; missing headings are reported."""
    return group_changes_of(extract_codes(spark, data_dir))
