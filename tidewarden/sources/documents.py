"""Documents seen as numbered text lines, and the sections and records inside them.

A document arrives as rows (doc_path, line_no, text). Section bounds are
found with one pre-aggregated pass per document and joined back, so a very
long document never has to be held by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def line_lengths(lines: DataFrame) -> DataFrame:
    """Each line with its length and trimmed length in characters."""
    return lines.select("doc_path", "line_no", F.length("text").alias("length"),
                        F.length(F.trim("text")).alias("trimmed_length"), "text")


def section_bounds(lines: DataFrame, start_marker: str, end_marker: str) -> DataFrame:
    """Per document: the first line starting with each marker (case-sensitive, untrimmed)."""
    return lines.groupBy("doc_path").agg(
        F.min(F.when(F.col("text").startswith(start_marker), F.col("line_no"))).alias("start_line"),
        F.min(F.when(F.col("text").startswith(end_marker), F.col("line_no"))).alias("end_line"))


def missing_headings(bounds: DataFrame) -> DataFrame:
    """One row per document and missing marker: error 1 for the start, 2 for the end."""
    errs = F.array_compact(F.array(F.when(F.col("start_line").isNull(), F.lit(1)),
                                   F.when(F.col("end_line").isNull(), F.lit(2))))
    return bounds.select("doc_path", F.explode(errs).alias("error"))


def section_lines(lines: DataFrame, bounds: DataFrame) -> DataFrame:
    """Lines from the start marker (included) to the end marker (excluded)."""
    return (lines.join(bounds, "doc_path")
            .where((F.col("line_no") >= F.col("start_line")) & (F.col("line_no") < F.col("end_line")))
            .select("doc_path", "line_no", "text"))


def code_records(section: DataFrame, boilerplate: list[str], code_pattern: str = "^[A-Z]$") -> DataFrame:
    """Lines split once at the first space into a code and a label, keeping those with a code.

    Blank lines and page boilerplate (compared in upper case) are dropped first.
    """
    text = F.col("text")
    kept = section.where((F.trim(text) != "") & ~F.upper(text).isin([b.upper() for b in boilerplate]))
    pos = F.instr(text, " ")
    code = F.when(pos > 0, F.expr("substring(text, 1, instr(text, ' ') - 1)")).otherwise(text)
    label = F.when(pos > 0, F.trim(F.expr("substring(text, instr(text, ' ') + 1)"))).otherwise(F.lit(""))
    return (kept.select("doc_path", "line_no", code.alias("codigo"), label.alias("grupo"))
            .where(F.col("codigo").rlike(code_pattern)))


def lines_of_text(docs: DataFrame, path_col: str = "doc_path", text_col: str = "text") -> DataFrame:
    """Split whole document texts into numbered lines (0-based), one row per line."""
    return (docs.select(F.col(path_col).alias("doc_path"),
                        F.posexplode(F.split(F.col(text_col), "\r?\n", -1)).alias("line_no", "text"))
            .select("doc_path", F.col("line_no").cast("bigint").alias("line_no"), "text"))


def read_documents(spark, path: str, extract, glob: str | None = None) -> DataFrame:
    """Read binary documents and turn each into text with ``extract(bytes) -> str``.

    Extraction runs in Arrow batches on the executors (``mapInPandas``); the
    extractor is supplied by the caller, since the right one depends on the
    document format. The text is then split into numbered lines.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select(F.col("path").alias("doc_path"), "content")

    def convert(batches):
        for pdf in batches:
            yield pdf.assign(text=[extract(bytes(b)) for b in pdf["content"]])[["doc_path", "text"]]

    texts = files.mapInPandas(convert, "doc_path string, text string")
    return lines_of_text(texts)
