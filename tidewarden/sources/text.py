"""Text files landed as (file, line number, line) rows.

Each text source is a frame with one row per line: the file it came from,
the 0-based position of the line and the line itself. Layouts turn the line
into named fields with column expressions only, so the scan stays in
whole-stage code generation and filters and projections reach Parquet.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewarden.functions.parse import clean_text

MAX_HEADERS = 1000


@dataclass(frozen=True)
class DelimitedLayout:
    """Fields separated by a literal delimiter, named in order."""

    names: tuple[str, ...]
    delimiter: str = "|"

    @classmethod
    def from_header(cls, header: str, separator: str = ";", delimiter: str = "|") -> "DelimitedLayout":
        """Declare the field names from a header string such as ``a;b;c``.

        Names are matched case-insensitively later, so they are kept in lower case.
        """
        return cls(tuple(n.strip().lower() for n in header.split(separator)), delimiter)

    def fields(self, line: Column) -> list[Column]:
        parts = F.split(line, re.escape(self.delimiter), -1)
        return [F.get(parts, i).alias(n) for i, n in enumerate(self.names)]


@dataclass(frozen=True)
class FixedField:
    """A field cut at 0-based ``start`` up to ``end`` (exclusive); end -1 reads to the line's end."""

    name: str
    start: int
    end: int

    def cut(self, line: Column) -> Column:
        if self.end < 0:
            return line.substr(F.lit(self.start + 1), F.lit(1 << 30))
        return F.substring(line, self.start + 1, self.end - self.start)


@dataclass(frozen=True)
class FixedLayout:
    """A fixed-width layout valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""

    fields: tuple[FixedField, ...]
    valid_from: date | None = None
    valid_to: date | None = None

    def applies(self, file_date: Column) -> Column:
        cond = F.lit(True)
        if self.valid_from is not None:
            cond = cond & (file_date >= F.lit(self.valid_from))
        if self.valid_to is not None:
            cond = cond & (file_date < F.lit(self.valid_to))
        return cond


def drop_header_copies(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no",
                       line_col: str = "line") -> DataFrame:
    """Remove line 0 of each file and every other line equal to it.

    Files of one layout share few header texts. Lines that equal none of those pass
    straight through, and only the others are joined with their own file's header. With
    more than ``MAX_HEADERS`` different texts, all lines are joined; the result is the same.
    """
    headers = lines.where(F.col(line_no_col) == 0).select(F.col(file_col), F.col(line_col).alias("_header"))
    texts = [r[0] for r in headers.select("_header").where("_header IS NOT NULL").distinct().limit(MAX_HEADERS + 1).collect()]
    alike = F.coalesce(F.col(line_col).isin(texts), F.lit(False)) if len(texts) <= MAX_HEADERS else F.lit(True)
    checked = (lines.where(alike).join(headers, on=file_col, how="left")
               .where(F.col("_header").isNull() | (F.col(line_col) != F.col("_header")))
               .select(*lines.columns))
    return lines.where(~alike).unionByName(checked)


def split_delimited(lines: DataFrame, layout: DelimitedLayout, keep: list[str] | tuple[str, ...] = (),
                    line_col: str = "line") -> DataFrame:
    """Named raw text fields; a missing part is NULL, extra parts are ignored."""
    return lines.select(*keep, *layout.fields(F.col(line_col)))


def conform_text_fields(df: DataFrame, names: list[str], trim: bool = True, null_as_null: bool = True) -> DataFrame:
    """Trim fields and turn null tokens into NULL, in one projection."""
    return df.withColumns({n: clean_text(n, trim, null_as_null) for n in names})


def cut_fixed_width(lines: DataFrame, layouts: list[FixedLayout], file_date: Column, keep: list[str] | tuple[str, ...] = (),
                    line_col: str = "line") -> DataFrame:
    """Cut each line by the layout valid on its file's date.

    Layouts with the same field names are combined into one ``CASE`` per
    field, so files of every date are parsed in a single scan.
    """
    names = [f.name for f in layouts[0].fields]
    line = F.col(line_col)
    cols = []
    for i, n in enumerate(names):
        expr = None
        for lay in layouts:
            piece = lay.fields[i].cut(line)
            expr = F.when(lay.applies(file_date), piece) if expr is None else expr.when(lay.applies(file_date), piece)
        cols.append(expr.alias(n))
    return lines.select(*keep, *cols)


def file_date_from_name(file_col: str = "file_name", pattern: str = r"_(\d{8})") -> Column:
    """The yyyymmdd date written in a file name."""
    return F.try_to_date(F.regexp_extract(F.col(file_col), pattern, 1), "yyyyMMdd")


def render_template(template: str, when: date, **tokens: str) -> str:
    """Fill ``{yyyy}``, ``{MM}``, ``{dd}`` and named tokens of a path template."""
    out = template.replace("{yyyy}", f"{when.year:04d}").replace("{MM}", f"{when.month:02d}").replace(
        "{dd}", f"{when.day:02d}")
    for k, v in tokens.items():
        out = out.replace("{" + k + "}", v)
    return out
