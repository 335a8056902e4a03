"""Parsing of raw text fields into declared types.

Every parser returns NULL for text that does not have the declared shape
instead of failing the job (automatic casting). The shapes are checked with
regular expressions first so that Spark's lenient casts (padding, exponents,
commas) never turn malformed text into a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_SHAPE = r"^[+-]?[0-9]+$"
DOUBLE_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?$"
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token(c: str | Column) -> Column:
    """The text ``null`` in any letter case stands for a missing value."""
    c = _col(c)
    return F.when(F.lower(c) == "null", F.lit(None).cast("string")).otherwise(c)


def clean_text(c: str | Column, trim: bool = True, null_as_null: bool = True) -> Column:
    """Trim spaces (optional) and map null tokens to NULL (optional)."""
    c = _col(c)
    if trim:
        c = F.trim(c)
    if null_as_null:
        c = null_token(c)
    return c


def strict_int_text(c: str | Column) -> Column:
    """True when the text is an optional sign and digits within 32-bit range."""
    c = _col(c)
    return c.rlike(INT32_SHAPE) & c.try_cast("int").isNotNull()


def parse_int32(c: str | Column) -> Column:
    c = _col(c)
    return F.when(c.rlike(INT32_SHAPE), c.try_cast("int"))


def parse_bigint(c: str | Column) -> Column:
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("bigint"))


def parse_decimal(c: str | Column, precision: int = 10, scale: int = 4) -> Column:
    """Optional sign, up to precision-scale digits, optional point and up to scale digits."""
    c = _col(c)
    shape = rf"^[+-]?[0-9]{{0,{precision - scale}}}(\.[0-9]{{0,{scale}}})?$"
    has_digit = c.rlike(r"[0-9]")
    return F.when(c.rlike(shape) & has_digit, c.try_cast(f"decimal({precision},{scale})"))


def parse_double(c: str | Column) -> Column:
    """Plain decimal notation only; exponents and commas give NULL."""
    c = _col(c)
    return F.when(c.rlike(DOUBLE_SHAPE), c.try_cast("double"))


def parse_timestamp(c: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time in the session zone (UTC)."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_SHAPE), F.try_to_timestamp(c, F.lit(fmt)))


def parse_date(c: str | Column, fmt: str = "yyyyMMdd") -> Column:
    """A real calendar date written in ``fmt``, else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, fmt))
