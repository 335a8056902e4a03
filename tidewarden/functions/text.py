"""Values rendered as text for change history, cell exports and row hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def double_text(c: Column) -> Column:
    """Shortest round-trip decimal text of a double, never in exponent form.

    Spark prints large and tiny doubles as ``1.0E7``; this shifts the decimal
    point of such mantissas so that the text always reads ``10000000.0``.
    """
    s = c.cast("string")
    neg = s.startswith("-")
    body = F.regexp_replace(s, "^-", "")
    mant = F.split(body, "E").getItem(0)
    exp = F.split(body, "E").getItem(1).cast("int")
    digits = F.regexp_replace(mant, r"\.", "")
    int_part = F.substring(F.rpad(digits, exp + 1, "0"), 1, exp + 1)
    # digits after the integer part when the exponent is non-negative
    frac_after = F.when(F.length(digits) > exp + 1, digits.substr(exp + 2, F.lit(1 << 30))).otherwise(F.lit("0"))
    positive = F.concat(int_part, F.lit("."), frac_after)
    small_frac = F.regexp_replace(F.concat(F.repeat(F.lit("0"), -exp - 1), digits), "0+$", "")
    negative = F.concat(F.lit("0."), F.when(small_frac == "", F.lit("0")).otherwise(small_frac))
    plain = F.when(exp >= 0, positive).otherwise(negative)
    expanded = F.when(neg, F.concat(F.lit("-"), plain)).otherwise(plain)
    return F.when(s.contains("E"), expanded).otherwise(s)


def value_as_text(c: Column, dtype: T.DataType) -> Column:
    """Text form of a typed value; NULL stays NULL.

    Decimals keep their declared scale (``12.5000``), integers are plain,
    doubles use the shortest round-trip text with a fraction digit (``12.0``),
    timestamps read ``yyyy-MM-dd HH:mm:ss`` plus any non-zero fraction.
    """
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(c.cast("double"))
    return c.cast("string")


def row_hash(cols: list[tuple[Column, T.DataType]]) -> Column:
    """SHA-256 hex of the values, each length-prefixed and NULL-marked.

    The length prefix keeps characters from moving across a column boundary
    unnoticed, and the marker tells NULL apart from the empty string.
    """
    parts = []
    for c, dtype in cols:
        txt = value_as_text(c, dtype)
        parts.append(F.when(txt.isNull(), F.lit("#")).otherwise(F.concat(F.length(txt).cast("string"), F.lit(":"), txt)))
    return F.sha2(F.concat_ws("|", *parts), 256)
