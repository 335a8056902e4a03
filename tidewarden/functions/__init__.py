"""Column expressions used by sources, rules and loads (all JVM-side)."""

from tidewarden.functions.parse import (
    clean_text,
    null_token,
    parse_decimal,
    parse_double,
    parse_int32,
    parse_timestamp,
    strict_int_text,
)
from tidewarden.functions.text import row_hash, value_as_text

__all__ = [
    "clean_text",
    "null_token",
    "parse_decimal",
    "parse_double",
    "parse_int32",
    "parse_timestamp",
    "strict_int_text",
    "row_hash",
    "value_as_text",
]
