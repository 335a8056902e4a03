"""Conforming an input frame to a declared table.

Columns are mapped by explicit source names or automatically by name,
ignoring case. Values are cast to the declared types with ``try_cast``
(text that does not parse becomes NULL); with automatic casting off, any
column whose type differs is rejected (1013) instead. Unmapped optional
columns take their SQL default. The whole conformance is one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewarden.spec import Codes, ColumnMapping, LoadFailed, TableSpec


def auto_mappings(df: DataFrame, spec: TableSpec) -> list[ColumnMapping]:
    """Map every table column to the input column of the same name, ignoring case."""
    by_lower = {c.lower(): c for c in df.columns}
    return [ColumnMapping(name, source=by_lower.get(name.lower())) for name, _ in spec.columns]


def conform_to(df: DataFrame, spec: TableSpec, mappings: list[ColumnMapping] | None = None,
               autocast: bool = True, distinct: bool = False, required: list[str] = ()) -> DataFrame:
    """Project ``df`` onto the table's columns and types.

    Rejects a mapping that leaves a key (1017) or a required column (1016)
    unmapped before any data is read, and with ``autocast`` off rejects input
    columns whose type differs from the declared one (1013).
    """
    mappings = mappings or auto_mappings(df, spec)
    mapped = {m.name.lower() for m in mappings if m.source}
    for k in spec.key:
        if k.lower() not in mapped:
            raise LoadFailed(Codes.KEY_NOT_MAPPED, f"key column {k} is not mapped")
    missing = [c for c in required if c.lower() not in mapped]
    if missing:
        raise LoadFailed(Codes.REQUIRED_NOT_MAPPED, "required columns not mapped: " + ", ".join(missing), missing)
    types = dict(spec.columns)
    by_name = {m.name: m for m in mappings}
    in_types = {f.name.lower(): f.dataType for f in df.schema.fields}
    cols = []
    for name, sql_type in spec.columns:
        m = by_name.get(name)
        target = T.DataType.fromDDL(sql_type)
        if m is not None and m.source:
            src = F.expr(m.source)
            if not autocast:
                given = in_types.get(m.source.lower())
                if given is not None and given != target:
                    raise LoadFailed(Codes.TYPE_MISMATCH, f"{name}: {given.simpleString()} is not {sql_type}")
                cols.append(src.alias(name))
            else:
                cols.append(src.try_cast(types[name]).alias(name))
        elif m is not None and m.default:
            cols.append(F.expr(m.default).try_cast(sql_type).alias(name))
        else:
            cols.append(F.lit(None).cast(sql_type).alias(name))
    out = df.select(*cols)
    return out.distinct() if distinct else out
