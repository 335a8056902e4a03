"""Selective updates: correction files that patch mapped columns of listed keys.

Key checks depend only on the file's own rows and on the set of stored keys,
which a patch never changes, so the outcome of every file in a batch is
decided at once. Applied files are then replayed per key and column in file
order with window functions: a cell takes the value of the last file that
lists it, and the change stamp is set by the last file that really changed a
value of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewarden.spec import AuditNames, Codes


def check_patch_files(patches: DataFrame, stored_keys: DataFrame, file_col: str, key: str,
                      required: dict[str, Column] | None = None) -> DataFrame:
    """Outcome per file: 1046 duplicate key, then 1045 unknown or NULL key, then 1023 missing value.

    ``required`` maps a condition name to a per-row Column that is true when the
    row lacks a mandatory value (checked last, code 1023).
    """
    dup = (patches.where(F.col(key).isNotNull()).groupBy(file_col, key).count()
           .groupBy(file_col).agg(F.max(F.col("count") > 1).alias("_dup")))
    known = stored_keys.select(F.col(key).alias("_k")).distinct().withColumn("_known", F.lit(True))
    rows = patches.join(known, patches[key] == known["_k"], "left")
    missing = F.lit(False)
    for cond in (required or {}).values():
        missing = missing | cond
    per_file = rows.groupBy(file_col).agg(
        F.bool_or(F.col(key).isNull() | F.col("_known").isNull()).alias("_unknown"),
        F.bool_or(missing).alias("_missing"))
    return (per_file.join(dup, file_col, "left")
            .select(file_col,
                    F.when(F.coalesce("_dup", F.lit(False)), F.lit(Codes.DUPLICATE_KEY))
                    .when(F.col("_unknown"), F.lit(Codes.UNKNOWN_KEY))
                    .when(F.col("_missing"), F.lit(Codes.NOT_NULL)).alias("error_code"))
            .withColumn("outcome", F.coalesce(F.col("error_code").cast("string"), F.lit("applied"))))


def apply_patches(stored: DataFrame, events: DataFrame, key: str, columns: list[str], order: list[str],
                  stamp_col: str, process: str, audit: AuditNames = AuditNames()) -> DataFrame:
    """Apply patch events to ``stored``.

    ``events`` has one row per (file, key) of an applied file, with ``order``
    columns, the change time ``stamp_col``, and for each patched column ``c``
    a flag ``_set_c`` (the file maps c) and the value ``c``.
    """
    cur = stored.select(key, *[F.col(c).alias(f"_cur_{c}") for c in columns])
    ev = events.join(cur, key, "left")
    summaries = []
    for c in columns:
        e = ev.where(F.col(f"_set_{c}"))
        w = Window.partitionBy(key).orderBy(*order)
        prev = F.when(F.row_number().over(w) == 1, F.col(f"_cur_{c}")).otherwise(F.lag(c).over(w))
        e = e.select(key, c, stamp_col, (~F.col(c).eqNullSafe(prev)).alias("_changed"),
                     F.row_number().over(w.orderBy(*[F.col(o).desc() for o in order])).alias("_last"))
        summaries.append(e.groupBy(key).agg(
            F.max_by(c, F.when(F.col("_last") == 1, 1).otherwise(0)).alias(f"_new_{c}"),
            F.lit(True).alias(f"_has_{c}"),
            F.max(F.when(F.col("_changed"), F.col(stamp_col))).alias(f"_ts_{c}")))
    per_key = summaries[0]
    for s in summaries[1:]:
        per_key = per_key.join(s, key, "full_outer")
    ts = F.greatest(*[F.col(f"_ts_{c}") for c in columns]) if len(columns) > 1 else F.col(f"_ts_{columns[0]}")
    per_key = per_key.withColumn("_ts", ts)
    out = stored.join(per_key, key, "left")
    sel = []
    for c in stored.columns:
        if c in columns:
            sel.append(F.when(F.coalesce(F.col(f"_has_{c}"), F.lit(False)), F.col(f"_new_{c}"))
                       .otherwise(F.col(c)).cast(stored.schema[c].dataType).alias(c))
        elif c == audit.fh_change:
            sel.append(F.coalesce(F.col("_ts"), F.col(c)).alias(c))
        elif c == audit.process_change:
            sel.append(F.when(F.col("_ts").isNotNull(), F.lit(process)).otherwise(F.col(c)).alias(c))
        else:
            sel.append(F.col(c))
    return out.select(*sel)
