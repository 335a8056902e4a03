"""Merging a checked feed into a keyed master table.

One full outer join on the key pairs each stored row with the feed row of the
same key; presence markers on both sides (never ``coalesce`` of values) decide
the action, so an update to NULL is still an update. Every output column is
then one ``CASE`` over the action, built in a single projection even for wide
tables with per-column history.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewarden.functions.text import row_hash, value_as_text
from tidewarden.spec import AuditNames, Codes, ColumnMapping, LoadFailed, Run

FULL, INSERT_ONLY, UPDATE_ONLY = "full", "insert_only", "update_only"
ACTION = "_action"


@dataclass
class MergeResult:
    """The merged master (with an ``_action`` column) and its changed cells."""

    merged: DataFrame
    changes: DataFrame

    def table(self) -> DataFrame:
        return self.merged.drop(ACTION)


def _feed_side(kept: DataFrame, present: DataFrame | None, key: list[str], mappings: list[ColumnMapping]) -> DataFrame:
    """One row per key: the kept row's insert and update values, and whether the key was delivered."""
    ins, upd = {}, {}
    for m in mappings:
        base = F.expr(m.source) if m.source else None
        ins[m.name] = F.expr(m.insert_expr) if m.insert_expr else (
            base if base is not None else (F.expr(m.default) if m.default else F.lit(None)))
        upd[m.name] = F.expr(m.update_expr) if m.update_expr else base
    values = [F.struct(*[v.alias(k) for k, v in ins.items()]).alias("_ins"),
              F.struct(*[(v if v is not None else F.lit(None)).alias(k) for k, v in upd.items()]).alias("_upd")]
    side = kept.select(*key, *values, F.lit(True).alias("_kept"))
    if present is None:
        return side.withColumn("_present", F.lit(True))
    blank = F.lit(None).cast(side.schema["_ins"].dataType)
    blank_u = F.lit(None).cast(side.schema["_upd"].dataType)
    others = present.select(*key).where(F.greatest(F.lit(False), *[F.col(k).isNull() for k in key]) == F.lit(False))
    others = others.select(*key, blank.alias("_ins"), blank_u.alias("_upd"), F.lit(False).alias("_kept"))
    return (side.unionByName(others).groupBy(*key)
            .agg(F.max_by("_ins", "_kept").alias("_ins"), F.max_by("_upd", "_kept").alias("_upd"),
                 F.bool_or("_kept").alias("_kept"))
            .withColumn("_present", F.lit(True)))


def check_mapping(mappings: list[ColumnMapping], key: list[str], required: list[str]) -> None:
    """Reject a mapping that leaves a key (1017) or a required column (1016) unmapped.

    Runs on the declarations alone, before any data is read.
    """
    mapped = {m.name.lower() for m in mappings if m.source}
    for k in key:
        if k.lower() not in mapped:
            raise LoadFailed(Codes.KEY_NOT_MAPPED, f"key column {k} is not mapped")
    missing = [c for c in required if c.lower() not in mapped]
    if missing:
        raise LoadFailed(Codes.REQUIRED_NOT_MAPPED, "required columns not mapped: " + ", ".join(missing), missing)


def merge(stored: DataFrame, kept: DataFrame, key: list[str], mappings: list[ColumnMapping], run: Run,
          mode: str = FULL, present: DataFrame | None = None, audit: AuditNames = AuditNames(),
          keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> MergeResult:
    """Merge ``kept`` feed rows into ``stored`` master rows.

    full: new keys are inserted; stored keys whose compared columns differ,
    or that were deleted, take the feed values; active keys absent from
    ``present`` (every delivered key, kept or excluded) are marked deleted.
    insert_only: new keys only. update_only: changed stored keys only, with
    status and creation stamps kept. ``keep`` may store the joined rows, from which both
    the table and its changed cells then come. If ``stored`` has the column ``audit.hash``,
    each row gets a hash of its data columns there.
    """
    data_cols = [m.name for m in mappings]
    tracked = [m.name for m in mappings if m.track]
    compare = [m.name for m in mappings if (m.source or m.update_expr) and not m.keep_on_update]
    stored_cols = stored.columns
    o = stored.select(*key, *[F.col(c).alias(f"_o_{c}") for c in stored_cols if c not in key],
                      F.lit(True).alias("_stored"))
    f = _feed_side(kept, present if mode == FULL else None, key, mappings)
    j = o.join(f, on=key, how="full_outer")
    in_o = F.col("_stored").isNotNull()
    has_new = F.coalesce(F.col("_kept"), F.lit(False))
    present_c = F.col("_present").isNotNull()
    status = F.col(f"_o_{audit.status}") if audit.status in stored_cols else F.lit(1)
    changed = F.lit(False)
    for c in compare:
        changed = changed | ~F.col(f"_o_{c}").eqNullSafe(F.col(f"_upd.{c}"))
    if mode == FULL:
        action = (F.when(~in_o & has_new, "insert")
                  .when(in_o & has_new & (changed | (status == 0)), "update")
                  .when(in_o & ~present_c & (status == 1), "delete")
                  .when(in_o, "unchanged"))
    elif mode == INSERT_ONLY:
        action = F.when(~in_o & has_new, "insert").when(in_o, "unchanged")
    elif mode == UPDATE_ONLY:
        action = F.when(in_o & has_new & changed, "update").when(in_o, "unchanged")
    else:
        raise ValueError(mode)
    j = j.withColumn(ACTION, action).where(F.col(ACTION).isNotNull())
    a = F.col(ACTION)
    ts = F.lit(run.ts_literal).cast("timestamp")
    proc = F.lit(run.process)
    by_name = {m.name: m for m in mappings}

    def stored_val(c: str) -> Column:
        return F.col(f"_o_{c}") if c in stored_cols else F.lit(None)

    out: dict[str, Column] = {}
    for c in data_cols:
        m = by_name[c]
        upd = stored_val(c) if m.keep_on_update or not (m.source or m.update_expr) else F.col(f"_upd.{c}")
        out[c] = F.when(a == "insert", F.col(f"_ins.{c}")).when(a == "update", upd).otherwise(stored_val(c))
    stamp_change = a.isin("update", "delete")
    out[audit.fh_new] = F.when(a == "insert", ts).otherwise(stored_val(audit.fh_new))
    out[audit.fh_change] = F.when(stamp_change, ts).when(a == "insert", F.lit(None)).otherwise(
        stored_val(audit.fh_change))
    out[audit.process_new] = F.when(a == "insert", proc).otherwise(stored_val(audit.process_new))
    out[audit.process_change] = F.when(stamp_change, proc).when(a == "insert", F.lit(None)).otherwise(
        stored_val(audit.process_change))
    if mode == UPDATE_ONLY:
        out[audit.status] = stored_val(audit.status)
    else:
        out[audit.status] = (F.when(a.isin("insert", "update"), F.lit(1)).when(a == "delete", F.lit(0))
                             .otherwise(stored_val(audit.status)))
    for c in tracked:
        col_changed = (a == "update") & ~stored_val(c).eqNullSafe(out[c])
        out[f"{c}_old"] = F.when(col_changed, stored_val(c)).otherwise(stored_val(f"{c}_old"))
        out[f"{c}_fhchange"] = F.when(col_changed, ts).otherwise(stored_val(f"{c}_fhchange"))
        out[f"{c}_processlog"] = F.when(col_changed | (a == "insert"), proc).otherwise(
            stored_val(f"{c}_processlog"))
    types = {fl.name: fl.dataType for fl in stored.schema.fields}
    if audit.hash in stored_cols:
        out[audit.hash] = stored_val(audit.hash)
    feed_types = {fl.name: fl.dataType for fl in f.schema["_ins"].dataType.fields}
    cols = []
    for name, expr in out.items():
        base = name[:-4] if name.endswith("_old") and name[:-4] in data_cols else None
        t = types.get(name) or (types.get(base) if base else None) or feed_types.get(name)
        if name.endswith("_fhchange") and name not in types:
            t = T.TimestampType()
        if name.endswith("_processlog") and name not in types:
            t = T.StringType()
        cols.append(expr.cast(t).alias(name) if t is not None else expr.alias(name))
    merged = j.select(*key, *cols, a.alias(ACTION), *[F.col(f"_o_{c}").alias(f"_prev_{c}") for c in data_cols
                                                     if c in stored_cols])
    if audit.hash in stored_cols:  # from the finished columns, so that their expressions aren't repeated
        fresh = row_hash([(F.col(c), types[c]) for c in data_cols if c in types])
        merged = merged.withColumn(audit.hash, F.when(a.isin("insert", "update") | F.col(audit.hash).isNull(), fresh)
                                   .otherwise(F.col(audit.hash)))
    merged = keep(merged)
    changes = change_rows(merged, key, [c for c in data_cols if c in stored_cols], types, audit)
    final_cols = [*key, *out.keys(), ACTION]
    return MergeResult(merged=merged.select(*final_cols), changes=changes)


def change_rows(merged: DataFrame, key: list[str], columns: list[str], types: dict, audit: AuditNames) -> DataFrame:
    """One row per updated cell: lower-case column name, old and new value as text."""
    cells = [
        F.when((F.col(ACTION) == "update") & ~F.col(f"_prev_{c}").eqNullSafe(F.col(c)),
               F.struct(F.lit(c.lower()).alias("mdm_columnname"),
                        value_as_text(F.col(f"_prev_{c}"), types[c]).alias("mdm_oldvalue"),
                        value_as_text(F.col(c), types[c]).alias("mdm_newvalue")))
        for c in columns
    ]
    return (merged.select(*key, audit.fh_change, audit.process_change,
                          F.explode(F.array_compact(F.array(*cells))).alias("_c"))
            .select(*key, "_c.*", audit.fh_change, audit.process_change))


def outcome_counts(merged: DataFrame, excluded: int | DataFrame) -> DataFrame:
    """Rows per outcome, all five outcomes present."""
    counts = merged.groupBy(ACTION).count()
    names = ["excluded", "inserted", "updated", "deleted", "unchanged"]
    action_of = {"inserted": "insert", "updated": "update", "deleted": "delete", "unchanged": "unchanged"}
    piv = counts.agg(*[F.coalesce(F.sum(F.when(F.col(ACTION) == v, F.col("count"))), F.lit(0)).alias(k)
                       for k, v in action_of.items()])
    if isinstance(excluded, DataFrame):
        piv = piv.crossJoin(excluded.agg(F.count(F.lit(1)).alias("excluded")))  # one row on each side
    else:
        piv = piv.withColumn("excluded", F.lit(excluded))
    return piv.select(F.inline(F.array(*[F.struct(F.lit(n).alias("outcome"), F.col(n).cast("bigint").alias("rows"))
                                         for n in names])))
