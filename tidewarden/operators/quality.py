"""Data-quality rules compiled to Spark column expressions.

A rule is stated positively: a row passes when its predicate is true. Built-in
bounds let NULL pass; user-written row rules count NULL as a failure. Every
rule gets one boolean flag column, so any number of rules costs one projection
(plus one pre-aggregated join per uniqueness or foreign-key rule), and the
per-rule summary is a single aggregate over the flagged rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewarden.session import broadcast_if_small, written
from tidewarden.spec import Codes, Severity

FLAG = "_dq_fail_{}"


@dataclass(frozen=True)
class Rule:
    """One quality rule.

    kind is ``row`` (predicate per row), ``unique`` (key columns must not
    repeat; every row of a repeated key fails), ``foreign_key`` (value must be
    in ``parent``) or ``aggregate`` (predicate over whole-frame aggregates,
    judged once).
    """

    dq_id: int
    column: str | None
    code: int
    severity: str | None = Severity.ERROR  # None is settled by with_severities
    kind: str = "row"
    predicate: object = None  # Column or SQL text; true means the row passes
    null_passes: bool = False
    keys: tuple[str, ...] = ()
    parent: DataFrame | None = field(default=None, compare=False)
    parent_keys: tuple[str, ...] = ()
    allow_null: bool = False
    broadcast_parent: bool = False
    max_broadcast_keys: int = 2_000_000
    tolerance_rows: int | None = None
    tolerance_fraction: float | None = None
    name: str = ""
    external_code: str | None = None

    @property
    def formula(self) -> str:
        if isinstance(self.predicate, str):
            return self.predicate
        if self.kind == "unique":
            return "unique(" + ", ".join(self.keys) + ")"
        if self.kind == "foreign_key":
            return "exists in parent(" + ", ".join(self.parent_keys) + ")"
        return self.name


def _expr(p: object) -> Column:
    return F.expr(p) if isinstance(p, str) else p


# Built-in rule builders -----------------------------------------------------

def not_null(dq_id: int, column: str, severity: str = Severity.ERROR, **kw) -> Rule:
    return Rule(dq_id, column, kw.pop("code", Codes.NOT_NULL), severity, predicate=F.col(column).isNotNull(),
                name=f"{column} not null", **kw)


def matches(dq_id: int, column: str, pattern: str, severity: str = Severity.ERROR, **kw) -> Rule:
    return Rule(dq_id, column, kw.pop("code", Codes.REGEX), severity, predicate=F.col(column).rlike(pattern),
                null_passes=True, name=f"{column} matches {pattern}", **kw)


def between(dq_id: int, column: str, low=None, high=None, severity: str = Severity.ERROR, cast: str | None = None,
            **kw) -> Rule:
    """Inclusive bounds; NULL passes. ``cast`` types the bound literals."""
    c = F.col(column)

    def lit(v):
        if isinstance(v, float):
            v = Decimal(str(v))
        l = F.lit(v)
        return l.cast(cast) if cast else l

    conds = []
    if low is not None:
        conds.append(c >= lit(low))
    if high is not None:
        conds.append(c <= lit(high))
    pred = conds[0] if len(conds) == 1 else conds[0] & conds[1]
    default = Codes.DATETIME_RANGE if cast in ("timestamp", "date") else Codes.NUMBER_RANGE
    return Rule(dq_id, column, kw.pop("code", default), severity, predicate=pred, null_passes=True,
                name=f"{column} between {low} and {high}", **kw)


def length_between(dq_id: int, column: str, low=None, high=None, severity: str = Severity.ERROR, **kw) -> Rule:
    n = F.length(F.col(column).cast("string"))
    conds = []
    if low is not None:
        conds.append(n >= low)
    if high is not None:
        conds.append(n <= high)
    pred = conds[0] if len(conds) == 1 else conds[0] & conds[1]
    return Rule(dq_id, column, kw.pop("code", Codes.LENGTH), severity, predicate=pred, null_passes=True,
                name=f"length({column}) between {low} and {high}", **kw)


def unique(dq_id: int, keys: list[str] | tuple[str, ...], severity: str = Severity.ERROR, **kw) -> Rule:
    """Keys must not repeat; a key with a NULL part is not checked.

    Violations are reported under the first key column.
    """
    keys = tuple(keys)
    return Rule(dq_id, keys[0], kw.pop("code", Codes.PRIMARY_KEY), severity, kind="unique", keys=keys,
                name="unique " + ", ".join(keys), **kw)


def foreign_key(dq_id: int, columns: list[str] | tuple[str, ...], parent: DataFrame,
                parent_columns: list[str] | tuple[str, ...], severity: str = Severity.ERROR,
                allow_null: bool = False, broadcast: bool = False, **kw) -> Rule:
    """Child key must exist in ``parent``; NULL fails unless ``allow_null``.

    With ``broadcast`` the distinct parent keys are counted first and
    broadcast only when they number at most ``max_broadcast_keys``; larger
    parents use a shuffle join, where adaptive execution splits hot keys.
    """
    columns = tuple(columns)
    return Rule(dq_id, columns[0], kw.pop("code", Codes.FOREIGN_KEY), severity, kind="foreign_key", keys=columns,
                parent=parent, parent_keys=tuple(parent_columns), allow_null=allow_null,
                broadcast_parent=broadcast, name="foreign key " + ", ".join(columns), **kw)


def row_rule(dq_id: int, predicate: str | Column, code: int, severity: str = Severity.ERROR,
             column: str | None = None, **kw) -> Rule:
    """User-written row predicate; a NULL result counts as a failure."""
    return Rule(dq_id, column, code, severity, predicate=predicate, null_passes=False, **kw)


def aggregate_rule(dq_id: int, predicate: str | Column, code: int, severity: str = Severity.ERROR,
                   column: str | None = None, **kw) -> Rule:
    """Predicate over aggregates of the whole frame, judged once."""
    return Rule(dq_id, column, code, severity, kind="aggregate", predicate=predicate, **kw)


def with_severities(rules: list[Rule], columns: dict[str, str], default: str = Severity.ERROR) -> list[Rule]:
    """Give each rule without a severity that of its column, or else the default."""
    return [replace(r, severity=r.severity or columns.get(r.column, default)) for r in rules]


# Compilation ----------------------------------------------------------------

def flag(df: DataFrame, rules: list[Rule], scope: list[str] | tuple[str, ...] = (),
         settle_keys: bool = False) -> DataFrame:
    """Add one boolean ``_dq_fail_<id>`` column per row-level rule.

    ``scope`` names columns that separate independent loads (a file name, a
    period): uniqueness is then checked within each scope value.
    Uniqueness and foreign keys are computed from a pre-aggregated key table
    joined back with a left join, so a hot key is combined map-side and the
    join can be split by adaptive skew handling. With ``settle_keys`` the repeated
    keys are written first and broadcast if few, so that several outputs of a stored
    ``df`` need no shuffle for them.
    """
    scope = list(scope)
    row_flags = {}
    for r in rules:
        if r.kind == "row":
            ok = _expr(r.predicate)
            row_flags[FLAG.format(r.dq_id)] = ~F.coalesce(ok, F.lit(bool(r.null_passes)))
    out = df.withColumns(row_flags) if row_flags else df
    for r in rules:
        name = FLAG.format(r.dq_id)
        if r.kind == "unique":
            keys = scope + list(r.keys)
            marker = f"_dq_dup_{r.dq_id}"
            dups = (out.where(F.greatest(*[F.lit(False)] + [F.col(k).isNull() for k in r.keys]) == F.lit(False))
                    .groupBy(*keys).count().where(F.col("count") > 1)
                    .select(*keys, F.lit(True).alias(marker)))
            if settle_keys:
                dups = broadcast_if_small(written(dups, "repeated-keys"))
            out = (out.join(dups, on=keys, how="left")
                   .withColumn(name, F.coalesce(F.col(marker), F.lit(False))).drop(marker))
        elif r.kind == "foreign_key":
            marker = f"_dq_fk_{r.dq_id}"
            parent = r.parent.select(*[F.col(p).alias(c) for p, c in zip(r.parent_keys, r.keys)])
            parent = parent.where(F.greatest(*[F.lit(False)] + [F.col(c).isNull() for c in r.keys]) == F.lit(False))
            parent = parent.distinct().withColumn(marker, F.lit(True))
            if r.broadcast_parent and parent.count() <= r.max_broadcast_keys:
                # Small enough to ship to every task: no shuffle of the child
                # rows, so a hot child key costs nothing extra.
                parent = F.broadcast(parent)
            any_null = F.greatest(*[F.lit(False)] + [F.col(c).isNull() for c in r.keys])
            null_fails = F.lit(not r.allow_null)
            out = (out.join(parent, on=list(r.keys), how="left")
                   .withColumn(name, F.when(any_null, null_fails).otherwise(F.col(marker).isNull()))
                   .drop(marker))
    return out


def any_failed(rules: list[Rule], severity: str | None = None) -> Column:
    cols = [F.col(FLAG.format(r.dq_id)) for r in rules if r.kind != "aggregate"
            and (severity is None or r.severity == severity)]
    return F.greatest(F.lit(False), *cols) if cols else F.lit(False)


def drop_flags(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_dq_")])


def violations(flagged: DataFrame, rules: list[Rule], data_columns: list[str] | None = None,
               run_id: str | None = None) -> DataFrame:
    """One row per (row, failed rule), with the rule identity columns."""
    data_columns = data_columns or [c for c in flagged.columns if not c.startswith("_dq_")]
    entries = [
        F.when(F.col(FLAG.format(r.dq_id)),
               F.struct(F.lit(r.dq_id).alias("dq_dq_id"),
                        F.lit(r.column).cast("string").alias("dq_error_columnname"),
                        F.lit(r.code).alias("dq_error_code"),
                        F.lit(r.severity).alias("dq_error_notification"),
                        F.lit(r.external_code).cast("string").alias("dq_external_code")))
        for r in rules if r.kind != "aggregate"
    ]
    if not entries:
        raise ValueError("no row-level rules")
    out = (flagged.select(*data_columns, F.explode(F.array_compact(F.array(*entries))).alias("_v"))
           .select(*data_columns, "_v.*"))
    if run_id is not None:
        out = out.withColumn("dq_control_id", F.lit(run_id))
    return out


def _verdict(r: Rule, total: Column, failed: Column) -> Column:
    if r.tolerance_rows is None and r.tolerance_fraction is None:
        return failed > 0
    cond = F.lit(False)
    if r.tolerance_rows is not None:
        cond = cond | (failed > F.lit(r.tolerance_rows))
    if r.tolerance_fraction is not None:
        frac = F.lit(Decimal(str(r.tolerance_fraction)))
        cond = cond | (failed.cast("decimal(20,0)") > total.cast("decimal(20,0)") * frac)
    return cond


def summary(flagged: DataFrame, rules: list[Rule], source: DataFrame | None = None) -> DataFrame:
    """One row per rule: totals, failures and the error / warning verdicts.

    Row rules are counted over ``flagged`` in a single aggregate; aggregate
    rules are evaluated over ``source`` (default: the flagged frame) once.
    """
    source = flagged if source is None else source
    aggs = [F.count(F.lit(1)).alias("_total")]
    for r in rules:
        if r.kind != "aggregate":
            aggs.append(F.count_if(F.col(FLAG.format(r.dq_id))).alias(f"_f{r.dq_id}"))
    counts = flagged.agg(*aggs)
    agg_rules = [r for r in rules if r.kind == "aggregate"]
    if agg_rules:
        judged = source.agg(*[(~F.coalesce(_expr(r.predicate), F.lit(False))).alias(f"_f{r.dq_id}")
                              for r in agg_rules])
        counts = counts.crossJoin(judged)  # one row on each side
    structs = []
    for r in rules:
        if r.kind == "aggregate":
            total = F.lit(1).cast("bigint")
            failed = F.col(f"_f{r.dq_id}").cast("bigint")
        else:
            total = F.col("_total")
            failed = F.col(f"_f{r.dq_id}")
        bad = _verdict(r, total, failed)
        structs.append(F.struct(
            F.lit(r.dq_id).alias("dq_id"),
            F.lit(r.name).alias("dq_name"),
            F.lit(r.column).cast("string").alias("column_name"),
            F.lit(r.formula).cast("string").alias("dq_sql_formula"),
            F.lit(r.code).alias("dq_error_code"),
            F.lit(r.severity).alias("dq_notification"),
            F.lit(r.external_code).cast("string").alias("dq_external_code"),
            total.alias("rows_total"),
            (total - failed).alias("rows_ok"),
            failed.alias("rows_error"),
            (bad & F.lit(r.severity == Severity.ERROR)).alias("is_error"),
            (bad & F.lit(r.severity != Severity.ERROR)).alias("is_warning"),
            bad.alias("failed"),
        ))
    return counts.select(F.inline(F.array(*structs)))


@dataclass
class QualityResult:
    """Outcome of running rules on a frame: kept rows, violations, summary."""

    flagged: DataFrame
    kept: DataFrame
    violations: DataFrame
    summary: DataFrame
    source: DataFrame | None = None  # the checked input rows


def run_rules(df: DataFrame, rules: list[Rule], scope: list[str] | tuple[str, ...] = (),
              data_columns: list[str] | None = None, run_id: str | None = None, settle_keys: bool = False) -> QualityResult:
    """Run rules in two phases.

    Exclusion rules all see the full input; warning and error rules then see
    only the rows that no exclusion rule dropped. ``settle_keys`` suits a stored ``df``, see ``flag``.
    """
    data_columns = data_columns or list(df.columns)
    excl = [r for r in rules if r.severity == Severity.EXCLUDE and r.kind != "aggregate"]
    rest = [r for r in rules if r not in excl]
    phase1 = flag(df, excl, scope, settle_keys) if excl else df
    survivors = phase1.where(~any_failed(excl)) if excl else phase1
    phase2 = flag(survivors, [r for r in rest if r.kind != "aggregate"], scope, settle_keys)
    s1 = summary(phase1, excl) if excl else None
    s2 = summary(phase2, rest, source=survivors) if rest else None
    summ = s1.unionByName(s2) if (s1 is not None and s2 is not None) else (s1 if s1 is not None else s2)
    kept = drop_flags(phase2).select(*data_columns)
    parts = []
    if excl:
        parts.append(violations(phase1, excl, data_columns, run_id))
    row_rest = [r for r in rest if r.kind != "aggregate"]
    if row_rest:
        parts.append(violations(phase2, row_rest, data_columns, run_id))
    viol = parts[0]
    for p in parts[1:]:
        viol = viol.unionByName(p)
    return QualityResult(flagged=phase2, kept=kept, violations=viol, summary=summ, source=df)
