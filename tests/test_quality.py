"""Rule semantics on small frames built here (values made up for the tests)."""

from decimal import Decimal

from pyspark.sql import functions as F

from tidewarden.operators import quality as Q
from tidewarden.spec import Severity

ROWS = [("milk", Decimal("0.0000"), "1l"), ("refund", Decimal("-3.5000"), "returned goods"),
        ("credit", Decimal("-42.7500"), "voucher"), ("bread", Decimal("2.2500"), "rye loaf"),
        ("kettle", Decimal("44.0000"), "steel, 1.7 litres"), ("unknown", None, None)]
SCHEMA = "k string, d decimal(10,4), s string"


def summary_of(spark, rules, rows=ROWS):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r.dq_id: r for r in Q.summary(Q.flag(df, rules), rules).collect()}


def test_null_passes_built_in_bounds(spark):
    s = summary_of(spark, [Q.length_between(1, "s", low=10), Q.between(2, "d", low=0, cast="decimal(10,4)")])
    assert s[1].rows_error == 3  # 'x', 'TEXTO AA' twice; NULL passes
    assert s[2].rows_error == 2


def test_null_fails_custom_rules_and_tolerance(spark):
    rules = [Q.row_rule(1, "d > 0", 1, tolerance_fraction=0.66), Q.row_rule(2, "d > 0", 2, tolerance_fraction=0.67),
             Q.row_rule(3, "d > 0", 3, tolerance_rows=4), Q.row_rule(4, "d > 0", 4, tolerance_rows=3)]
    s = summary_of(spark, rules)
    assert all(s[i].rows_error == 4 for i in s)  # NULL counts as a failure
    assert s[1].is_error and not s[2].is_error  # 4 > 3.96, 4 <= 4.02
    assert not s[3].is_error and s[4].is_error


def test_unique_flags_every_row_and_skips_null(spark):
    rows = [("a", None, "1"), ("a", None, "2"), ("b", None, "3"), (None, None, "4"), (None, None, "5")]
    df = spark.createDataFrame(rows, SCHEMA)
    flagged = Q.flag(df, [Q.unique(1, ["k"])])
    bad = sorted(r.s for r in flagged.where(F.col(Q.FLAG.format(1))).collect())
    assert bad == ["1", "2"]


def test_two_phase_exclusion_first(spark):
    rows = [("a", Decimal("1"), "x"), ("a", Decimal("2"), "y"), ("b", None, "z"), ("c", Decimal("-1"), "w")]
    df = spark.createDataFrame(rows, SCHEMA)
    rules = [Q.unique(1, ["k"], Severity.EXCLUDE), Q.row_rule(2, "d > 0", 2, Severity.WARNING)]
    res = Q.run_rules(df, rules)
    s = {r.dq_id: r for r in res.summary.collect()}
    assert (s[1].rows_total, s[1].rows_error) == (4, 2)
    assert (s[2].rows_total, s[2].rows_error) == (2, 2)  # only survivors b and c are seen
    assert sorted(r.k for r in res.kept.collect()) == ["b", "c"]
    assert res.violations.count() == 4


def test_foreign_key_null_and_no_short_circuit(spark):
    parent = spark.createDataFrame([("a",), ("b",)], "code string")
    df = spark.createDataFrame([("a", None, "1"), ("z", None, "2"), (None, None, "3")], SCHEMA)
    rules = [Q.foreign_key(1, ["k"], parent, ["code"]), Q.not_null(2, "k"),
             Q.foreign_key(3, ["k"], parent, ["code"], allow_null=True)]
    v = Q.violations(Q.flag(df, rules), rules, ["s"])
    got = sorted((r.s, r.dq_dq_id) for r in v.collect())
    assert got == [("2", 1), ("2", 3), ("3", 1), ("3", 2)]


def test_aggregate_rule_judged_once(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    rules = [Q.aggregate_rule(1, "sum(d) = 0", 9), Q.aggregate_rule(2, "count(*) > 100", 10)]
    s = {r.dq_id: r for r in Q.summary(df, rules).collect()}
    assert (s[1].rows_total, s[1].rows_error, s[1].is_error) == (1, 0, False)
    assert (s[2].rows_error, s[2].is_error) == (1, True)
