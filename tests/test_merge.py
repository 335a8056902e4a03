"""Master merge semantics on small frames built here (values made up for the tests)."""

from datetime import datetime, timezone

from tidewarden.operators.merge import FULL, INSERT_ONLY, UPDATE_ONLY, check_mapping, merge, outcome_counts
from tidewarden.spec import ColumnMapping, LoadFailed, Run

STORED = ("k string, v string, n int, mdm_fhnew timestamp, mdm_fhchange timestamp, mdm_processnew string, "
          "mdm_processchange string, mdm_statusreg int")
T0 = datetime(2020, 1, 1)
RUN = Run("load", datetime(2024, 1, 1, 6, tzinfo=timezone.utc))


def stored(spark):
    rows = [("same", "a", 1, T0, None, "p0", None, 1), ("to_null", "b", 2, T0, None, "p0", None, 1),
            ("gone", "c", 3, T0, None, "p0", None, 1), ("dead", "d", 4, T0, None, "p0", None, 0),
            ("excl", "e", 5, T0, None, "p0", None, 1)]
    return spark.createDataFrame(rows, STORED)


def feed(spark):
    return spark.createDataFrame([("same", "a", 1), ("to_null", "b", None), ("dead", "d", 4), ("new", "x", 9)],
                                 "k string, v string, n int")


MAPS = [ColumnMapping("v", source="v"), ColumnMapping("n", source="n")]


def by_key(df):
    return {r.k: r for r in df.collect()}


def test_full_merge_actions(spark):
    present = spark.createDataFrame([("same",), ("to_null",), ("dead",), ("new",), ("excl",)], "k string")
    res = merge(stored(spark), feed(spark), ["k"], MAPS, RUN, FULL, present)
    rows = by_key(res.merged)
    assert {k: r._action for k, r in rows.items()} == {
        "same": "unchanged", "to_null": "update", "gone": "delete", "dead": "update", "new": "insert",
        "excl": "unchanged"}
    assert rows["to_null"].n is None and rows["to_null"].mdm_processchange == "load"
    assert rows["gone"].mdm_statusreg == 0 and rows["dead"].mdm_statusreg == 1
    assert rows["new"].mdm_fhnew == datetime(2024, 1, 1, 6) and rows["new"].mdm_fhchange is None
    changes = [(r.k, r.mdm_columnname, r.mdm_oldvalue, r.mdm_newvalue) for r in res.changes.collect()]
    assert changes == [("to_null", "n", "2", None)]
    counts = {r.outcome: r.rows for r in outcome_counts(res.merged, 0).collect()}
    assert counts == {"excluded": 0, "inserted": 1, "updated": 2, "deleted": 1, "unchanged": 2}


def test_insert_and_update_only(spark):
    ins = by_key(merge(stored(spark), feed(spark), ["k"], MAPS, RUN, INSERT_ONLY).table())
    assert set(ins) == {"same", "to_null", "gone", "dead", "excl", "new"} and ins["to_null"].n == 2
    maps = [ColumnMapping("v", source="v"), ColumnMapping("n", source="n", track=True)]
    upd = by_key(merge(stored(spark), feed(spark), ["k"], maps, RUN, UPDATE_ONLY).table())
    assert "new" not in upd and upd["dead"].mdm_statusreg == 0
    assert upd["to_null"].n_old == 2 and upd["to_null"].n_processlog == "load"
    assert upd["same"].n_old is None and upd["same"].n_fhchange is None


def test_mapping_rules_and_required_check(spark):
    maps = [ColumnMapping("v", source="v", keep_on_update=True), ColumnMapping("n", source=None, default="7")]
    rows = by_key(merge(stored(spark), feed(spark), ["k"], maps, RUN, FULL, feed(spark).select("k")).table())
    assert rows["new"].n == 7 and rows["to_null"].n == 2 and rows["to_null"].mdm_processchange is None
    try:
        check_mapping(maps, ["k"], ["k"])
    except LoadFailed as e:
        assert e.code == 1017
    else:
        raise AssertionError("unmapped key accepted")
