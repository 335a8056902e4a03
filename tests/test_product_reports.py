"""Reports for stewards: laws that tie them to the loads, and a master made up beside its snapshot."""

from tidewarden.plans import product_reports as R
from tidewarden.plans import product_store
from tidewarden.plans import products as P


def test_reconcile_explains_every_product(spark, small_dir):
    rows = {r.product_code: r for r in R.source_reconcile(spark, small_dir).collect()}
    master = {r.product_code: r for r in product_store.master_replay(spark, small_dir).collect()}
    assert {c for c, r in rows.items() if r.outcome != "not_stored"} == master.keys()
    kept = {r.product_code: r for r in P.checked_feed(spark, small_dir, P.SNAPSHOT_DATES[-1]).kept.collect()}
    seen = set()
    for code, r in rows.items():
        m, k = master.get(code), kept.get(code)
        want = ("not_stored" if m is None else "deleted" if m.mdm_statusreg == 0 else "excluded" if k is None
                else "equal" if all(m[c] == k[c] for c in P.DATA_COLUMNS) else "corrected")
        differing = ",".join(c for c in P.DATA_COLUMNS if m[c] != k[c]) if want == "corrected" else None
        assert (r.outcome, r.differing, r.dq_error_code is None) == (want, differing, code in kept or not r.feed_rows)
        seen.add(want)
    assert {"deleted", "excluded", "equal", "corrected"} <= seen


def test_open_issues_of_a_snapshot_are_its_violations(spark, small_dir):
    when = P.SNAPSHOT_DATES[1]
    tracked = {(r.product_code, r.dq_dq_id) for r in R.issue_tracking(spark, small_dir).collect() if r.opened <= when and (r.closed is None or r.closed > when)}
    found = {(r.product_code, r.dq_dq_id) for r in P.dq_violations(spark, small_dir).collect() if r.product_code is not None}
    assert tracked == found
