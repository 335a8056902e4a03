"""A month of sales loads only if no ERROR rule fails (rows made up for the test)."""

import os
import tempfile

from tidewarden.plans import txn_quality as M

SCHEMA = ("file_name string, line_no bigint, periodo string, empresa string, app string, producto string, "
          "cantidad int, precio int, idtx string")


def sale(n: int, amount: int | None = 1, price: int | None = 10, shop: str | None = "E0001") -> tuple:
    return ("txn_20240201_E0001.txt", n, "20240201", shop, None, "P000000001", amount, price, f"t{n}")


def test_failed_error_rule_leaves_the_table_as_it_was(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "table")
    table = M.month_table(spark, path)

    def load(*rows):
        summary = M.load_month_rows(spark.createDataFrame(list(rows), SCHEMA), "202402", path).collect()
        return {r.dq_id: (r.rows_total, r.rows_error) for r in summary}, sorted(r.idtx for r in table.read().collect())

    # row 2 is excluded; row 3 only warned about
    seen, stored = load(sale(1), sale(2, amount=500), sale(3, shop="shop"))
    assert seen == {1: (3, 1), 2: (3, 0), 3: (2, 0), 4: (2, 0), 5: (2, 1)} and stored == ["t1", "t3"]
    # an excluded row's missing price stops nothing, a kept row's does
    assert load(sale(4), sale(5, amount=500, price=None))[1] == ["t4"]
    seen, stored = load(sale(6), sale(7, price=None))
    assert seen[4] == (2, 1) and stored == ["t4"]
    assert spark.read.parquet(path + "_dq").where("dq_dq_id = 4").count() == 1
    assert sorted(r.error_code or 0 for r in spark.read.parquet(path + "_loads").collect()) == [0, 0, 1023]
    # a month whose rows are all excluded is emptied
    assert load(sale(8, amount=500))[1] == []
