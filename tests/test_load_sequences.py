"""Backfill and quarter replay equal the same loads run one after another in plain SQL."""

from datetime import date

import duckdb
import pytest

from tests.oracle import duck, norm
from tidewarden.plans import product_sql, product_store, products

DATES = [date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)]


def load_sql(when: date, source: str) -> str:
    sql = product_sql.FULL_LOAD_SQL.replace("prod_20240101_%", f"prod_{when:%Y%m%d}_%")
    sql = sql.replace("2024-01-01 06:00:00+00", f"{when:%Y-%m-%d} 06:00:00+00")
    return sql.replace("FROM product_master m", f"FROM {source} m").replace(
        "SELECT product_code FROM present", "SELECT product_code FROM present")


def connect(data_dir: str):
    import glob
    import os
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute("CREATE TABLE cur AS SELECT * FROM product_master")
    return con


def step(con, sql: str) -> None:
    con.execute(f"CREATE TABLE nxt AS {sql}")
    con.execute("DROP TABLE cur")
    con.execute("ALTER TABLE nxt RENAME TO cur")


def rows(records):
    return sorted(tuple(norm(v) for v in r) for r in records)


def test_backfill_matches_sequential_sql(spark, small_dir):
    con = connect(small_dir)
    for when in DATES:
        active = con.execute("SELECT count(*) FROM cur WHERE mdm_statusreg = 1").fetchone()[0]
        nxt = con.execute(f"SELECT count(*) FROM ({load_sql(when, 'cur')}) WHERE mdm_fhnew = "
                          f"TIMESTAMPTZ '{when:%Y-%m-%d} 06:00:00+00'").fetchone()[0]
        if nxt * 100 > 5 * active:
            break
        step(con, load_sql(when, "cur"))
    expected = rows(con.execute("SELECT * FROM cur").fetchall())
    got = rows(product_store.snapshot_backfill(spark, small_dir).collect())
    assert got == expected


@pytest.mark.parametrize("limit", [100, 0])
def test_build_matches_sequential_sql(spark, small_dir, limit):
    con = connect(small_dir)
    con.execute("DELETE FROM cur")
    for when in DATES:
        sql = load_sql(when, "cur").replace("SELECT DISTINCT product_code, product_name, category,",
                                            "SELECT DISTINCT upper(product_code) AS product_code, product_name, coalesce(category, 'nulo') AS category,")
        assert "nulo" in sql
        known = con.execute("SELECT count(*) FROM cur").fetchone()[0]
        new = con.execute(f"SELECT count(*) FROM ({sql}) WHERE product_code NOT IN (SELECT product_code FROM cur)").fetchone()[0]
        if known and new > limit:
            break
        step(con, sql)
    built = product_store.master_build(spark, small_dir, limit).collect()
    assert rows(r[:-1] for r in built) == rows(con.execute("SELECT * FROM cur").fetchall())
    data = [tuple(r[c] for c in products.DATA_COLUMNS) for r in built]
    assert len({r.data_hash for r in built}) == len(set(data)) == len(set(zip(data, (r.data_hash for r in built))))


def test_replay_matches_sequential_sql(spark, small_dir):
    con = connect(small_dir)
    files = [r[0] for r in con.execute("SELECT DISTINCT patch_file FROM product_patches").fetchall()]
    events = [(d, 0, None) for d in DATES] + [(date(int(f.split("_")[2][:4]), int(f.split("_")[2][4:6]),
                                                   int(f.split("_")[2][6:])), 1, f) for f in files]
    for d, kind, name in sorted(events, key=lambda e: (e[0], e[1], e[2] or "")):
        if kind == 0:
            step(con, load_sql(d, "cur"))
        else:
            sql = product_sql.PATCH_SQL.replace("FROM product_patches", f"FROM product_patches WHERE patch_file = '{name}'")
            step(con, sql.replace("product_master", "cur"))
    expected = rows(con.execute("SELECT * FROM cur").fetchall())
    got = rows(product_store.master_replay(spark, small_dir).collect())
    assert got == expected


def test_orphans_after_backfill_match_sequential_sql(spark, small_dir):
    from tidewarden.plans import txn_sql

    con = connect(small_dir)
    for when in DATES:
        active = con.execute("SELECT count(*) FROM cur WHERE mdm_statusreg = 1").fetchone()[0]
        new = con.execute(f"SELECT count(*) FROM ({load_sql(when, 'cur')}) WHERE mdm_fhnew = "
                          f"TIMESTAMPTZ '{when:%Y-%m-%d} 06:00:00+00'").fetchone()[0]
        if new * 100 > 5 * active:
            break
        step(con, load_sql(when, "cur"))
    orphans = txn_sql.FK_ORPHANS_SQL.replace("FROM product_master m", "FROM cur m")
    sql = f"SELECT * FROM ({orphans}) WHERE file_name LIKE 'txn_202403%'"
    expected = rows(con.execute(sql).fetchall())
    got = rows(product_store.orphans_after_backfill(spark, small_dir).collect())
    assert got == expected


def test_unique_name_load_matches_sequential_sql(spark, small_dir):
    con = connect(small_dir)
    refused = 0
    for when in DATES:
        con.execute(f"CREATE OR REPLACE TABLE tried AS {load_sql(when, 'cur')}")
        if con.execute("SELECT count(*) - count(DISTINCT product_name) FROM tried WHERE mdm_statusreg = 1 AND product_name <> ''").fetchone()[0]:
            refused += 1
            continue
        step(con, "SELECT * FROM tried")
    assert rows(product_store.unique_name_load(spark, small_dir).collect()) == rows(con.execute("SELECT * FROM cur").fetchall())


def test_fill_gaps_load_matches_sequential_sql(spark, small_dir):
    con = connect(small_dir)
    fill = ", ".join(f"CASE WHEN c.product_code IS NULL THEN f.{c} ELSE coalesce({f"nullif(f.{c}, '')" if c in products.TEXT_COLUMNS else f"f.{c}"}, c.{c}) END AS {c}"
                     for c in products.DATA_COLUMNS)
    for when in DATES:
        sql = load_sql(when, "cur")
        begin = sql.index("SELECT DISTINCT product_code, product_name, category,")
        end = sql.index(")", sql.index("FROM conformed", begin))
        step(con, f"{sql[:begin]}SELECT f.product_code, {fill} FROM ({sql[begin:end]}) f LEFT JOIN cur c USING (product_code){sql[end:]}")
    assert rows(product_store.fill_gaps_load(spark, small_dir).collect()) == rows(con.execute("SELECT * FROM cur").fetchall())
