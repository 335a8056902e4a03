"""Price periods agree with the replayed master, and charged amounts with the sales table."""

from pyspark.sql import functions as F

from tidewarden.plans import prices, product_store, txn_loads


def test_periods_join_up_and_end_with_the_final_price(spark, small_dir):
    rows = sorted(prices.price_history(spark, small_dir).collect(), key=lambda r: (r.product_code, r.period))
    for a, b in zip(rows, rows[1:]):
        if a.product_code == b.product_code:
            assert b.period == a.period + 1 and a.valid_to == b.valid_from and a.unit_price != b.unit_price
    assert any(r.period > 1 for r in rows)
    final = {r.product_code: r.unit_price for r in product_store.master_replay(spark, small_dir).collect()}
    open_ended = [r for r in rows if r.valid_to is None]
    assert len(open_ended) == len(final) and {r.product_code: r.unit_price for r in open_ended} == final


def test_last_price_of_a_time_counts_and_equal_prices_are_one_period(spark):
    times = [("A", None, 1, ""), ("A", "2024-01-01", 1, ""), ("A", "2024-01-02", 3, "f2"), ("A", "2024-01-02", 2, "f1"),
             ("A", "2024-01-03", 3, ""), ("A", "2024-01-04", 1, "")]
    frame = (spark.createDataFrame(times, "product_code string, since string, unit_price int, source string")
             .withColumn("since", F.col("since").cast("timestamp")))
    got = [(r.period, r.unit_price, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day)
           for r in prices.price_periods(frame).orderBy("period").collect()]
    assert got == [(1, 1, None, 2), (2, 3, 2, 4), (3, 1, 4, None)]


def test_charged_amounts_cover_the_sales_table(spark, small_dir):
    rows = prices.list_price_check(spark, small_dir).collect()
    total = txn_loads.global_totals(spark, small_dir).first()
    assert (sum(r.lines for r in rows), sum(r.amount for r in rows)) == (total.rows, total.amount)
    assert any(r.list_amount > 0 for r in rows) and any(r.unpriced_lines for r in rows)
    assert all(r.difference == r.amount - r.list_amount for r in rows if not r.unpriced_lines)


def test_prices_come_from_the_stored_versions(spark, small_dir):
    """The replayed loads have parsed and checked the snapshots already."""
    assert not [f for f in prices.price_history(spark, small_dir).inputFiles() if "product_lines" in f]
