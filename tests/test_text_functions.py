"""Text rendering and row hashes (values made up for the tests)."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewarden.functions.parse import parse_decimal, parse_double, parse_int32, parse_timestamp
from tidewarden.functions.text import double_text, row_hash


def test_double_text_is_plain_and_round_trips(spark):
    values = [0.578, 12.0, 1e7, 1.5e-4, -2.5e8, 123456789.125, 0.1 + 0.2]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r.t for r in df.select(double_text(F.col("d")).alias("t")).collect()]
    assert got[:5] == ["0.578", "12.0", "10000000.0", "0.00015", "-250000000.0"]
    assert all("E" not in t and float(t) == v for t, v in zip(got, values))


def test_row_hash_laws(spark):
    rows = [("ab", "c"), ("a", "bc"), ("", None), (None, ""), (None, None), ("ab", "c")]
    df = spark.createDataFrame(rows, "a string, b string")
    h = [r.h for r in df.select(row_hash([(F.col("a"), T.StringType()), (F.col("b"), T.StringType())]).alias("h"))
         .collect()]
    assert h[0] == h[5]
    assert len(set(h[:5])) == 5


def test_parsers_reject_malformed_text(spark):
    rows = [("12", "12.5000", "0.5", "2024-02-29 10:00:00"), ("1,5", "12,5", "1e3", "2023-02-29 10:00:00"),
            ("3000000000", "1234567.1", "N/A", "2024-01-01"), ("-3", "-0.01", "-2", "31/12/2020 00:00:00")]
    df = spark.createDataFrame(rows, "i string, d string, f string, t string")
    out = df.select(parse_int32("i").alias("i"), parse_decimal("d").alias("d"), parse_double("f").alias("f"),
                    parse_timestamp("t").alias("t")).collect()
    assert [r.i for r in out] == [12, None, None, -3]
    assert [None if r.d is None else str(r.d) for r in out] == ["12.5000", None, None, "-0.0100"]
    assert [r.f for r in out] == [0.5, None, None, -2.0]
    assert [r.t is not None for r in out] == [True, False, False, False]
