"""Conformance to a declared table (rows made up for the tests)."""

import pytest

from tidewarden.operators.conform import conform_to
from tidewarden.spec import ColumnMapping, LoadFailed, TableSpec

SPEC = TableSpec("t", (("Category", "string"), ("Units", "int"), ("UnitPrice", "decimal(10,4)"),
                       ("Extra", "int")), key=("Category",))


def test_auto_mapping_ignores_case_and_casts(spark):
    df = spark.createDataFrame([("a", "10", "1.5"), ("b", "x", None), ("a", "10", "1.5")],
                               "category string, units string, unitprice string")
    out = conform_to(df, SPEC, distinct=True).collect()
    assert sorted((r.Category, r.Units, None if r.UnitPrice is None else str(r.UnitPrice)) for r in out) == [
        ("a", 10, "1.5000"), ("b", None, None)]
    assert all(r.Extra is None for r in out)


def test_defaults_and_checks(spark):
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    maps = [ColumnMapping("Category", source="k"), ColumnMapping("Units", source="v"),
            ColumnMapping("Extra", default="10000")]
    row = conform_to(df, SPEC, maps).collect()[0]
    assert (row.Category, row.Units, row.Extra) == ("a", 1, 10000)
    with pytest.raises(LoadFailed) as e:
        conform_to(df, SPEC, maps[1:])
    assert e.value.code == 1017
    with pytest.raises(LoadFailed) as e:
        conform_to(df, SPEC, maps, required=["UnitPrice"])
    assert e.value.code == 1016
    text = spark.createDataFrame([("a", "1")], "k string, v string")
    with pytest.raises(LoadFailed) as e:
        conform_to(text, SPEC, maps, autocast=False)
    assert e.value.code == 1013
