import pytest

from starmart.plans.warehouse import Warehouse, typed_columns
from starmart.schemas import TABLES


def _company(spark, rows):
    return spark.createDataFrame(rows, "companyid bigint, firmidcrc32 string, city string, company string, sector string")


def test_typed_write_and_schema(spark, scratch):
    wh = Warehouse(spark, scratch)
    for t in TABLES:
        cols = ", ".join(f"{c} {'bigint' if ty == 'int' else 'string'}" for c, ty in TABLES[t])
        n = wh.write(t, spark.createDataFrame([], cols))
        assert n == 0
    got = [(r.table_name, r.position, r.column_name, r.data_type) for r in typed_columns(wh).collect()]
    want = [(t, i, c, ty) for t in TABLES for i, (c, ty) in enumerate(TABLES[t], start=1)]
    assert sorted(got) == sorted(want)


def test_too_wide_text_fails_and_writes_nothing(spark, scratch):
    wh = Warehouse(spark, scratch)
    with pytest.raises(ValueError, match="city"):
        wh.write("dt_company", _company(spark, [(1, "1", "x" * 4001, "c", "s")]), widths=True)
    with pytest.raises(Exception):
        wh.table("dt_company").count()


def test_int_overflow_fails(spark, scratch):
    wh = Warehouse(spark, scratch)
    with pytest.raises(ValueError, match="companyid"):
        wh.write("dt_company", _company(spark, [(2**31, "1", "c", "c", "s")]))


def test_keyed_write_checks_ranges_and_keeps_long_texts(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.createDataFrame([("1", "c", "c", "s" * 4001)], "firmidcrc32 string, city string, company string, sector string")
    assert wh.write_keyed("dt_company", rows, "companyid") == 1
    assert len(wh.table("dt_company").first().sector) == 4001
    rows = spark.createDataFrame([(2**31, "A")], "dateadvertid bigint, id string")
    with pytest.raises(ValueError, match="dateadvertid"):
        wh.write_keyed("dt_advert", rows, "advertid")
