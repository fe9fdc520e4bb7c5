import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions import (
    age_band,
    epoch_text_to_day,
    join_list,
    natural_key,
    natural_key_text,
    zero_pad,
)


def _one(spark, col, schema="x string", rows=None):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(col).collect()]


def test_crc32_vectors(spark):
    got = _one(spark, F.crc32(F.col("x").cast("binary")),
               rows=[("123456789",), ("",), ("plumless",), ("buckeroo",)])
    assert got == [3421780262, 0, 1306201125, 1306201125]


def test_natural_key(spark):
    rows = [("Acme Ltd.", "Dublin", "IT"), (None, None, None), ("ab", "c", "x"), ("a", "bc", "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = [tuple(r) for r in df.select(natural_key("a", "b", "c"), natural_key_text("a", "b", "c")).collect()]
    assert got[0][0] == 2505586987
    assert got[1] == (723683126, "nodatanodatanodata")
    assert got[2][0] == got[3][0]


def test_natural_key_ignores_case_space_punctuation_and_non_ascii(spark):
    rows = [("ACME ltd", "dublin", "it"), ("Acme-Ltd.", " Dublin ", "IT"), ("Acmé Ltd", "Dublin", "IT")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    keys = [r[0] for r in df.select(natural_key("a", "b", "c")).collect()]
    assert keys[0] == keys[1] == 2505586987
    assert keys[2] != keys[0]  # the accented letter vanishes


def test_join_list(spark):
    got = _one(spark, join_list("x"), "x array<string>", [(["a", None, "b"],), ([],), ([None],), (None,)])
    assert got == ["a|b", "", "", None]


EPOCH_CASES = [
    ("1600000000", "2020-09-13"), (" 1600000000 ", "2020-09-13"), ("1600000000.9", "2020-09-13"),
    ("-1", "1969-12-31"), ("946684799", "1999-12-31"), ("946684800", "2000-01-01"),
    ("n/a", None), ("1e3", None), ("2020-01-01", None), ("", None), (None, None),
    ("1600000000000", None), ("99999999999999999999999", None), ("-62135596800", "0001-01-01"),
    ("253402300799", "9999-12-31"), ("253402300800", None),
]


@pytest.mark.parametrize("zone,ansi", [("UTC", "false"), ("Asia/Tokyo", "true"),
                                       ("America/Los_Angeles", "true")])
def test_epoch_to_day_ignores_session_settings(spark, zone, ansi):
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = _one(spark, epoch_text_to_day("x"), rows=[(t,) for t, _ in EPOCH_CASES])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)
    assert got == [d for _, d in EPOCH_CASES]


def test_epoch_to_day_in_another_zone(spark):
    assert _one(spark, epoch_text_to_day("x", zone="Asia/Tokyo"), rows=[("946684799",)]) == ["2000-01-01"]


def test_zero_pad_and_age_band(spark):
    assert _one(spark, zero_pad("x"), "x int", [(9,), (10,), (1,)]) == ["09", "10", "01"]
    ages = [(1,), (9,), (10,), (19,), (25,), (100,), (130,)]
    assert _one(spark, age_band("x"), "x int", ages) == [
        "0 - 09", "0 - 09", "18 - 19", "18 - 19", "20 - 29", "100 - 109", "130 - 139"]


def test_calendar_bounds(spark):
    from starmart.operators.calendar import calendar
    cal = calendar(spark)
    assert cal.count() == 11324
    first, last = cal.orderBy("dateid").first(), cal.orderBy(F.col("dateid").desc()).first()
    assert (first.dateid, first.day_date, first.day, first.month, first.year) == (1, "2000-01-01", 1, 1, 2000)
    assert (last.dateid, last.day_date) == (11324, "2031-01-01")
    assert dt.date(2031, 1, 1) - dt.date(2000, 1, 1) == dt.timedelta(days=11323)
