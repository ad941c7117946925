"""Cleaning expressions against hand-worked values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchline.functions import (
    birth_date, count_or_zero, fill_missing, float_or_zero, height_cm, market_value, minutes, money,
    parse_date, plain_number, strip_ws, truncate_int,
)


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r["out"] for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_strip_removes_unicode_whitespace(spark):
    got = _apply(spark, strip_ws, [" a\n", "\t b c 　", None, " ", "x\u001f"])
    assert got == ["a", "b c", None, "", "x"]


def test_money(spark):
    values = ["€4.10bn", "€8.20m", "€500k", "€750", "750", "-", "empty string", None, " €1.02bn ", "€-1.50m",
              "1,234", "€m"]
    assert _apply(spark, money, values) == [4_100_000_000.0, 8_200_000.0, 500_000.0, 750.0, 750.0, None, None,
                                            None, 1_020_000_000.0, -1_500_000.0, None, None]


def test_market_value(spark):
    assert _apply(spark, market_value, ["€1.50m", "-", None, "€550k", "?"]) == [1_500_000.0, 0.0, 0.0,
                                                                                550_000.0, 0.0]


def test_plain_number(spark):
    got = _apply(spark, plain_number, ["25.9", "1.234", "1,234", "5d", "-", "", "empty string", "NaN", " 12 ",
                                       "+3", "Infinity"])
    assert got == [25.9, 1.234, None, None, None, None, None, None, 12.0, 3.0, None]


def test_truncate_int_out_of_range(spark):
    rows = spark.createDataFrame([(99999999999.0,), (-3.9,)], "x double")
    assert [r[0] for r in rows.select(truncate_int(F.col("x"))).collect()] == [None, -3]


def test_truncate_int(spark):
    assert _apply(spark, truncate_int, [25.9, -2.5, None, 30.0], "double") == [25, -2, None, 30]


def test_counters_points_minutes_height(spark):
    assert _apply(spark, count_or_zero, ["12", "-", "Not used", None, " 3 "]) == [12, 0, 0, 0, 3]
    assert _apply(spark, float_or_zero, ["2.35", "2,35", "-", None]) == [2.35, 0.0, 0.0, 0.0]
    assert _apply(spark, minutes, ["3.150'", "90'", "-", "Minutes", None]) == [3150, 90, 0, None, None]
    assert _apply(spark, height_cm, ["1,88m", "-", "", None]) == [188, 0, 0, 0]


def test_dates(spark):
    assert _apply(spark, birth_date, ["Aug 17, 1993 (29)", "- (-)", "Sep 3, 1996", None]) == [
        dt.date(1993, 8, 17), None, dt.date(1996, 9, 3), None]
    assert _apply(spark, parse_date, ["Jul 1, 2019", " ", "00-00-0000", "-"]) == [
        dt.date(2019, 7, 1), None, None, None]


@pytest.mark.parametrize("value,expected", [(None, "empty string"), ("", "empty string"), (" ", ""),
                                            (" x ", "x")])
def test_fill_then_strip(spark, value, expected):
    assert _apply(spark, lambda c: strip_ws(fill_missing(c)), [value]) == [expected]
