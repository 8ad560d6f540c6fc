"""Column rules of the silver layer, one hand-worked case per row."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.amounts import is_consistent_sale, repaired_price, repaired_sales
from strata.functions.codes import (CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE, decode,
                                    normalize_country, prefer_master)
from strata.functions.dates import full_years, months_between_calendar, parse_yyyymmdd
from strata.functions.text import has_leading_space, match_key, strip_prefix_ci, trim_spaces


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", [("  Ana ", "Ana"), (None, None), ("\tAna ", "\tAna")])
def test_trim_spaces_only(spark, value, expected):
    assert one(spark, trim_spaces, value) == expected


@pytest.mark.parametrize("value,expected", [(" m ", "Married"), ("S", "Single"), ("Married", "n/a"), (None, "n/a")])
def test_marital_status(spark, value, expected):
    assert one(spark, lambda c: decode(c, MARITAL_STATUS), value) == expected


@pytest.mark.parametrize("value,expected", [("f", "Female"), ("Male", "n/a"), ("M", "Male"), ("U", "n/a")])
def test_crm_gender_letters_only(spark, value, expected):
    assert one(spark, lambda c: decode(c, CRM_GENDER), value) == expected


@pytest.mark.parametrize("value,expected", [("R ", "Road"), ("s", "Other Sales"), (None, "n/a"), ("T", "Touring")])
def test_product_line(spark, value, expected):
    assert one(spark, lambda c: decode(c, PRODUCT_LINE), value) == expected


@pytest.mark.parametrize("value,expected", [("Female", "Female"), (" m", "Male"), (" ", "n/a"), ("MALE ", "Male")])
def test_erp_gender(spark, value, expected):
    assert one(spark, lambda c: decode(c, ERP_GENDER), value) == expected


@pytest.mark.parametrize("value,expected", [(" us", "United States"), ("USA", "United States"), ("DE ", "Germany"),
                                            ("  ", "n/a"), (None, "n/a"), (" France", " France"),
                                            ("Germany ", "Germany ")])
def test_country(spark, value, expected):
    assert one(spark, normalize_country, value) == expected


@pytest.mark.parametrize("value,expected", [("NASCU001", "CU001"), ("nasCU001", "CU001"), ("NASNAS1", "NAS1"),
                                            ("CUNAS1", "CUNAS1"), (None, None)])
def test_strip_nas_prefix(spark, value, expected):
    assert one(spark, lambda c: strip_prefix_ci(c, "NAS"), value) == expected


@pytest.mark.parametrize("value,expected", [
    (20120229, dt.date(2012, 2, 29)), (0, None), (-2012022, None), (2010122, None), (None, None),
    (20990101, dt.date(2099, 1, 1)), (20130230, None), (20231301, None)])
def test_integer_dates(spark, value, expected):
    assert one(spark, parse_yyyymmdd, value, "int") == expected


@pytest.mark.parametrize("value,expected", [(" a", True), ("a ", False), ("  ", False), (None, None), ("a", False)])
def test_leading_space(spark, value, expected):
    assert one(spark, has_leading_space, value) == expected


def test_match_key_ignores_case_and_trailing_spaces(spark):
    df = spark.createDataFrame([("cu1 ", "CU1"), (" CU1", "CU1")], "a string, b string")
    got = [r[0] for r in df.select(match_key("a") == match_key("b")).collect()]
    assert got == [True, False]


def test_prefer_master(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "m string, e string")
    assert [r[0] for r in df.select(prefer_master("m", "e")).collect()] == ["Male", "Female", "n/a"]


# (sales in, quantity, price in, sales out, price out, flagged by the consistency check)
REPAIRS = [
    (50, 2, 25, 50, 25, False), (None, 2, 25, 50, 25, False), (0, 2, 25, 50, 25, False),
    (-50, 2, 25, 50, 25, False), (40, 2, 25, 50, 25, False), (50, 2, None, 50, 25, False),
    (50, 2, -25, 50, 25, False), (40, 2, -25, 50, 20, True), (50, 2, 0, 0, 25, True),
    (7, 2, None, 7, 3, True), (-7, 2, None, None, -3, True), (None, 2, -25, 50, None, True),
    (None, 2, None, None, None, True), (50, 0, None, 50, None, True), (50, None, 25, 50, 25, True),
]


def test_sales_and_price_repair(spark):
    df = spark.createDataFrame([r[:3] for r in REPAIRS], "s int, q int, p int")
    fixed = df.select(repaired_sales("s", "q", "p").alias("s"), F.col("q"), repaired_price("s", "q", "p").alias("p"))
    out = fixed.select("s", "p", ~is_consistent_sale("s", "q", "p")).collect()
    assert [tuple(r) for r in out] == [(r[3], r[4], r[5]) for r in REPAIRS]


def test_month_and_age_arithmetic(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 31), dt.date(2021, 3, 1), dt.date(1990, 1, 2), dt.date(2025, 1, 1))],
                               "a date, b date, born date, on date")
    r = df.select(months_between_calendar("a", "b"), full_years("born", "on"),
                  full_years(F.lit(dt.date(1990, 1, 1)), "on")).first()
    assert tuple(r) == (14, 34, 35)
