"""Checks find planted faults and stay empty on clean tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import joins
from strata.plans import checks
from strata.schemas import GOLD

from conftest import AS_OF, rows


def test_duplicate_ids_include_null(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "cst_id long")
    assert rows(checks.check_customer_id(df)) == [(None, 1), (1, 2)]


def test_repeated_surrogate_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "customer_key long")
    assert rows(checks.check_customer_key_unique(df)) == [(1, 2)]


def test_leading_spaces_only(spark):
    df = spark.createDataFrame([(" a",), ("a ",), ("  ",), (None,)], "cst_key string")
    assert rows(checks.check_customer_key_spaces(df)) == [(" a",)]


def test_raw_dates(spark):
    df = spark.createDataFrame([("SO1", 0, 20200101, 20130230), ("SO2", None, 2010122, 20991231),
                                ("SO3", 20200101, 20200105, -1), ("SO4", 20200101, 20200102, 0)],
                               "sls_ord_num string, sls_order_dt int, sls_ship_dt int, sls_due_dt int")
    assert rows(checks.check_raw_due_dates(df)) == [(None,), (-1,), (20991231,)]
    assert rows(checks.check_raw_sales_dates(df)) == [
        ("SO1", "sls_due_dt", 20130230), ("SO1", "sls_order_dt", 0), ("SO2", "sls_due_dt", 20991231),
        ("SO2", "sls_ship_dt", 2010122), ("SO3", "sls_due_dt", -1), ("SO4", "sls_due_dt", 0)]


def test_birthdates(spark):
    df = spark.createDataFrame([(dt.date(1910, 1, 1),), (dt.date(1910, 1, 1),), (dt.date(2025, 1, 1),),
                                (dt.date(2025, 1, 2),), (None,)], "bdate date")
    assert rows(checks.check_birthdate_range(df, AS_OF)) == [(dt.date(1910, 1, 1),), (dt.date(2025, 1, 2),)]


def test_orphans_include_unknown_non_null_keys(spark):
    fact = spark.createDataFrame([("SO1", 1, 1), ("SO2", None, 1), ("SO3", 1, 99), ("SO4", 1, 1)],
                                 "order_number string, product_key long, customer_key long")
    for c in GOLD["fact_sales"].fieldNames()[3:]:
        fact = fact.withColumn(c, F.lit(None).cast(GOLD["fact_sales"][c].dataType))
    dims = {}
    for name, key in (("dim_customers", "customer_key"), ("dim_products", "product_key")):
        schema = GOLD[name]
        dims[name] = spark.createDataFrame([tuple([1] + [None] * (len(schema.fields) - 1))], schema)
    out = checks.check_fact_orphans(fact, dims["dim_customers"], dims["dim_products"])
    assert len(out.columns) == 28
    assert sorted(r["order_number"] for r in out.collect()) == ["SO2", "SO3"]


@pytest.mark.parametrize("small", [0, 1000])
def test_only_orphans_meet_the_customers_columns(spark, monkeypatch, small):
    monkeypatch.setattr(joins, "SMALL", small)
    keys = [("SO1", 1, 1), ("SO2", None, 1), ("SO3", 1, 99), ("SO3", 1, 99), ("SO4", 7, 2), ("SO5", 1, None), (None, 7, None), ("SO6", 1, 2)]
    lines = F.array(*[F.struct(*[F.lit(v).cast(kind).alias(name) for v, kind, name in zip(k, ("string", "long", "long"), ("order_number", "product_key", "customer_key"))])
                      for k in keys])
    fact = spark.range(1).select(F.inline(lines)).select("*", *[F.lit(None).cast(GOLD["fact_sales"][c].dataType).alias(c) for c in GOLD["fact_sales"].fieldNames()[3:]])
    customers = spark.createDataFrame([(k, 10 * k) + (None,) * 8 for k in (1, 2, 3)], GOLD["dim_customers"])
    products = spark.createDataFrame([(1, 5) + (None,) * 9], GOLD["dim_products"])
    out = checks.check_fact_orphans(fact, customers, products)
    assert rows(out.select("order_number", "product_key", "customer_key", "customer_id", "product_id")) == [
        (None, 7, None, None, None), ("SO2", None, 1, 10, None), ("SO3", 1, 99, None, 5), ("SO3", 1, 99, None, 5), ("SO4", 7, 2, 20, None), ("SO5", 1, None, None, 5)]
    assert "Range (0, 1" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_sales_consistency_is_sorted_with_nulls_first(spark):
    df = spark.createDataFrame([(None, 1, 1), (5, 1, 5), (3, 1, 2), (None, 1, 1), (-1, 1, -1)],
                               "sls_sales int, sls_quantity int, sls_price int")
    assert [tuple(r) for r in checks.check_sales_consistency(df).collect()] == [(None, 1, 1), (-1, 1, -1), (3, 1, 2)]
