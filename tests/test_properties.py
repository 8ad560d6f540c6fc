"""Properties of the builds: results do not depend on row order or partitioning; keys are 1..N."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.plans import gold, silver
from strata.schemas import BRONZE

from conftest import AS_OF, rows

codes = st.sampled_from([None, "M", " m", "S", "s ", "F", "f", "X", "Married", ""])
keys = st.sampled_from([None, "CU1", "cu1 ", " CU1", "CU2", "CU3"])
dates = st.one_of(st.none(), st.dates(dt.date(2019, 1, 1), dt.date(2020, 12, 31)))
customer_rows = st.lists(st.tuples(st.sampled_from([None, 1, 2, 3]), keys, st.sampled_from(["Ana", " Bo ", None]),
                                   st.sampled_from(["Lee", "Kim "]), codes, codes, dates), min_size=1, max_size=25)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=customer_rows, parts=st.integers(1, 5), seed=st.integers(0, 1000))
def test_customer_build_ignores_order_and_partitions(spark, data, parts, seed):
    base = spark.createDataFrame(data, BRONZE["crm_cust_info"])
    shuffled = base.withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r").repartition(parts)
    assert rows(silver.crm_cust_info(base, AS_OF)) == rows(silver.crm_cust_info(shuffled, AS_OF))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=customer_rows, demo=st.lists(st.tuples(keys, dates, codes), max_size=8))
def test_customer_keys_are_one_to_n(spark, data, demo):
    customers = silver.crm_cust_info(spark.createDataFrame(data, BRONZE["crm_cust_info"]), AS_OF)
    demographics = silver.erp_cust_az12(spark.createDataFrame(demo, BRONZE["erp_cust_az12"]), AS_OF)
    locations = silver.erp_loc_a101(spark.createDataFrame([], BRONZE["erp_loc_a101"]), AS_OF)
    dim = gold.dim_customers(customers, demographics, locations)
    got = sorted(r["customer_key"] for r in dim.collect())
    assert got == list(range(1, len(got) + 1))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.lists(st.tuples(st.integers(1, 6), st.sampled_from(["AA-BB-X1", "aa-bb-x1 ", "CC-DD-X1", None]),
                               st.sampled_from([None, 5, -1]), st.sampled_from(["R ", "m", None]),
                               st.one_of(st.none(), st.datetimes(dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 4)))),
                     min_size=1, max_size=15), parts=st.integers(1, 4))
def test_product_versions_keep_every_row(spark, data, parts):
    df = spark.createDataFrame([(i, k, "Tent", c, l, s, None) for i, k, c, l, s in data], BRONZE["crm_prd_info"])
    one = silver.crm_prd_info(df, AS_OF)
    many = silver.crm_prd_info(df.repartition(parts), AS_OF)
    assert one.count() == len(data)
    assert rows(one) == rows(many)
