"""Deliveries, lasting keys and planning reports on small tables with results worked out by hand.

All records are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.ordering import add_running_total
from strata.plans import costing, customer_keys, demand, reconcile
from strata.schemas import BRONZE, SILVER, SOURCE_FILES, column_names

from conftest import AS_OF, rows

LINES = "file_name string, line_no long, line string"


def day(text):
    return dt.date.fromisoformat(text)


def landed(spark, files):
    """Landed lines of ``{file name: data lines}``, with the header that each kind expects."""
    out = []
    for name, lines in files.items():
        table = next(t for t, f in SOURCE_FILES.items() if name.lower().endswith(f.lower()))
        out += [(name, n + 1, line) for n, line in enumerate([",".join(column_names(BRONZE[table])), *lines])]
    return spark.createDataFrame(out, LINES)


def bronze(spark, **tables):
    return {t: spark.createDataFrame(tables.get(t, []), schema) for t, schema in BRONZE.items()}


@pytest.fixture(scope="module")
def first(spark):
    return bronze(
        spark,
        crm_cust_info=[(1, "CU1", "Ann", "A", "M", "F", day("2024-01-01"))],
        crm_prd_info=[(7, "CA-TE-P1", "Tent", 10, "M", dt.datetime(2023, 1, 1), None)],
        crm_sales_details=[("SO1", "P1", 1, 20240105, 20240106, 20240107, 20, 2, 10)],
        erp_cust_az12=[("NASCU1", day("1980-01-01"), "F")])


FILES = {
    "in/b1/crm/cust_info.csv": ["2,CU2,Bob,B,S,M,2024-02-01", "not a number,CU3,x,x,S,M,2024-02-01"],
    "in/b1/crm/sales_details.csv": ["SO2,P1,2,20240201,20240202,20240203,10,1,10", "SO2,P1,2,20240201,20240202,20240203,10,1,10"],
    "in/b2/erp/CUST_AZ12.csv": ["cu1 ,1990-01-01,M"],
    "in/b2/crm/sales_details.csv": ["SO3,P1,1,20240301,20240302,20240303,30,3,10"],
    "in/b3/erp/CUST_AZ12.csv": ["CU1,1991-01-01,M", "CU1,1992-01-01,M"],
}


def test_customer_keys_last_over_three_loads(spark, scratch):
    folder = str(scratch / "lasting_keys")
    customers = lambda *ids: spark.createDataFrame([(i,) for i in ids], "cst_id long")
    files = lambda *pairs: spark.createDataFrame(pairs, "cst_id long, file_name string")
    one = customer_keys.assign_customer_keys(folder, customers(30, 10, 10, None), files((5, "b"), (40, "a"), (10, "a")))
    want = {10: (1, "table"), 30: (2, "table"), 40: (3, "a"), 5: (4, "b")}
    read = lambda df: {r.cst_id: (r.customer_key, r.first_source) for r in df.collect()}
    assert read(one) == want
    assert read(customer_keys.assign_customer_keys(folder, customers(30, 10), files((5, "b"), (40, "a")))) == want
    # A file that sorts before the known ones still comes later.
    two = customer_keys.assign_customer_keys(folder, customers(30, 10), files((5, "b"), (1, "Z"), (2, "Z"), (10, "Z")))
    want |= {1: (5, "Z"), 2: (6, "Z")}
    three = customer_keys.assign_customer_keys(folder, customers(), files((0, "c")))
    assert read(two) == want and read(three) == want | {0: (7, "c")}


def test_each_line_is_costed_once_at_its_date(spark):
    versions = [(1, "P1", 5, "2024-01-01", "2024-01-31"), (2, "P1", 7, "2024-02-01", None),
                (3, "p1 ", 9, "2024-02-10", "2024-02-12"),  # filed under a second prefix: wins while it is valid
                (4, "P1", 99, "2024-03-05", "2024-03-04"), (5, "P1", 99, None, None)]
    products = spark.createDataFrame([(i, None, k, None, c, None, s and day(s), e and day(e), None) for i, k, c, s, e in versions], SILVER["crm_prd_info"])
    lines = [("P1", "2023-12-31", 10, 1), ("P1", "2024-01-31", 10, 1), ("P1", "2024-02-01", 10, 1), ("p1", "2024-02-12", 10, 2), ("P1", "2024-02-13", 10, 1),
             ("P1", "2024-02-13", 10, 1), ("P1", "2024-03-05", None, 1), ("P1", "2024-03-05", 10, None), ("P1", None, 10, 1), (None, "2024-03-05", 10, 1)]
    sales = spark.createDataFrame([("SO", k, 1, d and day(d), None, None, s, q, None, None) for k, d, s, q in lines], SILVER["crm_sales_details"])
    got = rows(costing.margin_at_order_date_cost(sales, products))
    cost = 5 + 7 + 2 * 9 + 7 + 7 + 7
    assert got == [(None, 2024, 10, 0, 0, 0), ("P1", None, 10, 0, 0, 0), ("P1", 2023, 10, 0, 0, 0), ("P1", 2024, 60, 50, cost, 50 - cost)]


def test_backlog_opens_and_closes(spark):
    lines = [("2024-01-01", "2024-01-03", 10), ("2024-01-01", "2024-01-03", 10), ("2024-01-02", "2024-01-02", 5), ("2024-01-03", "2024-02-01", None),
             ("2024-01-05", "2024-01-04", 9), (None, "2024-01-04", 9), ("2024-01-05", None, 9)]
    sales = spark.createDataFrame([("SO", "P", 1, o and day(o), s and day(s), None, a, 1, 1, None) for o, s, a in lines], SILVER["crm_sales_details"])
    assert rows(demand.order_backlog_by_day(sales)) == [
        (day("2024-01-01"), 2, 0, 2, 20), (day("2024-01-02"), 1, 1, 2, 20), (day("2024-01-03"), 1, 2, 1, 0), (day("2024-02-01"), 0, 1, 0, 0)]


def test_running_total_equals_a_plain_sum(spark):
    values = [(k * 7919) % 101 - 20 for k in range(3000)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v long").repartition(7)
    got = rows(add_running_total(df, [F.desc("v"), F.asc("id")], F.col("v"), "rank", "total").select("rank", "id", "v", "total"))
    total = 0
    for n, ((k, v), row) in enumerate(zip(sorted(enumerate(values), key=lambda p: (-p[1], p[0])), got), 1):
        total += v
        assert row == (n, k, v, total)


def test_abc_classes_at_exact_limits(spark):
    products = spark.createDataFrame([(k, f"p{k}") for k in range(1, 7)], "product_key long, product_name string")
    fact = spark.createDataFrame([(2, 40), (1, 40), (3, 15), (4, 5), (4, None), (None, 1000)], "product_key long, sales_amount int")
    got = rows(demand.product_abc_classes(fact, products).select("sales_rank", "product_key", "cumulative_pct", "abc_class"))
    assert got == [(1, 1, 40.0, "A"), (2, 2, 80.0, "A"), (3, 3, 95.0, "B"), (4, 4, 100.0, "C"), (5, 5, 100.0, "C"), (6, 6, 100.0, "C")]
    nothing = demand.product_abc_classes(fact.where("product_key = 9"), products)
    assert {r[4:] for r in rows(nothing)} == {(None, None)} and nothing.count() == 6


def sales_of(spark, lines):
    return spark.createDataFrame([("SO", k, 1, d, None, None, 1, q, 1, None) for k, d, q in lines], SILVER["crm_sales_details"])


def test_forecasts_follow_a_season_and_use_no_later_lines(spark):
    months = [dt.date(y, m, 3) for y in (2022, 2023, 2024) for m in range(1, 13)]
    lines = [("P1", d, 10 if d.month == 12 else 1) for d in months] + [("p2 ", dt.date(2024, 9, 9), 6), ("P3", dt.date(2025, 1, 1), 5), (None, months[0], 1), ("P1", None, 1)]
    got = {(r.product_number, r.month): (r.actual_units, r.forecast_units) for r in demand.forecast_product_demand(sales_of(spark, lines), AS_OF).collect()}
    assert len(got) == 18 and {k for k, _ in got} == {"P1", "P2"}
    assert got["P1", day("2024-12-01")][0] == 10 and got["P1", day("2025-03-01")] == (None, pytest.approx(1, abs=1))
    assert got["P2", day("2024-09-01")] == (6, 0) and got["P2", day("2024-08-01")][0] == 0
    changed = [(k, d, q * 50 if d and d >= day("2024-07-01") else q) for k, d, q in lines]
    other = {(r.product_number, r.month): r.forecast_units for r in demand.forecast_product_demand(sales_of(spark, changed), AS_OF).collect()}
    assert all(other[key] == value for key, (actual, value) in got.items() if actual is not None)


def test_forecasts_beat_the_same_month_of_the_year_before(spark, data_dir):
    from strata import jobs
    folder = f"{data_dir}/sf0.01"
    got = jobs.forecast_product_demand(spark, folder).where("actual_units IS NOT NULL")
    lines = jobs.Run(spark, folder).silver["crm_sales_details"]
    naive = lines.groupBy(F.upper(F.rtrim("sls_prd_key")).alias("p"), F.add_months(F.trunc("sls_order_dt", "month"), 12).alias("m")).agg(F.sum("sls_quantity").alias("units"))
    both = got.join(naive, (F.col("p") == F.col("product_number")) & (F.col("m") == F.col("month")), "left").fillna(0, ["units"])
    ours, theirs = both.agg(F.sum(F.abs(F.col("forecast_units") - F.col("actual_units"))), F.sum(F.abs(F.col("units") - F.col("actual_units")))).first()
    assert ours < theirs


def test_reconciliation_shows_repairs_and_double_matches(spark):
    raw = spark.createDataFrame([("SO1", "P", 1, 20240105, None, None, 5, 2, 10), ("SO2", "P", 1, 20240205, None, None, 7, 1, 7), ("SO3", "P", 1, 0, None, None, None, 1, 3)],
                                BRONZE["crm_sales_details"])
    clean = spark.createDataFrame([("SO1", day("2024-01-05"), 20), ("SO2", day("2024-02-05"), 7), ("SO3", None, 3)], "o string, sls_order_dt date, sls_sales int")
    fact = clean.unionByName(clean.where("o = 'SO2'")).selectExpr("sls_order_dt AS order_date", "sls_sales AS sales_amount")
    assert rows(reconcile.reconcile_sales_layers(raw, clean, fact)) == [
        (None, 0, 1, 3, 1, 3, 3, 0, 0), (day("2024-01-01"), 5, 1, 20, 1, 20, 15, 0, 0), (day("2024-02-01"), 7, 1, 7, 2, 14, 0, 1, 7)]
