"""Approximate dashboards within their tolerance, and plan shapes that matter at scale."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.operators import joins
from strata.operators.ordering import add_row_number
from strata.plans import reports
from strata.sources.tables import spread

from conftest import rows


@pytest.fixture(scope="module")
def medium_gold(spark, data_dir):
    run = jobs.Run(spark, os.path.join(data_dir, "sf0.01"))
    return run.gold


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_reports(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ["sales_by_year_category_country", "customer_order_summary", "product_pairs_in_orders",
                 "gold_fact_sales", "check_fact_orphans"]:
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_distributed_numbering_moves_no_table_to_one_partition(spark):
    df = spark.range(1000).withColumn("g", F.col("id") % 7)
    numbered = add_row_number(df, [F.col("g"), F.col("id")], "n")
    plan = _plan(numbered)
    # The only single-partition step is the running sum over one row per partition.
    assert plan.count("SinglePartition") <= 1
    assert "Window" not in plan or "RowFrame" in plan
    assert sorted(r["n"] for r in numbered.collect()) == list(range(1, 1001))


def test_rows_are_only_spread_from_few_splits_and_in_parts_of_bounded_size(spark):
    cores = spark.sparkContext.defaultParallelism
    nearly_enough = spark.range(0, 1000, 1, max(2, cores - 1))
    assert "Exchange" not in spread(nearly_enough)._jdf.queryExecution().executedPlan().toString()
    if cores < 3:
        pytest.skip("one split is enough for so few cores")
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
             "spark.sql.shuffle.partitions": str(4 * cores)}
    old = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        parts = spread(spark.range(0, 500_000, 1, 1)).groupBy(F.spark_partition_id()).agg(F.count("id").alias("n"), F.sum("id")).collect()
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert len(parts) > cores and sum(r["n"] for r in parts) == 500_000


def test_yearly_performance_reads_the_fact_once(spark):
    # Product 1 sells 10 in 2020, 30 in 2021 and 5 in 2023; product 2 only has lines without an amount.
    sold = F.array(*[F.struct(F.lit(p).cast("long").alias("product_key"), F.to_date(F.lit(d)).alias("order_date"), F.lit(a).cast("int").alias("sales_amount"))
                     for p, d, a in [(1, "2020-02-01", 10), (1, "2021-01-01", 10), (1, "2021-12-31", 20), (1, "2023-05-05", 5), (2, "2021-01-01", None)]])
    fact = spark.range(1).select(F.inline(sold))
    products = spark.createDataFrame([(1, "bike")], "product_key long, product_name string")
    got = reports.product_performance_yearly(fact, products)
    assert rows(got) == [(1, 2020, "bike", 10, 15.0, -5.0, None, None), (1, 2021, "bike", 30, 15.0, 15.0, 10, 20),
                         (1, 2023, "bike", 5, 15.0, -10.0, None, None), (2, 2021, None, 0, 0.0, 0.0, None, None)]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 1") == 1


def test_retention_cohorts_read_the_fact_once(spark):
    # Customer 1 buys twice in January and again in March; customer 2 from February on. Lines without customer or date don't count.
    bought = F.array(*[F.struct(F.lit(c).cast("long").alias("customer_key"), F.to_date(F.lit(d)).alias("order_date"))
                       for c, d in [(1, "2020-03-09"), (1, "2020-01-31"), (1, "2020-01-31"), (2, "2020-02-01"), (2, "2021-02-28"), (None, "2019-01-01"), (1, None), (3, None)]])
    fact = spark.range(1).select(F.inline(bought))
    got = reports.customer_retention_cohorts(fact)
    assert rows(got) == [(dt.date(2020, 1, 1), 0, 1), (dt.date(2020, 1, 1), 2, 1), (dt.date(2020, 2, 1), 0, 1), (dt.date(2020, 2, 1), 12, 1)]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 1") == 1


def test_customers_orders_and_products_are_counted_once_without_tripling_the_lines(spark):
    day = dt.date(2024, 3, 1)
    lines = [("o1", 1, 1, day, 5, 1), ("o1", 1, 1, None, 5, None), ("o1", 2, 1, day, None, 2), ("o2", 2, 1, dt.date(2024, 5, 1), 7, 1), (None, 3, 1, day, 1, 1),
             ("o2", None, 2, None, 2, 1), ("o3", 1, None, day, 3, 1), (None, None, 3, None, None, None)]
    fact = spark.createDataFrame(lines, "order_number string, product_key long, customer_key long, order_date date, sales_amount int, quantity int")
    people = spark.createDataFrame([(1, "a", "X", "f"), (2, "b", "X", "f"), (3, "c", "Y", None)], "customer_key long, customer_number string, country string, gender string")
    summary = reports.customer_order_summary(fact, people, dt.datetime(2025, 1, 1))
    assert rows(summary.select("customer_key", "total_orders", "total_sales", "total_quantity", "total_products", "lifespan_months")) == [
        (1, 2, 18, 5, 3, 2), (2, 1, 2, 1, 0, None), (3, 0, 0, 0, 0, None)]
    by_country = reports.sales_by_country_gender(fact, people)
    assert rows(by_country) == [(None, None, 3, 0, 1), ("X", "f", 20, 2, 2), ("Y", None, 0, 1, 0)]
    for report in (summary, by_country):
        plan = report._jdf.queryExecution().optimizedPlan().toString()
        assert "Expand" not in plan


def test_orders_meet_their_customers_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "SMALL", 1)
    monkeypatch.setattr(joins, "ROWS", 100)
    fact = spark.range(2000).select(F.concat(F.lit("o"), F.floor(F.col("id") / 2)).alias("order_number"), (F.floor(F.col("id") / 2) % 7).alias("customer_key"),
                                    F.lit(1).alias("sales_amount"))
    people = spark.createDataFrame([(k, "XY"[k % 2], None) for k in range(6)], "customer_key long, country string, gender string")
    report = reports.sales_by_country_gender(fact, people)
    assert rows(report) == [(None, None, 284, 1, 142), ("X", None, 858, 3, 429), ("Y", None, 858, 3, 429)]
    assert "RepartitionByExpression" in report._jdf.queryExecution().optimizedPlan().toString()
