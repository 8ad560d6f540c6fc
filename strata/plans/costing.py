"""Margins at the cost that held when a line was ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import match_key
from ..operators.asof import as_of, periods_of
from .silver import SILVER_CTES


def margin_at_order_date_cost(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales, cost of goods and margin of each product, at the cost valid on each order date.

    ``sales`` and ``products`` are the silver tables. A dated product version is valid from its start to its end, both
    included; of several valid ones the latest start wins, then the greatest id, then the greatest cost. Lines
    without a valid version or without a quantity count in ``total_sales`` only. Lines are first summed by product and day, so a product
    with very many lines brings one row for each day to the lookup.
    """
    versions = products.select(match_key("prd_key").alias("key"), F.col("prd_start_dt").alias("first_day"), F.col("prd_end_dt").alias("last_day"),
                               "prd_start_dt", "prd_id", "prd_cost")
    amount, counted = F.coalesce("sls_sales", F.lit(0)), F.col("sls_quantity").isNotNull()
    daily = (sales.groupBy(match_key("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day"))
             .agg(F.sum(amount).alias("sales"), F.sum(F.when(counted, amount)).alias("counted_sales"), F.sum("sls_quantity").alias("units")))
    costed = as_of(daily, F.col("product_number"), F.col("day"), periods_of(versions, ["prd_start_dt", "prd_id", "prd_cost"]), "version")
    cost = F.col("version.prd_cost")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    yearly = costed.groupBy("product_number", F.year("day").alias("order_year")).agg(
        total(F.col("sales")).alias("total_sales"),
        total(F.when(cost.isNotNull(), F.col("counted_sales"))).alias("costed_sales"),
        total(cost * F.col("units")).alias("cost_of_goods"))
    return yearly.withColumn("gross_margin", F.col("costed_sales") - F.col("cost_of_goods"))


# DuckDB statement of the same result over the bronze tables, used by the tests.
MARGIN_AT_ORDER_DATE_COST_SQL = "WITH " + SILVER_CTES + """,
lines AS (SELECT row_number() OVER () AS n, upper(rtrim(sls_prd_key, ' ')) AS product_number, * FROM silver_crm_sales_details),
costed AS (
  SELECT l.n, p.prd_cost, row_number() OVER (PARTITION BY l.n ORDER BY p.prd_start_dt DESC, p.prd_id DESC NULLS LAST, p.prd_cost DESC NULLS LAST) AS choice
  FROM lines l JOIN silver_crm_prd_info p ON l.product_number = upper(rtrim(p.prd_key, ' '))
    AND l.sls_order_dt >= p.prd_start_dt AND (p.prd_end_dt IS NULL OR l.sls_order_dt <= p.prd_end_dt)),
priced AS (SELECT l.*, CASE WHEN l.sls_quantity IS NOT NULL THEN c.prd_cost END AS unit_cost
           FROM lines l LEFT JOIN costed c ON l.n = c.n AND c.choice = 1)
SELECT product_number, CAST(year(sls_order_dt) AS INTEGER) AS order_year,
  CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS total_sales,
  CAST(coalesce(sum(sls_sales) FILTER (unit_cost IS NOT NULL), 0) AS BIGINT) AS costed_sales,
  CAST(coalesce(sum(CAST(unit_cost AS BIGINT) * sls_quantity), 0) AS BIGINT) AS cost_of_goods,
  CAST(coalesce(sum(sls_sales) FILTER (unit_cost IS NOT NULL), 0) - coalesce(sum(CAST(unit_cost AS BIGINT) * sls_quantity), 0) AS BIGINT) AS gross_margin
FROM priced GROUP BY 1, 2"""
