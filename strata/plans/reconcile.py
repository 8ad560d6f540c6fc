"""Comparing the sales of the three layers after a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleansing import parse_int_dates
from ..functions.dates import month_start
from .gold import GOLD_CTES


def reconcile_sales_layers(bronze: DataFrame, silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Per order month: revenue as delivered, cleaned and in the sales fact, and what changed between them.

    ``repaired_sales`` is what cleaning added to the delivered amounts. ``extra_lines`` and ``extra_sales`` come from lines
    that match several customer or product rows. Lines without a valid order date form a group with a NULL month. Each
    layer is summed by month on its own, so no lines are joined.
    """
    def monthly(df: DataFrame, day: Column, amount: str, layer: str) -> DataFrame:
        return df.groupBy(month_start(day).alias("order_month")).agg(
            F.count(F.lit(1)).alias(f"{layer}_lines"), F.sum(F.coalesce(F.col(amount), F.lit(0))).alias(f"{layer}_sales"))

    layers = (monthly(bronze, parse_int_dates("sls_order_dt"), "sls_sales", "raw")
              .unionByName(monthly(silver, F.col("sls_order_dt"), "sls_sales", "silver"), allowMissingColumns=True)
              .unionByName(monthly(fact, F.col("order_date"), "sales_amount", "gold"), allowMissingColumns=True))
    values = ["raw_sales", "silver_lines", "silver_sales", "gold_lines", "gold_sales"]
    months = layers.groupBy("order_month").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in values])
    return months.select("*", (F.col("silver_sales") - F.col("raw_sales")).alias("repaired_sales"),
                         (F.col("gold_lines") - F.col("silver_lines")).alias("extra_lines"),
                         (F.col("gold_sales") - F.col("silver_sales")).alias("extra_sales"))


# DuckDB statement of the same result over the bronze tables, used by the tests. The silver sales keep the order of the raw lines,
# which lets each raw amount meet the month of its own silver line.
RECONCILE_SALES_LAYERS_SQL = "WITH " + GOLD_CTES + """,
raw AS (SELECT row_number() OVER () AS n, sls_sales FROM crm_sales_details),
clean AS (SELECT row_number() OVER () AS n, date_trunc('month', sls_order_dt) AS m, sls_sales FROM silver_crm_sales_details),
silver AS (SELECT m, sum(coalesce(r.sls_sales, 0)) AS raw_sales, count(*) AS lines, sum(coalesce(c.sls_sales, 0)) AS sales FROM clean c JOIN raw r USING (n) GROUP BY 1),
gold AS (SELECT date_trunc('month', order_date) AS m, count(*) AS lines, sum(coalesce(sales_amount, 0)) AS sales FROM gold_fact_sales GROUP BY 1)
SELECT CAST(s.m AS DATE) AS order_month, CAST(s.raw_sales AS BIGINT) AS raw_sales, s.lines AS silver_lines, CAST(s.sales AS BIGINT) AS silver_sales,
  g.lines AS gold_lines, CAST(g.sales AS BIGINT) AS gold_sales, CAST(s.sales - s.raw_sales AS BIGINT) AS repaired_sales,
  g.lines - s.lines AS extra_lines, CAST(g.sales - s.sales AS BIGINT) AS extra_sales
FROM silver s JOIN gold g ON s.m IS NOT DISTINCT FROM g.m"""
