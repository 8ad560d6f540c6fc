"""Analytical reports over the gold star schema: sales trends, product performance and customer
behaviour.

Reports that need dimension attributes first aggregate the fact to the grain of the dimension key
(per product, per customer), then join that much smaller table to the dimension. A customer or
product with a very large share of the sales lines then costs one partial row per task, and the
join no longer moves fact rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import full_years, month_start, months_between_calendar
from ..operators.joins import left_join, lookup_join
from ..operators.pairs import cooccurring_pairs
from ..session import materialize


def _zero_sum(c: str):
    return F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long")


def _row_per_value(df: DataFrame, keys: list[str], values: list[str], measures: list[str]) -> DataFrame:
    """Each row of ``df`` once for each of ``values``, which stands alone; only the first comes with the ``measures``.

    After grouping by ``keys`` and ``values``, every distinct value is in one row, so ``count`` counts them. This takes less
    memory than several distinct counts in one aggregation, for which Spark adds a row for the measures.
    """
    def row(value: str):
        kept = {value, *measures} if value == values[0] else {value}
        return F.struct(*[(F.col(c) if c in kept else F.lit(None).cast(df.schema[c].dataType)).alias(c) for c in [*values, *measures]])
    return df.select(*keys, F.inline(F.array(*[row(v) for v in values])))


def _products(dim_products: DataFrame, *columns: str) -> DataFrame:
    return dim_products.select(F.col("product_key").alias("_dp_key"), *columns)


def _customers(dim_customers: DataFrame, *columns: str) -> DataFrame:
    return dim_customers.select(F.col("customer_key").alias("_dc_key"), *columns)


def sales_by_year_category_country(fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Total sales by order year, product category and customer country."""
    partial = (fact.groupBy(F.year("order_date").alias("order_year"), "product_key", "customer_key")
               .agg(F.sum("sales_amount").alias("_sales")))
    joined = left_join(partial, _products(dim_products, "category"), F.col("product_key"), F.col("_dp_key"))
    joined = left_join(joined, _customers(dim_customers, "country"), F.col("customer_key"), F.col("_dc_key"))
    return (joined.groupBy("order_year", "category", "country")
            .agg(F.sum("_sales").cast("long").alias("total_sales")))


def sales_trend_by_month(fact: DataFrame) -> DataFrame:
    """Monthly revenue, distinct customers and units sold."""
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy(month_start("order_date").alias("order_month"))
            .agg(F.sum("sales_amount").cast("long").alias("total_sales"),
                 F.countDistinct("customer_key").alias("total_customers"),
                 F.sum("quantity").cast("long").alias("total_quantity")))


def sales_cumulative_by_month(fact: DataFrame) -> DataFrame:
    """Monthly revenue and its running total since the first month.

    The running total is a window over the monthly rows, one row per calendar month.
    """
    monthly = (fact.where(F.col("order_date").isNotNull())
               .groupBy(month_start("order_date").alias("order_month"))
               .agg(_zero_sum("sales_amount").alias("total_sales")))
    running = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("order_month", "total_sales", F.sum("total_sales").over(running).alias("running_total_sales"))


def product_performance_yearly(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Each product's yearly sales against its own yearly average and against the previous year.

    Both comparisons are windows over the yearly rows, so the fact is built and summed once.
    """
    yearly = (fact.where(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("product_key", F.year("order_date").alias("order_year"))
              .agg(_zero_sum("sales_amount").alias("current_sales")))
    years = Window.partitionBy("product_key")
    # A frame of exactly the year before: a gap leaves it empty.
    compared = yearly.select("*", F.avg("current_sales").over(years).alias("avg_sales"),
                             F.max("current_sales").over(years.orderBy("order_year").rangeBetween(-1, -1)).alias("prev_year_sales"))
    named = left_join(compared, _products(dim_products, "product_name"), F.col("product_key"), F.col("_dp_key"))
    return named.select(
        "product_key", "order_year", "product_name", "current_sales", "avg_sales",
        (F.col("current_sales") - F.col("avg_sales")).alias("diff_from_avg"),
        "prev_year_sales",
        (F.col("current_sales") - F.col("prev_year_sales")).alias("yoy_change"))


def category_share_of_sales(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Each category's revenue and its percentage share of all revenue."""
    per_product = fact.groupBy("product_key").agg(_zero_sum("sales_amount").alias("_sales"))
    joined = left_join(per_product, _products(dim_products, "category"), F.col("product_key"), F.col("_dp_key"))
    per_category = joined.groupBy("category").agg(F.sum("_sales").cast("long").alias("total_sales"))
    grand = F.sum("total_sales").over(Window.partitionBy())
    share = F.when(grand != 0, F.col("total_sales") * 100.0 / grand)
    return per_category.select("category", "total_sales", share.alias("share_pct"))


def top_products_by_revenue(fact: DataFrame, dim_products: DataFrame, top_n: int = 5) -> DataFrame:
    """The ``top_n`` best-selling products by revenue within each category.

    ``row_number() <= n`` lets Spark keep only the top rows of each category in every task before
    the shuffle, so a large category never moves whole.
    """
    per_product = (fact.where(F.col("product_key").isNotNull())
                   .groupBy("product_key").agg(_zero_sum("sales_amount").alias("total_sales")))
    joined = left_join(per_product, _products(dim_products, "category", "product_name"),
                       F.col("product_key"), F.col("_dp_key"))
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("total_sales"), F.asc("product_key")))
    ranked = joined.select("category", rank.alias("sales_rank"), "product_key", "product_name", "total_sales")
    return ranked.where(F.col("sales_rank") <= top_n)


def customer_order_summary(fact: DataFrame, dim_customers: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Per customer: orders, revenue, units, products, first and last order, lifespan, recency."""
    bought = _row_per_value(fact.where(F.col("customer_key").isNotNull()), ["customer_key"], ["order_number", "product_key"],
                            ["sales_amount", "quantity", "order_date"])
    per_customer = (bought.groupBy("customer_key", "order_number", "product_key")
                    .agg(F.sum("sales_amount").alias("_sales"), F.sum("quantity").alias("_quantity"),
                         F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
                    .groupBy("customer_key")
                    .agg(F.count("order_number").alias("total_orders"),
                         _zero_sum("_sales").alias("total_sales"),
                         _zero_sum("_quantity").alias("total_quantity"),
                         F.count("product_key").alias("total_products"),
                         F.min("_first").alias("first_order_date"),
                         F.max("_last").alias("last_order_date")))
    named = left_join(per_customer, _customers(dim_customers, "customer_number"),
                      F.col("customer_key"), F.col("_dc_key"))
    today = F.lit(as_of.date())
    return named.select(
        "customer_key", "customer_number", "total_orders", "total_sales", "total_quantity", "total_products",
        "first_order_date", "last_order_date",
        months_between_calendar("first_order_date", "last_order_date").alias("lifespan_months"),
        F.when(F.col("last_order_date").isNotNull(),
               months_between_calendar(F.col("last_order_date"), today)).alias("recency_months"))


def _first_orders(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("customer_key").agg(F.min("order_date").alias("_first")))


def new_customers_by_month(fact: DataFrame) -> DataFrame:
    """How many customers placed their first order in each month."""
    return (_first_orders(fact).groupBy(month_start("_first").alias("first_order_month"))
            .agg(F.count(F.lit(1)).alias("new_customers")))


def customer_retention_cohorts(fact: DataFrame) -> DataFrame:
    """Per first-order monthly cohort, customers active in each later month.

    Activity is reduced to distinct (customer, month) pairs before anything else, so a heavy
    buyer contributes one row per month it buys in. A window over these pairs finds each
    customer's first month, so the fact is built once.
    """
    active = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_key", month_start("order_date").alias("_month")).distinct())
    first = F.min("_month").over(Window.partitionBy("customer_key"))
    return (active.withColumn("cohort_month", first)
            .groupBy("cohort_month", months_between_calendar("cohort_month", "_month").alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_customers")))


def sales_by_country_gender(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Revenue, customers and orders by customer country and gender.

    There are nearly as many orders as sales lines, so they are stored and meet their customers in parts of bounded size.
    """
    per_order = materialize(fact.groupBy("customer_key", "order_number")
                            .agg(_zero_sum("sales_amount").alias("_sales")))
    joined = lookup_join(per_order, _customers(dim_customers, "country", "gender"),
                         F.col("customer_key"), F.col("_dc_key"))
    return (_row_per_value(joined, ["country", "gender"], ["order_number", "customer_key"], ["_sales"])
            .groupBy("country", "gender", "order_number", "customer_key").agg(F.sum("_sales").alias("_sales"))
            .groupBy("country", "gender")
            .agg(F.sum("_sales").cast("long").alias("total_sales"),
                 F.count("customer_key").alias("total_customers"),
                 F.count("order_number").alias("total_orders")))


def sales_by_age_band(fact: DataFrame, dim_customers: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Revenue and customers by ten-year age band at the load time."""
    per_customer = fact.groupBy("customer_key").agg(_zero_sum("sales_amount").alias("_sales"))
    joined = left_join(per_customer, _customers(dim_customers, "birthdate"),
                       F.col("customer_key"), F.col("_dc_key"))
    age = full_years("birthdate", F.lit(as_of.date()))
    band = F.when(F.col("_dc_key").isNotNull() & (age >= 0), (F.floor(age / 10) * 10).cast("int"))
    return (joined.groupBy(band.alias("band_start"))
            .agg(F.countDistinct("customer_key").alias("customers"),
                 F.sum("_sales").cast("long").alias("total_sales")))


def order_totals(fact: DataFrame) -> DataFrame:
    """Lines, units, revenue, order date and number of customers of each sales order."""
    return (fact.where(F.col("order_number").isNotNull())
            .groupBy("order_number")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 _zero_sum("quantity").alias("total_quantity"),
                 _zero_sum("sales_amount").alias("total_sales"),
                 F.min("order_date").alias("order_date"),
                 F.countDistinct("customer_key").alias("customer_count")))


def shipping_lead_times(fact: DataFrame) -> DataFrame:
    """Average days from order to shipment and lines shipped after their due date, per month."""
    shipped = F.col("shipping_date").isNotNull()
    days = F.when(shipped, F.datediff("shipping_date", "order_date"))
    late = F.coalesce(F.col("shipping_date") > F.col("due_date"), F.lit(False))
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy(month_start("order_date").alias("order_month"))
            .agg(F.count_if(shipped).alias("dated_lines"),
                 F.avg(days).alias("avg_ship_days"),
                 F.count_if(late).alias("late_lines")))


def product_line_mix(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue and units by order year and product line, with each line's share of its year."""
    partial = (fact.where(F.col("order_date").isNotNull())
               .groupBy(F.year("order_date").alias("order_year"), "product_key")
               .agg(_zero_sum("sales_amount").alias("_sales"), _zero_sum("quantity").alias("_qty")))
    joined = left_join(partial, _products(dim_products, "product_line"), F.col("product_key"), F.col("_dp_key"))
    mix = (joined.groupBy("order_year", "product_line")
           .agg(F.sum("_sales").cast("long").alias("total_sales"), F.sum("_qty").cast("long").alias("total_quantity")))
    year_total = F.sum("total_sales").over(Window.partitionBy("order_year"))
    return mix.select("order_year", "product_line", "total_sales", "total_quantity",
                      F.when(year_total != 0, F.col("total_sales") * 100.0 / year_total).alias("year_share_pct"))


def gross_margin_by_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue, cost of goods (current cost x units) and gross margin per category."""
    per_product = (fact.groupBy("product_key")
                   .agg(_zero_sum("sales_amount").alias("_revenue"), F.sum("quantity").cast("long").alias("_units")))
    joined = left_join(per_product, _products(dim_products, "category", "cost"), F.col("product_key"), F.col("_dp_key"))
    line_cost = F.coalesce(F.col("cost").cast("long") * F.col("_units"), F.lit(0))
    per_category = (joined.groupBy("category")
                    .agg(F.sum("_revenue").cast("long").alias("revenue"), F.sum(line_cost).cast("long").alias("cost_of_goods")))
    return per_category.select("category", "revenue", "cost_of_goods",
                               (F.col("revenue") - F.col("cost_of_goods")).alias("gross_margin"))


def product_pairs_in_orders(fact: DataFrame, block_size: int = 256) -> DataFrame:
    """Pairs of different products bought in the same order, with the number of such orders."""
    baskets = (fact.where(F.col("order_number").isNotNull() & F.col("product_key").isNotNull())
               .select("order_number", "product_key"))
    pairs = cooccurring_pairs(baskets, "order_number", "product_key", block_size=block_size)
    return pairs.select(F.col("item_a").alias("product_key_a"), F.col("item_b").alias("product_key_b"),
                        F.col("baskets").alias("orders_together"))


def dormant_customers(fact: DataFrame, dim_customers: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Customers with no order in the 365 days up to the load time, with their last order date."""
    today = F.lit(as_of.date())
    d = F.col("order_date")
    upto = d <= today
    recent = upto & (d > F.date_sub(today, 365))
    activity = (fact.where(F.col("customer_key").isNotNull())
                .groupBy("customer_key")
                .agg(F.max(F.when(upto, d)).alias("last_order_date"),
                     F.max(F.coalesce(recent, F.lit(False))).alias("_recent")))
    activity = activity.withColumnRenamed("customer_key", "_ak")
    joined = dim_customers.select("customer_key", "customer_number").join(
        activity, F.col("customer_key") == F.col("_ak"), "left")
    return (joined.where(~F.coalesce(F.col("_recent"), F.lit(False)))
            .select("customer_key", "customer_number", "last_order_date"))


# DuckDB statements of the reports over the bronze tables, used by the tests as an independent
# statement of each result; ``{as_of}`` is the load time.
def _with_gold(body: str) -> str:
    from .gold import GOLD_CTES
    return "WITH " + GOLD_CTES + ",\n" + body


_TODAY = "CAST(TIMESTAMP '{as_of}' AS DATE)"

SALES_BY_YEAR_CATEGORY_COUNTRY_SQL = _with_gold("""
r AS (SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.category, c.country,
        CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
      FROM gold_fact_sales f
      LEFT JOIN gold_dim_products p ON f.product_key = p.product_key
      LEFT JOIN gold_dim_customers c ON f.customer_key = c.customer_key
      GROUP BY 1, 2, 3)
SELECT * FROM r""")

SALES_TREND_BY_MONTH_SQL = _with_gold("""
r AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
        CAST(sum(sales_amount) AS BIGINT) AS total_sales, count(DISTINCT customer_key) AS total_customers,
        CAST(sum(quantity) AS BIGINT) AS total_quantity
      FROM gold_fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT * FROM r""")

SALES_CUMULATIVE_BY_MONTH_SQL = _with_gold("""
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
        CAST(sum(coalesce(sales_amount, 0)) AS BIGINT) AS total_sales
      FROM gold_fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT order_month, total_sales,
  CAST(sum(total_sales) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total_sales
FROM m""")

PRODUCT_PERFORMANCE_YEARLY_SQL = _with_gold("""
y AS (SELECT product_key, CAST(year(order_date) AS INTEGER) AS order_year,
        CAST(sum(coalesce(sales_amount, 0)) AS BIGINT) AS current_sales
      FROM gold_fact_sales WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT y.product_key, y.order_year, p.product_name, y.current_sales,
  avg(y.current_sales) OVER (PARTITION BY y.product_key) AS avg_sales,
  y.current_sales - avg(y.current_sales) OVER (PARTITION BY y.product_key) AS diff_from_avg,
  prev.current_sales AS prev_year_sales, y.current_sales - prev.current_sales AS yoy_change
FROM y
LEFT JOIN y prev ON prev.product_key = y.product_key AND prev.order_year = y.order_year - 1
LEFT JOIN gold_dim_products p ON p.product_key = y.product_key""")

CATEGORY_SHARE_OF_SALES_SQL = _with_gold("""
c AS (SELECT p.category, CAST(sum(coalesce(f.sales_amount, 0)) AS BIGINT) AS total_sales
      FROM gold_fact_sales f LEFT JOIN gold_dim_products p ON f.product_key = p.product_key GROUP BY 1)
SELECT category, total_sales,
  CASE WHEN sum(total_sales) OVER () <> 0 THEN CAST(total_sales AS DOUBLE) * 100.0 / sum(total_sales) OVER () END AS share_pct
FROM c""")

TOP_PRODUCTS_BY_REVENUE_SQL = _with_gold("""
t AS (SELECT product_key, CAST(sum(coalesce(sales_amount, 0)) AS BIGINT) AS total_sales
      FROM gold_fact_sales WHERE product_key IS NOT NULL GROUP BY 1),
r AS (SELECT p.category,
        CAST(row_number() OVER (PARTITION BY p.category ORDER BY t.total_sales DESC, t.product_key ASC) AS INTEGER) AS sales_rank,
        t.product_key, p.product_name, t.total_sales
      FROM t LEFT JOIN gold_dim_products p ON p.product_key = t.product_key)
SELECT * FROM r WHERE sales_rank <= 5""")

CUSTOMER_ORDER_SUMMARY_SQL = _with_gold("""
a AS (SELECT customer_key, count(DISTINCT order_number) AS total_orders,
        CAST(sum(coalesce(sales_amount, 0)) AS BIGINT) AS total_sales,
        CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS total_quantity,
        count(DISTINCT product_key) AS total_products,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date
      FROM gold_fact_sales WHERE customer_key IS NOT NULL GROUP BY 1)
SELECT a.customer_key, c.customer_number, a.total_orders, a.total_sales, a.total_quantity, a.total_products,
  a.first_order_date, a.last_order_date,
  CAST((year(a.last_order_date) - year(a.first_order_date)) * 12
       + month(a.last_order_date) - month(a.first_order_date) AS INTEGER) AS lifespan_months,
  CAST((year(""" + _TODAY + """) - year(a.last_order_date)) * 12
       + month(""" + _TODAY + """) - month(a.last_order_date) AS INTEGER) AS recency_months
FROM a LEFT JOIN gold_dim_customers c ON c.customer_key = a.customer_key""")

NEW_CUSTOMERS_BY_MONTH_SQL = _with_gold("""
f AS (SELECT customer_key, min(order_date) AS d FROM gold_fact_sales
      WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', d) AS DATE) AS first_order_month, count(*) AS new_customers FROM f GROUP BY 1""")

CUSTOMER_RETENTION_COHORTS_SQL = _with_gold("""
a AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS m
      FROM gold_fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_key, min(m) AS cohort_month FROM a GROUP BY 1)
SELECT c.cohort_month,
  CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS INTEGER) AS months_since,
  count(*) AS active_customers
FROM a JOIN c ON a.customer_key = c.customer_key GROUP BY 1, 2""")

SALES_BY_COUNTRY_GENDER_SQL = _with_gold("""
r AS (SELECT c.country, c.gender, CAST(sum(coalesce(f.sales_amount, 0)) AS BIGINT) AS total_sales,
        count(DISTINCT f.customer_key) AS total_customers, count(DISTINCT f.order_number) AS total_orders
      FROM gold_fact_sales f LEFT JOIN gold_dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2)
SELECT * FROM r""")

SALES_BY_AGE_BAND_SQL = _with_gold("""
j AS (SELECT f.customer_key, f.sales_amount, c.customer_key AS ck, c.birthdate,
        year(""" + _TODAY + """) - year(c.birthdate)
          - CASE WHEN month(""" + _TODAY + """) < month(c.birthdate)
                   OR (month(""" + _TODAY + """) = month(c.birthdate) AND day(""" + _TODAY + """) < day(c.birthdate))
                 THEN 1 ELSE 0 END AS age
      FROM gold_fact_sales f LEFT JOIN gold_dim_customers c ON f.customer_key = c.customer_key)
SELECT CASE WHEN ck IS NOT NULL AND age >= 0 THEN CAST(floor(age / 10) * 10 AS INTEGER) END AS band_start,
  count(DISTINCT customer_key) AS customers, CAST(sum(coalesce(sales_amount, 0)) AS BIGINT) AS total_sales
FROM j GROUP BY 1""")

ORDER_TOTALS_SQL = _with_gold("""
r AS (SELECT order_number, count(*) AS line_count, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS total_quantity,
        CAST(sum(coalesce(sales_amount, 0)) AS BIGINT) AS total_sales, min(order_date) AS order_date,
        count(DISTINCT customer_key) AS customer_count
      FROM gold_fact_sales WHERE order_number IS NOT NULL GROUP BY 1)
SELECT * FROM r""")

SHIPPING_LEAD_TIMES_SQL = _with_gold("""
r AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(shipping_date) AS dated_lines,
        avg(CASE WHEN shipping_date IS NOT NULL THEN shipping_date - order_date END) AS avg_ship_days,
        count(*) FILTER (WHERE shipping_date > due_date) AS late_lines
      FROM gold_fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT * FROM r""")

PRODUCT_LINE_MIX_SQL = _with_gold("""
m AS (SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_line,
        CAST(sum(coalesce(f.sales_amount, 0)) AS BIGINT) AS total_sales,
        CAST(sum(coalesce(f.quantity, 0)) AS BIGINT) AS total_quantity
      FROM gold_fact_sales f LEFT JOIN gold_dim_products p ON f.product_key = p.product_key
      WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
SELECT order_year, product_line, total_sales, total_quantity,
  CASE WHEN sum(total_sales) OVER (PARTITION BY order_year) <> 0
       THEN CAST(total_sales AS DOUBLE) * 100.0 / sum(total_sales) OVER (PARTITION BY order_year) END AS year_share_pct
FROM m""")

GROSS_MARGIN_BY_CATEGORY_SQL = _with_gold("""
g AS (SELECT p.category, CAST(sum(coalesce(f.sales_amount, 0)) AS BIGINT) AS revenue,
        CAST(sum(coalesce(CAST(p.cost AS BIGINT) * f.quantity, 0)) AS BIGINT) AS cost_of_goods
      FROM gold_fact_sales f LEFT JOIN gold_dim_products p ON f.product_key = p.product_key GROUP BY 1)
SELECT category, revenue, cost_of_goods, revenue - cost_of_goods AS gross_margin FROM g""")

PRODUCT_PAIRS_IN_ORDERS_SQL = _with_gold("""
b AS (SELECT DISTINCT order_number, product_key FROM gold_fact_sales
      WHERE order_number IS NOT NULL AND product_key IS NOT NULL)
SELECT x.product_key AS product_key_a, y.product_key AS product_key_b, count(*) AS orders_together
FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_key < y.product_key GROUP BY 1, 2""")

DORMANT_CUSTOMERS_SQL = _with_gold("""
a AS (SELECT customer_key,
        max(order_date) FILTER (WHERE order_date <= """ + _TODAY + """) AS last_order_date,
        bool_or(order_date <= """ + _TODAY + """ AND order_date > """ + _TODAY + """ - 365) AS recent
      FROM gold_fact_sales WHERE customer_key IS NOT NULL GROUP BY 1)
SELECT c.customer_key, c.customer_number, a.last_order_date
FROM gold_dim_customers c LEFT JOIN a ON a.customer_key = c.customer_key
WHERE NOT coalesce(a.recent, FALSE)""")


def customer_segments(fact: DataFrame, dim_customers: DataFrame, as_of: _dt.datetime,
                      loyal_months: int = 12, high_spend: int = 5000) -> DataFrame:
    """Customers who bought, grouped by history and spending: 'VIP' (at least ``loyal_months`` of
    ordering and more than ``high_spend`` revenue), 'Regular' (long history, lower spending) and
    'New' (shorter history or no dated order), with customer count and revenue per segment.
    """
    summary = customer_order_summary(fact, dim_customers, as_of)
    loyal = F.coalesce(F.col("lifespan_months") >= loyal_months, F.lit(False))
    segment = (F.when(loyal & (F.col("total_sales") > high_spend), F.lit("VIP"))
               .when(loyal, F.lit("Regular")).otherwise(F.lit("New")))
    return (summary.groupBy(segment.alias("segment"))
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("total_sales").cast("long").alias("total_sales")))


CUSTOMER_SEGMENTS_SQL = _with_gold("""
a AS (SELECT customer_key, CAST(sum(coalesce(sales_amount, 0)) AS BIGINT) AS total_sales,
        (year(max(order_date)) - year(min(order_date))) * 12 + month(max(order_date)) - month(min(order_date)) AS lifespan
      FROM gold_fact_sales WHERE customer_key IS NOT NULL GROUP BY 1)
SELECT CASE WHEN coalesce(lifespan >= 12, FALSE) AND total_sales > 5000 THEN 'VIP'
            WHEN coalesce(lifespan >= 12, FALSE) THEN 'Regular' ELSE 'New' END AS segment,
  count(*) AS customers, CAST(sum(total_sales) AS BIGINT) AS total_sales
FROM a GROUP BY 1""")


# Upper bounds of the cost bands, in currency units; costs at or above the last bound form the top band.
COST_BANDS = [100, 500, 1000]


def product_cost_ranges(dim_products: DataFrame, bounds: list[int] = COST_BANDS) -> DataFrame:
    """Current products counted per category and cost band, to review the catalogue's prices.

    Bands are labelled 'below 100', '100-500', '500-1000' and '1000 and above' for the default
    bounds; a NULL cost is its own band.
    """
    cost = F.col("cost")
    band = F.when(cost.isNull(), F.lit(None).cast("string"))
    low = None
    for high in bounds:
        label = f"below {high}" if low is None else f"{low}-{high}"
        band = band.when(cost < high, F.lit(label))
        low = high
    band = band.otherwise(F.lit(f"{low} and above"))
    return (dim_products.groupBy("category", band.alias("cost_band"))
            .agg(F.count(F.lit(1)).alias("products"), F.avg("cost").alias("avg_cost")))


PRODUCT_COST_RANGES_SQL = _with_gold("""
r AS (SELECT category,
        CASE WHEN cost IS NULL THEN NULL WHEN cost < 100 THEN 'below 100' WHEN cost < 500 THEN '100-500'
             WHEN cost < 1000 THEN '500-1000' ELSE '1000 and above' END AS cost_band,
        count(*) AS products, avg(cost) AS avg_cost
      FROM gold_dim_products GROUP BY 1, 2)
SELECT * FROM r""")
