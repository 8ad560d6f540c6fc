"""Planning reports: open orders by day, stocking classes of products and forecasts of their demand."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import match_key
from ..operators.joins import left_join
from ..operators.ordering import add_running_total
from ..session import materialize
from .gold import GOLD_CTES
from .silver import SILVER_CTES


def order_backlog_by_day(sales: DataFrame) -> DataFrame:
    """Lines and revenue ordered but not shipped at the end of each day on which a line was ordered or shipped.

    ``sales`` is the silver table. Lines need both dates, in this order. Each line opens on one day and closes on another, and the
    running sum of both, a row for each day, is what is open; no line is repeated for the days in between.
    """
    amount, one, none = F.coalesce("sls_sales", F.lit(0)).cast("long"), F.lit(1), F.lit(0)
    events = F.array(F.struct(F.col("sls_order_dt").alias("day"), one.alias("ordered"), none.alias("shipped"), amount.alias("amount")),
                     F.struct(F.col("sls_ship_dt").alias("day"), none.alias("ordered"), one.alias("shipped"), (-amount).alias("amount")))
    daily = (sales.where("sls_order_dt <= sls_ship_dt").select(F.inline(events)).groupBy("day")
             .agg(F.sum("ordered").alias("ordered_lines"), F.sum("shipped").alias("shipped_lines"), F.sum("amount").alias("amount")))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # over a row for each day
    return daily.select("day", "ordered_lines", "shipped_lines", F.sum(F.col("ordered_lines") - F.col("shipped_lines")).over(so_far).alias("open_lines"),
                        F.sum("amount").over(so_far).alias("open_sales"))


def product_abc_classes(fact: DataFrame, products: DataFrame, a_share: int = 80, b_share: int = 95) -> DataFrame:
    """All current products by revenue, with their running share and class.

    Products are 'A' while those ranked before them hold less than ``a_share`` percent of all revenue, then 'B' below
    ``b_share`` percent, then 'C'. Products that never sold have revenue 0 and come last. Equal revenues rank by key. Without
    positive revenue overall, share and class are NULL.
    """
    sold = (fact.where("product_key IS NOT NULL").groupBy(F.col("product_key").alias("_key"))
            .agg(F.sum(F.coalesce("sales_amount", F.lit(0))).alias("_sales")))
    sales = left_join(products.select("product_key", "product_name"), sold, F.col("product_key"), F.col("_key"))
    sales = materialize(sales.select("product_key", "product_name", F.coalesce("_sales", F.lit(0)).cast("long").alias("total_sales")))
    all_sales = sales.agg(F.coalesce(F.sum("total_sales"), F.lit(0))).first()[0]
    exact = F.col("total_sales").cast("decimal(28,0)")
    ranked = add_running_total(sales, [F.desc("total_sales"), F.asc("product_key")], exact, "sales_rank", "_reached")
    before, positive, total = 100 * (F.col("_reached") - exact), F.lit(all_sales > 0), F.lit(all_sales).cast("decimal(20,0)")
    share = 100 * F.col("_reached").cast("double") / F.lit(float(all_sales or 1))
    label = F.when(before < a_share * total, "A").when(before < b_share * total, "B").otherwise("C")
    return ranked.select("product_key", "product_name", "total_sales", F.col("sales_rank").cast("long").alias("sales_rank"),
                         F.when(positive, share).alias("cumulative_pct"), F.when(positive, label).alias("abc_class"))


HISTORY = 36  # months before the current one that forecasts look at
TESTED = 6  # months of the backtest, and of each choice of a method
AHEAD = 3  # months forecast


def _methods(units: Column, origin: int, back: int) -> dict[str, Column]:
    """Forecasts of the month ``back`` months before the current one from months before ``origin``.

    ``units`` holds the units of each past month, the latest first. Negative ``back`` is in the future.
    """
    def recent(months: int) -> Column:
        return F.slice(units, origin + 1, months)

    def median(months: int) -> Column:
        ordered = F.array_sort(recent(months))
        return (F.get(ordered, F.lit(months // 2 - 1)) + F.get(ordered, F.lit(months // 2))) / 2

    total = F.aggregate(recent(12), F.lit(0).cast("long"), lambda a, b: a + b)
    same_month = F.get(units, F.lit(back + 11))
    return {"same month a year before": same_month.cast("double"), "median of a year": median(12), "median of two years": median(24),
            "mean of a year": total / 12, "mean of year and same month": (total / 12 + same_month) / 2}


def forecast_product_demand(sales: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Each product's monthly units: a backtest over the last six months and a forecast of the next three.

    ``sales`` is the silver table; months without lines have 0 units. Several simple methods compete: the one
    with the least absolute error over all products, in the six months before the first month to forecast, makes the forecasts.
    So no forecast depends on lines dated in its own month or later. A product needs a line before the month of ``as_of``.
    """
    now = as_of.year * 12 + as_of.month - 1
    age = F.lit(now) - (F.year("sls_order_dt") * 12 + F.month("sls_order_dt") - 1)
    monthly = (sales.where("sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL").where(age > 0)
               .groupBy(match_key("sls_prd_key").alias("product_number"), age.alias("age"))
               .agg(F.sum(F.coalesce("sls_quantity", F.lit(0))).cast("long").alias("units")))
    history = [F.coalesce(F.sum(F.when(F.col("age") == k, F.col("units"))), F.lit(0)) for k in range(1, HISTORY + 1)]
    series = materialize(monthly.groupBy("product_number").agg(F.array(*history).alias("units")))
    units = F.col("units")

    def best_method(origin: int) -> str:
        errors = {}
        for back in range(origin + TESTED, origin, -1):
            for name, value in _methods(units, origin + TESTED, back).items():
                error = F.abs(F.greatest(value, F.lit(0.0)) - F.get(units, F.lit(back - 1)))
                errors[name] = errors[name] + error if name in errors else error
        sums = series.agg(*[F.coalesce(F.sum(e), F.lit(0.0)).alias(n) for n, e in errors.items()]).first()
        return min(errors, key=lambda name: sums[name])

    past, future = best_method(TESTED), best_method(0)
    first = as_of.date().replace(day=1)
    rows = []
    for back in range(TESTED, -AHEAD, -1):
        value = _methods(units, TESTED, back)[past] if back > 0 else _methods(units, 0, back)[future]
        actual = F.get(units, F.lit(back - 1)) if back > 0 else F.lit(None).cast("long")
        rows.append(F.struct(F.add_months(F.lit(first), -back).alias("month"), actual.alias("actual_units"), F.greatest(value, F.lit(0.0)).alias("forecast_units")))
    return series.select("product_number", F.inline(F.array(*rows)))


# DuckDB statements of the same results over the bronze tables, used by the tests.
ORDER_BACKLOG_BY_DAY_SQL = "WITH " + SILVER_CTES + """,
lines AS (SELECT sls_order_dt AS o, sls_ship_dt AS s, coalesce(sls_sales, 0) AS amount FROM silver_crm_sales_details WHERE sls_order_dt <= sls_ship_dt),
days AS (SELECT o AS day FROM lines UNION SELECT s FROM lines)
SELECT day, (SELECT count(*) FROM lines WHERE o = day) AS ordered_lines, (SELECT count(*) FROM lines WHERE s = day) AS shipped_lines,
  (SELECT count(*) FROM lines WHERE o <= day AND s > day) AS open_lines,
  CAST((SELECT coalesce(sum(amount), 0) FROM lines WHERE o <= day AND s > day) AS BIGINT) AS open_sales
FROM days"""

PRODUCT_ABC_CLASSES_SQL = "WITH " + GOLD_CTES + """,
sold AS (
  SELECT p.product_key, p.product_name, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales
  FROM gold_dim_products p LEFT JOIN gold_fact_sales f ON f.product_key = p.product_key GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER w AS sales_rank, sum(total_sales) OVER w AS reached, sum(total_sales) OVER () AS everything
  FROM sold WINDOW w AS (ORDER BY total_sales DESC, product_key ROWS UNBOUNDED PRECEDING))
SELECT product_key, product_name, total_sales, sales_rank,
  CASE WHEN everything > 0 THEN 100 * CAST(reached AS DOUBLE) / everything END AS cumulative_pct,
  CASE WHEN everything > 0 THEN CASE WHEN 100 * (reached - total_sales) < 80 * everything THEN 'A'
    WHEN 100 * (reached - total_sales) < 95 * everything THEN 'B' ELSE 'C' END END AS abc_class
FROM ranked"""
