"""How likely customers are to order again soon, learned from how similar customers went on before."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD = 90  # days
LEARNED_FROM = 4  # earlier periods that a period's estimates rest on
RECENT = 180  # days since the last order that tell active customers from others
PRIOR = 20  # customers at the overall rate that every kind of customer starts with


def _standings(sales: DataFrame, starts: list[_dt.date]) -> DataFrame:
    """One row per customer and period start with a line before it: the customer's kind then, and whether they bought in the period.

    A kind is the number of days with orders on a doubling scale in half steps, and whether the last one is recent. So there are
    at most some hundred kinds, however many customers.
    """
    days = sales.where("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL").select("sls_cust_id", "sls_order_dt").distinct()
    day = F.col("sls_order_dt")
    standings = []
    for k, start in enumerate(starts):
        before = day < F.lit(start)
        within = ~before & (day < F.lit(start + _dt.timedelta(PERIOD)))
        standings.append(F.struct(F.lit(k).alias("period"), F.count(F.when(before, 1)).alias("days"),
                                  F.max(F.when(before, day)).alias("last"), F.coalesce(F.bool_or(within), F.lit(False)).alias("bought"),
                                  F.lit(start).alias("period_start")))
    rows = days.groupBy(F.col("sls_cust_id").alias("cst_id")).agg(F.array(*standings).alias("s")).select("cst_id", F.inline("s")).where("days > 0")
    kind = F.floor(2 * F.log2("days")) * 2 + (F.date_diff("period_start", "last") <= RECENT).cast("long")
    return rows.select("cst_id", "period", "period_start", "bought", kind.alias("kind"))


def repeat_purchase_forecast(sales: DataFrame, day: _dt.date) -> DataFrame:
    """``(cst_id, period_start, bought, probability)`` for the 90 days up to ``day`` and the 90 days from it.

    ``sales`` are cleaned sales lines. A row stands for each customer with a line before the period. Its probability is the share
    of customers of the same kind who bought in the four periods before, so it uses no later line. ``bought`` is NULL for
    the period from ``day`` on. Repeated lines change nothing.
    """
    starts = [day - _dt.timedelta(PERIOD * k) for k in range(LEARNED_FROM + 2)]
    standings = _standings(sales, starts)
    seen = standings.where("period > 0").groupBy("period", "kind").agg(F.count(F.lit(1)).alias("n"), F.count_if("bought").alias("b"))
    # Each period teaches those of the two forecast periods that follow within reach.
    follows = F.explode(F.filter(F.array(F.lit(0), F.lit(1)), lambda p: (p < F.col("period")) & (p >= F.col("period") - LEARNED_FROM)))
    learned = seen.select(follows.alias("_period"), "kind", "n", "b").groupBy("_period", F.col("kind").alias("_kind")).agg(F.sum("n").alias("n"), F.sum("b").alias("b"))
    overall = learned.groupBy(F.col("_period").alias("_for")).agg(((F.sum("b") + 1) / (F.sum("n") + 2)).alias("rate"))
    wanted = standings.where("period < 2")
    rate = F.coalesce("rate", F.lit(0.5))
    probability = (F.coalesce("b", F.lit(0)) + PRIOR * rate) / (F.coalesce("n", F.lit(0)) + PRIOR)
    return (wanted.join(F.broadcast(learned), (F.col("period") == F.col("_period")) & (F.col("kind") == F.col("_kind")), "left")
            .join(F.broadcast(overall), F.col("period") == F.col("_for"), "left")
            .select("cst_id", "period_start", F.when(F.col("period") > 0, F.col("bought")).alias("bought"), probability.alias("probability")))
