"""Repair of sales amounts and unit prices from each other.

Both rules read the raw values of the same row, so they must be computed in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col


def repaired_sales(sales, quantity, price) -> Column:
    """quantity x |price| when sales is missing, not positive, or disagrees with it; else sales."""
    s, q, p = col(sales), col(quantity), col(price)
    expected = q * F.abs(p)
    bad = s.isNull() | (s <= 0) | (expected.isNotNull() & (s != expected))
    return F.when(bad, expected).otherwise(s)


def repaired_price(sales, quantity, price) -> Column:
    """price when positive; else raw sales divided by quantity, truncated toward zero.

    NULL when quantity is zero or an operand is NULL.
    """
    s, q, p = col(sales), col(quantity), col(price)
    derived = F.try_divide(s, F.nullif(q, F.lit(0)))
    truncated = F.when(derived.isNotNull(), F.when(derived >= 0, F.floor(derived)).otherwise(F.ceil(derived)))
    return F.when(p > 0, p).otherwise(truncated.cast("int"))


def is_consistent_sale(sales, quantity, price) -> Column:
    """True when all three are present and positive and sales = quantity x price."""
    s, q, p = col(sales), col(quantity), col(price)
    ok = (s == q * p) & (s > 0) & (q > 0) & (p > 0)
    return F.coalesce(ok, F.lit(False))
