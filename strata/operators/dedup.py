"""Top-1 per key as an aggregation.

Keeping one row per key by an ordering is written as ``min`` over a struct whose leading fields
are the ordering and whose last field is the row. An aggregate combines map-side before the
shuffle, so a key that holds a large share of all rows costs one partial row per task instead of
one task holding the whole group, which a window partitioned by the key would need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_LONG = 9223372036854775807


def newest_first(date_col) -> Column:
    """Sort field that puts the latest date first and a NULL date last (in ascending order)."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.coalesce(-F.unix_date(c).cast("long"), F.lit(_MAX_LONG))


def greatest_first(value_col) -> Column:
    """Sort field that puts the greatest number first and NULL last."""
    c = F.col(value_col) if isinstance(value_col, str) else value_col
    return F.coalesce(-c.cast("long"), F.lit(_MAX_LONG))


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first in ascending ``order`` (NULLs sort first, strings by bytes).

    ``order`` should end with every column of the row so the result does not depend on input order.
    Rows with a NULL key form one group, as in SQL grouping.
    """
    payload = [c for c in df.columns if c not in keys]
    sort_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    ranked = F.struct(*sort_fields, F.struct(*[F.col(c) for c in payload]).alias("_row"))
    picked = df.groupBy(*keys).agg(F.min(ranked).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick._row.{c}").alias(c) for c in payload]).select(*df.columns)


def latest_per_key(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Each key's newest row: latest ``date_col``, a NULL date losing to any date.

    Ties are broken by the remaining columns in schema order, ascending, NULL first.
    """
    rest = [F.col(c) for c in df.columns if c not in (key, date_col)]
    return first_per_key(df, [key], [newest_first(date_col)] + rest)
