"""Reusable data-quality operators: each returns the rows that break a rule, or a value profile.

All of them are scans, filters and aggregations with map-side combine, so they scale with the
table and are not hurt by a key that holds many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import has_leading_space


def duplicate_keys(df: DataFrame, key: str, include_null: bool = True) -> DataFrame:
    """``(key, duplicate_count)`` for keys held by more than one row.

    With ``include_null`` a NULL key is reported whenever any row has it, whatever its count.
    """
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("duplicate_count"))
    keep = F.col("duplicate_count") > 1
    if include_null:
        keep = keep | F.col(key).isNull()
    else:
        keep = keep & F.col(key).isNotNull()
    return counted.where(keep)


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """Distinct combinations of ``columns``, NULL included; strings compare by exact bytes."""
    return df.select(*columns).distinct()


def leading_space_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Rows where any of ``columns`` starts with a space and holds more than spaces."""
    cond = None
    for c in columns:
        flag = F.coalesce(has_leading_space(c), F.lit(False))
        cond = flag if cond is None else cond | flag
    return df.where(cond)


def out_of_range(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows whose ``column`` lies outside ``[low, high]``; NULL passes."""
    c = F.col(column)
    return df.where((c < F.lit(low)) | (c > F.lit(high)))


def out_of_order(df: DataFrame, earlier: str, *later: str) -> DataFrame:
    """Rows where ``earlier`` is after any of ``later``; a comparison with NULL flags nothing."""
    cond = None
    for c in later:
        flag = F.coalesce(F.col(earlier) > F.col(c), F.lit(False))
        cond = flag if cond is None else cond | flag
    return df.where(cond)


def unmatched(df: DataFrame, key: Column, lookup: DataFrame, lookup_key: Column) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals no ``lookup_key``; a NULL key matches nothing.

    Written as a left anti join against the distinct lookup keys.
    """
    keys = lookup.select(lookup_key.alias("_uk")).where(F.col("_uk").isNotNull()).distinct()
    return df.withColumn("_k", key).join(keys, F.col("_k") == F.col("_uk"), "left_anti").drop("_k")


def sorted_report(df: DataFrame, *columns: str) -> DataFrame:
    """A check result presented sorted ascending by ``columns``, NULL first, strings by bytes."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in columns])
