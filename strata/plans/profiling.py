"""Profiles of source columns, read before cleaning rules are written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType

from ..schemas import BRONZE, TABLE_ORDER


def _values(df: DataFrame, first: int) -> DataFrame:
    """One row per value of every column, numbered from ``first``: its text, and a number that puts values of other types in order."""
    entries = []
    for number, field in enumerate(df.schema.fields, first):
        value = F.col(field.name)
        if isinstance(field.dataType, StringType):
            rank = F.lit(0)
        elif isinstance(field.dataType, (DateType, TimestampNTZType)):
            rank = F.unix_date(value.cast("date"))  # within a day, times are in order as text
        else:
            rank = value
        entries.append(F.struct(F.lit(number).alias("column"), rank.cast("long").alias("rank"), value.cast("string").alias("value")))
    return df.select(F.inline(F.array(*entries)))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each column of ``tables``: rows, missing, blank, padded and distinct values, smallest and largest.

    All tables are read once. Equal values are counted together before the shuffle, so a frequent value costs
    one row per task, and everything else follows from the distinct values. They carry only the number of their column,
    since tasks hold many of them; names come last. A space is U+0020 only. A table without rows still has a row for each column.
    """
    names, parts = [], []
    for table, df in tables.items():
        parts.append(_values(df, len(names)))
        names += [(len(names) + k, table, k + 1, f.name, f.dataType.simpleString()) for k, f in enumerate(df.schema.fields)]
    counted = reduce(DataFrame.unionByName, parts).groupBy("column", "rank", "value").agg(F.count(F.lit(1)).alias("n"))
    value, n = F.col("value"), F.col("n")
    total = lambda condition: F.sum(F.when(condition, n).otherwise(0))
    entry = F.when(value.isNotNull(), F.struct("rank", "value"))
    profile = counted.groupBy("column").agg(  # only text can be blank or padded
        F.sum("n").alias("row_count"), total(value.isNull()).alias("null_count"), total(F.trim(value) == "").alias("blank_count"),
        total(F.trim(value) != value).alias("padded_count"), F.count("value").alias("distinct_count"),
        F.min(entry)["value"].alias("_min"), F.max(entry)["value"].alias("_max"))
    spark = next(iter(tables.values())).sparkSession
    named = spark.createDataFrame(names, "column int, table_name string, ordinal int, column_name string, type string").join(profile, "column", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    shown = lambda c: F.when(F.col("type") == "timestamp_ntz", F.substring_index(c, ".", 1)).otherwise(F.col(c))
    return named.select("table_name", "ordinal", "column_name", count("row_count"), count("null_count"), count("blank_count"), count("padded_count"),
                        count("distinct_count"), shown("_min").alias("min_value"), shown("_max").alias("max_value"))


# A DuckDB statement of the same result, used by the tests.
def _profile_sql() -> str:
    parts = []
    for table in TABLE_ORDER:
        for ordinal, field in enumerate(BRONZE[table].fields, 1):
            c = field.name
            text = isinstance(field.dataType, StringType)
            shown = (lambda v: f"strftime({v}, '%Y-%m-%d %H:%M:%S')") if isinstance(field.dataType, TimestampNTZType) else (lambda v: f"CAST({v} AS VARCHAR)")
            blank, padded = (f"count(*) FILTER (trim({c}, ' ') = '')", f"count(*) FILTER (trim({c}, ' ') <> {c})") if text else ("0", "0")
            parts.append(f"SELECT '{table}' AS table_name, {ordinal} AS ordinal, '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
                         f"{blank} AS blank_count, {padded} AS padded_count, count(DISTINCT {c}) AS distinct_count, "
                         f"{shown(f'min({c})')} AS min_value, {shown(f'max({c})')} AS max_value FROM {table}")
    return " UNION ALL ".join(parts)


PROFILE_SOURCE_COLUMNS_SQL = _profile_sql()
