"""Looking up the value that was valid at a row's time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def periods_of(versions: DataFrame, preference: list[str]) -> DataFrame:
    """``(key, day, best)``: from ``day`` on, ``best`` is the preferred version of ``key``, until its next row.

    ``versions`` has ``key``, ``first_day``, ``last_day`` (both included; NULL is open) and the columns of
    ``preference``, the greatest of which wins, NULL lowest. ``best`` is a struct of these, or NULL where no version is
    valid. Versions without key or first day are never valid.
    """
    valid = versions.where(F.col("key").isNotNull() & (F.col("first_day") <= F.coalesce("last_day", "first_day")))
    edges = valid.select(F.col("key").alias("_key"), F.explode(F.array("first_day", F.date_add("last_day", 1))).alias("day")).where("day IS NOT NULL").distinct()
    during = (F.col("_key") == F.col("key")) & (F.col("first_day") <= F.col("day")) & (F.col("last_day").isNull() | (F.col("day") <= F.col("last_day")))
    held = edges.join(valid, during, "left")
    best = F.max(F.when(F.col("key").isNotNull(), F.struct(*preference)))
    return held.groupBy(F.col("_key").alias("key"), "day").agg(best.alias("best"))


def as_of(rows: DataFrame, key: Column, day: Column, periods: DataFrame, name: str) -> DataFrame:
    """``rows`` with ``name``: the ``best`` of the latest period of their key that began on or before their day.

    Rows and periods are sorted together and each row takes the last period before it, so every row stays
    one row and meets one period, however many its key has. A row without key or day gets NULL. One task holds the
    rows of a key: aggregate them by key and day first where a key may have very many.
    """
    struct = F.struct(*[F.col(c) for c in rows.columns])
    left = rows.select(key.alias("_key"), day.alias("_day"), F.lit(1).alias("_side"), struct.alias("_row"))
    right = periods.select(F.col("key").alias("_key"), F.col("day").alias("_day"), F.lit(0).alias("_side"), F.struct("best").alias("_period"))
    earlier = Window.partitionBy("_key").orderBy("_day", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = left.unionByName(right, allowMissingColumns=True)
    found = merged.select("_side", "_row", F.last("_period", ignorenulls=True).over(earlier)["best"].alias(name))
    return found.where("_side = 1").select("_row.*", name)
