"""Operators that need a total order over a whole table.

A window with an ORDER BY but no PARTITION BY sends every row to one task. These operators sort
with a range-partitioned shuffle instead, materialize the sorted rows once, and derive positions
from per-partition row counts, a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

_ROW_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def _sorted_with_ids(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows in global ``order`` with ``_rid`` increasing along it, materialized.

    The range bounds of the sort are sampled, so the sorted rows are checkpointed before any
    position is derived from them: every later step then sees the same partitions.
    """
    ordered = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    return materialize(ordered)


def add_row_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number all rows 1..N in ``order`` (a distributed ``row_number() OVER (ORDER BY ...)``).

    ``order`` should make the order total (end with every column) for stable numbers.
    """
    tagged = _sorted_with_ids(df, order)
    parts = (tagged.select((F.shiftright(F.col("_rid"), _ROW_BITS)).alias("_pid"), "_rid")
             .groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")))
    # One row per partition: the running count before each partition is its offset.
    offsets = parts.select(
        "_pid", "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), (F.shiftright(F.col("_rid"), _ROW_BITS)) == offsets["_pid"])
    key = F.coalesce(F.col("_offset"), F.lit(0)) + (F.col("_rid") - F.col("_first")) + F.lit(1)
    return numbered.select(key.cast("long").alias(name), *[F.col(c) for c in df.columns])


def add_running_total(df: DataFrame, order: list[Column], value: Column, rank: str, total: str) -> DataFrame:
    """Add ``rank`` (1..N) and ``total``, the sum of ``value`` over all rows up to this one in ``order``.

    Each partition of the sorted table sums its own rows; what the partitions before it hold comes from a table with a
    row for each partition. ``order`` should make the order total, and ``value`` must be a number without NULLs.
    """
    tagged = _sorted_with_ids(df.withColumn("_v", value), order).withColumn("_pid", F.shiftright(F.col("_rid"), _ROW_BITS))
    parts = tagged.groupBy(F.col("_pid").alias("_part")).agg(F.count(F.lit(1)).alias("_n"), F.sum("_v").alias("_s"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows"),
                           F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_sum"))
    here = Window.partitionBy("_pid").orderBy("_rid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = tagged.select("*", F.row_number().over(here).alias("_n"), F.sum("_v").over(here).alias("_s"))
    return (summed.join(F.broadcast(offsets), F.col("_pid") == F.col("_part"))
            .select(*df.columns, (F.col("_rows") + F.col("_n")).alias(rank), (F.col("_sum") + F.col("_s")).alias(total)))


def next_in_group(df: DataFrame, group: Column, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same group in ``order`` (a ``lead``).

    Equivalent to ``lead(value) OVER (PARTITION BY group ORDER BY order)``, where NULL groups form
    one group. The table is range-sorted on (group, order), so one large group is spread over many
    partitions instead of landing in one task; a row whose successor sits in a later partition
    reads it from a one-row-per-partition table of first rows.
    """
    with_keys = df.withColumn("_g", group).withColumn("_v", value)
    tagged = _sorted_with_ids(with_keys, [F.col("_g").asc_nulls_first()] + order)
    tagged = tagged.withColumn("_pid", F.shiftright(F.col("_rid"), _ROW_BITS))

    within = Window.partitionBy("_pid").orderBy("_rid")
    inner = tagged.select("*", F.lead(F.struct(F.col("_g").alias("g"), F.col("_v").alias("v"))).over(within).alias("_next"))

    firsts = tagged.groupBy("_pid").agg(
        F.min_by(F.struct(F.col("_g").alias("g"), F.col("_v").alias("v")), F.col("_rid")).alias("_first"))
    # For each partition, the first row of the next non-empty partition (one row per partition).
    following = firsts.select("_pid", F.lead("_first").over(Window.orderBy("_pid")).alias("_boundary"))
    joined = inner.join(F.broadcast(following), "_pid", "left")
    nxt = F.coalesce(F.col("_next"), F.col("_boundary"))
    result = F.when(nxt.isNotNull() & nxt["g"].eqNullSafe(F.col("_g")), nxt["v"])
    return joined.select(*[F.col(c) for c in df.columns], result.alias(name))
