"""Left joins whose rows without a key, or with a very frequent one, stay spread over the cluster.

Spark picks the kind of join, and adaptive execution broadcasts a side that turns out small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LK, _RK, _LS, _RS = "_join_lk", "_join_rk", "_join_ls", "_join_rs"


SHARE = 1000  # a value is frequent if at least one in so many rows holds it
PARTS = 64  # the rows of a frequent value are dealt out over so many
SMALL = 1_000_000  # a lookup table of at most so many rows goes to every task
ROWS = 500_000  # rows that a task joins to a larger lookup table, about
LEADING = 3  # columns, the first ones of a table, that tell apart the rows of a value; a table's keys come first


def frequent_values(df: DataFrame, *values: Column) -> list[list]:
    """For each of ``values``, what at least one in ``SHARE`` rows of ``df`` holds, found in one pass; never NULL.

    Counts come from a sketch, so a value near the limit may be missing or too many. Use them to spread work only.
    """
    return _count_values(df, *values)[1]


def _count_values(df: DataFrame, *values: Column) -> tuple[int, list[list]]:
    """The number of rows, and the frequent ones of each of ``values``."""
    top = [F.expr(f"approx_top_k(_v{k}, {SHARE}, {10 * SHARE})") for k in range(len(values))]
    found = df.select(*[v.alias(f"_v{k}") for k, v in enumerate(values)]).agg(F.count(F.lit(1)), *top).first()
    return found[0], [[item for item, count in items or [] if item is not None and count * SHARE >= found[0]] for items in found[1:]]


def lookup_join(left: DataFrame, lookup: DataFrame, left_key: Column, lookup_key: Column) -> DataFrame:
    """``left_join`` of a large ``left`` to a stored lookup table, whose rows are counted first.

    With a small ``lookup``, the rows of ``left`` stay where they are. Otherwise they are dealt out by key in parts of about
    ``ROWS``, so that a task takes the same memory however large the table is. Either way, only the columns that the caller
    goes on to use, the key and the ``LEADING`` ones are read and computed.
    """
    if lookup.count() <= SMALL:
        return left.join(F.broadcast(lookup), left_key == lookup_key, "left")
    rows, (frequent,) = _count_values(left, left_key)
    return left_join(left, lookup.hint("merge"), left_key, lookup_key, frequent, rows // ROWS + 1, left.columns[:LEADING])


def missing_values(df: DataFrame, value: Column, lookup: DataFrame, lookup_key: Column) -> DataFrame:
    """Each ``value`` of ``df`` that is the ``lookup_key`` of no row of the stored ``lookup``, once, as ``_missing``; never NULL.

    With a small ``lookup``, the rows of ``df`` stay where they are. Otherwise each task sends every value it has once.
    """
    values = df.select(value.alias("_missing")).where(F.col("_missing").isNotNull())
    known = lookup.select(lookup_key.alias("_known"))
    if lookup.count() <= SMALL:
        return values.join(F.broadcast(known), F.col("_missing") == F.col("_known"), "left_anti").distinct()
    return values.distinct().join(known, F.col("_missing") == F.col("_known"), "left_anti")


def left_join(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column, frequent: list | None = None,
              parts_of_left: int | None = None, told_by: list[str] | None = None) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON ``left_key = right_key``; a NULL key never matches.

    The two sides must not share column names. Every left row is kept; several matches give
    several rows. Rows with a NULL key would all meet in one partition, so they are dealt out by a
    hash of their columns ``told_by`` (by default all), which a task that runs again repeats. So are those whose key is in
    ``frequent``, over ``PARTS``, each of which gets the right rows of that key. The result is the same whatever both hold.
    ``parts_of_left`` is the number of tasks that join, by default Spark's choice.
    """
    row = F.xxhash64(*[F.col(c) for c in told_by or left.columns])
    spread, parts = F.when(F.col(_LK).isNull(), row), F.array(F.lit(0).cast("long"))
    if frequent:
        spread = spread.when(F.col(_LK).isin(frequent), F.pmod(row, F.lit(PARTS)))
        parts = F.when(F.col(_RK).isin(frequent), F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).otherwise(parts)
    spread = spread.otherwise(F.lit(0))
    lhs = left.withColumn(_LK, left_key).withColumn(_LS, spread)
    if parts_of_left:
        lhs = lhs.repartition(parts_of_left, _LK, _LS)
    rhs = right.withColumn(_RK, right_key).where(F.col(_RK).isNotNull())
    rhs = rhs.withColumn(_RS, F.explode(parts) if frequent else F.lit(0).cast("long"))
    return lhs.join(rhs, (lhs[_LK] == rhs[_RK]) & (lhs[_LS] == rhs[_RS]), "left").drop(_LK, _RK, _LS, _RS)
