"""Picking a bounded sample of documents by their ids, before any text is read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def picked_ids(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows of ``rows``, stored: those whose ``doc_id`` has the smallest hashes.

    Rows are first thinned out to little more than ``size`` by a limit on the hash that follows from their number, so what the tasks
    send to be ordered stays the same however many rows there are. Other columns should be small.
    """
    count = rows.count()
    share = min(1.0, (size + 8 * size ** 0.5 + 20) / max(count, 1))  # a few deviations more than enough
    few = rows.withColumn("_h", F.xxhash64("doc_id")).where(F.col("_h") <= int(-2 ** 63 + share * (2 ** 64 - 2 ** 11)))
    return materialize(few.orderBy("_h", "doc_id").limit(size).drop("_h"))


def with_texts(picked: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``picked`` with the ``text`` of ``docs``, which are read once and not shuffled."""
    return docs.select(F.col("doc_id").alias("_id"), "text").join(F.broadcast(picked), F.col("_id") == F.col("doc_id")).drop("_id")
