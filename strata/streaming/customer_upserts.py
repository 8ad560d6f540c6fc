"""Continuous upsert of delivered customer records into a customer table keyed by ``cst_id``.

The table starts from the stored customers. Each micro-batch adds its records as a partition of
its own, and a read picks the newest record per id among the first customers and all batches (the same precedence as the
batch merge, so a late but older record never wins). A replayed batch rewrites only its own
partition, so a stop at any point loses and doubles nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.customers import (CUSTOMER_COLUMNS, landed_candidates, newest_candidates,
                               table_candidates, with_source)
from ..schemas import BRONZE, SOURCE_FILES
from ..session import new_build, newest_build
from ..sources.landing import parse_lines
from .common import LANDED_LINES, read_or_empty, read_stream, run_available, write_batch_partition

STORED_COLUMNS = CUSTOMER_COLUMNS + ["file_name", "line_no"]


def paths(root: str) -> tuple[str, str, str, str]:
    """Folders of the first customers, the arrived records, the rejected lines and the checkpoint."""
    base = root.rstrip("/")
    return (f"{base}/bronze/crm_cust_info_seed", f"{base}/bronze/crm_cust_info_arrived",
            f"{base}/bronze/cust_info_stream_rejects", f"{base}/_streams/cust_info_upserts")


def seed(spark: SparkSession, customers: DataFrame, root: str) -> None:
    """Store the first customers unless a finished copy exists."""
    first = paths(root)[0]
    if newest_build(spark, first) is None:
        newest_candidates(table_candidates(customers)).select(*STORED_COLUMNS).write.parquet(new_build(first))


def start(spark: SparkSession, source_dir: str, file_glob: str | None, root: str, max_files: int | None = None):
    """The upsert stream's writer, ready to start with a trigger and checkpoint."""
    _, arrived, rejects_path, _ = paths(root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        parsed, rejects = parse_lines(batch, SOURCE_FILES["crm_cust_info"], BRONZE["crm_cust_info"])
        write_batch_partition(rejects, rejects_path, batch_id)
        write_batch_partition(landed_candidates(parsed).select(*STORED_COLUMNS), arrived, batch_id)

    lines = read_stream(spark, source_dir, LANDED_LINES, file_glob, max_files)
    return lines.writeStream.foreachBatch(upsert)


def stored(spark: SparkSession, root: str) -> DataFrame:
    """The customer table: one row per ``cst_id`` with its ``source``."""
    first, arrived, _, _ = paths(root)
    known = spark.read.parquet(newest_build(spark, first))
    records = read_or_empty(spark, arrived, known.schema).select(*STORED_COLUMNS)
    return with_source(newest_candidates(known.select(*STORED_COLUMNS).unionByName(records)))


def run(spark: SparkSession, customers: DataFrame, source_dir: str, file_glob: str | None, root: str,
        max_files: int | None = None) -> DataFrame:
    """Seed the table if needed, apply every landed record available now, return the table."""
    seed(spark, customers, root)
    run_available(start(spark, source_dir, file_glob, root, max_files), paths(root)[3])
    return stored(spark, root)
