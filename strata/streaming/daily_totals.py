"""Daily sales totals maintained continuously as raw sales lines arrive.

Each arriving row is cleaned by the silver rules and added to a streaming aggregation keyed by
order date. Its state lives in the stream's checkpoint, so rows arriving late, even long after
newer dates, still update their day, and a restart resumes the counts without loss or double
counting. The totals table has one row per day. Every batch writes it as a new build, so results read earlier stay
readable and a stopped write leaves the last finished totals in place.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.silver import crm_sales_details
from ..schemas import BRONZE
from ..session import new_build, newest_build
from .common import read_stream, run_available

SCHEMA = "order_date date, line_count bigint, total_sales bigint, total_quantity bigint"


def paths(root: str) -> tuple[str, str]:
    base = root.rstrip("/")
    return f"{base}/gold/daily_sales_totals", f"{base}/_streams/daily_sales_totals"


def totals(cleaned: DataFrame) -> DataFrame:
    """Per cleaned order date: lines, summed sales and summed units (NULL if all NULL)."""
    return (cleaned.groupBy(F.col("sls_order_dt").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum("sls_sales").cast("long").alias("total_sales"),
                 F.sum("sls_quantity").cast("long").alias("total_quantity")))


def start(spark: SparkSession, source_dir: str, file_glob: str | None, root: str, as_of: _dt.datetime,
          max_files: int | None = None):
    """The totals stream's writer, ready to start with a trigger and checkpoint."""
    table, _ = paths(root)
    raw = read_stream(spark, source_dir, BRONZE["crm_sales_details"], file_glob, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(new_build(table))

    return totals(crm_sales_details(raw, as_of)).writeStream.outputMode("complete").foreachBatch(write)


def stored(spark: SparkSession, root: str) -> DataFrame:
    build = newest_build(spark, paths(root)[0])
    return spark.createDataFrame([], SCHEMA) if build is None else spark.read.schema(SCHEMA).parquet(build)


def run(spark: SparkSession, source_dir: str, file_glob: str | None, root: str, as_of: _dt.datetime,
        max_files: int | None = None) -> DataFrame:
    """Add every sales row available now to the totals (resuming from the checkpoint)."""
    _, checkpoint = paths(root)
    run_available(start(spark, source_dir, file_glob, root, as_of, max_files), checkpoint)
    return stored(spark, root)


def _totals_sql() -> str:
    from ..plans.silver import SILVER_SALES_SQL
    return f"""
SELECT sls_order_dt AS order_date, count(*) AS line_count, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
  CAST(sum(sls_quantity) AS BIGINT) AS total_quantity
FROM ({SILVER_SALES_SQL}) s GROUP BY 1"""


# DuckDB statement of the final totals over the sales table, used by the tests.
DAILY_SALES_TOTALS_SQL = _totals_sql()
