"""Surrogate keys of customers that stay the same from load to load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import add_row_number
from ..schemas import BRONZE
from ..session import finished_builds, new_build
from ..sources.landing import landed_rows_sql

KEYS = "cst_id long, customer_key long, first_source string"


def first_sources(customers: DataFrame, landed: DataFrame) -> DataFrame:
    """``(cst_id, first_source)``: 'table' for stored customers, else the first file by name that holds the id."""
    rows = customers.select("cst_id", F.lit(None).cast("string").alias("file_name")).unionByName(landed.select("cst_id", "file_name"))
    found = rows.where("cst_id IS NOT NULL").groupBy("cst_id").agg(F.count(F.when(F.col("file_name").isNull(), 1)).alias("stored"), F.min("file_name").alias("file"))
    return found.select("cst_id", F.when(F.col("stored") > 0, "table").otherwise(F.col("file")).alias("first_source"))


def assign_customer_keys(folder: str, customers: DataFrame, landed: DataFrame) -> DataFrame:
    """Give every new customer id the next free key and return all keys: ``(cst_id, customer_key, first_source)``.

    ``folder`` holds the keys given so far; each call adds those of ids it doesn't know, or writes nothing. ``landed`` has ``cst_id``
    and ``file_name``. New ids are numbered in the order of their first sources: stored customers, then files by name, by id
    within each. A stopped call leaves no keys behind. Two calls at once could give a key twice; run one at a time.
    """
    spark = customers.sparkSession
    given = finished_builds(spark, folder)
    known = spark.read.schema(KEYS).parquet(*given) if given else spark.createDataFrame([], KEYS)
    new = first_sources(customers, landed).join(known.select(F.col("cst_id").alias("_known")), F.col("cst_id") == F.col("_known"), "left_anti")
    last = known.agg(F.coalesce(F.max("customer_key"), F.lit(0))).first()[0]
    order = [(F.col("first_source") != "table").asc(), F.col("first_source").asc(), F.col("cst_id").asc()]
    numbered = add_row_number(new, order, "number")
    if not numbered.isEmpty():
        build = new_build(folder)
        numbered.select("cst_id", (F.col("number") + last).alias("customer_key"), "first_source").write.parquet(build)
        given = [*given, build]
    return spark.read.schema(KEYS).parquet(*given) if given else known


# DuckDB statement of the keys after a first run, used by the tests.
PERSISTENT_CUSTOMER_KEYS_SQL = f"""
SELECT cst_id, CAST(row_number() OVER (ORDER BY coalesce(source, ''), cst_id) AS BIGINT) AS customer_key, coalesce(source, 'table') AS first_source
FROM (SELECT cst_id, CASE WHEN count(*) FILTER (file_name IS NULL) = 0 THEN min(file_name) END AS source
      FROM (SELECT cst_id, NULL AS file_name FROM crm_cust_info
            UNION ALL SELECT cst_id, file_name FROM ({landed_rows_sql("cust_info.csv", BRONZE["crm_cust_info"])}) l) r
      WHERE cst_id IS NOT NULL GROUP BY 1) f"""
