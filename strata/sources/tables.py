"""Reading the source tables of a load: one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..schemas import BRONZE


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """A source table read with ``schema`` (by default its bronze schema when it has one).

    Giving the schema spares a job that would read file footers to infer it.
    """
    schema = schema or BRONZE.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(source_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when the input has splits for less than half of its cores.

    A large source delivered as one unsplittable file (a single Parquet row group) would otherwise
    be processed by one task until the first shuffle. Spark chooses the number of parts by their size, so
    none grows with the table. Inputs that already arrive in many splits are left as they are, because moving all
    rows costs more than a few idle cores.
    """
    if 2 * df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism:
        return df.hint("rebalance")
    return df


# Tables whose row counts grow with the business; the others are small lookups.
LARGE_TABLES = ("crm_sales_details",)


def read_bronze(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All six bronze tables of a source folder, the large ones spread over all cores."""
    tables = {name: read_table(spark, source_dir, name) for name in BRONZE}
    return {name: spread(df) if name in LARGE_TABLES else df for name, df in tables.items()}
