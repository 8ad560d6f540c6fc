"""Shared pieces of the streaming jobs: the landed-lines source and idempotent batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..session import path_exists

LANDED_LINES = StructType([StructField("file_name", StringType(), True),
                           StructField("line_no", LongType(), True),
                           StructField("line", StringType(), True)])


def table_stream_path(source_dir: str, name: str) -> str:
    """A pattern for a source table, which a stream can read as one file or as a folder of parts.

    Streams take folders and patterns but no single file, so the last letter is written as a set.
    """
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (those matching ``file_glob``) read as a stream.

    Each new file is picked up once; the stream's checkpoint remembers which were read.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows as partition ``batch_id`` of ``path``, replacing only it.

    A batch that is replayed after a failure rewrites the same partition, so every batch lands
    exactly once however often it runs.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows stored at ``path``, or no rows when nothing has been written there yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available now, then wait for it to finish."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
