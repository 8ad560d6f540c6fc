"""Reading delivered CSV extract files directly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv_extract(spark: SparkSession, path: str, schema: StructType, mode: str = "FAILFAST",
                     name: str | None = None) -> DataFrame:
    """Read CSV extracts by position into a fixed schema.

    ``path`` is a file or folder; with the pattern ``name``, all files named so at any depth below it.

    One header line per file is skipped, no schema is inferred (no extra pass over the data),
    spaces are kept, quotes are plain text and empty fields are NULL. ``FAILFAST`` stops at the
    first value that does not convert; ``PERMISSIVE`` or ``DROPMALFORMED`` suit tolerant loads.
    """
    reader = spark.read.schema(schema)
    if name:
        reader = reader.option("recursiveFileLookup", True).option("pathGlobFilter", name)
    return (reader
            .option("header", True)
            .option("quote", "\u0000")
            .option("escape", "\u0000")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", "yyyy-MM-dd")
            .option("mode", mode)
            .csv(path))
