"""Continuous ingest of landed sales extract lines into a bronze table.

Every line is parsed on its own (line 1 of a file is its header, whenever it arrives), so the
stream needs no state: each micro-batch parses its lines and writes the valid rows and the
rejected lines as partition ``batch_id`` of two tables. The stream's checkpoint records which
landed files were read, and a replayed batch overwrites its own partition, so after any number of
stops and restarts each valid line is stored exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ..schemas import BRONZE, SOURCE_FILES
from ..sources.landing import parse_lines
from .common import LANDED_LINES, read_or_empty, read_stream, run_available, write_batch_partition

TABLE = "crm_sales_details"


def output_schema() -> StructType:
    base = [StructField("file_name", LANDED_LINES["file_name"].dataType, True),
            StructField("line_no", LANDED_LINES["line_no"].dataType, True)]
    return StructType(base + list(BRONZE[TABLE].fields))


def paths(root: str) -> tuple[str, str, str]:
    base = root.rstrip("/")
    return (f"{base}/bronze/{TABLE}_stream", f"{base}/bronze/{TABLE}_stream_rejects",
            f"{base}/_streams/{TABLE}_ingest")


def start(spark: SparkSession, source_dir: str, file_glob: str | None, root: str, max_files: int | None = None):
    """The ingest stream's writer, ready to start with a trigger and checkpoint."""
    rows_path, rejects_path, _ = paths(root)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rows, rejects = parse_lines(batch, SOURCE_FILES[TABLE], BRONZE[TABLE])
            write_batch_partition(rows, rows_path, batch_id)
            write_batch_partition(rejects, rejects_path, batch_id)
        finally:
            batch.unpersist()

    lines = read_stream(spark, source_dir, LANDED_LINES, file_glob, max_files)
    return lines.writeStream.foreachBatch(write)


def stored(spark: SparkSession, root: str) -> DataFrame:
    """Rows ingested so far: file name, line number and the nine sales columns."""
    rows_path, _, _ = paths(root)
    cols = [f.name for f in output_schema().fields]
    return read_or_empty(spark, rows_path, output_schema()).select(*cols)


def run(spark: SparkSession, source_dir: str, file_glob: str | None, root: str, max_files: int | None = None) -> DataFrame:
    """Ingest every landed line available now (resuming from the checkpoint) and return the table."""
    _, _, checkpoint = paths(root)
    run_available(start(spark, source_dir, file_glob, root, max_files), checkpoint)
    return stored(spark, root)
