"""Streams: batches in any order and restarts give the same final tables as one batch job."""

import collections
from pyspark.sql import functions as F
from strata.plans.silver import crm_sales_details
from strata.schemas import BRONZE
from strata.sources.landing import parse_lines
from strata.sources.tables import read_table
from strata.streaming import daily_totals, sales_ingest
from strata.streaming.common import table_stream_path

from conftest import AS_OF


def _split(df, folder, name, parts, seed):
    """Write ``df`` as ``parts`` shuffled files, returning writers that add them one at a time."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))

    def add(i):
        shuffled.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/staging/{i}")
        src = shuffled.sparkSession.read.parquet(f"{folder}/staging/{i}")
        src.coalesce(1).write.mode("append").parquet(f"{folder}/incoming")
    return add


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_sales_ingest_survives_restarts(spark, scratch, small_dir):
    lines = read_table(spark, small_dir, "landed_lines")
    folder, root = str(scratch / "ingest_src"), str(scratch / "ingest_wh")
    add = _split(lines, folder, "landed", 3, 1)
    for i in range(3):  # each run stops after the files present; the next run resumes
        add(i)
        got = sales_ingest.run(spark, f"{folder}/incoming", None, root)
    again = sales_ingest.run(spark, f"{folder}/incoming", None, root)
    want, _ = parse_lines(lines, "sales_details.csv", BRONZE["crm_sales_details"])
    assert _bag(got) == _bag(want) == _bag(again)


def test_daily_totals_count_late_rows_once(spark, scratch, small_dir):
    sales = read_table(spark, small_dir, "crm_sales_details")
    folder, root = str(scratch / "totals_src"), str(scratch / "totals_wh")
    add = _split(sales, folder, "sales", 3, 3)
    for i in range(3):
        add(i)
        got = daily_totals.run(spark, f"{folder}/incoming", None, root, AS_OF)
        if i == 0:
            early, lines = got, got.agg(F.sum("line_count")).first()[0]
    assert early.agg(F.sum("line_count")).first()[0] == lines < sales.count()  # still readable after later batches
    cleaned = crm_sales_details(sales, AS_OF)
    want = daily_totals.totals(cleaned)
    assert _bag(got) == _bag(want)
    assert sum(r["line_count"] for r in got.collect()) == sales.count()


def test_tables_stored_as_folders_are_streamed_whole(spark, scratch, small_dir):
    folder = str(scratch / "parts")
    for name in ("landed_lines", "crm_sales_details", "crm_cust_info"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for source in (folder, small_dir):
        root = str(scratch / f"wh_{source.count('/')}_{len(source)}")
        got = sales_ingest.run(spark, table_stream_path(source, "landed_lines"), None, root)
        want, _ = parse_lines(read_table(spark, source, "landed_lines"), "sales_details.csv", BRONZE["crm_sales_details"])
        assert got.count() == want.count() > 0
