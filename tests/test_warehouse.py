"""Whole loads: reruns replace tables, a failure stops the run and is recorded, a restart heals."""

import collections
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from strata.plans.warehouse import LoadFailed, Warehouse
from strata.schemas import GOLD_ORDER, TABLE_ORDER
from strata.session import materialize
from strata.sources.tables import read_table

from conftest import AS_OF


def _snapshot(wh):
    out = {}
    for layer, tables in (("bronze", TABLE_ORDER), ("silver", TABLE_ORDER), ("gold", GOLD_ORDER)):
        for t in tables:
            out[(layer, t)] = collections.Counter(tuple(r) for r in wh.read(layer, t).collect())
    return out


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return read_table(spark, small_dir, "landed_lines")


def test_stored_tables_are_compressed_with_zstandard(spark, scratch):
    stored, n = Warehouse(spark, str(scratch / "wh_compressed")).replace("gold", "numbers", spark.range(10))
    assert n == stored.count() == 10 and all(".zstd." in file for file in stored.inputFiles())


def test_rows_are_stored_by_value_without_sorting_them_first(spark, monkeypatch):
    name, write, files = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []

    def recorded(writer, *args, **options):
        files.append(int(spark.conf.get(name)))
        write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    kinds = spark.range(1000).select("id", F.when(F.col("id") % 8 > 0, F.concat(F.lit("k"), F.col("id") % 8)).alias("kind"))
    stored = materialize(kinds, "kind")
    assert files[0] >= 8 and int(spark.conf.get(name)) == 0  # Spark sorts where this is 0
    assert collections.Counter(map(tuple, stored.collect())) == collections.Counter(map(tuple, kinds.collect()))


def test_rerun_changes_nothing(spark, scratch, lines):
    wh = Warehouse(spark, str(scratch / "wh_rerun"))
    audit = wh.load_all(lines, AS_OF).collect()
    assert len(audit) == 15 and all(r["status"] == "ok" for r in audit)
    first = _snapshot(wh)
    wh.load_all(lines, AS_OF)
    assert _snapshot(wh) == first
    counts = {(r["layer"], r["table_name"]): r["row_count"] for r in wh.table_counts().collect()}
    assert counts == {k: sum(v.values()) for k, v in first.items()}
    assert {(r["layer"], r["table_name"]): r["row_count"] for r in audit} == counts


def test_failure_stops_the_run_and_restart_heals(spark, scratch, lines):
    clean = Warehouse(spark, str(scratch / "wh_clean"))
    clean.load_all(lines, AS_OF)
    wh = Warehouse(spark, str(scratch / "wh_fail"))
    # A simulated read failure of the sales extract, raised while its table is written.
    broken = lines.withColumn("line", F.when(F.col("file_name").contains("sales_details"),
                                             F.raise_error(F.lit("simulated read failure"))).otherwise(F.col("line")))
    with pytest.raises(LoadFailed) as err:
        wh.load_all(broken, AS_OF)
    audit = err.value.audit
    assert [(r[1], r[2]) for r in audit] == [("crm_cust_info", "ok"), ("crm_prd_info", "ok"), ("crm_sales_details", "failed")]
    assert "simulated read failure" in audit[-1][5]
    stored = spark.read.parquet(os.path.join(wh.root, "audit", "load_audit")).collect()
    assert sorted(r["status"] for r in stored) == ["failed", "ok", "ok"]
    assert not os.path.exists(os.path.join(wh.root, "bronze", "erp_cust_az12"))
    wh.load_all(lines, AS_OF)
    assert _snapshot(wh) == _snapshot(clean)


def test_published_tables_answer_sql(spark, scratch, lines):
    wh = Warehouse(spark, str(scratch / "wh_sql"))
    wh.load_all(lines, AS_OF)
    cols = wh.publish_gold_views().collect()
    assert [(r["view_name"], r["ordinal"], r["column_name"]) for r in cols][:2] == [
        ("dim_customers", 1, "customer_key"), ("dim_customers", 2, "customer_id")]
    assert len(cols) == 30
    n = spark.sql("SELECT count(*) FROM gold.fact_sales f JOIN gold.dim_customers c USING (customer_key)").first()[0]
    assert n == wh.read("gold", "fact_sales").where("customer_key IS NOT NULL").count()


def test_loads_leave_earlier_results_and_published_names_alone(spark, scratch, lines):
    wh = Warehouse(spark, str(scratch / "wh_twice"))
    wh.load_all(lines, AS_OF)
    wh.publish_gold_views()
    early, published = wh.read("silver", "crm_cust_info"), spark.table("gold.fact_sales").count()
    before = early.count()
    for other in (wh, Warehouse(spark, str(scratch / "wh_other"))):
        other.load_all(lines.where("file_name like '%batch_00001%'"), AS_OF)
    assert early.count() == before and spark.table("gold.fact_sales").count() == published
    # A write that was stopped leaves a build without its success file.
    (scratch / "wh_twice" / "silver" / "crm_cust_info" / "build-99999999999999999999-stopped").mkdir()
    assert wh.read("silver", "crm_cust_info").count() <= before


def test_long_errors_are_stored_whole(spark, scratch, lines):
    wh = Warehouse(spark, str(scratch / "wh_long_error"))
    broken = lines.withColumn("line", F.raise_error(F.lit("x" * 5000 + "end")).cast("string"))
    with pytest.raises(LoadFailed) as err:
        wh.load_all(broken, AS_OF)
    assert "x" * 5000 + "end" in err.value.audit[-1][5]


def test_create_layer_tables_keeps_or_resets(spark, scratch, lines):
    wh = Warehouse(spark, str(scratch / "wh_layers"))
    created = {(r["layer"], r["table_name"]): r["column_count"] for r in wh.create_layer_tables().collect()}
    assert len(created) == 12 and created[("silver", "crm_prd_info")] == 9
    assert spark.table("bronze.crm_cust_info").count() == 0
    wh.load_bronze(lines)
    loaded = wh.read("bronze", "crm_cust_info").count()
    wh.create_layer_tables()
    assert wh.read("bronze", "crm_cust_info").count() == loaded > 0
    wh.create_layer_tables(reset=True)
    assert wh.read("bronze", "crm_cust_info").count() == 0
