"""Every query with an exact answer equals its DuckDB statement over the same source tables."""

import collections
import math
import os

import duckdb
import pytest

from strata import jobs, operator_jobs
from strata.operators import joins
from strata.plans import (checks, costing, customer_keys, demand, gold, profiling, reconcile,
                          reports, silver, warehouse)
from strata.schemas import BRONZE
from strata.sources.landing import landed_rows_sql
from strata.streaming import daily_totals

TABLES = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
          "erp_px_cat_g1v2", "landed_lines"]

SALES_LINES_SQL = landed_rows_sql("sales_details.csv", BRONZE["crm_sales_details"])

CASES = {
    "sales_by_year_category_country": reports.SALES_BY_YEAR_CATEGORY_COUNTRY_SQL,
    "sales_trend_by_month": reports.SALES_TREND_BY_MONTH_SQL,
    "sales_cumulative_by_month": reports.SALES_CUMULATIVE_BY_MONTH_SQL,
    "product_performance_yearly": reports.PRODUCT_PERFORMANCE_YEARLY_SQL,
    "category_share_of_sales": reports.CATEGORY_SHARE_OF_SALES_SQL,
    "top_products_by_revenue": reports.TOP_PRODUCTS_BY_REVENUE_SQL,
    "customer_order_summary": reports.CUSTOMER_ORDER_SUMMARY_SQL,
    "new_customers_by_month": reports.NEW_CUSTOMERS_BY_MONTH_SQL,
    "customer_retention_cohorts": reports.CUSTOMER_RETENTION_COHORTS_SQL,
    "sales_by_country_gender": reports.SALES_BY_COUNTRY_GENDER_SQL,
    "sales_by_age_band": reports.SALES_BY_AGE_BAND_SQL,
    "order_totals": reports.ORDER_TOTALS_SQL,
    "shipping_lead_times": reports.SHIPPING_LEAD_TIMES_SQL,
    "product_line_mix": reports.PRODUCT_LINE_MIX_SQL,
    "gross_margin_by_category": reports.GROSS_MARGIN_BY_CATEGORY_SQL,
    "product_pairs_in_orders": reports.PRODUCT_PAIRS_IN_ORDERS_SQL,
    "dormant_customers": reports.DORMANT_CUSTOMERS_SQL,
    "customer_segments": reports.CUSTOMER_SEGMENTS_SQL,
    "product_cost_ranges": reports.PRODUCT_COST_RANGES_SQL,
    "profile_source_columns": profiling.PROFILE_SOURCE_COLUMNS_SQL,
    "persistent_customer_keys": customer_keys.PERSISTENT_CUSTOMER_KEYS_SQL,
    "margin_at_order_date_cost": costing.MARGIN_AT_ORDER_DATE_COST_SQL,
    "order_backlog_by_day": demand.ORDER_BACKLOG_BY_DAY_SQL,
    "product_abc_classes": demand.PRODUCT_ABC_CLASSES_SQL,
    "reconcile_sales_layers": reconcile.RECONCILE_SALES_LAYERS_SQL,
    "csv_scan": SALES_LINES_SQL,
    "stream_sales_extract_ingest": SALES_LINES_SQL,
    "stream_daily_sales_totals": daily_totals.DAILY_SALES_TOTALS_SQL,
    "silver_crm_cust_info": silver.SILVER_CUSTOMERS_SQL,
    "silver_crm_prd_info": silver.SILVER_PRODUCTS_SQL,
    "silver_crm_sales_details": silver.SILVER_SALES_SQL,
    "silver_erp_cust_az12": silver.SILVER_DEMOGRAPHICS_SQL,
    "silver_erp_loc_a101": silver.SILVER_LOCATIONS_SQL,
    "silver_erp_px_cat_g1v2": silver.SILVER_CATEGORIES_SQL,
    "gold_dim_customers": gold.GOLD_DIM_CUSTOMERS_SQL,
    "gold_dim_products": gold.GOLD_DIM_PRODUCTS_SQL,
    "gold_fact_sales": gold.GOLD_FACT_SALES_SQL,
    "run_quality_checks": checks.RUN_QUALITY_CHECKS_SQL,
    **checks.CHECKS_SQL,
    **warehouse.LOADS_SQL,
    **operator_jobs.OPERATOR_SQL,
}


def _norm(rows):
    return collections.Counter(tuple(None if isinstance(v, float) and math.isnan(v)
                                     else round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_statement(spark, source, name):
    folder, con = source
    job = getattr(jobs, name, None) or getattr(operator_jobs, name)
    got = _norm(job(spark, folder).collect())
    want = _norm(con.execute(CASES[name].replace("{as_of}", "2025-01-01 00:00:00")).fetchall())
    assert got == want


SCALE_PATH_CASES = ["gold_dim_customers", "gold_dim_products", "gold_fact_sales", "silver_crm_prd_info",
                    "sales_by_year_category_country", "sales_by_country_gender", "product_pairs_in_orders",
                    "customer_identity_groups", "check_fact_orphans", "top_products_by_revenue"]


@pytest.fixture()
def scale_paths(spark, monkeypatch):
    """Join as large tables do, without broadcasts."""
    monkeypatch.setattr(joins, "SMALL", 0)
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)
