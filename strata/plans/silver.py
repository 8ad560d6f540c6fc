"""Silver layer: one cleaned table per bronze table, each stamped with the run's load time.

Every build is a projection of one bronze table, plus one aggregation (customers) or one
range-sorted lead (products); none reads another silver table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleansing import (decode_crm_gender, decode_erp_gender, decode_marital_status,
                                   decode_product_line, default_missing_cost, extract_category_id,
                                   extract_product_number, null_future_dates, parse_int_dates,
                                   repair_sales_amount, repair_unit_price, strip_key_prefix,
                                   strip_key_separators, trim_names, truncate_to_date)
from ..functions.codes import normalize_country
from ..functions.text import match_key
from ..operators.dedup import latest_per_key
from ..operators.ordering import next_in_group


def load_time(as_of: _dt.datetime) -> Column:
    """The run's load time, stamped on every silver row as ``dwh_create_date``."""
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz").alias("dwh_create_date")


def load_timestamp(df: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """``df`` with the load time appended as ``dwh_create_date``."""
    return df.select("*", load_time(as_of))


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows that have a key."""
    return df.where(F.col(key).isNotNull())


def derive_end_dates(products: DataFrame) -> DataFrame:
    """Bronze product versions with ``_next_start``: the start date of the next version of the same
    raw key (compared upper-cased, trailing spaces ignored), ordered by raw start, id and the other
    columns. The source's own end date is ignored.
    """
    order = [F.col(c).asc_nulls_first() for c in
             ["prd_start_dt", "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]]
    return next_in_group(products, match_key("prd_key"), order, truncate_to_date("prd_start_dt"), "_next_start")


def crm_cust_info(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Customers: drop rows without id, keep each id's newest record, trim names, decode codes."""
    latest = latest_per_key(drop_null_keys(bronze, "cst_id"), "cst_id", "cst_create_date")
    return latest.select(
        "cst_id", "cst_key",
        trim_names("cst_firstname").alias("cst_firstname"),
        trim_names("cst_lastname").alias("cst_lastname"),
        decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        decode_crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
        load_time(as_of))


def crm_prd_info(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Product versions: split the key, default costs, decode lines, derive validity ends.

    A version ends one day before the next version of the same raw key starts. Versions are
    grouped by the full raw key before it is shortened, so products filed under two category
    prefixes keep separate histories.
    """
    with_next = derive_end_dates(bronze)
    return with_next.select(
        "prd_id",
        extract_category_id("prd_key").alias("cat_id"),
        extract_product_number("prd_key").alias("prd_key"),
        "prd_nm",
        default_missing_cost("prd_cost").alias("prd_cost"),
        decode_product_line("prd_line").alias("prd_line"),
        truncate_to_date("prd_start_dt").alias("prd_start_dt"),
        F.date_sub(F.col("_next_start"), 1).alias("prd_end_dt"),
        load_time(as_of))


def crm_sales_details(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Sales lines: integer dates to dates; sales and price repaired from each other's raw values."""
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    return bronze.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        parse_int_dates("sls_order_dt").alias("sls_order_dt"),
        parse_int_dates("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_dates("sls_due_dt").alias("sls_due_dt"),
        repair_sales_amount(s, q, p).alias("sls_sales"),
        F.col(q).alias("sls_quantity"),
        repair_unit_price(s, q, p).alias("sls_price"),
        load_time(as_of))


def erp_cust_az12(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Demographics: strip one NAS id prefix, drop future birth dates, normalise gender."""
    return bronze.select(
        strip_key_prefix("cid").alias("cid"),
        null_future_dates("bdate", as_of).alias("bdate"),
        decode_erp_gender("gen").alias("gen"),
        load_time(as_of))


def erp_loc_a101(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Locations: remove hyphens from ids, map country codes and blanks to names."""
    return bronze.select(
        strip_key_separators("cid").alias("cid"),
        normalize_country("cntry").alias("cntry"),
        load_time(as_of))


def erp_px_cat_g1v2(bronze: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Category lookup, copied unchanged."""
    return bronze.select("id", "cat", "subcat", "maintenance", load_time(as_of))


BUILDS = {
    "crm_cust_info": crm_cust_info,
    "crm_prd_info": crm_prd_info,
    "crm_sales_details": crm_sales_details,
    "erp_cust_az12": erp_cust_az12,
    "erp_loc_a101": erp_loc_a101,
    "erp_px_cat_g1v2": erp_px_cat_g1v2,
}


def build_all(bronze: dict[str, DataFrame], as_of: _dt.datetime) -> dict[str, DataFrame]:
    return {name: build(bronze[name], as_of) for name, build in BUILDS.items()}


# DuckDB statements of the same six tables over the bronze tables, used by the tests as an
# independent statement of each result. ``{as_of}`` stands for the run's load time.
SILVER_CUSTOMERS_SQL = """
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
  CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END AS cst_marital_status,
  CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
  cst_create_date, TIMESTAMP '{as_of}' AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
    cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
    cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL) ranked
WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = """
SELECT prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS prd_key, prd_nm,
  coalesce(prd_cost, 0) AS prd_cost,
  CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
    WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
  CAST(prd_start_dt AS DATE) AS prd_start_dt,
  CAST(lead(CAST(prd_start_dt AS DATE)) OVER (PARTITION BY upper(rtrim(prd_key, ' '))
    ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
      prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST) - 1 AS DATE) AS prd_end_dt,
  TIMESTAMP '{as_of}' AS dwh_create_date
FROM crm_prd_info
"""

SILVER_SALES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
  CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
  CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
  CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
  CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
         OR (sls_quantity * abs(sls_price) IS NOT NULL AND sls_sales <> sls_quantity * abs(sls_price))
       THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sls_sales,
  sls_quantity,
  CAST(CASE WHEN sls_price > 0 THEN sls_price
       ELSE trunc(CAST(sls_sales AS DOUBLE) / NULLIF(sls_quantity, 0)) END AS INTEGER) AS sls_price,
  TIMESTAMP '{as_of}' AS dwh_create_date
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = """
SELECT regexp_replace(cid, '^(?i)NAS', '') AS cid,
  CASE WHEN bdate <= CAST(TIMESTAMP '{as_of}' AS DATE) THEN bdate END AS bdate,
  CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
       WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
  TIMESTAMP '{as_of}' AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = """
SELECT replace(cid, '-', '') AS cid,
  CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
       WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
       WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States' ELSE cntry END AS cntry,
  TIMESTAMP '{as_of}' AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = """
SELECT id, cat, subcat, maintenance, TIMESTAMP '{as_of}' AS dwh_create_date FROM erp_px_cat_g1v2
"""

SILVER_SQL = {
    "crm_cust_info": SILVER_CUSTOMERS_SQL,
    "crm_prd_info": SILVER_PRODUCTS_SQL,
    "crm_sales_details": SILVER_SALES_SQL,
    "erp_cust_az12": SILVER_DEMOGRAPHICS_SQL,
    "erp_loc_a101": SILVER_LOCATIONS_SQL,
    "erp_px_cat_g1v2": SILVER_CATEGORIES_SQL,
}

# Common table expressions naming every silver table ``silver_<table>``.
SILVER_CTES = ",\n".join(f"silver_{name} AS ({sql})" for name, sql in SILVER_SQL.items())
