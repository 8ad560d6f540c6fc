"""The warehouse's data-quality suite.

A ``check_`` returns the rows that break a rule and passes when it returns none; a ``profile_``
lists values for a person to review. Checks read silver and gold tables unless their name says
bronze (``raw``).
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import is_calendar_yyyymmdd
from ..functions.amounts import is_consistent_sale
from ..functions.text import match_key
from ..operators.joins import lookup_join, missing_values
from ..operators.quality import (distinct_values, duplicate_keys, leading_space_rows, out_of_order,
                                 out_of_range, unmatched)
from ..schemas import GOLD, column_names
from ..session import materialize


def check_customer_id(customers: DataFrame) -> DataFrame:
    """Customer ids that are NULL or held by several silver rows, with their row counts."""
    return duplicate_keys(customers, "cst_id")


def check_customer_key_spaces(customers: DataFrame) -> DataFrame:
    """Silver customer numbers that start with a space."""
    return leading_space_rows(customers, "cst_key").select("cst_key")


def profile_marital_status(customers: DataFrame) -> DataFrame:
    """Distinct marital status values of silver customers, for review."""
    return distinct_values(customers, "cst_marital_status")


def check_product_id(products: DataFrame) -> DataFrame:
    """Product version ids that are NULL or held by several silver rows, with their row counts."""
    return duplicate_keys(products, "prd_id")


def check_product_name_spaces(products: DataFrame) -> DataFrame:
    """Silver product names that start with a space."""
    return leading_space_rows(products, "prd_nm").select("prd_nm")


def check_product_cost(products: DataFrame) -> DataFrame:
    """Negative or missing silver product costs; zero passes."""
    return products.where((F.col("prd_cost") < 0) | F.col("prd_cost").isNull()).select("prd_cost")


def profile_product_line(products: DataFrame) -> DataFrame:
    """Distinct product line names of silver products, for review."""
    return distinct_values(products, "prd_line")


def check_product_date_order(products: DataFrame) -> DataFrame:
    """Silver product versions whose derived end date falls before their start date."""
    return products.where(F.col("prd_end_dt") < F.col("prd_start_dt"))


def check_raw_due_dates(bronze_sales: DataFrame) -> DataFrame:
    """Bronze due dates outside 19000101..20500101 (zero shown as NULL); NULL passes."""
    flagged = out_of_range(bronze_sales, "sls_due_dt", 19000101, 20500101)
    return flagged.select(F.nullif(F.col("sls_due_dt"), F.lit(0)).alias("sls_due_dt"))


def check_raw_sales_dates(bronze_sales: DataFrame) -> DataFrame:
    """Every raw order, ship or due date that is implausible or that cleaning turns into NULL."""
    cols = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("date_column"), F.col(c).alias("raw_value"))
                                for c in cols]))
    long = bronze_sales.select("sls_ord_num", cells.alias("_cell")).select("sls_ord_num", "_cell.*")
    v = F.col("raw_value")
    bad = v.isNotNull() & ((v < 19000101) | (v > 20500101) | ~is_calendar_yyyymmdd(v))
    return long.where(bad)


def check_sales_date_order(sales: DataFrame) -> DataFrame:
    """Silver sales lines ordered after their ship date or their due date."""
    return out_of_order(sales, "sls_order_dt", "sls_ship_dt", "sls_due_dt")


def check_sales_consistency(sales: DataFrame) -> DataFrame:
    """Distinct (sales, quantity, price) that disagree or hold missing or non-positive values."""
    cols = ["sls_sales", "sls_quantity", "sls_price"]
    flagged = sales.where(~is_consistent_sale(*cols))
    return distinct_values(flagged, *cols).orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def check_birthdate_range(demographics: DataFrame, as_of: _dt.datetime) -> DataFrame:
    b = F.col("bdate")
    late = b > F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    return distinct_values(demographics.where((b < F.lit(_dt.date(1924, 1, 1))) | late), "bdate")


def profile_erp_gender(demographics: DataFrame) -> DataFrame:
    """Distinct gender values of silver demographics, for review."""
    return distinct_values(demographics, "gen")


def profile_country(locations: DataFrame) -> DataFrame:
    """Distinct country values of silver locations, sorted by bytes, for review."""
    return distinct_values(locations, "cntry").orderBy(F.col("cntry").asc_nulls_first())


def check_category_spaces(categories: DataFrame) -> DataFrame:
    """Silver category rows whose category, subcategory or maintenance flag starts with a space."""
    return leading_space_rows(categories, "cat", "subcat", "maintenance")


def profile_maintenance(categories: DataFrame) -> DataFrame:
    """Distinct maintenance flags of the silver category lookup, for review."""
    return distinct_values(categories, "maintenance")


def check_customer_key_unique(dim_customers: DataFrame) -> DataFrame:
    """Surrogate keys held by several rows of the customer dimension."""
    return duplicate_keys(dim_customers, "customer_key", include_null=False)


def check_product_key_unique(dim_products: DataFrame) -> DataFrame:
    """Surrogate keys held by several rows of the product dimension."""
    return duplicate_keys(dim_products, "product_key", include_null=False)


def check_fact_orphans(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Facts whose customer or product key finds no dimension row, with all three tables' columns.

    Nearly all facts have their customer, so the keys without one are found first, apart from the other columns. Only the
    orphans then meet the customers, whose table may be large; they are stored, since their keys are counted before.
    """
    cust_cols = [c for c in column_names(GOLD["dim_customers"]) if c != "customer_key"]
    prod_cols = [c for c in column_names(GOLD["dim_products"]) if c != "product_key"]
    missing = materialize(missing_values(fact, F.col("customer_key"), dim_customers, F.col("customer_key")))
    out = lookup_join(fact, dim_products.select(F.col("product_key").alias("_pk"), *prod_cols), F.col("product_key"), F.col("_pk"))
    out = lookup_join(out, missing, F.col("customer_key"), F.col("_missing"))
    orphans = materialize(out.where(F.col("customer_key").isNull() | F.col("_missing").isNotNull() | F.col("_pk").isNull()))
    out = lookup_join(orphans, dim_customers.select(F.col("customer_key").alias("_ck"), *cust_cols), F.col("customer_key"), F.col("_ck"))
    return out.select(*fact.columns, *cust_cols, *prod_cols)


def check_dimension_fanout(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                           categories: DataFrame, products: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Lookup keys held by several rows, so that a gold join multiplies rows.

    Keys are compared as the gold joins compare them (upper-cased, trailing spaces ignored).
    """
    def repeated(lookup: DataFrame, key: str, name: str, driving: DataFrame | None, driving_key: str | None):
        counted = (lookup.select(match_key(key).alias("match_key")).where(F.col("match_key").isNotNull())
                   .groupBy("match_key").agg(F.count(F.lit(1)).alias("match_count"))
                   .where(F.col("match_count") > 1))
        if driving is not None:
            used = driving.select(match_key(driving_key).alias("_dk")).where(F.col("_dk").isNotNull()).distinct()
            counted = counted.join(used, F.col("match_key") == F.col("_dk"), "left_semi")
        return counted.select(F.lit(name).alias("lookup"), "match_key", "match_count")

    current = products.where(F.col("prd_end_dt").isNull())
    parts = [repeated(demographics, "cid", "erp_cust_az12", customers, "cst_key"),
             repeated(locations, "cid", "erp_loc_a101", customers, "cst_key"),
             repeated(categories, "id", "erp_px_cat_g1v2", current, "cat_id"),
             repeated(dim_products, "product_number", "dim_products", None, None)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unmatched_categories(dim_products: DataFrame, categories: DataFrame) -> DataFrame:
    """Category ids of current products that find no row in the category lookup."""
    missing = unmatched(dim_products, match_key("category_id"), categories, match_key("id"))
    return missing.groupBy("category_id").agg(F.count(F.lit(1)).alias("product_count"))


# The suite run after each load, in report order.
SUITE = [
    "check_customer_id", "check_customer_key_spaces", "profile_marital_status", "check_product_id",
    "check_product_name_spaces", "check_product_cost", "profile_product_line", "check_product_date_order",
    "check_raw_due_dates", "check_sales_date_order", "check_sales_consistency", "check_birthdate_range",
    "profile_erp_gender", "profile_country", "check_category_spaces", "profile_maintenance",
    "check_customer_key_unique", "check_product_key_unique", "check_fact_orphans",
]


def suite_results(bronze: dict[str, DataFrame], silver: dict[str, DataFrame], gold: dict[str, DataFrame],
                  as_of: _dt.datetime) -> dict[str, DataFrame]:
    """Every check of the suite over one build."""
    c, p, s = silver["crm_cust_info"], silver["crm_prd_info"], silver["crm_sales_details"]
    a, loc, g = silver["erp_cust_az12"], silver["erp_loc_a101"], silver["erp_px_cat_g1v2"]
    dc, dp, f = gold["dim_customers"], gold["dim_products"], gold["fact_sales"]
    return {
        "check_customer_id": check_customer_id(c),
        "check_customer_key_spaces": check_customer_key_spaces(c),
        "profile_marital_status": profile_marital_status(c),
        "check_product_id": check_product_id(p),
        "check_product_name_spaces": check_product_name_spaces(p),
        "check_product_cost": check_product_cost(p),
        "profile_product_line": profile_product_line(p),
        "check_product_date_order": check_product_date_order(p),
        "check_raw_due_dates": check_raw_due_dates(bronze["crm_sales_details"]),
        "check_sales_date_order": check_sales_date_order(s),
        "check_sales_consistency": check_sales_consistency(s),
        "check_birthdate_range": check_birthdate_range(a, as_of),
        "profile_erp_gender": profile_erp_gender(a),
        "profile_country": profile_country(loc),
        "check_category_spaces": check_category_spaces(g),
        "profile_maintenance": profile_maintenance(g),
        "check_customer_key_unique": check_customer_key_unique(dc),
        "check_product_key_unique": check_product_key_unique(dp),
        "check_fact_orphans": check_fact_orphans(f, dc, dp),
    }


def summarize(results: dict[str, DataFrame], parallel_checks: int = 4) -> DataFrame:
    """One row per check: name, kind, result size and pass or fail (NULL for profiles).

    Each check's rows are counted where they lie; only the nineteen counts reach the driver. The
    checks are independent, so their jobs are submitted together and share the cluster.
    """
    spark = next(iter(results.values())).sparkSession
    with ThreadPoolExecutor(max_workers=parallel_checks) as pool:
        counts = dict(zip(SUITE, pool.map(lambda name: results[name].count(), SUITE)))
    rows = []
    for name in SUITE:
        n = counts[name]
        kind = "profile" if name.startswith("profile_") else "check"
        rows.append((name, kind, n, None if kind == "profile" else n == 0))
    return spark.createDataFrame(rows, "check_name string, kind string, result_rows bigint, passed boolean")


# DuckDB statements of every check over the bronze tables, used by the tests as an independent
# statement of each result; ``{as_of}`` is the load time. Silver and gold tables are the common
# table expressions ``silver_<table>`` and ``gold_<table>``.
def _check_bodies() -> dict[str, str]:
    fact_cols = "f.order_number, f.product_key, f.customer_key, f.order_date, f.shipping_date, f.due_date, f.sales_amount, f.quantity, f.price"
    cust_cols = ", ".join(f"c.{c}" for c in column_names(GOLD["dim_customers"])[1:])
    prod_cols = ", ".join(f"p.{c}" for c in column_names(GOLD["dim_products"])[1:])
    raw_date = ("SELECT sls_ord_num, '{c}' AS date_column, {c} AS raw_value FROM crm_sales_details "
                "WHERE {c} IS NOT NULL AND ({c} < 19000101 OR {c} > 20500101 OR NOT coalesce({c} BETWEEN 10000000 AND 99999999 "
                "AND try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') IS NOT NULL, FALSE))")
    fanout = ("SELECT '{name}' AS lookup, upper(rtrim({key}, ' ')) AS match_key, count(*) AS match_count FROM {table} "
              "WHERE {key} IS NOT NULL {extra} GROUP BY 2 HAVING count(*) > 1")
    return {
        "check_customer_id": "SELECT cst_id, count(*) AS duplicate_count FROM silver_crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL",
        "check_customer_key_spaces": "SELECT cst_key FROM silver_crm_cust_info WHERE rtrim(cst_key, ' ') <> trim(cst_key, ' ')",
        "profile_marital_status": "SELECT DISTINCT cst_marital_status FROM silver_crm_cust_info",
        "check_product_id": "SELECT prd_id, count(*) AS duplicate_count FROM silver_crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL",
        "check_product_name_spaces": "SELECT prd_nm FROM silver_crm_prd_info WHERE rtrim(prd_nm, ' ') <> trim(prd_nm, ' ')",
        "check_product_cost": "SELECT prd_cost FROM silver_crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL",
        "profile_product_line": "SELECT DISTINCT prd_line FROM silver_crm_prd_info",
        "check_product_date_order": "SELECT * FROM silver_crm_prd_info WHERE prd_end_dt < prd_start_dt",
        "check_raw_due_dates": "SELECT NULLIF(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details WHERE sls_due_dt < 19000101 OR sls_due_dt > 20500101",
        "check_sales_date_order": "SELECT * FROM silver_crm_sales_details WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt",
        "check_sales_consistency": (
            "SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_crm_sales_details "
            "WHERE NOT coalesce(sls_sales = sls_quantity * sls_price AND sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0, FALSE) "
            "ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST"),
        "check_birthdate_range": "SELECT DISTINCT bdate FROM silver_erp_cust_az12 WHERE bdate < DATE '1924-01-01' OR bdate > TIMESTAMP '{as_of}'",
        "profile_erp_gender": "SELECT DISTINCT gen FROM silver_erp_cust_az12",
        "profile_country": "SELECT DISTINCT cntry FROM silver_erp_loc_a101 ORDER BY cntry NULLS FIRST",
        "check_category_spaces": (
            "SELECT * FROM silver_erp_px_cat_g1v2 WHERE coalesce(rtrim(cat, ' ') <> trim(cat, ' '), FALSE) "
            "OR coalesce(rtrim(subcat, ' ') <> trim(subcat, ' '), FALSE) "
            "OR coalesce(rtrim(maintenance, ' ') <> trim(maintenance, ' '), FALSE)"),
        "profile_maintenance": "SELECT DISTINCT maintenance FROM silver_erp_px_cat_g1v2",
        "check_customer_key_unique": "SELECT customer_key, count(*) AS duplicate_count FROM gold_dim_customers WHERE customer_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1",
        "check_product_key_unique": "SELECT product_key, count(*) AS duplicate_count FROM gold_dim_products WHERE product_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1",
        "check_fact_orphans": (
            f"SELECT {fact_cols}, {cust_cols}, {prod_cols} FROM gold_fact_sales f "
            "LEFT JOIN gold_dim_customers c ON f.customer_key = c.customer_key "
            "LEFT JOIN gold_dim_products p ON f.product_key = p.product_key "
            "WHERE c.customer_key IS NULL OR p.product_key IS NULL"),
        "check_dimension_fanout": " UNION ALL ".join([
            fanout.format(name="erp_cust_az12", key="cid", table="silver_erp_cust_az12",
                          extra="AND upper(rtrim(cid, ' ')) IN (SELECT upper(rtrim(cst_key, ' ')) FROM silver_crm_cust_info)"),
            fanout.format(name="erp_loc_a101", key="cid", table="silver_erp_loc_a101",
                          extra="AND upper(rtrim(cid, ' ')) IN (SELECT upper(rtrim(cst_key, ' ')) FROM silver_crm_cust_info)"),
            fanout.format(name="erp_px_cat_g1v2", key="id", table="silver_erp_px_cat_g1v2",
                          extra="AND upper(rtrim(id, ' ')) IN (SELECT upper(rtrim(cat_id, ' ')) FROM silver_crm_prd_info WHERE prd_end_dt IS NULL AND cat_id IS NOT NULL)"),
            fanout.format(name="dim_products", key="product_number", table="gold_dim_products", extra="")]),
        "check_unmatched_categories": (
            "SELECT category_id, count(*) AS product_count FROM gold_dim_products d WHERE NOT EXISTS ("
            "SELECT 1 FROM silver_erp_px_cat_g1v2 g WHERE upper(rtrim(g.id, ' ')) = upper(rtrim(d.category_id, ' '))) "
            "GROUP BY category_id"),
        "check_raw_sales_dates": " UNION ALL ".join(raw_date.format(c=c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")),
    }


CHECK_BODIES_SQL = _check_bodies()


def _with_gold(body: str) -> str:
    from .gold import GOLD_CTES
    return "WITH " + GOLD_CTES + "\nSELECT * FROM (" + body + ") r"


CHECKS_SQL = {name: _with_gold(body) for name, body in CHECK_BODIES_SQL.items()}

RUN_QUALITY_CHECKS_SQL = _with_gold(" UNION ALL ".join(
    f"SELECT '{name}' AS check_name, '{'profile' if name.startswith('profile_') else 'check'}' AS kind, "
    f"CAST(count(*) AS BIGINT) AS result_rows, "
    f"{'CAST(NULL AS BOOLEAN)' if name.startswith('profile_') else 'count(*) = 0'} AS passed "
    f"FROM ({CHECK_BODIES_SQL[name]}) q{i}" for i, name in enumerate(SUITE)))
