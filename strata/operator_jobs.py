"""Single operators of the warehouse run on their own over whole source tables.

Each job applies one named rule, join or window of the load to the table it belongs to and returns
the inputs it reads beside what it produces, so a rule can be inspected or reused in isolation.
Every job takes a session and the folder of source tables, like the jobs in ``strata.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import cleansing as rules
from .functions.codes import normalize_country as normalize_country_rule
from .jobs import Run
from .operators import quality
from .operators.dedup import latest_per_key as latest_per_key_op
from .plans import gold, silver
from .plans.warehouse import Warehouse
from .session import warehouse_root


def _bronze(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return Run(spark, source_dir).bronze[table]


def drop_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze customer rows that have a customer id."""
    return silver.drop_null_keys(_bronze(spark, source_dir, "crm_cust_info"), "cst_id")


def trim_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer names without leading and trailing spaces."""
    return _bronze(spark, source_dir, "crm_cust_info").select(
        "cst_id", rules.trim_names("cst_firstname").alias("first_name"), rules.trim_names("cst_lastname").alias("last_name"))


def decode_marital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw and decoded marital status of every customer row."""
    return _bronze(spark, source_dir, "crm_cust_info").select(
        "cst_id", "cst_marital_status", rules.decode_marital_status("cst_marital_status").alias("marital_status"))


def decode_crm_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw and decoded CRM gender of every customer row."""
    return _bronze(spark, source_dir, "crm_cust_info").select(
        "cst_id", "cst_gndr", rules.decode_crm_gender("cst_gndr").alias("gender"))


def extract_category_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category id cut from every product key."""
    return _bronze(spark, source_dir, "crm_prd_info").select(
        "prd_id", "prd_key", rules.extract_category_id("prd_key").alias("cat_id"))


def extract_product_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product number cut from every product key."""
    return _bronze(spark, source_dir, "crm_prd_info").select(
        "prd_id", "prd_key", rules.extract_product_number("prd_key").alias("product_number"))


def default_missing_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw and defaulted cost of every product version."""
    return _bronze(spark, source_dir, "crm_prd_info").select(
        "prd_id", "prd_cost", rules.default_missing_cost("prd_cost").alias("cost"))


def decode_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw and decoded product line of every product version."""
    return _bronze(spark, source_dir, "crm_prd_info").select(
        "prd_id", "prd_line", rules.decode_product_line("prd_line").alias("product_line"))


def truncate_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start timestamp and start date of every product version."""
    return _bronze(spark, source_dir, "crm_prd_info").select(
        "prd_id", "prd_start_dt", rules.truncate_to_date("prd_start_dt").alias("start_date"))


def parse_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three integer dates of every sales line and the dates they clean to."""
    return _bronze(spark, source_dir, "crm_sales_details").select(
        "sls_ord_num", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
        rules.parse_int_dates("sls_order_dt").alias("order_date"),
        rules.parse_int_dates("sls_ship_dt").alias("shipping_date"),
        rules.parse_int_dates("sls_due_dt").alias("due_date"))


def repair_sales_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw amount, quantity and price of every sales line with the repaired amount."""
    return _bronze(spark, source_dir, "crm_sales_details").select(
        "sls_ord_num", "sls_sales", "sls_quantity", "sls_price",
        rules.repair_sales_amount("sls_sales", "sls_quantity", "sls_price").alias("sales_amount"))


def repair_unit_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw amount, quantity and price of every sales line with the repaired price."""
    return _bronze(spark, source_dir, "crm_sales_details").select(
        "sls_ord_num", "sls_sales", "sls_quantity", "sls_price",
        rules.repair_unit_price("sls_sales", "sls_quantity", "sls_price").alias("price"))


def strip_key_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demographics ids with and without their NAS prefix."""
    return _bronze(spark, source_dir, "erp_cust_az12").select("cid", rules.strip_key_prefix("cid").alias("customer_number"))


def null_future_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Birth dates as delivered and as kept (future dates removed)."""
    run = Run(spark, source_dir)
    return run.bronze["erp_cust_az12"].select("cid", "bdate", rules.null_future_dates("bdate", run.as_of).alias("birthdate"))


def decode_erp_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw and normalized ERP gender of every demographics row."""
    return _bronze(spark, source_dir, "erp_cust_az12").select("cid", "gen", rules.decode_erp_gender("gen").alias("gender"))


def strip_key_separators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location ids with and without hyphens."""
    return _bronze(spark, source_dir, "erp_loc_a101").select("cid", rules.strip_key_separators("cid").alias("customer_number"))


def normalize_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries as typed and as named in the warehouse."""
    return _bronze(spark, source_dir, "erp_loc_a101").select("cid", "cntry", normalize_country_rule("cntry").alias("country"))


def prefer_master_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM and ERP gender of every enriched customer row and the gender the dimension keeps."""
    s = Run(spark, source_dir).silver
    joined = gold.join_customer_demographics(s["crm_cust_info"], s["erp_cust_az12"])
    return joined.select("cst_id", "cst_gndr", "gen", rules.prefer_master_source("cst_gndr", "gen").alias("gender"))


def latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest delivered record of every customer id, unchanged."""
    customers = silver.drop_null_keys(_bronze(spark, source_dir, "crm_cust_info"), "cst_id")
    return latest_per_key_op(customers, "cst_id", "cst_create_date")


def derive_end_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product version with its start date and the end date derived from the next version."""
    versions = silver.derive_end_dates(_bronze(spark, source_dir, "crm_prd_info"))
    return versions.select("prd_id", "prd_key", rules.truncate_to_date("prd_start_dt").alias("start_date"),
                           F.date_sub("_next_start", 1).alias("end_date"))


def current_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver product versions that are still open."""
    return gold.current_versions(Run(spark, source_dir).silver["crm_prd_info"])


def join_customer_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers with every matching demographics row."""
    s = Run(spark, source_dir).silver
    return gold.join_customer_demographics(s["crm_cust_info"], s["erp_cust_az12"]).select(
        "cst_id", "cst_key", F.col("_a_cid").alias("cid"), "bdate", "gen")


def join_customer_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers with every matching location row."""
    s = Run(spark, source_dir).silver
    return gold.join_customer_location(s["crm_cust_info"], s["erp_loc_a101"]).select(
        "cst_id", "cst_key", F.col("_l_cid").alias("cid"), "cntry")


def join_product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current silver product versions with every matching category row."""
    s = Run(spark, source_dir).silver
    return gold.join_product_category(gold.current_versions(s["crm_prd_info"]), s["erp_px_cat_g1v2"]).select(
        "prd_id", "cat_id", F.col("_g_id").alias("id"), "cat", "subcat", "maintenance")


def customer_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer key and id of every customer dimension row."""
    return Run(spark, source_dir).gold["dim_customers"].select("customer_key", "customer_id")


def product_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product key, id and number of every product dimension row."""
    return Run(spark, source_dir).gold["dim_products"].select("product_key", "product_id", "product_number")


def lookup_product_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every silver sales line's product number with the key of each current version it matches."""
    run = Run(spark, source_dir)
    joined = gold.lookup_product_key(run.silver["crm_sales_details"], run.gold["dim_products"])
    return joined.select("sls_ord_num", "sls_prd_key", "product_key")


def lookup_customer_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every silver sales line's customer id with the key of its customer."""
    run = Run(spark, source_dir)
    joined = gold.lookup_customer_key(run.silver["crm_sales_details"], run.gold["dim_customers"])
    return joined.select("sls_ord_num", "sls_cust_id", "customer_key")


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids delivered more than once (or NULL), with their row counts."""
    return quality.duplicate_keys(_bronze(spark, source_dir, "crm_cust_info"), "cst_id")


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct combinations of raw marital status and gender codes as delivered."""
    return quality.distinct_values(_bronze(spark, source_dir, "crm_cust_info"), "cst_marital_status", "cst_gndr")


def sorted_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct countries as delivered, sorted by bytes with NULL first."""
    countries = quality.distinct_values(_bronze(spark, source_dir, "erp_loc_a101"), "cntry")
    return quality.sorted_report(countries, "cntry")


def create_layer_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the layer databases and the typed bronze and silver tables of the warehouse."""
    return Warehouse(spark, warehouse_root(spark, source_dir)).create_layer_tables()


def _operator_sql() -> dict[str, str]:
    from .plans.gold import GOLD_CTES
    from .plans.silver import SILVER_CTES

    def with_silver(body: str) -> str:
        return "WITH " + SILVER_CTES + "\n" + body

    def with_gold(body: str) -> str:
        return "WITH " + GOLD_CTES + "\n" + body

    cust_ties = ", ".join(f"{c} ASC NULLS FIRST" for c in ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"])
    return {
        "drop_null_keys": "SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL",
        "trim_names": "SELECT cst_id, trim(cst_firstname, ' '), trim(cst_lastname, ' ') FROM crm_cust_info",
        "decode_marital_status": "SELECT cst_id, cst_marital_status, CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END FROM crm_cust_info",
        "decode_crm_gender": "SELECT cst_id, cst_gndr, CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END FROM crm_cust_info",
        "extract_category_id": "SELECT prd_id, prd_key, replace(substr(prd_key, 1, 5), '-', '_') FROM crm_prd_info",
        "extract_product_number": "SELECT prd_id, prd_key, substr(prd_key, 7) FROM crm_prd_info",
        "default_missing_cost": "SELECT prd_id, prd_cost, coalesce(prd_cost, 0) FROM crm_prd_info",
        "decode_product_line": ("SELECT prd_id, prd_line, CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' "
                                "WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END FROM crm_prd_info"),
        "truncate_to_date": "SELECT prd_id, prd_start_dt, CAST(prd_start_dt AS DATE) FROM crm_prd_info",
        "parse_int_dates": (
            "SELECT sls_ord_num, sls_order_dt, sls_ship_dt, sls_due_dt, "
            + ", ".join(f"CASE WHEN {c} BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
                        for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))
            + " FROM crm_sales_details"),
        "repair_sales_amount": (
            "SELECT sls_ord_num, sls_sales, sls_quantity, sls_price, "
            "CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR (sls_quantity * abs(sls_price) IS NOT NULL "
            "AND sls_sales <> sls_quantity * abs(sls_price)) THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) "
            "FROM crm_sales_details"),
        "repair_unit_price": (
            "SELECT sls_ord_num, sls_sales, sls_quantity, sls_price, "
            "CAST(CASE WHEN sls_price > 0 THEN sls_price ELSE trunc(CAST(sls_sales AS DOUBLE) / NULLIF(sls_quantity, 0)) END AS INTEGER) "
            "FROM crm_sales_details"),
        "strip_key_prefix": "SELECT cid, regexp_replace(cid, '^(?i)NAS', '') FROM erp_cust_az12",
        "null_future_dates": "SELECT cid, bdate, CASE WHEN bdate <= CAST(TIMESTAMP '{as_of}' AS DATE) THEN bdate END FROM erp_cust_az12",
        "decode_erp_gender": ("SELECT cid, gen, CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female' "
                              "WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END FROM erp_cust_az12"),
        "strip_key_separators": "SELECT cid, replace(cid, '-', '') FROM erp_loc_a101",
        "normalize_country": ("SELECT cid, cntry, CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a' "
                              "WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany' "
                              "WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States' ELSE cntry END FROM erp_loc_a101"),
        "prefer_master_source": with_silver(
            "SELECT c.cst_id, c.cst_gndr, a.gen, coalesce(nullif(c.cst_gndr, 'n/a'), a.gen, 'n/a') FROM silver_crm_cust_info c "
            "LEFT JOIN silver_erp_cust_az12 a ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(a.cid, ' '))"),
        "latest_per_key": (
            "SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date FROM ("
            f"SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, {cust_ties}) AS rn "
            "FROM crm_cust_info WHERE cst_id IS NOT NULL) r WHERE rn = 1"),
        "derive_end_dates": (
            "SELECT prd_id, prd_key, CAST(prd_start_dt AS DATE), CAST(lead(CAST(prd_start_dt AS DATE)) OVER ("
            "PARTITION BY upper(rtrim(prd_key, ' ')) ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, "
            "prd_key ASC NULLS FIRST, prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, "
            "prd_end_dt ASC NULLS FIRST) - 1 AS DATE) FROM crm_prd_info"),
        "current_versions": with_silver("SELECT * FROM silver_crm_prd_info WHERE prd_end_dt IS NULL"),
        "join_customer_demographics": with_silver(
            "SELECT c.cst_id, c.cst_key, a.cid, a.bdate, a.gen FROM silver_crm_cust_info c "
            "LEFT JOIN silver_erp_cust_az12 a ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(a.cid, ' '))"),
        "join_customer_location": with_silver(
            "SELECT c.cst_id, c.cst_key, l.cid, l.cntry FROM silver_crm_cust_info c "
            "LEFT JOIN silver_erp_loc_a101 l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))"),
        "join_product_category": with_silver(
            "SELECT p.prd_id, p.cat_id, g.id, g.cat, g.subcat, g.maintenance FROM silver_crm_prd_info p "
            "LEFT JOIN silver_erp_px_cat_g1v2 g ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(g.id, ' ')) WHERE p.prd_end_dt IS NULL"),
        "customer_surrogate_key": with_gold("SELECT customer_key, customer_id FROM gold_dim_customers"),
        "product_surrogate_key": with_gold("SELECT product_key, product_id, product_number FROM gold_dim_products"),
        "lookup_product_key": with_gold(
            "SELECT s.sls_ord_num, s.sls_prd_key, p.product_key FROM silver_crm_sales_details s "
            "LEFT JOIN gold_dim_products p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))"),
        "lookup_customer_key": with_gold(
            "SELECT s.sls_ord_num, s.sls_cust_id, c.customer_key FROM silver_crm_sales_details s "
            "LEFT JOIN gold_dim_customers c ON s.sls_cust_id = c.customer_id"),
        "duplicate_keys": "SELECT cst_id, count(*) FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL",
        "distinct_values": "SELECT DISTINCT cst_marital_status, cst_gndr FROM crm_cust_info",
        "sorted_report": "SELECT DISTINCT cntry FROM erp_loc_a101 ORDER BY cntry NULLS FIRST",
    }


# DuckDB statements of the single-operator jobs over the source tables, used by the tests;
# ``{as_of}`` is the load time.
OPERATOR_SQL = _operator_sql()
