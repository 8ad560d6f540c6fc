"""Gold layer: a star schema of two dimensions around the sales fact.

Surrogate keys number the dimension rows 1..N in a fixed total order, so a rebuild of the same
silver data gives the same keys. Lookups are plain left joins: repeated lookup keys multiply rows,
by design (``check_dimension_fanout`` reports them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleansing import prefer_master_source
from ..functions.text import match_key
from ..operators.joins import left_join, lookup_join
from ..operators.ordering import add_row_number
from ..schemas import GOLD, column_names
from ..session import materialize

CUSTOMER_COLUMNS = column_names(GOLD["dim_customers"])
PRODUCT_COLUMNS = column_names(GOLD["dim_products"])
FACT_COLUMNS = column_names(GOLD["fact_sales"])

# Source column -> business name, in output order.
PRODUCT_NAMES = {"prd_id": "product_id", "prd_key": "product_number", "prd_nm": "product_name",
                 "cat_id": "category_id", "cat": "category", "subcat": "subcategory",
                 "maintenance": "maintenance_required", "prd_cost": "cost", "prd_line": "product_line",
                 "prd_start_dt": "start_date"}
FACT_NAMES = {"sls_ord_num": "order_number", "product_key": "product_key", "customer_key": "customer_key",
              "sls_order_dt": "order_date", "sls_ship_dt": "shipping_date", "sls_due_dt": "due_date",
              "sls_sales": "sales_amount", "sls_quantity": "quantity", "sls_price": "price"}


def _ascending(columns: list[str]):
    return [F.col(c).asc_nulls_first() for c in columns]


def join_customer_demographics(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Customers with the ERP birth date and gender of every demographics row of their number."""
    demo = demographics.select(F.col("cid").alias("_a_cid"), "bdate", "gen")
    return left_join(customers, demo, match_key("cst_key"), match_key("_a_cid"))


def join_customer_location(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Customers with the country of every location row of their number."""
    loc = locations.select(F.col("cid").alias("_l_cid"), "cntry")
    return left_join(customers, loc, match_key("cst_key"), match_key("_l_cid"))


def join_product_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with category, subcategory and maintenance flag; no match leaves them NULL."""
    cats = categories.select(F.col("id").alias("_g_id"), "cat", "subcat", "maintenance")
    return left_join(products, cats, match_key("cat_id"), match_key("_g_id"))


def current_versions(products: DataFrame) -> DataFrame:
    """Product versions still open: no derived end date."""
    return products.where(F.col("prd_end_dt").isNull())


def business_projection(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Pick columns and give them business names (``{old: new}``, in output order)."""
    return df.select(*[F.col(old).alias(new) for old, new in names.items()])


def customer_surrogate_key(rows: DataFrame) -> DataFrame:
    """Number customer rows 1..N by id, then the other columns (a total order)."""
    return add_row_number(rows, _ascending(CUSTOMER_COLUMNS[1:]), "customer_key")


def product_surrogate_key(rows: DataFrame) -> DataFrame:
    """Number product rows 1..N by start date, product number, id, then the other columns."""
    order = ["start_date", "product_number", "product_id", "product_name", "category_id", "category",
             "subcategory", "maintenance_required", "cost", "product_line"]
    return add_row_number(rows, _ascending(order), "product_key")


def lookup_product_key(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines with the key of every current product version of their product number."""
    prod = products.select(F.col("product_key"), F.col("product_number").alias("_p_number"))
    return lookup_join(sales, prod, match_key("sls_prd_key"), match_key("_p_number"))


def lookup_customer_key(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines with the key of their customer; unmatched lines keep a NULL key."""
    cust = customers.select(F.col("customer_key"), F.col("customer_id").alias("_c_id"))
    return lookup_join(sales, cust, F.col("sls_cust_id"), F.col("_c_id"))


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers enriched with ERP birth date, gender and country, keyed 1..N by id."""
    enriched = join_customer_location(join_customer_demographics(customers, demographics), locations)
    rows = enriched.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_master_source("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"))
    return customer_surrogate_key(rows).select(*CUSTOMER_COLUMNS)


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category, keyed 1..N by start date and number."""
    enriched = join_product_category(current_versions(products), categories)
    rows = business_projection(enriched, PRODUCT_NAMES)
    return product_surrogate_key(rows).select(*PRODUCT_COLUMNS)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per cleaned sales line with the keys of its current product and its customer.

    The dimensions should be stored, since their rows are counted first. Customers, the larger dimension, come first: the keys of
    the lines are then counted before any join.
    """
    return business_projection(lookup_product_key(lookup_customer_key(sales, customers), products), FACT_NAMES)


def build_all(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three gold tables from the six silver tables.

    The dimensions are materialized once: the fact and every report join them, and their keys
    must be the same in each use.
    """
    customers = materialize(dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]))
    products = materialize(dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]))
    return {"dim_customers": customers, "dim_products": products,
            "fact_sales": fact_sales(silver["crm_sales_details"], products, customers)}


# DuckDB statements of the gold tables over the bronze tables, used by the tests as an independent
# statement of each result. They extend the silver expressions; ``{as_of}`` is the load time.
def _gold_ctes() -> str:
    from .silver import SILVER_CTES
    return SILVER_CTES + """,
gold_dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
      first_name NULLS FIRST, last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST,
      gender NULLS FIRST, birthdate NULLS FIRST, create_date NULLS FIRST) AS BIGINT) AS customer_key, *
  FROM (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
      c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
      coalesce(nullif(c.cst_gndr, 'n/a'), a.gen, 'n/a') AS gender, a.bdate AS birthdate,
      c.cst_create_date AS create_date
    FROM silver_crm_cust_info c
    LEFT JOIN silver_erp_cust_az12 a ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(a.cid, ' '))
    LEFT JOIN silver_erp_loc_a101 l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))) j),
gold_dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
      product_id NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
      subcategory NULLS FIRST, maintenance_required NULLS FIRST, cost NULLS FIRST,
      product_line NULLS FIRST) AS BIGINT) AS product_key, *
  FROM (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
      p.cat_id AS category_id, g.cat AS category, g.subcat AS subcategory,
      g.maintenance AS maintenance_required, p.prd_cost AS cost, p.prd_line AS product_line,
      p.prd_start_dt AS start_date
    FROM silver_crm_prd_info p
    LEFT JOIN silver_erp_px_cat_g1v2 g ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(g.id, ' '))
    WHERE p.prd_end_dt IS NULL) j),
gold_fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
    s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
    s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_crm_sales_details s
  LEFT JOIN gold_dim_products p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
  LEFT JOIN gold_dim_customers c ON s.sls_cust_id = c.customer_id)"""


GOLD_CTES = _gold_ctes()

GOLD_DIM_CUSTOMERS_SQL = "WITH " + GOLD_CTES + "\nSELECT * FROM gold_dim_customers"
GOLD_DIM_PRODUCTS_SQL = "WITH " + GOLD_CTES + "\nSELECT * FROM gold_dim_products"
GOLD_FACT_SALES_SQL = "WITH " + GOLD_CTES + "\nSELECT * FROM gold_fact_sales"
