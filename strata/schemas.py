"""Table schemas of the three layers and the extract file each bronze table comes from."""

from __future__ import annotations

from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, TS = StringType(), IntegerType(), LongType(), DateType(), TimestampNTZType()

# Bronze: typed copies of the source extracts, nothing cleaned.
BRONZE = {
    "crm_cust_info": _schema(("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
                             ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D)),
    "crm_prd_info": _schema(("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", I),
                            ("prd_line", S), ("prd_start_dt", TS), ("prd_end_dt", TS)),
    "crm_sales_details": _schema(("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L),
                                 ("sls_order_dt", I), ("sls_ship_dt", I), ("sls_due_dt", I),
                                 ("sls_sales", I), ("sls_quantity", I), ("sls_price", I)),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S)),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S)),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

# Extract file name of each bronze table, as delivered by the source systems (matched ignoring case).
SOURCE_FILES = {
    "crm_cust_info": "cust_info.csv",
    "crm_prd_info": "prd_info.csv",
    "crm_sales_details": "sales_details.csv",
    "erp_cust_az12": "CUST_AZ12.csv",
    "erp_loc_a101": "LOC_A101.csv",
    "erp_px_cat_g1v2": "PX_CAT_G1V2.csv",
}

# Fixed load order of the bronze and silver layers.
TABLE_ORDER = ["crm_cust_info", "crm_prd_info", "crm_sales_details",
               "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]

LOAD_TIME = ("dwh_create_date", TS)

# Silver: cleaned tables, each stamped with the load time.
SILVER = {
    "crm_cust_info": _schema(("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
                             ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D), LOAD_TIME),
    "crm_prd_info": _schema(("prd_id", L), ("cat_id", S), ("prd_key", S), ("prd_nm", S), ("prd_cost", I),
                            ("prd_line", S), ("prd_start_dt", D), ("prd_end_dt", D), LOAD_TIME),
    "crm_sales_details": _schema(("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L),
                                 ("sls_order_dt", D), ("sls_ship_dt", D), ("sls_due_dt", D),
                                 ("sls_sales", I), ("sls_quantity", I), ("sls_price", I), LOAD_TIME),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S), LOAD_TIME),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S), LOAD_TIME),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S), LOAD_TIME),
}

# Gold: the star schema, with the catalog's business column names.
GOLD = {
    "dim_customers": _schema(("customer_key", L), ("customer_id", L), ("customer_number", S),
                             ("first_name", S), ("last_name", S), ("country", S), ("marital_status", S),
                             ("gender", S), ("birthdate", D), ("create_date", D)),
    "dim_products": _schema(("product_key", L), ("product_id", L), ("product_number", S),
                            ("product_name", S), ("category_id", S), ("category", S), ("subcategory", S),
                            ("maintenance_required", S), ("cost", I), ("product_line", S),
                            ("start_date", D)),
    "fact_sales": _schema(("order_number", S), ("product_key", L), ("customer_key", L),
                          ("order_date", D), ("shipping_date", D), ("due_date", D),
                          ("sales_amount", I), ("quantity", I), ("price", I)),
}

GOLD_ORDER = ["dim_customers", "dim_products", "fact_sales"]


def column_names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
