"""Runnable jobs: each takes a session and the folder of source tables and returns a DataFrame.

The source folder holds the six bronze tables as delivered (``crm_cust_info.parquet`` and so on)
and ``landed_lines.parquet``, the raw lines of the CSV extracts in the landing zone. Jobs whose
purpose is to store tables write them under the warehouse root (``spark.strata.warehouse.dir``, or a
folder under the catalog's warehouse directory). Jobs that start from landed lines keep their
own warehouse, so they never replace tables built from the delivered bronze tables.

The run's clock ``as_of`` comes from the session setting ``spark.strata.as_of`` (default: now).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import (approx, checks, costing, customer_keys, customers, deliveries, demand, gold, profiling, reconcile,
                    repeat_purchases, reports, silver)
from .functions.text import file_kind
from .plans.warehouse import Warehouse
from .schemas import BRONZE, SOURCE_FILES
from .session import materialize, resolve_as_of, warehouse_root
from .sources.landing import parse_lines, sorted_lines
from .sources.tables import read_bronze, read_table
from .streaming import customer_upserts, daily_totals, sales_ingest
from .streaming.common import table_stream_path


class Run:
    """Lazily built layers of one run over a source folder, with one ``as_of``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = resolve_as_of(spark)
        self._bronze = self._silver = self._gold = None

    @property
    def bronze(self) -> dict[str, DataFrame]:
        if self._bronze is None:
            self._bronze = read_bronze(self.spark, self.source_dir)
        return self._bronze

    @property
    def silver(self) -> "_Silver":
        """Silver tables, each built only when first used."""
        if self._silver is None:
            self._silver = _Silver(self)
        return self._silver

    @property
    def gold(self) -> "_Gold":
        """Gold tables, each built (and its dimensions materialized) only when first used."""
        if self._gold is None:
            self._gold = _Gold(self)
        return self._gold

    def landed_lines(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "landed_lines")

    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, warehouse_root(self.spark, self.source_dir))

    def landing_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, warehouse_root(self.spark, self.source_dir) + "-landing")


class _Silver:
    """Silver tables of one run, built on first access."""

    def __init__(self, run: Run):
        self.run = run
        self.tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            self.tables[name] = silver.BUILDS[name](self.run.bronze[name], self.run.as_of)
        return self.tables[name]


class _Gold:
    """Gold tables of one run, built on first access."""

    def __init__(self, run: Run):
        self.run = run
        self.tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            s = self.run.silver
            if name == "dim_customers":
                built = materialize(gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]))
            elif name == "dim_products":
                built = materialize(gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]))
            elif name == "fact_sales":
                built = gold.fact_sales(s["crm_sales_details"], self["dim_products"], self["dim_customers"])
            else:
                raise KeyError(name)
            self.tables[name] = built
        return self.tables[name]


# Bronze from landed extracts ------------------------------------------------------------------

def csv_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed sales extract lines parsed by position into typed rows, with file name and line number.

    Lines that do not parse are set aside in bronze ``sales_details_scan_rejects`` with their file
    name, line number, text and reason.
    """
    run = Run(spark, source_dir)
    rows, rejects = parse_lines(run.landed_lines(), SOURCE_FILES["crm_sales_details"], BRONZE["crm_sales_details"])
    run.landing_warehouse().replace("bronze", "sales_details_scan_rejects", rejects)
    return rows


def rejected_landed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed extract line the bronze parse sets aside, across all six kinds, with the reason.

    Gives a data steward the file, line number and text to fix at the source.
    """
    return (sorted_lines(Run(spark, source_dir).landed_lines()).where("reason IS NOT NULL")
            .select("table_name", "file_name", "line_no", "line", "reason"))


def _bronze_job(table: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        run = Run(spark, source_dir)
        stored, _, _ = run.landing_warehouse().load_bronze_table(run.landed_lines(), table)
        return stored
    job.__name__ = f"bronze_{table}"
    job.__doc__ = f"Replace bronze {table} with every valid landed line of its extract kind."
    return job


bronze_crm_cust_info = _bronze_job("crm_cust_info")
bronze_crm_prd_info = _bronze_job("crm_prd_info")
bronze_crm_sales_details = _bronze_job("crm_sales_details")
bronze_erp_cust_az12 = _bronze_job("erp_cust_az12")
bronze_erp_loc_a101 = _bronze_job("erp_loc_a101")
bronze_erp_px_cat_g1v2 = _bronze_job("erp_px_cat_g1v2")


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the six landed extract kinds into bronze in order; rows loaded and rejected per table."""
    run = Run(spark, source_dir)
    return run.landing_warehouse().load_bronze(run.landed_lines())


def merge_customer_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert every delivered customer record into the stored customers, newest per id winning.

    The merged table is written to bronze ``crm_cust_info_merged``; delivered lines that do not
    parse are set aside in ``cust_info_rejects``.
    """
    run = Run(spark, source_dir)
    parsed, rejects = parse_lines(run.landed_lines(), SOURCE_FILES["crm_cust_info"], BRONZE["crm_cust_info"])
    merged = customers.merge_customer_deliveries(run.bronze["crm_cust_info"], parsed)
    wh = run.warehouse()
    wh.replace("bronze", "cust_info_rejects", rejects)
    stored, _ = wh.replace("bronze", "crm_cust_info_merged", merged)
    return stored


def delivery_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which extracts each landed delivery holds, whether their headers fit and how many lines will load."""
    return deliveries.delivery_status(Run(spark, source_dir).landed_lines())


def apply_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add all landed deliveries that are new to a warehouse started from the bronze tables; the updated sales fact."""
    run = Run(spark, source_dir)
    wh = Warehouse(spark, warehouse_root(spark, source_dir) + "-deliveries")
    return deliveries.apply_deliveries(wh, run.bronze, run.landed_lines(), run.as_of)


def withdraw_landed_file(spark: SparkSession, source_dir: str, file_name: str | None = None) -> DataFrame:
    """Take one landed file back out of a warehouse that holds all deliveries; the corrected sales fact.

    Without a ``file_name`` it is the latest customer extract.
    """
    run = Run(spark, source_dir)
    lines = run.landed_lines()
    wh = Warehouse(spark, warehouse_root(spark, source_dir) + "-withdrawals")
    fact = deliveries.apply_deliveries(wh, run.bronze, lines, run.as_of)
    if file_name is None:
        file_name = lines.where(file_kind("file_name") == SOURCE_FILES["crm_cust_info"]).agg(F.max("file_name")).first()[0]
    return fact if file_name is None else deliveries.withdraw_file(wh, file_name, run.as_of)


def persistent_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate keys of all stored and delivered customers; keys given by earlier runs stay."""
    run = Run(spark, source_dir)
    landed, _ = parse_lines(run.landed_lines(), SOURCE_FILES["crm_cust_info"], BRONZE["crm_cust_info"])
    return customer_keys.assign_customer_keys(run.warehouse().path("gold", "customer_keys"), run.bronze["crm_cust_info"], landed)


# Silver ---------------------------------------------------------------------------------------

def _silver_job(table: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        run = Run(spark, source_dir)
        stored, _ = run.warehouse().replace("silver", table, run.silver[table])
        return stored
    job.__name__ = f"silver_{table}"
    job.__doc__ = f"Clean bronze {table} and replace silver {table} with the result."
    return job


silver_crm_cust_info = _silver_job("crm_cust_info")
silver_crm_prd_info = _silver_job("crm_prd_info")
silver_crm_sales_details = _silver_job("crm_sales_details")
silver_erp_cust_az12 = _silver_job("erp_cust_az12")
silver_erp_loc_a101 = _silver_job("erp_loc_a101")
silver_erp_px_cat_g1v2 = _silver_job("erp_px_cat_g1v2")


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the six silver tables from the bronze tables in order; rows written per table."""
    run = Run(spark, source_dir)
    return run.warehouse().load_silver(run.bronze, run.as_of)


# Gold -----------------------------------------------------------------------------------------

def gold_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension, keyed 1..N."""
    return Run(spark, source_dir).gold["dim_customers"]


def gold_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension of current versions, keyed 1..N."""
    return Run(spark, source_dir).gold["dim_products"]


def gold_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact with the surrogate keys of its product and customer."""
    return Run(spark, source_dir).gold["fact_sales"]


def load_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store both dimensions, then the fact built on the stored dimensions; rows written."""
    run = Run(spark, source_dir)
    return run.warehouse().load_gold(run.silver)


def publish_gold_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store gold and name its three tables in layer ``gold``; one row per published column."""
    run = Run(spark, source_dir)
    wh = run.warehouse()
    wh.load_gold(run.silver)
    return wh.publish_gold_views()


def live_gold_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the published sales fact shows after silver was reloaded from landed extracts, without publishing again."""
    run = Run(spark, source_dir)
    wh = Warehouse(spark, warehouse_root(spark, source_dir) + "-live")
    wh.load_silver(run.bronze, run.as_of, gold_next=True)
    wh.load_gold({t: wh.read("silver", t) for t in BRONZE})
    wh.publish_gold_views(follow=True)
    wh.load_bronze(run.landed_lines())
    wh.load_silver({t: wh.read("bronze", t) for t in BRONZE}, run.as_of)
    return spark.table("gold.fact_sales")


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole load from landed extracts to gold; one audit row per table written."""
    run = Run(spark, source_dir)
    return run.landing_warehouse().load_all(run.landed_lines(), run.as_of)


def reload_after_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restart the whole load from the beginning and report every table's row count.

    Every table is replaced whole, so whatever a stopped run left behind is gone afterwards.
    """
    run = Run(spark, source_dir)
    wh = run.landing_warehouse()
    wh.load_all(run.landed_lines(), run.as_of)
    return wh.table_counts()


# Checks ---------------------------------------------------------------------------------------

def _silver_check(name: str, table: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return getattr(checks, name)(Run(spark, source_dir).silver[table])
    job.__name__ = name
    job.__doc__ = getattr(checks, name).__doc__ or f"Data-quality {name.split('_')[0]} on silver {table}."
    return job


check_customer_id = _silver_check("check_customer_id", "crm_cust_info")
check_customer_key_spaces = _silver_check("check_customer_key_spaces", "crm_cust_info")
profile_marital_status = _silver_check("profile_marital_status", "crm_cust_info")
check_product_id = _silver_check("check_product_id", "crm_prd_info")
check_product_name_spaces = _silver_check("check_product_name_spaces", "crm_prd_info")
check_product_cost = _silver_check("check_product_cost", "crm_prd_info")
profile_product_line = _silver_check("profile_product_line", "crm_prd_info")
check_product_date_order = _silver_check("check_product_date_order", "crm_prd_info")
check_sales_date_order = _silver_check("check_sales_date_order", "crm_sales_details")
check_sales_consistency = _silver_check("check_sales_consistency", "crm_sales_details")
profile_erp_gender = _silver_check("profile_erp_gender", "erp_cust_az12")
profile_country = _silver_check("profile_country", "erp_loc_a101")
check_category_spaces = _silver_check("check_category_spaces", "erp_px_cat_g1v2")
profile_maintenance = _silver_check("profile_maintenance", "erp_px_cat_g1v2")


def check_raw_due_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze due dates that are not plausible yyyymmdd values."""
    return checks.check_raw_due_dates(Run(spark, source_dir).bronze["crm_sales_details"])


def check_raw_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bronze order, ship or due date that is implausible or that cleaning turns into NULL."""
    return checks.check_raw_sales_dates(Run(spark, source_dir).bronze["crm_sales_details"])


def check_birthdate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct silver birth dates before 1924 or after the load time."""
    run = Run(spark, source_dir)
    return checks.check_birthdate_range(run.silver["erp_cust_az12"], run.as_of)


def check_customer_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate keys repeated in the customer dimension."""
    return checks.check_customer_key_unique(Run(spark, source_dir).gold["dim_customers"])


def check_product_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate keys repeated in the product dimension."""
    return checks.check_product_key_unique(Run(spark, source_dir).gold["dim_products"])


def check_fact_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales facts whose customer or product key finds no dimension row."""
    g = Run(spark, source_dir).gold
    return checks.check_fact_orphans(g["fact_sales"], g["dim_customers"], g["dim_products"])


def check_dimension_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lookup keys that match more than once and so multiply gold rows."""
    run = Run(spark, source_dir)
    s = run.silver
    return checks.check_dimension_fanout(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"],
                                         s["erp_px_cat_g1v2"], s["crm_prd_info"], run.gold["dim_products"])


def check_unmatched_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category ids of current products missing from the category lookup."""
    run = Run(spark, source_dir)
    return checks.check_unmatched_categories(run.gold["dim_products"], run.silver["erp_px_cat_g1v2"])


def run_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the nineteen checks and profiles on one stored build and summarise each result.

    Silver and gold are stored first, so every check reads the same rows.
    """
    run = Run(spark, source_dir)
    wh = run.warehouse()
    wh.load_silver(run.bronze, run.as_of, gold_next=True)
    stored_silver = {t: wh.read("silver", t) for t in BRONZE}
    wh.load_gold(stored_silver)
    stored_gold = {t: wh.read("gold", t) for t in ("dim_customers", "dim_products", "fact_sales")}
    return checks.summarize(checks.suite_results(run.bronze, stored_silver, stored_gold, run.as_of))


# Reports --------------------------------------------------------------------------------------

def _fact_report(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(Run(spark, source_dir).gold["fact_sales"])
    job.__name__, job.__doc__ = fn.__name__, fn.__doc__
    return job


def _product_report(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        g = Run(spark, source_dir).gold
        return fn(g["fact_sales"], g["dim_products"])
    job.__name__, job.__doc__ = fn.__name__, fn.__doc__
    return job


def _customer_report(fn, with_as_of: bool = False):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        run = Run(spark, source_dir)
        g = run.gold
        if with_as_of:
            return fn(g["fact_sales"], g["dim_customers"], run.as_of)
        return fn(g["fact_sales"], g["dim_customers"])
    job.__name__, job.__doc__ = fn.__name__, fn.__doc__
    return job


def sales_by_year_category_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total sales by order year, product category and customer country."""
    g = Run(spark, source_dir).gold
    return reports.sales_by_year_category_country(g["fact_sales"], g["dim_products"], g["dim_customers"])


sales_trend_by_month = _fact_report(reports.sales_trend_by_month)
sales_cumulative_by_month = _fact_report(reports.sales_cumulative_by_month)
new_customers_by_month = _fact_report(reports.new_customers_by_month)
customer_retention_cohorts = _fact_report(reports.customer_retention_cohorts)
order_totals = _fact_report(reports.order_totals)
shipping_lead_times = _fact_report(reports.shipping_lead_times)
product_pairs_in_orders = _fact_report(reports.product_pairs_in_orders)
approx_distinct_customers_by_month = _fact_report(approx.approx_distinct_customers_by_month)
heavy_hitter_products = _fact_report(approx.heavy_hitter_products)

product_performance_yearly = _product_report(reports.product_performance_yearly)
category_share_of_sales = _product_report(reports.category_share_of_sales)
top_products_by_revenue = _product_report(reports.top_products_by_revenue)
product_line_mix = _product_report(reports.product_line_mix)
gross_margin_by_category = _product_report(reports.gross_margin_by_category)
approx_sales_quantiles = _product_report(approx.approx_sales_quantiles)

sales_by_country_gender = _customer_report(reports.sales_by_country_gender)
customer_order_summary = _customer_report(reports.customer_order_summary, with_as_of=True)
sales_by_age_band = _customer_report(reports.sales_by_age_band, with_as_of=True)
dormant_customers = _customer_report(reports.dormant_customers, with_as_of=True)
customer_segments = _customer_report(reports.customer_segments, with_as_of=True)


def product_cost_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products counted per category and cost band."""
    return reports.product_cost_ranges(Run(spark, source_dir).gold["dim_products"])


def margin_at_order_date_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly gross margin per product, each sales line at the cost valid on its order date."""
    s = Run(spark, source_dir).silver
    return costing.margin_at_order_date_cost(s["crm_sales_details"], s["crm_prd_info"])


def order_backlog_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines and revenue that were ordered but not yet shipped at the end of each day."""
    return demand.order_backlog_by_day(Run(spark, source_dir).silver["crm_sales_details"])


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """All current products in classes A, B and C by their share of revenue."""
    g = Run(spark, source_dir).gold
    return demand.product_abc_classes(g["fact_sales"], g["dim_products"])


def forecast_product_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's monthly units for the next three months, with a backtest over the last six."""
    run = Run(spark, source_dir)
    return demand.forecast_product_demand(run.silver["crm_sales_details"], run.as_of)


def reconcile_sales_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, how much revenue cleaning repaired and how much the gold joins added by matching twice."""
    run = Run(spark, source_dir)
    return reconcile.reconcile_sales_layers(run.bronze["crm_sales_details"], run.silver["crm_sales_details"], run.gold["fact_sales"])


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM customer ids grouped transitively through shared customer numbers."""
    return customers.customer_identity_groups(Run(spark, source_dir).bronze["crm_cust_info"])


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per person, merged from all customer ids registered for them, with orders and revenue counted once."""
    run = Run(spark, source_dir)
    return customers.customer_master(customers.customer_identity_groups(run.bronze["crm_cust_info"]),
                                     run.gold["dim_customers"], run.silver["crm_sales_details"])


def repeat_purchase_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each customer orders again within 90 days, with a backtest over the last 90."""
    run = Run(spark, source_dir)
    return repeat_purchases.repeat_purchase_forecast(run.silver["crm_sales_details"], run.as_of.date())


def profile_source_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, padded and distinct values and the range of every column of the six source tables."""
    return profiling.profile_columns(Run(spark, source_dir).bronze)


# Streams --------------------------------------------------------------------------------------

def stream_sales_extract_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest landed sales lines as a stream into bronze, each valid line exactly once."""
    run = Run(spark, source_dir)
    root = run.landing_warehouse().root
    return sales_ingest.run(spark, table_stream_path(source_dir, "landed_lines"), None, root)


def stream_customer_upserts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply landed customer records as a stream of upserts to a customer table keyed by id."""
    run = Run(spark, source_dir)
    root = run.landing_warehouse().root
    return customer_upserts.run(spark, run.bronze["crm_cust_info"],
                                table_stream_path(source_dir, "landed_lines"), None, root)


def stream_daily_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain daily sales totals as raw sales lines stream in, late lines included."""
    run = Run(spark, source_dir)
    return daily_totals.run(spark, table_stream_path(source_dir, "crm_sales_details"), None,
                            run.warehouse().root, run.as_of)
