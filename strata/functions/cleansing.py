"""The cleansing rules of the silver layer, one named column function per rule.

``normalize_country`` (country codes to names) lives in ``codes`` with the code tables.

Each takes column names or columns of the bronze row and returns the cleaned value. Within one
silver build every rule reads the raw row, even where the output reuses a column name.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .amounts import repaired_price, repaired_sales
from .codes import CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE, decode, normalize_country, prefer_master
from .dates import parse_yyyymmdd
from .text import col, strip_prefix_ci, trim_spaces


def trim_names(c) -> Column:
    """A name without leading and trailing spaces."""
    return trim_spaces(c)


def decode_marital_status(c) -> Column:
    """M -> Married, S -> Single, anything else (NULL and words included) -> n/a."""
    return decode(c, MARITAL_STATUS)


def decode_crm_gender(c) -> Column:
    """M -> Male, F -> Female, anything else -> n/a (full words are not codes here)."""
    return decode(c, CRM_GENDER)


def extract_category_id(product_key) -> Column:
    """First five characters of the product key, with '-' made '_'."""
    return F.translate(F.substring(col(product_key), 1, 5), "-", "_")


def extract_product_number(product_key) -> Column:
    """The product key from character 7 on ('' when shorter), trailing spaces kept."""
    k = col(product_key)
    return F.when(k.isNotNull(), F.substring(k, 7, 2147483647))


def default_missing_cost(c) -> Column:
    """A missing cost becomes 0; negative costs stay for the checks to report."""
    return F.coalesce(col(c), F.lit(0))


def decode_product_line(c) -> Column:
    """M -> Mountain, R -> Road, S -> Other Sales, T -> Touring, else n/a."""
    return decode(c, PRODUCT_LINE)


def truncate_to_date(c) -> Column:
    """The date part of a timestamp."""
    return col(c).cast("date")


def parse_int_dates(c) -> Column:
    """An integer yyyymmdd as a date; NULL unless eight digits forming a real date."""
    return parse_yyyymmdd(c)


def repair_sales_amount(sales, quantity, price) -> Column:
    return repaired_sales(sales, quantity, price)


def repair_unit_price(sales, quantity, price) -> Column:
    return repaired_price(sales, quantity, price)


def strip_key_prefix(c) -> Column:
    """One leading 'NAS' removed from a demographics id, in any case."""
    return strip_prefix_ci(c, "NAS")


def null_future_dates(c, as_of: _dt.datetime) -> Column:
    """Dates after the load day become NULL; the load day itself and very old dates stay."""
    return F.when(col(c) <= F.lit(as_of.date()), col(c))


def decode_erp_gender(c) -> Column:
    """F or Female -> Female, M or Male -> Male (any case and spacing), else n/a."""
    return decode(c, ERP_GENDER)


def strip_key_separators(c) -> Column:
    """Every '-' removed from a location id."""
    return F.translate(col(c), "-", "")


def prefer_master_source(master, fallback) -> Column:
    """The CRM value unless it is n/a, then the ERP value, then n/a."""
    return prefer_master(master, fallback)
