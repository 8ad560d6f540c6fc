"""Code tables of the source systems and the decoder that applies them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import code_of, col

# CRM marital status codes.
MARITAL_STATUS = {"M": "Married", "S": "Single"}

# CRM gender codes (single letters only).
CRM_GENDER = {"M": "Male", "F": "Female"}

# CRM product line codes.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender values: letters and full words.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# ERP country codes.
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}

NOT_AVAILABLE = "n/a"


def decode(c, mapping: dict[str, str], default=NOT_AVAILABLE) -> Column:
    """Map a code, compared trimmed and upper-cased, to its label; anything else gives ``default``.

    ``default`` may be a column, so unknown codes can pass through unchanged.
    """
    key = code_of(c)
    expr = None
    for code, label in mapping.items():
        cond = key == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(fallback)


def normalize_country(c) -> Column:
    """Country codes to names; blank or NULL to 'n/a'; other values returned as typed."""
    raw = col(c)
    blank = raw.isNull() | (F.trim(raw) == F.lit(""))
    return F.when(blank, F.lit(NOT_AVAILABLE)).otherwise(decode(raw, COUNTRY, raw))


def prefer_master(master, fallback) -> Column:
    """The master system's value unless it is 'n/a'; then the other system's; then 'n/a'."""
    return F.coalesce(F.nullif(col(master), F.lit(NOT_AVAILABLE)), col(fallback), F.lit(NOT_AVAILABLE))
