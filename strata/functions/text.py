"""String rules shared by the cleansing steps, the joins and the checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing spaces (U+0020 only; tabs and carriage returns stay)."""
    return F.trim(col(c))


def code_of(c) -> Column:
    """A free-text code as compared by the decoders: trimmed and upper-cased."""
    return F.upper(F.trim(col(c)))


def match_key(c) -> Column:
    """Join key of text ids: upper-cased, trailing spaces ignored, leading spaces kept.

    Ids are matched the way a case-insensitive database collation matches text (case and trailing
    spaces do not count), so the gold joins and the fan-out checks compare these keys.
    """
    return F.upper(F.rtrim(col(c)))


def has_leading_space(c) -> Column:
    """True when a value differs from its trimmed form with trailing spaces ignored.

    That is a value that starts with a space and holds something other than spaces. NULL and
    all-space values are not flagged (NULL yields NULL, which filters treat as false).
    """
    c = col(c)
    return F.rtrim(c) != F.trim(c)


def has_padding(c) -> Column:
    """True when a value carries a leading or a trailing space."""
    c = col(c)
    return c != F.trim(c)


def strip_prefix_ci(c, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched in any case."""
    return F.regexp_replace(col(c), "^(?i)" + prefix, "")


def file_kind(file_name) -> Column:
    """Last path part of a landed file name, lower-cased: the extract kind."""
    return F.lower(F.element_at(F.split(col(file_name), "/"), -1))
