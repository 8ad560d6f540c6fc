"""Parsing landed CSV extract lines into typed rows.

The landing zone holds the raw text lines of each delivered file (``file_name``, ``line_no``,
``line``). Parsing works line by line, so it is a narrow, fully parallel step: line 1 of every
file is its header and is skipped, one trailing carriage return is dropped, and the rest splits at
every comma (quotes are ordinary characters). A line is valid when it has exactly one field per
column and every non-empty field converts exactly; an empty field is NULL and other text is kept
as it is. Invalid lines are set aside with a reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DateType, IntegerType, LongType, StringType, StructType,
                               TimestampNTZType)

from ..functions.text import file_kind
from ..schemas import BRONZE, SOURCE_FILES

_INTEGER = r"\A-?[0-9]+\z"
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

REJECT_COLUMNS = ["file_name", "line_no", "line", "reason"]


def _convert(raw: Column, dtype: DataType) -> Column:
    """Exact conversion of a non-empty field; NULL when the text does not convert."""
    if isinstance(dtype, StringType):
        return raw
    if isinstance(dtype, (IntegerType, LongType)):
        return F.when(raw.rlike(_INTEGER), raw.try_cast(dtype))
    if isinstance(dtype, DateType):
        return F.when(raw.rlike(_ISO_DATE), F.try_to_date(raw, "yyyy-MM-dd"))
    if isinstance(dtype, TimestampNTZType):
        return F.when(raw.rlike(_ISO_DATE), F.try_to_date(raw, "yyyy-MM-dd")).cast(dtype)
    raise TypeError(f"unsupported column type {dtype}")


def data_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Non-empty data lines of every landed file of ``kind`` (the file name, matched ignoring case).

    Adds ``_text``: the line without one trailing carriage return.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    return (lines.where((file_kind("file_name") == kind.lower()) & (F.col("line_no") != 1))
            .withColumn("_text", text)
            .where(F.col("_text") != ""))


def _once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add ``columns`` through a generator, which the optimizer does not inline into later filters.

    Without it a filter on a derived column is pushed below its projection with the expression
    substituted, so an expensive parse would run once per reference instead of once per row.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def _values(fields: Column, schema: StructType) -> list[Column]:
    """The typed columns of ``schema`` from a line's fields, by position."""
    raws = [F.get(fields, i) for i in range(len(schema.fields))]
    return [F.when(raw != "", _convert(raw, f.dataType)).alias(f.name) for raw, f in zip(raws, schema.fields)]


def _reason(fields: Column, schema: StructType) -> Column:
    """Why a line's fields do not fit ``schema``; NULL when they do."""
    problems = [F.when((F.get(fields, i) != "") & value.isNull(), F.lit(f"{f.name} does not convert to {f.dataType.simpleString()}"))
                for i, (f, value) in enumerate(zip(schema.fields, _values(fields, schema)))]
    width, found = len(schema.fields), F.size(fields)
    return F.coalesce(F.when(found != width, F.format_string(f"expected {width} fields, found %d", found)), *problems)


def parse_lines(lines: DataFrame, kind: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Parse the landed lines of one extract kind by position into ``schema``.

    Returns ``(rows, rejects)``: rows carry ``file_name``, ``line_no`` and the schema's columns;
    rejects carry ``file_name``, ``line_no``, ``line`` and ``reason``.
    """
    body = _once(data_lines(lines, kind), F.split(F.col("_text"), ",", -1).alias("_fields"))
    fields = F.col("_fields")
    parsed = _once(body.select("file_name", "line_no", "line", "_fields"), _reason(fields, schema).alias("_reason"), *_values(fields, schema))
    rows = parsed.where(F.col("_reason").isNull()).select("file_name", "line_no", *[f.name for f in schema.fields])
    rejects = parsed.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_reason").alias("reason"))
    return rows, rejects


def sorted_lines(lines: DataFrame) -> DataFrame:
    """All landed lines with the table they belong to, judged in one pass over every extract kind.

    Adds ``table_name`` (NULL for files of no known kind), ``text`` (the line without one trailing carriage
    return), ``fields`` (NULL for headers, empty lines and unknown kinds) and ``reason``, which is
    NULL for lines that load.
    """
    kind = file_kind("file_name")
    table = F.coalesce(*[F.when(kind == file.lower(), F.lit(t)) for t, file in SOURCE_FILES.items()])
    named = _once(lines.select("file_name", "line_no", "line"), table.alias("table_name"), F.regexp_replace("line", r"\r\z", "").alias("text"))
    is_data = F.col("table_name").isNotNull() & (F.col("line_no") != 1) & (F.col("text") != "")
    split = _once(named, F.when(is_data, F.split("text", ",", -1)).alias("fields"))
    reasons = [F.when(F.col("table_name") == t, _reason(F.col("fields"), BRONZE[t])) for t in SOURCE_FILES]
    return _once(split, F.when(F.col("fields").isNotNull(), F.coalesce(*reasons)).alias("reason"))


def typed_rows(sorted_rows: DataFrame, table: str) -> DataFrame:
    """The valid lines of one table from ``sorted_lines``: ``file_name``, ``line_no`` and its typed columns."""
    valid = (F.col("table_name") == table) & F.col("fields").isNotNull() & F.col("reason").isNull()
    return sorted_rows.where(valid).select("file_name", "line_no", *_values(F.col("fields"), BRONZE[table]))


def _duckdb_value(i: int, name: str, dtype: DataType) -> tuple[str, str]:
    """DuckDB expression and validity test of field ``i`` (1-based) of ``parts``."""
    raw = f"parts[{i}]"
    if isinstance(dtype, StringType):
        return f"NULLIF({raw}, '') AS {name}", "TRUE"
    if isinstance(dtype, (IntegerType, LongType)):
        sql_type = "INTEGER" if isinstance(dtype, IntegerType) else "BIGINT"
        ok = f"({raw} = '' OR (regexp_full_match({raw}, '-?[0-9]+') AND TRY_CAST({raw} AS {sql_type}) IS NOT NULL))"
        return f"CASE WHEN {raw} <> '' THEN TRY_CAST({raw} AS {sql_type}) END AS {name}", ok
    parsed = f"CAST(try_strptime({raw}, '%Y-%m-%d') AS DATE)"
    ok = f"({raw} = '' OR (regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {parsed} IS NOT NULL))"
    if isinstance(dtype, TimestampNTZType):
        return f"CASE WHEN {raw} <> '' THEN CAST({parsed} AS TIMESTAMP) END AS {name}", ok
    return f"CASE WHEN {raw} <> '' THEN {parsed} END AS {name}", ok


def landed_rows_sql(kind: str, schema: StructType) -> str:
    """DuckDB statement of ``parse_lines`` rows over a ``landed_lines`` table, used by the tests."""
    values, checks = zip(*[_duckdb_value(i + 1, f.name, f.dataType) for i, f in enumerate(schema.fields)])
    return f"""
SELECT file_name, line_no, {', '.join(values)}
FROM (
  SELECT file_name, line_no, string_split(text, ',') AS parts
  FROM (
    SELECT file_name, line_no,
      CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
    FROM landed_lines
    WHERE lower(regexp_extract(file_name, '[^/]*$')) = '{kind.lower()}' AND line_no <> 1) t
  WHERE text <> '') f
WHERE len(parts) = {len(schema.fields)} AND {' AND '.join(checks)}
"""


def landed_data_lines_sql(kind: str) -> str:
    """DuckDB statement of the non-empty data lines of one kind (parsed or rejected)."""
    return f"""
SELECT file_name, line_no FROM landed_lines
WHERE lower(regexp_extract(file_name, '[^/]*$')) = '{kind.lower()}' AND line_no <> 1
  AND (CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END) <> ''
"""


def rejected_lines_sql(kind: str, schema: StructType, table_name: str) -> str:
    """DuckDB statement of the lines of one kind that ``parse_lines`` sets aside (without reason)."""
    return f"""
SELECT '{table_name}' AS table_name, d.file_name, d.line_no, l.line
FROM ({landed_data_lines_sql(kind)}) d
JOIN landed_lines l ON l.file_name = d.file_name AND l.line_no = d.line_no
WHERE NOT EXISTS (SELECT 1 FROM ({landed_rows_sql(kind, schema)}) r
                  WHERE r.file_name = d.file_name AND r.line_no = d.line_no)"""
