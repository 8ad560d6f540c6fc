"""The warehouse: bronze, silver and gold tables stored as Parquet under one root folder.

Each table is stored as Parquet at
``<root>/<layer>/<table>/<build>``. A load writes a new build of a table, and the newest finished build
is the table. So rerunning a load, or restarting one that stopped part-way, leaves no leftover or
doubled rows, loads may overlap, and results read earlier stay readable. Older builds can be
removed once nothing reads them. Layer jobs run their tables in a fixed order and stop at the first
failure, leaving later tables untouched.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..schemas import BRONZE, GOLD, GOLD_ORDER, SILVER, SOURCE_FILES, TABLE_ORDER
from ..sources.csv_files import read_csv_extract
from ..sources.landing import REJECT_COLUMNS, parse_lines, sorted_lines, typed_rows
from ..session import materialize, new_build, newest_build
from . import gold, silver

COMPRESSION = "zstd"  # of stored tables: builds are kept, and each is written whole
FOLLOWS = "strata.follows"  # on a published gold table: the root of the warehouse whose loads move it

_KNOWN_SCHEMAS = {**{("bronze", t): s for t, s in BRONZE.items()},
                  **{("silver", t): s for t, s in SILVER.items()},
                  **{("gold", t): s for t, s in GOLD.items()}}

log = logging.getLogger(__name__)

AUDIT_SCHEMA = "layer string, table_name string, status string, row_count bigint, seconds double, error string"


class LoadFailed(RuntimeError):
    """A layer job stopped at a failing table; ``audit`` holds the rows written so far."""

    def __init__(self, message: str, audit: list[tuple]):
        super().__init__(message)
        self.audit = audit


class Warehouse:
    """Tables of the three layers under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written: dict[tuple[str, str], DataFrame] = {}

    def path(self, layer: str, table: str) -> str:
        """The folder of the table's builds."""
        return f"{self.root}/{layer}/{table}"

    def current(self, layer: str, table: str) -> str:
        """The newest finished build of a table."""
        build = newest_build(self.spark, self.path(layer, table))
        if build is None:
            raise FileNotFoundError(f"{layer}.{table} has not been loaded under {self.root}")
        return build

    def read(self, layer: str, table: str, schema=None) -> DataFrame:
        """A stored table; with its ``schema`` given, no job is spent reading file footers."""
        schema = schema or _KNOWN_SCHEMAS.get((layer, table))
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self.current(layer, table))

    def create_layers(self) -> None:
        """Create the three layer databases in the session catalog if they are missing."""
        for layer in ("bronze", "silver", "gold"):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")

    def create_layer_tables(self, reset: bool = False) -> DataFrame:
        """Create the layer databases and the twelve typed bronze and silver tables.

        Existing tables are kept unless ``reset``, which replaces each with an empty table of its
        schema. Returns one row per table: layer, table_name and column count.
        """
        self.create_layers()
        rows = []
        for layer, schemas in (("bronze", BRONZE), ("silver", SILVER)):
            for table in TABLE_ORDER:
                schema = schemas[table]
                if reset or newest_build(self.spark, self.path(layer, table)) is None:
                    self.full_refresh(layer, table, self.spark.createDataFrame([], schema))
                self.publish(layer, table, schema)
                rows.append((layer, table, len(schema.fields)))
        return self.spark.createDataFrame(rows, "layer string, table_name string, column_count int")

    def full_refresh(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Empty a table and fill it with ``df``; a rerun adds no duplicates."""
        stored, _ = self.replace(layer, table, df)
        return stored

    def publish(self, layer: str, table: str, schema=None) -> None:
        """Name a stored table ``<layer>.<table>`` in the catalog, pointing at its newest build.

        Loads leave published names alone: a name keeps its rows until it is published again, except for gold names
        that follow their warehouse (see ``publish_gold_views``).

        With ``schema`` given the catalog entry is created without reading the files.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        self.spark.sql(f"DROP TABLE IF EXISTS {layer}.{table}")
        self.spark.catalog.createTable(f"{layer}.{table}", path=self.current(layer, table), source="parquet",
                                       schema=schema)

    def replace(self, layer: str, table: str, df: DataFrame) -> tuple[DataFrame, int]:
        """Write ``df`` as the new build of a table; returns the stored rows and their number.

        Rows are counted by an observation on the write itself, not by a second pass.
        """
        obs = Observation(f"{layer}_{table}_{time.time_ns()}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        build = new_build(self.path(layer, table))
        observed.write.parquet(build, compression=COMPRESSION)
        stored = self.written[layer, table] = self.spark.read.schema(df.schema).parquet(build)
        return stored, int(obs.get["rows"])

    # Bronze -------------------------------------------------------------------------------

    def load_bronze_table(self, lines: DataFrame, table: str) -> tuple[DataFrame, int, int]:
        """Parse one extract kind from the landed lines and replace its bronze table.

        Invalid lines go to ``<table>_rejects`` with file name, line number, text and reason.
        """
        rows, rejects = parse_lines(lines, SOURCE_FILES[table], BRONZE[table])
        _, n_rejected = self.replace("bronze", f"{table}_rejects", rejects)
        stored, n_loaded = self.replace("bronze", table, rows.drop("file_name", "line_no"))
        return stored, n_loaded, n_rejected

    def load_bronze_files(self, source_folder: str, mode: str = "FAILFAST",
                          audit: list | None = None) -> DataFrame:
        """Load the six bronze tables straight from delivered CSV files, in the fixed order.

        Each table reads every file named like its extract (matched ignoring case) anywhere under
        ``source_folder``, for example ``source_crm/cust_info.csv``. With ``FAILFAST`` the first
        value that does not convert fails the load and later tables stay untouched.
        Returns (table_name, rows_loaded).
        """
        report = []
        for table in TABLE_ORDER:
            with _audited(audit, "bronze", table) as entry:
                pattern = "".join(f"[{ch.lower()}{ch.upper()}]" if ch.isalpha() else ch for ch in SOURCE_FILES[table])
                df = read_csv_extract(self.spark, source_folder, BRONZE[table], mode, name=pattern)
                _, n = self.replace("bronze", table, df)
                entry["rows"] = n
            report.append((table, n))
        return self.spark.createDataFrame(report, "table_name string, rows_loaded bigint")

    def load_bronze(self, lines: DataFrame, audit: list | None = None) -> DataFrame:
        """Load the six extract kinds in order; returns (table_name, rows_loaded, rows_rejected).

        The landed lines are read once and stored by kind, and each table takes its own. If that fails, every table
        reads the landed lines itself, so those before the one at fault load and the audit names it.
        """
        try:
            by_kind = materialize(sorted_lines(lines).where("fields IS NOT NULL").drop("text"), "table_name")
        except PySparkException as error:
            log.warning("reading all landed lines at once failed, loading table by table: %s", error)
            by_kind = None
        report = []
        for table in TABLE_ORDER:
            with _audited(audit, "bronze", table) as entry:
                if by_kind is None:
                    _, loaded, rejected = self.load_bronze_table(lines, table)
                else:
                    rejects = by_kind.where((F.col("table_name") == table) & F.col("reason").isNotNull())
                    _, rejected = self.replace("bronze", f"{table}_rejects", rejects.select(*REJECT_COLUMNS))
                    _, loaded = self.replace("bronze", table, typed_rows(by_kind, table).drop("file_name", "line_no"))
                entry["rows"] = loaded
            report.append((table, loaded, rejected))
        return self.spark.createDataFrame(report, "table_name string, rows_loaded bigint, rows_rejected bigint")

    # Silver -------------------------------------------------------------------------------

    def load_silver(self, bronze: dict[str, DataFrame], as_of: _dt.datetime,
                    audit: list | None = None, gold_next: bool = False) -> DataFrame:
        """Rebuild the six silver tables in order with one load time; returns row counts.

        If the published gold names follow this warehouse, gold is then rebuilt, so that they show the new silver.
        Callers that load gold themselves next say so with ``gold_next``.
        """
        report = []
        for table in TABLE_ORDER:
            with _audited(audit, "silver", table) as entry:
                _, n = self.replace("silver", table, silver.BUILDS[table](bronze[table], as_of))
                entry["rows"] = n
            report.append((table, n))
        if not gold_next and self.gold_names_follow():
            self.load_gold({t: self.written["silver", t] for t in TABLE_ORDER})
        return self.spark.createDataFrame(report, "table_name string, rows_written bigint")

    # Gold ---------------------------------------------------------------------------------

    def load_gold(self, silver_tables: dict[str, DataFrame], audit: list | None = None) -> DataFrame:
        """Store both dimensions, then the fact built on the stored dimensions.

        Published gold names that follow this warehouse are moved to the new tables once all three are stored.
        """
        report = []
        stored = {}
        builders = {
            "dim_customers": lambda: gold.dim_customers(silver_tables["crm_cust_info"],
                                                        silver_tables["erp_cust_az12"],
                                                        silver_tables["erp_loc_a101"]),
            "dim_products": lambda: gold.dim_products(silver_tables["crm_prd_info"],
                                                      silver_tables["erp_px_cat_g1v2"]),
            "fact_sales": lambda: gold.fact_sales(silver_tables["crm_sales_details"],
                                                  stored["dim_products"], stored["dim_customers"]),
        }
        for table in GOLD_ORDER:
            with _audited(audit, "gold", table) as entry:
                stored[table], n = self.replace("gold", table, builders[table]())
                entry["rows"] = n
            report.append((table, n))
        if self.gold_names_follow():
            self.publish_gold_views(follow=True)
        return self.spark.createDataFrame(report, "table_name string, rows_written bigint")

    # Whole load ---------------------------------------------------------------------------

    def load_all(self, lines: DataFrame, as_of: _dt.datetime) -> DataFrame:
        """Landed extracts to gold with one load time; one audit row per table attempted.

        The audit rows are also appended to ``audit/load_audit`` with the run's load time, and kept
        there when a step fails; the failure is then raised.
        """
        audit: list[tuple] = []
        try:
            self.load_bronze(lines, audit)
            self.load_silver({t: self.written["bronze", t] for t in TABLE_ORDER}, as_of, audit, gold_next=True)
            self.load_gold({t: self.written["silver", t] for t in TABLE_ORDER}, audit)
        except Exception as exc:
            self._store_audit(audit, as_of)
            raise LoadFailed(f"warehouse load failed: {exc}", audit) from exc
        self._store_audit(audit, as_of)
        return self.spark.createDataFrame(audit, AUDIT_SCHEMA)

    def _store_audit(self, audit: list[tuple], as_of: _dt.datetime) -> None:
        rows = self.spark.createDataFrame(audit, AUDIT_SCHEMA).withColumn(
            "as_of", F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
        rows.write.mode("append").parquet(f"{self.root}/audit/load_audit")

    def table_counts(self) -> DataFrame:
        """Row count of every stored bronze, silver and gold table."""
        rows = [("bronze", t, self.read("bronze", t).count()) for t in TABLE_ORDER]
        rows += [("silver", t, self.read("silver", t).count()) for t in TABLE_ORDER]
        rows += [("gold", t, self.read("gold", t).count()) for t in GOLD_ORDER]
        return self.spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")

    def gold_names_follow(self) -> bool:
        """Whether all three gold names are published from this warehouse and follow its loads."""
        for table in GOLD_ORDER:
            if not self.spark.catalog.tableExists(f"gold.{table}"):
                return False
            properties = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES gold.{table}").collect()}
            if properties.get(FOLLOWS) != self.root:
                return False
        return True

    def publish_gold_views(self, follow: bool = False) -> DataFrame:
        """Name the stored gold tables in layer ``gold``; one row per published column.

        With ``follow`` the names keep up with later loads: after silver or gold is loaded again, they show the new rows. They
        are moved one after the other, so a query that starts in between may see two loads side by side.
        """
        rows = []
        for table in GOLD_ORDER:
            self.publish("gold", table, GOLD[table])
            if follow:
                root = self.root.replace("\\", "\\\\").replace("'", "\\'")
                self.spark.sql(f"ALTER TABLE gold.{table} SET TBLPROPERTIES ('{FOLLOWS}' = '{root}')")
            schema = self.spark.table(f"gold.{table}").schema
            rows += [(table, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
        return self.spark.createDataFrame(rows, "view_name string, ordinal int, column_name string, data_type string")


class _audited:
    """Context manager that records one audit row for a table step."""

    def __init__(self, audit: list | None, layer: str, table: str):
        self.audit, self.layer, self.table = audit, layer, table
        self.entry: dict = {}

    def __enter__(self):
        self.start = time.monotonic()
        return self.entry

    def __exit__(self, exc_type, exc, tb):
        seconds = time.monotonic() - self.start
        if self.audit is not None:
            if exc is None:
                self.audit.append((self.layer, self.table, "ok", self.entry.get("rows"), seconds, None))
            else:
                self.audit.append((self.layer, self.table, "failed", None, seconds, str(exc)))
        if exc is not None:
            log.error("loading %s.%s failed after %.1f s: %s", self.layer, self.table, seconds, exc)
        else:
            log.info("loaded %s.%s: %s rows in %.1f s", self.layer, self.table, self.entry.get("rows"), seconds)
        return False


# DuckDB statements of the loads over the source tables, used by the tests as an independent
# statement of each result; ``{as_of}`` is the load time.
def _load_sql() -> dict[str, str]:
    from ..schemas import GOLD, SILVER, column_names
    from ..sources.landing import landed_data_lines_sql, landed_rows_sql
    from .gold import GOLD_CTES
    from .silver import SILVER_CTES

    bronze_rows = {t: landed_rows_sql(SOURCE_FILES[t], BRONZE[t]) for t in TABLE_ORDER}
    out = {}
    for t in TABLE_ORDER:
        out[f"bronze_{t}"] = f"SELECT {', '.join(column_names(BRONZE[t]))} FROM ({bronze_rows[t]}) r"
    out["load_bronze"] = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM ({bronze_rows[t]}) a) AS rows_loaded, "
        f"(SELECT count(*) FROM ({landed_data_lines_sql(SOURCE_FILES[t])}) b) - (SELECT count(*) FROM ({bronze_rows[t]}) c) AS rows_rejected"
        for t in TABLE_ORDER)
    out["load_silver"] = "WITH " + SILVER_CTES + "\n" + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM silver_{t}) AS rows_written" for t in TABLE_ORDER)
    out["load_gold"] = "WITH " + GOLD_CTES + "\n" + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM gold_{t}) AS rows_written" for t in GOLD_ORDER)
    # The whole load from landed lines: bronze tables as common table expressions shadow the
    # delivered ones, and silver and gold are stated over them.
    landed_bronze = ",\n".join(
        f"{t} AS (SELECT {', '.join(column_names(BRONZE[t]))} FROM ({bronze_rows[t]}) r)" for t in TABLE_ORDER)
    counts = (
        [f"SELECT 'bronze' AS layer, '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count" for t in TABLE_ORDER]
        + [f"SELECT 'silver', '{t}', (SELECT count(*) FROM silver_{t})" for t in TABLE_ORDER]
        + [f"SELECT 'gold', '{t}', (SELECT count(*) FROM gold_{t})" for t in GOLD_ORDER])
    out["reload_after_failure"] = "WITH " + landed_bronze + ",\n" + GOLD_CTES + "\n" + " UNION ALL ".join(counts)
    out["live_gold_views"] = "WITH " + landed_bronze + ",\n" + GOLD_CTES + "\nSELECT * FROM gold_fact_sales"
    views = []
    for t in GOLD_ORDER:
        views += [f"SELECT '{t}' AS view_name, {i + 1} AS ordinal, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type"
                  for i, f in enumerate(GOLD[t].fields)]
    out["publish_gold_views"] = " UNION ALL ".join(views)
    assert set(SILVER) == set(TABLE_ORDER)
    return out


LOADS_SQL = _load_sql()
