"""Session helpers: building a session, run parameters and reliable materialization."""

from __future__ import annotations

import datetime as _dt
import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

AS_OF_CONF = "spark.strata.as_of"
WAREHOUSE_CONF = "spark.strata.warehouse.dir"
OPEN_FILES = 16  # that a task writes at once, at most


def build_session(app_name: str = "strata", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so shuffle partitions coalesce and skewed join partitions split
    at run time; the web UI is off because batch jobs do not need it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_process_as_of = None


def set_default_as_of(as_of) -> None:
    """Fix the clock of every run in this process that names none (for reruns and backfills)."""
    global _process_as_of
    _process_as_of = as_of


def resolve_as_of(spark: SparkSession, as_of=None) -> _dt.datetime:
    """The run's clock: an explicit value, else the session's ``spark.strata.as_of``, else the
    process default (``set_default_as_of``), else now.

    One value is fixed per run so every table of a load carries the same load time.
    """
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None)
    if as_of is None:
        as_of = _process_as_of
    if as_of is None:
        return _dt.datetime.now().replace(microsecond=0)
    if isinstance(as_of, _dt.datetime):
        return as_of
    if isinstance(as_of, _dt.date):
        return _dt.datetime(as_of.year, as_of.month, as_of.day)
    return _dt.datetime.fromisoformat(str(as_of))


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def warehouse_root(spark: SparkSession, source_dir: str | None = None) -> str:
    """Folder that holds the bronze, silver and gold tables.

    ``spark.strata.warehouse.dir`` wins; otherwise a folder under the catalog's warehouse directory
    (shared storage on a cluster), one per source folder so loads of different sources do not
    replace each other's tables.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    base = spark.conf.get("spark.sql.warehouse.dir")
    if source_dir is None:
        return _join(base, "strata")
    name = os.path.basename(os.path.normpath(source_dir)) or "source"
    tag = uuid.uuid5(uuid.NAMESPACE_URL, source_dir.rstrip("/") if ":" in source_dir else os.path.abspath(source_dir)).hex[:8]
    return _join(base, "strata", f"{name}-{tag}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Reliable checkpoint folder: the one the session names, else one under the warehouse.

    ``spark.checkpoint.dir`` is the shared folder a cluster provides; it is only filled in here
    when the session leaves it unset, as in local runs and tests. A cluster must name one, since
    its machines do not share local folders.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Jobs that run inside have the session's setting ``name`` at ``value``."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_by_value(df: DataFrame, column: str, path: str, **options) -> None:
    """Write ``df`` as Parquet with a folder for each value of ``column``, of which there should be few.

    A task keeps a file open for each value, up to ``OPEN_FILES``, so it need not sort its rows first.
    """
    with setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
        df.write.mode("errorifexists").partitionBy(column).parquet(path, **options)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Cut lineage by writing ``df`` as a Parquet table under the checkpoint folder.

    With ``partition_by``, readers that pick values of this column read only their files.

    Later stages then read exactly these rows, with column pruning and one job for the write;
    the folder is the cluster's shared checkpoint storage, so the rows survive the loss of an
    executor.
    """
    spark = df.sparkSession
    path = _join(ensure_checkpoint_dir(spark), "tables", uuid.uuid4().hex)
    if partition_by:
        write_by_value(df, partition_by, path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def new_build(folder: str) -> str:
    """A path under ``folder`` for a new version of a table; later ones sort after earlier ones."""
    return _join(folder, f"build-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def finished_builds(spark: SparkSession, folder: str) -> list[str]:
    """The versions or additions under ``folder`` whose write finished, newest first.

    A finished write leaves a ``_SUCCESS`` file, so stopped or running writes are passed over.
    """
    if not path_exists(spark, folder):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    names = sorted((f.getPath().getName() for f in files), reverse=True)
    return [_join(folder, n) for n in names if n.startswith("build-") and path_exists(spark, _join(folder, n, "_SUCCESS"))]


def newest_build(spark: SparkSession, folder: str) -> str | None:
    """The newest version under ``folder`` whose write finished, or None.

    A finished write leaves a ``_SUCCESS`` file, so stopped or running writes are passed over.
    """
    if not path_exists(spark, folder):
        return None
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    names = sorted((f.getPath().getName() for f in files), reverse=True)
    return next((_join(folder, n) for n in names if n.startswith("build-") and path_exists(spark, _join(folder, n, "_SUCCESS"))), None)
