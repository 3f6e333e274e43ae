"""Versioned, append-only output folders.

Every write goes to a fresh folder ``{root}/{name}/version={id}`` and, only
after Spark has committed it, an entry is written to its own folder of the log
``{root}/_versions``, so several jobs can log at once. The *latest* version of a name is the newest logged one.
Nothing is ever deleted or overwritten in place: a job that dies half-way
leaves an unlogged folder that readers never see, a rerun simply writes a new
version, and "replacing" a table means logging a newer version of it.

The output root is an argument, or else the session setting
``carelens.output.dir``, or else a ``carelens`` folder in the session's
warehouse directory. On a cluster that location must be shared storage.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "carelens.output.dir"
_LOG = "_versions"
_LOG_SCHEMA = "name string, version string, path string, format string, committed_at timestamp, status string"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows below ``path``; none if nothing was written there yet. Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def output_root(spark: SparkSession, given: str | None = None) -> str:
    """Where jobs write: ``given``, the ``carelens.output.dir`` setting, or the warehouse folder."""
    if given:
        return given.rstrip("/")
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/carelens"


def new_run_id() -> str:
    """``yyyyMMdd_HHmmss`` of the UTC clock plus eight characters of a random UUID."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"


def write_version(
    df: DataFrame,
    root: str,
    name: str,
    fmt: str = "parquet",
    partition_by=None,
    status: str = "published",
    run_id: str | None = None,
    log: bool = True,
) -> str:
    """Write ``df`` as a new version of ``name`` and log it; returns the version folder.

    With ``log=False`` the caller logs the version later (see ``log_versions``),
    which lets a job that writes many outputs publish them all in one append.
    """
    run_id = run_id or new_run_id()
    path = f"{root}/{name}/version={run_id}"
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    if log:
        log_version(df.sparkSession, root, name, run_id, path, fmt, status)
    return path


def log_version(spark: SparkSession, root: str, name: str, run_id: str, path: str, fmt: str, status: str) -> None:
    log_versions(spark, root, [(name, run_id, path, fmt, status)])


def log_versions(spark: SparkSession, root: str, entries: list[tuple[str, str, str, str, str]]) -> None:
    """Log (name, version, path, format, status) entries, all in one write to a folder of their own."""
    if not entries:
        return
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = [(name, run_id, path, fmt, now, status) for name, run_id, path, fmt, status in entries]
    spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.parquet(f"{root}/{_LOG}/entry={uuid.uuid4()}")


def versions(spark: SparkSession, root: str, name: str | None = None, status: str | None = "published") -> DataFrame:
    """Logged versions, newest first; empty when nothing was logged yet."""
    log = read_or_empty(spark, f"{root}/{_LOG}", _LOG_SCHEMA).drop("entry")
    if name is not None:
        log = log.where(F.col("name") == name)
    if status is not None:
        log = log.where(F.col("status") == status)
    return log.orderBy(F.desc("committed_at"), F.desc("version"))


def latest_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest logged version of ``name``, or None."""
    row = versions(spark, root, name).select("path").first()
    return row["path"] if row else None


def read_latest(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    path = latest_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no published version of {name!r} under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    fmt = versions(spark, root, name).select("format").first()["format"]
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.parquet(path)
