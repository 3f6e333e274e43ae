"""Reading and writing tables.

``TableSet`` opens the project's tables from one folder that holds
``{name}.parquet`` for each of them, always with the declared schema.
``read_table`` and ``write_table`` are the generic file readers and writers:
Parquet or CSV chosen by the file suffix or an explicit format.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carelens import schemas

_FORMATS = ("parquet", "csv")


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        fmt = fmt.lower()
    else:
        fmt = os.path.splitext(path.rstrip("/"))[1].lstrip(".").lower()
    if fmt not in _FORMATS:
        raise ValueError(f"unsupported table format {fmt!r} for {path}; use one of {_FORMATS}")
    return fmt


def read_table(spark: SparkSession, path: str, schema=None, fmt: str | None = None) -> DataFrame:
    """Read a Parquet or CSV table; the format comes from ``fmt`` or the suffix.

    CSV files are read with a header line. A declared schema is applied when
    given, so that text keys keep their leading zeros.
    """
    fmt = _format_of(path, fmt)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, fmt: str | None = None, partition_by=None) -> str:
    """Overwrite ``path`` with ``df`` as Parquet or CSV and return the path."""
    fmt = _format_of(path, fmt)
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


class TableSet:
    """The project's tables in one folder, opened lazily with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        schema = schemas.TABLES.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
