"""Shared plumbing of the jobs: opening tables and deriving the properties table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carelens.operators.matching import owner_list
from carelens.plans.properties import build_properties, owned_rows
from carelens.sources.tables import TableSet
from carelens.sources.versioned import write_version

#: About 50 MB of the owner-facility table.
ROWS_OF_TASK = 200_000


def tables(spark: SparkSession, tables_dir: str) -> TableSet:
    """The landed tables in ``tables_dir``, opened with their declared schemas."""
    return TableSet(spark, tables_dir)


def properties_of(spark: SparkSession, tables_dir: str, owners: Sequence[str] | None = None) -> DataFrame:
    """The owner-facility properties table derived from the landed tables."""
    t = tables(spark, tables_dir)
    return build_properties(t.facilities, t.owner_patterns, owners)


def owners_of(spark: SparkSession, tables_dir: str, owners: Sequence[str] | None = None) -> DataFrame:
    """Requested owners, upper-cased, or every owner that has patterns."""
    return owner_list(tables(spark, tables_dir).owner_patterns, owners)


def write_properties(t: TableSet, owners: Sequence[str] | None, root: str, run_id: str | None = None) -> DataFrame:
    """Publish the owner-facility table as a new version, split by owner, and return it as written.

    Each task sorts its rows by owner. Tasks therefore get more numerous, not
    larger, as more owners share the facilities; and as they hold few operators
    each, they write to few owners' folders.
    """
    parts = 1 + owned_rows(t.facilities, t.owner_patterns, owners) // ROWS_OF_TASK
    properties = build_properties(t.facilities, t.owner_patterns, owners, parts=parts)
    path = write_version(properties, root, "properties", partition_by=["reit_owner"], run_id=run_id)
    return read_back(t.spark, path, properties.schema)


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written Parquet folder with the columns in ``schema`` order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
