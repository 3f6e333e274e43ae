"""Facility attribution jobs: each reads the landed tables from ``tables_dir``."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.jobs.common import owners_of, tables, write_properties
from carelens.plans import properties as plan
from carelens.plans import property_changes
from carelens.sources.versioned import new_run_id, output_root, versions, write_version


def build_properties(
    spark: SparkSession,
    tables_dir: str,
    owners: Sequence[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Attribute current facilities to owners and publish the properties table as a new Parquet version.

    The table is partitioned by owner, so readers that want some owners read
    only their folders. Returns the table as written.
    """
    t = tables(spark, tables_dir)
    return write_properties(t, owners, output_root(spark, output_dir))


def match_facilities(spark: SparkSession, tables_dir: str, owner: str | None = None, patterns: Sequence[str] | None = None) -> DataFrame:
    """Facilities of one owner (default: the first owner by ticker), or of an explicit pattern list."""
    t = tables(spark, tables_dir)
    if patterns is not None:
        return plan.match_facilities_to_patterns(t.facilities, patterns, owner or "")
    if owner is None:
        first = t.owner_patterns.selectExpr("min(reit_owner) AS o").first()
        owner = first["o"] if first and first["o"] else ""
    return plan.match_facilities(t.facilities, t.owner_patterns, owner)


def with_occupancy_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record, with all its columns and its occupancy percent."""
    return plan.with_occupancy_rate(tables(spark, tables_dir).facilities)


def with_guarded_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record plus ``occupancy_fraction``: residents / beds capped at 1, 0 when beds <= 0."""
    return plan.with_guarded_ratios(tables(spark, tables_dir).facilities).select(
        "cms_certification_number_ccn", "processing_date", "occupancy_fraction"
    )


def owner_operator_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which chain names each owner's patterns reach, with current facility counts."""
    t = tables(spark, tables_dir)
    return plan.owner_operator_links(t.facilities, t.owner_patterns)


def _snapshot_digests(snapshots: DataFrame, owner_patterns: DataFrame) -> dict:
    """Per snapshot date, oldest first, a digest of the patterns and of all snapshots up to it."""
    rows_hash = F.sum(F.xxhash64(F.struct("*")).cast("decimal(38,0)")).alias("rows_hash")
    digest, digests = str(owner_patterns.agg(rows_hash).first().rows_hash), {}
    # One row per month.
    for row in snapshots.groupBy("snapshot_date").agg(rows_hash).orderBy("snapshot_date").collect():
        digest = hashlib.sha256(f"{digest} {row.snapshot_date} {row.rows_hash}".encode()).hexdigest()[:16]
        digests[row.snapshot_date] = digest
    return digests


def refresh_properties(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bring the stored owner-facility table up to the newest monthly snapshot; returns every month's changes per owner.

    Snapshots are applied one by one, oldest first, and each stores only the
    rows that it adds, removes or changes. A snapshot counts as applied once
    its version is logged, so a run that was stopped goes on after the last
    one that did. The digest in a version's name covers all snapshots up to its
    own: if an old one is corrected, it and those after it are applied anew.
    For the same reason the stored table is known to agree with the snapshot
    before a new one, and the two snapshots are compared provider by provider.
    """
    t = tables(spark, tables_dir)
    root, name = output_root(spark, output_dir), "owner_facility_changes"
    digests = _snapshot_digests(t.facility_snapshots, t.owner_patterns)
    logged = versions(spark, root, name).select(F.substring_index("version", "_", -1).alias("digest"), "path")
    applied = {row.digest: row.path for row in logged.where(F.col("digest").isin(list(digests.values()))).collect()}
    paths = []

    def changes() -> DataFrame:
        schema = property_changes.CHANGES_SCHEMA
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    previous = None
    for date, digest in digests.items():
        if digest not in applied:
            before, now = (t.facility_snapshots.where(F.col("snapshot_date") == F.lit(day).cast("date")) for day in (previous, date))
            changed = property_changes.snapshot_changes(before, now, t.owner_patterns, F.lit(date))
            applied[digest] = write_version(changed, root, name, run_id=f"{new_run_id()}_{digest}")
        paths.append(applied[digest])
        previous = date
    dates = t.facility_snapshots.select("snapshot_date").distinct()
    return property_changes.change_report(changes(), dates, owners_of(spark, tables_dir))
