"""Tenant-mix jobs: each reads the landed tables from ``tables_dir``."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from carelens.jobs.common import owners_of, properties_of, read_back, tables, write_properties
from carelens.plans import contagion
from carelens.plans import tenants as plan
from carelens.sources.versioned import log_versions, new_run_id, output_root, write_version


def operator_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner and operator: facilities, beds, means with unknowns as 0, states and bed share."""
    return plan.operator_profiles(properties_of(spark, tables_dir))


def tenant_concentration(spark: SparkSession, tables_dir: str, owners: Sequence[str] | None = None) -> DataFrame:
    """Per owner: HHI of operator bed shares, top 1/3/5 shares, operator count, diversification."""
    return plan.tenant_concentration(properties_of(spark, tables_dir, owners), owners_of(spark, tables_dir, owners))


def operator_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator profiles with a state count and quality and occupancy tiers."""
    return plan.operator_quality(properties_of(spark, tables_dir))


def credit_risks(spark: SparkSession, tables_dir: str, risk_threshold: float = 75.0) -> DataFrame:
    """Operators with low occupancy or a rating under 3, scored by share-weighted shortfall."""
    return plan.credit_risks(properties_of(spark, tables_dir), risk_threshold)


def owner_contagion(spark: SparkSession, tables_dir: str, passed_on: float = 0.85) -> DataFrame:
    """How strongly tenants tie each owner to every other, directly and through chains of shared tenants."""
    t = tables(spark, tables_dir)
    return contagion.owner_contagion(contagion.operator_holdings(t.facilities, t.owner_patterns), passed_on)


def compare_tenant_mix(spark: SparkSession, tables_dir: str, owners: Sequence[str] | None = None) -> DataFrame:
    """Owner comparison: concentration, share-weighted operator occupancy and rating, high-quality share."""
    return plan.compare_tenant_mix(properties_of(spark, tables_dir, owners), owners_of(spark, tables_dir, owners))


def operator_overlap(spark: SparkSession, tables_dir: str, owners: Sequence[str] | None = None) -> DataFrame:
    """Operators present under two or more of the listed owners."""
    order = plan.owner_positions(owners, tables(spark, tables_dir).owner_patterns)
    return plan.operator_overlap(properties_of(spark, tables_dir, owners), order)


def operator_facility_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner and operator: facilities, beds, means left null when unknown, state count, facility share."""
    return plan.operator_facility_mix(properties_of(spark, tables_dir))


def tenant_report_for_owners(
    spark: SparkSession,
    tables_dir: str,
    owners: Sequence[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """From raw facilities and patterns to one tenant-concentration row per requested owner.

    Writes the properties table as a new version, then computes operator
    profiles and concentration from the written copy and exports both as
    per-owner report folders. Returns the concentration rows as written.
    """
    t = tables(spark, tables_dir)
    root = output_root(spark, output_dir)
    run_id = new_run_id()
    props = write_properties(t, owners, root, run_id)
    owner_rows = owners_of(spark, tables_dir, owners)
    profiles = plan.operator_profiles(props)
    conc = plan.tenant_concentration(props, owner_rows)

    def export(item):
        name, df = item
        return write_version(df, root, f"reports/tenant/{name}", partition_by=["reit_owner"], run_id=run_id, log=False)

    # The two reports are independent jobs over the written properties; run them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        profiles_path, conc_path = pool.map(export, [("operator_profiles", profiles), ("tenant_concentration", conc)])
    log_versions(
        spark,
        root,
        [
            ("reports/tenant/operator_profiles", run_id, profiles_path, "parquet", "published"),
            ("reports/tenant/tenant_concentration", run_id, conc_path, "parquet", "published"),
        ],
    )
    return read_back(spark, conc_path, conc.schema)
