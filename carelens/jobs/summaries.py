"""Facility summary jobs: each reads the landed facility records from ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.jobs.common import tables
from carelens.plans import summaries as plan


def _facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir).facilities


def facility_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: facility count, mean rating, total beds and the sorted list of states."""
    return plan.facility_totals(_facilities(spark, tables_dir))


def rating_distribution(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Current facilities per non-null overall rating, optionally for one state."""
    return plan.rating_distribution(_facilities(spark, tables_dir), state)


def top_states(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` states with the most current facilities, ties by state, ranked from 1."""
    return plan.top_states(_facilities(spark, tables_dir), k)


def ownership_distribution(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Current facilities per non-null ownership type, optionally for one state."""
    return plan.ownership_distribution(_facilities(spark, tables_dir), state)


def facility_listing(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """The ``k`` current facilities with the smallest provider numbers, with ratings and beds."""
    return plan.facility_listing(_facilities(spark, tables_dir), state)


def approx_operators_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: exact current facilities and a HyperLogLog estimate of distinct operators."""
    return plan.approx_operators_by_state(_facilities(spark, tables_dir))


def properties_snapshot_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each provider's latest record against its previous snapshot: beds, residents and the change."""
    return plan.properties_snapshot_change(_facilities(spark, tables_dir))


def cms_providers(spark: SparkSession, tables_dir: str, state: str | None = None, min_rating: int | None = None) -> DataFrame:
    """Provider records as landed for an optional state (exact) and minimum overall rating."""
    rows = _facilities(spark, tables_dir)
    if state:
        rows = rows.where(F.col("state") == state)
    if min_rating:
        rows = rows.where(F.col("overall_rating") >= min_rating)
    return rows.select(
        "cms_certification_number_ccn",
        "provider_name",
        "state",
        "chain_name",
        "overall_rating",
        "number_of_certified_beds",
        "average_number_of_residents_per_day",
        "processing_date",
    )
