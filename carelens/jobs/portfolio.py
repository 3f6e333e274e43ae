"""Portfolio summary jobs: each reads the landed tables from ``tables_dir``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carelens.jobs.common import owners_of, properties_of, tables
from carelens.plans import portfolio as plan
from carelens.plans.properties import build_properties


def portfolio_metrics(spark: SparkSession, tables_dir: str, owners: Sequence[str] | None = None) -> DataFrame:
    """Per owner: facility and bed totals, bed-weighted occupancy and rating, states and operators."""
    return plan.portfolio_metrics(properties_of(spark, tables_dir, owners), owners_of(spark, tables_dir, owners))


def portfolio_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner: facility counts by state and by star rating, in one pass."""
    return plan.portfolio_distributions(properties_of(spark, tables_dir))


def compare_portfolios(spark: SparkSession, tables_dir: str, owners: Sequence[str] | None = None) -> DataFrame:
    """Owner comparison: portfolio totals, beds per facility, and the top state by facility count."""
    return plan.compare_portfolios(properties_of(spark, tables_dir, owners), owners_of(spark, tables_dir, owners))


def state_overlap(spark: SparkSession, tables_dir: str, owners: Sequence[str] | None = None) -> DataFrame:
    """State by owner facility counts in long form, zero-filled for owners absent from a state."""
    return plan.state_overlap(properties_of(spark, tables_dir, owners), owners_of(spark, tables_dir, owners))


def owner_quality_profile(spark: SparkSession, tables_dir: str, owners: Sequence[str] | None = None) -> DataFrame:
    """Per owner: inspection, staffing and quality ratings, nurse staffing hours and fines of its facilities."""
    t = tables(spark, tables_dir)
    props = build_properties(t.facilities, t.owner_patterns, owners, extra_columns=plan.QUALITY_COLUMNS)
    return plan.owner_quality_profile(props, owners_of(spark, tables_dir, owners))
