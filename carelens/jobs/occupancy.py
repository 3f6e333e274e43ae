"""Occupancy jobs: each reads the landed tables from ``tables_dir``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carelens.jobs.common import owners_of, properties_of, tables
from carelens.plans import occupancy as plan
from carelens.plans import occupancy_cube as cube
from carelens.plans.tenants import operator_weighted_occupancy


def portfolio_occupancy(spark: SparkSession, tables_dir: str, owners: Sequence[str] | None = None) -> DataFrame:
    """Per owner: plain and bed-weighted mean occupancy, and counts below 75% and at or above 85%."""
    return plan.portfolio_occupancy(properties_of(spark, tables_dir, owners), owners_of(spark, tables_dir, owners))


def occupancy_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner and state: beds and occupancy weighted by all beds."""
    return plan.occupancy_by_state(properties_of(spark, tables_dir))


def occupancy_by_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner and operator: beds and occupancy weighted by all non-null beds."""
    return operator_weighted_occupancy(properties_of(spark, tables_dir))


def occupancy_histogram(spark: SparkSession, tables_dir: str, owners: Sequence[str] | None = None) -> DataFrame:
    """Per owner: facilities in five occupancy bins, every bin listed, unknown occupancy skipped."""
    return plan.occupancy_histogram(properties_of(spark, tables_dir, owners), owners_of(spark, tables_dir, owners))


def compare_occupancy(spark: SparkSession, tables_dir: str, owners: Sequence[str] | None = None) -> DataFrame:
    """Owner comparison: counts, means, low/high counts and percents, and the occupancy range as text."""
    return plan.compare_occupancy(properties_of(spark, tables_dir, owners), owners_of(spark, tables_dir, owners))


def occupancy_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner and overall rating, unrated included: facilities, plain and weighted occupancy, beds."""
    return plan.occupancy_by_rating(properties_of(spark, tables_dir))


def occupancy_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facilities, beds and occupancy with all subtotals over owner, region, state and rating."""
    t = tables(spark, tables_dir)
    return cube.occupancy_cube(t.facilities, t.owner_patterns, t.state_regions)


def underperforming_facilities(spark: SparkSession, tables_dir: str, occupancy_threshold: float = 75.0) -> DataFrame:
    """Facilities with known occupancy below the threshold, with their empty beds; emptiest first."""
    return plan.underperforming_facilities(properties_of(spark, tables_dir), occupancy_threshold)


def revenue_impact(spark: SparkSession, tables_dir: str, avg_daily_rate: float = 250.0) -> DataFrame:
    """Per owner with facilities: annual revenue in millions at actual, full and 85% occupancy."""
    return plan.revenue_impact(properties_of(spark, tables_dir), avg_daily_rate)


def state_occupancy_matrix(spark: SparkSession, tables_dir: str, owners: Sequence[str] | None = None) -> DataFrame:
    """State by owner weighted occupancy in long form, 0 where the owner has no facility."""
    return plan.state_occupancy_matrix(properties_of(spark, tables_dir, owners), owners_of(spark, tables_dir, owners))
