"""Economic-series jobs: each reads the landed series from ``tables_dir``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carelens.jobs.common import tables
from carelens.plans import indicators
from carelens.plans import series as plan
from carelens.plans import turning_points


def series_latest(spark: SparkSession, tables_dir: str, include_annual: bool = True) -> DataFrame:
    """One row per series: the observation with the greatest year, then period."""
    return plan.series_latest(tables(spark, tables_dir).econ_series, include_annual)


def series_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series by year and period with a ``year-period`` label; repeated rows once."""
    return plan.series_trend(tables(spark, tables_dir).econ_series)


def latest_by_payer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value of each payer-specific price series, with the payer name."""
    return plan.latest_by_payer(tables(spark, tables_dir).econ_series)


def series_catalog_lookup(spark: SparkSession, tables_dir: str, series_ids: Sequence[str] | None = None) -> DataFrame:
    """Name each requested series id; an unknown id is its own name."""
    return plan.series_catalog_lookup(tables(spark, tables_dir).econ_series, series_ids)


def series_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series observation against the same period a year earlier."""
    return plan.series_year_over_year(tables(spark, tables_dir).econ_series)


def revenue_leading_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely each series' yearly change runs ahead of the owners' revenue growth."""
    t = tables(spark, tables_dir)
    return indicators.revenue_leading_indicators(t.econ_series, t.facts)


def series_turning_points(spark: SparkSession, tables_dir: str, points: float = 2.0) -> DataFrame:
    """When the yearly growth of each series turned from rising to falling, or back."""
    return turning_points.series_turning_points(tables(spark, tables_dir).econ_series, points)
