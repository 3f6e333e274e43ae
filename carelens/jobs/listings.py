"""Property-listing jobs: each reads the landed listings from ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.jobs.common import tables
from carelens.plans import listings as plan


def listing_regions(spark: SparkSession, tables_dir: str, us_only: bool = True) -> DataFrame:
    """Per owner: properties by census region; ``other_states`` and unmapped states count as ``other_label``."""
    t = tables(spark, tables_dir)
    return plan.listing_regions(t.property_listings, t.state_regions, us_only)


def listing_state_summary(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per owner: the ``k`` US states with the most properties of known type, ranked from 1."""
    return plan.listing_state_summary(tables(spark, tables_dir).property_listings, k)


def listing_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner: properties per non-null property type, all countries."""
    return plan.listing_type_mix(tables(spark, tables_dir).property_listings)


def compare_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner: totals by country, distinct US states, skilled-nursing and assisted-living counts."""
    return plan.compare_listings(tables(spark, tables_dir).property_listings)


def listing_totals(spark: SparkSession, tables_dir: str, us_only: bool = False) -> DataFrame:
    """Per owner: distinct states and types, total and mean beds where disclosed."""
    return plan.listing_totals(tables(spark, tables_dir).property_listings, us_only)


def listing_state_type_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner: US state by property-type counts, with state totals and beds."""
    return plan.listing_state_type_matrix(tables(spark, tables_dir).property_listings)
