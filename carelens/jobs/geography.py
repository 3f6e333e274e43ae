"""Geographic jobs: each reads the landed tables from ``tables_dir``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carelens.jobs.common import owners_of, properties_of, tables
from carelens.plans import geography as plan


def state_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner and state: facilities, beds, mean occupancy and rating, shares of the owner, region."""
    return plan.state_concentration(properties_of(spark, tables_dir), tables(spark, tables_dir).state_regions)


def regional_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner and census region: sums of the state rows, unweighted means of state means, shares."""
    return plan.regional_distribution(properties_of(spark, tables_dir), tables(spark, tables_dir).state_regions)


def compare_footprints(spark: SparkSession, tables_dir: str, owners: Sequence[str] | None = None) -> DataFrame:
    """Region by owner bed share in long form, 0 where the owner has no beds in the region."""
    t = tables(spark, tables_dir)
    return plan.compare_footprints(properties_of(spark, tables_dir, owners), t.state_regions, owners_of(spark, tables_dir, owners))


def market_attractiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each state as a market from all owners' rows, star ratings and its reimbursement index."""
    t = tables(spark, tables_dir)
    return plan.market_attractiveness(properties_of(spark, tables_dir), t.state_regions, t.reimbursement_index)


def market_opportunities(
    spark: SparkSession, tables_dir: str, owners: Sequence[str] | None = None, min_score: float = 60.0
) -> DataFrame:
    """Per owner, states scoring at least ``min_score``, with the owner's presence there."""
    t = tables(spark, tables_dir)
    return plan.market_opportunities(
        properties_of(spark, tables_dir),
        t.state_regions,
        t.reimbursement_index,
        owners_of(spark, tables_dir, owners),
        min_score,
    )


def geographic_risk(spark: SparkSession, tables_dir: str, owners: Sequence[str] | None = None) -> DataFrame:
    """Per owner: HHI of state bed shares, top-one and top-three shares, state count, diversification."""
    return plan.geographic_risk(properties_of(spark, tables_dir, owners), owners_of(spark, tables_dir, owners))
