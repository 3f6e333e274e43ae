"""Spread of facility occupancy per owner, from monthly summaries that can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import occupancy_percent
from carelens.operators.matching import normalized_patterns, owners_of_chains
from carelens.plans.histories import BEDS, provider_months

#: Size of a quantile sketch; the rank error is below half a percentage point, also after merging.
SKETCH_SIZE = 800
PERCENTILES = {"p10": 0.10, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90}


def monthly_occupancy_sketches(snapshots: DataFrame, owner_patterns: DataFrame) -> DataFrame:
    """(reit_owner, snapshot_date, records, sketch): a few kilobytes per owner and month, whatever the number of facilities.

    A record belongs to an owner if its operator at that date matches the
    owner's patterns; records without known occupancy are left out. Each
    operator is summarized once, and its summary merged into those of its owners.
    """
    owners = owners_of_chains(snapshots.select("chain_name"), normalized_patterns(owner_patterns))
    occupancy = F.when(F.col(BEDS) > 0, occupancy_percent()).alias("occupancy")
    by_operator = (
        provider_months(snapshots, "chain_name", occupancy)
        .where("occupancy IS NOT NULL")
        .join(owners.select("chain_name"), "chain_name", "left_semi")
        .groupBy("chain_name", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("records"), F.kll_sketch_agg_double("occupancy", SKETCH_SIZE).alias("sketch"))
    )
    return (
        by_operator.join(owners, "chain_name")
        .select(F.explode("owners").alias("reit_owner"), "snapshot_date", "records", "sketch")
        .groupBy("reit_owner", "snapshot_date")
        .agg(F.sum("records").alias("records"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    )


def occupancy_quantiles(sketches: DataFrame) -> DataFrame:
    """Percentiles per owner and month, and per owner over all months (null date), from stored sketches alone."""
    overall = sketches.groupBy("reit_owner").agg(
        F.lit(None).cast("date").alias("snapshot_date"),
        F.sum("records").alias("records"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in PERCENTILES.items()]
    return sketches.unionByName(overall).select("reit_owner", "snapshot_date", "records", *quantiles)
