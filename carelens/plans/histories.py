"""What changed from one monthly snapshot of the providers to the next.

A snapshot row holds a provider's operator, beds and residents on one date;
rows that repeat a provider and date are copies. Windows run per provider, or
per owner over aggregated months, so they hold at most one row per snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import both_known, operator_name, ratio, sum_or_zero
from carelens.operators.matching import normalized_patterns, owners_of_chains
from carelens.operators.snapshots import CCN

RESIDENTS = "average_number_of_residents_per_day"
BEDS = "number_of_certified_beds"


def provider_months(snapshots: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per provider and snapshot; a provider's rows stay together, so windows and sums per provider move none."""
    return snapshots.select(CCN, "snapshot_date", *columns).repartition(CCN).dropDuplicates([CCN, "snapshot_date"])


def with_periods(months: DataFrame) -> DataFrame:
    """Numbers each provider's unbroken runs of months with the same ``operator`` in ``period_no``, from 1."""
    by_date = Window.partitionBy(CCN).orderBy("snapshot_date")
    same = (F.row_number().over(by_date) > 1) & F.col("operator").eqNullSafe(F.lag("operator").over(by_date))
    return months.withColumn("starts", (~same).cast("int")).withColumn("period_no", F.sum("starts").over(by_date).cast("int"))


def facility_operator_history(snapshots: DataFrame) -> DataFrame:
    """Per provider, the unbroken runs of snapshots with the same operator, numbered from the oldest.

    Independent providers have a null operator, which is a value like any
    other; a month without the provider doesn't end a run.
    """
    runs = with_periods(provider_months(snapshots, operator_name("chain_name").alias("operator")))
    newest = snapshots.agg(F.max("snapshot_date")).scalar()
    return (
        runs.groupBy(CCN, "period_no", "operator")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max("snapshot_date").alias("valid_to"),
            F.count(F.lit(1)).alias("snapshots"),
        )
        .withColumn("is_current", F.col("valid_to") == newest)
    )


def owner_occupancy_trend(snapshots: DataFrame, owner_patterns: DataFrame) -> DataFrame:
    """Per owner and snapshot: facilities, beds, bed-weighted occupancy, and the change since the snapshot before.

    A facility belongs to an owner while the operator of that snapshot matches
    the owner's patterns. The snapshot before is the next older date of the
    whole table; an owner without facilities then has no change. Facilities are
    added up per operator before they meet the owners, so that none is repeated
    for each of its owners.
    """
    dates = snapshots.select("snapshot_date").distinct()
    # One row per month, so this window needs no partitions.
    dates = dates.withColumn("previous_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")))
    of_facility = Window.partitionBy(CCN).orderBy("snapshot_date")
    follows = F.lag("snapshot_date").over(of_facility) == F.col("previous_date")
    counts = both_known(RESIDENTS, BEDS) & (F.col(BEDS) > 0)
    by_operator = (
        provider_months(snapshots, "chain_name", BEDS, RESIDENTS)
        .join(F.broadcast(dates), "snapshot_date")
        .withColumn("chain_then", F.when(follows, F.lag("chain_name").over(of_facility)))
        .withColumn("residents_change", F.col(RESIDENTS) - F.when(follows, F.lag(RESIDENTS).over(of_facility)))
        .groupBy("chain_name", "chain_then", "snapshot_date", "previous_date")
        .agg(
            F.count(F.lit(1)).alias("facilities"),
            F.sum(BEDS).alias("beds"),
            F.sum(F.when(counts, F.col(RESIDENTS))).alias("known_residents"),
            F.sum(F.when(counts, F.col(BEDS))).alias("known_beds"),
            F.sum("residents_change").alias("residents_change"),
        )
    )
    owners = owners_of_chains(snapshots.select("chain_name"), normalized_patterns(owner_patterns))
    owners_then = owners.select(F.col("chain_name").alias("chain_then"), F.col("owners").alias("owners_then"))
    held_then = F.array_contains("owners_then", F.col("reit_owner"))
    months = (
        by_operator.join(owners, "chain_name")
        .join(owners_then, "chain_then", "left")
        .withColumn("reit_owner", F.explode("owners"))
        .groupBy("reit_owner", "snapshot_date", "previous_date")
        .agg(
            F.sum("facilities").alias("facilities"),
            sum_or_zero("beds").alias("total_beds"),
            (ratio(F.sum("known_residents"), F.sum("known_beds")) * 100.0).alias("weighted_occupancy"),
            F.sum(F.when(held_then, F.col("residents_change"))).alias("same_facility_change"),
        )
    )
    of_owner = Window.partitionBy("reit_owner").orderBy("snapshot_date")
    before = F.when(F.lag("snapshot_date").over(of_owner) == F.col("previous_date"), F.lag("weighted_occupancy").over(of_owner))
    return months.select(
        "reit_owner",
        "snapshot_date",
        "facilities",
        "total_beds",
        "weighted_occupancy",
        (F.col("weighted_occupancy") - before).alias("occupancy_change"),
        "same_facility_change",
    )
