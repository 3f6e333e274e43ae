"""Headline summaries of current facilities.

"Current" means each provider's record from its latest snapshot. States are
compared trimmed and upper-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import norm_text, sorted_distinct, sum_or_zero
from carelens.operators.snapshots import CCN, current_facilities

# Relative standard deviation asked of the distinct-operator sketch; it keeps
# every state's estimate well inside a 5 percent error.
OPERATOR_SKETCH_RSD = 0.01


def _current(facilities: DataFrame, columns, state: str | None = None) -> DataFrame:
    cur = current_facilities(facilities, [CCN, "processing_date", *columns])
    if state:
        cur = cur.where(norm_text("state") == state.strip().upper())
    return cur


def facility_totals(facilities: DataFrame) -> DataFrame:
    """One row: facility count, mean rating, total beds and the sorted list of states."""
    cur = _current(facilities, ["overall_rating", "number_of_certified_beds", "state"])
    return cur.agg(
        F.count(F.lit(1)).alias("facilities"),
        F.avg("overall_rating").cast("double").alias("avg_rating"),
        sum_or_zero("number_of_certified_beds").alias("total_beds"),
        sorted_distinct(norm_text("state")).alias("states"),
    )


def rating_distribution(facilities: DataFrame, state: str | None = None) -> DataFrame:
    """Current facilities per non-null overall rating, optionally for one state."""
    cur = _current(facilities, ["overall_rating", "state"], state)
    return cur.where(F.col("overall_rating").isNotNull()).groupBy("overall_rating").agg(F.count(F.lit(1)).alias("facilities"))


def ownership_distribution(facilities: DataFrame, state: str | None = None) -> DataFrame:
    """Current facilities per non-null ownership type, optionally for one state."""
    cur = _current(facilities, ["ownership_type", "state"], state)
    return cur.where(F.col("ownership_type").isNotNull()).groupBy("ownership_type").agg(F.count(F.lit(1)).alias("facilities"))


def top_states(facilities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` states with the most current facilities, ties by state, ranked from 1."""
    cur = _current(facilities, ["state"])
    counts = cur.select(norm_text("state").alias("state")).where(F.col("state").isNotNull()).groupBy("state").count()
    top = counts.orderBy(F.desc("count"), F.asc("state")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("state"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "state", F.col("count").alias("facilities"))


def facility_listing(facilities: DataFrame, state: str | None = None, k: int = 100) -> DataFrame:
    """The ``k`` current facilities with the smallest provider numbers, with ratings and beds."""
    cols = ["provider_name", "state", "overall_rating", "health_inspection_rating", "staffing_rating", "qm_rating",
            "number_of_certified_beds"]
    cur = _current(facilities, cols, state)
    return cur.select(CCN, *cols).orderBy(CCN).limit(k)


def approx_operators_by_state(facilities: DataFrame, rsd: float = OPERATOR_SKETCH_RSD) -> DataFrame:
    """Per state: exact current facilities and a HyperLogLog estimate of distinct operators.

    The sketch merges map-side, so the estimate costs one small buffer per
    state and partition however many facilities a state has.
    """
    cur = _current(facilities, ["state", "chain_name"])
    rows = cur.select(norm_text("state").alias("state"), norm_text("chain_name").alias("operator")).where(
        F.col("state").isNotNull()
    )
    return rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.approx_count_distinct("operator", rsd).cast("long").alias("approx_operators"),
    )


def properties_snapshot_change(facilities: DataFrame) -> DataFrame:
    """Each provider's latest record against its previous snapshot: beds, residents and the change.

    Copies of a snapshot are identical, so one grouped aggregate per
    (provider, snapshot) collapses them, combining map-side so that a provider
    with very many copies is reduced before it moves. The ranking then sees
    distinct snapshots only; Spark keeps ranks 1 and 2 of each provider before
    its shuffle, and the per-provider aggregate reuses that partitioning.
    """
    snaps = facilities.groupBy(CCN, "processing_date").agg(
        F.max("number_of_certified_beds").alias("number_of_certified_beds"),
        F.max("average_number_of_residents_per_day").alias("average_number_of_residents_per_day"),
    )
    w = Window.partitionBy(CCN).orderBy(F.desc("processing_date"))
    top2 = snaps.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= 2)

    def at(rank: int, c: str):
        return F.max(F.when(F.col("_rk") == rank, F.col(c)))

    pairs = top2.groupBy(CCN).agg(
        F.max("_rk").alias("_n"),
        at(1, "processing_date").alias("latest_date"),
        at(2, "processing_date").alias("previous_date"),
        at(1, "number_of_certified_beds").alias("latest_beds"),
        at(2, "number_of_certified_beds").alias("previous_beds"),
        at(1, "average_number_of_residents_per_day").alias("latest_residents"),
        at(2, "average_number_of_residents_per_day").alias("previous_residents"),
    )
    return pairs.where(F.col("_n") == 2).select(
        CCN,
        "latest_date",
        "previous_date",
        "latest_beds",
        "previous_beds",
        "latest_residents",
        "previous_residents",
        (F.col("latest_residents") - F.col("previous_residents")).alias("residents_change"),
    )
