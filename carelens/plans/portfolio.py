"""Portfolio summaries per owner, from the ``properties`` table.

"Weighted" here means weighted by beds over rows where both the value and the
beds are known (the occupancy analyses use a different denominator; see
``carelens.plans.occupancy``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import sorted_distinct, sum_or_zero
from carelens.operators.grid import dense_cells



def _partials(properties: DataFrame) -> DataFrame:
    """Per owner, state and operator: counts, beds and the sums behind the bed-weighted means.

    Owner totals and per-state counts both derive from these rows, so a
    comparison that needs both aggregates the facility rows once.
    """
    occ, rating, beds = F.col("occupancy_rate"), F.col("overall_rating"), F.col("number_of_certified_beds")
    return properties.groupBy("reit_owner", "state", "operator").agg(
        F.count(F.lit(1)).alias("facilities"),
        sum_or_zero("number_of_certified_beds").alias("beds"),
        F.sum(F.when(occ.isNotNull() & beds.isNotNull(), occ * beds)).alias("occ_w"),
        F.sum(F.when(occ.isNotNull(), beds)).alias("occ_beds"),
        F.sum(F.when(rating.isNotNull() & beds.isNotNull(), rating.cast("double") * beds)).alias("rating_w"),
        F.sum(F.when(rating.isNotNull(), beds)).alias("rating_beds"),
    )


def _owner_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("reit_owner").agg(
        F.sum("facilities").alias("facilities"),
        F.sum("beds").alias("beds"),
        F.coalesce(F.try_divide(F.sum("occ_w"), F.sum("occ_beds").cast("double")), F.lit(0.0)).alias("weighted_occupancy"),
        F.coalesce(F.try_divide(F.sum("rating_w"), F.sum("rating_beds").cast("double")), F.lit(0.0)).alias("weighted_rating"),
        sorted_distinct("state").alias("states"),
        sorted_distinct("operator").alias("operators"),
    )


def portfolio_metrics(properties: DataFrame, owners: DataFrame) -> DataFrame:
    """Per owner: facility and bed totals, bed-weighted occupancy and rating, states and operators.

    Every requested owner gets a row; one without facilities gets zeros and
    empty lists.
    """
    t = owners.join(_owner_totals(_partials(properties)), "reit_owner", "left")
    states = F.coalesce(F.col("states"), F.array().cast("array<string>"))
    operators = F.coalesce(F.col("operators"), F.array().cast("array<string>"))
    return t.select(
        "reit_owner",
        F.coalesce(F.col("facilities"), F.lit(0)).cast("long").alias("total_facilities"),
        F.coalesce(F.col("beds"), F.lit(0)).cast("long").alias("total_beds"),
        F.coalesce(F.col("weighted_occupancy"), F.lit(0.0)).alias("weighted_occupancy"),
        F.coalesce(F.col("weighted_rating"), F.lit(0.0)).alias("weighted_rating"),
        F.size(states).cast("int").alias("num_states"),
        states.alias("states"),
        F.size(operators).cast("int").alias("num_operators"),
        operators.alias("operators"),
    )


def portfolio_distributions(properties: DataFrame) -> DataFrame:
    """Per owner: facility counts by state and by star rating, in one pass.

    Each property row contributes one (dimension, value) pair per dimension;
    null values are dropped before the single grouping.
    """
    pairs = F.array(
        F.struct(F.lit("state").alias("dimension"), F.col("state").alias("value")),
        F.struct(F.lit("rating").alias("dimension"), F.col("overall_rating").cast("string").alias("value")),
    )
    exploded = properties.select("reit_owner", F.inline(pairs))
    return (
        exploded.where(F.col("value").isNotNull())
        .groupBy("reit_owner", "dimension", "value")
        .agg(F.count(F.lit(1)).alias("facilities"))
    )


def _state_counts(partials: DataFrame) -> DataFrame:
    return partials.where(F.col("state").isNotNull()).groupBy("reit_owner", "state").agg(F.sum("facilities").alias("facilities"))


def compare_portfolios(properties: DataFrame, owners: DataFrame) -> DataFrame:
    """Owner comparison: portfolio totals, beds per facility, and the top state by facility count.

    Ties for the top state go to the alphabetically first state.
    """
    partials = _partials(properties)
    totals = _owner_totals(partials)
    w = Window.partitionBy("reit_owner").orderBy(F.desc("facilities"), F.asc("state"))
    top = (
        _state_counts(partials)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("reit_owner", F.col("state").alias("top_state"), F.col("facilities").alias("top_state_facilities"))
    )
    t = owners.join(totals, "reit_owner", "left").join(top, "reit_owner", "left")
    facilities = F.coalesce(F.col("facilities"), F.lit(0)).cast("long")
    beds = F.coalesce(F.col("beds"), F.lit(0)).cast("long")
    return t.select(
        "reit_owner",
        facilities.alias("facilities"),
        beds.alias("beds"),
        F.coalesce(F.try_divide(beds.cast("double"), facilities.cast("double")), F.lit(0.0)).alias("avg_beds_per_facility"),
        F.coalesce(F.col("weighted_occupancy"), F.lit(0.0)).alias("weighted_occupancy"),
        F.coalesce(F.col("weighted_rating"), F.lit(0.0)).alias("weighted_rating"),
        F.when(F.col("states").isNull(), F.lit(0)).otherwise(F.size("states")).cast("int").alias("num_states"),
        F.when(F.col("operators").isNull(), F.lit(0)).otherwise(F.size("operators")).cast("int").alias("num_operators"),
        "top_state",
        (F.col("top_state_facilities") / facilities.cast("double") * 100.0).alias("top_state_share"),
    )


def state_overlap(properties: DataFrame, owners: DataFrame) -> DataFrame:
    """State by owner facility counts in long form, zero-filled for owners absent from a state."""
    counts = properties.where(F.col("state").isNotNull()).groupBy("reit_owner", "state").agg(F.count(F.lit(1)).alias("facilities"))
    states = counts.select("state").distinct()
    return dense_cells(states, owners, counts, {"facilities": 0}).select("state", "reit_owner", "facilities")


QUALITY_COLUMNS = [
    "health_inspection_rating",
    "staffing_rating",
    "qm_rating",
    "total_nurse_staffing_hours_per_resident_per_day",
    "number_of_fines",
    "total_amount_of_fines_in_dollars",
]


def owner_quality_profile(properties: DataFrame, owners: DataFrame) -> DataFrame:
    """Per owner: inspection, staffing and quality-measure ratings, nurse staffing and fines.

    ``properties`` must carry ``QUALITY_COLUMNS`` (see ``build_properties``'s
    ``extra_columns``). Rating means are plain means of known values;
    staffing hours are weighted by beds over facilities with both known;
    ``fined_share`` is the percent of facilities with a known fine count above
    0; ``fines_per_100_beds`` divides all fines by all beds. Owners without
    facilities get 0 counts and totals and null means.
    """
    fines = F.col("number_of_fines")
    per_owner = properties.groupBy("reit_owner").agg(
        F.count(F.lit(1)).alias("facilities"),
        sum_or_zero("number_of_certified_beds").alias("beds"),
        F.avg("health_inspection_rating").alias("avg_health_inspection_rating"),
        F.avg("staffing_rating").alias("avg_staffing_rating"),
        F.avg("qm_rating").alias("avg_qm_rating"),
        F.try_divide(
            F.sum(F.col("total_nurse_staffing_hours_per_resident_per_day") * F.col("number_of_certified_beds")),
            F.sum(
                F.when(F.col("total_nurse_staffing_hours_per_resident_per_day").isNotNull(), F.col("number_of_certified_beds"))
            ).cast("double"),
        ).alias("weighted_staffing_hours"),
        F.count_if(fines > 0).alias("_fined"),
        F.count(fines).alias("_known_fines"),
        sum_or_zero("number_of_fines").alias("fines"),
        F.coalesce(F.sum("total_amount_of_fines_in_dollars"), F.lit(0.0)).alias("fines_amount"),
    )
    t = owners.join(per_owner, "reit_owner", "left")
    beds = F.coalesce(F.col("beds"), F.lit(0)).cast("long")
    fines_n = F.coalesce(F.col("fines"), F.lit(0)).cast("long")
    return t.select(
        "reit_owner",
        F.coalesce(F.col("facilities"), F.lit(0)).cast("long").alias("facilities"),
        beds.alias("beds"),
        "avg_health_inspection_rating",
        "avg_staffing_rating",
        "avg_qm_rating",
        "weighted_staffing_hours",
        (F.try_divide(F.col("_fined").cast("double"), F.col("_known_fines").cast("double")) * 100.0).alias("fined_share"),
        fines_n.alias("fines"),
        F.coalesce(F.col("fines_amount"), F.lit(0.0)).alias("fines_amount"),
        F.coalesce(F.try_divide(fines_n.cast("double"), beds.cast("double")) * 100.0, F.lit(0.0)).alias("fines_per_100_beds"),
    )
