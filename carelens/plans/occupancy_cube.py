"""Facilities, beds and occupancy with all subtotals over owner, region, state and star rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import both_known, norm_text, occupancy_percent
from carelens.plans.histories import BEDS, RESIDENTS
from carelens.plans.properties import facilities_by_chain
from carelens.plans.properties_sql import PROPERTIES_CTE

LEVELS = ["reit_owner", "region", "state", "overall_rating"]


def occupancy_cube(facilities: DataFrame, owner_patterns: DataFrame, state_regions: DataFrame) -> DataFrame:
    """One row per subset of the levels and combination of their values, named in ``grouped_by``.

    A real null is a value of its own, told from a subtotal by ``grouped_by``.
    A facility that several owners hold counts for each of them, but once in
    rows that don't separate owners: there it counts for the first of them.
    Sums are taken per operator, state and rating first, and only these few
    rows are repeated for owners and expanded to all subsets.
    """
    filled = F.when(both_known(RESIDENTS, BEDS), occupancy_percent() * F.col(BEDS))
    measures = {"facilities": F.lit(1), "beds": F.col(BEDS), "filled": filled}
    sums = [F.sum(value).alias(name) for name, value in measures.items()]
    groups = facilities_by_chain(facilities, owner_patterns, [norm_text("state").alias("state"), "overall_rating"], *sums)
    rows = groups.join(state_regions.select("state", "region"), "state", "left").select("*", F.posexplode("owners").alias("place", "reit_owner"))
    finest = rows.groupBy(*LEVELS).agg(
        *[F.sum(name).alias(name) for name in measures],
        *[F.sum(F.when(F.col("place") == 0, F.col(name))).alias(f"once_{name}") for name in measures],
    )
    by_owner = F.grouping("reit_owner") == 0
    totals = [F.when(by_owner, F.sum(name)).otherwise(F.sum(f"once_{name}")).alias(name) for name in measures]
    grouped_by = F.concat_ws(",", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in LEVELS])
    cube = finest.cube(*LEVELS).agg(grouped_by.alias("grouped_by"), *totals)
    return cube.select(
        "grouped_by",
        *LEVELS,
        "facilities",
        F.coalesce("beds", F.lit(0)).cast("long").alias("beds"),
        F.coalesce(F.try_divide("filled", F.col("beds").cast("double")), F.lit(0.0)).alias("weighted_occupancy"),
    )


_MEASURES = """count(*) AS facilities, CAST(coalesce(sum(number_of_certified_beds), 0) AS BIGINT) AS beds,
       coalesce(sum(occupancy_rate * number_of_certified_beds) / nullif(sum(number_of_certified_beds), 0), 0.0) AS weighted_occupancy"""
_NAMES = "CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(state) = 0 THEN 'state' END, CASE WHEN grouping(overall_rating) = 0 THEN 'overall_rating' END"

OCCUPANCY_CUBE_SQL = PROPERTIES_CTE + f""",
placed AS (SELECT p.*, r.region FROM properties p LEFT JOIN state_regions r ON r.state = p.state),
once AS (SELECT DISTINCT ON (cms_certification_number_ccn) * FROM placed)
SELECT concat_ws(',', 'reit_owner', {_NAMES}) AS grouped_by, reit_owner, region, state, overall_rating, {_MEASURES}
FROM placed GROUP BY reit_owner, CUBE (region, state, overall_rating)
UNION ALL
SELECT concat_ws(',', {_NAMES}), NULL, region, state, overall_rating, {_MEASURES}
FROM once GROUP BY CUBE (region, state, overall_rating) HAVING count(*) > 0
"""
