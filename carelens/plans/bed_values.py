"""What a bed is worth: owners' real estate, debt and revenue by the beds they disclose."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import ratio, sum_or_zero
from carelens.operators.snapshots import CCN, current_facilities
from carelens.plans.financials import calendar_trailing, company_values
from carelens.plans.histories import BEDS
from carelens.plans.listed_properties import link_listed_properties


def owner_value_per_bed(listed: DataFrame, facilities: DataFrame, facts: DataFrame) -> DataFrame:
    """Per owner with disclosed properties: their beds, and dollars of real estate, debt and yearly revenue per bed.

    A property without a bed count of its own takes the certified beds of the
    provider at its address. Amounts come from the owner's own filings; they
    are null where it has none, or no known beds.
    """
    links = link_listed_properties(listed, facilities).where(F.col(CCN).isNotNull()).select("line_id", CCN)
    certified = links.join(current_facilities(facilities, [CCN, BEDS, "processing_date"]), CCN).select("line_id", BEDS)
    beds = F.coalesce("bed_count", BEDS)
    owners = (
        listed.select("line_id", "reit_owner", "bed_count")
        .join(certified, "line_id", "left")
        .groupBy("reit_owner")
        .agg(F.count(F.lit(1)).alias("properties"), sum_or_zero(beds).alias("beds"), F.count_if(beds.isNull()).alias("beds_unknown"))
    )
    revenue = calendar_trailing(facts).where("tag = 'Revenues'").select(F.col("ticker").alias("reit_owner"), F.col("ttm").alias("revenue"))
    balances = company_values(facts).select(
        F.col("ticker").alias("reit_owner"),
        F.col("latest_RealEstateInvestmentPropertyNet").alias("real_estate"),
        F.col("latest_LongTermDebt").alias("debt"),
    )
    amounts = owners.join(balances, "reit_owner", "left").join(revenue, "reit_owner", "left")
    return amounts.select(
        *owners.columns, *[ratio(amount, "beds").alias(f"{amount}_per_bed") for amount in ("real_estate", "debt", "revenue")]
    )
