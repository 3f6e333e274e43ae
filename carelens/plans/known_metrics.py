"""Company metrics as they could be known on every date a company filed.

A later filing may add older periods or amend values, so the newest facts of a
date can't be read off the whole table. For each company and tag the filing
dates are walked once, oldest first, keeping only the few newest facts known so
far; each date adds at most that many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import nan_to_null, ratio, starts_q
from carelens.operators.ranking import RANK_ORDER, TIE_BREAKERS, newest_first
from carelens.plans.financials import BALANCE_TAGS

#: Quarterly-filing rows of revenue that its yearly growth needs: two times four.
KEPT = 8
FLOWS = ["Revenues", "NetIncomeLoss"]


def newest_known(facts: DataFrame, kept: int = KEPT) -> DataFrame:
    """(ticker, tag, filed, known): per filing date, the values of the ``kept`` newest facts filed until then.

    Flows count quarterly-filing rows only; the order is that of ``newest_first``.
    """
    counted = F.col("tag").isin(BALANCE_TAGS) | (F.col("tag").isin(FLOWS) & starts_q())
    of_date = Window.partitionBy("ticker", "tag", "filed").orderBy(*newest_first())
    fact = F.struct(*RANK_ORDER, *TIE_BREAKERS)
    dates = (
        facts.where(counted)
        .distinct()
        .withColumn("place", F.row_number().over(of_date))
        .where(F.col("place") <= kept)
        .groupBy("ticker", "tag", "filed")
        .agg(F.collect_list(fact).alias("added"))
    )
    filings = dates.groupBy("ticker", "tag").agg(F.array_sort(F.collect_list(F.struct("filed", "added"))).alias("filings"))
    fact_type = dates.schema["added"].dataType.simpleString()
    nothing = F.array().cast(fact_type)

    def add(states: Column, filing: Column) -> Column:
        before = F.coalesce(F.get(states, F.size(states) - 1)["known"], nothing)
        newest = F.slice(F.sort_array(F.concat(before, filing["added"]), asc=False), 1, kept)
        return F.concat(states, F.array(F.struct(filing["filed"].alias("filed"), newest.alias("known"))))

    start = F.array().cast(f"array<struct<filed:date,known:{fact_type}>>")
    states = filings.select("ticker", "tag", F.inline(F.aggregate("filings", start, add)))
    return states.withColumn("known", F.transform("known", lambda one: one["val"]))


def _sum(values: Column) -> Column:
    """Sum of the values that are known; null if none is."""
    known = F.filter(values, lambda value: value.isNotNull())
    total = F.aggregate(known, F.lit(0).cast("decimal(38,6)"), lambda sum_, value: (sum_ + value).cast("decimal(38,6)"))
    return F.when(F.size(known) > 0, total)


def company_metrics_as_known(facts: DataFrame) -> DataFrame:
    """Per ticker and filing date: size, growth, margin and leverage from the facts filed until then.

    Each value is what the company metric of that name gives for those facts,
    and null where that has no row or no value. A company has a row for every
    date on which it filed anything.
    """
    tags = FLOWS + BALANCE_TAGS
    columns = [F.max(F.when(F.col("tag") == tag, F.col("known"))).alias(tag) for tag in tags]
    states = newest_known(facts).groupBy("ticker", "filed").agg(*columns)
    until = Window.partitionBy("ticker").orderBy("filed")
    known = facts.select("ticker", "filed").distinct().join(states, ["ticker", "filed"], "left")
    known = known.select("ticker", "filed", *[F.last(tag, ignorenulls=True).over(until).alias(tag) for tag in tags])

    def trailing(tag: str) -> Column:
        four = F.slice(tag, 1, 4)
        return F.when((F.size(four) == 4) & ~F.exists(four, lambda value: value.isNull()), _sum(four))

    def latest(tag: str) -> Column:
        return F.get(tag, F.lit(0))

    revenue, income = trailing("Revenues"), trailing("NetIncomeLoss")
    growth = nan_to_null((ratio(_sum(F.slice("Revenues", 1, 4)), _sum(F.slice("Revenues", 5, 4))) - 1.0) * 100.0)
    balanced = latest("Assets").isNotNull() & latest("Liabilities").isNotNull() & latest("StockholdersEquity").isNotNull()
    return known.select(
        "ticker",
        F.col("filed").alias("known_on"),
        (latest("Assets").cast("double") / 1e9).alias("total_assets_b"),
        (revenue.cast("double") / 1e6).alias("ttm_revenue_m"),
        F.when(F.size("Revenues") >= KEPT, growth).alias("yoy_growth"),
        (ratio(income, revenue) * 100.0).alias("net_margin"),
        F.when(balanced, ratio(latest("LongTermDebt"), latest("StockholdersEquity"))).alias("debt_to_equity"),
    )
