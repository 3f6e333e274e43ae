"""Companies' revenue and operating income in the years ahead, from price and wage growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import ratio
from carelens.plans.financials import calendar_quarters
from carelens.plans.financials_sql import CALENDAR_QUARTERS_SQL
from carelens.plans.series import four_digit_year

#: What a series measures, told by a part of its name.
SERIES_KINDS = {"price": "Price Index", "wage": "Earnings"}
ANNUAL = "M13"

SCENARIO_PROJECTION_SQL = f"""
WITH reported AS ({CALENDAR_QUARTERS_SQL}),
annual AS (
    SELECT DISTINCT series_id, series_name, CAST(year AS INTEGER) AS y, value FROM econ_series
    WHERE period = 'M13' AND value > 0 AND regexp_full_match(year, '[0-9]{{4}}')
),
kinds AS (
    SELECT CASE WHEN n.series_name LIKE '%Price Index%' THEN 'price' ELSE 'wage' END AS kind, n.y, avg(n.value / b.value - 1) AS growth
    FROM annual n JOIN annual b ON n.series_id = b.series_id AND n.y = b.y + 1
    WHERE n.series_name LIKE '%Price Index%' OR n.series_name LIKE '%Earnings%' GROUP BY ALL
),
newest AS (SELECT * FROM kinds QUALIFY row_number() OVER (PARTITION BY kind ORDER BY y DESC) <= 5),
p AS (SELECT avg(growth) AS mean, max(growth) AS high, min(growth) AS low FROM newest WHERE kind = 'price'),
w AS (SELECT avg(growth) AS mean, max(growth) AS high, min(growth) AS low FROM newest WHERE kind = 'wage'),
scenarios AS (
    SELECT 'base' AS scenario, p.mean AS price, w.mean AS wage FROM p, w
    UNION ALL SELECT 'bull', p.high, w.low FROM p, w
    UNION ALL SELECT 'bear', p.low, w.high FROM p, w
),
start AS (
    SELECT r.ticker, r.quarter_end, CAST(r.ttm AS DOUBLE) AS revenue, CAST(r.ttm AS DOUBLE) - CAST(o.ttm AS DOUBLE) AS costs
    FROM reported r LEFT JOIN reported o ON o.ticker = r.ticker AND o.quarter_end = r.quarter_end AND o.tag = 'OperatingIncomeLoss'
    WHERE r.tag = 'Revenues' AND r.ttm IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.ticker ORDER BY r.quarter_end DESC) = 1
)
SELECT ticker, scenario, CAST(n AS INTEGER) AS year_no, quarter_end AS start_quarter, revenue * (1 + price) ** n / 1e6 AS revenue_m,
       (revenue * (1 + price) ** n - costs * (1 + wage) ** n) / 1e6 AS operating_income_m
FROM start, scenarios, range(1, 6) years(n) WHERE price IS NOT NULL AND wage IS NOT NULL
"""


def yearly_growth(series: DataFrame) -> DataFrame:
    """(kind, year, growth): mean growth of the annual averages of all price and of all wage series, as a fraction."""
    kind = F.coalesce(*[F.when(F.contains("series_name", F.lit(part)), F.lit(kind)) for kind, part in SERIES_KINDS.items()])
    annual = (
        series.where(four_digit_year() & (F.col("period") == ANNUAL) & (F.col("value") > 0))
        .select("series_id", F.col("year").cast("int").alias("year"), "value", kind.alias("kind"))
        .where("kind IS NOT NULL")
        .dropDuplicates(["series_id", "year"])
    )
    by_year = Window.partitionBy("series_id").orderBy("year")
    before = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("value").over(by_year))
    return annual.select("kind", "year", (ratio("value", before) - 1.0).alias("growth")).groupBy("kind", "year").agg(
        F.avg("growth").alias("growth")
    ).where("growth IS NOT NULL")


def scenario_rates(series: DataFrame, years: int = 5) -> DataFrame:
    """One row with ``scenarios``: the yearly price and wage growth of the base, bull and bear case.

    They are the mean and the extremes of each kind's newest ``years`` with
    growth; null where prices or wages have none.
    """
    newest = Window.partitionBy("kind").orderBy(F.desc("year"))
    recent = yearly_growth(series).withColumn("place", F.row_number().over(newest)).where(F.col("place") <= years)

    def of(kind: str, aggregate) -> Column:
        return aggregate(F.when(F.col("kind") == kind, F.col("growth")))

    cases = {"base": (F.avg, F.avg), "bull": (F.max, F.min), "bear": (F.min, F.max)}
    rates = [F.struct(F.lit(name).alias("scenario"), of("price", p).alias("price"), of("wage", w).alias("wage")) for name, (p, w) in cases.items()]
    known = of("price", F.count) * of("wage", F.count) > 0
    return recent.agg(F.when(known, F.array(*rates)).alias("scenarios"))


def scenario_projection(series: DataFrame, facts: DataFrame, years_ahead: int = 5) -> DataFrame:
    """Per company, scenario and year: revenue grown with prices, and what is left of it after costs grown with wages.

    Both start from the trailing year up to the company's newest quarter with
    trailing revenue. Operating income is null where that quarter has none.
    """
    quarters = calendar_quarters(facts, ["Revenues", "OperatingIncomeLoss"]).where("ttm IS NOT NULL")

    def trailing(tag: str) -> Column:
        return F.max(F.when(F.col("tag") == tag, F.col("ttm"))).cast("double")

    starts = (
        quarters.groupBy("ticker", "quarter_end")
        .agg(trailing("Revenues").alias("revenue"), trailing("OperatingIncomeLoss").alias("income"))
        .where("revenue IS NOT NULL")
        .groupBy("ticker")
        .agg(F.max_by(F.struct("quarter_end", "revenue", "income"), "quarter_end").alias("start"))
        .select("ticker", "start.*")
    )
    projected = starts.select("*", F.inline(scenario_rates(series).scalar())).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(years_ahead))).alias("year_no")
    )
    revenue = F.col("revenue") * F.pow(F.col("price") + 1.0, "year_no")
    costs = (F.col("revenue") - F.col("income")) * F.pow(F.col("wage") + 1.0, "year_no")
    return projected.select(
        "ticker",
        "scenario",
        "year_no",
        F.col("quarter_end").alias("start_quarter"),
        (revenue / 1e6).alias("revenue_m"),
        ((revenue - costs) / 1e6).alias("operating_income_m"),
    )
