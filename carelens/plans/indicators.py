"""Price and employment series as early signs of owners' revenue growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import ratio
from carelens.plans.financials import calendar_quarters
from carelens.plans.financials_sql import CALENDAR_QUARTERS_SQL
from carelens.plans.series import four_digit_year

REVENUE_LEADING_INDICATORS_SQL = f"""
WITH reported AS ({CALENDAR_QUARTERS_SQL}),
revenue AS (SELECT ticker, year(quarter_end) * 4 + quarter(quarter_end) AS q, value FROM reported WHERE tag = 'Revenues'),
growth AS (
    SELECT a.q, 100 * (CAST(sum(a.value) AS DOUBLE) / CAST(sum(b.value) AS DOUBLE) - 1) AS growth
    FROM revenue a JOIN revenue b ON a.ticker = b.ticker AND a.q = b.q + 4
    GROUP BY a.q HAVING sum(b.value) > 0
),
months AS (
    SELECT DISTINCT series_id, period, value, CAST(year AS INTEGER) * 4 + (CAST(period[2:3] AS INTEGER) + 2) // 3 AS q
    FROM econ_series WHERE regexp_full_match(year, '[0-9]{{4}}') AND regexp_full_match(period, 'M(0[1-9]|1[0-2])')
),
quarters AS (SELECT series_id, q, avg(value) AS value FROM months GROUP BY series_id, q HAVING count(value) = 3),
changes AS (
    SELECT a.series_id, a.q, 100 * (a.value / b.value - 1) AS change
    FROM quarters a JOIN quarters b ON a.series_id = b.series_id AND a.q = b.q + 4 WHERE b.value > 0
),
pairs AS (
    SELECT c.series_id, l.lag, c.change, g.growth
    FROM changes c CROSS JOIN range(5) l(lag) JOIN growth g ON g.q = c.q + l.lag
)
SELECT s.series_id, CAST(l.lag AS INTEGER) AS lag_quarters, count(p.change) AS pairs,
       CASE WHEN min(p.change) < max(p.change) AND min(p.growth) < max(p.growth) THEN corr(p.change, p.growth) END AS correlation
FROM (SELECT DISTINCT series_id FROM econ_series) s CROSS JOIN range(5) l(lag)
LEFT JOIN pairs p ON p.series_id = s.series_id AND p.lag = l.lag
GROUP BY s.series_id, l.lag
"""


def _against_last_year(quarters: DataFrame, keys: list[str]) -> DataFrame:
    """Each quarter that has the same quarter a year earlier, whose value is ``earlier``."""
    earlier = quarters.select(*keys, (F.col("quarter") + 4).alias("quarter"), F.col("value").alias("earlier"))
    return quarters.join(earlier, [*keys, "quarter"])


def _percent_change(value: Column, earlier: Column) -> Column:
    return F.when(earlier > 0, (ratio(value, earlier) - 1.0) * 100.0)


def revenue_growth(facts: DataFrame) -> DataFrame:
    """Per calendar quarter, revenue growth over a year of all companies that report both quarters."""
    quarter = F.year("quarter_end") * 4 + F.quarter("quarter_end")
    revenue = calendar_quarters(facts, ["Revenues"]).select("ticker", quarter.alias("quarter"), "value")
    growth = _percent_change(F.sum("value"), F.sum("earlier"))
    return _against_last_year(revenue, ["ticker"]).groupBy("quarter").agg(growth.alias("growth")).where("growth IS NOT NULL")


def series_changes(series: DataFrame) -> DataFrame:
    """Per series and quarter with all three months, the change of the mean value over a year."""
    month = F.regexp_extract("period", "^M(0[1-9]|1[0-2])$", 1).try_cast("int")
    quarter = F.col("year").try_cast("int") * 4 + F.ceil(month / 3).cast("int")
    quarters = (
        series.where(four_digit_year() & month.isNotNull())
        .select("series_id", "period", "value", quarter.alias("quarter"))
        .distinct()
        .groupBy("series_id", "quarter")
        .agg(F.avg("value").alias("value"), F.count("value").alias("months"))
        .where("months = 3")
        .drop("months")
    )
    change = _percent_change(F.col("value"), F.col("earlier"))
    return _against_last_year(quarters, ["series_id"]).select("series_id", "quarter", change.alias("change")).where("change IS NOT NULL")


def revenue_leading_indicators(series: DataFrame, facts: DataFrame, most_quarters: int = 4) -> DataFrame:
    """How closely each series' yearly change runs ahead of revenue growth, by 0 to ``most_quarters`` quarters.

    ``correlation`` is null with fewer than two pairs of quarters, or when
    either side never changes.
    """
    lags = F.explode(F.sequence(F.lit(0), F.lit(most_quarters))).alias("lag_quarters")
    shifted = series_changes(series).select("series_id", "quarter", "change", lags)
    shifted = shifted.withColumn("quarter", F.col("quarter") + F.col("lag_quarters"))
    varies = (F.min("change") < F.max("change")) & (F.min("growth") < F.max("growth"))
    # corr() itself fails on a side that never changes.
    correlation = ratio(F.covar_pop("change", "growth"), F.stddev_pop("change") * F.stddev_pop("growth"))
    found = (
        shifted.join(revenue_growth(facts), "quarter")
        .groupBy("series_id", "lag_quarters")
        .agg(F.count(F.lit(1)).alias("pairs"), F.when(varies, correlation).alias("correlation"))
    )
    every = series.select("series_id").distinct().select("series_id", lags)
    return every.join(found, ["series_id", "lag_quarters"], "left").select(
        "series_id", "lag_quarters", F.coalesce("pairs", F.lit(0)).alias("pairs"), "correlation"
    )
