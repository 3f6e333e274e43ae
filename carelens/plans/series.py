"""Economic series: latest observations, trends and names.

Series rows arrive newest first, but row order is not data in Spark, so
"latest" is explicit: the greatest four-digit year, then the greatest period,
where the annual average ``M13`` outranks December ``M12``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOUR_DIGITS = r"^[0-9]{4}$"
PRICE_PREFIX = "PNX"
EMPLOYMENT_PREFIX = "ENX"


def four_digit_year():
    return F.coalesce(F.col("year").rlike(FOUR_DIGITS), F.lit(False))


def series_latest(series: DataFrame, include_annual: bool = True) -> DataFrame:
    """One row per series: the observation with the greatest year, then period."""
    rows = series.where(four_digit_year())
    if not include_annual:
        rows = rows.where(F.col("period") != "M13")
    order = F.struct(F.col("year").try_cast("int"), F.col("period"))
    picked = rows.groupBy("series_id").agg(F.max_by(F.struct("series_name", "year", "period", "value"), order).alias("_p"))
    return picked.select("series_id", "_p.series_name", "_p.year", "_p.period", "_p.value")


def series_trend(series: DataFrame) -> DataFrame:
    """Each series by year and period with a ``year-period`` label; repeated rows once."""
    rows = series.select("series_id", "series_name", "year", "period", "period_name", "value").distinct()
    return rows.select(
        "series_id",
        "series_name",
        "year",
        "period",
        "period_name",
        F.concat_ws("-", "year", "period").alias("label"),
        "value",
    )


def latest_by_payer(series: DataFrame) -> DataFrame:
    """Latest value of each payer-specific price series, with the payer name."""
    latest = series_latest(series)
    kept = latest.where(F.col("series_id").startswith(PRICE_PREFIX) & ~F.col("series_name").contains("Overall"))
    return kept.select(
        "series_id",
        F.regexp_replace("series_name", "^Price Index ", "").alias("payer"),
        "year",
        "period",
        "value",
    )


def series_names(series: DataFrame) -> DataFrame:
    """(series_id, series_name) for every series that occurs."""
    return series.groupBy("series_id").agg(F.min("series_name").alias("series_name"))


def series_catalog_lookup(series: DataFrame, series_ids: Sequence[str] | None = None) -> DataFrame:
    """Name each requested series id; an unknown id is its own name."""
    names = series_names(series)
    if series_ids is None:
        return names.select("series_id", F.coalesce("series_name", "series_id").alias("series_name"))
    spark = series.sparkSession
    requested = spark.createDataFrame([(s,) for s in dict.fromkeys(series_ids)], "series_id string")
    t = requested.join(names, "series_id", "left")
    return t.select("series_id", F.coalesce("series_name", "series_id").alias("series_name"))


def series_year_over_year(series: DataFrame) -> DataFrame:
    """Each observation with the same period a year earlier: the change and the percent change.

    Rows with a four-digit year, repeated rows once. The earlier value comes
    from an equi join on (series, period, year - 1), so every series and period
    pairs each year with exactly one earlier year. ``pct_change`` is null when
    the earlier value is missing or 0.
    """
    rows = series.where(four_digit_year()).select("series_id", "series_name", "year", "period", "value").distinct()
    rows = rows.withColumn("_y", F.col("year").try_cast("int"))
    prior = rows.select(
        "series_id", "period", (F.col("_y") + 1).alias("_y"), F.col("value").alias("prior_value")
    )
    t = rows.join(prior, ["series_id", "period", "_y"], "left")
    change = F.col("value") - F.col("prior_value")
    return t.select(
        "series_id",
        "series_name",
        "year",
        "period",
        "value",
        "prior_value",
        change.alias("change"),
        (F.try_divide(change, F.col("prior_value")) * 100.0).alias("pct_change"),
    )
