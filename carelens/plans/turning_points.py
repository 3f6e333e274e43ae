"""When the yearly growth of an economic series turned from rising to falling, or back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import ratio
from carelens.plans.series import four_digit_year

MONTH = "M(0[1-9]|1[0-2])"
TURN = "struct<turned_on:date,kind:string,growth:double,confirmed_on:date>"


def monthly_growth(series: DataFrame) -> DataFrame:
    """(series_id, month, growth): percent change against the same month a year earlier, of values above 0."""
    rows = series.where(four_digit_year() & F.col("period").rlike(f"^{MONTH}$") & (F.col("value") > 0))
    rows = rows.dropDuplicates(["series_id", "year", "period"]).withColumn("year", F.col("year").cast("int"))
    same_month = Window.partitionBy("series_id", "period").orderBy("year")
    before = F.when(F.lag("year").over(same_month) == F.col("year") - 1, F.lag("value").over(same_month))
    month = F.make_date("year", F.substring("period", 2, 2).cast("int"), F.lit(1))
    return rows.select("series_id", month.alias("month"), ((ratio("value", before) - 1.0) * 100.0).alias("growth")).where("growth IS NOT NULL")


def series_turning_points(series: DataFrame, points: float = 2.0) -> DataFrame:
    """One row per peak and trough of each series' growth, with the month that confirmed it.

    A peak is confirmed by the first later month at least ``points`` below it,
    a trough by the first at least ``points`` above; they alternate, and of
    equal extremes the earliest counts. Each series is walked once, oldest month
    first, with the highest and the lowest growth since its last turn; later
    months never change what is confirmed.
    """

    def walk(state: Column, month: Column) -> Column:
        high, low, growth = state["high"], state["low"], month["growth"]
        falls = F.coalesce((state["seeks"] >= 0) & (high["growth"] - growth >= points), F.lit(False))
        rises = F.coalesce((state["seeks"] <= 0) & (growth - low["growth"] >= points), F.lit(False))

        def turn(extreme: Column, kind: str) -> Column:
            return F.array(F.struct(extreme["month"], F.lit(kind), extreme["growth"], month["month"]).cast(TURN))

        turns = F.when(falls, turn(high, "peak")).when(rises, turn(low, "trough")).otherwise(F.array().cast(f"array<{TURN}>"))
        turned = falls | rises
        return F.struct(
            F.when(falls, -1).when(rises, 1).otherwise(state["seeks"]).alias("seeks"),
            F.when(turned | high.isNull() | (growth > high["growth"]), month).otherwise(high).alias("high"),
            F.when(turned | low.isNull() | (growth < low["growth"]), month).otherwise(low).alias("low"),
            F.concat(state["turns"], turns).alias("turns"),
        )

    month = "struct<month:date,growth:double>"
    start = F.struct(
        F.lit(0).alias("seeks"), F.lit(None).cast(month).alias("high"), F.lit(None).cast(month).alias("low"), F.array().cast(f"array<{TURN}>").alias("turns")
    )
    months = monthly_growth(series).groupBy("series_id").agg(F.array_sort(F.collect_list(F.struct("month", "growth"))).alias("months"))
    return months.select("series_id", F.inline(F.aggregate("months", start, walk, lambda state: state["turns"])))
