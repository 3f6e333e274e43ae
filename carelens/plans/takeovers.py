"""Whether facilities fill up after a new operator takes over."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import occupancy_percent, operator_name
from carelens.operators.snapshots import CCN
from carelens.plans.histories import BEDS, provider_months, with_periods
from carelens.plans.histories_sql import FACILITY_OPERATOR_HISTORY_SQL
from carelens.sources.checkpoints import saved

OPERATOR_TAKEOVER_EFFECT_SQL = f"""
WITH history AS ({FACILITY_OPERATOR_HISTORY_SQL}),
occupied AS (
    SELECT DISTINCT cms_certification_number_ccn AS ccn, snapshot_date AS day,
           average_number_of_residents_per_day / number_of_certified_beds * 100 AS occupancy
    FROM facility_snapshots WHERE number_of_certified_beds > 0
),
takeovers AS (
    SELECT h.operator, h.cms_certification_number_ccn AS ccn, b.valid_to AS since, h.valid_to AS until
    FROM history h JOIN history b
      ON h.cms_certification_number_ccn = b.cms_certification_number_ccn AND h.period_no = b.period_no + 1
    WHERE h.operator IS NOT NULL
),
steady AS (
    SELECT * FROM occupied
    WHERE ccn NOT IN (SELECT cms_certification_number_ccn FROM history WHERE period_no > 1)
),
compared AS (
    SELECT s.day AS since, u.day AS until, avg(u.occupancy - s.occupancy) AS comparison
    FROM steady s JOIN steady u ON s.ccn = u.ccn AND s.day < u.day GROUP BY ALL
),
changes AS (
    SELECT t.operator, u.occupancy - s.occupancy AS change, c.comparison
    FROM takeovers t
    LEFT JOIN occupied s ON s.ccn = t.ccn AND s.day = t.since
    LEFT JOIN occupied u ON u.ccn = t.ccn AND u.day = t.until
    LEFT JOIN compared c ON c.since = t.since AND c.until = t.until
)
SELECT operator, count(*) AS takeovers, count(change + comparison) AS measured,
       avg(change) FILTER (WHERE comparison IS NOT NULL) AS avg_change,
       avg(comparison) FILTER (WHERE change IS NOT NULL) AS avg_comparison,
       avg(change - comparison) AS effect
FROM changes GROUP BY operator
"""


def _steady_changes(steady: DataFrame, spans: DataFrame) -> DataFrame:
    """Mean change in occupancy over each (since, until) of ``spans``, of the providers known on both dates.

    Providers known on the same dates are added up first. What is then joined
    with the spans grows with the number of dates, not of providers.
    """
    totals = steady.where("occupancy IS NOT NULL").groupBy("known_dates", "snapshot_date").agg(F.sum("occupancy").alias("total"), F.count(F.lit(1)).alias("providers"))
    before = totals.select("known_dates", F.col("snapshot_date").alias("since"), F.col("total").alias("total_before"))
    after = totals.withColumnRenamed("snapshot_date", "until")
    return (
        spans.join(before, "since")
        .join(after, ["known_dates", "until"])
        .groupBy("since", "until")
        .agg((F.sum(F.col("total") - F.col("total_before")) / F.sum("providers")).alias("comparison"))
    )


def operator_takeover_effect(snapshots: DataFrame) -> DataFrame:
    """Per operator that took facilities over: their change in occupancy against facilities that kept their operator.

    A takeover is measured from the last snapshot of the operator before to
    the last one of the new operator, and compared with the mean change over
    the same dates of all providers that never changed. Takeovers where either
    is unknown count, but aren't measured.
    """
    occupancy = F.when(F.col(BEDS) > 0, occupancy_percent()).alias("occupancy")
    months = provider_months(snapshots, occupancy, operator_name("chain_name").alias("operator"))
    in_order = Window.partitionBy(CCN).orderBy("period_no")
    takeovers = (
        with_periods(months)
        .groupBy(CCN, "period_no", "operator")
        .agg(F.max("snapshot_date").alias("until"), F.max_by("occupancy", "snapshot_date").alias("occupancy"))
        .withColumn("since", F.lag("until").over(in_order))
        .withColumn("change", F.col("occupancy") - F.lag("occupancy").over(in_order))
        .where("period_no > 1 AND operator IS NOT NULL")
    )
    # One row per operator and pair of dates; kept, as both the dates and the sums are read.
    takeovers = saved(
        takeovers.groupBy("operator", "since", "until").agg(
            F.count(F.lit(1)).alias("takeovers"), F.count("change").alias("known"), F.sum("change").alias("change")
        )
    )
    of_provider, name = Window.partitionBy(CCN), F.coalesce("operator", F.lit(""))
    steady = (
        months.withColumn("changed", F.min(name).over(of_provider) < F.max(name).over(of_provider))
        .withColumn("known_dates", F.array_sort(F.collect_list(F.when(F.col("occupancy").isNotNull(), F.col("snapshot_date"))).over(of_provider)))
        .where("NOT changed")
    )
    compared = takeovers.join(_steady_changes(steady, takeovers.select("since", "until").distinct()), ["since", "until"], "left")
    measured = F.when(F.col("comparison").isNotNull(), F.col("known"))
    return (
        compared.groupBy("operator")
        .agg(
            F.sum("takeovers").alias("takeovers"),
            F.coalesce(F.sum(measured), F.lit(0)).alias("measured"),
            F.try_divide(F.sum(F.when(measured > 0, F.col("change"))), F.sum(measured)).alias("avg_change"),
            F.try_divide(F.sum(measured * F.col("comparison")), F.sum(measured)).alias("avg_comparison"),
        )
        .withColumn("effect", F.col("avg_change") - F.col("avg_comparison"))
    )
