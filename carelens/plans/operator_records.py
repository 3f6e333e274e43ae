"""Operators' inspection and clinical records, set against each other.

Citations and measures are reduced to one row per provider before they meet
the operators, so that a much-cited provider or a large operator doesn't
travel as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import operator_name, ratio
from carelens.operators.snapshots import CCN, current_facilities
from carelens.plans.deficiencies import SEVERE_CODES

MEASURE_FIELDS = [CCN, "measure_code", "four_quarter_average_score"]


def operator_deficiency_rates(properties: DataFrame, citations: DataFrame) -> DataFrame:
    """Per operator: facilities, citations, citations per facility, severe share, and its rank from the worst record."""
    per_provider = citations.groupBy(CCN).agg(
        F.count(F.lit(1)).alias("citations"), F.count_if(F.col("scope_severity_code").isin(SEVERE_CODES)).alias("severe")
    )
    per_operator = (
        properties.select("operator", CCN)
        .distinct()
        .join(per_provider, CCN, "left")
        .groupBy("operator")
        .agg(
            F.count(F.lit(1)).alias("facilities"),
            F.coalesce(F.sum("citations"), F.lit(0)).alias("citations"),
            F.sum("severe").alias("severe"),
        )
        .withColumn("citations_per_facility", ratio("citations", "facilities"))
    )
    # One row per operator is left here, so the ranking needs no partitions.
    worst_first = Window.orderBy(F.desc("citations_per_facility"))
    return per_operator.select(
        "operator",
        "facilities",
        "citations",
        "citations_per_facility",
        (ratio("severe", "citations") * 100.0).alias("severe_share"),
        F.rank().over(worst_first).cast("long").alias("deficiency_rank"),
    )


def operator_measure_benchmark(measures: DataFrame, facilities: DataFrame) -> DataFrame:
    """Per operator and clinical measure: its mean score against that of all providers; above 0 is worse than average."""
    score = F.col("four_quarter_average_score").try_cast("double")
    per_provider = (
        measures.select(CCN, "measure_code", score.alias("score"))
        .where("score IS NOT NULL AND NOT isnan(score) AND measure_code IS NOT NULL")
        .distinct()
        .groupBy(CCN, "measure_code")
        .agg(F.sum("score").alias("total"), F.count(F.lit(1)).alias("scores"))
    )
    mean = ratio(F.sum("total"), F.sum("scores"))
    overall = per_provider.groupBy("measure_code").agg(mean.alias("overall_avg"))
    operators = current_facilities(facilities, [CCN, "chain_name"]).select(CCN, operator_name("chain_name").alias("operator"))
    return (
        per_provider.join(operators.where("operator IS NOT NULL"), CCN)
        .groupBy("operator", "measure_code")
        .agg(F.count(F.lit(1)).alias("facilities"), mean.alias("avg_score"))
        .join(overall, "measure_code")
        .select(
            "operator",
            "measure_code",
            "facilities",
            "avg_score",
            "overall_avg",
            (F.col("avg_score") - F.col("overall_avg")).alias("difference"),
        )
    )
