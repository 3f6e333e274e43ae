"""Inspection citations, counted for the operator that ran the facility at the time.

A facility's snapshots say who ran it when. They are reduced to the dates on
which the operator changed, one short list per provider, so that a survey date
finds its operator inside the joined row: no record is compared with every
period of its facility.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.operators.snapshots import CCN
from carelens.plans.deficiencies import SEVERE_CODES
from carelens.plans.histories import facility_operator_history


def operator_periods(snapshots: DataFrame) -> DataFrame:
    """Per provider, its ``periods``: (valid_from, operator) from the oldest to the newest."""
    periods = facility_operator_history(snapshots).select(CCN, F.struct("valid_from", "operator").alias("period"))
    return periods.groupBy(CCN).agg(F.array_sort(F.collect_list("period")).alias("periods"))


def citations_by_operator_at_time(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per operator: citations received while it ran the facility, severe ones, and those it inherited.

    A record belongs to the operator of the newest snapshot on or before its
    survey date, or of the oldest snapshot where there is none or no date. It
    is inherited by the present operator if that is another. Records of
    providers without snapshots have no operator, like those of independent ones.
    """
    per_survey = records.groupBy(CCN, "survey_date").agg(
        F.count(F.lit(1)).alias("citations"), F.count_if(F.col("scope_severity_code").isin(SEVERE_CODES)).alias("severe")
    )
    begun = F.filter("periods", lambda period: period["valid_from"] <= F.col("survey_date"))
    then = F.when(F.size(begun) > 0, F.element_at(begun, -1)).otherwise(F.element_at("periods", 1))["operator"]
    surveys = per_survey.join(operator_periods(snapshots), CCN, "left").select(
        "citations", "severe", then.alias("operator"), F.element_at("periods", -1)["operator"].alias("present")
    )
    none = F.lit(0).cast("long")
    passed_on = F.when(F.col("operator").eqNullSafe(F.col("present")), none).otherwise(F.col("citations"))
    counts = ["citations", "severe_citations", "inherited_citations"]

    def share(operator: str, *values: Column) -> Column:
        return F.struct(F.col(operator).alias("operator"), *[value.alias(name) for name, value in zip(counts, values)])

    shares = F.array(share("operator", F.col("citations"), F.col("severe"), none), share("present", none, none, passed_on))
    return surveys.select(F.inline(shares)).groupBy("operator").agg(*[F.sum(name).alias(name) for name in counts])
