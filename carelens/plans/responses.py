"""Landed responses of the series and company-facts services: which of them count, and the rows they hold.

A request is repeated until it is answered, and later fetches can fail. Per
request the latest usable response counts, so a failed fetch never hides an
earlier answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.sources.company_documents import company_facts
from carelens.sources.pages import json_value
from carelens.sources.series_payloads import SUCCEEDED, series_points

SERIES = "series"
COMPANY_FACTS = "company_facts"


def judged_responses(responses: DataFrame) -> DataFrame:
    """Every response without its body: ``reason`` says why it can't be used (null: usable), ``digest`` what it held."""
    spark = responses.sparkSession
    _, members = json_value(spark, "body", "map<string, variant>")
    _, status = json_value(spark, "body", "string", ".status")
    _, facts = json_value(spark, "body", "map<string, variant>", ".facts")
    failed = (F.col("source") == SERIES) & ~status.eqNullSafe(F.lit(SUCCEEDED))
    no_facts = (F.col("source") == COMPANY_FACTS) & (F.coalesce(F.size(facts), F.lit(0)) <= 0)
    reason = (
        F.when(members.isNull(), "body is not one JSON object")
        .when(failed, "request did not succeed")
        .when(no_facts, "no company facts")
    )
    return responses.select(
        "response_id",
        "source",
        "request_key",
        "fetched_at",
        reason.alias("reason"),
        F.xxhash64("response_id", "request_key", "fetched_at", "body").alias("digest"),
    )


def request_summary(judged: DataFrame) -> DataFrame:
    """Per source: ``unanswered`` requests, and a ``digest`` that changes when any response is added or changed."""
    answered = F.bool_or(F.col("reason").isNull())
    total = F.sum(F.col("digest").cast("decimal(38,0)"))
    return (
        judged.groupBy("source", "request_key")
        .agg(answered.alias("answered"), total.alias("digest"))
        .groupBy("source")
        .agg(F.count_if(~F.col("answered")).alias("unanswered"), F.hex(F.xxhash64(F.sum("digest"))).alias("digest"))
    )


def counted_responses(responses: DataFrame, judged: DataFrame, source: str) -> DataFrame:
    """The latest usable response to each request of a source; ties go to the larger id.

    The choice is made on rows without bodies.
    """
    newest = Window.partitionBy("request_key").orderBy(F.desc("fetched_at"), F.desc("response_id"))
    chosen = (
        judged.where((F.col("source") == source) & F.col("reason").isNull())
        .withColumn("place", F.row_number().over(newest))
        .where("place = 1")
        .select("response_id")
    )
    return responses.where(F.col("source") == source).join(chosen, "response_id", "left_semi")


def series_rows(responses: DataFrame) -> DataFrame:
    """All data points of series responses; a series is named by its id."""
    return series_points(responses, "body").withColumn("series_name", F.col("series_id"))


def fact_rows(responses: DataFrame) -> DataFrame:
    """All facts of company-facts responses."""
    return company_facts(responses, column="body")
