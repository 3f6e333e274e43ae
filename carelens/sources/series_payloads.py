"""Landed economic-series API responses.

A response is ``{"status": ..., "Results": {"series": [{"seriesID": id,
"data": [{year, period, periodName, value (text, "-" when missing),
latest}]}]}}``. A response whose status is not ``REQUEST_SUCCEEDED`` fails the
job; the check counts failed responses on the cluster before anything is
flattened.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUCCEEDED = "REQUEST_SUCCEEDED"

PAYLOAD_SCHEMA = (
    "status string, responseTime bigint, message array<string>, "
    "Results struct<series: array<struct<seriesID: string, "
    "data: array<struct<year: string, period: string, periodName: string, value: string, latest: boolean>>>>>"
)

FAMILY_PREFIXES = {"price": "PNX", "employment": "ENX"}


class SeriesRequestFailed(RuntimeError):
    pass


def series_points(payloads: DataFrame, column: str = "payload") -> DataFrame:
    """Every data point of the landed responses; a value that is no number is null, a missing ``latest`` false."""
    series = payloads.select(F.from_json(F.col(column), PAYLOAD_SCHEMA).alias("p")).select(F.explode("p.Results.series").alias("s"))
    value = F.col("d.value").try_cast("double")
    return series.select(F.col("s.seriesID").alias("series_id"), F.explode("s.data").alias("d")).select(
        "series_id",
        F.col("d.year").alias("year"),
        F.col("d.period").alias("period"),
        F.col("d.periodName").alias("period_name"),
        F.when(~F.isnan(value), value).alias("value"),
        F.coalesce(F.col("d.latest"), F.lit(False)).alias("latest"),
    )


def flatten_series_payloads(
    payloads: DataFrame,
    names: DataFrame,
    series_ids: Sequence[str] | None = None,
    family: str | None = None,
    start_year: int = 2020,
    end_year: int = 2024,
    payload_column: str = "payload",
) -> DataFrame:
    """One row per data point of the selected series with a four-digit year in the range.

    ``names`` maps series_id to series_name; an id without a name is its own name.
    """
    status = F.get_json_object(payload_column, "$.status")
    if payloads.where(~status.eqNullSafe(F.lit(SUCCEEDED))).limit(1).count() > 0:
        raise SeriesRequestFailed("a series response did not succeed")
    points = series_points(payloads, payload_column)
    if series_ids is not None:
        points = points.where(F.col("series_id").isin(list(series_ids)))
    if family is not None:
        points = points.where(F.col("series_id").startswith(FAMILY_PREFIXES[family]))
    year = F.col("year")
    points = points.where(year.rlike(r"^[0-9]{4}$") & year.try_cast("int").between(start_year, end_year))
    return points.join(names, "series_id", "left").select(
        "series_id", F.coalesce("series_name", "series_id").alias("series_name"), "year", "period", "period_name", "value", "latest"
    )
