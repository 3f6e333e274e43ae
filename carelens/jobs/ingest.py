"""Ingest jobs: select a batch from landed tables, gate it with its contract, publish it.

Each job returns its audit as (rule, failed_rows, passed) rows. Outputs go
under ``output_dir`` (default: see ``carelens.sources.versioned.output_root``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import norm_text
from carelens.jobs.common import tables
from carelens.plans import financials, quality
from carelens.plans.publish import GateResult, write_audit_publish
from carelens.plans.series import EMPLOYMENT_PREFIX, PRICE_PREFIX, four_digit_year
from carelens.sources.versioned import output_root, versions

SOURCES = ("providers", "price_series", "employment_series", "facts")


def provider_batch(facilities: DataFrame, state: str | None = None, min_rating: int | None = None) -> DataFrame:
    """Provider records as landed, optionally for one state and a minimum overall rating."""
    batch = facilities
    if state:
        batch = batch.where(norm_text("state") == state.strip().upper())
    if min_rating:
        batch = batch.where(F.col("overall_rating") >= min_rating)
    return batch


def series_batch(series: DataFrame, start_year: int = 2020, end_year: int = 2024, prefix: str | None = None) -> DataFrame:
    """Series rows in the year range; rows with a malformed year stay so the audit sees them."""
    year = F.col("year").try_cast("int")
    batch = series.where(~four_digit_year() | year.between(start_year, end_year))
    if prefix:
        batch = batch.where(F.col("series_id").startswith(prefix))
    return batch


def facts_batch(facts: DataFrame, companies: DataFrame, tickers: Sequence[str] | None = None) -> DataFrame:
    """Default tags of the requested companies (all by default) in annual and quarterly reports."""
    if tickers is not None:
        missing = financials.unknown_tickers(companies, tickers)
        if missing:
            raise ValueError(f"unknown tickers: {', '.join(sorted(missing))}")
        wanted = facts.where(F.col("ticker").isin(list(tickers)))
    else:
        wanted = facts.join(companies.select("ticker"), "ticker", "left_semi")
    return default_facts(wanted)


def default_facts(facts: DataFrame) -> DataFrame:
    """Facts of the default tags, in dollars, from annual and quarterly reports."""
    return facts.where(
        (F.col("taxonomy") == "us-gaap")
        & (F.col("unit") == "USD")
        & F.col("tag").isin(financials.DEFAULT_TAGS)
        & F.col("form").isin(financials.REPORT_FORMS)
    )


def run_providers(spark, tables_dir, root, state=None, min_rating=None) -> GateResult:
    """Gate the provider batch with the provider contract and publish it on pass."""
    batch = provider_batch(tables(spark, tables_dir).facilities, state, min_rating)
    return write_audit_publish(batch, quality.provider_rules(), "providers", root)


def run_series(spark, tables_dir, root, start_year=2020, end_year=2024, prefix=None, source="series") -> GateResult:
    """Gate a series batch (optionally one family by id prefix) and publish it on pass."""
    batch = series_batch(tables(spark, tables_dir).econ_series, start_year, end_year, prefix)
    return write_audit_publish(batch, quality.series_rules(), source, root)


def run_facts(spark, tables_dir, root, tickers=None) -> GateResult:
    """Gate the facts batch with the facts contract and publish it, partitioned by tag, on pass."""
    t = tables(spark, tables_dir)
    batch = facts_batch(t.facts, t.companies, tickers)
    return write_audit_publish(batch, quality.facts_rules(), "facts", root, partition_by=["tag"])


def ingest_providers(
    spark: SparkSession, tables_dir: str, state: str | None = None, min_rating: int | None = None, output_dir: str | None = None
) -> DataFrame:
    """Provider job: stage, audit and publish landed provider records; returns the rule counts."""
    return run_providers(spark, tables_dir, output_root(spark, output_dir), state, min_rating).frame(spark)


def ingest_series(
    spark: SparkSession, tables_dir: str, start_year: int = 2020, end_year: int = 2024, output_dir: str | None = None
) -> DataFrame:
    """Series job: stage, audit and publish the economic series in a year range; returns the rule counts."""
    return run_series(spark, tables_dir, output_root(spark, output_dir), start_year, end_year).frame(spark)


def ingest_facts(
    spark: SparkSession, tables_dir: str, tickers: Sequence[str] | None = None, output_dir: str | None = None
) -> DataFrame:
    """Facts job: stage, audit and publish the default tags of the companies; returns the rule counts."""
    return run_facts(spark, tables_dir, output_root(spark, output_dir), tickers).frame(spark)


def ingest_all_sources(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Providers, price series, employment series, then facts; stops after the first failed gate.

    Sources published before a failure stay published.
    """
    root = output_root(spark, output_dir)
    steps = [
        ("providers", lambda: run_providers(spark, tables_dir, root)),
        ("price_series", lambda: run_series(spark, tables_dir, root, prefix=PRICE_PREFIX, source="price_series")),
        ("employment_series", lambda: run_series(spark, tables_dir, root, prefix=EMPLOYMENT_PREFIX, source="employment_series")),
        ("facts", lambda: run_facts(spark, tables_dir, root)),
    ]
    rows = []
    stopped = False
    for order, (source, step) in enumerate(steps, start=1):
        if stopped:
            rows.append((source, order, "not_run", None))
            continue
        result = step()
        rows.append((source, order, "passed" if result.passed else "failed", result.failed_rules))
        stopped = not result.passed
    return spark.createDataFrame(rows, "source string, run_order int, status string, failed_rules int")


def restart_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rerun every ingest and report, for each source, the version that latest now names (null: none has passed yet).

    Because versions are only logged once complete and passing, a rerun after
    any stop or failure leaves latest on the newest complete, passing version.
    """
    root = output_root(spark, output_dir)
    ingest_all_sources(spark, tables_dir, root)
    newest = F.max_by(F.struct("version", "path", "committed_at"), F.struct("committed_at", "version"))
    logged = (
        versions(spark, root)
        .groupBy(F.regexp_extract("name", "^published/(.*)$", 1).alias("source"))
        .agg(newest.alias("newest"), F.count(F.lit(1)).alias("versions"))
    )
    return spark.createDataFrame([(source,) for source in SOURCES], "source string").join(logged, "source", "left").select(
        "source",
        F.col("newest.version").alias("latest_version"),
        F.col("newest.path").alias("latest_path"),
        F.col("newest.committed_at").alias("committed_at"),
        F.coalesce("versions", F.lit(0)).alias("versions"),
    )


def audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The generic audit, demonstrated on landed facility records with example rules."""
    return quality.audit(tables(spark, tables_dir).facilities, quality.facility_demo_rules())
