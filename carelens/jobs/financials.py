"""Company financial jobs: each reads the landed tables from ``tables_dir``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.formatting import currency_auto, percent
from carelens.jobs.common import tables
from carelens.plans import financials as plan
from carelens.plans import projections, quality
from carelens.sources.versioned import output_root, write_version


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir).facts


def quarterly_trend(spark: SparkSession, tables_dir: str, tag: str = "Revenues") -> DataFrame:
    """Q rows of one flow tag for every company, in millions; exact repeats once."""
    return plan.quarterly_trend(_facts(spark, tables_dir), tag)


def balance_trend(spark: SparkSession, tables_dir: str, tag: str = "Assets") -> DataFrame:
    """All rows of one balance tag for every company, in billions; exact repeats once."""
    return plan.balance_trend(_facts(spark, tables_dir), tag)


def latest_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: the newest quarterly revenue row and the newest assets row."""
    return plan.latest_facts(_facts(spark, tables_dir))


def recent_quarters(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` newest Q rows per ticker and tag."""
    return plan.recent_quarters(_facts(spark, tables_dir), k)


def trailing_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and tag with Q rows: the sum of the four newest Q rows, exact decimal."""
    return plan.trailing_sum(_facts(spark, tables_dir))


def calendar_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True three-month values per ticker, flow tag and calendar quarter, with a trailing sum."""
    return plan.calendar_quarters(_facts(spark, tables_dir))


def revenue_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's share of quarterly revenue reported at the newest period end across companies."""
    return plan.revenue_market_share(_facts(spark, tables_dir))


def size_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: latest assets and real estate in billions, trailing revenue in millions."""
    return plan.size_metrics(_facts(spark, tables_dir))


def growth_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker with at least 8 revenue Q rows: YoY growth, 3- and 5-year CAGR, volatility."""
    return plan.growth_metrics(_facts(spark, tables_dir))


def profitability_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker with four revenue and four net-income Q rows: trailing income, margins, ROE, ROA."""
    return plan.profitability_metrics(_facts(spark, tables_dir))


def leverage_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker with latest assets, liabilities and equity: balances in billions and leverage ratios."""
    return plan.leverage_metrics(_facts(spark, tables_dir))


def peer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: mean growth, combined trailing net income, mean debt to equity, assets multiple."""
    return plan.peer_summary(_facts(spark, tables_dir))


def financial_scorecard(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The long-form scorecard, also exported as a CSV report version."""
    t = tables(spark, tables_dir)
    card = plan.scorecard_long(t.facts, t.companies)
    path = write_version(card, output_root(spark, output_dir), "reports/financial/financial_scorecard", fmt="csv")
    return spark.read.schema(card.schema).option("header", True).csv(path)


def category_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scorecard metric, the leading ticker and its unrounded value; ties go to the first ticker."""
    t = tables(spark, tables_dir)
    return plan.category_leaders(t.facts, t.companies)


def sec_metric(spark: SparkSession, tables_dir: str, tag: str = "Revenues", unit: str = "USD", form: str | None = None) -> DataFrame:
    """One us-gaap tag and unit, restricted to 10-K/10-Q (or the given form), newest end first."""
    return plan.sec_metric(_facts(spark, tables_dir), tag, unit, form)


def sec_financials(spark: SparkSession, tables_dir: str, tickers: Sequence[str] | None = None) -> DataFrame:
    """The eight default tags for the requested companies (default all), with entity names."""
    t = tables(spark, tables_dir)
    return plan.sec_financials(t.facts, t.companies, tickers)


def with_last_quarter_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct filing date with the end of the calendar quarter before the one it falls in."""
    return plan.filing_quarter_ends(_facts(spark, tables_dir))


def facts_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and the range of period-end dates of the landed facts."""
    return plan.dataset_profile(_facts(spark, tables_dir))


def format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size metrics with net margin, shown as automatic currency and percent text."""
    return plan.size_and_margin(_facts(spark, tables_dir)).select(
        "ticker",
        currency_auto(F.col("total_assets_b") * 1e9).alias("assets_text"),
        percent(F.col("net_margin") / 100.0).alias("margin_text"),
    )


def scenario_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's revenue and operating income five years ahead in a base, bull and bear case."""
    t = tables(spark, tables_dir)
    return projections.scenario_projection(t.econ_series, t.facts)


def validate_company_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit company metric rows against the metrics contract, debt-to-assets limit included."""
    t = tables(spark, tables_dir)
    return quality.validate_company_metrics(plan.metrics_at_asset_dates(t.facts), t.companies)
