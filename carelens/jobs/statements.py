"""Statement-sheet jobs: each reads the landed workbook cells from ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.jobs.common import tables
from carelens.plans import statements as plan


def _statements(spark: SparkSession, tables_dir: str, header_row: int = plan.HEADER_ROW) -> DataFrame:
    return plan.normalize_statements(tables(spark, tables_dir).statement_cells, header_row)


def normalize_statements(spark: SparkSession, tables_dir: str, header_row: int = plan.HEADER_ROW) -> DataFrame:
    """Long statement rows (one value per company, sheet, line and period) from workbook cells."""
    return _statements(spark, tables_dir, header_row)


def statement_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: revenue, net income, assets and dividend yield of the newest period, with growth."""
    return plan.statement_overview(_statements(spark, tables_dir))


def statement_trend(spark: SparkSession, tables_dir: str, lines=tuple(plan.DEFAULT_TREND_LINES)) -> DataFrame:
    """Non-null values of chosen (sheet, line label) pairs by period; labels match exactly."""
    return plan.statement_trend(_statements(spark, tables_dir), lines)


def statement_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest non-null value of each line (smallest period, then smallest row) per company and sheet."""
    return plan.statement_latest(_statements(spark, tables_dir))


def operating_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of each company's first lines of a sheet, the values of lines with more than one value."""
    return plan.operating_series(_statements(spark, tables_dir))
