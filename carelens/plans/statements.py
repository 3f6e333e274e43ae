"""Financial statements from workbook cells.

``normalize_statements`` turns the cells of an owner's workbook (one row per
non-empty cell) into long statement rows: one value per company, sheet, line
and period. Period labels sit in a header row from column 2, newest first;
blank headers are squeezed out, so the i-th label belongs to column 2 + i.
Line labels sit in column 1 below the header. A value is a plain decimal
number; text, thousands separators and parentheses give null.

Lines meet the period labels of their sheet, then their own cells
by position; the per-line windows run over one line's few periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HEADER_ROW = 18
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

DEFAULT_TREND_LINES = [
    ("Income Statement", "Total Revenue"),
    ("Income Statement", "Net Income"),
    ("Cash Flow", "Cash from Operations"),
]


def _plain_number(c):
    t = F.trim(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def normalize_statements(cells: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Long statement rows (ticker, sheet, row_no, line_item, period_no, period, value)."""
    headers = cells.where(
        (F.col("row_no") == header_row) & (F.col("col_no") >= 2) & (F.trim("cell") != "")
    ).select("ticker", "sheet", "col_no", F.trim("cell").alias("period"))
    w = Window.partitionBy("ticker", "sheet").orderBy("col_no")
    periods = headers.select(
        "ticker", "sheet", (F.row_number().over(w) - 1).cast("int").alias("period_no"), "period"
    )
    lines = cells.where((F.col("row_no") > header_row) & (F.col("col_no") == 1) & (F.trim("cell") != "")).select(
        "ticker", "sheet", "row_no", F.trim("cell").alias("line_item")
    )
    body = cells.where((F.col("row_no") > header_row) & (F.col("col_no") >= 2)).select(
        "ticker", "sheet", "row_no", (F.col("col_no") - 2).alias("period_no"), _plain_number(F.col("cell")).alias("value")
    )
    grid = lines.join(periods, ["ticker", "sheet"])
    rows = grid.join(body, ["ticker", "sheet", "row_no", "period_no"], "left")
    per_line = Window.partitionBy("ticker", "sheet", "row_no")
    rows = rows.withColumn("_n", F.count("value").over(per_line)).where(F.col("_n") > 0)
    return rows.select("ticker", "sheet", "row_no", "line_item", "period_no", "period", "value")


def _first_line(rows: DataFrame) -> DataFrame:
    """Rows of each (ticker, sheet, line_item) from its smallest row_no only."""
    w = Window.partitionBy("ticker", "sheet", "line_item")
    return rows.withColumn("_first", F.min("row_no").over(w)).where(F.col("row_no") == F.col("_first")).drop("_first")


def _growth(cur, prev):
    return F.when(cur.isNotNull() & prev.isNotNull() & (prev != 0), (cur - prev) / prev * 100.0)


def statement_overview(statements: DataFrame) -> DataFrame:
    """Per company: revenue, net income, assets and dividend yield of the newest period, with growth."""
    wanted = [
        ("Income Statement", "Total Revenue"),
        ("Income Statement", "Net Income Available to Common Stockholders"),
        ("Income Statement", "Net Income"),
        ("Balance Sheet", "Total Assets"),
        ("Valuation", "Dividend Yield"),
    ]
    cond = None
    for sheet, label in wanted:
        c = (F.col("sheet") == sheet) & (F.col("line_item") == label)
        cond = c if cond is None else cond | c
    rows = _first_line(statements.where(cond))

    def pick(sheet: str, label: str, period: int):
        return F.max(F.when((F.col("sheet") == sheet) & (F.col("line_item") == label) & (F.col("period_no") == period), F.col("value")))

    def has(sheet: str, label: str):
        return F.max(F.when((F.col("sheet") == sheet) & (F.col("line_item") == label), F.lit(1)).otherwise(F.lit(0)))

    common = "Net Income Available to Common Stockholders"
    agg = rows.groupBy("ticker").agg(
        pick("Income Statement", "Total Revenue", 0).alias("rev0"),
        pick("Income Statement", "Total Revenue", 1).alias("rev1"),
        has("Income Statement", common).alias("_has_common"),
        pick("Income Statement", common, 0).alias("nic0"),
        pick("Income Statement", common, 1).alias("nic1"),
        pick("Income Statement", "Net Income", 0).alias("ni0"),
        pick("Income Statement", "Net Income", 1).alias("ni1"),
        pick("Balance Sheet", "Total Assets", 0).alias("total_assets"),
        pick("Valuation", "Dividend Yield", 0).alias("dividend_yield"),
    )
    ni0 = F.when(F.col("_has_common") == 1, F.col("nic0")).otherwise(F.col("ni0"))
    ni1 = F.when(F.col("_has_common") == 1, F.col("nic1")).otherwise(F.col("ni1"))
    tickers = statements.select("ticker").distinct()
    t = tickers.join(agg, "ticker", "left")
    return t.select(
        "ticker",
        F.col("rev0").alias("revenue"),
        _growth(F.col("rev0"), F.col("rev1")).alias("revenue_growth"),
        ni0.alias("net_income"),
        _growth(ni0, ni1).alias("net_income_growth"),
        "total_assets",
        "dividend_yield",
    )


def statement_trend(statements: DataFrame, lines: Sequence[tuple[str, str]] = tuple(DEFAULT_TREND_LINES)) -> DataFrame:
    """Non-null values of chosen (sheet, line label) pairs by period; labels match exactly."""
    spark = statements.sparkSession
    chosen = spark.createDataFrame(list(lines), "sheet string, line_item string")
    # The caller's own short list of lines.
    rows = statements.where(F.col("value").isNotNull()).join(F.broadcast(chosen), ["sheet", "line_item"])
    return rows.select("ticker", "sheet", "line_item", "row_no", "period_no", "period", "value")


def statement_latest(statements: DataFrame, sheets: Sequence[str] = ("Balance Sheet", "Valuation")) -> DataFrame:
    """Newest non-null value of each line (smallest period, then smallest row) per company and sheet."""
    rows = statements.where(F.col("sheet").isin(list(sheets)) & F.col("value").isNotNull())
    picked = rows.groupBy("ticker", "sheet", "line_item").agg(
        F.min_by(F.struct("period_no", "period", "value"), F.struct("period_no", "row_no")).alias("_p")
    )
    return picked.select("ticker", "sheet", "line_item", "_p.period_no", "_p.period", "_p.value")


def operating_series(statements: DataFrame, sheet: str = "Operating Metrics", first_lines: int = 5) -> DataFrame:
    """Of each company's first lines of a sheet, the values of lines with more than one value."""
    rows = statements.where(F.col("sheet") == sheet)
    order = Window.partitionBy("ticker").orderBy("row_no")
    line_rank = rows.select("ticker", "row_no").distinct().withColumn("_lr", F.dense_rank().over(order))
    kept = rows.join(line_rank.where(F.col("_lr") <= first_lines), ["ticker", "row_no"])
    per_line = Window.partitionBy("ticker", "row_no")
    kept = kept.withColumn("_n", F.count("value").over(per_line)).where((F.col("_n") > 1) & F.col("value").isNotNull())
    return kept.select("ticker", "row_no", "line_item", "period_no", "period", "value")
