"""Company financials from filing facts.

A "Q row" is a fact whose filing period ``fp`` starts with ``Q``. Because
``fp`` describes the filing and not the fact, Q rows mix three-month and
year-to-date values and repeat across filings; the trailing figure that sums
the four newest Q rows (``trailing_sum``) reproduces that convention on
purpose, and ``calendar_quarters`` gives true three-month values instead.

Per-company metrics are aggregates over (ticker, tag) windows of fact rows,
joined on ticker; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import guarded_ratio, nan_to_null, ratio, starts_q
from carelens.operators.ranking import newest_first, ranked

FLOW_TAGS = ["Revenues", "NetIncomeLoss", "OperatingIncomeLoss"]
BALANCE_TAGS = ["Assets", "Liabilities", "StockholdersEquity", "RealEstateInvestmentPropertyNet", "LongTermDebt"]
DEFAULT_TAGS = FLOW_TAGS + BALANCE_TAGS
REPORT_FORMS = ["10-K", "10-Q"]

# Scorecard metrics in display order, with their rounding (decimals).
SCORECARD_METRICS = [
    ("total_assets_b", 2),
    ("real_estate_b", 2),
    ("ttm_revenue_m", 1),
    ("yoy_growth", 2),
    ("cagr_3y", 2),
    ("cagr_5y", 2),
    ("volatility", 2),
    ("ttm_net_income_m", 1),
    ("net_margin", 2),
    ("roe", 2),
    ("roa", 2),
    ("equity_b", 2),
    ("long_term_debt_b", 2),
    ("debt_to_equity", 2),
    ("debt_to_assets", 1),
]

# Category leaders: metric and whether the lowest value leads.
LEADER_METRICS = [
    ("total_assets_b", False),
    ("real_estate_b", False),
    ("ttm_revenue_m", False),
    ("yoy_growth", False),
    ("cagr_3y", False),
    ("net_margin", False),
    ("roe", False),
    ("roa", False),
    ("equity_b", False),
    ("volatility", True),
    ("debt_to_equity", True),
]


def _scaled(c: Column, scale: float) -> Column:
    return c.cast("double") / F.lit(scale)


def quarterly_trend(facts: DataFrame, tag: str = "Revenues") -> DataFrame:
    """Q rows of one flow tag for every company, in millions; exact repeats once."""
    rows = facts.where((F.col("tag") == tag) & starts_q()).distinct()
    return rows.select(
        "ticker", "start", "end", "fp", "fy", "form", "filed", "accn", _scaled(F.col("val"), 1e6).alias("value_millions")
    )


def balance_trend(facts: DataFrame, tag: str = "Assets") -> DataFrame:
    """All rows of one balance tag for every company, in billions; exact repeats once."""
    rows = facts.where(F.col("tag") == tag).distinct()
    return rows.select("ticker", "end", "fp", "form", "filed", "accn", _scaled(F.col("val"), 1e9).alias("value_billions"))


def recent_quarters(facts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest Q rows per ticker and tag."""
    r = ranked(facts, quarterly_only=True, max_rank=k)
    return r.select("ticker", "tag", F.col("rank").cast("int").alias("rank"), "end", "val", "fy", "fp", "form", "filed")


def _q_row_counts(facts: DataFrame, tag: str | None = None) -> DataFrame:
    """Distinct Q rows per ticker and tag, counted by aggregation (no window)."""
    rows = facts if tag is None else facts.where(F.col("tag") == tag)
    return rows.where(starts_q()).distinct().groupBy("ticker", "tag").agg(F.count(F.lit(1)).alias("n_q_rows"))


def trailing_sum(facts: DataFrame) -> DataFrame:
    """Per ticker and tag with Q rows: the sum of the four newest Q rows, exact decimal.

    Null with fewer than four Q rows or when one of the four has no value.
    Only the four newest rows of each (ticker, tag) are ranked (Spark cuts the
    window before its shuffle); the row count comes from an aggregation.
    """
    top4 = ranked(facts, quarterly_only=True, max_rank=4)
    agg = top4.groupBy("ticker", "tag").agg(
        F.sum("val").alias("_sum4"),
        F.count_if(F.col("val").isNull()).alias("_nulls4"),
        F.max(F.when(F.col("rank") == 1, F.col("end"))).alias("as_of"),
    )
    t = agg.join(_q_row_counts(facts), ["ticker", "tag"])
    ttm = F.when((F.col("n_q_rows") >= 4) & (F.col("_nulls4") == 0), F.col("_sum4")).cast("decimal(38,6)")
    return t.select("ticker", "tag", ttm.alias("ttm"), "n_q_rows", "as_of")


def company_values(facts: DataFrame, period_basis: str = "rows") -> DataFrame:
    """One row per ticker with everything the company metrics are made of, from one ranking of the facts.

    Only facts of the tags that a metric uses are read; a company with none of
    them has no row.

    ``latest_<tag>`` is the newest value of a balance; ``ttm_<tag>`` and
    ``rows_<tag>`` are a flow's trailing sum and its number of quarterly-filing
    rows; ``sum_<a>`` adds up the revenue rows from rank a to a + 3, and
    ``volatility`` is the sample standard deviation of the percent change
    between consecutive revenue rows, skipping pairs whose older value is null
    or zero. ``period_basis="calendar"`` takes trailing sums and row counts
    from true calendar quarters. Columns that a metric doesn't use are pruned.
    """
    if period_basis not in ("rows", "calendar"):
        raise ValueError(f"period_basis must be 'rows' or 'calendar', not {period_basis!r}")
    quarterly = F.coalesce(starts_q(), F.lit(False))
    newest = Window.partitionBy("ticker", "tag").orderBy(*newest_first())
    newest_quarters = Window.partitionBy("ticker", "tag", "quarterly").orderBy(*newest_first())
    older = F.lead("val").over(newest_quarters)
    rows = (
        facts.where(F.col("tag").isin(DEFAULT_TAGS))
        .distinct()
        .withColumn("quarterly", quarterly)
        .withColumn("place", F.row_number().over(newest))
        .withColumn("rank", F.row_number().over(newest_quarters))
        .withColumn("change", F.when(older != 0, ratio(F.col("val"), older) * 100.0 - 100.0))
    )

    def of(tag: str, value: Column, more: Column | None = None) -> Column:
        chosen = F.col("tag") == tag
        return F.when(chosen if more is None else chosen & more, value)

    in_quarters = F.col("quarterly")
    values = [F.max(of(tag, F.col("val"), F.col("place") == 1)).alias(f"latest_{tag}") for tag in BALANCE_TAGS]
    for tag in FLOW_TAGS:
        four = in_quarters & (F.col("rank") <= 4)
        complete = F.count(of(tag, F.col("val"), four)) == 4
        values.append(F.when(complete, F.sum(of(tag, F.col("val"), four))).cast("decimal(38,6)").alias(f"ttm_{tag}"))
        values.append(F.count(of(tag, F.lit(1), in_quarters)).alias(f"rows_{tag}"))
    for first in (1, 5, 13, 21):
        span = in_quarters & F.col("rank").between(first, first + 3)
        values.append(F.sum(of("Revenues", F.col("val"), span)).alias(f"sum_{first}"))
    values.append(F.stddev_samp(of("Revenues", F.col("change"), in_quarters)).alias("volatility"))
    companies = rows.groupBy("ticker").agg(*values)
    if period_basis == "rows":
        return companies
    by_calendar = calendar_trailing(facts).groupBy("ticker").agg(
        *[F.max(of(tag, F.col("ttm"))).alias(f"ttm_{tag}") for tag in FLOW_TAGS],
        *[F.coalesce(F.max(of(tag, F.col("n_q_rows"))), F.lit(0)).alias(f"rows_{tag}") for tag in FLOW_TAGS],
    )
    own = [name for name in companies.columns if not name.startswith(("ttm_", "rows_"))]
    return companies.select(own).join(by_calendar, "ticker", "left")


def latest_facts(facts: DataFrame) -> DataFrame:
    """Per ticker: the newest quarterly revenue row and the newest assets row."""
    rev = (
        ranked(facts.where(F.col("tag") == "Revenues"), quarterly_only=True, max_rank=1)
        .select("ticker", F.col("end").alias("revenue_end"), F.col("val").alias("revenue_val"),
                F.col("fy").alias("revenue_fy"), F.col("fp").alias("revenue_fp"))
    )
    assets = ranked(facts.where(F.col("tag") == "Assets"), quarterly_only=False, max_rank=1).select(
        "ticker", F.col("end").alias("assets_end"), F.col("val").alias("assets_val")
    )
    return rev.join(assets, "ticker", "full_outer").select(
        "ticker", "revenue_end", "revenue_val", "revenue_fy", "revenue_fp", "assets_end", "assets_val"
    )


def revenue_market_share(facts: DataFrame) -> DataFrame:
    """Each company's share of quarterly revenue reported at the newest period end across companies."""
    q = facts.where((F.col("tag") == "Revenues") & starts_q() & F.col("val").isNotNull()).distinct()
    newest = q.agg(F.max("end").alias("newest_end"))
    # A global aggregate: exactly one row to broadcast.
    at_newest = q.join(F.broadcast(newest), q["end"] == newest["newest_end"])
    per_ticker = at_newest.groupBy("ticker", "newest_end").agg(F.sum("val").cast("decimal(38,6)").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("newest_end"))
    return per_ticker.select("ticker", "newest_end", "revenue", (ratio(F.col("revenue"), total) * 100.0).alias("share"))


def calendar_trailing(facts: DataFrame) -> DataFrame:
    """Per ticker and flow tag: the trailing sum at the newest calendar quarter with four quarters.

    Same columns as ``trailing_sum`` (``n_q_rows`` counts calendar quarters),
    so either basis can feed the metrics.
    """
    q = calendar_quarters(facts)
    return q.groupBy("ticker", "tag").agg(
        F.max_by("ttm", F.when(F.col("ttm").isNotNull(), F.col("quarter_end"))).alias("ttm"),
        F.count(F.lit(1)).alias("n_q_rows"),
        F.max(F.when(F.col("ttm").isNotNull(), F.col("quarter_end"))).alias("as_of"),
    )


def _every_ticker(facts: DataFrame) -> DataFrame:
    return facts.select("ticker").distinct()


def _size() -> dict[str, Column]:
    return {
        "total_assets_b": _scaled(F.col("latest_Assets"), 1e9),
        "real_estate_b": _scaled(F.col("latest_RealEstateInvestmentPropertyNet"), 1e9),
        "ttm_revenue_m": _scaled(F.col("ttm_Revenues"), 1e6),
    }


def _named(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def size_metrics(facts: DataFrame, period_basis: str = "rows") -> DataFrame:
    """Per ticker: latest assets and real estate in billions, trailing revenue in millions.

    ``period_basis="calendar"`` uses true calendar quarters for the trailing
    revenue instead of the four newest quarterly-filing rows.
    """
    return _every_ticker(facts).join(company_values(facts, period_basis), "ticker", "left").select("ticker", *_named(_size()))


def _growth(num: Column, den: Column, years: float | None) -> Column:
    r = ratio(num, den)
    if years is not None:
        r = F.pow(r, F.lit(1.0 / years))
    return nan_to_null((r - 1.0) * 100.0)


def _growth_rates() -> dict[str, Column]:
    n = F.col("rows_Revenues")
    return {
        "yoy_growth": _growth(F.col("sum_1"), F.col("sum_5"), None),
        "cagr_3y": F.when(n >= 16, _growth(F.col("sum_1"), F.col("sum_13"), 3.0)),
        "cagr_5y": F.when(n >= 24, _growth(F.col("sum_1"), F.col("sum_21"), 5.0)),
        "volatility": nan_to_null(F.col("volatility")),
    }


def _has_growth() -> Column:
    return F.col("rows_Revenues") >= 8


def growth_metrics(facts: DataFrame) -> DataFrame:
    """Per ticker with at least 8 revenue Q rows: YoY growth, 3- and 5-year CAGR, volatility."""
    values = company_values(facts).where(_has_growth())
    return values.select("ticker", F.col("rows_Revenues").alias("n_q_rows"), *_named(_growth_rates()))


def _profitability() -> dict[str, Column]:
    income, revenue = F.col("ttm_NetIncomeLoss"), F.col("ttm_Revenues")
    return {
        "ttm_net_income_m": _scaled(income, 1e6),
        "net_margin": ratio(income, revenue) * 100.0,
        "operating_margin": ratio("ttm_OperatingIncomeLoss", revenue) * 100.0,
        "roe": ratio(income, "latest_StockholdersEquity") * 100.0,
        "roa": ratio(income, "latest_Assets") * 100.0,
    }


def _has_profitability() -> Column:
    return (F.col("rows_Revenues") >= 4) & (F.col("rows_NetIncomeLoss") >= 4)


def profitability_metrics(facts: DataFrame, period_basis: str = "rows") -> DataFrame:
    """Per ticker with four revenue and four net-income Q rows: trailing income, margins, ROE, ROA.

    ``period_basis`` chooses the trailing sums as in ``size_metrics``.
    """
    values = company_values(facts, period_basis).where(_has_profitability())
    return values.select("ticker", *_named(_profitability()))


def leverage_metrics(facts: DataFrame, fill_missing: float | None = None) -> DataFrame:
    """Per ticker with latest assets, liabilities and equity: balances in billions and leverage ratios.

    By default a ticker missing any of the three is omitted. With
    ``fill_missing`` every ticker is kept and a missing balance counts as that
    value (the dashboard form, where 0 can win "lowest leverage"); ratios with
    a zero denominator stay null.
    """
    values = company_values(facts)
    if fill_missing is None:
        values = values.where(_has_leverage())
    else:
        values = _every_ticker(facts).join(values, "ticker", "left")
    return values.select("ticker", *_named(_leverage(fill_missing)))


def _leverage(fill_missing: float | None = None) -> dict[str, Column]:
    fill = F.lit(fill_missing).cast("decimal(28,6)")
    tags = ("Assets", "Liabilities", "StockholdersEquity", "LongTermDebt")
    assets, liabilities, equity, debt = (F.coalesce(F.col(f"latest_{tag}"), fill) for tag in tags)
    return {
        "assets_b": _scaled(assets, 1e9),
        "liabilities_b": _scaled(liabilities, 1e9),
        "equity_b": _scaled(equity, 1e9),
        "long_term_debt_b": _scaled(debt, 1e9),
        "debt_to_equity": ratio(debt, equity),
        "debt_to_assets": ratio(debt, assets) * 100.0,
        "equity_to_assets": ratio(equity, assets) * 100.0,
    }


def _has_leverage() -> Column:
    return F.col("latest_Assets").isNotNull() & F.col("latest_Liabilities").isNotNull() & F.col("latest_StockholdersEquity").isNotNull()


def company_metrics(facts: DataFrame, tickers: DataFrame) -> DataFrame:
    """One row per ticker of ``tickers`` with every size, growth, profitability and leverage metric."""
    groups = [(F.lit(True), _size()), (_has_growth(), _growth_rates()), (_has_profitability(), _profitability()), (_has_leverage(), _leverage())]
    metrics = [F.when(has, column).alias(name) for has, columns in groups for name, column in columns.items()]
    return tickers.join(company_values(facts).select("ticker", *metrics), "ticker", "left")


def size_and_margin(facts: DataFrame) -> DataFrame:
    """Per ticker: latest total assets in billions and net margin."""
    return company_metrics(facts, _every_ticker(facts)).select("ticker", "total_assets_b", "net_margin")


def peer_summary(facts: DataFrame) -> DataFrame:
    """One row: mean growth, combined trailing net income, mean debt to equity, assets multiple."""
    wide = company_metrics(facts, _every_ticker(facts))
    return wide.agg(
        F.avg("yoy_growth").alias("mean_yoy_growth"),
        F.sum("ttm_net_income_m").alias("combined_ttm_net_income_m"),
        F.avg("debt_to_equity").alias("mean_debt_to_equity"),
        F.try_divide(F.max("assets_b"), F.min(F.when(F.col("assets_b") > 0, F.col("assets_b")))).alias("assets_multiple"),
    )


def scorecard_long(facts: DataFrame, companies: DataFrame, rounded: bool = True) -> DataFrame:
    """Metric by ticker in long form, for every ticker in ``companies``; values rounded for display."""
    wide = company_metrics(facts, companies.select("ticker").distinct())
    entries = []
    for i, (metric, decimals) in enumerate(SCORECARD_METRICS):
        v = F.col(metric).cast("double")
        if rounded:
            v = F.round(v, decimals)
        entries.append(F.struct(F.lit(metric).alias("metric"), F.lit(i + 1).alias("metric_order"), v.alias("value")))
    return wide.select("ticker", F.inline(F.array(*entries)))


def category_leaders(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Per scorecard metric, the leading ticker and its unrounded value; ties go to the first ticker."""
    long = scorecard_long(facts, companies, rounded=False).where(F.col("value").isNotNull())
    spark = facts.sparkSession
    directions = spark.createDataFrame([(m, -1.0 if low else 1.0) for m, low in LEADER_METRICS], "metric string, _sign double")
    # One row per leader metric, a fixed list.
    signed = long.join(F.broadcast(directions), "metric")
    w = Window.partitionBy("metric").orderBy(F.desc(F.col("value") * F.col("_sign")), F.asc("ticker"))
    return signed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select("metric", "ticker", "value")


def sec_metric(facts: DataFrame, tag: str = "Revenues", unit: str = "USD", form: str | None = None) -> DataFrame:
    """One us-gaap tag and unit, restricted to 10-K/10-Q (or the given form), newest end first."""
    forms = F.col("form") == form if form else F.col("form").isin(REPORT_FORMS)
    rows = facts.where((F.col("taxonomy") == "us-gaap") & (F.col("tag") == tag) & (F.col("unit") == unit) & forms)
    return rows.select(
        "ticker", "cik", "tag", "unit", "start", "end", "val", "accn", "fy", "fp", "form", "filed", "frame"
    ).orderBy(F.desc_nulls_last("end"))


def unknown_tickers(companies: DataFrame, tickers: Sequence[str]) -> list[str]:
    """Requested tickers that are not in ``companies`` (a check on a short requested list)."""
    spark = companies.sparkSession
    requested = spark.createDataFrame([(t,) for t in dict.fromkeys(tickers)], "ticker string")
    return [r["ticker"] for r in requested.join(companies.select("ticker"), "ticker", "left_anti").collect()]


def sec_financials(facts: DataFrame, companies: DataFrame, tickers: Sequence[str] | None = None) -> DataFrame:
    """The eight default tags for the requested companies (default all), with entity names.

    Raises ``ValueError`` when a requested ticker is not a known company.
    """
    comp = companies.select("ticker", "entity_name")
    if tickers is not None:
        missing = unknown_tickers(companies, tickers)
        if missing:
            raise ValueError(f"unknown tickers: {', '.join(sorted(missing))}")
        comp = comp.where(F.col("ticker").isin(list(tickers)))
    rows = facts.where(
        (F.col("taxonomy") == "us-gaap")
        & F.col("tag").isin(DEFAULT_TAGS)
        & (F.col("unit") == "USD")
        & F.col("form").isin(REPORT_FORMS)
    )
    joined = rows.join(comp, "ticker")
    return joined.select("ticker", "entity_name", "tag", "start", "end", "val", "accn", "fy", "fp", "form", "filed")


def with_last_quarter_end(dates: DataFrame, column: str = "filed") -> DataFrame:
    """Adds ``last_quarter_end``: the last day of the calendar quarter before the one holding the date."""
    return dates.withColumn("last_quarter_end", F.date_sub(F.trunc(F.col(column), "quarter"), 1))


def filing_quarter_ends(facts: DataFrame) -> DataFrame:
    filed = facts.select("filed").where(F.col("filed").isNotNull()).distinct()
    return with_last_quarter_end(filed)


def dataset_profile(df: DataFrame, date_column: str = "end") -> DataFrame:
    """Rows, columns and the range of a period-end column (null dates when there is no such column)."""
    if date_column in df.columns:
        lo, hi = F.min(date_column), F.max(date_column)
    else:
        lo = hi = F.lit(None).cast("date")
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        lo.alias("min_end"),
        hi.alias("max_end"),
    )


def metrics_at_asset_dates(facts: DataFrame) -> DataFrame:
    """Company metric rows: one per ticker and end date of an assets fact.

    Each metric is the value of its tag at the same end date, from the latest
    filed row (then the largest filing number, start and value); missing metrics
    are null.
    """
    tag_to_metric = {
        "Assets": "total_assets",
        "Revenues": "total_revenue",
        "NetIncomeLoss": "net_income",
        "RealEstateInvestmentPropertyNet": "real_estate_assets",
        "LongTermDebt": "total_debt",
    }
    picked = (
        facts.where(F.col("tag").isin(list(tag_to_metric)))
        .groupBy("ticker", "end", "tag")
        .agg(F.max_by("val", F.struct("filed", "accn", "start", "val")).alias("val"))
    )
    wide = picked.groupBy("ticker", "end").agg(
        *[F.max(F.when(F.col("tag") == tag, F.col("val"))).cast("double").alias(m) for tag, m in tag_to_metric.items()],
        F.max(F.when(F.col("tag") == "Assets", F.lit(1))).alias("_has_assets"),
    )
    return wide.where(F.col("_has_assets") == 1).select(
        "ticker", F.col("end").cast("timestamp_ntz").alias("date"), *tag_to_metric.values()
    )


def with_guarded_company_ratios(metrics: DataFrame) -> DataFrame:
    """Adds ``debt_to_assets_fraction`` and ``roa_fraction``: 0 when assets are not positive.

    Expects ``total_debt``, ``net_income`` and ``total_assets`` columns, as in
    the company metric rows of ``metrics_at_asset_dates``.
    """
    return metrics.withColumns(
        {
            "debt_to_assets_fraction": guarded_ratio("total_debt", "total_assets"),
            "roa_fraction": guarded_ratio("net_income", "total_assets"),
        }
    )


# ----------------------------------------------------------------------------
# Calendar quarters


def _quarter_index(d: Column) -> Column:
    return F.year(d) * 4 + F.quarter(d) - 1


def _nearest_quarter_end(d: Column) -> Column:
    """The calendar quarter end nearest to ``d`` (the previous one on a tie)."""
    prev_end = F.date_sub(F.trunc(d, "quarter"), 1)
    next_end = F.last_day(F.add_months(F.trunc(d, "quarter"), 2))
    return F.when(F.datediff(next_end, d) < F.datediff(d, prev_end), next_end).otherwise(prev_end)


def calendar_quarters(facts: DataFrame, tags: Sequence[str] = tuple(FLOW_TAGS)) -> DataFrame:
    """True three-month values per ticker, flow tag and calendar quarter, with a trailing sum.

    The latest filing of each period counts. A period of 80 to 100 days is a
    quarter as reported; a year-to-date period ending at quarter q gives
    quarter q as its value minus the same-start period ending at q - 1. A
    reported quarter wins over a derived one. ``ttm`` sums four consecutive
    quarters and is null unless all four exist.
    """
    flows = facts.where(F.col("tag").isin(list(tags)) & F.col("val").isNotNull() & F.col("start").isNotNull())
    snapped = flows.select(
        "ticker",
        "tag",
        _nearest_quarter_end(F.date_sub(F.col("start"), 1)).alias("s"),
        _nearest_quarter_end(F.col("end")).alias("e"),
        F.datediff(F.col("end"), F.col("start")).alias("_days"),
        "val",
        "filed",
        "accn",
        "start",
        "end",
    )
    periods = snapped.groupBy("ticker", "tag", "s", "e").agg(
        F.max_by(F.struct("val", "_days"), F.struct("filed", "accn", "end", "start", "val")).alias("_p")
    ).select("ticker", "tag", "s", "e", F.col("_p.val").alias("val"), F.col("_p._days").alias("days"))

    direct = periods.where(F.col("days").between(80, 100)).select(
        "ticker", "tag", F.col("e").alias("quarter_end"), F.col("val").cast("decimal(38,6)").alias("value"), F.lit(2).alias("_prio")
    )
    year_start = (F.month("s") == 12) & (F.dayofmonth("s") == 31)
    ytd = periods.where(year_start & (F.col("days") > 100)).withColumn(
        "_prev_e", F.date_sub(F.trunc(F.col("e"), "quarter"), 1)
    )
    earlier = periods.where(year_start).select(
        "ticker", "tag", "s", F.col("e").alias("_prev_e"), F.col("val").alias("_prev_val")
    )
    derived = ytd.join(earlier, ["ticker", "tag", "s", "_prev_e"]).select(
        "ticker",
        "tag",
        F.col("e").alias("quarter_end"),
        (F.col("val") - F.col("_prev_val")).cast("decimal(38,6)").alias("value"),
        F.lit(1).alias("_prio"),
    )
    quarters = (
        direct.unionByName(derived)
        .groupBy("ticker", "tag", "quarter_end")
        .agg(F.max_by("value", F.struct("_prio", "value")).alias("value"))
        .withColumn("_qi", _quarter_index(F.col("quarter_end")))
    )
    w = Window.partitionBy("ticker", "tag").orderBy("_qi").rangeBetween(-3, 0)
    ttm = F.when(F.count(F.lit(1)).over(w) == 4, F.sum("value").over(w)).cast("decimal(38,6)")
    return quarters.select("ticker", "tag", "quarter_end", "value", ttm.alias("ttm"))
