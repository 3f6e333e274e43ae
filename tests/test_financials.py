"""Company financials against their reference SQL, plus hand-computed cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelens import schemas
from carelens.jobs import financials as jobs
from carelens.plans import financials as plan
from carelens.plans import financials_sql as sql
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.quarterly_trend, sql.QUARTERLY_TREND_SQL),
    (jobs.balance_trend, sql.BALANCE_TREND_SQL),
    (jobs.latest_facts, sql.LATEST_FACTS_SQL),
    (jobs.recent_quarters, sql.RECENT_QUARTERS_SQL),
    (jobs.trailing_sum, sql.TRAILING_SUM_SQL),
    (jobs.calendar_quarters, sql.CALENDAR_QUARTERS_SQL),
    (jobs.revenue_market_share, sql.REVENUE_MARKET_SHARE_SQL),
    (jobs.size_metrics, sql.SIZE_METRICS_SQL),
    (jobs.growth_metrics, sql.GROWTH_METRICS_SQL),
    (jobs.profitability_metrics, sql.PROFITABILITY_METRICS_SQL),
    (jobs.leverage_metrics, sql.LEVERAGE_METRICS_SQL),
    (jobs.peer_summary, sql.PEER_SUMMARY_SQL),
    (jobs.financial_scorecard, sql.FINANCIAL_SCORECARD_SQL),
    (jobs.category_leaders, sql.CATEGORY_LEADERS_SQL),
    (jobs.sec_metric, sql.SEC_METRIC_SQL),
    (jobs.sec_financials, sql.SEC_FINANCIALS_SQL),
    (jobs.with_last_quarter_end, sql.WITH_LAST_QUARTER_END_SQL),
    (jobs.facts_profile, sql.FACTS_PROFILE_SQL),
    (jobs.format_report, sql.FORMAT_REPORT_SQL),
    (jobs.validate_company_metrics, sql.VALIDATE_COMPANY_METRICS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, table_set, job, query):
    tables_dir = os.path.join(data_root, table_set)
    assert_matches_sql(job(spark, tables_dir), query, tables_dir)


def _fact(start, end, val, fp, filed, accn, tag="Revenues"):
    d = dt.date.fromisoformat
    return ("T", "us-gaap", tag, "USD", 1, d(start) if start else None, d(end), Decimal(val), accn, 2025, fp, "10-Q", d(filed), None)


@pytest.fixture
def worked_revenue(spark):
    # Invented: five quarters of 100, 110, 130, 160 and 150; the second comes only as a half-year total,
    # the fourth only as a full year.
    rows = [
        _fact("2024-01-01", "2024-03-31", "100", "Q1", "2024-05-06", "b1"),
        _fact("2024-01-01", "2024-06-30", "210", "Q2", "2024-08-05", "b2"),
        _fact("2024-07-01", "2024-09-30", "130", "Q3", "2024-11-04", "b3"),
        _fact("2024-01-01", "2024-09-30", "340", "Q3", "2024-11-04", "b3"),
        _fact("2024-01-01", "2024-12-31", "500", "FY", "2025-02-24", "b4"),
        _fact("2025-01-01", "2025-03-31", "150", "Q1", "2025-05-05", "b5"),
        _fact("2025-01-01", "2025-03-31", "150", "Q1", "2025-05-05", "b5"),
    ]
    return spark.createDataFrame(rows, schemas.FACTS)


def test_trailing_sum_row_basis(worked_revenue):
    row = plan.trailing_sum(worked_revenue).collect()[0]
    # Four newest Q rows by end, filed, start, accn, val descending.
    assert row["ttm"] == Decimal(150 + 130 + 340 + 210)
    assert row["n_q_rows"] == 5


def test_calendar_quarters_differences_year_to_date(worked_revenue):
    rows = {r["quarter_end"]: r for r in plan.calendar_quarters(worked_revenue).collect()}
    assert [rows[end]["value"] for end in sorted(rows)] == [100, 110, 130, 160, 150]
    assert [rows[end]["ttm"] for end in sorted(rows)] == [None, None, None, 500, 550]


def test_last_quarter_end_examples(spark):
    df = spark.createDataFrame([(dt.date(2025, 8, 1),), (dt.date(2025, 1, 15),), (dt.date(2025, 3, 31),)], "filed date")
    got = {r["filed"]: r["last_quarter_end"] for r in plan.with_last_quarter_end(df).collect()}
    assert got == {
        dt.date(2025, 8, 1): dt.date(2025, 6, 30),
        dt.date(2025, 1, 15): dt.date(2024, 12, 31),
        dt.date(2025, 3, 31): dt.date(2024, 12, 31),
    }


def test_sec_financials_rejects_unknown_ticker(spark, sf_small):
    with pytest.raises(ValueError):
        jobs.sec_financials(spark, sf_small, tickers=["NOPE"])


def test_calendar_basis_uses_true_quarters(worked_revenue):
    row = plan.size_metrics(worked_revenue, period_basis="calendar").collect()[0]
    assert row["ttm_revenue_m"] == pytest.approx(550 / 1e6)
    with pytest.raises(ValueError):
        plan.size_metrics(worked_revenue, period_basis="months")


def test_guarded_company_ratios(spark):
    df = spark.createDataFrame(
        [(30.0, 6.0, 120.0), (12.0, -30.0, 120.0), (8.0, 4.0, -2.0)], "total_debt double, net_income double, total_assets double"
    )
    rows = plan.with_guarded_company_ratios(df).collect()
    assert [r["debt_to_assets_fraction"] for r in rows] == [0.25, 0.1, 0.0]
    assert [r["roa_fraction"] for r in rows] == [0.05, -0.25, 0.0]


@settings(max_examples=8, deadline=None)
@given(
    values=st.lists(st.integers(min_value=1, max_value=1000), min_size=12, max_size=12),
    direct=st.lists(st.booleans(), min_size=12, max_size=12),
    ytd=st.lists(st.booleans(), min_size=12, max_size=12),
    refile=st.booleans(),
)
def test_calendar_quarters_match_brute_force(spark, values, direct, ytd, refile):
    # Made-up filings of one company over three years: three-month rows, year-to-date rows
    # (six and nine months, full year), some missing, some filed again later.
    quarter_ends = {1: (3, 31), 2: (6, 30), 3: (9, 30), 4: (12, 31)}
    rows, accn = [], 0

    def add(start, end, val):
        nonlocal accn
        accn += 1
        filed = end + dt.timedelta(days=40)
        rows.append(_fact(start.isoformat(), end.isoformat(), str(val), "Q1", filed.isoformat(), f"a{accn:04d}"))
        if refile:
            rows.append(_fact(start.isoformat(), end.isoformat(), str(val), "Q2", (filed + dt.timedelta(days=90)).isoformat(), f"b{accn:04d}"))

    true, expected = {}, {}
    for i, v in enumerate(values):
        year, k = 2020 + i // 4, i % 4 + 1
        end = dt.date(year, *quarter_ends[k])
        qstart = dt.date(year, 3 * k - 2, 1)
        true[(year, k)] = v
        if direct[i]:
            add(qstart, end, v)
        if k > 1 and ytd[i]:
            add(dt.date(year, 1, 1), end, sum(true[(year, j)] for j in range(1, k + 1)))
    have_direct = {(2020 + i // 4, i % 4 + 1) for i in range(12) if direct[i]}
    have_ytd = {(2020 + i // 4, i % 4 + 1) for i in range(12) if ytd[i] and i % 4 > 0} | {q for q in have_direct if q[1] == 1}
    for (year, k), v in true.items():
        if (year, k) in have_direct or (k > 1 and (year, k) in have_ytd and (year, k - 1) in have_ytd):
            expected[dt.date(year, *quarter_ends[k])] = v
    ordered = sorted(expected)
    ttm = {}
    for d in ordered:
        idx = d.year * 4 + (d.month - 1) // 3
        window = [e for e in ordered if idx - 3 <= e.year * 4 + (e.month - 1) // 3 <= idx]
        ttm[d] = sum(expected[e] for e in window) if len(window) == 4 else None
    if not rows:
        return
    got = {r["quarter_end"]: r for r in plan.calendar_quarters(spark.createDataFrame(rows, schemas.FACTS)).collect()}
    assert set(got) == set(expected)
    for d, v in expected.items():
        assert got[d]["value"] == Decimal(v)
        assert (got[d]["ttm"] is None and ttm[d] is None) or got[d]["ttm"] == Decimal(ttm[d])


def test_leverage_fill_missing_keeps_every_ticker(spark, data_root):
    from carelens.sources.tables import TableSet

    facts = TableSet(spark, os.path.join(data_root, "odd")).facts
    tickers = facts.select("ticker").distinct().count()
    filled = plan.leverage_metrics(facts, fill_missing=0).collect()
    assert len(filled) == tickers
    assert all(r["assets_b"] is not None for r in filled)
    assert plan.leverage_metrics(facts).count() <= tickers


def test_company_metrics_rank_the_facts_once(spark, sf_tiny):
    from carelens.sources.tables import TableSet

    t = TableSet(spark, sf_tiny)
    explained = plan.scorecard_long(t.facts, t.companies)._jdf.queryExecution().executedPlan().toString()
    assert explained.count("FileScan") <= 3


def test_company_metrics_by_hand(spark):
    """Invented: eight quarters of 100 then 110 (four each), and balances filed once."""
    ends = [dt.date(year, month, 28) for year in (2023, 2024) for month in (3, 6, 9, 12)]
    rows = [_fact(None, str(end), str(value), "Q1", str(end + dt.timedelta(days=30)), f"c{i}", tag)
            for tag, low, high in (("Revenues", 100, 110), ("NetIncomeLoss", 10, 22))
            for i, (end, value) in enumerate(zip(ends, [low] * 4 + [high] * 4))]
    rows += [_fact(None, "2024-12-28", value, "Q3", "2025-01-27", "c7", tag)
             for tag, value in (("Assets", "1000"), ("Liabilities", "600"), ("StockholdersEquity", "400"), ("LongTermDebt", "200"))]
    facts = spark.createDataFrame(rows, schemas.FACTS)
    growth, profit, leverage = (f(facts).collect()[0] for f in (plan.growth_metrics, plan.profitability_metrics, plan.leverage_metrics))
    assert growth["yoy_growth"] == pytest.approx(10) and growth["cagr_3y"] is None
    assert growth["volatility"] == pytest.approx((100 / 7) ** 0.5), "six changes of 0, one of 10"
    assert (profit["net_margin"], profit["roe"], profit["roa"]) == pytest.approx((20, 22, 8.8))
    assert (leverage["debt_to_equity"], leverage["debt_to_assets"], leverage["equity_to_assets"]) == pytest.approx((0.5, 20, 40))
