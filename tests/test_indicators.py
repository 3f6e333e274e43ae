"""Leading indicators of revenue on made-up figures."""

from __future__ import annotations

import calendar
import datetime as dt

import pytest

from carelens.plans.indicators import revenue_leading_indicators


def test_a_series_that_runs_one_quarter_ahead(spark):
    facts = []
    for i, revenue in enumerate([100, 100, 100, 100, 110, 120, 105, 130]):
        year, month = 2021 + i // 4, i % 4 * 3 + 1
        end = dt.date(year, month + 2, calendar.monthrange(year, month + 2)[1])
        facts.append(("A", "Revenues", dt.date(year, month, 1), end, revenue, end, f"a-{i}"))
    series = []
    for i, value in enumerate([50.0, 50.0, 50.0, 50.0, 55.0, 60.0, 52.5, 65.0], start=3):
        for month in range(i % 4 * 3 + 1, i % 4 * 3 + 4):
            row = (str(2020 + i // 4), f"M{month:02d}")
            series += [("ahead", *row, value), ("ahead", *row, value), ("flat", *row, 7.0)]
            series += [("gap", *row, None if row == ("2021", "M10") else value)]
    series += [("ahead", "2021", "M13", 1.0), ("short", "21", "M01", 1.0)]
    found = revenue_leading_indicators(
        spark.createDataFrame(series, "series_id string, year string, period string, value double"),
        spark.createDataFrame(facts, "ticker string, tag string, start date, end date, val int, filed date, accn string"),
    )
    rows = {(row.series_id, row.lag_quarters): (row.pairs, row.correlation) for row in found.collect()}
    assert len(rows) == 20
    assert rows["ahead", 1] == (4, pytest.approx(1.0))
    assert [rows["ahead", lag][0] for lag in range(5)] == [3, 4, 3, 2, 1]
    assert rows["ahead", 4][1] is None and rows["flat", 1] == (4, None)
    assert rows["gap", 1] == (3, pytest.approx(1.0)) and rows["short", 0] == (0, None)
