"""Reference SQL (DuckDB dialect) for the economic-series queries."""

SERIES_LATEST_SQL = """
SELECT series_id, series_name, year, period, value FROM econ_series
WHERE regexp_full_match(year, '[0-9]{4}')
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY CAST(year AS INTEGER) DESC, period DESC) = 1
"""

SERIES_TREND_SQL = """
SELECT DISTINCT series_id, series_name, year, period, period_name, concat_ws('-', year, period) AS label, value
FROM econ_series
"""

LATEST_BY_PAYER_SQL = """
WITH latest AS (
    SELECT series_id, series_name, year, period, value FROM econ_series
    WHERE regexp_full_match(year, '[0-9]{4}')
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY CAST(year AS INTEGER) DESC, period DESC) = 1
)
SELECT series_id, regexp_replace(series_name, '^Price Index ', '') AS payer, year, period, value FROM latest
WHERE starts_with(series_id, 'PNX') AND NOT contains(series_name, 'Overall')
"""

SERIES_CATALOG_LOOKUP_SQL = """
SELECT series_id, coalesce(min(series_name), series_id) AS series_name FROM econ_series GROUP BY series_id
"""

SERIES_YEAR_OVER_YEAR_SQL = """
WITH r AS (
    SELECT DISTINCT series_id, series_name, year, period, value FROM econ_series WHERE regexp_full_match(year, '[0-9]{4}')
)
SELECT a.series_id, a.series_name, a.year, a.period, a.value, b.value AS prior_value, a.value - b.value AS change,
       (a.value - b.value) / nullif(b.value, 0) * 100 AS pct_change
FROM r a LEFT JOIN r b
  ON a.series_id = b.series_id AND a.period = b.period AND CAST(a.year AS INTEGER) - 1 = CAST(b.year AS INTEGER)
"""
