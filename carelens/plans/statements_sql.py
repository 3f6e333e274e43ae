"""Reference SQL (DuckDB dialect) for the statement-sheet queries."""

# Long statement rows from workbook cells, header row 18.
_NORMALIZED = r"""
WITH headers AS (
    SELECT ticker, sheet, CAST(row_number() OVER (PARTITION BY ticker, sheet ORDER BY col_no) - 1 AS INTEGER) AS period_no,
           trim(cell) AS period
    FROM statement_cells WHERE row_no = 18 AND col_no >= 2 AND trim(cell) <> ''
),
lines AS (
    SELECT ticker, sheet, row_no, trim(cell) AS line_item FROM statement_cells
    WHERE row_no > 18 AND col_no = 1 AND trim(cell) <> ''
),
body AS (
    SELECT ticker, sheet, row_no, col_no - 2 AS period_no,
           CASE WHEN regexp_full_match(trim(cell), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(cell) AS DOUBLE) END AS value
    FROM statement_cells WHERE row_no > 18 AND col_no >= 2
),
grid AS (
    SELECT l.ticker, l.sheet, l.row_no, l.line_item, h.period_no, h.period, b.value
    FROM lines l JOIN headers h ON l.ticker = h.ticker AND l.sheet = h.sheet
    LEFT JOIN body b ON b.ticker = l.ticker AND b.sheet = l.sheet AND b.row_no = l.row_no AND b.period_no = h.period_no
),
statements AS (
    SELECT * FROM grid QUALIFY count(value) OVER (PARTITION BY ticker, sheet, row_no) > 0
)
"""

NORMALIZE_STATEMENTS_SQL = _NORMALIZED + """
SELECT ticker, sheet, row_no, line_item, period_no, period, value FROM statements
"""

STATEMENT_OVERVIEW_SQL = _NORMALIZED + """,
firsts AS (
    SELECT s.* FROM statements s
    JOIN (VALUES ('Income Statement', 'Total Revenue'), ('Income Statement', 'Net Income Available to Common Stockholders'),
                 ('Income Statement', 'Net Income'), ('Balance Sheet', 'Total Assets'), ('Valuation', 'Dividend Yield'))
         AS w(sheet, line_item) USING (sheet, line_item)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY ticker, sheet, line_item)
),
agg AS (
    SELECT ticker,
           max(value) FILTER (WHERE line_item = 'Total Revenue' AND period_no = 0) AS rev0,
           max(value) FILTER (WHERE line_item = 'Total Revenue' AND period_no = 1) AS rev1,
           count(*) FILTER (WHERE line_item = 'Net Income Available to Common Stockholders') > 0 AS has_common,
           max(value) FILTER (WHERE line_item = 'Net Income Available to Common Stockholders' AND period_no = 0) AS nic0,
           max(value) FILTER (WHERE line_item = 'Net Income Available to Common Stockholders' AND period_no = 1) AS nic1,
           max(value) FILTER (WHERE line_item = 'Net Income' AND period_no = 0) AS ni0,
           max(value) FILTER (WHERE line_item = 'Net Income' AND period_no = 1) AS ni1,
           max(value) FILTER (WHERE sheet = 'Balance Sheet' AND line_item = 'Total Assets' AND period_no = 0) AS total_assets,
           max(value) FILTER (WHERE sheet = 'Valuation' AND line_item = 'Dividend Yield' AND period_no = 0) AS dividend_yield
    FROM firsts GROUP BY ticker
),
t AS (
    SELECT k.ticker, a.rev0, a.rev1,
           CASE WHEN a.has_common THEN a.nic0 ELSE a.ni0 END AS n0,
           CASE WHEN a.has_common THEN a.nic1 ELSE a.ni1 END AS n1,
           a.total_assets, a.dividend_yield
    FROM (SELECT DISTINCT ticker FROM statements) k LEFT JOIN agg a ON a.ticker = k.ticker
)
SELECT ticker, rev0 AS revenue,
       CASE WHEN rev0 IS NOT NULL AND rev1 IS NOT NULL AND rev1 <> 0 THEN (rev0 - rev1) / rev1 * 100 END AS revenue_growth,
       n0 AS net_income,
       CASE WHEN n0 IS NOT NULL AND n1 IS NOT NULL AND n1 <> 0 THEN (n0 - n1) / n1 * 100 END AS net_income_growth,
       total_assets, dividend_yield
FROM t
"""

STATEMENT_TREND_SQL = _NORMALIZED + """
SELECT s.ticker, s.sheet, s.line_item, s.row_no, s.period_no, s.period, s.value FROM statements s
JOIN (VALUES ('Income Statement', 'Total Revenue'), ('Income Statement', 'Net Income'), ('Cash Flow', 'Cash from Operations'))
     AS w(sheet, line_item) ON s.sheet = w.sheet AND s.line_item = w.line_item
WHERE s.value IS NOT NULL
"""

STATEMENT_LATEST_SQL = _NORMALIZED + """
SELECT ticker, sheet, line_item, period_no, period, value FROM statements
WHERE sheet IN ('Balance Sheet', 'Valuation') AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, sheet, line_item ORDER BY period_no, row_no) = 1
"""

OPERATING_SERIES_SQL = _NORMALIZED + """,
ops AS (SELECT * FROM statements WHERE sheet = 'Operating Metrics'),
first_lines AS (
    SELECT ticker, row_no FROM (SELECT DISTINCT ticker, row_no FROM ops)
    QUALIFY dense_rank() OVER (PARTITION BY ticker ORDER BY row_no) <= 5
)
SELECT o.ticker, o.row_no, o.line_item, o.period_no, o.period, o.value
FROM ops o JOIN first_lines f ON o.ticker = f.ticker AND o.row_no = f.row_no
WHERE o.value IS NOT NULL
QUALIFY count(o.value) OVER (PARTITION BY o.ticker, o.row_no) > 1
"""
