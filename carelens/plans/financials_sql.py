"""Reference SQL (DuckDB dialect) for the company financials."""

_ORDER = (
    'ORDER BY "end" DESC NULLS LAST, filed DESC NULLS LAST, start DESC NULLS LAST, accn DESC NULLS LAST, val DESC NULLS LAST, '
    "fy DESC NULLS LAST, fp DESC NULLS LAST, form DESC NULLS LAST, frame DESC NULLS LAST"
)

# Distinct facts ranked newest first within ticker and tag: Q rows (qrows) and all rows (arows),
# the trailing sums (ttm) and the latest rows (latest).
_RANKED = f"""
WITH dfacts AS (SELECT DISTINCT * FROM facts),
qrows AS (SELECT *, row_number() OVER (PARTITION BY ticker, tag {_ORDER}) AS rank FROM dfacts WHERE fp LIKE 'Q%'),
arows AS (SELECT *, row_number() OVER (PARTITION BY ticker, tag {_ORDER}) AS rank FROM dfacts),
ttm AS (
    SELECT ticker, tag,
           CASE WHEN count(*) >= 4 AND count(*) FILTER (WHERE rank <= 4 AND val IS NULL) = 0
                THEN CAST(sum(val) FILTER (WHERE rank <= 4) AS DECIMAL(38,6)) END AS ttm,
           count(*) AS n_q_rows, max("end") FILTER (WHERE rank = 1) AS as_of
    FROM qrows GROUP BY ticker, tag
),
latest AS (SELECT * FROM arows WHERE rank = 1)
"""

_METRICS = _RANKED + """,
size AS (
    SELECT t.ticker, CAST(a.val AS DOUBLE) / 1e9 AS total_assets_b, CAST(re.val AS DOUBLE) / 1e9 AS real_estate_b,
           CAST(r.ttm AS DOUBLE) / 1e6 AS ttm_revenue_m
    FROM (SELECT DISTINCT ticker FROM facts) t
    LEFT JOIN latest a ON a.ticker = t.ticker AND a.tag = 'Assets'
    LEFT JOIN latest re ON re.ticker = t.ticker AND re.tag = 'RealEstateInvestmentPropertyNet'
    LEFT JOIN ttm r ON r.ticker = t.ticker AND r.tag = 'Revenues'
),
rq AS (
    SELECT *, lead(val) OVER (PARTITION BY ticker, tag ORDER BY rank) AS older FROM qrows WHERE tag = 'Revenues'
),
gagg AS (
    SELECT ticker, count(*) AS n,
           sum(val) FILTER (WHERE rank BETWEEN 1 AND 4) AS s1, sum(val) FILTER (WHERE rank BETWEEN 5 AND 8) AS s5,
           sum(val) FILTER (WHERE rank BETWEEN 13 AND 16) AS s13, sum(val) FILTER (WHERE rank BETWEEN 21 AND 24) AS s21,
           stddev_samp(CASE WHEN older IS NOT NULL AND older <> 0
                            THEN CAST(val AS DOUBLE) / CAST(older AS DOUBLE) * 100 - 100 END) AS vol
    FROM rq GROUP BY ticker
),
growth AS (
    SELECT ticker, n AS n_q_rows,
           (CAST(s1 AS DOUBLE) / nullif(CAST(s5 AS DOUBLE), 0) - 1) * 100 AS yoy_growth,
           CASE WHEN n >= 16 THEN (pow(CAST(s1 AS DOUBLE) / nullif(CAST(s13 AS DOUBLE), 0), 1.0 / 3.0) - 1) * 100 END AS cagr_3y,
           CASE WHEN n >= 24 THEN (pow(CAST(s1 AS DOUBLE) / nullif(CAST(s21 AS DOUBLE), 0), 1.0 / 5.0) - 1) * 100 END AS cagr_5y,
           vol AS volatility
    FROM gagg WHERE n >= 8
),
prof AS (
    SELECT r.ticker, CAST(ni.ttm AS DOUBLE) / 1e6 AS ttm_net_income_m,
           CAST(ni.ttm AS DOUBLE) / nullif(CAST(r.ttm AS DOUBLE), 0) * 100 AS net_margin,
           CAST(oi.ttm AS DOUBLE) / nullif(CAST(r.ttm AS DOUBLE), 0) * 100 AS operating_margin,
           CAST(ni.ttm AS DOUBLE) / nullif(CAST(e.val AS DOUBLE), 0) * 100 AS roe,
           CAST(ni.ttm AS DOUBLE) / nullif(CAST(a.val AS DOUBLE), 0) * 100 AS roa
    FROM ttm r JOIN ttm ni ON ni.ticker = r.ticker AND ni.tag = 'NetIncomeLoss'
    LEFT JOIN ttm oi ON oi.ticker = r.ticker AND oi.tag = 'OperatingIncomeLoss'
    LEFT JOIN latest e ON e.ticker = r.ticker AND e.tag = 'StockholdersEquity'
    LEFT JOIN latest a ON a.ticker = r.ticker AND a.tag = 'Assets'
    WHERE r.tag = 'Revenues' AND r.n_q_rows >= 4 AND ni.n_q_rows >= 4
),
lev AS (
    SELECT a.ticker, CAST(a.val AS DOUBLE) / 1e9 AS assets_b, CAST(l.val AS DOUBLE) / 1e9 AS liabilities_b,
           CAST(e.val AS DOUBLE) / 1e9 AS equity_b, CAST(d.val AS DOUBLE) / 1e9 AS long_term_debt_b,
           CAST(d.val AS DOUBLE) / nullif(CAST(e.val AS DOUBLE), 0) AS debt_to_equity,
           CAST(d.val AS DOUBLE) / nullif(CAST(a.val AS DOUBLE), 0) * 100 AS debt_to_assets,
           CAST(e.val AS DOUBLE) / nullif(CAST(a.val AS DOUBLE), 0) * 100 AS equity_to_assets
    FROM latest a JOIN latest l ON l.ticker = a.ticker AND l.tag = 'Liabilities'
    JOIN latest e ON e.ticker = a.ticker AND e.tag = 'StockholdersEquity'
    LEFT JOIN latest d ON d.ticker = a.ticker AND d.tag = 'LongTermDebt'
    WHERE a.tag = 'Assets' AND a.val IS NOT NULL AND l.val IS NOT NULL AND e.val IS NOT NULL
),
wide AS (
    SELECT c.ticker, s.total_assets_b, s.real_estate_b, s.ttm_revenue_m, g.yoy_growth, g.cagr_3y, g.cagr_5y, g.volatility,
           p.ttm_net_income_m, p.net_margin, p.roe, p.roa, l.equity_b, l.long_term_debt_b, l.debt_to_equity, l.debt_to_assets
    FROM (SELECT DISTINCT ticker FROM companies) c
    LEFT JOIN size s ON s.ticker = c.ticker LEFT JOIN growth g ON g.ticker = c.ticker
    LEFT JOIN prof p ON p.ticker = c.ticker LEFT JOIN lev l ON l.ticker = c.ticker
),
card AS (
    SELECT ticker, 'total_assets_b' AS metric, 1 AS metric_order, total_assets_b AS value, 2 AS d FROM wide
    UNION ALL SELECT ticker, 'real_estate_b', 2, real_estate_b, 2 FROM wide
    UNION ALL SELECT ticker, 'ttm_revenue_m', 3, ttm_revenue_m, 1 FROM wide
    UNION ALL SELECT ticker, 'yoy_growth', 4, yoy_growth, 2 FROM wide
    UNION ALL SELECT ticker, 'cagr_3y', 5, cagr_3y, 2 FROM wide
    UNION ALL SELECT ticker, 'cagr_5y', 6, cagr_5y, 2 FROM wide
    UNION ALL SELECT ticker, 'volatility', 7, volatility, 2 FROM wide
    UNION ALL SELECT ticker, 'ttm_net_income_m', 8, ttm_net_income_m, 1 FROM wide
    UNION ALL SELECT ticker, 'net_margin', 9, net_margin, 2 FROM wide
    UNION ALL SELECT ticker, 'roe', 10, roe, 2 FROM wide
    UNION ALL SELECT ticker, 'roa', 11, roa, 2 FROM wide
    UNION ALL SELECT ticker, 'equity_b', 12, equity_b, 2 FROM wide
    UNION ALL SELECT ticker, 'long_term_debt_b', 13, long_term_debt_b, 2 FROM wide
    UNION ALL SELECT ticker, 'debt_to_equity', 14, debt_to_equity, 2 FROM wide
    UNION ALL SELECT ticker, 'debt_to_assets', 15, debt_to_assets, 1 FROM wide
)
"""

QUARTERLY_TREND_SQL = """
SELECT ticker, start, "end", fp, fy, form, filed, accn, CAST(val AS DOUBLE) / 1e6 AS value_millions
FROM (SELECT DISTINCT * FROM facts) WHERE tag = 'Revenues' AND fp LIKE 'Q%'
"""

BALANCE_TREND_SQL = """
SELECT ticker, "end", fp, form, filed, accn, CAST(val AS DOUBLE) / 1e9 AS value_billions
FROM (SELECT DISTINCT * FROM facts) WHERE tag = 'Assets'
"""

RECENT_QUARTERS_SQL = _RANKED + """
SELECT ticker, tag, CAST(rank AS INTEGER) AS rank, "end", val, fy, fp, form, filed FROM qrows WHERE rank <= 20
"""

TRAILING_SUM_SQL = _RANKED + """
SELECT ticker, tag, ttm, n_q_rows, as_of FROM ttm
"""

LATEST_FACTS_SQL = _RANKED + """,
rev AS (SELECT ticker, "end" AS revenue_end, val AS revenue_val, fy AS revenue_fy, fp AS revenue_fp
        FROM qrows WHERE tag = 'Revenues' AND rank = 1),
ast AS (SELECT ticker, "end" AS assets_end, val AS assets_val FROM arows WHERE tag = 'Assets' AND rank = 1)
SELECT coalesce(r.ticker, a.ticker) AS ticker, r.revenue_end, r.revenue_val, r.revenue_fy, r.revenue_fp, a.assets_end, a.assets_val
FROM rev r FULL OUTER JOIN ast a ON r.ticker = a.ticker
"""

REVENUE_MARKET_SHARE_SQL = """
WITH q AS (SELECT DISTINCT * FROM facts WHERE tag = 'Revenues' AND fp LIKE 'Q%' AND val IS NOT NULL),
n AS (SELECT max("end") AS e FROM q),
per AS (SELECT q.ticker, n.e AS newest_end, CAST(sum(q.val) AS DECIMAL(38,6)) AS revenue
        FROM q JOIN n ON q."end" = n.e GROUP BY q.ticker, n.e)
SELECT ticker, newest_end, revenue, CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) * 100 AS share FROM per
"""

SIZE_METRICS_SQL = _METRICS + "SELECT * FROM size"

GROWTH_METRICS_SQL = _METRICS + "SELECT * FROM growth"

PROFITABILITY_METRICS_SQL = _METRICS + "SELECT * FROM prof"

LEVERAGE_METRICS_SQL = _METRICS + "SELECT * FROM lev"

PEER_SUMMARY_SQL = _METRICS + """
SELECT (SELECT avg(yoy_growth) FROM growth) AS mean_yoy_growth,
       (SELECT sum(ttm_net_income_m) FROM prof) AS combined_ttm_net_income_m,
       (SELECT avg(debt_to_equity) FROM lev) AS mean_debt_to_equity,
       (SELECT max(assets_b) / min(assets_b) FILTER (WHERE assets_b > 0) FROM lev) AS assets_multiple
"""

FINANCIAL_SCORECARD_SQL = _METRICS + """
SELECT ticker, metric, CAST(metric_order AS INTEGER) AS metric_order, round(value, d) AS value FROM card
"""

CATEGORY_LEADERS_SQL = _METRICS + """,
signs AS (
    SELECT * FROM (VALUES ('total_assets_b', 1), ('real_estate_b', 1), ('ttm_revenue_m', 1), ('yoy_growth', 1),
                          ('cagr_3y', 1), ('net_margin', 1), ('roe', 1), ('roa', 1), ('equity_b', 1),
                          ('volatility', -1), ('debt_to_equity', -1)) AS t(metric, sign)
)
SELECT c.metric, c.ticker, c.value FROM card c JOIN signs s ON c.metric = s.metric
WHERE c.value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.metric ORDER BY c.value * s.sign DESC, c.ticker) = 1
"""

SEC_METRIC_SQL = """
SELECT ticker, cik, tag, unit, start, "end", val, accn, fy, fp, form, filed, frame
FROM facts WHERE taxonomy = 'us-gaap' AND tag = 'Revenues' AND unit = 'USD' AND form IN ('10-K', '10-Q')
"""

SEC_FINANCIALS_SQL = """
SELECT f.ticker, c.entity_name, f.tag, f.start, f."end", f.val, f.accn, f.fy, f.fp, f.form, f.filed
FROM facts f JOIN companies c ON f.ticker = c.ticker
WHERE f.taxonomy = 'us-gaap' AND f.unit = 'USD' AND f.form IN ('10-K', '10-Q')
  AND f.tag IN ('Revenues', 'NetIncomeLoss', 'OperatingIncomeLoss', 'Assets', 'Liabilities', 'StockholdersEquity',
                'RealEstateInvestmentPropertyNet', 'LongTermDebt')
"""

WITH_LAST_QUARTER_END_SQL = """
SELECT DISTINCT filed, CAST(CAST(date_trunc('quarter', filed) AS DATE) - INTERVAL 1 DAY AS DATE) AS last_quarter_end
FROM facts WHERE filed IS NOT NULL
"""

FACTS_PROFILE_SQL = """
SELECT count(*) AS row_count, CAST(14 AS INTEGER) AS column_count, min("end") AS min_end, max("end") AS max_end FROM facts
"""

FORMAT_REPORT_SQL = _METRICS + """,
t AS (SELECT s.ticker, s.total_assets_b * 1e9 AS x, p.net_margin / 100 AS m FROM size s LEFT JOIN prof p ON s.ticker = p.ticker)
SELECT ticker,
       CASE WHEN x IS NULL THEN 'N/A'
            WHEN abs(x) >= 1e9 THEN printf('$%.2fB', x / 1e9)
            WHEN abs(x) >= 1e6 THEN printf('$%.2fM', x / 1e6)
            WHEN abs(x) >= 1e3 THEN printf('$%.2fK', x / 1e3)
            ELSE printf('$%.2f', x) END AS assets_text,
       CASE WHEN m IS NULL THEN 'N/A' ELSE printf('%.2f%%', m * 100) END AS margin_text
FROM t
"""

VALIDATE_COMPANY_METRICS_SQL = """
WITH picked AS (
    SELECT ticker, "end", tag, val FROM facts
    WHERE tag IN ('Assets', 'Revenues', 'NetIncomeLoss', 'RealEstateInvestmentPropertyNet', 'LongTermDebt')
    QUALIFY row_number() OVER (PARTITION BY ticker, "end", tag ORDER BY filed DESC, accn DESC, start DESC NULLS LAST, val DESC NULLS LAST) = 1
),
m AS (
    SELECT ticker, "end" AS date,
           CAST(max(val) FILTER (WHERE tag = 'Assets') AS DOUBLE) AS total_assets,
           CAST(max(val) FILTER (WHERE tag = 'Revenues') AS DOUBLE) AS total_revenue,
           CAST(max(val) FILTER (WHERE tag = 'RealEstateInvestmentPropertyNet') AS DOUBLE) AS real_estate_assets,
           CAST(max(val) FILTER (WHERE tag = 'LongTermDebt') AS DOUBLE) AS total_debt
    FROM picked GROUP BY ticker, "end" HAVING count(*) FILTER (WHERE tag = 'Assets') > 0
),
c AS (
    SELECT 1 AS o, 'ticker_unknown' AS rule, count(*) FILTER (WHERE ticker NOT IN (SELECT ticker FROM companies)) AS n FROM m
    UNION ALL SELECT 2, 'date_null', count(*) FILTER (WHERE date IS NULL) FROM m
    UNION ALL SELECT 3, 'assets_not_positive', count(*) FILTER (WHERE total_assets <= 0) FROM m
    UNION ALL SELECT 4, 'revenue_not_positive', count(*) FILTER (WHERE total_revenue <= 0) FROM m
    UNION ALL SELECT 5, 'real_estate_negative', count(*) FILTER (WHERE real_estate_assets < 0) FROM m
    UNION ALL SELECT 6, 'debt_negative', count(*) FILTER (WHERE total_debt < 0) FROM m
    UNION ALL SELECT 7, 'debt_to_assets_too_high', count(*) FILTER (WHERE total_debt / total_assets >= 0.95) FROM m
)
SELECT rule, CAST(n AS BIGINT) AS failed_rows, sum(n) OVER () = 0 AS passed FROM c
"""

CALENDAR_QUARTERS_SQL = """
WITH flows AS (
    SELECT *, CAST(start - INTERVAL 1 DAY AS DATE) AS sd FROM facts
    WHERE tag IN ('Revenues', 'NetIncomeLoss', 'OperatingIncomeLoss') AND val IS NOT NULL AND start IS NOT NULL
),
b AS (
    SELECT *, CAST(date_trunc('quarter', sd) AS DATE) AS sq, CAST(date_trunc('quarter', "end") AS DATE) AS eq FROM flows
),
snapped AS (
    SELECT ticker, tag, val, filed, accn, start, "end", datediff('day', start, "end") AS days,
           CASE WHEN datediff('day', sd, last_day(sq + INTERVAL 2 MONTH)) < datediff('day', CAST(sq - INTERVAL 1 DAY AS DATE), sd)
                THEN last_day(sq + INTERVAL 2 MONTH) ELSE CAST(sq - INTERVAL 1 DAY AS DATE) END AS s,
           CASE WHEN datediff('day', "end", last_day(eq + INTERVAL 2 MONTH)) < datediff('day', CAST(eq - INTERVAL 1 DAY AS DATE), "end")
                THEN last_day(eq + INTERVAL 2 MONTH) ELSE CAST(eq - INTERVAL 1 DAY AS DATE) END AS e
    FROM b
),
periods AS (
    SELECT ticker, tag, s, e, val, days FROM snapped
    QUALIFY row_number() OVER (PARTITION BY ticker, tag, s, e
                               ORDER BY filed DESC, accn DESC, "end" DESC, start DESC, val DESC) = 1
),
direct AS (
    SELECT ticker, tag, e AS quarter_end, CAST(val AS DECIMAL(38,6)) AS value, 2 AS prio FROM periods
    WHERE days BETWEEN 80 AND 100
),
ytd AS (
    SELECT *, CAST(CAST(date_trunc('quarter', e) AS DATE) - INTERVAL 1 DAY AS DATE) AS prev_e FROM periods
    WHERE month(s) = 12 AND day(s) = 31 AND days > 100
),
derived AS (
    SELECT y.ticker, y.tag, y.e AS quarter_end, CAST(y.val - p.val AS DECIMAL(38,6)) AS value, 1 AS prio
    FROM ytd y JOIN periods p ON p.ticker = y.ticker AND p.tag = y.tag AND p.s = y.s AND p.e = y.prev_e
),
quarters AS (
    SELECT ticker, tag, quarter_end, value, year(quarter_end) * 4 + quarter(quarter_end) - 1 AS qi
    FROM (SELECT * FROM direct UNION ALL SELECT * FROM derived)
    QUALIFY row_number() OVER (PARTITION BY ticker, tag, quarter_end ORDER BY prio DESC, value DESC) = 1
)
SELECT ticker, tag, quarter_end, value,
       CASE WHEN count(*) OVER w = 4 THEN CAST(sum(value) OVER w AS DECIMAL(38,6)) END AS ttm
FROM quarters
WINDOW w AS (PARTITION BY ticker, tag ORDER BY qi RANGE BETWEEN 3 PRECEDING AND CURRENT ROW)
"""
