"""Reference SQL (DuckDB dialect) for the contract gates and the generic audit."""

INGEST_PROVIDERS_SQL = """
WITH b AS (SELECT * FROM facilities),
c AS (
    SELECT 1 AS o, 'number_null_or_not_6_chars' AS rule,
           count(*) FILTER (WHERE cms_certification_number_ccn IS NULL OR length(cms_certification_number_ccn) <> 6) AS n FROM b
    UNION ALL SELECT 2, 'number_repeated', coalesce(sum(k) FILTER (WHERE k > 1), 0)
              FROM (SELECT count(*) AS k FROM b GROUP BY cms_certification_number_ccn)
    UNION ALL SELECT 3, 'name_null', count(*) FILTER (WHERE provider_name IS NULL) FROM b
    UNION ALL SELECT 4, 'state_not_2_chars', count(*) FILTER (WHERE state IS NULL OR length(state) <> 2) FROM b
)
SELECT rule, CAST(n AS BIGINT) AS failed_rows, sum(n) OVER () = 0 AS passed FROM c ORDER BY o
"""

INGEST_SERIES_SQL = """
WITH b AS (
    SELECT * FROM econ_series
    WHERE NOT coalesce(regexp_full_match(year, '[0-9]{4}'), false) OR TRY_CAST(year AS INTEGER) BETWEEN 2020 AND 2024
),
c AS (
    SELECT 1 AS o, 'series_id_null' AS rule, count(*) FILTER (WHERE series_id IS NULL) AS n FROM b
    UNION ALL SELECT 2, 'series_name_null', count(*) FILTER (WHERE series_name IS NULL) FROM b
    UNION ALL SELECT 3, 'period_null', count(*) FILTER (WHERE period IS NULL) FROM b
    UNION ALL SELECT 4, 'year_not_4_digits', count(*) FILTER (WHERE NOT coalesce(regexp_full_match(year, '[0-9]{4}'), false)) FROM b
    UNION ALL SELECT 5, 'value_null', count(*) FILTER (WHERE value IS NULL) FROM b
    UNION ALL SELECT 6, 'value_negative', count(*) FILTER (WHERE value < 0) FROM b
    UNION ALL SELECT 7, 'latest_not_boolean', 0
)
SELECT rule, CAST(n AS BIGINT) AS failed_rows, sum(n) OVER () = 0 AS passed FROM c ORDER BY o
"""

INGEST_FACTS_SQL = """
WITH b AS (
    SELECT f.* FROM facts f WHERE f.ticker IN (SELECT ticker FROM companies)
      AND taxonomy = 'us-gaap' AND unit = 'USD' AND form IN ('10-K', '10-Q')
      AND tag IN ('Revenues', 'NetIncomeLoss', 'OperatingIncomeLoss', 'Assets', 'Liabilities', 'StockholdersEquity',
                  'RealEstateInvestmentPropertyNet', 'LongTermDebt')
),
c AS (
    SELECT 1 AS o, 'end_null' AS rule, count(*) FILTER (WHERE "end" IS NULL) AS n FROM b
    UNION ALL SELECT 2, 'val_null', count(*) FILTER (WHERE val IS NULL) FROM b
    UNION ALL SELECT 3, 'accn_null', count(*) FILTER (WHERE accn IS NULL) FROM b
    UNION ALL SELECT 4, 'fy_out_of_range', count(*) FILTER (WHERE fy IS NULL OR fy NOT BETWEEN 1990 AND 2030) FROM b
    UNION ALL SELECT 5, 'fp_invalid', count(*) FILTER (WHERE fp IS NULL OR fp NOT IN ('Q1', 'Q2', 'Q3', 'Q4', 'FY')) FROM b
    UNION ALL SELECT 6, 'form_invalid',
              count(*) FILTER (WHERE form IS NULL OR form NOT IN ('10-K', '10-Q', '8-K', '10-K/A', '10-Q/A')) FROM b
)
SELECT rule, CAST(n AS BIGINT) AS failed_rows, sum(n) OVER () = 0 AS passed FROM c ORDER BY o
"""

AUDIT_REPORT_SQL = """
WITH c AS (
    SELECT 'ccn_6' AS rule, 'cms_certification_number_ccn' AS column_name,
           count(*) FILTER (WHERE NOT coalesce(length(cms_certification_number_ccn) = 6, false)) AS failed_rows FROM facilities
    UNION ALL SELECT 'beds_positive', 'number_of_certified_beds',
           count(*) FILTER (WHERE NOT coalesce(number_of_certified_beds > 0, false)) FROM facilities
    UNION ALL SELECT 'residents_le_beds', 'average_number_of_residents_per_day',
           count(*) FILTER (WHERE NOT coalesce(average_number_of_residents_per_day <= number_of_certified_beds, false)) FROM facilities
    UNION ALL SELECT 'rating_range', 'overall_rating',
           count(*) FILTER (WHERE NOT coalesce(overall_rating BETWEEN 1 AND 5, false)) FROM facilities
)
SELECT rule, column_name, CAST(failed_rows AS BIGINT) AS failed_rows, failed_rows = 0 AS passed FROM c
"""
