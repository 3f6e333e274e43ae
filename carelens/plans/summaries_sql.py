"""Reference SQL (DuckDB dialect) for the facility summaries."""

_CURRENT = """
WITH current_facilities AS (
    SELECT * FROM facilities
    QUALIFY row_number() OVER (PARTITION BY cms_certification_number_ccn ORDER BY processing_date DESC) = 1
)
"""

FACILITY_TOTALS_SQL = _CURRENT + """
SELECT count(*) AS facilities, avg(overall_rating) AS avg_rating,
       CAST(coalesce(sum(number_of_certified_beds), 0) AS BIGINT) AS total_beds,
       coalesce(list_sort(list_distinct(list(upper(trim(state))) FILTER (WHERE state IS NOT NULL))), []::VARCHAR[]) AS states
FROM current_facilities
"""

RATING_DISTRIBUTION_SQL = _CURRENT + """
SELECT overall_rating, count(*) AS facilities FROM current_facilities
WHERE overall_rating IS NOT NULL GROUP BY overall_rating
"""

TOP_STATES_SQL = _CURRENT + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, upper(trim(state))) AS INTEGER) AS rank,
       upper(trim(state)) AS state, count(*) AS facilities
FROM current_facilities WHERE state IS NOT NULL GROUP BY upper(trim(state))
ORDER BY rank LIMIT 10
"""

OWNERSHIP_DISTRIBUTION_SQL = _CURRENT + """
SELECT ownership_type, count(*) AS facilities FROM current_facilities
WHERE ownership_type IS NOT NULL GROUP BY ownership_type
"""

FACILITY_LISTING_SQL = _CURRENT + """
SELECT cms_certification_number_ccn, provider_name, state, overall_rating, health_inspection_rating, staffing_rating,
       qm_rating, number_of_certified_beds
FROM current_facilities ORDER BY cms_certification_number_ccn LIMIT 100
"""

PROPERTIES_SNAPSHOT_CHANGE_SQL = """
WITH snaps AS (
    SELECT * FROM facilities
    QUALIFY row_number() OVER (PARTITION BY cms_certification_number_ccn, processing_date ORDER BY processing_date) = 1
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cms_certification_number_ccn ORDER BY processing_date DESC) AS rn FROM snaps
)
SELECT a.cms_certification_number_ccn, a.processing_date AS latest_date, b.processing_date AS previous_date,
       a.number_of_certified_beds AS latest_beds, b.number_of_certified_beds AS previous_beds,
       a.average_number_of_residents_per_day AS latest_residents,
       b.average_number_of_residents_per_day AS previous_residents,
       a.average_number_of_residents_per_day - b.average_number_of_residents_per_day AS residents_change
FROM ranked a JOIN ranked b ON a.cms_certification_number_ccn = b.cms_certification_number_ccn AND a.rn = 1 AND b.rn = 2
"""

CMS_PROVIDERS_SQL = """
SELECT cms_certification_number_ccn, provider_name, state, chain_name, overall_rating, number_of_certified_beds,
       average_number_of_residents_per_day, processing_date
FROM facilities
"""
