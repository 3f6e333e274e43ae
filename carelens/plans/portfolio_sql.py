"""Reference SQL (DuckDB dialect) for the portfolio summaries."""

from carelens.plans.properties_sql import PROPERTIES_CTE

_TOTALS = """,
totals AS (
    SELECT reit_owner, count(*) AS facilities,
           CAST(coalesce(sum(number_of_certified_beds), 0) AS BIGINT) AS beds,
           coalesce(sum(CASE WHEN occupancy_rate IS NOT NULL AND number_of_certified_beds IS NOT NULL
                             THEN occupancy_rate * number_of_certified_beds END)
                    / nullif(sum(CASE WHEN occupancy_rate IS NOT NULL THEN number_of_certified_beds END), 0), 0)
               AS weighted_occupancy,
           coalesce(sum(CASE WHEN overall_rating IS NOT NULL AND number_of_certified_beds IS NOT NULL
                             THEN overall_rating * number_of_certified_beds END)
                    / nullif(sum(CASE WHEN overall_rating IS NOT NULL THEN number_of_certified_beds END), 0), 0)
               AS weighted_rating,
           coalesce(list_sort(list_distinct(list(state) FILTER (WHERE state IS NOT NULL))), []::VARCHAR[]) AS states,
           coalesce(list_sort(list_distinct(list(operator) FILTER (WHERE operator IS NOT NULL))), []::VARCHAR[]) AS operators
    FROM properties GROUP BY reit_owner
)
"""

PORTFOLIO_METRICS_SQL = PROPERTIES_CTE + _TOTALS + """
SELECT o.reit_owner, CAST(coalesce(t.facilities, 0) AS BIGINT) AS total_facilities,
       CAST(coalesce(t.beds, 0) AS BIGINT) AS total_beds,
       coalesce(t.weighted_occupancy, 0) AS weighted_occupancy, coalesce(t.weighted_rating, 0) AS weighted_rating,
       CAST(len(coalesce(t.states, []::VARCHAR[])) AS INTEGER) AS num_states, coalesce(t.states, []::VARCHAR[]) AS states,
       CAST(len(coalesce(t.operators, []::VARCHAR[])) AS INTEGER) AS num_operators,
       coalesce(t.operators, []::VARCHAR[]) AS operators
FROM owners o LEFT JOIN totals t ON o.reit_owner = t.reit_owner
"""

PORTFOLIO_DISTRIBUTIONS_SQL = PROPERTIES_CTE + """
SELECT reit_owner, 'state' AS dimension, state AS value, count(*) AS facilities
FROM properties WHERE state IS NOT NULL GROUP BY reit_owner, state
UNION ALL
SELECT reit_owner, 'rating' AS dimension, CAST(overall_rating AS VARCHAR) AS value, count(*) AS facilities
FROM properties WHERE overall_rating IS NOT NULL GROUP BY reit_owner, overall_rating
"""

COMPARE_PORTFOLIOS_SQL = PROPERTIES_CTE + _TOTALS + """,
state_counts AS (
    SELECT reit_owner, state, count(*) AS n FROM properties WHERE state IS NOT NULL GROUP BY reit_owner, state
),
top AS (
    SELECT reit_owner, state AS top_state, n FROM state_counts
    QUALIFY row_number() OVER (PARTITION BY reit_owner ORDER BY n DESC, state) = 1
)
SELECT o.reit_owner, CAST(coalesce(t.facilities, 0) AS BIGINT) AS facilities, CAST(coalesce(t.beds, 0) AS BIGINT) AS beds,
       coalesce(t.beds / nullif(t.facilities, 0), 0) AS avg_beds_per_facility,
       coalesce(t.weighted_occupancy, 0) AS weighted_occupancy, coalesce(t.weighted_rating, 0) AS weighted_rating,
       CAST(coalesce(len(t.states), 0) AS INTEGER) AS num_states,
       CAST(coalesce(len(t.operators), 0) AS INTEGER) AS num_operators,
       p.top_state, p.n / t.facilities * 100 AS top_state_share
FROM owners o LEFT JOIN totals t ON o.reit_owner = t.reit_owner LEFT JOIN top p ON o.reit_owner = p.reit_owner
"""

STATE_OVERLAP_SQL = PROPERTIES_CTE + """,
counts AS (SELECT reit_owner, state, count(*) AS n FROM properties WHERE state IS NOT NULL GROUP BY reit_owner, state),
states AS (SELECT DISTINCT state FROM counts)
SELECT s.state, o.reit_owner, CAST(coalesce(c.n, 0) AS BIGINT) AS facilities
FROM states s CROSS JOIN owners o LEFT JOIN counts c ON c.state = s.state AND c.reit_owner = o.reit_owner
"""

OWNER_QUALITY_PROFILE_SQL = PROPERTIES_CTE + """,
q AS (
    SELECT p.*, f.health_inspection_rating, f.staffing_rating, f.qm_rating,
           f.total_nurse_staffing_hours_per_resident_per_day AS hours, f.number_of_fines, f.total_amount_of_fines_in_dollars
    FROM properties p JOIN current_facilities f ON p.cms_certification_number_ccn = f.cms_certification_number_ccn
),
per AS (
    SELECT reit_owner, count(*) AS facilities, CAST(coalesce(sum(number_of_certified_beds), 0) AS BIGINT) AS beds,
           avg(health_inspection_rating) AS avg_health_inspection_rating, avg(staffing_rating) AS avg_staffing_rating,
           avg(qm_rating) AS avg_qm_rating,
           sum(hours * number_of_certified_beds) / nullif(sum(CASE WHEN hours IS NOT NULL THEN number_of_certified_beds END), 0)
               AS weighted_staffing_hours,
           count(*) FILTER (WHERE number_of_fines > 0) AS fined, count(number_of_fines) AS known_fines,
           CAST(coalesce(sum(number_of_fines), 0) AS BIGINT) AS fines,
           coalesce(sum(total_amount_of_fines_in_dollars), 0) AS fines_amount
    FROM q GROUP BY reit_owner
)
SELECT o.reit_owner, CAST(coalesce(p.facilities, 0) AS BIGINT) AS facilities, CAST(coalesce(p.beds, 0) AS BIGINT) AS beds,
       p.avg_health_inspection_rating, p.avg_staffing_rating, p.avg_qm_rating, p.weighted_staffing_hours,
       p.fined / nullif(p.known_fines, 0) * 100 AS fined_share, CAST(coalesce(p.fines, 0) AS BIGINT) AS fines,
       coalesce(p.fines_amount, 0) AS fines_amount,
       coalesce(coalesce(p.fines, 0) / nullif(coalesce(p.beds, 0), 0) * 100, 0) AS fines_per_100_beds
FROM owners o LEFT JOIN per p ON o.reit_owner = p.reit_owner
"""
