"""Reference SQL (DuckDB dialect) for the occupancy analyses."""

from carelens.plans.properties_sql import PROPERTIES_CTE

# Occupancy weighted by all non-null beds, 0 without beds.
_WEIGHTED = """coalesce(sum(CASE WHEN occupancy_rate IS NOT NULL AND number_of_certified_beds IS NOT NULL
                         THEN occupancy_rate * number_of_certified_beds END)
                / nullif(sum(number_of_certified_beds), 0), 0)"""

_PER_OWNER = """,
per_owner AS (
    SELECT reit_owner, count(*) AS facilities, coalesce(avg(occupancy_rate), 0) AS avg_occupancy,
           """ + _WEIGHTED + """ AS weighted_occupancy,
           count(*) FILTER (WHERE occupancy_rate < 75) AS low_count,
           count(*) FILTER (WHERE occupancy_rate >= 85) AS high_count,
           min(occupancy_rate) AS min_occ, max(occupancy_rate) AS max_occ,
           CAST(coalesce(sum(number_of_certified_beds), 0) AS BIGINT) AS total_beds,
           count(*) FILTER (WHERE occupancy_rate < 60) AS bin1,
           count(*) FILTER (WHERE occupancy_rate >= 60 AND occupancy_rate < 70) AS bin2,
           count(*) FILTER (WHERE occupancy_rate >= 70 AND occupancy_rate < 80) AS bin3,
           count(*) FILTER (WHERE occupancy_rate >= 80 AND occupancy_rate < 90) AS bin4,
           count(*) FILTER (WHERE occupancy_rate >= 90) AS bin5
    FROM properties GROUP BY reit_owner
)
"""

PORTFOLIO_OCCUPANCY_SQL = PROPERTIES_CTE + _PER_OWNER + """
SELECT o.reit_owner, coalesce(p.avg_occupancy, 0) AS avg_occupancy, coalesce(p.weighted_occupancy, 0) AS weighted_occupancy,
       CAST(coalesce(p.low_count, 0) AS BIGINT) AS low_count, CAST(coalesce(p.high_count, 0) AS BIGINT) AS high_count
FROM owners o LEFT JOIN per_owner p ON o.reit_owner = p.reit_owner
"""

OCCUPANCY_BY_STATE_SQL = PROPERTIES_CTE + """
SELECT reit_owner, state, CAST(coalesce(sum(number_of_certified_beds), 0) AS BIGINT) AS beds,
       """ + _WEIGHTED + """ AS weighted_occupancy
FROM properties WHERE state IS NOT NULL GROUP BY reit_owner, state
"""

OCCUPANCY_HISTOGRAM_SQL = PROPERTIES_CTE + _PER_OWNER + """,
filled AS (
    SELECT o.reit_owner, coalesce(bin1, 0) AS b1, coalesce(bin2, 0) AS b2, coalesce(bin3, 0) AS b3,
           coalesce(bin4, 0) AS b4, coalesce(bin5, 0) AS b5
    FROM owners o LEFT JOIN per_owner p ON o.reit_owner = p.reit_owner
)
SELECT reit_owner, '<60%' AS bin, 1 AS bin_order, CAST(b1 AS BIGINT) AS facilities FROM filled
UNION ALL SELECT reit_owner, '60-70%', 2, CAST(b2 AS BIGINT) FROM filled
UNION ALL SELECT reit_owner, '70-80%', 3, CAST(b3 AS BIGINT) FROM filled
UNION ALL SELECT reit_owner, '80-90%', 4, CAST(b4 AS BIGINT) FROM filled
UNION ALL SELECT reit_owner, '90-100%', 5, CAST(b5 AS BIGINT) FROM filled
"""

COMPARE_OCCUPANCY_SQL = PROPERTIES_CTE + _PER_OWNER + """
SELECT o.reit_owner, CAST(coalesce(p.facilities, 0) AS BIGINT) AS facilities,
       coalesce(p.avg_occupancy, 0) AS avg_occupancy, coalesce(p.weighted_occupancy, 0) AS weighted_occupancy,
       CAST(coalesce(p.low_count, 0) AS BIGINT) AS low_count, CAST(coalesce(p.high_count, 0) AS BIGINT) AS high_count,
       coalesce(p.low_count / nullif(p.facilities, 0) * 100, 0) AS pct_low,
       coalesce(p.high_count / nullif(p.facilities, 0) * 100, 0) AS pct_high,
       CASE WHEN p.min_occ IS NOT NULL THEN printf('%.1f%% - %.1f%%', p.min_occ, p.max_occ) END AS occupancy_range
FROM owners o LEFT JOIN per_owner p ON o.reit_owner = p.reit_owner
"""

OCCUPANCY_BY_RATING_SQL = PROPERTIES_CTE + """
SELECT reit_owner, overall_rating, count(*) AS facilities, avg(occupancy_rate) AS avg_occupancy,
       """ + _WEIGHTED + """ AS weighted_occupancy,
       CAST(coalesce(sum(number_of_certified_beds), 0) AS BIGINT) AS beds
FROM properties GROUP BY reit_owner, overall_rating
"""

UNDERPERFORMING_FACILITIES_SQL = PROPERTIES_CTE + """
SELECT reit_owner, cms_certification_number_ccn, provider_name, citytown, state, chain_name,
       number_of_certified_beds, occupancy_rate, overall_rating,
       number_of_certified_beds * (1 - occupancy_rate / 100) AS empty_beds
FROM properties WHERE occupancy_rate < 75
"""

REVENUE_IMPACT_SQL = PROPERTIES_CTE + _PER_OWNER + """,
r AS (SELECT reit_owner, total_beds, total_beds * weighted_occupancy / 100 AS occupied_beds FROM per_owner)
SELECT reit_owner, total_beds, occupied_beds, total_beds - occupied_beds AS empty_beds,
       occupied_beds * (250.0 * 365 / 1e6) AS revenue_actual,
       total_beds * (250.0 * 365 / 1e6) AS revenue_full,
       total_beds * (250.0 * 365 / 1e6) - occupied_beds * (250.0 * 365 / 1e6) AS revenue_gap,
       total_beds * 0.85 * (250.0 * 365 / 1e6) AS revenue_at_85,
       total_beds * 0.85 * (250.0 * 365 / 1e6) - occupied_beds * (250.0 * 365 / 1e6) AS upside_to_85
FROM r
"""

STATE_OCCUPANCY_MATRIX_SQL = PROPERTIES_CTE + """,
by_state AS (
    SELECT reit_owner, state, """ + _WEIGHTED + """ AS w
    FROM properties WHERE state IS NOT NULL GROUP BY reit_owner, state
),
states AS (SELECT DISTINCT state FROM by_state)
SELECT s.state, o.reit_owner, coalesce(b.w, 0) AS weighted_occupancy
FROM states s CROSS JOIN owners o LEFT JOIN by_state b ON b.state = s.state AND b.reit_owner = o.reit_owner
"""
