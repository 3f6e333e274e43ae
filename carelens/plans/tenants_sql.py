"""Reference SQL (DuckDB dialect) for the tenant-mix analyses."""

from carelens.plans.properties_sql import PROPERTIES_CTE

# Operator profiles and bed shares, continuing PROPERTIES_CTE.
_PROFILES = """,
profiles AS (
    SELECT reit_owner, operator, count(*) AS facilities,
           CAST(coalesce(sum(number_of_certified_beds), 0) AS BIGINT) AS beds,
           coalesce(avg(occupancy_rate), 0) AS avg_occupancy,
           coalesce(avg(overall_rating), 0) AS avg_rating,
           coalesce(list_sort(list_distinct(list(state) FILTER (WHERE state IS NOT NULL))), []::VARCHAR[]) AS states
    FROM properties GROUP BY reit_owner, operator
),
shares AS (
    SELECT *, coalesce(beds / nullif(sum(beds) OVER (PARTITION BY reit_owner), 0) * 100, 0) AS bed_share
    FROM profiles
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY reit_owner ORDER BY bed_share DESC, operator) AS rn FROM shares
),
quality AS (
    SELECT *,
           CASE WHEN avg_rating >= 4 THEN 'High Quality (4-5 stars)'
                WHEN avg_rating >= 3 THEN 'Medium Quality (3 stars)'
                ELSE 'Low Quality (<3 stars)' END AS quality_tier,
           CASE WHEN avg_occupancy >= 85 THEN 'High Occupancy (≥85%)'
                WHEN avg_occupancy >= 75 THEN 'Medium Occupancy (75-85%)'
                ELSE 'Low Occupancy (<75%)' END AS occupancy_tier
    FROM shares
)
"""

OPERATOR_PROFILES_SQL = PROPERTIES_CTE + _PROFILES + """
SELECT reit_owner, operator, facilities, beds, avg_occupancy, avg_rating, states, bed_share FROM shares
"""

TENANT_CONCENTRATION_SQL = PROPERTIES_CTE + _PROFILES + """,
conc AS (
    SELECT reit_owner, sum(bed_share * bed_share) AS hhi,
           sum(CASE WHEN rn <= 1 THEN bed_share ELSE 0 END) AS top1_share,
           sum(CASE WHEN rn <= 3 THEN bed_share ELSE 0 END) AS top3_share,
           sum(CASE WHEN rn <= 5 THEN bed_share ELSE 0 END) AS top5_share,
           count(*) AS num_operators
    FROM ranked GROUP BY reit_owner
)
SELECT o.reit_owner, coalesce(c.hhi, 0) AS hhi, coalesce(c.top1_share, 0) AS top1_share,
       coalesce(c.top3_share, 0) AS top3_share, coalesce(c.top5_share, 0) AS top5_share,
       CAST(coalesce(c.num_operators, 0) AS BIGINT) AS num_operators,
       coalesce(100 * (1 - c.hhi / 10000), 0) AS diversification
FROM owners o LEFT JOIN conc c ON o.reit_owner = c.reit_owner
"""

TENANT_REPORT_FOR_OWNERS_SQL = TENANT_CONCENTRATION_SQL

OPERATOR_QUALITY_SQL = PROPERTIES_CTE + _PROFILES + """
SELECT reit_owner, operator, facilities, beds, avg_occupancy, avg_rating, bed_share,
       CAST(len(states) AS INTEGER) AS num_states, quality_tier, occupancy_tier
FROM quality
"""

CREDIT_RISKS_SQL = PROPERTIES_CTE + _PROFILES + """
SELECT reit_owner, operator, avg_occupancy, avg_rating, bed_share,
       ((100 - avg_occupancy) * 0.6 + (5 - avg_rating) * 10 * 0.4) * bed_share / 100 AS risk_score
FROM shares
WHERE avg_occupancy < 75 OR avg_rating < 3
"""

COMPARE_TENANT_MIX_SQL = PROPERTIES_CTE + _PROFILES + """,
per_owner AS (
    SELECT q.reit_owner, count(*) AS num_operators, sum(q.bed_share * q.bed_share) AS hhi,
           sum(CASE WHEN r.rn <= 1 THEN q.bed_share ELSE 0 END) AS top1_share,
           sum(CASE WHEN r.rn <= 3 THEN q.bed_share ELSE 0 END) AS top3_share,
           sum(q.avg_occupancy * q.bed_share) / 100 AS weighted_occupancy,
           sum(q.avg_rating * q.bed_share) / 100 AS weighted_rating,
           sum(CASE WHEN q.quality_tier = 'High Quality (4-5 stars)' THEN q.bed_share ELSE 0 END) AS high_quality_share
    FROM quality q JOIN ranked r ON q.reit_owner = r.reit_owner AND q.operator = r.operator
    GROUP BY q.reit_owner
)
SELECT o.reit_owner, CAST(coalesce(p.num_operators, 0) AS BIGINT) AS num_operators,
       coalesce(p.hhi, 0) AS hhi, coalesce(p.top1_share, 0) AS top1_share, coalesce(p.top3_share, 0) AS top3_share,
       coalesce(100 * (1 - p.hhi / 10000), 0) AS diversification,
       coalesce(p.weighted_occupancy, 0) AS weighted_occupancy, coalesce(p.weighted_rating, 0) AS weighted_rating,
       coalesce(p.high_quality_share, 0) AS high_quality_share
FROM owners o LEFT JOIN per_owner p ON o.reit_owner = p.reit_owner
"""

OPERATOR_OVERLAP_SQL = PROPERTIES_CTE + """,
present AS (SELECT DISTINCT operator, reit_owner FROM properties)
SELECT operator, string_agg(reit_owner, ', ' ORDER BY reit_owner) AS owners, CAST(count(*) AS INTEGER) AS num_owners
FROM present GROUP BY operator HAVING count(*) >= 2
"""

OPERATOR_FACILITY_MIX_SQL = PROPERTIES_CTE + """,
mix AS (
    SELECT reit_owner, operator, count(*) AS facilities,
           CAST(coalesce(sum(number_of_certified_beds), 0) AS BIGINT) AS beds,
           avg(occupancy_rate) AS avg_occupancy, CAST(avg(overall_rating) AS DOUBLE) AS avg_rating,
           CAST(count(DISTINCT state) + max(CASE WHEN state IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS num_states
    FROM properties GROUP BY reit_owner, operator
)
SELECT *, facilities / sum(facilities) OVER (PARTITION BY reit_owner) * 100 AS facility_share FROM mix
"""

OCCUPANCY_BY_OPERATOR_SQL = PROPERTIES_CTE + """
SELECT reit_owner, operator, CAST(coalesce(sum(number_of_certified_beds), 0) AS BIGINT) AS beds,
       coalesce(sum(CASE WHEN occupancy_rate IS NOT NULL AND number_of_certified_beds IS NOT NULL
                         THEN occupancy_rate * number_of_certified_beds END)
                / nullif(sum(number_of_certified_beds), 0), 0) AS weighted_occupancy
FROM properties GROUP BY reit_owner, operator
"""
