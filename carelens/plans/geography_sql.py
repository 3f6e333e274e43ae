"""Reference SQL (DuckDB dialect) for the geographic analyses."""

from carelens.plans.properties_sql import PROPERTIES_CTE

_STATE_ROWS = """,
per_state AS (
    SELECT reit_owner, state, count(*) AS facilities,
           CAST(coalesce(sum(number_of_certified_beds), 0) AS BIGINT) AS beds,
           avg(occupancy_rate) AS avg_occupancy, avg(overall_rating) AS avg_rating
    FROM properties GROUP BY reit_owner, state
),
state_rows AS (
    SELECT *, sum(facilities) OVER (PARTITION BY reit_owner) AS owner_facilities,
           sum(beds) OVER (PARTITION BY reit_owner) AS owner_beds
    FROM per_state
)
"""

_MARKET = """,
market_rows AS (
    SELECT state, count(*) AS n_rows, coalesce(avg(occupancy_rate), 0) AS occ, coalesce(avg(overall_rating), 0) AS rating
    FROM properties WHERE state IS NOT NULL GROUP BY state
),
market_states AS (
    SELECT state FROM state_regions WHERE state IS NOT NULL
    UNION SELECT state FROM market_rows
),
market AS (
    SELECT s.state, CAST(coalesce(m.n_rows, 0) AS BIGINT) AS n_rows, coalesce(r."index", 1.0) AS reimbursement_index,
           CASE WHEN coalesce(m.n_rows, 0) = 0 THEN 0.0
                ELSE (0.3 * m.occ / 100 + 0.2 * m.rating / 5 + 0.5 * coalesce(r."index", 1.0) / 1.67) * 100 END AS score
    FROM market_states s LEFT JOIN market_rows m ON s.state = m.state
    LEFT JOIN reimbursement_index r ON s.state = r.state
)
"""

STATE_CONCENTRATION_SQL = PROPERTIES_CTE + _STATE_ROWS + """
SELECT s.reit_owner, s.state, s.facilities, s.beds, s.avg_occupancy, s.avg_rating,
       s.facilities / s.owner_facilities * 100 AS pct_facilities,
       s.beds / nullif(s.owner_beds, 0) * 100 AS pct_beds, r.region
FROM state_rows s LEFT JOIN state_regions r ON s.state = r.state
WHERE s.state IS NOT NULL
"""

_REGIONAL = """,
regional AS (
    SELECT s.reit_owner, r.region, CAST(sum(s.facilities) AS BIGINT) AS facilities, CAST(sum(s.beds) AS BIGINT) AS beds,
           avg(s.avg_occupancy) AS avg_occupancy, avg(s.avg_rating) AS avg_rating,
           sum(s.facilities) / any_value(s.owner_facilities) * 100 AS pct_facilities,
           sum(s.beds) / nullif(any_value(s.owner_beds), 0) * 100 AS pct_beds
    FROM state_rows s JOIN state_regions r ON s.state = r.state
    WHERE s.state IS NOT NULL
    GROUP BY s.reit_owner, r.region
)
"""

REGIONAL_DISTRIBUTION_SQL = PROPERTIES_CTE + _STATE_ROWS + _REGIONAL + """
SELECT reit_owner, region, facilities, beds, avg_occupancy, avg_rating, pct_facilities, pct_beds FROM regional
"""

COMPARE_FOOTPRINTS_SQL = PROPERTIES_CTE + _STATE_ROWS + _REGIONAL + """,
regions AS (SELECT DISTINCT region FROM state_regions WHERE region IS NOT NULL)
SELECT g.region, o.reit_owner, coalesce(d.pct_beds, 0) AS pct_beds
FROM regions g CROSS JOIN owners o LEFT JOIN regional d ON d.region = g.region AND d.reit_owner = o.reit_owner
"""

MARKET_ATTRACTIVENESS_SQL = PROPERTIES_CTE + _MARKET + """
SELECT state, n_rows, reimbursement_index, score FROM market
"""

MARKET_OPPORTUNITIES_SQL = PROPERTIES_CTE + _MARKET + """,
presence AS (
    SELECT reit_owner, state, count(*) AS f, CAST(coalesce(sum(number_of_certified_beds), 0) AS BIGINT) AS b
    FROM properties WHERE state IS NOT NULL GROUP BY reit_owner, state
)
SELECT o.reit_owner, m.state, m.score, CAST(coalesce(p.f, 0) AS BIGINT) AS owner_facilities,
       CAST(coalesce(p.b, 0) AS BIGINT) AS owner_beds, coalesce(r.region, 'Unknown') AS region, m.reimbursement_index
FROM market m CROSS JOIN owners o
LEFT JOIN presence p ON p.state = m.state AND p.reit_owner = o.reit_owner
LEFT JOIN state_regions r ON r.state = m.state
WHERE m.score >= 60
"""

GEOGRAPHIC_RISK_SQL = PROPERTIES_CTE + _STATE_ROWS + """,
shares AS (
    SELECT reit_owner, state, coalesce(beds / nullif(owner_beds, 0) * 100, 0) AS share
    FROM state_rows WHERE state IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY reit_owner ORDER BY share DESC, state) AS rn FROM shares),
conc AS (
    SELECT reit_owner, sum(share * share) AS hhi, sum(CASE WHEN rn <= 1 THEN share ELSE 0 END) AS top1,
           sum(CASE WHEN rn <= 3 THEN share ELSE 0 END) AS top3, count(*) AS n
    FROM ranked GROUP BY reit_owner
)
SELECT o.reit_owner, coalesce(c.hhi, 0) AS hhi, coalesce(c.top1, 0) AS top_state_share, coalesce(c.top3, 0) AS top3_share,
       CAST(coalesce(c.n, 0) AS INTEGER) AS num_states, coalesce(100 * (1 - c.hhi / 10000), 0) AS diversification
FROM owners o LEFT JOIN conc c ON o.reit_owner = c.reit_owner
"""
