"""Reference SQL (DuckDB dialect) for the queries over monthly provider snapshots."""

from carelens.plans.deficiencies_sql import CITATIONS_CTE

FACILITY_OPERATOR_HISTORY_SQL = """
WITH s AS (
    SELECT DISTINCT cms_certification_number_ccn AS ccn, snapshot_date, nullif(upper(trim(chain_name)), '') AS operator
    FROM facility_snapshots
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ccn ORDER BY snapshot_date)
              - row_number() OVER (PARTITION BY ccn, operator ORDER BY snapshot_date) AS island
    FROM s
),
runs AS (
    SELECT ccn, operator, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to, count(*) AS snapshots
    FROM numbered GROUP BY ccn, operator, island
)
SELECT ccn AS cms_certification_number_ccn,
       CAST(row_number() OVER (PARTITION BY ccn ORDER BY valid_from) AS INTEGER) AS period_no,
       operator, valid_from, valid_to, snapshots,
       valid_to = (SELECT max(snapshot_date) FROM facility_snapshots) AS is_current
FROM runs
"""

OWNER_OCCUPANCY_TREND_SQL = """
WITH s AS (SELECT DISTINCT * FROM facility_snapshots),
months AS (
    SELECT snapshot_date, (SELECT max(b.snapshot_date) FROM s b WHERE b.snapshot_date < a.snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM s) a
),
owned AS (
    SELECT DISTINCT p.reit_owner, s.cms_certification_number_ccn AS ccn, s.snapshot_date, m.previous_date,
           s.number_of_certified_beds AS beds, s.average_number_of_residents_per_day AS residents
    FROM s JOIN months m ON s.snapshot_date = m.snapshot_date
    JOIN owner_patterns p ON regexp_matches(upper(s.chain_name), upper(p.pattern))
    WHERE p.reit_owner IS NOT NULL
),
per AS (
    SELECT reit_owner, snapshot_date, previous_date, count(*) AS facilities, CAST(coalesce(sum(beds), 0) AS BIGINT) AS total_beds,
           sum(residents) FILTER (WHERE beds > 0) / sum(beds) FILTER (WHERE beds > 0 AND residents IS NOT NULL) * 100
               AS weighted_occupancy
    FROM owned GROUP BY ALL
),
moved AS (
    SELECT n.reit_owner, n.snapshot_date, sum(n.residents - t.residents) AS same_facility_change
    FROM owned n JOIN owned t ON n.reit_owner = t.reit_owner AND n.ccn = t.ccn AND n.previous_date = t.snapshot_date
    GROUP BY ALL
)
SELECT n.reit_owner, n.snapshot_date, n.facilities, n.total_beds, n.weighted_occupancy,
       n.weighted_occupancy - t.weighted_occupancy AS occupancy_change, m.same_facility_change
FROM per n LEFT JOIN per t ON n.reit_owner = t.reit_owner AND n.previous_date = t.snapshot_date
LEFT JOIN moved m ON n.reit_owner = m.reit_owner AND n.snapshot_date = m.snapshot_date
"""

CITATIONS_BY_OPERATOR_AT_TIME_SQL = "WITH " + CITATIONS_CTE + """,
s AS (
    SELECT DISTINCT cms_certification_number_ccn AS ccn, snapshot_date, nullif(upper(trim(chain_name)), '') AS operator
    FROM facility_snapshots
),
dated AS (
    SELECT c.scope_severity_code AS code,
           coalesce((SELECT max(s.snapshot_date) FROM s WHERE s.ccn = c.cms_certification_number_ccn AND s.snapshot_date <= c.survey_date),
                    (SELECT min(s.snapshot_date) FROM s WHERE s.ccn = c.cms_certification_number_ccn)) AS then_date,
           (SELECT max(s.snapshot_date) FROM s WHERE s.ccn = c.cms_certification_number_ccn) AS now_date,
           c.cms_certification_number_ccn AS ccn
    FROM citations c
),
named AS (
    SELECT d.code, t.operator AS operator, n.operator AS present
    FROM dated d LEFT JOIN s t ON t.ccn = d.ccn AND t.snapshot_date = d.then_date
    LEFT JOIN s n ON n.ccn = d.ccn AND n.snapshot_date = d.now_date
),
either AS (SELECT operator FROM named UNION SELECT present FROM named)
SELECT e.operator,
       count(*) FILTER (WHERE n.operator IS NOT DISTINCT FROM e.operator) AS citations,
       count(*) FILTER (WHERE n.operator IS NOT DISTINCT FROM e.operator AND n.code BETWEEN 'G' AND 'L') AS severe_citations,
       count(*) FILTER (WHERE n.present IS NOT DISTINCT FROM e.operator AND n.operator IS DISTINCT FROM e.operator) AS inherited_citations
FROM either e JOIN named n ON n.operator IS NOT DISTINCT FROM e.operator OR n.present IS NOT DISTINCT FROM e.operator
GROUP BY e.operator
"""
