"""Reference SQL (DuckDB dialect) for the operators' inspection and clinical records."""

from carelens.plans.deficiencies_sql import CITATIONS_CTE
from carelens.plans.properties_sql import PROPERTIES_CTE

OPERATOR_DEFICIENCY_RATES_SQL = PROPERTIES_CTE + "," + CITATIONS_CTE + """,
held AS (SELECT DISTINCT operator, cms_certification_number_ccn FROM properties),
per AS (
    SELECT h.operator, count(DISTINCT h.cms_certification_number_ccn) AS facilities, count(c.page_id) AS citations,
           count(*) FILTER (WHERE c.scope_severity_code BETWEEN 'G' AND 'L') AS severe
    FROM held h LEFT JOIN citations c ON h.cms_certification_number_ccn = c.cms_certification_number_ccn
    GROUP BY h.operator
)
SELECT operator, facilities, citations, citations / facilities AS citations_per_facility,
       severe / nullif(citations, 0) * 100 AS severe_share,
       rank() OVER (ORDER BY citations / facilities DESC) AS deficiency_rank
FROM per
"""

_MEASURES_CTE = """
WITH pages AS (
    SELECT page_id, body FROM quality_measure_pages WHERE json_valid(body)
    QUALIFY row_number() OVER (PARTITION BY dataset_id, page_offset ORDER BY fetched_at DESC, page_id DESC) = 1
),
records AS (SELECT page_id, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS r FROM pages)
"""

QUALITY_MEASURES_SQL = _MEASURES_CTE + """
SELECT page_id,
       nullif(trim(r ->> 'cms_certification_number_ccn'), '') AS cms_certification_number_ccn,
       nullif(trim(r ->> 'provider_name'), '') AS provider_name,
       nullif(trim(r ->> 'state'), '') AS state,
       nullif(trim(r ->> 'measure_code'), '') AS measure_code,
       nullif(trim(r ->> 'measure_description'), '') AS measure_description,
       nullif(trim(r ->> 'resident_type'), '') AS resident_type,
       nullif(trim(r ->> 'q1_measure_score'), '') AS q1_measure_score,
       nullif(trim(r ->> 'q2_measure_score'), '') AS q2_measure_score,
       nullif(trim(r ->> 'q3_measure_score'), '') AS q3_measure_score,
       nullif(trim(r ->> 'q4_measure_score'), '') AS q4_measure_score,
       nullif(trim(r ->> 'four_quarter_average_score'), '') AS four_quarter_average_score,
       nullif(trim(r ->> 'measure_period'), '') AS measure_period
FROM records
"""

VALIDATE_QUALITY_MEASURES_SQL = _MEASURES_CTE + """,
broken AS (SELECT count(*) AS n FROM records WHERE coalesce(length(trim(r ->> 'cms_certification_number_ccn')), 0) <> 6)
SELECT 'number_null_or_not_6_chars' AS rule, n AS failed_rows, n = 0 AS passed FROM broken
"""

OPERATOR_MEASURE_BENCHMARK_SQL = _MEASURES_CTE + """,
scores AS (
    SELECT DISTINCT nullif(trim(r ->> 'cms_certification_number_ccn'), '') AS ccn, nullif(trim(r ->> 'measure_code'), '') AS measure_code,
           TRY_CAST(trim(r ->> 'four_quarter_average_score') AS DOUBLE) AS score
    FROM records
),
current_facilities AS (
    SELECT cms_certification_number_ccn AS ccn, nullif(upper(trim(chain_name)), '') AS operator FROM facilities
    QUALIFY row_number() OVER (PARTITION BY cms_certification_number_ccn ORDER BY processing_date DESC) = 1
),
overall AS (SELECT measure_code, avg(score) AS overall_avg FROM scores WHERE score IS NOT NULL GROUP BY measure_code)
SELECT f.operator, s.measure_code, count(DISTINCT s.ccn) AS facilities, avg(s.score) AS avg_score, any_value(o.overall_avg) AS overall_avg,
       avg(s.score) - any_value(o.overall_avg) AS difference
FROM scores s JOIN current_facilities f ON s.ccn = f.ccn JOIN overall o ON s.measure_code = o.measure_code
WHERE s.score IS NOT NULL AND f.operator IS NOT NULL
GROUP BY f.operator, s.measure_code
"""
