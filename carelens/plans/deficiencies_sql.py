"""Reference SQL (DuckDB dialect) for the deficiency queries."""

from carelens.plans.properties_sql import PROPERTIES_CTE

_RECORD_TYPE = (
    '[{"cms_certification_number_ccn":"VARCHAR","provider_name":"VARCHAR","state":"VARCHAR","survey_date":"VARCHAR",'
    '"survey_type":"VARCHAR","deficiency_category":"VARCHAR","deficiency_tag_number":"VARCHAR",'
    '"deficiency_description":"VARCHAR","scope_severity_code":"VARCHAR","deficiency_corrected":"VARCHAR",'
    '"correction_date":"VARCHAR","inspection_cycle":"VARCHAR","standard_deficiency":"VARCHAR",'
    '"complaint_deficiency":"VARCHAR"}]'
)

# Citation records of the latest valid fetch of each page, as the CTE "citations" (preceded by WITH or a comma).
CITATIONS_CTE = f"""
valid_pages AS (
    SELECT page_id, dataset_id, page_offset, fetched_at, body FROM deficiency_pages WHERE json_valid(body)
),
counted AS (
    SELECT * FROM valid_pages
    QUALIFY row_number() OVER (PARTITION BY dataset_id, page_offset ORDER BY fetched_at DESC, page_id DESC) = 1
),
raw AS (
    SELECT page_id, unnest(from_json(json_extract(body, '$.results'), '{_RECORD_TYPE}'), recursive := true) FROM counted
),
citations AS (
    SELECT page_id,
           nullif(trim(cms_certification_number_ccn), '') AS cms_certification_number_ccn,
           nullif(trim(provider_name), '') AS provider_name,
           nullif(trim(state), '') AS state,
           TRY_CAST(nullif(trim(survey_date), '') AS DATE) AS survey_date,
           nullif(trim(survey_type), '') AS survey_type,
           nullif(trim(deficiency_category), '') AS deficiency_category,
           nullif(trim(deficiency_tag_number), '') AS deficiency_tag_number,
           nullif(trim(deficiency_description), '') AS deficiency_description,
           nullif(trim(scope_severity_code), '') AS scope_severity_code,
           nullif(trim(deficiency_corrected), '') AS deficiency_corrected,
           TRY_CAST(nullif(trim(correction_date), '') AS DATE) AS correction_date,
           nullif(trim(inspection_cycle), '') AS inspection_cycle,
           nullif(trim(standard_deficiency), '') AS standard_deficiency,
           nullif(trim(complaint_deficiency), '') AS complaint_deficiency
    FROM raw
)
"""

INGEST_DEFICIENCIES_SQL = "WITH " + CITATIONS_CTE + "SELECT * FROM citations"

DEFICIENCY_TAG_COUNTS_SQL = "WITH " + CITATIONS_CTE + """
SELECT state, deficiency_tag_number, count(*) AS citations, count(DISTINCT cms_certification_number_ccn) AS facilities
FROM citations WHERE state IS NOT NULL AND deficiency_tag_number IS NOT NULL GROUP BY 1, 2
"""

DEFICIENCY_DECLARED_COUNT_SQL = """
WITH parsed AS (
    SELECT *, json_valid(body) AS ok FROM deficiency_pages
),
counted AS (
    SELECT * FROM parsed WHERE ok
    QUALIFY row_number() OVER (PARTITION BY dataset_id, page_offset ORDER BY fetched_at DESC, page_id DESC) = 1
),
received AS (
    SELECT dataset_id, CAST(sum(coalesce(json_array_length(json_extract(body, '$.results')), 0)) AS BIGINT) AS received_records,
           count(DISTINCT page_offset) AS pages
    FROM counted GROUP BY dataset_id
),
per AS (
    SELECT dataset_id,
           CAST(coalesce(max(CASE WHEN ok THEN CAST(json_extract(body, '$.count') AS BIGINT) END), 0) AS BIGINT) AS declared_count,
           count(*) FILTER (WHERE NOT ok) AS unparsable_pages
    FROM parsed GROUP BY dataset_id
)
SELECT p.dataset_id, p.declared_count, CAST(coalesce(r.received_records, 0) AS BIGINT) AS received_records,
       CAST(coalesce(r.pages, 0) AS BIGINT) AS pages, CAST(p.unparsable_pages AS BIGINT) AS unparsable_pages
FROM per p LEFT JOIN received r ON p.dataset_id = r.dataset_id
"""

OWNER_DEFICIENCY_PROFILE_SQL = PROPERTIES_CTE + "," + CITATIONS_CTE + """,
fac AS (SELECT reit_owner, count(*) AS facilities FROM properties GROUP BY reit_owner),
cited AS (
    SELECT p.reit_owner, c.deficiency_tag_number, c.scope_severity_code
    FROM properties p JOIN citations c ON p.cms_certification_number_ccn = c.cms_certification_number_ccn
),
per AS (
    SELECT reit_owner, count(*) AS citations,
           count(*) FILTER (WHERE scope_severity_code IN ('G', 'H', 'I', 'J', 'K', 'L')) AS severe
    FROM cited GROUP BY reit_owner
),
top AS (
    SELECT reit_owner, deficiency_tag_number AS top_tag FROM (
        SELECT reit_owner, deficiency_tag_number, count(*) AS n FROM cited
        WHERE deficiency_tag_number IS NOT NULL GROUP BY 1, 2
    ) QUALIFY row_number() OVER (PARTITION BY reit_owner ORDER BY n DESC, deficiency_tag_number) = 1
)
SELECT o.reit_owner, CAST(coalesce(f.facilities, 0) AS BIGINT) AS facilities, CAST(coalesce(p.citations, 0) AS BIGINT) AS citations,
       coalesce(coalesce(p.citations, 0) / nullif(f.facilities, 0), 0) AS citations_per_facility,
       p.severe / nullif(p.citations, 0) * 100 AS severe_share, t.top_tag
FROM owners o LEFT JOIN fac f ON o.reit_owner = f.reit_owner LEFT JOIN per p ON o.reit_owner = p.reit_owner
LEFT JOIN top t ON o.reit_owner = t.reit_owner
"""
