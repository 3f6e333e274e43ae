"""Reference SQL (DuckDB dialect) for the properties table and record-level facility queries.

Each constant is a complete query over the landed tables registered as views
under their own names. ``PROPERTIES_CTE`` opens a ``WITH`` clause that
defines ``current_facilities``, ``owners``, ``chain_map`` and ``properties``;
the analyses' reference queries continue it with further CTEs.
"""

PROPERTIES_CTE = """
WITH current_facilities AS (
    SELECT * FROM facilities
    QUALIFY row_number() OVER (PARTITION BY cms_certification_number_ccn ORDER BY processing_date DESC) = 1
),
owners AS (
    SELECT DISTINCT reit_owner FROM owner_patterns WHERE reit_owner IS NOT NULL
),
chain_map AS (
    SELECT DISTINCT p.reit_owner, c.chain_name
    FROM (SELECT DISTINCT chain_name FROM facilities WHERE chain_name IS NOT NULL) c
    JOIN (SELECT DISTINCT reit_owner, upper(pattern) AS regex FROM owner_patterns
          WHERE reit_owner IS NOT NULL AND pattern IS NOT NULL) p
      ON regexp_matches(upper(c.chain_name), p.regex)
),
properties AS (
    SELECT m.reit_owner, f.cms_certification_number_ccn, f.provider_name, f.citytown,
           upper(trim(f.state)) AS state, f.chain_name, upper(trim(f.chain_name)) AS operator,
           f.ownership_type, f.overall_rating, f.number_of_certified_beds,
           f.average_number_of_residents_per_day,
           CASE WHEN f.number_of_certified_beds = 0 THEN NULL
                ELSE f.average_number_of_residents_per_day / f.number_of_certified_beds * 100 END AS occupancy_rate
    FROM current_facilities f JOIN chain_map m ON f.chain_name = m.chain_name
)
"""

BUILD_PROPERTIES_SQL = PROPERTIES_CTE + """
SELECT reit_owner, cms_certification_number_ccn, provider_name, citytown, state, chain_name, operator,
       ownership_type, overall_rating, number_of_certified_beds, average_number_of_residents_per_day, occupancy_rate
FROM properties
"""

MATCH_FACILITIES_SQL = PROPERTIES_CTE + """
SELECT reit_owner, cms_certification_number_ccn, chain_name
FROM properties
WHERE reit_owner = (SELECT min(reit_owner) FROM owner_patterns)
"""

WITH_OCCUPANCY_RATE_SQL = """
SELECT *,
       CASE WHEN number_of_certified_beds = 0 THEN NULL
            ELSE average_number_of_residents_per_day / number_of_certified_beds * 100 END AS occupancy_rate
FROM facilities
"""

WITH_GUARDED_RATIOS_SQL = """
SELECT cms_certification_number_ccn, processing_date,
       CASE WHEN number_of_certified_beds <= 0 THEN 0.0
            WHEN average_number_of_residents_per_day IS NULL OR number_of_certified_beds IS NULL THEN NULL
            ELSE least(average_number_of_residents_per_day / number_of_certified_beds, 1.0) END AS occupancy_fraction
FROM facilities
"""

OWNER_OPERATOR_LINKS_SQL = """
WITH current_facilities AS (
    SELECT * FROM facilities
    QUALIFY row_number() OVER (PARTITION BY cms_certification_number_ccn ORDER BY processing_date DESC) = 1
),
chains AS (
    SELECT chain_name, count(*) AS facilities FROM current_facilities WHERE chain_name IS NOT NULL GROUP BY chain_name
),
patterns AS (
    SELECT DISTINCT reit_owner, pattern FROM owner_patterns
    WHERE reit_owner IS NOT NULL AND pattern IS NOT NULL
),
hits AS (
    SELECT p.reit_owner, p.pattern, c.chain_name, c.facilities
    FROM patterns p JOIN chains c ON regexp_matches(upper(c.chain_name), upper(p.pattern))
)
SELECT p.reit_owner, p.pattern, h.chain_name, CAST(coalesce(h.facilities, 0) AS BIGINT) AS facilities
FROM patterns p LEFT JOIN hits h ON p.reit_owner = h.reit_owner AND p.pattern = h.pattern
"""
