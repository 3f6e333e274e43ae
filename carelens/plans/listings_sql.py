"""Reference SQL (DuckDB dialect) for the property-listing queries."""

_US = "(country IS NULL OR country = 'United States')"

LISTING_REGIONS_SQL = f"""
SELECT l.reit_owner, CASE WHEN upper(trim(l.state)) = 'DC' OR r.region IS NULL THEN 'Other' ELSE r.region END AS region,
       count(*) AS properties
FROM property_listings l LEFT JOIN state_regions r ON upper(trim(l.state)) = r.state
WHERE {_US}
GROUP BY 1, 2
"""

LISTING_STATE_SUMMARY_SQL = f"""
WITH c AS (
    SELECT reit_owner, upper(trim(state)) AS state, count(property_type) AS properties FROM property_listings
    WHERE {_US} GROUP BY 1, 2
)
SELECT reit_owner, CAST(rank AS INTEGER) AS rank, state, properties FROM (
    SELECT *, row_number() OVER (PARTITION BY reit_owner ORDER BY properties DESC, state) AS rank FROM c
) WHERE rank <= 10
"""

LISTING_TYPE_MIX_SQL = """
SELECT reit_owner, property_type, count(*) AS properties FROM property_listings
WHERE property_type IS NOT NULL GROUP BY 1, 2
"""

COMPARE_LISTINGS_SQL = f"""
SELECT reit_owner, count(*) AS total, count(*) FILTER (WHERE {_US}) AS us_count,
       count(*) FILTER (WHERE country = 'United Kingdom') AS uk_count,
       count(DISTINCT CASE WHEN {_US} THEN upper(trim(state)) END) AS us_states,
       count(*) FILTER (WHERE property_type IN ('Skilled Nursing Facility', 'Skilled Nursing/Transitional Care', 'SNF'))
           AS skilled_nursing,
       count(*) FILTER (WHERE property_type IN ('Assisted Living Facility', 'AL') OR contains(property_type, 'Senior Housing'))
           AS assisted_living
FROM property_listings GROUP BY reit_owner
"""

LISTING_TOTALS_SQL = """
SELECT reit_owner, count(DISTINCT upper(trim(state))) AS num_states, count(DISTINCT property_type) AS num_types,
       CAST(sum(bed_count) AS BIGINT) AS total_beds, avg(bed_count) AS avg_beds, count(bed_count) AS beds_reported
FROM property_listings GROUP BY reit_owner
"""

LISTING_STATE_TYPE_MATRIX_SQL = f"""
WITH us AS (SELECT *, upper(trim(state)) AS st FROM property_listings WHERE {_US}),
totals AS (SELECT reit_owner, st, count(*) AS state_total, CAST(sum(bed_count) AS BIGINT) AS state_beds FROM us GROUP BY 1, 2),
types AS (SELECT DISTINCT reit_owner, property_type FROM property_listings WHERE property_type IS NOT NULL),
cells AS (SELECT reit_owner, st, property_type, count(*) AS n FROM us WHERE property_type IS NOT NULL GROUP BY 1, 2, 3)
SELECT t.reit_owner, t.st AS state, y.property_type, CAST(coalesce(c.n, 0) AS BIGINT) AS properties, t.state_total, t.state_beds
FROM totals t JOIN types y ON t.reit_owner = y.reit_owner
LEFT JOIN cells c ON c.reit_owner = t.reit_owner AND c.st = t.st AND c.property_type = y.property_type
"""
