"""Statement, series, summary, listing, deficiency and gate queries against their reference SQL."""

from __future__ import annotations

import os

import pytest

from carelens.jobs import deficiencies, ingest, listings, series, statements, summaries
from carelens.plans import deficiencies_sql, indicators, listings_sql, quality_sql, series_sql, statements_sql, summaries_sql
from tests.oracle import assert_matches_sql

CASES = [
    (statements.normalize_statements, statements_sql.NORMALIZE_STATEMENTS_SQL),
    (statements.statement_overview, statements_sql.STATEMENT_OVERVIEW_SQL),
    (statements.statement_trend, statements_sql.STATEMENT_TREND_SQL),
    (statements.statement_latest, statements_sql.STATEMENT_LATEST_SQL),
    (statements.operating_series, statements_sql.OPERATING_SERIES_SQL),
    (series.series_latest, series_sql.SERIES_LATEST_SQL),
    (series.series_trend, series_sql.SERIES_TREND_SQL),
    (series.latest_by_payer, series_sql.LATEST_BY_PAYER_SQL),
    (series.series_catalog_lookup, series_sql.SERIES_CATALOG_LOOKUP_SQL),
    (series.series_year_over_year, series_sql.SERIES_YEAR_OVER_YEAR_SQL),
    (series.revenue_leading_indicators, indicators.REVENUE_LEADING_INDICATORS_SQL),
    (summaries.facility_totals, summaries_sql.FACILITY_TOTALS_SQL),
    (summaries.rating_distribution, summaries_sql.RATING_DISTRIBUTION_SQL),
    (summaries.top_states, summaries_sql.TOP_STATES_SQL),
    (summaries.ownership_distribution, summaries_sql.OWNERSHIP_DISTRIBUTION_SQL),
    (summaries.facility_listing, summaries_sql.FACILITY_LISTING_SQL),
    (summaries.properties_snapshot_change, summaries_sql.PROPERTIES_SNAPSHOT_CHANGE_SQL),
    (summaries.cms_providers, summaries_sql.CMS_PROVIDERS_SQL),
    (listings.listing_regions, listings_sql.LISTING_REGIONS_SQL),
    (listings.listing_state_summary, listings_sql.LISTING_STATE_SUMMARY_SQL),
    (listings.listing_type_mix, listings_sql.LISTING_TYPE_MIX_SQL),
    (listings.compare_listings, listings_sql.COMPARE_LISTINGS_SQL),
    (listings.listing_totals, listings_sql.LISTING_TOTALS_SQL),
    (listings.listing_state_type_matrix, listings_sql.LISTING_STATE_TYPE_MATRIX_SQL),
    (deficiencies.deficiency_tag_counts, deficiencies_sql.DEFICIENCY_TAG_COUNTS_SQL),
    (deficiencies.deficiency_declared_count, deficiencies_sql.DEFICIENCY_DECLARED_COUNT_SQL),
    (deficiencies.owner_deficiency_profile, deficiencies_sql.OWNER_DEFICIENCY_PROFILE_SQL),
    (ingest.audit_report, quality_sql.AUDIT_REPORT_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, table_set, job, query):
    tables_dir = os.path.join(data_root, table_set)
    assert_matches_sql(job(spark, tables_dir), query, tables_dir)


@pytest.mark.parametrize(
    "job,query",
    [
        (deficiencies.ingest_deficiencies, deficiencies_sql.INGEST_DEFICIENCIES_SQL),
        (ingest.ingest_providers, quality_sql.INGEST_PROVIDERS_SQL),
        (ingest.ingest_series, quality_sql.INGEST_SERIES_SQL),
        (ingest.ingest_facts, quality_sql.INGEST_FACTS_SQL),
    ],
    ids=["ingest_deficiencies", "ingest_providers", "ingest_series", "ingest_facts"],
)
def test_writing_jobs_match_reference_sql(spark, sf_small, out_dir, job, query):
    assert_matches_sql(job(spark, sf_small, output_dir=out_dir), query, sf_small)


def test_approx_operators_within_five_percent(spark, sf_small):
    import duckdb

    exact = dict(
        duckdb.sql(
            f"""
            WITH c AS (SELECT * FROM '{sf_small}/facilities.parquet'
                       QUALIFY row_number() OVER (PARTITION BY cms_certification_number_ccn ORDER BY processing_date DESC) = 1)
            SELECT upper(trim(state)), count(DISTINCT upper(trim(chain_name))) FROM c WHERE state IS NOT NULL GROUP BY 1
            """
        ).fetchall()
    )
    got = {r["state"]: r["approx_operators"] for r in summaries.approx_operators_by_state(spark, sf_small).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n, (state, got[state], n)
