"""Facility analyses against their reference SQL, on the small table set and on the odd one."""

from __future__ import annotations

import os

import pytest

from carelens.jobs import geography, occupancy, portfolio, properties, tenants
from carelens.plans import geography_sql, occupancy_sql, portfolio_sql, properties_sql, tenants_sql
from tests.oracle import assert_matches_sql

CASES = [
    (properties.match_facilities, properties_sql.MATCH_FACILITIES_SQL),
    (properties.with_occupancy_rate, properties_sql.WITH_OCCUPANCY_RATE_SQL),
    (properties.with_guarded_ratios, properties_sql.WITH_GUARDED_RATIOS_SQL),
    (properties.owner_operator_links, properties_sql.OWNER_OPERATOR_LINKS_SQL),
    (tenants.operator_profiles, tenants_sql.OPERATOR_PROFILES_SQL),
    (tenants.tenant_concentration, tenants_sql.TENANT_CONCENTRATION_SQL),
    (tenants.operator_quality, tenants_sql.OPERATOR_QUALITY_SQL),
    (tenants.credit_risks, tenants_sql.CREDIT_RISKS_SQL),
    (tenants.compare_tenant_mix, tenants_sql.COMPARE_TENANT_MIX_SQL),
    (tenants.operator_overlap, tenants_sql.OPERATOR_OVERLAP_SQL),
    (tenants.operator_facility_mix, tenants_sql.OPERATOR_FACILITY_MIX_SQL),
    (occupancy.occupancy_by_operator, tenants_sql.OCCUPANCY_BY_OPERATOR_SQL),
    (portfolio.portfolio_metrics, portfolio_sql.PORTFOLIO_METRICS_SQL),
    (portfolio.portfolio_distributions, portfolio_sql.PORTFOLIO_DISTRIBUTIONS_SQL),
    (portfolio.compare_portfolios, portfolio_sql.COMPARE_PORTFOLIOS_SQL),
    (portfolio.state_overlap, portfolio_sql.STATE_OVERLAP_SQL),
    (portfolio.owner_quality_profile, portfolio_sql.OWNER_QUALITY_PROFILE_SQL),
    (occupancy.portfolio_occupancy, occupancy_sql.PORTFOLIO_OCCUPANCY_SQL),
    (occupancy.occupancy_by_state, occupancy_sql.OCCUPANCY_BY_STATE_SQL),
    (occupancy.occupancy_histogram, occupancy_sql.OCCUPANCY_HISTOGRAM_SQL),
    (occupancy.compare_occupancy, occupancy_sql.COMPARE_OCCUPANCY_SQL),
    (occupancy.occupancy_by_rating, occupancy_sql.OCCUPANCY_BY_RATING_SQL),
    (occupancy.underperforming_facilities, occupancy_sql.UNDERPERFORMING_FACILITIES_SQL),
    (occupancy.revenue_impact, occupancy_sql.REVENUE_IMPACT_SQL),
    (occupancy.state_occupancy_matrix, occupancy_sql.STATE_OCCUPANCY_MATRIX_SQL),
    (geography.state_concentration, geography_sql.STATE_CONCENTRATION_SQL),
    (geography.regional_distribution, geography_sql.REGIONAL_DISTRIBUTION_SQL),
    (geography.compare_footprints, geography_sql.COMPARE_FOOTPRINTS_SQL),
    (geography.market_attractiveness, geography_sql.MARKET_ATTRACTIVENESS_SQL),
    (geography.market_opportunities, geography_sql.MARKET_OPPORTUNITIES_SQL),
    (geography.geographic_risk, geography_sql.GEOGRAPHIC_RISK_SQL),
]


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[1]], ids=[c[0].__name__ for c in CASES if c[1]])
@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, table_set, job, sql):
    tables_dir = os.path.join(data_root, table_set)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_build_properties_written_and_matches(spark, sf_small, out_dir):
    df = properties.build_properties(spark, sf_small, output_dir=out_dir)
    assert_matches_sql(df, properties_sql.BUILD_PROPERTIES_SQL, sf_small)


def test_tenant_report_for_owners(spark, sf_small, out_dir):
    df = tenants.tenant_report_for_owners(spark, sf_small, output_dir=out_dir)
    assert_matches_sql(df, tenants_sql.TENANT_REPORT_FOR_OWNERS_SQL, sf_small)
    assert os.path.isdir(os.path.join(out_dir, "properties"))
    assert os.path.isdir(os.path.join(out_dir, "reports/tenant/tenant_concentration"))
