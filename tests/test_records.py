"""Snapshot histories, operators' records, filing coverage and disclosed property lists."""

from __future__ import annotations

import csv
import os
import re

import pytest
from carelens.jobs import records
from carelens.operators.snapshots import CCN
from carelens.plans import filings, histories_sql, operator_records, operator_records_sql
from tests.oracle import assert_matches_sql

CASES = [
    (records.facility_operator_history, histories_sql.FACILITY_OPERATOR_HISTORY_SQL),
    (records.citations_by_operator_at_time, histories_sql.CITATIONS_BY_OPERATOR_AT_TIME_SQL),
    (records.owner_occupancy_trend, histories_sql.OWNER_OCCUPANCY_TREND_SQL),
    (records.operator_deficiency_rates, operator_records_sql.OPERATOR_DEFICIENCY_RATES_SQL),
    (records.operator_measure_benchmark, operator_records_sql.OPERATOR_MEASURE_BENCHMARK_SQL),
    (records.filing_facts_coverage, filings.FILING_FACTS_COVERAGE_SQL),
    (records.sec_submissions, filings.COMPANY_FILINGS_SQL),
    (records.cms_quality_measures, operator_records_sql.QUALITY_MEASURES_SQL),
    (records.validate_quality_measures, operator_records_sql.VALIDATE_QUALITY_MEASURES_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, table_set, job, query):
    tables_dir = os.path.join(data_root, table_set)
    assert_matches_sql(job(spark, tables_dir), query, tables_dir)


def test_operators_rank_by_citations_per_facility(spark):
    # Made-up operators: one provider is held by two owners, and one operator has no citations.
    properties = spark.createDataFrame(
        [("A", "1", "OAK"), ("B", "1", "OAK"), ("A", "2", "OAK"), ("A", "3", "ELM"), ("A", "4", "ASH")], f"reit_owner string, {CCN} string, operator string"
    )
    citations = spark.createDataFrame([("1", "G"), ("1", None), ("3", "B"), ("9", "L")], f"{CCN} string, scope_severity_code string")
    found = operator_records.operator_deficiency_rates(properties, citations).orderBy("operator").collect()
    assert [tuple(row) for row in found] == [("ASH", 1, 0, 0.0, None, 3), ("ELM", 1, 1, 1.0, 0.0, 1), ("OAK", 2, 2, 1.0, 50.0, 1)]
