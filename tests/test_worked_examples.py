"""Hand-computed cases: one owner with four facilities, scalar helpers, contracts and invariants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelens.functions.formatting import currency_auto, percent
from carelens.plans import  portfolio, quality
from carelens.plans.properties import PROPERTY_COLUMNS, with_guarded_ratios

PROPS_SCHEMA = (
    "reit_owner string, cms_certification_number_ccn string, provider_name string, citytown string, state string, "
    "chain_name string, operator string, ownership_type string, overall_rating int, number_of_certified_beds int, "
    "average_number_of_residents_per_day double, occupancy_rate double"
)


def _prop(ccn, state, chain, beds, residents, rating):
    occ = None if residents is None else residents / beds * 100
    return ("OWN", ccn, f"Facility {ccn}", "Town", state, chain, chain.upper(), "For profit", rating, beds, residents, occ)


@pytest.fixture
def props(spark):
    rows = [
        _prop("000001", "CA", "Alpha", 100, 90.0, 5),
        _prop("000002", "CA", "Alpha", 50, 30.0, 3),
        _prop("000003", "TX", "Beta", 150, 120.0, 2),
        _prop("000004", "PR", "Gamma", 100, None, None),
    ]
    df = spark.createDataFrame(rows, PROPS_SCHEMA)
    assert df.columns == PROPERTY_COLUMNS
    return df


@pytest.fixture
def owners(spark):
    # OWN has the four facilities; EMPTY has patterns but no facilities.
    return spark.createDataFrame([("OWN",), ("EMPTY",)], "reit_owner string")


@pytest.fixture
def regions(spark):
    return spark.createDataFrame([("CA", "West"), ("TX", "South")], "state string, region string")


@pytest.fixture
def index(spark):
    return spark.createDataFrame([("CA", 1.15), ("TX", 0.95)], "state string, index double")


def _by_owner(df):
    return {r["reit_owner"]: r for r in df.collect()}


def test_portfolio_metrics_weights_known_values(props, owners):
    rows = _by_owner(portfolio.portfolio_metrics(props, owners))
    assert rows["OWN"]["weighted_occupancy"] == pytest.approx(80.0)
    assert rows["OWN"]["weighted_rating"] == pytest.approx(3.16667, rel=1e-5)
    assert rows["OWN"]["states"] == ["CA", "PR", "TX"]
    assert rows["EMPTY"]["total_facilities"] == 0 and rows["EMPTY"]["states"] == []


def test_guarded_occupancy_fraction(spark):
    df = spark.createDataFrame(
        [(45.0, 60), (61.5, 60), (12.0, 0), (3.0, -1), (None, 7), (None, 0), (4.0, None)],
        "average_number_of_residents_per_day double, number_of_certified_beds int",
    )
    got = [r["occupancy_fraction"] for r in with_guarded_ratios(df).collect()]
    assert got == [0.75, 1.0, 0.0, 0.0, None, 0.0, None]


def test_display_formats(spark):
    df = spark.createDataFrame([(-7.25e6, -0.125), (12.5, 0.034), (3.2e9, None), (4100.0, 0.5)], "x double, p double")
    rows = df.select(currency_auto("x").alias("c"), percent("p").alias("p"), percent("p", 1).alias("p1")).collect()
    assert [r["c"] for r in rows] == ["$-7.25M", "$12.50", "$3.20B", "$4.10K"]
    assert [r["p"] for r in rows] == ["-12.50%", "3.40%", "N/A", "50.00%"]
    assert rows[1]["p1"] == "3.4%"


def test_series_contract_accepts_and_rejects(spark):
    good = ("PNX07", "Invented index", "2019", "M11", "November", 98.25, None)
    bad = ("PNX07", "Invented index", "019", "M11", "November", 98.25, None)
    schema = "series_id string, series_name string, year string, period string, period_name string, value double, latest boolean"
    ok = quality.rule_counts(quality.audit(spark.createDataFrame([good], schema), quality.series_rules()))
    assert all(n == 0 for _, n in ok)
    ko = dict(quality.rule_counts(quality.audit(spark.createDataFrame([bad], schema), quality.series_rules())))
    assert ko["year_not_4_digits"] == 1 and sum(ko.values()) == 1


def test_facts_contract_accepts_and_rejects(spark):
    from decimal import Decimal

    row = (dt.date(2021, 3, 31), Decimal(4200), "0000000007-21-000004", 2021, "Q1", "10-Q/A")
    schema = "`end` date, val decimal(28,6), accn string, fy int, fp string, form string"
    ok = quality.rule_counts(quality.audit(spark.createDataFrame([row], schema), quality.facts_rules()))
    assert all(n == 0 for _, n in ok)
    ko = dict(quality.rule_counts(quality.audit(spark.createDataFrame([row[:5] + ("S-1",)], schema), quality.facts_rules())))
    assert ko["form_invalid"] == 1 and sum(ko.values()) == 1


def test_provider_contract_counts_repeated_numbers(spark):
    rows = [("015001", "A", "CA"), ("015001", "A", "CA"), ("15002", None, "California")]
    df = spark.createDataFrame(rows, "cms_certification_number_ccn string, provider_name string, state string")
    counts = dict(quality.rule_counts(quality.audit(df, quality.provider_rules())))
    assert counts == {"number_null_or_not_6_chars": 1, "number_repeated": 2, "name_null": 1, "state_not_2_chars": 1}


def test_pattern_matching_options(spark):
    from carelens.plans.properties import build_properties, match_facilities_to_patterns

    fac = spark.createDataFrame(
        [
            ("000001", "Alpha Care Group", dt.date(2025, 9, 1)),
            ("000002", " alpha care group ", dt.date(2025, 9, 1)),
            ("000003", "Beta (North)", dt.date(2025, 9, 1)),
            ("000004", None, dt.date(2025, 9, 1)),
            ("000001", "Gamma", dt.date(2024, 9, 1)),
        ],
        "cms_certification_number_ccn string, chain_name string, processing_date date",
    )
    for c in ("provider_name", "citytown", "state", "ownership_type"):
        fac = fac.withColumn(c, F.lit(None).cast("string"))
    for c in ("overall_rating", "number_of_certified_beds"):
        fac = fac.withColumn(c, F.lit(None).cast("int"))
    fac = fac.withColumn("average_number_of_residents_per_day", F.lit(None).cast("double"))
    got = sorted(r["cms_certification_number_ccn"] for r in match_facilities_to_patterns(fac, ["alpha care"], "x").collect())
    assert got == ["000001", "000002"]
    assert match_facilities_to_patterns(fac, [], "x").count() == 0
    patterns = spark.createDataFrame([("B", "beta (north)"), ("B", "beta (north)")], "reit_owner string, pattern string")
    assert build_properties(fac, patterns).count() == 0
    assert build_properties(fac, patterns, literal=True).select("operator").collect()[0]["operator"] == "BETA (NORTH)"


def test_fixed_scale_currency_and_thousands(spark):
    from carelens.functions.formatting import currency_scaled, thousands

    df = spark.createDataFrame([(2.5e6,), (1.5e9,), (None,), (1234567.891,)], "x double")
    rows = df.select(
        currency_scaled("x", "M").alias("m"), currency_scaled("x", "B").alias("b"), thousands("x").alias("t")
    ).collect()
    assert [r["m"] for r in rows] == ["$2.5M", "$1500.0M", "N/A", "$1.2M"]
    assert rows[1]["b"] == "$1.5B"
    assert rows[3]["t"] == "1,234,568"


def test_dataset_profile_without_period_column(spark):
    from carelens.plans.financials import dataset_profile

    row = dataset_profile(spark.createDataFrame([(1, "a"), (2, "b")], "x int, y string")).collect()[0]
    assert (row["row_count"], row["column_count"], row["min_end"], row["max_end"]) == (2, 2, None, None)
