"""Takeovers, owners tied by tenants, projections, values per bed, and the table kept up to date by snapshots."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.jobs import financials, properties, records, tenants
from carelens.operators.snapshots import CCN
from carelens.plans import contagion, projections, property_changes, takeovers
from carelens.plans.histories import BEDS, RESIDENTS
from carelens.sources.versioned import versions
from tests.oracle import assert_matches_sql

CASES = [
    (records.operator_takeover_effect, takeovers.OPERATOR_TAKEOVER_EFFECT_SQL),
    (tenants.owner_contagion, contagion.OWNER_CONTAGION_SQL),
    (financials.scenario_projection, projections.SCENARIO_PROJECTION_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[case[0].__name__ for case in CASES])
@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, table_set, job, query):
    tables_dir = os.path.join(data_root, table_set)
    assert_matches_sql(job(spark, tables_dir), query, tables_dir)


def snapshot_rows(spark, rows):
    schema = f"{CCN} string, snapshot_date string, chain_name string, {BEDS} int, {RESIDENTS} double"
    return spark.createDataFrame(rows, schema).withColumn("snapshot_date", F.col("snapshot_date").cast("date"))


def test_takeovers_are_compared_with_facilities_that_kept_their_operator(spark):
    # Made-up facilities: 1 changes hands and fills up by 20, 2 has no known beds, 3 to 5 never change.
    months = ["2025-01-01", "2025-02-01", "2025-03-01"]
    rows = [("1", months[0], "Oak", 100, 50.0), ("1", months[1], "Elm", 100, 60.0), ("1", months[2], "elm ", 100, 70.0)]
    rows += [("2", months[0], "Oak", 0, 5.0), ("2", months[2], "Elm", 10, 5.0), ("6", months[0], "Elm", 10, 5.0), ("6", months[2], None, 10, 9.0)]
    rows += [("3", months[0], "Ash", 10, 5.0), ("3", months[2], "Ash", 10, 6.0)]
    rows += [("4", months[0], None, 10, 5.0), ("4", months[1], None, 10, 9.0), ("4", months[2], "", 10, 5.0)]
    rows += [("5", months[0], "Ash", 10, 5.0), ("5", months[2], "Ash", 10, None)]
    found = takeovers.operator_takeover_effect(snapshot_rows(spark, rows + rows[:4]))
    assert [tuple(row) for row in found.collect()] == [("ELM", 2, 1, pytest.approx(20), pytest.approx(5), pytest.approx(15))]


def test_total_links_solve_the_equations_for_all_owners(spark):
    """A ring of owners, each sharing one operator with the next, and one owner apart, against a matrix solution."""
    held = [(f"R{i}", f"OP{j % 6}", 10 + 7 * i) for i in range(6) for j in (i, i + 1)] + [("ALONE", "OWN", 5), ("EMPTY", "OP1", 0)]
    table = spark.createDataFrame(held, f"reit_owner string, operator string, {BEDS} int")
    for name, kind in (("occupancy_rate", "double"), ("overall_rating", "int"), ("state", "string")):
        table = table.withColumn(name, F.lit(None).cast(kind))
    for passed_on in (0.1, 0.85):
        found = {(row[0], row[1]): row[2:] for row in contagion.owner_contagion(table, passed_on).collect()}
        owners = sorted({owner for owner, _, beds in held if beds})
        beds = np.zeros((len(owners), 7))
        for owner, operator, count in held:
            if count:
                beds[owners.index(owner), 6 if operator == "OWN" else int(operator[2:])] = count
        direct = beds / beds.sum(1, keepdims=True) @ (beds / beds.sum(0)).T
        total = (1 - passed_on) * np.linalg.inv(np.eye(len(owners)) - passed_on * direct)
        wanted = {(a, b): (direct[i, j], total[i, j]) for i, a in enumerate(owners) for j, b in enumerate(owners) if total[i, j] > 0}
        assert found.keys() == wanted.keys()
        assert all(found[pair] == pytest.approx(wanted[pair], abs=1e-9) for pair in wanted)


def test_projection_without_growth_has_no_rows(spark, sf_tiny):
    facts, series = (spark.read.parquet(f"{sf_tiny}/{name}.parquet") for name in ("facts", "econ_series"))
    assert projections.scenario_projection(series, facts).count() > 0
    assert projections.scenario_projection(series.where("NOT series_name LIKE '%Earnings%'"), facts).isEmpty()


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_refreshed_table_counts_match_reference_sql(spark, data_root, out_dir, table_set):
    tables_dir = os.path.join(data_root, table_set)
    assert_matches_sql(properties.refresh_properties(spark, tables_dir, out_dir), property_changes.REFRESH_PROPERTIES_SQL, tables_dir)


def test_refresh_resumes_and_applies_corrected_snapshots_anew(spark, tmp_path):
    """Made-up months: a facility joins, leaves and returns; one changes beds; a null stays a null."""
    months = ["2025-01-01", "2025-02-01", "2025-03-01"]
    rows = [("1", months[0], "Oak", 10, None), ("1", months[1], "oak ", 10, None), ("1", months[2], "Oak", 12, 5.0)]
    rows += [("2", months[0], "Oak", 5, 4.0), ("2", months[2], "Oak", 5, 4.0), ("3", months[1], "Elm", 5, 4.0), ("3", months[2], "Oak Elm", 5, 4.0)]
    owners = [("A", "oak"), ("A", "OAK"), ("B", "elm"), ("C", "none")]

    def landed(name, rows):
        snapshot_rows(spark, rows).write.parquet(f"{tmp_path}/{name}/facility_snapshots.parquet")
        spark.createDataFrame(owners, "reit_owner string, pattern string").write.parquet(f"{tmp_path}/{name}/owner_patterns.parquet")
        return f"{tmp_path}/{name}"

    def refreshed(tables_dir):
        report = properties.refresh_properties(spark, tables_dir, f"{tmp_path}/out")
        return {(str(row[0])[5:7], row[1]): tuple(row[2:]) for row in report.collect()}

    def applied():
        return versions(spark, f"{tmp_path}/out", "owner_facility_changes")

    first = refreshed(landed("first", [row for row in rows if row[1] != months[2]]))
    assert first == {("01", "A"): (2, 0, 0, 0), ("01", "B"): (0, 0, 0, 0), ("01", "C"): (0, 0, 0, 0),
                     ("02", "A"): (0, 1, 0, 1), ("02", "B"): (1, 0, 0, 0), ("02", "C"): (0, 0, 0, 0)}
    assert applied().count() == 2
    everything = landed("all", rows)
    wanted = first | {("03", "A"): (2, 0, 1, 0), ("03", "B"): (0, 0, 1, 0), ("03", "C"): (0, 0, 0, 0)}
    assert refreshed(everything) == wanted and applied().count() == 3
    assert refreshed(everything) == wanted and applied().count() == 3

    paths = [row.path for row in applied().collect()]
    table = property_changes.table_after(spark.read.schema(property_changes.CHANGES_SCHEMA).parquet(*paths)).drop("occupancy_rate")
    last = snapshot_rows(spark, [row for row in rows if row[1] == months[2]])
    built = property_changes.owned_facilities(last, spark.createDataFrame(owners, "reit_owner string, pattern string"))
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, built.collect()))

    corrected = [("2", months[1], "Oak", 5, 4.0), *rows]
    assert refreshed(landed("corrected", corrected))["02", "A"] == (0, 0, 0, 2) and applied().count() == 5
