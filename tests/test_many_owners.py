"""Work on facilities that many owners share: it must not be repeated for each of them."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from carelens.operators.snapshots import CCN
from carelens.plans import contagion, occupancy_cube, occupancy_quantiles, properties, property_changes, takeovers
from carelens.sources.tables import TableSet


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshots_are_compared_per_provider(spark, sf_tiny):
    t = TableSet(spark, sf_tiny)
    changes = property_changes.snapshot_changes(t.facility_snapshots, t.facility_snapshots, t.owner_patterns, F.current_date())
    assert not re.search(rf"hashpartitioning\(reit_owner#\d+, {CCN}", _plan(changes))


def test_takeovers_move_each_snapshot_row_once(spark, sf_tiny):
    plan = _plan(takeovers.operator_takeover_effect(TableSet(spark, sf_tiny).facility_snapshots))
    assert not re.search(rf"hashpartitioning\({CCN}#\d+, snapshot_date", plan)


def test_properties_are_the_same_in_any_number_of_parts(spark, sf_tiny):
    t = TableSet(spark, sf_tiny)
    whole = properties.build_properties(t.facilities, t.owner_patterns)
    parts = properties.build_properties(t.facilities, t.owner_patterns, parts=7)
    assert parts.rdd.getNumPartitions() == 7
    assert sorted(map(str, parts.collect())) == sorted(map(str, whole.collect()))
    assert properties.owned_rows(t.facilities, t.owner_patterns) >= whole.count()


def test_links_reach_across_blocks_of_owners(spark):
    """Made-up owners in a ring of shared operators, more than one block holds; each owner's links add up to 1."""
    held = [(f"R{i}", f"OP{j}", 10 + i) for i in range(600) for j in (i, (i + 1) % 600)]
    table = spark.createDataFrame(held, "reit_owner string, operator string, number_of_certified_beds int")
    links = contagion.owner_contagion(table).groupBy("reit_owner").agg(F.sum("direct_link"), F.sum("total_link"), F.count_if(F.col("total_link") > 0))
    rows = [tuple(row[1:]) for row in links.collect()]
    assert len(rows) == 600 and all(row[:2] == pytest.approx((1, 1)) and row[2] > 400 for row in rows)
