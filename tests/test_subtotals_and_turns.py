"""The occupancy cube, quantiles from stored sketches, and turning points of series."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from carelens.jobs import occupancy, records, series
from carelens.plans.occupancy_cube import OCCUPANCY_CUBE_SQL
from carelens.plans.turning_points import series_turning_points
from tests.oracle import assert_matches_sql, duck


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_cube_matches_reference_sql(spark, data_root, table_set):
    tables_dir = os.path.join(data_root, table_set)
    assert_matches_sql(occupancy.occupancy_cube(spark, tables_dir), OCCUPANCY_CUBE_SQL, tables_dir)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_quantiles_are_within_one_point_of_rank(spark, data_root, out_dir, table_set):
    tables_dir = os.path.join(data_root, table_set)
    exact = """
        WITH s AS (SELECT DISTINCT * FROM facility_snapshots)
        SELECT DISTINCT p.reit_owner, s.snapshot_date, s.cms_certification_number_ccn,
               s.average_number_of_residents_per_day / s.number_of_certified_beds * 100
        FROM s JOIN owner_patterns p ON regexp_matches(upper(s.chain_name), upper(p.pattern))
        WHERE s.number_of_certified_beds > 0 AND s.average_number_of_residents_per_day IS NOT NULL
    """
    values: dict[tuple, list[float]] = {}
    for owner, date, _, occupancy_rate in duck(tables_dir).sql(exact).fetchall():
        for key in ((owner, date), (owner, None)):
            values.setdefault(key, []).append(occupancy_rate)
    found = {(row.reit_owner, row.snapshot_date): row for row in records.owner_occupancy_quantiles(spark, tables_dir, out_dir).collect()}
    assert found.keys() == values.keys()
    for key, row in found.items():
        known = values[key]
        assert row.records == len(known) and row[3:] == tuple(sorted(row[3:]))
        for percent, value in zip((10, 25, 50, 75, 90), row[3:]):
            assert sum(one <= value for one in known) >= (percent - 1) / 100 * len(known)
            assert sum(one >= value for one in known) >= (99 - percent) / 100 * len(known)


def turns(growth: list[float], points: float) -> list[tuple[int, str, int]]:
    """(turned at, kind, confirmed at), by looking back over all months since the last turn each time."""
    found: list[tuple[int, str, int]] = []
    for now, value in enumerate(growth):
        since = found[-1][0] + 1 if found else 0
        past = range(since, now)
        high = max(past, key=lambda i: (growth[i], -i), default=None)
        low = min(past, key=lambda i: (growth[i], i), default=None)
        last = found[-1][1] if found else None
        if high is not None and last != "peak" and growth[high] - value >= points:
            found.append((high, "peak", now))
        elif low is not None and last != "trough" and value - growth[low] >= points:
            found.append((low, "trough", now))
    return found


def test_turning_points_of_made_up_series(spark):
    """Random walks with ties, planted gaps and repeated rows, and a flat series that never turns."""
    rng, rows, wanted = random.Random(4), [], set()
    for name in ("PNXA", "PNXB", "PNXC", "FLAT"):
        values = {(2010, month): 100.0 for month in range(1, 13)}
        for year in range(2011, 2019):
            for month in range(1, 13):
                step = 0 if name == "FLAT" else rng.choice([-3, -1, 0, 0, 1, 3])
                if name != "PNXC" or rng.random() > 0.1:
                    values[year, month] = values.get((year - 1, month), 100.0) * (1 + step / 100)
        months = sorted(key for key in values if (key[0] - 1, key[1]) in values)
        growth = [(values[y, m] / values[y - 1, m] - 1) * 100 for y, m in months]
        wanted |= {(name, months[at], kind, months[seen]) for at, kind, seen in turns(growth, 1.5)}
        rows += [(name, str(y), f"M{m:02d}", value) for (y, m), value in values.items()] + [(name, "2011", "M13", 1.0), (name, "12", "M01", 9.0)]
    table = spark.createDataFrame(rows + rows[:50], "series_id string, year string, period string, value double")
    found = series_turning_points(table, 1.5).collect()
    day = "{0.year} {0.month}".format
    assert {(r.series_id, day(r.turned_on), r.kind, day(r.confirmed_on)) for r in found} == {
        (name, "%d %d" % at, kind, "%d %d" % seen) for name, at, kind, seen in wanted
    }
    assert len(found) == len(wanted) > 20 and "FLAT" not in {r.series_id for r in found}


def test_later_months_never_change_confirmed_turns(spark, sf_small):
    whole = {tuple(row) for row in series.series_turning_points(spark, sf_small).collect()}
    table = spark.read.parquet(os.path.join(sf_small, "econ_series.parquet"))
    early = {tuple(row) for row in series_turning_points(table.where(F.col("year") < "2018")).collect()}
    assert early and early <= whole
