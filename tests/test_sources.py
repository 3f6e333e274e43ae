"""Table readers and writers, and versioned outputs."""

from __future__ import annotations

import pytest

from carelens import schemas
from carelens.sources.tables import TableSet, read_table, write_table
from carelens.sources.versioned import latest_path, read_latest, versions, write_version


def test_parquet_and_csv_round_trip_keep_leading_zeros(spark, tmp_path):
    df = spark.createDataFrame(
        [("015001", "Home A", 5), ("000002", None, None)], "cms_certification_number_ccn string, provider_name string, r int"
    )
    for suffix in ("parquet", "csv"):
        path = write_table(df, str(tmp_path / f"t.{suffix}"))
        back = read_table(spark, path, schema=df.schema)
        assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_unknown_format_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError):
        read_table(spark, str(tmp_path / "t.xlsx"))
    with pytest.raises(ValueError):
        write_table(spark.range(1), str(tmp_path / "t.json"))


def test_table_set_applies_declared_schema(spark, sf_tiny):
    facilities = TableSet(spark, sf_tiny).facilities
    assert facilities.schema == schemas.FACILITIES
    assert dict(facilities.dtypes)["cms_certification_number_ccn"] == "string"


def test_versions_name_the_newest_write_and_keep_older_ones(spark, tmp_path):
    root = str(tmp_path / "out")
    first = write_version(spark.createDataFrame([(1,)], "x int"), root, "t")
    second = write_version(spark.createDataFrame([(2,)], "x int"), root, "t")
    assert first != second
    assert latest_path(spark, root, "t") == second
    assert [r["x"] for r in read_latest(spark, root, "t").collect()] == [2]
    assert versions(spark, root, "t").count() == 2
    assert latest_path(spark, root, "missing") is None


def test_unlogged_version_is_invisible(spark, tmp_path):
    root = str(tmp_path / "out")
    write_version(spark.createDataFrame([(1,)], "x int"), root, "t")
    hidden = write_version(spark.createDataFrame([(9,)], "x int"), root, "t", log=False)
    assert latest_path(spark, root, "t") != hidden
