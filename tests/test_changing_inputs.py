"""New data in a running session, several writers at once, odd page bodies and property lists, on invented rows."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from carelens.jobs import tenants
from carelens.jobs.reports import export_reports
from carelens.sources.pages import page_schema, parse_pages
from carelens.sources.tables import TableSet
from carelens.sources.versioned import latest_path, log_version, versions, write_version


def _copy_tables(spark, source: str, target: str) -> None:
    for name in os.listdir(source):
        os.symlink(os.path.join(source, name), os.path.join(target, name))


def _replace_patterns(spark, folder: str, rows: list[tuple[str, str]]) -> None:
    path = os.path.join(folder, "owner_patterns.parquet")
    os.unlink(path)
    made = os.path.join(folder, f"_patterns_{len(os.listdir(folder))}")
    spark.createDataFrame(rows, "reit_owner string, pattern string").write.parquet(made)
    os.symlink(made, path)


def test_results_follow_replaced_patterns(spark, sf_tiny, tmp_path):
    _copy_tables(spark, sf_tiny, str(tmp_path))
    before = tenants.operator_profiles(spark, str(tmp_path)).count()
    chain = TableSet(spark, sf_tiny).facilities.where("chain_name IS NOT NULL").agg(F.min(F.trim("chain_name"))).first()[0]
    _replace_patterns(spark, str(tmp_path), [("ONLY", "^ *\\Q" + chain + "\\E *$")])
    after = tenants.operator_profiles(spark, str(tmp_path)).collect()
    assert before > 1 and {r["reit_owner"] for r in after} == {"ONLY"} and len(after) == 1


def test_every_entry_of_parallel_writers_is_logged(spark, tmp_path):
    root = str(tmp_path)
    assert latest_path(spark, root, "t0") is None

    def publish(writer: int) -> None:
        for number in range(3):
            log_version(spark, root, f"t{writer}", f"v{number}", f"{root}/{writer}/{number}", "parquet", "published")

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(publish, range(6)))
    assert versions(spark, root).count() == 18
    assert latest_path(spark, root, "t5") == f"{root}/5/2"


def test_body_is_one_json_value(spark):
    good = '{"count": 1, "offset": 0, "results": [{"a": "x"}]}'
    bodies = {
        1: good,
        2: good + "<html>error</html>",
        3: good[:-9],
        4: '{"count": 7, "count": 1, "offset": 0, "results": [{"a": "y", "a": "x"}]}',
        5: good + "," + good,
        6: "",
        7: None,
        8: f" {good}\n",
    }
    rows = [(i, "d", i, dt.datetime(2025, 1, 1), body) for i, body in bodies.items()]
    pages = spark.createDataFrame(rows, "page_id long, dataset_id string, page_offset long, fetched_at timestamp, body string")
    found = {r.page_id: r for r in parse_pages(pages, page_schema(["a"])).collect()}
    assert {i for i, r in found.items() if r.valid} == {1, 4, 8}
    assert all(found[i].page.results[0].a == "x" and found[i].page["count"] == 1 for i in (1, 4, 8))
    assert all(r.page is None for r in found.values() if not r.valid)


def test_reports_of_an_owner_without_facilities(spark, sf_tiny, tmp_path):
    _copy_tables(spark, sf_tiny, str(tmp_path))
    _replace_patterns(spark, str(tmp_path), [("NONE", "no such operator")])
    out = str(tmp_path / "out")
    written = {r.report: r.rows_written for r in export_reports(spark, str(tmp_path), output_dir=out).collect()}
    assert written["portfolio_occupancy"] == 1 and "credit_risks" not in written
    path = latest_path(spark, out, "reports/occupancy/compare_occupancy")
    assert [r.reit_owner for r in spark.read.option("header", True).csv(path).collect()] == ["NONE"]


def test_written_version_is_the_latest(spark, tmp_path):
    first, second = (write_version(spark.range(n), str(tmp_path), "numbers") for n in (2, 3))
    assert first != second and latest_path(spark, str(tmp_path), "numbers") == second
