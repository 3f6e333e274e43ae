"""Write-audit-publish behaviour, job sequencing, report export and plan shape."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from carelens.jobs import ingest, properties, reports, tenants
from carelens.plans import quality
from carelens.plans.publish import write_audit_publish
from carelens.sources.tables import TableSet
from carelens.sources.versioned import latest_path, versions


def test_failed_audit_keeps_latest_and_staging(spark, out_dir):
    good = spark.createDataFrame([("015001", "A", "CA")], "cms_certification_number_ccn string, provider_name string, state string")
    first = write_audit_publish(good, quality.provider_rules(), "providers", out_dir)
    assert first.passed and latest_path(spark, out_dir, "published/providers") == first.published_path
    bad = spark.createDataFrame([("15001", None, "CA")], good.schema)
    second = write_audit_publish(bad, quality.provider_rules(), "providers", out_dir)
    assert not second.passed and second.published_path is None
    assert second.failed_rules == 2
    assert os.path.isdir(second.staged_path)
    assert latest_path(spark, out_dir, "published/providers") == first.published_path


def test_ingest_all_sources_stops_at_first_failed_gate(spark, sf_small, out_dir):
    rows = ingest.ingest_all_sources(spark, sf_small, output_dir=out_dir).orderBy("run_order").collect()
    statuses = [r["status"] for r in rows]
    assert [r["source"] for r in rows] == ["providers", "price_series", "employment_series", "facts"]
    if "failed" in statuses:
        first_fail = statuses.index("failed")
        assert all(s == "not_run" for s in statuses[first_fail + 1 :])
        assert all(r["failed_rules"] is None for r in rows[first_fail + 1 :])
        assert rows[first_fail]["failed_rules"] > 0


def test_restart_ingest_names_newest_passing_versions(spark, sf_small, out_dir):
    tickers = [r["ticker"] for r in TableSet(spark, sf_small).companies.collect()]
    ingest.run_facts(spark, sf_small, out_dir, tickers)
    before = versions(spark, out_dir, "published/facts").count()
    report = {r["source"]: r for r in ingest.restart_ingest(spark, sf_small, output_dir=out_dir).collect()}
    assert set(report) == set(ingest.SOURCES)
    for source, row in report.items():
        assert row["latest_path"] == latest_path(spark, out_dir, f"published/{source}")
        assert row["versions"] == versions(spark, out_dir, f"published/{source}").count()
    assert versions(spark, out_dir, "published/facts").count() >= before


def test_export_reports_writes_each_report(spark, sf_small, out_dir):
    rows = reports.export_reports(spark, sf_small, output_dir=out_dir).collect()
    written = {(r["bundle"], r["report"]) for r in rows}
    assert ("tenant", "tenant_concentration") in written
    assert ("financial", "financial_scorecard") in written
    per_owner = [r for r in rows if r["report"] == "geographic_risk"]
    assert all(r["reit_owner"] is not None and r["rows_written"] == 1 for r in per_owner)
    assert os.path.isdir(os.path.join(out_dir, "reports/geographic/state_concentration"))


def _plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_plans_stay_in_the_jvm_and_broadcast_the_pattern_side(spark, sf_small):
    df = tenants.tenant_concentration(spark, sf_small)
    text = _plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    built = properties.match_facilities(spark, sf_small)
    plan = _plan_text(built)
    assert "BroadcastNestedLoopJoin" in plan
    assert "BroadcastHashJoin" in plan


def test_scans_prune_columns_and_push_filters(spark, sf_small):
    from carelens.jobs import financials

    text = _plan_text(financials.sec_metric(spark, sf_small))
    assert "EqualTo(tag,Revenues)" in text
    text = _plan_text(properties.with_guarded_ratios(spark, sf_small))
    assert "ReadSchema: struct<cms_certification_number_ccn:string,number_of_certified_beds:int," in text


def test_shuffled_join_matches_broadcast_join(spark, sf_small):
    from carelens.plans.properties import build_properties

    t = TableSet(spark, sf_small)
    broadcast = sorted(build_properties(t.facilities, t.owner_patterns).collect())
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = build_properties(t.facilities, t.owner_patterns)
        assert "SortMergeJoin" in _plan_text(shuffled)
        assert sorted(shuffled.collect()) == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_owner_arguments_are_upper_cased_and_unknown_owners_get_zeros(spark, sf_small):
    owner = TableSet(spark, sf_small).owner_patterns.agg(F.min("reit_owner")).first()[0]
    rows = {r["reit_owner"]: r for r in tenants.tenant_concentration(spark, sf_small, owners=[owner.lower(), "nobody"]).collect()}
    assert set(rows) == {owner, "NOBODY"}
    assert rows["NOBODY"]["num_operators"] == 0 and rows["NOBODY"]["hhi"] == 0.0


def test_series_latest_without_annual_averages(spark, sf_small):
    from carelens.jobs import series

    with_annual = {r["series_id"]: r["period"] for r in series.series_latest(spark, sf_small).collect()}
    without = {r["series_id"]: r["period"] for r in series.series_latest(spark, sf_small, include_annual=False).collect()}
    assert set(with_annual) == set(without)
    assert "M13" not in without.values()
