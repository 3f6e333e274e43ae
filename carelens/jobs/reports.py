"""Report export: the geographic, occupancy, tenant and financial bundles as CSV folders.

Every report is written as a new version of ``reports/{bundle}/{report}``;
per-owner reports are split into one folder per owner. Readers take the
newest logged version, so a rerun replaces earlier output for them without
deleting it. The properties table is written once and every facility report
reads that copy.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.jobs.common import tables, write_properties
from carelens.operators.matching import owner_list
from carelens.plans import financials, geography, occupancy, tenants
from carelens.sources.versioned import log_versions, new_run_id, output_root, write_version

_RESULT_SCHEMA = "bundle string, report string, reit_owner string, rows_written bigint"


def _bundles(props: DataFrame, owners: DataFrame, owner_order: DataFrame, t) -> list[tuple[str, str, DataFrame, bool, bool]]:
    """(bundle, report, rows, split by owner, skip when empty) for every exported report."""
    facts, companies, regions, index = t.facts, t.companies, t.state_regions, t.reimbursement_index
    return [
        ("geographic", "state_concentration", geography.state_concentration(props, regions), True, False),
        ("geographic", "regional_distribution", geography.regional_distribution(props, regions), True, False),
        ("geographic", "compare_footprints", geography.compare_footprints(props, regions, owners), False, False),
        ("geographic", "market_opportunities", geography.market_opportunities(props, regions, index, owners), True, False),
        ("geographic", "geographic_risk", geography.geographic_risk(props, owners), True, False),
        ("occupancy", "portfolio_occupancy", occupancy.portfolio_occupancy(props, owners), True, False),
        ("occupancy", "compare_occupancy", occupancy.compare_occupancy(props, owners), False, False),
        ("occupancy", "occupancy_by_rating", occupancy.occupancy_by_rating(props), True, True),
        ("occupancy", "underperforming_facilities", occupancy.underperforming_facilities(props), True, True),
        ("occupancy", "revenue_impact", occupancy.revenue_impact(props), True, True),
        ("occupancy", "state_occupancy_matrix", occupancy.state_occupancy_matrix(props, owners), False, True),
        ("tenant", "tenant_concentration", tenants.tenant_concentration(props, owners), True, False),
        ("tenant", "operator_quality", tenants.operator_quality(props), True, False),
        ("tenant", "credit_risks", tenants.credit_risks(props), True, True),
        ("tenant", "compare_tenant_mix", tenants.compare_tenant_mix(props, owners), False, False),
        ("tenant", "operator_overlap", tenants.operator_overlap(props, owner_order), False, True),
        ("financial", "size_metrics", financials.size_metrics(facts), False, False),
        ("financial", "growth_metrics", financials.growth_metrics(facts), False, False),
        ("financial", "profitability_metrics", financials.profitability_metrics(facts), False, False),
        ("financial", "leverage_metrics", financials.leverage_metrics(facts), False, False),
        ("financial", "financial_scorecard", financials.scorecard_long(facts, companies), False, False),
    ]


def export_reports(
    spark: SparkSession,
    tables_dir: str,
    owners: Sequence[str] | None = None,
    output_dir: str | None = None,
    parallel_writes: int = 4,
) -> DataFrame:
    """Write every report bundle and return (bundle, report, reit_owner, rows_written) per written part."""
    t = tables(spark, tables_dir)
    root = output_root(spark, output_dir)
    run_id = new_run_id()
    props = write_properties(t, owners, root, run_id)
    owner_rows = owner_list(t.owner_patterns, owners)
    order = tenants.owner_positions(owners, t.owner_patterns)
    def write_one(item):
        bundle, report, rows, per_owner, skip_empty = item
        if skip_empty and rows.isEmpty():
            return None
        name = f"reports/{bundle}/{report}"
        path = write_version(
            rows, root, name, fmt="csv", partition_by=["reit_owner"] if per_owner else None, run_id=run_id, log=False
        )
        return bundle, report, per_owner, name, path, rows.schema

    # The reports are independent, mostly small jobs: submitting several at
    # once keeps the executors busy instead of running them one by one.
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        done = [r for r in pool.map(write_one, _bundles(props, owner_rows, order, t)) if r is not None]

    results = []
    written_versions = []
    for bundle, report, per_owner, name, path, schema in done:
        written_versions.append((name, run_id, path, "csv", "published"))
        written = spark.read.schema(schema).option("header", True).csv(path)
        if per_owner:
            counts = written.groupBy(F.col("reit_owner").cast("string").alias("reit_owner")).agg(F.count(F.lit(1)).alias("rows_written"))
        else:
            counts = written.agg(F.count(F.lit(1)).alias("rows_written")).select(
                F.lit(None).cast("string").alias("reit_owner"), "rows_written"
            )
        results.append(counts.select(F.lit(bundle).alias("bundle"), F.lit(report).alias("report"), "reit_owner", "rows_written"))
    log_versions(spark, root, written_versions)
    if not results:
        return spark.createDataFrame([], _RESULT_SCHEMA)
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
