"""Deficiency jobs: each reads the landed deficiency pages from ``tables_dir``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carelens.jobs.common import owners_of, properties_of, read_back, tables
from carelens.plans import deficiencies as plan
from carelens.sources.pages import declared_counts, quarantined
from carelens.sources.versioned import new_run_id, output_root, write_version


def ingest_deficiencies(spark: SparkSession, tables_dir: str, state: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Parse landed pages, quarantine unparsable ones, publish the citation records; returns them as written."""
    root = output_root(spark, output_dir)
    run_id = new_run_id()
    parsed = plan.parse_deficiency_pages(tables(spark, tables_dir).deficiency_pages)
    write_version(quarantined(parsed), root, "quarantine/deficiency_pages", run_id=run_id)
    records = plan.citation_records(parsed)
    if state:
        records = records.where(records["state"] == state)
    path = write_version(records, root, "published/deficiencies", run_id=run_id)
    return read_back(spark, path, records.schema)


def deficiency_declared_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: declared row count, records received, pages received and unparsable pages."""
    return declared_counts(plan.parse_deficiency_pages(tables(spark, tables_dir).deficiency_pages))


def deficiency_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citations and distinct cited providers per state and deficiency tag."""
    return plan.deficiency_tag_counts(plan.deficiencies(tables(spark, tables_dir).deficiency_pages))


def owner_deficiency_profile(spark: SparkSession, tables_dir: str, owners: Sequence[str] | None = None) -> DataFrame:
    """Per owner: facilities, citations, citations per facility, severe share and the most cited tag."""
    records = plan.deficiencies(tables(spark, tables_dir).deficiency_pages)
    return plan.owner_deficiency_profile(properties_of(spark, tables_dir, owners), records, owners_of(spark, tables_dir, owners))
