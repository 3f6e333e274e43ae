"""Jobs on records over time and across sources: each reads the landed tables from ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.jobs.common import properties_of, read_back, tables
from carelens.plans import filings, histories, known_metrics, occupancy_quantiles, operator_records, operator_times, quality, takeovers
from carelens.plans.deficiencies import deficiencies
from carelens.sources.pages import QUALITY_MEASURE_FIELDS, dataset_records, page_schema, parse_pages, quarantined
from carelens.sources.versioned import output_root, write_version


def facility_operator_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods during which each facility kept the same operator."""
    return histories.facility_operator_history(tables(spark, tables_dir).facility_snapshots)


def owner_occupancy_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner and monthly snapshot, bed-weighted occupancy and its change."""
    t = tables(spark, tables_dir)
    return histories.owner_occupancy_trend(t.facility_snapshots, t.owner_patterns)


def owner_occupancy_quantiles(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Spread of facility occupancy per owner, by month and over all months, from the stored monthly sketches."""
    t = tables(spark, tables_dir)
    sketches = occupancy_quantiles.monthly_occupancy_sketches(t.facility_snapshots, t.owner_patterns)
    path = write_version(sketches, output_root(spark, output_dir), "owner_occupancy_sketches")
    return occupancy_quantiles.occupancy_quantiles(read_back(spark, path, sketches.schema))


def citations_by_operator_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inspection citations per operator that ran the facility at the time, and those that new operators inherited."""
    t = tables(spark, tables_dir)
    return operator_times.citations_by_operator_at_time(deficiencies(t.deficiency_pages), t.facility_snapshots)


def operator_takeover_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per operator, whether facilities that it took over filled up more than those that kept their operator."""
    return takeovers.operator_takeover_effect(tables(spark, tables_dir).facility_snapshots)


def company_metrics_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's metrics as they could be known on every date it filed."""
    return known_metrics.company_metrics_as_known(tables(spark, tables_dir).facts)


def operator_deficiency_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per operator, inspection citations per facility and the severe share."""
    citations = deficiencies(tables(spark, tables_dir).deficiency_pages)
    return operator_records.operator_deficiency_rates(properties_of(spark, tables_dir), citations)


def operator_measure_benchmark(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each operator's clinical measures against all providers; pages that aren't valid JSON are quarantined."""
    t = tables(spark, tables_dir)
    fields = operator_records.MEASURE_FIELDS
    invalid = quarantined(parse_pages(t.quality_measure_pages, page_schema(fields)))
    write_version(invalid, output_root(spark, output_dir), "quarantine/quality_measure_pages")
    return operator_records.operator_measure_benchmark(dataset_records(t.quality_measure_pages, fields), t.facilities)


def cms_quality_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All clinical quality measures of providers, from the latest valid fetch of every landed page."""
    return dataset_records(tables(spark, tables_dir).quality_measure_pages, QUALITY_MEASURE_FIELDS)


def validate_quality_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality-measure records that break their contract, counted per rule."""
    records = dataset_records(tables(spark, tables_dir).quality_measure_pages, quality.QUALITY_MEASURE_KEYS)
    return quality.gate_frame(spark, quality.rule_counts(quality.audit(records, quality.quality_measure_rules())))


def sec_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filing history of every company."""
    t = tables(spark, tables_dir)
    return filings.company_filings(t.submissions_documents, t.companies)


def filing_facts_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual and quarterly reports whose facts are loaded, missing, or not in the filing history."""
    t = tables(spark, tables_dir)
    return filings.filing_facts_coverage(t.submissions_documents, t.facts)
