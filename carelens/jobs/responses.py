"""From landed service responses to published tables in one job that can be stopped and started again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.jobs.common import tables
from carelens.jobs.ingest import default_facts, series_batch
from carelens.plans import quality, responses
from carelens.plans.publish import write_audit_publish
from carelens.sources.versioned import new_run_id, output_root, versions, write_version

RESULT = "source string, rule string, failed_rows bigint, batch_rows bigint, unanswered bigint, passed boolean"


def ingest_api_responses(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine unusable responses, then stage, audit and publish the rows of each source; returns the rule counts.

    A source is published if no row breaks a rule and, for series, every
    request was answered. Published versions carry a digest of the responses
    they come from: a run that was stopped and starts again over the same
    responses finds the finished sources by it and doesn't publish them twice.
    """
    root = output_root(spark, output_dir)
    landed = tables(spark, tables_dir).api_responses
    judged = spark.read.parquet(write_version(responses.judged_responses(landed), root, "judged/api_responses", log=False))
    unusable = judged.where("reason IS NOT NULL").select("response_id", "source", "request_key", "fetched_at", "reason")
    write_version(unusable, root, "quarantine/api_responses")
    # One row per source.
    summary = {row.source: row for row in responses.request_summary(judged).collect()}
    sources = [
        (responses.SERIES, lambda rows: series_batch(responses.series_rows(rows)), quality.series_rules()),
        (responses.COMPANY_FACTS, lambda rows: default_facts(responses.fact_rows(rows)), quality.facts_rules()),
    ]
    found = []
    for source, batch_of, rules in sources:
        unanswered, digest = (summary[source].unanswered, summary[source].digest) if source in summary else (0, "none")
        complete = source != responses.SERIES or unanswered == 0
        name = f"{source}_responses"
        finished = versions(spark, root, f"published/{name}").where(F.col("version").endswith(f"_{digest}")).first()
        if finished:
            path = finished.path
            counts, passed = quality.rule_counts(quality.audit(spark.read.parquet(path), rules)), True
        else:
            batch = batch_of(responses.counted_responses(landed, judged, source))
            gate = write_audit_publish(batch, rules, name, root, complete=complete, run_id=f"{new_run_id()}_{digest}")
            path, counts, passed = gate.staged_path, gate.counts, gate.passed
        batch_rows = spark.read.parquet(path).count()
        found += [(source, rule, failed, batch_rows, unanswered, passed) for rule, failed in counts]
    return spark.createDataFrame(found, RESULT)
