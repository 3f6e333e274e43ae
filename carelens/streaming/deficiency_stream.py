"""Continuous ingest of landed deficiency pages with Structured Streaming.

Pages land as Parquet files in a folder. A file stream picks them up, parses
them, and appends them to ``{sink}/pages`` through Spark's own file sink,
whose log names the files of finished batches: a batch that is repeated after a
restart counts once, and one that died half-way is never read. Pages that
aren't valid JSON are kept apart by the partition column ``valid``.

The citation table is derived from the pages when it is read: the latest valid
fetch of each (dataset, offset), exploded into records, which equals the batch
ingest over the same pages whatever the order or grouping of arrival.
``publish_citations`` writes it as an ordinary versioned table; run it as often
as readers need newer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carelens import schemas
from carelens.plans.deficiencies import citation_records, parse_deficiency_pages
from carelens.sources.pages import page_schema, quarantined
from carelens.sources.versioned import output_root, read_or_empty, write_version


def start_deficiency_stream(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``landing_dir`` into ``sink_dir``; progress lives in ``checkpoint_dir``.

    With ``available_now`` the query processes every landed file and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    pages = (
        spark.readStream.schema(schemas.DEFICIENCY_PAGES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )
    writer = parse_deficiency_pages(pages).writeStream.format("parquet").partitionBy("valid")
    writer = writer.option("path", f"{sink_dir}/pages").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def streamed_pages(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Every parsed page that the stream has written, valid or not; none before its first batch."""
    body = page_schema(schemas.DEFICIENCY_RECORD_FIELDS).simpleString()
    schema = f"page_id bigint, dataset_id string, page_offset bigint, fetched_at timestamp, page {body}, valid boolean"
    return read_or_empty(spark, f"{sink_dir}/pages", schema)


def streamed_quarantine(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The pages that aren't valid JSON, with the reason."""
    return quarantined(streamed_pages(spark, sink_dir))


def stream_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The citation table the stream has produced so far."""
    records = citation_records(streamed_pages(spark, sink_dir))
    return records.select(
        "page_id",
        "cms_certification_number_ccn",
        "state",
        "survey_date",
        "deficiency_tag_number",
        "scope_severity_code",
        "deficiency_description",
        "correction_date",
    )


def publish_citations(spark: SparkSession, sink_dir: str, output_dir: str | None = None) -> str:
    """Write the citation table as a new version of ``deficiencies_streamed``; returns its folder."""
    return write_version(stream_result(spark, sink_dir), output_root(spark, output_dir), "deficiencies_streamed")


def run_to_completion(
    spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Process every landed file (resuming from the checkpoint) and return the resulting table."""
    query = start_deficiency_stream(spark, landing_dir, sink_dir, checkpoint_dir, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    return stream_result(spark, sink_dir)
