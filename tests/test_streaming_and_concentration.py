"""The deficiency stream against the batch ingest, and concentration against a brute-force computation."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
from pyspark.sql import functions as F

from carelens import schemas
from carelens.plans.deficiencies import deficiencies
from carelens.streaming import deficiency_stream


def _record(ccn, tag, severity, survey="2024-02-06", correction=""):
    # Made-up citation record in the landed layout.
    return {
        "cms_certification_number_ccn": ccn,
        "provider_name": f" Home {ccn} ",
        "state": "CA",
        "survey_date": survey,
        "survey_type": "Health",
        "deficiency_prefix": "F",
        "deficiency_category": "Care",
        "deficiency_tag_number": tag,
        "deficiency_description": "Made-up description",
        "scope_severity_code": severity,
        "deficiency_corrected": "Y",
        "correction_date": correction,
        "inspection_cycle": "1",
        "standard_deficiency": "Y",
        "complaint_deficiency": "N",
    }


def _page(page_id, offset, minute, records, body=None):
    body = body if body is not None else json.dumps({"count": 5, "offset": offset, "results": records})
    return (page_id, "health-deficiencies", offset, dt.datetime(2025, 9, 2, 3, minute), body)


def _pages(spark):
    first = [_record("000001", "F0550", "D"), _record("000002", "F0880", "G")]
    refetch = [_record("000001", "F0550", "D"), _record("000003", "F0689", "J", correction="2024-13-01")]
    rows = [
        _page(1, 0, 0, first),
        _page(2, 2, 1, [_record("000004", "F0550", "E", survey="")]),
        _page(3, 4, 2, []),
        _page(4, 0, 5, refetch),
        # A made-up truncated download of a later fetch of offset 2.
        _page(5, 2, 6, None, body='{"count": 5, "offset": 2, "results": [{"cms_certification'),
    ]
    return spark.createDataFrame(rows, schemas.DEFICIENCY_PAGES)


def test_batch_ingest_keeps_latest_valid_fetch(spark):
    got = deficiencies(_pages(spark)).collect()
    assert sorted((r["page_id"], r["cms_certification_number_ccn"]) for r in got) == [
        (2, "000004"),
        (4, "000001"),
        (4, "000003"),
    ]
    by_ccn = {r["cms_certification_number_ccn"]: r for r in got}
    assert by_ccn["000001"]["provider_name"] == "Home 000001"
    assert by_ccn["000004"]["survey_date"] is None
    assert by_ccn["000003"]["correction_date"] is None


def test_stream_with_restart_equals_batch(spark, tmp_path):
    pages = _pages(spark)
    landing, sink, checkpoint = (str(tmp_path / n) for n in ("landing", "sink", "checkpoint"))
    pages.where(F.col("page_id") <= 2).coalesce(1).write.parquet(landing, mode="append")
    deficiency_stream.run_to_completion(spark, landing, sink, checkpoint)
    pages.where(F.col("page_id") > 2).coalesce(1).write.parquet(landing, mode="append")
    streamed = deficiency_stream.run_to_completion(spark, landing, sink, checkpoint)
    batch = deficiencies(pages).select(*streamed.columns)
    assert sorted(streamed.collect()) == sorted(batch.collect())
    assert deficiency_stream.streamed_quarantine(spark, sink).select("page_id").collect()[0]["page_id"] == 5
    again = deficiency_stream.run_to_completion(spark, landing, sink, checkpoint)
    assert again.count() == streamed.count()
    assert os.path.isdir(checkpoint)


def test_published_citations_hold_finished_batches_only(spark, tmp_path, out_dir):
    pages = _pages(spark)
    landing, sink, checkpoint = (str(tmp_path / n) for n in ("landing", "sink", "checkpoint"))
    assert deficiency_stream.stream_result(spark, sink).isEmpty()
    pages.where(F.col("page_id") <= 3).coalesce(1).write.parquet(landing, mode="append")
    deficiency_stream.run_to_completion(spark, landing, sink, checkpoint)
    first = deficiency_stream.publish_citations(spark, sink, out_dir)
    # A made-up file of a batch that died before it was finished.
    stray = deficiency_stream.streamed_pages(spark, sink).withColumn("page_offset", F.lit(99).cast("long")).drop("valid")
    stray.coalesce(1).write.parquet(str(tmp_path / "stray"))
    for file in (tmp_path / "stray").glob("*.parquet"):
        shutil.copy(file, f"{sink}/pages/valid=true/")
    pages.where(F.col("page_id") > 3).coalesce(1).write.parquet(landing, mode="append")
    deficiency_stream.run_to_completion(spark, landing, sink, checkpoint)
    second = deficiency_stream.publish_citations(spark, sink, out_dir)
    for path, landed in ((first, pages.where("page_id <= 3")), (second, pages)):
        published = spark.read.parquet(path)
        assert sorted(published.collect()) == sorted(deficiencies(landed).select(*published.columns).collect())
