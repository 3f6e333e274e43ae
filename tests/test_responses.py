"""Landed service responses: which count, what is published, and a run that stops and starts again."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest

from carelens.jobs import responses as jobs
from carelens.plans import publish
from carelens.plans.financials import DEFAULT_TAGS, REPORT_FORMS
from carelens.sources.versioned import read_latest, versions
from tests.oracle import duck

SCHEMA = "response_id long, source string, request_key string, fetched_at timestamp, body string"


def parsed(source, body):
    """The usable content of a body, or None."""
    try:
        value = json.loads(body)
    except ValueError:
        return None
    usable = isinstance(value, dict) and (value.get("status") == "REQUEST_SUCCEEDED" if source == "series" else bool(value.get("facts")))
    return value if usable else None


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_batches_and_failures_equal_a_plain_count(spark, data_root, out_dir, table_set):
    tables_dir = os.path.join(data_root, table_set)
    answers, keys = {}, {"series": set(), "company_facts": set()}
    for source, key, body in duck(tables_dir).sql("SELECT source, request_key, body FROM api_responses ORDER BY fetched_at, response_id").fetchall():
        keys[source].add(key)
        if value := parsed(source, body):
            answers[source, key] = value
    points = [p for (source, _), v in answers.items() if source == "series" for s in v["Results"]["series"] for p in s["data"]]
    points = [p for p in points if not re.fullmatch("[0-9]{4}", p["year"]) or 2020 <= int(p["year"]) <= 2024]
    facts = [
        fact
        for (source, _), v in answers.items() if source == "company_facts"
        for tag, concept in v["facts"].get("us-gaap", {}).items() if tag in DEFAULT_TAGS
        for fact in concept["units"].get("USD", []) if fact.get("form") in REPORT_FORMS
    ]
    rows = jobs.ingest_api_responses(spark, tables_dir, out_dir).collect()
    found = {(row.source, row.rule): row for row in rows}
    assert len(found) == len(rows) == 13
    for source, batch in (("series", points), ("company_facts", facts)):
        mine = [row for row in rows if row.source == source]
        unanswered = len(keys[source]) - sum(key[0] == source for key in answers)
        assert {(row.batch_rows, row.unanswered) for row in mine} == {(len(batch), unanswered)}
        passed = not any(row.failed_rows for row in mine) and (source != "series" or not unanswered)
        assert {row.passed for row in mine} == {passed}
        assert (versions(spark, out_dir, f"published/{source}_responses").count() == 1) == passed
    assert found["series", "value_null"].failed_rows == sum(not re.fullmatch(r"-?[0-9.]+(e-?\d+)?", p["value"] or "") for p in points)
    assert found["series", "year_not_4_digits"].failed_rows == sum(not re.fullmatch("[0-9]{4}", p["year"]) for p in points)
    assert found["company_facts", "val_null"].failed_rows == sum(fact.get("val") is None for fact in facts)
    assert found["company_facts", "fy_out_of_range"].failed_rows == sum(not 1990 <= (fact.get("fy") or 0) <= 2030 for fact in facts)


def made_up_responses():
    """Made-up responses: both requests answered, then fetched again without success."""
    point = {"year": "2021", "period": "M01", "periodName": "January", "value": "1.5"}
    series = {"status": "REQUEST_SUCCEEDED", "Results": {"series": [{"seriesID": "PNX1", "data": [point]}]}}
    fact = {"end": "2021-03-31", "val": 7, "accn": "a-1", "fy": 2021, "fp": "Q1", "form": "10-Q", "filed": "2021-05-01"}
    company = {"cik": 1, "entityName": "Elm", "facts": {"us-gaap": {"Assets": {"units": {"USD": [fact]}}}}}
    day = [dt.datetime(2025, 1, n) for n in range(1, 4)]
    return [
        (1, "series", "a", day[0], json.dumps(series)),
        (2, "series", "a", day[1], json.dumps({**series, "status": "REQUEST_NOT_PROCESSED"})),
        (3, "series", "a", day[2], json.dumps(series) + "<html>"),
        (4, "company_facts", "0000000001", day[0], json.dumps(company)),
        (5, "company_facts", "0000000001", day[1], json.dumps({"cik": 1, "facts": {}})),
        (6, "company_facts", "0000000001", day[2], "[1]"),
    ]


def test_a_stopped_run_resumes_without_publishing_twice(spark, tmp_path, monkeypatch):
    tables_dir, out = str(tmp_path / "tables"), str(tmp_path / "out")
    landed = spark.createDataFrame(made_up_responses(), SCHEMA)
    landed.write.parquet(f"{tables_dir}/api_responses.parquet")
    write = publish.write_version

    def stopped(df, root, name, **options):
        if name == "published/company_facts_responses":
            raise RuntimeError("stopped after staging")
        return write(df, root, name, **options)

    monkeypatch.setattr(publish, "write_version", stopped)
    with pytest.raises(RuntimeError):
        jobs.ingest_api_responses(spark, tables_dir, out)
    monkeypatch.undo()
    first = versions(spark, out, "published/series_responses").collect()
    assert len(first) == 1 and versions(spark, out, "published/company_facts_responses").count() == 0

    assert all(row.passed and row.batch_rows == 1 for row in jobs.ingest_api_responses(spark, tables_dir, out).collect())
    assert versions(spark, out, "published/series_responses").collect() == first
    assert read_latest(spark, out, "published/company_facts_responses").select("entity_name").collect() == [("Elm",)]
    reasons = {row.response_id: row.reason for row in read_latest(spark, out, "quarantine/api_responses").collect()}
    assert reasons == {
        2: "request did not succeed", 3: "body is not one JSON object", 5: "no company facts", 6: "body is not one JSON object"
    }

    later = [(7, "series", "b", dt.datetime(2025, 1, 4), "busy")]
    spark.createDataFrame(later, SCHEMA).write.mode("append").parquet(f"{tables_dir}/api_responses.parquet")
    again = jobs.ingest_api_responses(spark, tables_dir, out).collect()
    assert {(row.source, row.unanswered, row.passed) for row in again} == {("series", 1, False), ("company_facts", 0, True)}
    assert versions(spark, out, "published/series_responses").collect() == first
