"""Companies' filing histories against the facts loaded from their filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.sources.company_documents import cik10
from carelens.sources.pages import json_value

REPORT_FORMS = ["10-K", "10-Q", "10-K/A", "10-Q/A"]
_RECENT = "struct<accessionNumber array<string>, filingDate array<string>, reportDate array<string>, form array<string>>"

_HISTORY_CTE = """
WITH latest AS (
    SELECT cik, body FROM submissions_documents WHERE json_valid(body)
    QUALIFY row_number() OVER (PARTITION BY cik ORDER BY fetched_at DESC, document_id DESC) = 1
),
history AS (
    SELECT cik, unnest(CAST(json_extract(body, '$.filings.recent.accessionNumber') AS VARCHAR[])) AS accn,
           unnest(CAST(json_extract(body, '$.filings.recent.form') AS VARCHAR[])) AS form,
           unnest(CAST(json_extract(body, '$.filings.recent.filingDate') AS VARCHAR[])) AS filed,
           unnest(CAST(json_extract(body, '$.filings.recent.reportDate') AS VARCHAR[])) AS report_date
    FROM latest
)
"""

FILING_FACTS_COVERAGE_SQL = _HISTORY_CTE + """,
loaded AS (SELECT cik, accn, count(*) AS fact_rows FROM facts GROUP BY cik, accn)
SELECT coalesce(h.cik, l.cik) AS cik, coalesce(h.accn, l.accn) AS accn, h.form, TRY_CAST(h.filed AS DATE) AS filed,
       TRY_CAST(h.report_date AS DATE) AS report_date, coalesce(l.fact_rows, 0) AS fact_rows,
       CASE WHEN h.accn IS NULL THEN 'history_missing' WHEN l.accn IS NULL THEN 'facts_missing' ELSE 'loaded' END AS status
FROM history h FULL JOIN loaded l ON h.cik = l.cik AND h.accn = l.accn
WHERE h.accn IS NULL OR h.form IN ('10-K', '10-Q', '10-K/A', '10-Q/A')
"""

COMPANY_FILINGS_SQL = _HISTORY_CTE + """
SELECT h.cik, lpad(CAST(h.cik AS VARCHAR), 10, '0') AS cik10, c.entity_name, h.accn AS accession_number,
       TRY_CAST(h.filed AS DATE) AS filing_date, TRY_CAST(h.report_date AS DATE) AS report_date, h.form
FROM history h LEFT JOIN (SELECT cik, min(entity_name) AS entity_name FROM companies GROUP BY cik) c ON h.cik = c.cik
"""


def filing_history(documents: DataFrame) -> DataFrame:
    """The filings that each company's latest valid submissions document lists."""
    valid, recent = json_value(documents.sparkSession, "body", _RECENT, ".filings.recent")
    newest = Window.partitionBy("cik").orderBy(F.desc("fetched_at"), F.desc("document_id"))
    latest = (
        documents.select("cik", "fetched_at", "document_id", valid.alias("valid"), recent.alias("recent"))
        .where("valid")
        .withColumn("place", F.row_number().over(newest))
        .where("place = 1")
    )
    lists = F.arrays_zip("recent.accessionNumber", "recent.form", "recent.filingDate", "recent.reportDate")
    return (
        latest.select("cik", F.inline(lists).alias("accn", "form", "filed", "report_date"))
        .where("accn IS NOT NULL")
        .select(
            "cik",
            "accn",
            "form",
            F.try_to_date("filed", "yyyy-MM-dd").alias("filed"),
            F.try_to_date("report_date", "yyyy-MM-dd").alias("report_date"),
        )
    )


def company_filings(documents: DataFrame, companies: DataFrame) -> DataFrame:
    """Every filing that companies' latest histories list, with the company's name."""
    names = companies.groupBy("cik").agg(F.min("entity_name").alias("entity_name"))
    return filing_history(documents).join(names, "cik", "left").select(
        "cik",
        cik10("cik").alias("cik10"),
        "entity_name",
        F.col("accn").alias("accession_number"),
        F.col("filed").alias("filing_date"),
        "report_date",
        "form",
    )


def filing_facts_coverage(documents: DataFrame, facts: DataFrame) -> DataFrame:
    """Annual and quarterly reports with the number of facts loaded from each, and filings that no history lists."""
    history = filing_history(documents).withColumn("listed", F.lit(True))
    loaded = facts.groupBy("cik", "accn").agg(F.count(F.lit(1)).alias("fact_rows"))
    status = F.when(F.col("listed").isNull(), "history_missing").when(F.col("fact_rows").isNull(), "facts_missing").otherwise("loaded")
    return (
        history.join(loaded, ["cik", "accn"], "full")
        .where(F.col("listed").isNull() | F.col("form").isin(REPORT_FORMS))
        .select(
            "cik", "accn", "form", "filed", "report_date", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"), status.alias("status")
        )
    )
