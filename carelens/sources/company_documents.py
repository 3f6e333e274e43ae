"""Landed company-facts documents.

A company-facts document is ``{cik, entityName, facts: {taxonomy: {tag:
{label, description, units: {unit: [fact, ...]}}}}}``; the keys are data, so
they parse into maps and are exploded level by level into one row per fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_STRUCT = (
    "struct<start: date, `end`: date, val: decimal(28,6), accn: string, fy: int, fp: string, form: string, "
    "filed: date, frame: string>"
)

COMPANY_FACTS_SCHEMA = (
    "cik bigint, entityName string, "
    f"facts map<string, map<string, struct<label: string, description: string, units: map<string, array<{FACT_STRUCT}>>>>>"
)

_FACT_COLUMNS = ["start", "end", "val", "accn", "fy", "fp", "form", "filed", "frame"]


def cik10(c) -> F.Column:
    """The filer number as ten digits with leading zeros."""
    return F.lpad(F.col(c).cast("string"), 10, "0")


def _parsed(documents: DataFrame, column: str) -> DataFrame:
    return documents.select(F.from_json(F.col(column), COMPANY_FACTS_SCHEMA).alias("d")).select("d.*")


def company_facts(documents: DataFrame, cik: int | None = None, column: str = "document") -> DataFrame:
    """One row per fact of the landed company-facts documents (optionally one company)."""
    docs = _parsed(documents, column)
    if cik is not None:
        docs = docs.where(F.col("cik") == cik)
    by_tax = docs.select("cik", "entityName", F.explode("facts").alias("taxonomy", "tags"))
    by_tag = by_tax.select("cik", "entityName", "taxonomy", F.explode("tags").alias("tag", "concept"))
    by_unit = by_tag.select("cik", "entityName", "taxonomy", "tag", F.explode("concept.units").alias("unit", "items"))
    facts = by_unit.select("cik", "entityName", "taxonomy", "tag", "unit", F.explode("items").alias("f"))
    return facts.select(
        "cik",
        cik10("cik").alias("cik10"),
        F.col("entityName").alias("entity_name"),
        "taxonomy",
        "tag",
        "unit",
        *[F.col(f"f.{c}").alias(c) for c in _FACT_COLUMNS],
    )


def company_concept(documents: DataFrame, cik: int, taxonomy: str, tag: str, column: str = "document") -> DataFrame:
    """One concept of one company across all filings, in every unit; no rows when absent."""
    docs = _parsed(documents, column).where(F.col("cik") == cik)
    concept = docs.select("cik", F.element_at(F.element_at("facts", F.lit(taxonomy)), F.lit(tag)).alias("c"))
    by_unit = concept.where(F.col("c").isNotNull()).select("cik", F.explode("c.units").alias("unit", "items"))
    facts = by_unit.select("cik", "unit", F.explode("items").alias("f"))
    return facts.select(
        "cik", F.lit(taxonomy).alias("taxonomy"), F.lit(tag).alias("tag"), "unit", *[F.col(f"f.{c}").alias(c) for c in _FACT_COLUMNS]
    )
