"""Health-inspection deficiency citations.

Citation records are flattened from landed pages (see
``carelens.sources.pages``): fields trimmed with empty as null, dates parsed
leniently. Per-tag and per-owner summaries pre-aggregate citations per
provider before joining them to the owners' properties, so a heavily cited
tag or provider never travels as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.schemas import DEFICIENCY_RECORD_FIELDS
from carelens.sources.pages import clean_text, latest_valid_pages, page_records, page_schema, parse_pages

SEVERE_CODES = ["G", "H", "I", "J", "K", "L"]

CITATION_COLUMNS = [
    "page_id",
    "cms_certification_number_ccn",
    "provider_name",
    "state",
    "survey_date",
    "survey_type",
    "deficiency_category",
    "deficiency_tag_number",
    "deficiency_description",
    "scope_severity_code",
    "deficiency_corrected",
    "correction_date",
    "inspection_cycle",
    "standard_deficiency",
    "complaint_deficiency",
]

DATE_FIELDS = ("survey_date", "correction_date")


def parse_deficiency_pages(pages: DataFrame) -> DataFrame:
    return parse_pages(pages, page_schema(DEFICIENCY_RECORD_FIELDS))


def citation_records(parsed_pages: DataFrame) -> DataFrame:
    """Typed citation records of the latest valid fetch of every page."""
    raw = page_records(latest_valid_pages(parsed_pages))
    cols = []
    for c in CITATION_COLUMNS:
        if c == "page_id":
            cols.append(F.col("page_id"))
        elif c in DATE_FIELDS:
            cols.append(F.try_to_date(clean_text(c), "yyyy-MM-dd").alias(c))
        else:
            cols.append(clean_text(c).alias(c))
    return raw.select(*cols)


def deficiencies(pages: DataFrame, state: str | None = None) -> DataFrame:
    """Citation records from landed pages, optionally for one state (exact match)."""
    records = citation_records(parse_deficiency_pages(pages))
    if state:
        records = records.where(F.col("state") == state)
    return records


def deficiency_tag_counts(records: DataFrame) -> DataFrame:
    """Citations and distinct cited providers per state and deficiency tag."""
    rows = records.where(F.col("state").isNotNull() & F.col("deficiency_tag_number").isNotNull())
    return rows.groupBy("state", "deficiency_tag_number").agg(
        F.count(F.lit(1)).alias("citations"),
        F.countDistinct("cms_certification_number_ccn").alias("facilities"),
    )


def owner_deficiency_profile(properties: DataFrame, records: DataFrame, owners: DataFrame) -> DataFrame:
    """Per owner: facilities, citations, citations per facility, severe share and the most cited tag."""
    ccn = "cms_certification_number_ccn"
    per_provider_tag = records.where(F.col(ccn).isNotNull()).groupBy(ccn, "deficiency_tag_number").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("scope_severity_code").isin(SEVERE_CODES)).alias("severe"),
    )
    owned = properties.select("reit_owner", ccn)
    facilities = owned.groupBy("reit_owner").agg(F.count(F.lit(1)).alias("facilities"))
    cited = owned.join(per_provider_tag, ccn)
    per_owner_tag = cited.groupBy("reit_owner", "deficiency_tag_number").agg(
        F.sum("n").alias("n"), F.sum("severe").alias("severe")
    )
    per_owner = per_owner_tag.groupBy("reit_owner").agg(F.sum("n").alias("citations"), F.sum("severe").alias("severe"))
    w = Window.partitionBy("reit_owner").orderBy(F.desc("n"), F.asc("deficiency_tag_number"))
    top = (
        per_owner_tag.where(F.col("deficiency_tag_number").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("reit_owner", F.col("deficiency_tag_number").alias("top_tag"))
    )
    t = owners.join(facilities, "reit_owner", "left").join(per_owner, "reit_owner", "left").join(top, "reit_owner", "left")
    n_fac = F.coalesce(F.col("facilities"), F.lit(0)).cast("long")
    n_cit = F.coalesce(F.col("citations"), F.lit(0)).cast("long")
    return t.select(
        "reit_owner",
        n_fac.alias("facilities"),
        n_cit.alias("citations"),
        F.coalesce(F.try_divide(n_cit.cast("double"), n_fac.cast("double")), F.lit(0.0)).alias("citations_per_facility"),
        (F.try_divide(F.col("severe").cast("double"), n_cit.cast("double")) * 100.0).alias("severe_share"),
        "top_tag",
    )
