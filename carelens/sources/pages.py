"""Landed pages of a paged JSON data API.

Each landed row is one fetched page: ``{"count": declared total, "offset": n,
"results": [records]}`` as text, with its dataset id, page offset, fetch time
and a unique page id. A page can be fetched more than once; the latest fetch
of each (dataset, offset) counts, ties going to the larger page id. A body
that is not valid JSON (for example a truncated download) is quarantined and
contributes nothing; it does not hide an earlier valid fetch of that page.

The body is parsed once, into a variant, which both proves it is valid JSON
and yields the typed page. The parser stops after the first JSON value; put
between brackets, a body with anything after its value isn't one element.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

INVALID_JSON = "body is not valid JSON"


def page_schema(record_fields: Sequence[str]) -> T.StructType:
    """Page body schema whose records are flat objects of the given string fields."""
    record = T.StructType([T.StructField(f, T.StringType(), True) for f in record_fields])
    return T.StructType(
        [
            T.StructField("count", T.LongType(), True),
            T.StructField("offset", T.LongType(), True),
            T.StructField("results", T.ArrayType(record), True),
        ]
    )


def json_value(spark: SparkSession, text: str, kind: str, path: str = "") -> tuple[Column, Column]:
    """Whether the column ``text`` is one valid JSON value, and what it holds at ``path``, as type ``kind``.

    JSON may repeat a key, of which the last value counts; the session setting
    that lets variants accept this is switched on.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    valid = F.coalesce(F.size(F.try_variant_get(v, "$", "array<variant>")) == 1, F.lit(False))
    return valid, F.when(valid, F.try_variant_get(v, f"$[0]{path}", kind))


def parse_pages(pages: DataFrame, body_schema: T.StructType) -> DataFrame:
    """Pages with ``valid`` and the typed ``page`` struct (null when the body is not valid JSON)."""
    valid, page = json_value(pages.sparkSession, "body", body_schema.simpleString())
    return pages.select(
        "page_id",
        "dataset_id",
        "page_offset",
        "fetched_at",
        valid.alias("valid"),
        page.alias("page"),
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    """Pages whose body is not valid JSON, with the reason."""
    return parsed.where(~F.col("valid")).select(
        "page_id", "dataset_id", "page_offset", "fetched_at", F.lit(INVALID_JSON).alias("reason")
    )


def latest_valid_pages(parsed: DataFrame) -> DataFrame:
    """The latest valid fetch of each (dataset, offset); ties go to the larger page id.

    Rows are partitioned by (dataset, offset), so each window partition holds
    only the fetches of one page.
    """
    w = Window.partitionBy("dataset_id", "page_offset").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    valid = parsed.where(F.col("valid"))
    return valid.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record of the given parsed pages: ``page_id`` and the record's fields."""
    return pages.select("page_id", F.explode("page.results").alias("r")).select("page_id", "r.*")


def clean_text(c: str):
    """Trimmed text, with empty strings as null."""
    t = F.trim(F.col(c))
    return F.when(t != "", t)


def declared_counts(parsed: DataFrame) -> DataFrame:
    """Per dataset: declared row count, records received, pages received and unparsable pages.

    Each page is reduced to a small summary (validity, declared count, number
    of records) where it is parsed; one window over (dataset, offset) marks
    the counted fetch and one aggregate per dataset finishes, so bodies are
    parsed once and never shuffled.
    """
    summaries = parsed.select(
        "dataset_id",
        "page_offset",
        "fetched_at",
        "page_id",
        "valid",
        F.col("page.count").alias("declared"),
        F.coalesce(F.size("page.results"), F.lit(0)).alias("n_records"),
    )
    w = Window.partitionBy("dataset_id", "page_offset").orderBy(F.desc("valid"), F.desc("fetched_at"), F.desc("page_id"))
    marked = summaries.withColumn("counted", F.col("valid") & (F.row_number().over(w) == 1))
    per_dataset = marked.groupBy("dataset_id").agg(
        F.coalesce(F.max(F.when(F.col("valid"), F.col("declared"))), F.lit(0)).cast("long").alias("declared_count"),
        F.coalesce(F.sum(F.when(F.col("counted"), F.col("n_records"))), F.lit(0)).cast("long").alias("received_records"),
        F.countDistinct(F.when(F.col("valid"), F.col("page_offset"))).cast("long").alias("pages"),
        F.count_if(~F.col("valid")).cast("long").alias("unparsable_pages"),
    )
    return per_dataset.select("dataset_id", "declared_count", "received_records", "pages", "unparsable_pages")


# Fields of one quality-measure record of the provider data source.
QUALITY_MEASURE_FIELDS = [
    "cms_certification_number_ccn",
    "provider_name",
    "state",
    "measure_code",
    "measure_description",
    "resident_type",
    "q1_measure_score",
    "q2_measure_score",
    "q3_measure_score",
    "q4_measure_score",
    "four_quarter_average_score",
    "measure_period",
]


def dataset_records(pages: DataFrame, fields: Sequence[str], filters: dict[str, str] | None = None, columns=None) -> DataFrame:
    """Records of the latest valid fetch of every page, fields trimmed with empty as null.

    ``filters`` keeps records whose field equals the given text; ``columns``
    projects the result (``page_id`` is always kept).
    """
    parsed = parse_pages(pages, page_schema(fields))
    raw = page_records(latest_valid_pages(parsed))
    rows = raw.select("page_id", *[clean_text(f).alias(f) for f in fields])
    for f, v in (filters or {}).items():
        rows = rows.where(F.col(f) == v)
    if columns:
        rows = rows.select("page_id", *[c for c in columns if c != "page_id"])
    return rows
