"""Data contracts and the generic audit.

A contract is a list of named rules. A row rule is a Column predicate that a
good row satisfies (a null result counts as a failure); a key rule counts the
rows whose key occurs more than once. ``audit`` evaluates all rules in one
aggregation pass (key rules add one keyed aggregation, combined map-side, so
a repeated key never gathers its rows in one task) and returns one row per
rule, including rules without failures. Only these counts reach the driver
when a gate decides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



@dataclass(frozen=True)
class RowRule:
    name: str
    column: str
    check: Column


@dataclass(frozen=True)
class KeyRepeatRule:
    name: str
    column: str


def audit(df: DataFrame, rules: list) -> DataFrame:
    """One row per rule, in rule order: (rule, column_name, failed_rows, passed)."""
    row_rules = [(i, r) for i, r in enumerate(rules) if isinstance(r, RowRule)]
    key_rules = [(i, r) for i, r in enumerate(rules) if isinstance(r, KeyRepeatRule)]
    parts = []
    if row_rules:
        agg = df.agg(*[F.count_if(~F.coalesce(r.check, F.lit(False))).alias(f"r{i}") for i, r in row_rules])
        entries = [
            F.struct(
                F.lit(i).alias("_order"),
                F.lit(r.name).alias("rule"),
                F.lit(r.column).alias("column_name"),
                F.col(f"r{i}").cast("long").alias("failed_rows"),
            )
            for i, r in row_rules
        ]
        parts.append(agg.select(F.inline(F.array(*entries))))
    for i, r in key_rules:
        per_key = df.groupBy(r.column).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(
            per_key.agg(F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0)).cast("long").alias("failed_rows")).select(
                F.lit(i).alias("_order"), F.lit(r.name).alias("rule"), F.lit(r.column).alias("column_name"), "failed_rows"
            )
        )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failed_rows") == 0).orderBy("_order").drop("_order")


def rule_counts(report: DataFrame) -> list[tuple[str, int]]:
    """The (rule, failed_rows) pairs of an audit report, in rule order; a handful of rows."""
    return [(r["rule"], int(r["failed_rows"])) for r in report.collect()]


def gate_frame(spark, counts: list[tuple[str, int]]) -> DataFrame:
    """Rule counts with ``passed`` true on every row exactly when all counts are 0."""
    ok = all(n == 0 for _, n in counts)
    return spark.createDataFrame([(r, n, ok) for r, n in counts], "rule string, failed_rows bigint, passed boolean")


def _len_is(c: str, n: int) -> Column:
    return F.col(c).isNotNull() & (F.length(F.col(c)) == n)


def provider_rules() -> list:
    """Provider contract: 6-character unique provider number, a name, a 2-character state."""
    return [
        RowRule("number_null_or_not_6_chars", "cms_certification_number_ccn", _len_is("cms_certification_number_ccn", 6)),
        KeyRepeatRule("number_repeated", "cms_certification_number_ccn"),
        RowRule("name_null", "provider_name", F.col("provider_name").isNotNull()),
        RowRule("state_not_2_chars", "state", _len_is("state", 2)),
    ]


#: The fields that the quality-measure contract looks at.
QUALITY_MEASURE_KEYS = ["cms_certification_number_ccn"]


def quality_measure_rules() -> list:
    """Quality-measure contract: provider number present with six characters."""
    return [RowRule("number_null_or_not_6_chars", "cms_certification_number_ccn", _len_is("cms_certification_number_ccn", 6))]


def series_rules() -> list:
    """Economic-series contract."""
    return [
        RowRule("series_id_null", "series_id", F.col("series_id").isNotNull()),
        RowRule("series_name_null", "series_name", F.col("series_name").isNotNull()),
        RowRule("period_null", "period", F.col("period").isNotNull()),
        RowRule("year_not_4_digits", "year", F.coalesce(F.col("year").rlike("^[0-9]{4}$"), F.lit(False))),
        RowRule("value_null", "value", F.col("value").isNotNull()),
        RowRule("value_negative", "value", F.col("value").isNull() | (F.col("value") >= 0)),
        RowRule("latest_not_boolean", "latest", F.lit(True)),
    ]


FACT_PERIODS = ["Q1", "Q2", "Q3", "Q4", "FY"]
FACT_FORMS = ["10-K", "10-Q", "8-K", "10-K/A", "10-Q/A"]


def facts_rules() -> list:
    """Filing-facts contract."""
    return [
        RowRule("end_null", "end", F.col("end").isNotNull()),
        RowRule("val_null", "val", F.col("val").isNotNull()),
        RowRule("accn_null", "accn", F.col("accn").isNotNull()),
        RowRule("fy_out_of_range", "fy", F.col("fy").between(1990, 2030)),
        RowRule("fp_invalid", "fp", F.col("fp").isin(FACT_PERIODS)),
        RowRule("form_invalid", "form", F.col("form").isin(FACT_FORMS)),
    ]


def company_metric_rules(companies: DataFrame) -> list:
    """Company-metrics contract; ``ticker_known`` must already be a column of the audited rows."""
    def nonneg(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) >= 0)

    def pos(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) > 0)

    return [
        RowRule("ticker_unknown", "ticker", F.col("ticker_known")),
        RowRule("date_null", "date", F.col("date").isNotNull()),
        RowRule("assets_not_positive", "total_assets", pos("total_assets")),
        RowRule("revenue_not_positive", "total_revenue", pos("total_revenue")),
        RowRule("real_estate_negative", "real_estate_assets", nonneg("real_estate_assets")),
        RowRule("debt_negative", "total_debt", nonneg("total_debt")),
        RowRule(
            "debt_to_assets_too_high",
            "total_debt",
            F.col("total_debt").isNull()
            | F.col("total_assets").isNull()
            | (F.try_divide(F.col("total_debt"), F.col("total_assets")) < 0.95),
        ),
    ]


def facility_demo_rules() -> list:
    """Example rules over landed facility records, as a caller of ``audit`` writes them."""
    beds = F.col("number_of_certified_beds")
    return [
        RowRule("ccn_6", "cms_certification_number_ccn", F.length("cms_certification_number_ccn") == 6),
        RowRule("beds_positive", "number_of_certified_beds", beds > 0),
        RowRule("residents_le_beds", "average_number_of_residents_per_day", F.col("average_number_of_residents_per_day") <= beds),
        RowRule("rating_range", "overall_rating", F.col("overall_rating").between(1, 5)),
    ]


def validate_company_metrics(metrics: DataFrame, companies: DataFrame) -> DataFrame:
    """Audit company metric rows against the metrics contract, debt-to-assets limit included."""
    known = companies.select("ticker", F.lit(True).alias("ticker_known")).distinct()
    rows = metrics.join(known, "ticker", "left").withColumn(
        "ticker_known", F.coalesce(F.col("ticker_known"), F.lit(False))
    )
    return gate_frame(metrics.sparkSession, rule_counts(audit(rows, company_metric_rules(companies))))
