"""Declared schemas of every table the library reads or produces.

Schemas are declared rather than inferred: inference would turn the provider
number ``015001`` into an integer and lose its leading zero, and it would make
every filing tag a struct field when parsing landed JSON.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
DATE = T.DateType()
MONEY = T.DecimalType(28, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FACILITIES = _struct(
    ("cms_certification_number_ccn", S),
    ("provider_name", S),
    ("provider_address", S),
    ("citytown", S),
    ("state", S),
    ("zip_code", S),
    ("county_name", S),
    ("provider_type", S),
    ("chain_name", S),
    ("ownership_type", S),
    ("overall_rating", I),
    ("health_inspection_rating", I),
    ("staffing_rating", I),
    ("qm_rating", I),
    ("number_of_certified_beds", I),
    ("average_number_of_residents_per_day", D),
    ("total_nurse_staffing_hours_per_resident_per_day", D),
    ("number_of_fines", I),
    ("total_amount_of_fines_in_dollars", D),
    ("date_first_approved", DATE),
    ("processing_date", DATE),
)

OWNER_PATTERNS = _struct(("reit_owner", S), ("pattern", S))

COMPANIES = _struct(("ticker", S), ("cik", L), ("entity_name", S), ("fiscal_year_end", S))

FACTS = _struct(
    ("ticker", S),
    ("taxonomy", S),
    ("tag", S),
    ("unit", S),
    ("cik", L),
    ("start", DATE),
    ("end", DATE),
    ("val", MONEY),
    ("accn", S),
    ("fy", I),
    ("fp", S),
    ("form", S),
    ("filed", DATE),
    ("frame", S),
)

ECON_SERIES = _struct(
    ("series_id", S),
    ("series_name", S),
    ("year", S),
    ("period", S),
    ("period_name", S),
    ("value", D),
    ("latest", B),
)

PROPERTY_LISTINGS = _struct(
    ("listing_id", L),
    ("reit_owner", S),
    ("facility_name", S),
    ("country", S),
    ("state", S),
    ("property_type", S),
    ("bed_count", I),
)

STATEMENT_CELLS = _struct(("ticker", S), ("sheet", S), ("row_no", I), ("col_no", I), ("cell", S))

FACILITY_SNAPSHOTS = _struct(
    ("cms_certification_number_ccn", S),
    ("snapshot_date", DATE),
    ("chain_name", S),
    ("number_of_certified_beds", I),
    ("average_number_of_residents_per_day", D),
)

SUBMISSIONS_DOCUMENTS = _struct(("document_id", L), ("cik", L), ("fetched_at", T.TimestampType()), ("body", S))

API_RESPONSES = _struct(("response_id", L), ("source", S), ("request_key", S), ("fetched_at", T.TimestampType()), ("body", S))

PROPERTY_LIST_LINES = _struct(("line_id", L), ("reit_owner", S), ("file_name", S), ("line_no", I), ("line", S))

STATE_REGIONS = _struct(("state", S), ("region", S))

REIMBURSEMENT_INDEX = _struct(("state", S), ("index", D))

DEFICIENCY_PAGES = _struct(
    ("page_id", L),
    ("dataset_id", S),
    ("page_offset", L),
    ("fetched_at", T.TimestampType()),
    ("body", S),
)

# Fields of one health-deficiency record inside a landed page body. Every
# field arrives as text; dates are parsed after trimming.
DEFICIENCY_RECORD_FIELDS = [
    "cms_certification_number_ccn",
    "provider_name",
    "state",
    "survey_date",
    "survey_type",
    "deficiency_prefix",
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

DEFICIENCY_PAGE_BODY = T.StructType(
    [
        T.StructField("count", L, True),
        T.StructField("offset", L, True),
        T.StructField("results", T.ArrayType(_struct(*[(f, S) for f in DEFICIENCY_RECORD_FIELDS])), True),
    ]
)

TABLES: dict[str, T.StructType] = {
    "facilities": FACILITIES,
    "owner_patterns": OWNER_PATTERNS,
    "companies": COMPANIES,
    "facts": FACTS,
    "econ_series": ECON_SERIES,
    "property_listings": PROPERTY_LISTINGS,
    "statement_cells": STATEMENT_CELLS,
    "state_regions": STATE_REGIONS,
    "reimbursement_index": REIMBURSEMENT_INDEX,
    "deficiency_pages": DEFICIENCY_PAGES,
    "quality_measure_pages": DEFICIENCY_PAGES,
    "facility_snapshots": FACILITY_SNAPSHOTS,
    "submissions_documents": SUBMISSIONS_DOCUMENTS,
    "property_list_lines": PROPERTY_LIST_LINES,
    "api_responses": API_RESPONSES,
}
