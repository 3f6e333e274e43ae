"""The owner-facility ``properties`` table and the record-level facility queries.

``build_properties`` is the input of every portfolio, occupancy, geography and
tenant analysis: one row per owner and current facility, with the state and
operator name normalized and an uncapped occupancy percent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import capped_occupancy_fraction, norm_text, occupancy_percent
from carelens.operators.matching import chain_pattern_matches, normalized_patterns, owners_of_chains
from carelens.operators.snapshots import CCN, current_facilities

PROPERTY_SOURCE_COLUMNS = [
    CCN,
    "provider_name",
    "citytown",
    "state",
    "chain_name",
    "ownership_type",
    "overall_rating",
    "number_of_certified_beds",
    "average_number_of_residents_per_day",
    "processing_date",
]

PROPERTY_COLUMNS = [
    "reit_owner",
    CCN,
    "provider_name",
    "citytown",
    "state",
    "chain_name",
    "operator",
    "ownership_type",
    "overall_rating",
    "number_of_certified_beds",
    "average_number_of_residents_per_day",
    "occupancy_rate",
]


def with_occupancy_rate(facilities: DataFrame) -> DataFrame:
    """Every record plus ``occupancy_rate`` = residents / beds * 100, uncapped.

    Null when residents or beds is null or beds is 0. A column of that name
    already present is kept as it is.
    """
    if "occupancy_rate" in facilities.columns:
        return facilities
    return facilities.withColumn("occupancy_rate", occupancy_percent())


def with_guarded_ratios(facilities: DataFrame) -> DataFrame:
    """Every record plus ``occupancy_fraction``: residents / beds capped at 1, 0 when beds <= 0."""
    return facilities.withColumn("occupancy_fraction", capped_occupancy_fraction())


def build_properties(
    facilities: DataFrame,
    owner_patterns: DataFrame,
    owners: Sequence[str] | None = None,
    literal: bool = False,
    extra_columns: Sequence[str] = (),
    parts: int | None = None,
) -> DataFrame:
    """Attribute current facilities to owners by operator-name patterns.

    One row per owner and facility; a facility reached by two owners' patterns
    appears under both. The plan: latest record per provider (one aggregation
    keyed by provider number), distinct chain names matched against the
    patterns, and a broadcast join of the facilities to each chain's owners.
    ``extra_columns`` carries further facility columns through, after the
    standard ones. With ``parts``, facilities are dealt out in so many parts by
    operator before they are repeated for each owner.
    """
    extras = [c for c in extra_columns if c not in PROPERTY_SOURCE_COLUMNS]
    current = current_facilities(facilities, PROPERTY_SOURCE_COLUMNS + extras)
    patterns = normalized_patterns(owner_patterns, owners, literal)
    chain_owners = owners_of_chains(facilities.select("chain_name"), patterns)
    if parts:
        owned = current.join(chain_owners.select("chain_name"), "chain_name", "left_semi")
        current = owned.repartitionByRange(parts, "chain_name", CCN)
    joined = current.join(chain_owners, "chain_name").withColumn("reit_owner", F.explode("owners"))
    return joined.select(
        "reit_owner",
        CCN,
        "provider_name",
        "citytown",
        norm_text("state").alias("state"),
        "chain_name",
        norm_text("chain_name").alias("operator"),
        "ownership_type",
        "overall_rating",
        "number_of_certified_beds",
        "average_number_of_residents_per_day",
        occupancy_percent().alias("occupancy_rate"),
        *extras,
    )


def owned_rows(facilities: DataFrame, owner_patterns: DataFrame, owners: Sequence[str] | None = None) -> int:
    """At most how many rows ``build_properties`` has, counted from the landed records per operator name."""
    chain_owners = owners_of_chains(facilities.select("chain_name"), normalized_patterns(owner_patterns, owners))
    records = facilities.groupBy("chain_name").count().join(chain_owners, "chain_name")
    return records.agg(F.coalesce(F.sum(F.col("count") * F.size("owners")), F.lit(0))).first()[0]


def facilities_by_chain(facilities: DataFrame, owner_patterns: DataFrame, keys: Sequence[str | Column], *sums: Column) -> DataFrame:
    """``sums`` over the current facilities of each operator name that has owners, by ``keys``, with the list ``owners``.

    Facilities are added up before they meet the owners, so that none is
    repeated for each of its owners.
    """
    current = current_facilities(facilities, PROPERTY_SOURCE_COLUMNS)
    owners = owners_of_chains(facilities.select("chain_name"), normalized_patterns(owner_patterns))
    return current.groupBy("chain_name", *keys).agg(*sums).join(owners, "chain_name")


def match_facilities(facilities: DataFrame, owner_patterns: DataFrame, owner: str) -> DataFrame:
    """Current facilities whose operator name one owner's patterns reach."""
    props = build_properties(facilities, owner_patterns, owners=[owner])
    return props.select("reit_owner", CCN, "chain_name")


def match_facilities_to_patterns(facilities: DataFrame, patterns: Sequence[str], owner: str = "") -> DataFrame:
    """Current facilities matched by an explicit pattern list, tagged with ``owner``."""
    spark = facilities.sparkSession
    pats = spark.createDataFrame([(owner.upper(), p) for p in patterns], "reit_owner string, pattern string")
    return match_facilities(facilities, pats, owner)


def owner_operator_links(facilities: DataFrame, owner_patterns: DataFrame) -> DataFrame:
    """Which chain names each owner's patterns reach, with current facility counts.

    A pattern that reaches nothing keeps one row with a null chain name and 0.
    """
    current = current_facilities(facilities, [CCN, "chain_name", "processing_date"])
    chain_counts = current.where(F.col("chain_name").isNotNull()).groupBy("chain_name").agg(F.count(F.lit(1)).alias("facilities"))
    patterns = normalized_patterns(owner_patterns)
    hits = chain_pattern_matches(chain_counts.select("chain_name"), patterns)
    hits = hits.join(chain_counts, "chain_name", "inner")
    all_patterns = patterns.select("reit_owner", "pattern")
    linked = all_patterns.join(hits, ["reit_owner", "pattern"], "left")
    return linked.select(
        "reit_owner",
        "pattern",
        "chain_name",
        F.coalesce(F.col("facilities"), F.lit(0)).cast("long").alias("facilities"),
    )
