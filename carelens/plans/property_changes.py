"""The owner-facility table as a record of changes from one monthly snapshot to the next.

Each snapshot adds only the rows that are new, gone or different. The table at
any date is the newest change of every owner and provider up to it, and the
monthly report is counted from the changes alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import norm_text, occupancy_percent
from carelens.operators.grid import dense_cells
from carelens.operators.matching import normalized_patterns, owner_chain_map, owners_of_chains
from carelens.operators.snapshots import CCN
from carelens.plans.histories import BEDS, RESIDENTS

KEYS = ["reit_owner", CCN]
VALUES = ["operator", BEDS, RESIDENTS]
ADDED, REMOVED, CHANGED = "added", "removed", "changed"
CHANGES_SCHEMA = (
    f"snapshot_date date, reit_owner string, {CCN} string, change string, operator string, {BEDS} int, {RESIDENTS} double, occupancy_rate double"
)

REFRESH_PROPERTIES_SQL = """
WITH months AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM facility_snapshots)
),
owned AS (
    SELECT DISTINCT p.reit_owner, s.cms_certification_number_ccn AS ccn, s.snapshot_date, upper(trim(s.chain_name)) AS operator,
           s.number_of_certified_beds AS beds, s.average_number_of_residents_per_day AS residents
    FROM facility_snapshots s JOIN owner_patterns p ON regexp_matches(upper(s.chain_name), upper(p.pattern))
    WHERE p.reit_owner IS NOT NULL
),
kept AS (
    SELECT n.snapshot_date, n.reit_owner, count(b.ccn) AS both_months, count(*) AS present,
           count(*) FILTER (WHERE b.ccn IS NOT NULL AND (n.operator IS DISTINCT FROM b.operator OR n.beds IS DISTINCT FROM b.beds
                                                         OR n.residents IS DISTINCT FROM b.residents)) AS changed
    FROM owned n JOIN months m ON n.snapshot_date = m.snapshot_date
    LEFT JOIN owned b ON b.reit_owner = n.reit_owner AND b.ccn = n.ccn AND b.snapshot_date = m.previous_date
    GROUP BY ALL
),
cells AS (
    SELECT m.snapshot_date, m.previous_date, o.reit_owner
    FROM months m CROSS JOIN (SELECT DISTINCT reit_owner FROM owner_patterns WHERE reit_owner IS NOT NULL) o
)
SELECT c.snapshot_date, c.reit_owner, coalesce(n.present - n.both_months, 0) AS added,
       coalesce(b.present, 0) - coalesce(n.both_months, 0) AS removed, coalesce(n.changed, 0) AS changed,
       coalesce(n.both_months - n.changed, 0) AS unchanged
FROM cells c LEFT JOIN kept n ON n.snapshot_date = c.snapshot_date AND n.reit_owner = c.reit_owner
LEFT JOIN kept b ON b.snapshot_date = c.previous_date AND b.reit_owner = c.reit_owner
"""


def owned_facilities(snapshot: DataFrame, owner_patterns: DataFrame) -> DataFrame:
    """One snapshot's providers per owner whose patterns their operator's name matches."""
    chain_map = owner_chain_map(snapshot.select("chain_name"), normalized_patterns(owner_patterns))
    return snapshot.dropDuplicates([CCN]).join(chain_map, "chain_name").select(*KEYS, norm_text("chain_name").alias("operator"), BEDS, RESIDENTS)


def table_after(changes: DataFrame) -> DataFrame:
    """The owner-facility table that all of ``changes`` lead to."""
    newest = F.max_by(F.struct("change", *VALUES, "occupancy_rate"), "snapshot_date").alias("newest")
    return changes.groupBy(*KEYS).agg(newest).select(*KEYS, "newest.*").where(F.col("change") != REMOVED).drop("change")


def snapshot_changes(before: DataFrame, now: DataFrame, owner_patterns: DataFrame, snapshot_date: Column) -> DataFrame:
    """The rows by which the owner-facility table of a new snapshot differs from that of the snapshot before.

    Providers are compared once, and only what changed is repeated for each owner.
    """
    owners = owners_of_chains(before.select("chain_name").union(now.select("chain_name")), normalized_patterns(owner_patterns))

    def providers(snapshot: DataFrame, name: str) -> DataFrame:
        owned = snapshot.select(CCN, "chain_name", BEDS, RESIDENTS).join(owners.select("chain_name"), "chain_name", "left_semi")
        values = F.struct(norm_text("chain_name").alias("operator"), BEDS, RESIDENTS).alias(name)
        return owned.repartition(CCN).dropDuplicates([CCN]).join(owners, "chain_name").select(CCN, values, F.col("owners").alias(f"owners_{name}"))

    def marked(kind: str, some: Column) -> Column:
        return F.transform(some, lambda owner: F.struct(owner.alias("reit_owner"), F.lit(kind).alias("change")))

    none = F.array().cast("array<string>")
    held, holds = F.coalesce("owners_before", none), F.coalesce("owners_now", none)
    kept = F.when(~F.col("before").eqNullSafe(F.col("now")), F.array_intersect(held, holds)).otherwise(none)
    kinds = {ADDED: F.array_except(holds, held), REMOVED: F.array_except(held, holds), CHANGED: kept}
    rows = providers(before, "before").join(providers(now, "now"), CCN, "full_outer").select(CCN, "now", F.inline(F.concat(*[marked(*kind) for kind in kinds.items()])))
    values = [F.when(F.col("change") != REMOVED, F.col(f"now.{name}")).alias(name) for name in VALUES]
    return rows.select(snapshot_date.cast("date").alias("snapshot_date"), *KEYS, "change", *values).withColumn("occupancy_rate", occupancy_percent())


def change_report(changes: DataFrame, dates: DataFrame, owners: DataFrame) -> DataFrame:
    """Per snapshot and owner, how many facilities were added, removed, changed and left unchanged."""
    kinds = [ADDED, REMOVED, CHANGED]
    counts = changes.groupBy("snapshot_date", "reit_owner").agg(*[F.count_if(F.col("change") == kind).alias(kind) for kind in kinds])
    so_far = Window.partitionBy("reit_owner").orderBy("snapshot_date")
    held = F.sum(F.col(ADDED) - F.col(REMOVED)).over(so_far)
    report = dense_cells(dates, owners, counts, dict.fromkeys(kinds, 0))
    return report.withColumn("unchanged", held - F.col(ADDED) - F.col(CHANGED))
