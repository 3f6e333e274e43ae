"""How tenants tie owners to each other, directly and through chains of shared tenants."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import norm_text, sum_or_zero
from carelens.plans.histories import BEDS
from carelens.plans.properties import facilities_by_chain
from carelens.plans.properties_sql import PROPERTIES_CTE
from carelens.sources.checkpoints import saved

#: What chains longer than those followed may still add to an owner's links.
REMAINDER = 1e-12
#: Owners along each side of a block, which takes 2 MB.
BLOCK = 512
BLOCKS_SCHEMA = "down int, across int, link binary, total binary"

OWNER_CONTAGION_SQL = PROPERTIES_CTE.replace("WITH", "WITH RECURSIVE", 1) + """,
held AS (
    SELECT reit_owner, operator, CAST(sum(number_of_certified_beds) AS DOUBLE) AS beds
    FROM properties GROUP BY ALL HAVING sum(number_of_certified_beds) > 0
),
shares AS (
    SELECT *, beds / sum(beds) OVER (PARTITION BY reit_owner) AS of_owner, beds / sum(beds) OVER (PARTITION BY operator) AS of_operator
    FROM held
),
direct AS (
    SELECT a.reit_owner AS a, b.reit_owner AS b, sum(a.of_owner * b.of_operator) AS link
    FROM shares a JOIN shares b ON a.operator = b.operator GROUP BY ALL
),
chains AS (
    SELECT DISTINCT a, a AS b, 0 AS steps, CAST(0.15 AS DOUBLE) AS link FROM direct
    UNION ALL
    SELECT c.a, d.b, c.steps + 1, 0.85 * sum(c.link * d.link)
    FROM chains c JOIN direct d ON c.b = d.a WHERE c.steps < 170 GROUP BY c.a, d.b, c.steps + 1
)
SELECT c.a AS reit_owner, c.b AS linked_owner, coalesce(any_value(d.link), 0) AS direct_link, sum(c.link) AS total_link
FROM chains c LEFT JOIN direct d ON c.a = d.a AND c.b = d.b GROUP BY c.a, c.b
"""


def operator_holdings(facilities: DataFrame, owner_patterns: DataFrame) -> DataFrame:
    """Beds per owner and operator's name, added up before facilities meet their owners."""
    beds = facilities_by_chain(facilities, owner_patterns, [], F.sum(BEDS).alias(BEDS))
    return beds.select(F.explode("owners").alias("reit_owner"), norm_text("chain_name").alias("operator"), BEDS)


def _in_blocks(pairs: DataFrame) -> DataFrame:
    """Numbered owners' links and totals as square blocks; blocks without any are left out."""

    def block(key, rows: pd.DataFrame) -> pd.DataFrame:
        values = np.zeros((2, BLOCK, BLOCK))
        values[:, rows["a"] % BLOCK, rows["b"] % BLOCK] = rows["link"], rows["total"]
        return pd.DataFrame([(*key, values[0].tobytes(), values[1].tobytes())])

    place = [F.floor(F.col(name) / BLOCK).cast("int").alias(to) for name, to in (("a", "down"), ("b", "across"))]
    return pairs.groupBy(*place).applyInPandas(block, BLOCKS_SCHEMA)


def _longer_chains(key, rows: pd.DataFrame) -> pd.DataFrame:
    """One block after following chains twice as long: links times links, and totals plus links times totals."""
    links, totals = np.zeros((2, BLOCK, BLOCK))
    for link, next_link, next_total in zip(rows["link"], rows["next_link"], rows["next_total"]):
        total = np.frombuffer(next_total).reshape(BLOCK, BLOCK)
        if link is None:
            totals += total
        else:
            step = np.frombuffer(link).reshape(BLOCK, BLOCK)
            links += step @ np.frombuffer(next_link).reshape(BLOCK, BLOCK)
            totals += step @ total
    return pd.DataFrame([(*key, links.tobytes(), totals.tobytes())])


def _pairs_of(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for some in blocks:
        for down, across, total in zip(some["down"], some["across"], some["total"]):
            totals = np.frombuffer(total).reshape(BLOCK, BLOCK)
            a, b = totals.nonzero()
            yield pd.DataFrame({"a": a + down * BLOCK, "b": b + across * BLOCK, "total": totals[a, b]})


def direct_links(properties: DataFrame) -> DataFrame:
    """(owner, linked, link): the share of an owner's beds that its operators also run for another owner.

    Each operator's share of the owner's beds counts by the other owner's share
    of all owners' beds at that operator; an owner is linked with itself too.
    """
    held = properties.groupBy("reit_owner", "operator").agg(sum_or_zero(BEDS).alias("beds")).where("beds > 0")

    def share_of(key: str):
        return F.col("beds") / F.sum("beds").over(Window.partitionBy(key))

    shares = held.select("reit_owner", "operator", share_of("reit_owner").alias("of_owner"), share_of("operator").alias("of_operator"))
    others = shares.select("operator", F.col("reit_owner").alias("linked"), F.col("of_operator").alias("theirs"))
    pairs = shares.select(F.col("reit_owner").alias("owner"), "operator", "of_owner").join(others, "operator")
    return pairs.groupBy("owner", "linked").agg(F.sum(F.col("of_owner") * F.col("theirs")).alias("link"))


def owner_contagion(properties: DataFrame, passed_on: float = 0.85) -> DataFrame:
    """Per pair of owners that shared operators connect: their direct and their total link.

    The total adds up the links over chains of every length, each step passing
    on the share ``passed_on``. Chains are followed in doubling lengths: from
    the totals of less than n steps (``total``) and the links of exactly n
    steps (``link``) one join gives those of 2n, so eight joins cover 256 steps.
    Chains soon tie most owners to most others, so the joins multiply blocks of
    owners, not single pairs.
    """
    if not 0 < passed_on < 1:
        raise ValueError(f"passed_on must lie between 0 and 1, not be {passed_on}")
    direct = saved(direct_links(properties))
    # One row per owner, so this window needs no partitions.
    numbers = direct.select("owner").distinct().withColumn("a", F.row_number().over(Window.orderBy("owner")) - 1)
    linked_numbers = numbers.select(F.col("owner").alias("linked"), F.col("a").alias("b"))
    itself = F.when(F.col("owner") == F.col("linked"), 1.0 - passed_on).otherwise(0.0)
    numbered = direct.join(numbers, "owner").join(linked_numbers, "linked")
    links, left = saved(_in_blocks(numbered.select("a", "b", (F.col("link") * passed_on).alias("link"), itself.alias("total")))), passed_on
    while left > REMAINDER:
        onward = links.select(F.col("down").alias("through"), "across", F.col("link").alias("next_link"), F.col("total").alias("next_total"))
        longer = links.select("down", F.col("across").alias("through"), "link").join(onward, "through").drop("through")
        shorter = links.select("down", F.lit(None).cast("binary").alias("link"), "across", F.lit(None).cast("binary").alias("next_link"), F.col("total").alias("next_total"))
        links = saved(longer.unionByName(shorter).groupBy("down", "across").applyInPandas(_longer_chains, BLOCKS_SCHEMA))
        left *= left
    totals = links.select("down", "across", "total").mapInPandas(_pairs_of, "a long, b long, total double")
    named = totals.join(numbers, "a").join(linked_numbers, "b")
    return named.join(direct.withColumnRenamed("link", "direct_link"), ["owner", "linked"], "left").select(
        F.col("owner").alias("reit_owner"),
        F.col("linked").alias("linked_owner"),
        F.coalesce("direct_link", F.lit(0.0)).alias("direct_link"),
        F.col("total").alias("total_link"),
    )
