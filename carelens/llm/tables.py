"""Bounded groups, which several corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def in_bounded_groups(rows: DataFrame, keys: list[str], spread_by: str, group_rows: int) -> DataFrame:
    """Repeat rows so that every two rows with equal ``keys`` meet in one small group.

    A key with more than ``group_rows`` rows is cut into blocks of about that
    size, and its rows are repeated once for each other block. The groups are
    then (``keys``, ``first_block``, ``second_block``) and hold two blocks at
    most; ``block`` tells which one a row belongs to. Two rows of different
    blocks meet once; two rows of one block meet in every group of that block,
    of which the one with ``first_block = second_block`` always exists.
    """
    blocks = rows.groupBy(*keys).agg(F.ceil(F.count("*") / F.lit(group_rows)).cast("int").alias("blocks"))
    return (
        rows.join(blocks, keys)
        .withColumn("block", F.pmod(F.xxhash64(spread_by), F.col("blocks")).cast("int"))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first_block", F.least("block", "other_block"))
        .withColumn("second_block", F.greatest("block", "other_block"))
        .drop("blocks", "other_block")
    )
