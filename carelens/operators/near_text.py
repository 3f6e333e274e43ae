"""Pairs of short texts that differ by a few typing errors.

Texts are compared only if they share one of their rarest runs of three
characters. An edit changes at most three such runs, so two texts within
``most_edits`` of each other share one among the ``3 * most_edits + 1`` rarest
runs of each: no pair is lost, and frequent runs, such as those of a large
city's name, bring nothing together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN = 3
#: Runs are counted in this many hash buckets, which bounds the table of their ranks.
BUCKETS = 1 << 16
#: Half of so few digits tells no addresses apart.
FEW_DIGITS = 4


def runs(text: str) -> Column:
    """The distinct runs of three characters in a text column."""
    places = F.sequence(F.lit(1), F.length(text) - RUN + 1)
    found = F.array_distinct(F.transform(places, lambda place: F.substring(F.col(text), place, F.lit(RUN))))
    return F.when(F.length(text) >= RUN, found).otherwise(F.array().cast("array<string>"))


def _bucket(run: Column) -> Column:
    return F.pmod(F.xxhash64(run), F.lit(BUCKETS)).cast("int")


def run_ranks(texts: DataFrame) -> DataFrame:
    """One row: the array ``ranks``, with the rank of every bucket of runs, rarest first."""
    counts = texts.select(F.explode(runs("text")).alias("run")).groupBy(_bucket(F.col("run")).alias("bucket")).count()
    every = texts.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left")
    # One row per bucket, so this window needs no partitions.
    rank = F.row_number().over(Window.orderBy(F.coalesce("count", F.lit(0)), "bucket"))
    ranked = every.select(F.struct("bucket", rank.alias("rank")).alias("one"))
    return ranked.agg(F.transform(F.array_sort(F.collect_list("one")), lambda one: one["rank"]).alias("ranks"))


def near_pairs(left: DataFrame, right: DataFrame, most_edits: int) -> DataFrame:
    """(left_id, right_id, distance) of all pairs whose ``text`` differs by at most ``most_edits`` edits.

    Both tables need ``id`` and ``text``. Texts with too few runs to share one
    for certain (up to ``3 * most_edits`` of them) also meet all others of that
    kind. Texts are looked up in ``right`` by the runs of ``left``, so the
    smaller table belongs on the left.
    """
    kept = RUN * most_edits + 1
    ranks = F.broadcast(run_ranks(right))  # one row of 65,536 numbers

    def keyed(table: DataFrame) -> DataFrame:
        by_rarity = F.array_sort(
            F.transform("runs", lambda run: F.struct(F.get("ranks", _bucket(run)).alias("rank"), run.alias("run")))
        )
        keys = F.transform(F.slice(by_rarity, 1, kept), lambda one: one["run"])
        few = F.when(F.size("runs") < kept, F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
        return table.withColumn("runs", runs("text")).crossJoin(ranks).select("id", "text", F.explode(F.concat(keys, few)).alias("key"))

    one, other = keyed(left).alias("one"), keyed(right).alias("other")
    distance = F.levenshtein(F.col("one.text"), F.col("other.text"), most_edits)
    close = F.abs(F.length("one.text") - F.length("other.text")) <= most_edits
    return (
        one.join(other, (F.col("one.key") == F.col("other.key")) & close & (distance >= 0))
        .select(F.col("one.id").alias("left_id"), F.col("other.id").alias("right_id"), distance.alias("distance"))
        .distinct()
    )


def _halves(digits: Column) -> Column:
    """Keys of which two runs of digits share one if one edit, or none, turns one into the other.

    What stands before and after the edit is left as it was, and one of the two
    is at least half of the longer run. Runs meet others of the same length and
    of one digit more or less.
    """
    size = F.length(digits)

    def of_longer(longest: Column) -> Column:
        half = F.floor(longest / 2).cast("int")
        sides = F.struct(longest, F.lit(0), F.left(digits, half)), F.struct(longest, F.lit(1), F.right(digits, half))
        keys = F.array(*[F.xxhash64(side) for side in sides])
        return F.when(longest > FEW_DIGITS, keys).otherwise(F.array().cast("array<bigint>"))

    return F.concat(of_longer(size), of_longer(size + 1))


def near_addresses(left: DataFrame, right: DataFrame, most_edits: int) -> DataFrame:
    """Like ``near_pairs``, for distinct texts that hold both names and numbers, such as addresses; ``id`` is the text.

    Names repeat from address to address, and numbers are all alike in their
    short runs, so runs of three characters tell few addresses apart. Of
    ``most_edits`` edits, though, either at most one falls on digits, or at
    most ``most_edits - 2`` on the rest. Addresses therefore meet if their
    digits are nearly equal, or if their names are near, which is found once
    for all addresses with the same names. A pair can only be missed where a
    letter stands for a digit besides several other errors.
    """
    digits, names = F.regexp_replace("text", "[^0-9]+", ""), F.regexp_replace("text", "[0-9 ]+", "")
    one, other = (table.select("text", digits.alias("digits"), names.alias("names")) for table in (left, right))
    near_names = near_pairs(*[side.select(F.col("names").alias("id"), F.col("names").alias("text")).distinct() for side in (one, other)], max(most_edits - 2, 0))
    by_names = (
        one.select(F.col("text").alias("left_id"), F.col("names").alias("left_names"))
        .join(near_names.select(F.col("left_id").alias("left_names"), F.col("right_id").alias("right_names")), "left_names")
        .join(other.select(F.col("text").alias("right_id"), F.col("names").alias("right_names")), "right_names")
        .select("left_id", "right_id")
    )
    keyed = [side.select(F.col("text").alias(name), F.explode(_halves(F.col("digits"))).alias("key")) for side, name in ((one, "left_id"), (other, "right_id"))]
    by_digits = keyed[0].join(keyed[1], "key").select("left_id", "right_id")
    distance = F.levenshtein("left_id", "right_id", most_edits)
    close = F.abs(F.length("left_id") - F.length("right_id")) <= most_edits
    found = by_names.union(by_digits).where(close & (distance >= 0)).select("left_id", "right_id", distance.alias("distance"))
    few = [side.where(F.length("digits") <= FEW_DIGITS).select(F.col("text").alias("id"), "text") for side in (one, other)]
    return found.union(near_pairs(*few, most_edits)).distinct()
