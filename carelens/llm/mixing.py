"""Mixing sources to target weights: capped water-filling, then seeded whole and fractional repetitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from carelens.llm.line_frequency import BLANK_RUN, words
from carelens.sources.checkpoints import saved

SLICES = 4096


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_epochs: float) -> DataFrame:
    """(source, source_size, target) from a table (source, source_size).

    The sources in code point order, null last, take the ``weights`` in turn.
    ``share`` of all sizes is dealt out by weight; a source is clamped at
    ``most_epochs`` times its size and what it can't take is dealt again among
    the others, until none is above. Sources are clamped in the order of their
    limit per unit of weight, so the level at which the rest stand is found
    from running sums instead of repeated rounds. One row per source is all
    that meets in a task here.
    """
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(ranked) - 1, F.lit(len(weights)))
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (
        sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("limit", F.col("source_size") * F.lit(float(most_epochs)))
        .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", level)
        .withColumn("clamped", F.row_number().over(by_limit))
        .withColumn("fits", F.when(F.col("level") <= F.col("limit_per_weight"), F.struct("clamped", "level")))
        .withColumn("level", F.min("fits").over(everything)["level"])
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.5,
    most_epochs: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """How many words of each document a mix takes, so that every source meets its target.

    All documents of a source are taken as many whole times as fit its target;
    the rest is filled with further documents in a seeded random order. The
    last of those gives only its first words, so the words taken from a source
    equal its target to the nearest word. The same input and seed give the
    same mix.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. The result has
    ``doc_id``, ``source``, ``size`` (words; a null text has none),
    ``source_size``, ``target`` and ``taken``, for every row, repeated rows
    included. No source order needs a sort of all its rows: running sums over
    fixed slices of the order find the slice in which it ends, and only that
    slice is sorted.
    """
    sized = saved(docs.select("doc_id", F.col("source").cast("string"), F.size(words(F.col("text"))).cast("long").alias("size")))
    ordered = sized.withColumn("place", F.xxhash64("doc_id", F.lit(seed))).withColumn(
        "slice", F.pmod("place", F.lit(SLICES)).cast("int")
    )
    slices = ordered.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = saved(source_targets(sizes, weights, share, most_epochs)).withColumn(
        "epochs", F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0))
    ).withColumn("wanted", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    up_to = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("start", F.coalesce(F.sum("slice_size").over(up_to), F.lit(0)))
    same_source = F.col("mix.source").eqNullSafe(F.col("slices.source"))
    plan = (
        starts.alias("slices")
        .join(targets.alias("mix"), same_source)
        .select("slices.source", "slice", "slice_size", "start", "source_size", "target", "epochs", "wanted")
    )
    placed = (
        ordered.alias("mix")
        .join(plan.alias("slices"), same_source & (F.col("mix.slice") == F.col("slices.slice")))
        .select("doc_id", "mix.source", "size", "place", "mix.slice", "slice_size", "start", "source_size", "target", "epochs", "wanted")
    )
    cut = (F.col("start") < F.col("wanted")) & (F.col("wanted") < F.col("start") + F.col("slice_size"))
    inside = Window.partitionBy("source", "slice").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    last = placed.where(cut).withColumn("more", F.greatest(F.lit(0), F.least(F.col("size"), F.col("wanted") - before)))
    others = placed.where(~cut).withColumn("more", F.when(F.col("start") < F.col("wanted"), F.col("size")).otherwise(0))
    return last.unionByName(others).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("more")).alias("taken")
    )


def repetitions(text: Column, size: Column, taken: Column) -> Column:
    """The texts that make up ``taken`` words: whole repetitions, then the first words for the rest.

    A document without words is kept once as it is.
    """
    whole = F.array_repeat(text, F.when(size > 0, F.floor(taken / size)).otherwise(1).cast("int"))
    rest = F.when(size > 0, taken % size).otherwise(0)
    part = F.regexp_replace(text, r"^[\x20\x09-\x0D]+", "")
    first_words = F.array_join(F.slice(F.split(part, BLANK_RUN), F.lit(1), rest.cast("int")), " ")
    return F.when(rest > 0, F.concat(whole, F.array(first_words))).otherwise(whole)
