"""Attributing facilities to owners by operator-name patterns.

A facility belongs to an owner when its upper-cased ``chain_name`` contains a
match of one of the owner's patterns, upper-cased and read as an unanchored
regular expression. Patterns are evaluated against the *distinct* chain names
only, never per facility row: the regular-expression work follows the number
of operator names, while the facility rows meet the result through an equi
join on ``chain_name``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.operators.near_text import runs


def owner_list(owner_patterns: DataFrame, owners: Sequence[str] | None = None) -> DataFrame:
    """The owners to report: the given tickers, upper-cased, or every owner with patterns."""
    if owners is not None:
        spark = owner_patterns.sparkSession
        rows = [(o.upper(),) for o in dict.fromkeys(owners)]
        return spark.createDataFrame(rows, "reit_owner string")
    return owner_patterns.select("reit_owner").where(F.col("reit_owner").isNotNull()).distinct()


def normalized_patterns(owner_patterns: DataFrame, owners: Sequence[str] | None = None, literal: bool = False) -> DataFrame:
    """Distinct (reit_owner, pattern, regex) rows; a pattern repeated within an owner counts once.

    A null pattern matches nothing; an empty pattern, like any empty regular
    expression, matches every name.

    ``regex`` is the upper-cased pattern. With ``literal=True`` the pattern is
    matched as plain text (quoted), which avoids upper-casing escapes such as
    ``\\d`` into ``\\D``.
    """
    pats = owner_patterns.where(F.col("reit_owner").isNotNull() & F.col("pattern").isNotNull())
    if owners is not None:
        pats = pats.where(F.col("reit_owner").isin([o.upper() for o in owners]))
    regex = F.upper(F.col("pattern"))
    if literal:
        regex = F.concat(F.lit("\\Q"), regex, F.lit("\\E"))
    return pats.select("reit_owner", "pattern", regex.alias("regex")).distinct()


def fixed_run(regex: str) -> Column:
    """Three characters that every text matched by a regular expression holds; empty where none can be told.

    Expressions with groups, alternatives, classes, counts or escapes are not
    looked into. In others, whatever may be repeated or left out ends a run.
    """
    plain = ~F.col(regex).rlike(r"[|()\[\]{}\\]")
    required = F.regexp_replace(F.regexp_replace(regex, "(?s).[?*]", "\n"), "[.+^$?*]", "\n")
    return F.when(plain, F.regexp_extract(required, "[^\n]{3}", 0)).otherwise(F.lit(""))


def chain_pattern_matches(chain_names: DataFrame, patterns: DataFrame) -> DataFrame:
    """(reit_owner, pattern, chain_name) for every distinct chain name a pattern reaches.

    Patterns are indexed by three characters that they require, and a name is
    tested only against the patterns whose characters it holds. Patterns
    without such characters are tested against every name.
    """
    names = chain_names.where(F.col("chain_name").isNotNull()).select("chain_name", F.upper("chain_name").alias("name")).distinct()
    keyed = names.select("*", F.explode(runs("name")).alias("run"))
    indexed = patterns.withColumn("run", fixed_run("regex"))
    matches = F.regexp_like("name", "regex")
    reached = keyed.join(indexed, (keyed["run"] == indexed["run"]) & matches)
    others = names.join(indexed.where("run = ''"), matches)
    return reached.select("reit_owner", "pattern", "chain_name").union(others.select("reit_owner", "pattern", "chain_name"))


def owner_chain_map(chain_names: DataFrame, patterns: DataFrame) -> DataFrame:
    """Distinct (reit_owner, chain_name) pairs: which operator names each owner's patterns reach."""
    return chain_pattern_matches(chain_names, patterns).select("reit_owner", "chain_name").distinct()


def owners_of_chains(chain_names: DataFrame, patterns: DataFrame) -> DataFrame:
    """(chain_name, owners): one row per operator name that any owner's patterns reach.

    Operators are few beside their facilities, so the table is broadcast:
    facility rows then stay where they are, however many one operator has.
    """
    owners = F.array_sort(F.collect_list("reit_owner")).alias("owners")
    return F.broadcast(owner_chain_map(chain_names, patterns).groupBy("chain_name").agg(owners))
