"""Quality rules: lines that many documents of one host share are boilerplate; documents made of them go."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
WINDOW = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use).getItem(0)


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than the ASCII blanks; none for null."""
    return _let(
        F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS)),
        lambda trimmed: F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN)),
    )


def _covered(positions: Column) -> Column:
    """Words covered by windows that start at these ascending positions."""
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    return F.aggregate(
        positions,
        start,
        lambda seen, at: F.struct(
            (seen["covered"] + at + WINDOW - F.greatest(seen["end"], at)).alias("covered"), (at + WINDOW).alias("end")
        ),
        lambda seen: seen["covered"],
    )


def _repeated_positions(windows: Column) -> Column:
    """Ascending positions of the window hashes that occur twice or more."""
    placed = F.array_sort(F.transform(windows, lambda value, at: F.struct(value.alias("value"), at.alias("at"))))

    def shared(ordered: Column) -> Column:
        def same(one: Column, other: Column) -> Column:
            return F.coalesce(one["value"] == other["value"], F.lit(False))

        twice = F.filter(
            ordered, lambda one, i: same(one, F.get(ordered, i - 1)) | same(one, F.get(ordered, i + 1))
        )
        return F.array_sort(F.transform(twice, lambda one: one["at"]))

    return _let(placed, shared)


def repeated_words(all_words: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in the text, first occurrences included."""
    hashes = F.transform(all_words, lambda word: F.xxhash64(word))
    windows = _let(
        hashes,
        lambda h: F.transform(
            F.sequence(F.lit(1), F.size(h) - WINDOW + 1), lambda i: F.xxhash64(F.slice(h, i, F.lit(WINDOW)))
        ),
    )
    covered = _let(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered(_repeated_positions(w))),
    )
    return F.when(F.size(all_words) < WINDOW, 0).otherwise(covered)


def text_measures(text: Column) -> Column:
    """Struct of the measures that one text gives: word, symbol, repeated-line and repeated-word counts."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return _let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )


def _normal_lines(text: Column) -> Column:
    """Lines that hold a word: lower case, digits as 0, blanks as one space."""
    plain = F.translate(F.lower(text), "123456789", "000000000")
    trimmed = F.transform(
        F.split(plain, "\n"), lambda line: F.btrim(F.regexp_replace(line, BLANK_RUN, " "), F.lit(" "))
    )
    return F.filter(trimmed, lambda line: line != "")


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    least_documents: int = 10,
    most_share: float = 0.01,
    least_words: int = 20,
    most_repeated_percent: int = 30,
    most_removed: float = 0.5,
) -> DataFrame:
    """Judge documents by their own repetition and by the lines they share within a host.

    A normalised line is boilerplate where more than ``least_documents``
    different texts of one host, and more than ``most_share`` of all its different
    texts, hold it. Exact copies count as one text, and the host's smallest
    ``doc_id`` with the line keeps it, so that nothing vanishes altogether.
    A document is rejected if it has fewer than ``least_words`` words, if
    repeated 8-word windows cover more than ``most_repeated_percent`` of them, or if
    boilerplate lines hold more than ``most_removed`` of them.

    ``docs`` needs ``doc_id``, ``text`` and the host column. The result has one
    row per row of ``docs``: ``document`` (a struct of all its columns),
    ``doc_id``, the measures, ``n_boilerplate_words``, ``boilerplate`` (hashes
    of the removed lines), ``base_failed`` and ``kept``. A null text counts as
    empty, a null host as one host of its own; a document without an id loses
    no lines; repeated rows of one id count as one document.
    """
    lines = docs.select(
        "doc_id",
        F.xxhash64(F.coalesce(F.col(host).cast("string"), F.lit("")), F.col(host).isNull()).alias("host"),
        F.xxhash64("text").alias("content"),
        F.posexplode(_normal_lines(F.col("text"))).alias("position", "line"),
    ).select(
        "doc_id",
        "host",
        "content",
        "position",
        F.xxhash64("line").alias("line"),
        F.size(F.split("line", " ")).alias("words"),
    )
    hosts = docs.groupBy(
        F.xxhash64(F.coalesce(F.col(host).cast("string"), F.lit("")), F.col(host).isNull()).alias("host")
    ).agg(F.count_distinct(F.xxhash64(F.coalesce("text", F.lit("")))).alias("texts"))
    frequent = (
        lines.groupBy("host", "line")
        .agg(F.count_distinct("content").alias("holders"), F.min("doc_id").alias("first_holder"))
        .where(F.col("holders") > least_documents)
        .join(hosts, "host")
        .where(F.col("holders") > most_share * F.col("texts"))
        .select("host", "line", "first_holder")
    )
    removed = (
        lines.drop("content")
        .join(frequent, ["host", "line"])
        .where("doc_id > first_holder")
        .dropDuplicates(["doc_id", "position"])
        .groupBy("doc_id")
        .agg(F.sum("words").alias("n_boilerplate_words"), F.collect_set("line").alias("boilerplate"))
    )
    measured = docs.select(F.struct("*").alias("document"), "doc_id", text_measures(F.col("text")).alias("measures"))
    n_words, removed_words = F.col("n_words"), F.coalesce("n_boilerplate_words", F.lit(0))
    return (
        measured.select("document", "doc_id", "measures.*")
        .join(removed, "doc_id", "left")
        .withColumn("n_boilerplate_words", removed_words)
        .withColumn("base_failed", (n_words < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * n_words))
        .withColumn("kept", ~F.col("base_failed") & (removed_words <= most_removed * n_words))
    )


def without_boilerplate(text: Column, boilerplate: Column) -> Column:
    """The text without the lines whose hashes are in ``boilerplate`` (null: none)."""

    def stays(line: Column) -> Column:
        plain = F.btrim(
            F.regexp_replace(F.translate(F.lower(line), "123456789", "000000000"), BLANK_RUN, " "), F.lit(" ")
        )
        return ~F.array_contains(boilerplate, F.xxhash64(plain))

    return F.when(boilerplate.isNull(), text).otherwise(F.array_join(F.filter(F.split(text, "\n"), stays), "\n"))
