"""From landed documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents; all but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from carelens.llm.jobs import SOURCE_WEIGHTS
from carelens.llm.line_frequency import apply_quality_rules, without_boilerplate
from carelens.llm.mixing import mix_sources, repetitions
from carelens.llm.packing import pack_pieces, token_pieces
from carelens.llm.simhash import simhash_groups
from carelens.llm.substring_dedup import remove_repeated_passages

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop rejected documents, and boilerplate lines from the others; every row is judged by itself, whatever its id."""
    return (
        apply_quality_rules(docs)
        .where("kept")
        .select("document.*", "boilerplate")
        .withColumn("text", without_boilerplate(F.col("text"), F.col("boilerplate")))
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(COLUMNS)
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Rows that repeat an id and its text count once. Documents without an id
    can't be named in a group, and all stay.
    """
    first = simhash_groups(docs).where("doc_id = component_id").select("doc_id")
    named = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(COLUMNS).union(docs.where("doc_id IS NULL").select(COLUMNS))


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds; documents that lose every word go."""
    return (
        remove_repeated_passages(docs, carry=("lang", "source"))
        .where("n_removed = 0 OR n_removed < n_words")
        .select("doc_id", F.col("kept_text").alias("text"), "carried.lang", "carried.source")
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(COLUMNS)
    )


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat, cut or leave out documents so that each source has its share; a row per repetition.

    Documents are told apart by all their columns, so those without an id, or
    with one that others have too, take part like any other.
    """
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text", "lang", "source"))
    mix = mix_sources(docs.withColumn("doc_id", F.col("row")), SOURCE_WEIGHTS).dropDuplicates(["doc_id"])
    mix = mix.select(F.col("doc_id").alias("row"), "size", "taken").where("taken > 0 OR size = 0")
    return (
        docs.join(mix, "row")
        .withColumn("text", F.explode(repetitions(F.col("text"), F.col("size"), F.col("taken"))))
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(COLUMNS)
    )


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every repetition, cut where it is longer than a sequence, in sequences of 2048 tokens."""
    return pack_pieces(token_pieces(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_duplicates),
    ("substring dedup", repeated_passages),
    ("mixing sources", source_mix),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns is written below the checkpoint folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{folder}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
