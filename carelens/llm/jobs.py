"""Corpus jobs over landed tables: ``job(spark, tables_dir) -> DataFrame``, each applying one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from carelens.llm.code_index import nearest_neighbours
from carelens.llm.license_scan import scan_licenses
from carelens.llm.line_frequency import apply_quality_rules
from carelens.llm.lm_scoring import score_texts
from carelens.llm.mixing import mix_sources
from carelens.llm.packing import pack_pieces, token_pieces
from carelens.llm.page_text import extract_main_text
from carelens.llm.phrases import mine_phrases
from carelens.llm.pivot_index import link_vectors
from carelens.llm.quality_classifier import score_quality
from carelens.llm.simhash import simhash_groups
from carelens.llm.substring_dedup import remove_repeated_passages
from carelens.llm.whitening import whiten

#: Relative weights of the sources, in code point order, taken in turn.
SOURCE_WEIGHTS = [3, 1, 2]


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep, by their own repetition and by the lines that they share within their source."""
    return apply_quality_rules(_documents(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_boilerplate_words",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one holds the same 50-word passage."""
    return remove_repeated_passages(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    return mix_sources(_documents(spark, tables_dir), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies that it belongs to."""
    return simhash_groups(_documents(spark, tables_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of 2048 tokens."""
    return pack_pieces(token_pieces(_documents(spark, tables_dir)))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links of each vector, its group, and whether it is the group's first."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return link_vectors(vectors).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every landed web page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select(F.struct("page_id", "url").alias("page"), "html")
    return extract_main_text(pages, key="page").select("page.*", "text", F.length("text").cast("long").alias("n_chars"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from nine in ten of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = _documents(spark, tables_dir)
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four in five."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    return score_quality(docs, labels.select("doc_id", F.col("quality").alias("label"))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of documents that state a licence or reserve rights."""
    return scan_licenses(_documents(spark, tables_dir))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's coordinates along the four directions of greatest variance, a row for each."""
    found = whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    place = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "coordinate")
    return found.select("vec_id", "n", "deviation", "identity_error", place).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        "coordinate.whitened",
        "coordinate.explained",
        "identity_error",
    )


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 firmest phrases of each language of the documents."""
    return mine_phrases(_documents(spark, tables_dir).select("lang", "text"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)
