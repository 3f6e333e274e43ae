"""Nearest neighbours of vectors through several hash tables over learned binary codes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from carelens.llm.vectors import as_matrix, is_finite, unit_rows
from carelens.sources.checkpoints import saved

#: Bits of a code, and of the longest substring: a table has 65,536 buckets at most.
BITS, MOST_PART_BITS = 64, 16


def learn_rotation(units: np.ndarray, rounds: int = 30, seed: int = 3) -> np.ndarray:
    """A matrix whose products with unit vectors lie near their own signs, so that signs lose little.

    The directions of greatest spread are rotated by turns: take the signs, then
    the rotation that brings the vectors closest to them. Vectors with fewer
    than 64 dimensions are rotated several times, from different starts.
    """
    rng = np.random.default_rng(seed)
    _, axes = np.linalg.eigh(units.T @ units)
    axes = axes[:, ::-1][:, :BITS]
    spread, columns = units @ axes, []
    for _ in range(-(-BITS // axes.shape[1])):
        rotation = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(spread.T @ np.where(spread @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        columns.append(axes @ rotation)
    return np.hstack(columns)[:, :BITS]


def substrings(units: np.ndarray, rotation: np.ndarray, part_bits: int) -> np.ndarray:
    """The code of each vector, cut into numbers of ``part_bits`` bits, one column per table."""
    parts = BITS // part_bits
    bits = units @ rotation[:, : parts * part_bits] > 0
    return (bits.reshape(-1, parts, part_bits) @ (1 << np.arange(part_bits))).astype(np.int32)


def flips(part_bits: int, most: int) -> list[int]:
    """All changes of at most ``most`` bits in a substring, as numbers to combine by exclusive or."""
    return [sum(1 << bit for bit in bits) for count in range(most + 1) for bits in combinations(range(part_bits), count)]


def surely_found(cosine: Column, bits: int, radius: int) -> Column:
    """Would vectors nearer than this have codes within ``radius`` bits?

    Codes differ in a bit with the chance angle / pi; the answer leaves room for two standard deviations.
    """
    chance = F.acos(F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0))) / float(np.pi)
    return bits * chance + 2 * F.sqrt(bits * chance * (1 - chance)) <= radius


def nearest_in_group(group: pd.DataFrame, width: int, count: int) -> pd.DataFrame:
    """The ``count`` rows of a group that are nearest to each of its queries; ties go to the smaller id."""
    asks = group["asks"].to_numpy()
    units = unit_rows(as_matrix(group["embedding"].tolist(), width))
    ids = group["vec_id"].to_numpy()
    order = np.argsort(ids[~asks], kind="stable")
    row_ids, rows = ids[~asks][order], units[~asks][order]
    query_ids, queries = ids[asks], units[asks]
    found: list[tuple[np.ndarray, ...]] = []
    for start in range(0, len(queries) if len(rows) else 0, 256):
        names, block = query_ids[start : start + 256], queries[start : start + 256]
        cosines = block @ rows.T
        cosines[names[:, None] == row_ids[None, :]] = -np.inf
        least = np.partition(cosines, -min(count, len(rows)), axis=1)[:, -min(count, len(rows))]
        # Products of equal vectors may differ in their last bits, so near-ties stay until the exact score is known.
        query, row = np.nonzero((cosines >= least[:, None] - 1e-12) & (cosines > -np.inf))
        scores = np.einsum("ij,ij->i", block[query], rows[row])
        best = np.lexsort((row, -scores, query))
        query, row, scores = query[best], row[best], scores[best]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < count
        found.append((names[query[kept]], row_ids[row[kept]], scores[kept]))
    columns = [np.concatenate(parts) for parts in zip(*found)] if found else [[], [], []]
    return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], columns)))


def search_buckets(
    rows: DataFrame, queries: DataFrame, width: int, count: int, row_block: int = 8192, query_block: int = 1024
) -> DataFrame:
    """(query_id, vec_id, score): for each bucket, the nearest of its rows to each query that probes it.

    Only rows of probed buckets move. A full bucket is cut into blocks of rows
    and of queries that meet pair by pair, so no task holds it whole, and each
    group returns its few nearest only. The table of bucket sizes is bounded by
    the number of buckets, 4 x 65,536 at most.
    """
    keys = ["part", "value"]
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / row_block).cast("int").alias("row_blocks"))
    asked = queries.groupBy(*keys).agg(F.ceil(F.count("*") / query_block).cast("int").alias("query_blocks"))
    sizes = F.broadcast(saved(sizes.join(asked, keys)))

    def dealt(table: DataFrame, asks: bool, own: str, other: str) -> DataFrame:
        return table.join(sizes, keys).select(
            *keys,
            F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_blocks")).cast("int").alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block"),
            F.lit(asks).alias("asks"),
            "vec_id",
            "embedding",
        )

    return (
        dealt(rows, False, "row", "query")
        .unionByName(dealt(queries, True, "query", "row"))
        .groupBy(*keys, "row_block", "query_block")
        .applyInPandas(lambda group: nearest_in_group(group, width, count), "query_id long, vec_id long, score double")
    )


def best_of(found: DataFrame, count: int) -> DataFrame:
    """Each query's ``count`` nearest, ranked from 1; a row found in several tables counts once."""
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(nearest_first))
        .where(F.col("rank") <= count)
    )


def nearest_neighbours(
    vectors: DataFrame, asks: Column, count: int = 5, probed_flips: int = 1, sample_rows: int = 16_384
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` vectors of largest cosine to each row for which ``asks`` is true.

    A rotation learned on a sample of ``sample_rows`` turns each vector into a
    binary code of up to 64 bits. It is cut into substrings, longer ones for more
    rows, and every row is indexed by each of them. Two codes that differ in
    fewer than ``probed_flips`` + 1 bits per substring differ in at most
    ``probed_flips`` bits of one of them, so probing all such buckets finds every
    code within that radius; the vectors found are compared in double precision. A query is settled if nearer vectors would have been within the
    radius. For all others the radius grows to the whole code, which takes in
    every row: they are compared with all rows, in blocks.

    ``vectors`` needs ``vec_id`` and ``embedding``. Rows without an id and
    vectors that are null, zero, or hold null or non-finite numbers take no
    part; shorter vectors count as filled with zeros. Rows that repeat an id
    count once, with their nearest vector, and are never neighbours of that id.
    """
    usable = F.col("vec_id").isNotNull() & is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(usable).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.coalesce(asks, F.lit(False)).alias("asks")
    )
    sample = rows.orderBy(F.xxhash64("vec_id", F.lit(9)), "vec_id").select("embedding").limit(sample_rows).toPandas()
    total, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    part_bits = min(max(int(total / 32).bit_length(), 4), MOST_PART_BITS)
    parts = BITS // part_bits
    rotation = learn_rotation(unit_rows(as_matrix(sample["embedding"].tolist(), width)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = substrings(unit_rows(as_matrix(batch.column("embedding").to_pylist(), width)), rotation, part_bits)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(codes), pa.list_(pa.int32()))], [*batch.schema.names, "parts"]
            )

    indexed = saved(rows.mapInArrow(encode, "vec_id long, embedding array<double>, asks boolean, parts array<int>"))
    queries = indexed.where("asks")
    table = indexed.select("vec_id", "embedding", F.posexplode("parts").alias("part", "value"))
    change = F.explode(F.array(*map(F.lit, flips(part_bits, probed_flips))))
    probes = (
        queries.select("vec_id", "embedding", F.posexplode("parts").alias("part", "own"))
        .withColumn("change", change)
        .select("vec_id", "embedding", "part", F.col("own").bitwiseXOR(F.col("change")).alias("value"))
    )
    near = saved(best_of(search_buckets(table, probes, width, count), count))
    sure = surely_found(F.col("score"), parts * part_bits, parts * (probed_flips + 1) - 1)
    settled = near.where((F.col("rank") == count) & sure).select(F.col("query_id").alias("vec_id"))
    everything = [F.lit(0).alias("part"), F.lit(0).alias("value")]
    rest = search_buckets(
        indexed.select("vec_id", "embedding", *everything),
        queries.join(settled, "vec_id", "left_anti").select("vec_id", "embedding", *everything),
        width,
        count,
    )
    return best_of(near.select("query_id", "vec_id", "score").unionByName(rest), count).select("query_id", "rank", "vec_id", "score")
