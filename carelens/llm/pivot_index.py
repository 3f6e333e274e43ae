"""Near-duplicate vectors, found through lists of shared nearest pivots and verified by cosine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carelens.llm.components import components
from carelens.llm.tables import in_bounded_groups
from carelens.sources.checkpoints import saved


def _unit_rows(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """Unit vectors in double precision, cut or filled with zeros to ``width``."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector[:width]
    largest = np.abs(rows).max(axis=1, keepdims=True, initial=0)
    rows /= np.where(largest > 0, largest, 1)
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)


def far_apart(units: np.ndarray, count: int, least_cosine: float) -> np.ndarray:
    """Up to ``count`` of the unit vectors, each the farthest from those chosen before it.

    A crowd of near copies thus gets few pivots, so that its members agree on
    their nearest ones. The choice ends once all vectors are near a chosen one.
    """
    closest, chosen = np.full(len(units), -np.inf), []
    while len(chosen) < count and (closest < least_cosine).any():
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, units @ units[chosen[-1]])
    return units[chosen]


def nearest_pivots(units: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """The numbers of each vector's ``count`` nearest pivots, nearest first."""
    return np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :count]


def links_in_list(group: pd.DataFrame, pivot_count: int, least_shared: int, least_cosine: float) -> pd.DataFrame:
    """Links between the vectors of one pivot's list, or of two blocks of it.

    A pair is a candidate if it shares enough pivots, and belongs to the list
    of the smallest pivot that it shares, so that no link counts twice. Instead
    of all pairs, each vector gets the number of vectors that it links to and
    one link that keeps its group connected.
    """
    vectors = group["embedding"].tolist()
    units = _unit_rows(vectors, len(vectors[0]))
    near = np.stack(group["pivots"].tolist())
    member = np.zeros((len(near), pivot_count), np.float32)
    np.put_along_axis(member, near, 1, axis=1)
    smaller = member[:, : group["pivot"].iloc[0]]
    linked = (units @ units.T >= least_cosine) & (member @ member.T >= least_shared) & (smaller @ smaller.T == 0)
    block = group["block"].to_numpy()
    if group["first_block"].iloc[0] != group["second_block"].iloc[0]:
        linked &= block[:, None] != block[None, :]
    np.fill_diagonal(linked, False)
    ids, label = group["first_id"].to_numpy(), group["first_id"].to_numpy()
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == label).all():
            break
        label = lower
    found = linked.any(axis=1)
    return pd.DataFrame({"first_id": ids, "n_links": linked @ group["copies"].to_numpy(), "link_to": label})[found]


def link_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.93,
    pivots: int = 256,
    nearest: int = 12,
    least_shared: int = 3,
    list_rows: int = 1000,
) -> DataFrame:
    """(vec_id, n_links, component_id): each vector's direct links and the smallest id reachable by links.

    Vectors link if their labels are equal and their cosine is at least
    ``least_cosine``. Every distinct vector is described by its ``nearest`` of
    ``pivots`` reference vectors, which lie far apart in a sample drawn by hash;
    those that share ``least_shared`` or more meet in an inverted list and are
    compared in double precision. Long lists are cut into blocks that are compared pairwise.
    Exact copies are counted, not compared.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``. A vector that is
    null, zero, or holds null or non-finite numbers, and one without a label,
    links with nothing; so do vectors of different lengths.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    distinct = saved(
        rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    sample = distinct.orderBy(F.xxhash64("first_id", F.lit(5))).select("embedding").limit(16 * pivots).collect()
    width = max((len(row.embedding) for row in sample), default=1)
    points = far_apart(_unit_rows([np.array(row.embedding) for row in sample], width), pivots, least_cosine)
    nearest, least_shared = min(nearest, len(points)), min(least_shared, len(points))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _unit_rows([np.array(vector) for vector in batch.column("embedding").to_pylist()], width)
            near = nearest_pivots(units, points, nearest).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(near), pa.list_(pa.int32()))], [*batch.schema.names, "pivots"]
            )

    kind = distinct.schema["label"].dataType.simpleString()
    described = distinct.mapInArrow(
        describe, f"label {kind}, embedding array<double>, first_id long, copies long, pivots array<int>"
    )
    lists = described.withColumn("pivot", F.explode("pivots")).withColumn("width", F.size("embedding"))
    keys = ["label", "width", "pivot"]
    links = saved(
        in_bounded_groups(lists, keys, "first_id", list_rows)
        .groupBy(*keys, "first_block", "second_block")
        .applyInPandas(
            lambda group: links_in_list(group, len(points), least_shared, least_cosine),
            "first_id long, n_links long, link_to long",
        )
    )
    groups = components(links.select("first_id", "link_to")).withColumnRenamed("node", "first_id")
    counted = (
        distinct.join(links.groupBy("first_id").agg(F.sum("n_links").alias("others")), "first_id", "left")
        .join(groups, "first_id", "left")
        .select("label", "embedding", "copies", "others", F.coalesce("component_id", "first_id").alias("component_id"))
    )
    return rows.join(counted, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
