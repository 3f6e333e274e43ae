"""Principal directions of an embedding table, and every vector's whitened coordinates along them."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from carelens.llm.spectrum import Spectrum
from carelens.llm.vectors import is_finite
from carelens.sources.checkpoints import saved

#: Variance below this share of the largest counts as none.
NO_VARIANCE = 1e-13


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("levels").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_spectrum(levels: DataFrame, width: int, most_axes: int, together: int = 16) -> Spectrum:
    """Count, sums and spectrum of all vectors in the column ``levels``.

    Each partition takes in its vectors one by one. The partitions' spectra are
    then merged in parallel, ``together`` at a time, until one is left; each holds
    ``width`` times ``most_axes`` numbers at most.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum(width, most_axes)
        for batch in batches:
            for vector in _matrix(batch, width):
                spectrum.add(vector)
        part = pa.array([TaskContext.get().partitionId()], pa.int32())
        yield pa.record_batch([part, pa.array([pickle.dumps(spectrum)], pa.binary())], ["part", "spectrum"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        first, *others = map(pickle.loads, group["spectrum"])
        for other in others:
            first.merge(other)
        return pd.DataFrame({"part": group["part"].iloc[:1], "spectrum": [pickle.dumps(first)]})

    schema, parts = "part int, spectrum binary", levels.rdd.getNumPartitions()
    spectra = saved(levels.mapInArrow(fit, schema))
    while parts > 1:
        parts = -(-parts // together)
        spectra = spectra.withColumn("part", F.expr(f"int(part div {together})")).groupBy("part").applyInPandas(merge, schema)
    merged = spectra.first()
    return pickle.loads(merged["spectrum"]) if merged else Spectrum(width, most_axes)


def covariance_times(levels: DataFrame, spectrum: Spectrum, axes: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance matrix times ``axes``, and its trace, from one pass over the centred vectors."""
    width, count = axes.shape
    mean = spectrum.sums / spectrum.count

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width * count + 1)
        for batch in batches:
            centred = _matrix(batch, width) - mean
            total += np.append(centred.T @ (centred @ axes), (centred**2).sum())
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = levels.mapInArrow(multiply, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    result = cells.orderBy("cell").toPandas()["value"].to_numpy() / spectrum.count
    return result[:-1].reshape(width, count), float(result[-1])


def principal_directions(levels: DataFrame, spectrum: Spectrum, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``count`` greatest eigenvalues of the covariance, their unit eigenvectors, and its trace.

    The axes of ``spectrum`` are improved on the vectors themselves: the best
    directions within their span are taken, and the span is multiplied by the
    covariance, until the error no longer falls. One pass is enough where
    ``spectrum`` kept all axes.
    """
    axes, before = spectrum.axes, np.inf
    while True:
        image, trace = covariance_times(levels, spectrum, axes)
        inside = axes.T @ image
        values, turns = np.linalg.eigh((inside + inside.T) / 2)
        values, turns = values[::-1][:count], turns[:, ::-1][:, :count]
        directions = axes @ turns
        error = np.abs(image @ turns - directions * values).max() / max(values[0], np.finfo(float).tiny)
        if axes.shape[0] == axes.shape[1] or error < 1e-15 or error >= before:
            return values, directions, trace
        axes, before = np.linalg.qr(image)[0], error


def whiten(vectors: DataFrame, components: int = 4, levels_per_unit: int = 256, most_axes: int = 256) -> DataFrame:
    """Each vector's coordinates along the directions of greatest variance, scaled to variance 1.

    Entries are rounded down to whole ``levels_per_unit``-ths, which keeps counts
    and sums exact. Mean and covariance are those of the distinct vectors, so
    copies don't draw the directions towards themselves. Tables wider than
    ``most_axes`` track only that many axes, and take several passes to refine them.

    ``vectors`` needs ``vec_id`` and ``embedding``. Null vectors and those with
    null or non-finite entries are left out; shorter ones count as filled with
    zeros; repeated rows each get their row. The result has ``vec_id``,
    ``n`` distinct vectors, ``deviation`` (sum of the squares of n * level - sum of
    levels, exact; null beyond a long), ``whitened`` and ``explained``, the
    directions' shares of all variance, as arrays with an entry per component,
    and ``identity_error``, the largest difference between the covariance of the
    whitened vectors and the identity. A component without variance has a null
    coordinate and explains 0.
    """
    usable = vectors.where(is_finite("embedding")).select(
        "vec_id", F.transform("embedding", lambda entry: F.floor(entry.cast("double") * levels_per_unit)).alias("levels")
    )
    width = usable.agg(F.max(F.size("levels"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("levels"))
    rows = usable.withColumn("levels", F.concat("levels", zeros))
    distinct = saved(rows.select("levels").distinct())
    components = min(components, width)
    spectrum = fit_spectrum(distinct, width, most_axes)
    n, sums = spectrum.count, spectrum.sums
    scaled, shares, identity_error = np.zeros((width, 0)), np.zeros(0), None
    if spectrum.axes.shape[1]:
        values, directions, trace = principal_directions(distinct, spectrum, components)
        values = values[values > NO_VARIANCE * values[0]]
        scaled, shares = directions[:, : len(values)] / np.sqrt(values), values / trace
        covariance = scaled.T @ covariance_times(distinct, spectrum, scaled)[0]
        identity_error = float(np.abs(covariance - np.eye(len(values))).max())
    missing = components - len(shares)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = _matrix(batch, width) if width else np.zeros((batch.num_rows, 0), np.int64)
            apart = levels * n - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63
            coordinates = (levels - sums / max(n, 1)) @ scaled
            yield pa.record_batch(
                [
                    batch.column("vec_id"),
                    pa.array((apart**2).sum(axis=1), pa.int64(), mask=~fits),
                    pa.array([[*row, *[None] * missing] for row in coordinates.tolist()], pa.list_(pa.float64())),
                ],
                ["vec_id", "deviation", "whitened"],
            )

    placed = rows.mapInArrow(place, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, deviation long, whitened array<double>")
    return placed.select(
        "vec_id",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*map(F.lit, [*shares.tolist(), *[0.0] * missing])).cast("array<double>").alias("explained"),
        F.lit(identity_error).cast("double").alias("identity_error"),
    )
