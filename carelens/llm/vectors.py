"""Embedding columns as numpy arrays, and the condition that makes a vector usable."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, functions as F


def is_finite(vector: str) -> Column:
    """True where the vector is there and holds neither null nor non-finite numbers."""
    inside = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & inside


def as_matrix(vectors: list, width: int, kind: type = np.float64) -> np.ndarray:
    """One row per vector, filled with zeros up to ``width``."""
    if all(len(vector) == width for vector in vectors):
        return np.array(vectors, kind).reshape(len(vectors), width)
    rows = np.zeros((len(vectors), width), kind)
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow for very large or small numbers."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=np.finfo(float).tiny)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny)
