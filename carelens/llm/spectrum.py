"""Eigenvalues and eigenvectors of a scatter matrix, kept up to date one vector at a time."""

from __future__ import annotations

import numpy as np

#: Relative size below which a direction or a gap between eigenvalues counts as rounding.
TINY = 8 * np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of 1 + sum(weights / (poles - x)) = 0, one after each pole, for rising poles and weights above 0.

    Each root is returned as the number of its nearest pole and the distance
    from it, which keeps its distances to all poles exact. All roots are
    sought at once: each step fits both sides of the sum by a simple fraction,
    and halves the bracket where that leads out of it.
    """
    count = len(poles)
    after = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (poles + after) / 2
    at_middle = 1 + (weights / (poles - middle[:, None])).sum(axis=1)
    nearest = np.arange(count) + ((at_middle < 0) & (np.arange(count) < count - 1))
    from_pole = poles - poles[nearest][:, None]
    low = np.where(at_middle < 0, middle, poles) - poles[nearest]
    high = np.where(at_middle < 0, after, middle) - poles[nearest]
    found, x, own = np.empty(count), (low + high) / 2, np.arange(count)
    until_own = np.tri(count)
    while True:
        gaps = from_pole - x[:, None]
        terms = weights / gaps
        value, size = 1 + terms.sum(axis=1), 1 + np.abs(terms).sum(axis=1)
        found[own] = x
        open_roots = (np.abs(value) > TINY * size) & (high - low > TINY * np.abs(x))
        if not open_roots.any():
            return nearest, found
        own, value, gaps, terms = own[open_roots], value[open_roots], gaps[open_roots], terms[open_roots]
        low = np.where(value < 0, x[open_roots], low[open_roots])
        high = np.where(value < 0, high[open_roots], x[open_roots])
        from_pole, until_own, x = from_pole[open_roots], until_own[open_roots], x[open_roots]
        slopes = terms / gaps
        left = np.einsum("ij,ij->i", slopes, until_own)
        right = slopes.sum(axis=1) - left
        rows = np.arange(len(own))
        near, far = gaps[rows, own], gaps[rows, np.minimum(own + 1, count - 1)]
        a = (near + far) * value - near * far * (left + right)
        b = near * far * value
        c = value - near * left - far * right
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            move = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            # After the last pole there is no other: one fraction and a constant are left.
            move = np.where(own == count - 1, near * value / (value - near * left), move)
        x = np.where((x + move > low) & (x + move < high), x + move, (low + high) / 2)


class Spectrum:
    """Count, sums and spectrum of a set of vectors: scatter = axes @ diag(values) @ axes.T, values rising.

    ``axes`` grows from no column to ``most_axes`` columns at most; beyond that
    the weakest direction is dropped.
    """

    def __init__(self, width: int, most_axes: int):
        self.count, self.sums = 0, np.zeros(width, np.int64)
        self.values, self.axes, self.most_axes = np.zeros(0), np.zeros((width, 0)), most_axes

    def add(self, vector: np.ndarray) -> None:
        """Take in one vector of whole numbers, centred on the mean of those before it."""
        if self.count:
            self.update(vector - self.sums / self.count, self.count / (self.count + 1))
        self.count, self.sums = self.count + 1, self.sums + vector

    def merge(self, other: Spectrum) -> None:
        """Take in another set: a rank-one update for each of its directions, and one for the distance of the means."""
        for value, axis in zip(other.values, other.axes.T):
            self.update(axis, value)
        if self.count and other.count:
            apart = other.sums / other.count - self.sums / self.count
            self.update(apart, self.count * other.count / (self.count + other.count))
        self.count, self.sums = self.count + other.count, self.sums + other.sums

    def update(self, vector: np.ndarray, factor: float) -> None:
        """scatter += factor * vector @ vector.T"""
        vector = vector * np.sqrt(factor)
        length = np.linalg.norm(vector)
        if not length:
            return
        along = self.axes.T @ vector
        rest = vector - self.axes @ along
        again = self.axes.T @ rest  # a second pass keeps the new axis at right angles
        along, rest = along + again, rest - self.axes @ again
        size = np.linalg.norm(rest)
        if self.axes.shape[1] < len(vector) and size > TINY * length:
            self.axes = np.column_stack((rest / size, self.axes))
            self.values, along = np.append(0.0, self.values), np.append(size, along)
        self._deflate_and_solve(along)
        if len(self.values) > self.most_axes:
            self.values, self.axes = self.values[1:], self.axes[:, 1:]

    def _deflate_and_solve(self, along: np.ndarray) -> None:
        values, axes = self.values, self.axes
        scale = max(values[-1], along @ along)
        # Axes with equal values may be turned among themselves, so that one of them takes the whole update.
        edges = np.concatenate(([0], np.flatnonzero(np.diff(values) > TINY * scale) + 1, [len(values)]))
        for equal in np.flatnonzero(np.diff(edges) > 1):
            group = np.arange(edges[equal], edges[equal + 1])
            size = np.linalg.norm(along[group])
            if size:
                mirror = along[group].copy()
                mirror[-1] += np.copysign(size, mirror[-1])
                mirror /= np.linalg.norm(mirror)
                axes[:, group] -= 2 * np.outer(axes[:, group] @ mirror, mirror)
                along[group] = 0
                along[group[-1]] = -np.copysign(size, mirror[-1])
        moving = np.flatnonzero(np.abs(along) > TINY * np.sqrt(scale))
        if not len(moving):
            return
        poles, part = values[moving], along[moving]
        nearest, offset = secular_roots(poles, part**2)
        # Root j minus pole i, and from these the update that has exactly these roots: its vectors are at right angles.
        gaps = (poles[nearest] - poles[:, None]) + offset
        between = poles - poles[:, None]
        shifted = np.append(between[:, 1:], np.ones((len(poles), 1)), axis=1)
        exact = np.prod(gaps / np.where(np.tri(len(poles), k=-1, dtype=bool), between, shifted), axis=1)
        turned = np.copysign(np.sqrt(np.abs(exact)), part)[:, None] / gaps
        axes[:, moving] = axes[:, moving] @ (turned / np.linalg.norm(turned, axis=0))
        values[moving] = poles[nearest] + offset
        order = np.argsort(values, kind="stable")
        self.values, self.axes = values[order], axes[:, order]
