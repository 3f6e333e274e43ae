"""Phrases, whitened vectors and nearest neighbours, compared with plain computations on made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.llm import phrases
from carelens.llm.code_index import nearest_neighbours
from carelens.llm.spectrum import Spectrum, secular_roots
from carelens.llm.whitening import whiten
from tests.llm import plain

ODD_VECTORS = [None, [], [0.0] * 24, [None] * 24, [math.nan] * 24, [math.inf] + [1.0] * 23, [1.0, 2.0]]


@pytest.fixture(scope="module")
def vectors(spark):
    """Crowds of near copies, exact copies, lone vectors, and odd ones."""
    rng = np.random.default_rng(5)
    crowd = rng.normal(size=24) + rng.normal(scale=0.05, size=(150, 24))
    rows = [vector.tolist() for vector in np.concatenate((crowd, rng.normal(size=(250, 24)) * np.linspace(0.2, 1, 24)))]
    rows = [(i, vector) for i, vector in enumerate(rows + [rows[160]] * 30 + ODD_VECTORS)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("part", F.lit("own")).repartition(4)


def test_phrases_match_a_plain_count(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(phrases, "RANKED", 2048)
    rows = [("en" if i % 2 else None, text) for i, text in texts.items()]
    rows += [("en", "New York, new york; in New  York\tCity. New York City hall\nnew york city"), ("und", "one, two"), ("é", "")]
    table = spark.createDataFrame(rows * 2, "lang string, text string").withColumn("a", F.lit("own")).withColumn("key", F.lit(1))
    found = [tuple(row) for row in phrases.mine_phrases(table, least_count=3, best=60).collect()]
    assert sorted(found) == sorted(plain.best_phrases(rows * 2, 4, 3, 80, 60)) and len(found) == 120
    assert phrases.mine_phrases(table.limit(0)).count() == 0


def test_dense_tiles_and_sparse_pairs_count_alike():
    """Frequent pairs fill a tile; ranks that are missing and rare pairs are sorted instead."""
    rng = np.random.default_rng(1)
    keys = rng.integers(1, 2**63, 3000).astype(np.uint64)
    left, right = keys[np.minimum(rng.geometric(0.01, (2, 60_000)), 2999)]
    ranks = phrases.Ranks(keys[:2500])
    counted = phrases.count_neighbours(left, right, ranks, ranks)
    pairs, counts = np.unique(np.stack((left, right)), axis=1, return_counts=True)
    assert sorted(zip(*map(np.ndarray.tolist, counted))) == sorted(zip(*pairs.tolist(), counts.tolist()))


def test_secular_roots_lie_between_their_poles():
    poles, weights = np.array([0.0, 1.0, 1.0 + 1e-9, 5.0]), np.array([0.5, 1e-12, 2.0, 1e-3])
    nearest, offset = secular_roots(poles, weights)
    wanted = np.linalg.eigvalsh(np.diag(poles) + np.outer(np.sqrt(weights), np.sqrt(weights)))
    assert poles[nearest] + offset == pytest.approx(wanted, abs=1e-12)


@pytest.mark.parametrize("width, count", [(6, 40), (12, 5), (1, 9)])
def test_spectrum_follows_every_vector(width, count):
    """Also with equal and constant columns, repeated vectors, and fewer vectors than columns."""
    rows = np.random.default_rng(width).integers(-300, 300, (count, width))
    rows[:, width // 2], rows[-1] = rows[:, 0], rows[0]
    whole, half = Spectrum(width, width), Spectrum(width, width)
    for row in rows[: count // 3]:
        whole.add(row)
    for row in rows[count // 3 :]:
        half.add(row)
    whole.merge(half)
    centred = rows - rows.mean(axis=0)
    assert whole.count == count and (whole.sums == rows.sum(axis=0)).all()
    assert (whole.axes * whole.values) @ whole.axes.T == pytest.approx(centred.T @ centred, abs=1e-6)


@pytest.mark.parametrize("most_axes", [24, 10])
def test_whitened_vectors_have_unit_covariance(vectors, most_axes):
    rows, table = vectors
    found = {r.vec_id: r for r in whiten(table, most_axes=most_axes).collect()}
    kept = {i: np.array(v + [0.0] * (24 - len(v))) for i, v in rows if v is not None and None not in v and np.isfinite(v).all()}
    levels = {i: np.floor(256 * vector).astype(int) for i, vector in kept.items()}
    fitted = np.unique(list(levels.values()), axis=0)
    centred = fitted - fitted.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fitted))
    assert found.keys() == kept.keys() and found[0].n == len(fitted) and found[0].identity_error < 1e-6
    assert found[0].explained == pytest.approx(values[::-1][:4] / values.sum(), rel=1e-6)
    for i, level in levels.items():
        wanted = (level - fitted.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.abs(found[i].whitened) == pytest.approx(np.abs(wanted), abs=1e-4)
        assert found[i].deviation == ((len(fitted) * level - fitted.sum(axis=0)) ** 2).sum()


def test_components_without_variance_are_null(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 2.0])], "vec_id long, embedding array<double>")
    found = sorted(whiten(table).collect())
    assert [[x and round(abs(x), 9) for x in r.whitened] for r in found] == [[1.0, None]] * 3 and found[0].explained == [1.0, 0.0]
    alone = whiten(table.limit(1)).first()
    assert alone.whitened == [None, None] and alone.deviation == 0 and whiten(table.limit(0)).count() == 0


def test_nearest_neighbours_match_brute_force(vectors):
    """Crowds are settled by the hash tables, lone vectors compared with all rows."""
    rows, table = vectors
    usable = {i: np.array(v + [0.0] * (24 - len(v))) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    found: dict[int, list] = {}
    for r in sorted(nearest_neighbours(table, F.col("vec_id") % 7 == 0).collect()):
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    ids, units = np.array(list(usable)), np.array([v / np.linalg.norm(v) for v in usable.values()])
    right = 0
    assert found.keys() == {i for i in usable if i % 7 == 0}
    for query, nearest in found.items():
        cosines = (units @ units[ids == query][0]).round(12)
        cosines[ids == query] = -2
        right += len({i for _, i, _ in nearest} & set(ids[np.lexsort((ids, -cosines))[:5]].tolist()))
        assert [rank for rank, *_ in nearest] == [1, 2, 3, 4, 5]
        assert [score for *_, score in nearest] == pytest.approx([cosines[ids == i][0] for _, i, _ in nearest])
    assert right >= 0.97 * 5 * len(found)


def test_all_candidates_are_returned_where_there_are_few(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (4, [3.0, 0.0]), (None, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") == 1).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 1.0), (1, 2, 4, 1.0), (1, 3, 3, 0.0)]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
