"""Text quality by logistic regression over hashed word n-grams, trained with follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carelens.llm.words import Words, mixed, small_batches

#: One bit for each kind of character; the union over a word is its shape.
_KINDS = np.full(256, 1 << 15, np.uint32)
_KINDS[[0x20, *range(0x09, 0x0E)]] = 0
_KINDS[ord("a") : ord("z") + 1] = 1
_KINDS[128:] = 1
_KINDS[ord("A") : ord("Z") + 1] = 2
_KINDS[ord("0") : ord("9") + 1] = 4
_KINDS[[ord(c) for c in ".,;:'\"-"]] = 8
for _bit, _symbol in enumerate("#$%&*|!<>@/", start=4):
    _KINDS[ord(_symbol)] = 1 << _bit


class NgramFeatures:
    """Hashed features of a batch of texts: each word, its shape, pairs of words and pairs of shapes.

    A word that repeats the one before it gives the same pair feature whatever
    the word is. ``index`` holds a row per feature kind and a column per word;
    a text's value for a feature is its share of the text's words.
    """

    def __init__(self, texts: pa.Array, bits: int):
        words = Words(texts)
        self.first, self.counts = words.first, words.counts()
        hashes = words.hashes()
        shapes = np.bitwise_or.reduceat(_KINDS[words.data], words.starts).astype(np.uint64) if len(words) else hashes
        before, shape_before = np.roll(hashes, 1), np.roll(shapes, 1)
        opening = words.first[:-1][self.counts > 0]
        before[opening] = shape_before[opening] = 0
        pairs = np.where(hashes == before, np.uint64(1), hashes ^ mixed(before))
        kinds = [hashes, shapes, pairs, shapes ^ mixed(shape_before + np.uint64(5))]
        self.index = np.stack([mixed(kind + np.uint64(i << 40)) >> np.uint64(64 - bits) for i, kind in enumerate(kinds)])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """The sparse dot product of every text with the weights."""
        sums = np.concatenate(([0.0], np.cumsum(weights[self.index].sum(axis=0, dtype=np.float64))))
        return (sums[self.first[1:]] - sums[self.first[:-1]]) / np.maximum(self.counts, 1)

    def row(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct features of one text and their values."""
        features, counts = np.unique(self.index[:, self.first[text] : self.first[text + 1]], return_counts=True)
        return features, counts / max(self.counts[text], 1)


def train_ftrl(
    batches: list[tuple[NgramFeatures, np.ndarray]],
    bits: int,
    passes: int = 5,
    rate: float = 3.0,
    smoothing: float = 1.0,
    l1: float = 1e-3,
    l2: float = 1e-3,
) -> tuple[np.ndarray, float]:
    """Weights and bias from examples taken one by one; features that don't earn their L1 cost stay at 0."""
    sums, squares = np.zeros((2, (1 << bits) + 1))
    bias = np.array([1 << bits])

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = sums[at]
        steps = (smoothing + np.sqrt(squares[at])) / rate + l2
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / steps)

    for _ in range(passes):
        for features, labels in batches:
            for text, label in enumerate(labels):
                index, values = features.row(text)
                index, values = np.append(index, bias).astype(np.int64), np.append(values, 1.0)
                current = weights(index)
                gradient = (1 / (1 + np.exp(-np.clip(current @ values, -30, 30))) - label) * values
                change = (np.sqrt(squares[index] + gradient**2) - np.sqrt(squares[index])) / rate
                sums[index] += gradient - change * current
                squares[index] += gradient**2
    learned = weights(slice(None))
    return learned[:-1], float(learned[-1])


def score_quality(docs: DataFrame, labels: DataFrame, most_examples: int = 8000, bits: int = 20) -> DataFrame:
    """(doc_id, score): how likely a text is good, from 0 to 1, for every whole text.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label`` (0 or 1; other rows are left out). The model is fitted on at most
    ``most_examples`` labels, drawn by a hash of their ``doc_id`` before any text
    is read, so that only their ids travel to the documents; scoring covers all
    documents. Only the text counts. Texts without words get the score of the
    bias alone; without any labelled document all scores are 0.5.
    """
    drawn = (
        labels.where("label IN (0, 1)")
        .select("doc_id", F.col("label").cast("int").alias("label"), F.xxhash64("doc_id", F.lit(3)).alias("place"))
        .orderBy("place", "label")
        .limit(most_examples)
    )
    examples = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(drawn), "doc_id")
        .select("text", "label", "place")
        .toArrow()
        .sort_by([("place", "ascending"), ("label", "ascending")])
    )
    batches = [
        (NgramFeatures(batch.column("text"), bits), batch.column("label").to_numpy())
        for batch in small_batches(iter(examples.to_batches()), "text")
    ]
    weights, bias = train_ftrl(batches, bits)
    model = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            margin = NgramFeatures(batch.column("text"), bits).dot(model.value) + bias
            yield pa.record_batch([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
