"""Exact removal of passages that repeat across documents, behind a count-min prefilter."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carelens.llm.words import Words, mixed, run_hashes, small_batches

ANCHOR_WORDS = 8
ROWS = 2
SLICE_BITS = 20


def _smallest_ahead(values: np.ndarray, span: int) -> np.ndarray:
    """min(values[i:i + span]) for every i with ``span`` values ahead."""
    width = 1
    while width * 2 <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = span - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class Windows:
    """All windows of ``size`` consecutive words in a batch of texts, each within one document.

    The anchor of a window is the smallest hash among the 8-word runs in it.
    Equal windows have equal anchors, so an anchor's count is never below that
    of its windows, and neighbouring windows mostly share one: about one anchor
    in twenty words has to be counted instead of a window for every word.
    """

    def __init__(self, texts: pa.Array, size: int):
        words = Words(texts)
        self.size, self.values = size, words.hashes()
        run = min(ANCHOR_WORDS, size)
        self.starts = self.document = np.zeros(0, np.int64)
        self.anchors = np.zeros(0, np.uint64)
        if len(words) >= size:
            document = np.repeat(np.arange(len(texts)), words.counts())
            at = np.arange(len(words) - run + 1)
            anchors = _smallest_ahead(run_hashes(self.values, at, at + run), size - run + 1)
            whole = document[: len(anchors)] == document[size - 1 :]
            self.starts, self.anchors, self.document = np.flatnonzero(whole), anchors[whole], document[: len(anchors)][whole]
        self.positions = self.starts - words.first[self.document]

    def document_anchors(self) -> np.ndarray:
        """The distinct anchors of each document, as one array."""
        changes = np.ones(len(self.anchors), bool)
        changes[1:] = (self.anchors[1:] != self.anchors[:-1]) | (self.document[1:] != self.document[:-1])
        pairs = np.stack((self.document[changes].astype(np.uint64), self.anchors[changes]), axis=1)
        return np.unique(pairs, axis=0)[:, 1] if len(pairs) else self.anchors[:0]


def _cells(anchors: np.ndarray, row: int, sketch_bits: int) -> np.ndarray:
    return mixed(anchors + np.uint64(row)) >> np.uint64(64 - sketch_bits)


def repeated_cells(docs: DataFrame, size: int, sketch_bits: int) -> np.ndarray:
    """The merged count-min sketch, reduced to one bit per cell: is its count 2 or more?

    Every partition sends its sketch as the list of cells it touched, each
    listed twice at most, since no higher count matters; slices of the sketch
    are merged in parallel. What reaches the caller is ``ROWS * 2**sketch_bits``
    bits, whatever the size of the corpus.
    """
    slice_bits = min(SLICE_BITS, sketch_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = [Windows(batch.column("text"), size).document_anchors() for batch in small_batches(batches, "text")]
        anchors = np.concatenate([np.zeros(0, np.uint64), *anchors])
        for row in range(ROWS):
            cells = np.sort(_cells(anchors, row, sketch_bits))
            third = np.zeros(len(cells), bool)
            third[2:] = cells[2:] == cells[:-2]
            cells = cells[~third]
            slices = (cells >> np.uint64(slice_bits)).astype(np.int64)
            edges = [*np.flatnonzero(np.diff(slices, prepend=-1)), len(cells)]
            inner = (cells & np.uint64(2**slice_bits - 1)).astype("<u4")
            parts = [inner[a:b].tobytes() for a, b in zip(edges, edges[1:])]
            numbers = (row << (sketch_bits - slice_bits)) + slices[edges[:-1]]
            yield pa.record_batch([pa.array(numbers, pa.int64()), pa.array(parts, pa.binary())], ["slice", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, cells in zip(batch.column("slice").to_pylist(), batch.column("cells").to_pylist()):
                total = counts.setdefault(number, np.zeros(2**slice_bits, np.uint8))
                cells, often = np.unique(np.frombuffer(cells, "<u4"), return_counts=True)
                total[cells] = np.minimum(total[cells] + often, 2)
        bits = [np.packbits(total == 2, bitorder="little").tobytes() for total in counts.values()]
        yield pa.record_batch([pa.array(list(counts), pa.int64()), pa.array(bits, pa.binary())], ["slice", "cells"])

    schema = "slice long, cells binary"
    slices = ROWS << (sketch_bits - slice_bits)
    merged = docs.select("text").mapInArrow(count, schema).repartition(min(slices, 64), "slice").mapInArrow(merge, schema)
    result = np.zeros((slices, max(1, 2**slice_bits // 8)), np.uint8)
    for number, bits in merged.toLocalIterator():
        result[number] = np.frombuffer(bits, np.uint8)
    return result.reshape(ROWS, -1)


def _estimated_repeated(anchors: np.ndarray, sketch: np.ndarray, sketch_bits: int) -> np.ndarray:
    repeated = np.ones(len(anchors), bool)
    for row, bits in enumerate(sketch):
        cells = _cells(anchors, row, sketch_bits)
        repeated &= (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return repeated


def repeated_windows(docs: DataFrame, size: int, sketch_bits: int) -> DataFrame:
    """(doc_id, positions): first words of the windows that also start in a document with a smaller id."""
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, size, sketch_bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            windows = Windows(batch.column("text"), size)
            found = _estimated_repeated(windows.anchors, sketch.value, sketch_bits)
            starts = windows.starts[found]
            keys = run_hashes(windows.values, starts, starts + size)
            checks = run_hashes(mixed(windows.values), starts, starts + size)
            yield pa.record_batch(
                [
                    pa.array(keys.view(np.int64)),
                    pa.array((checks >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                    batch.column("doc_id").take(pa.array(windows.document[found])),
                    pa.array(windows.positions[found].astype(np.int32)),
                ],
                ["window", "check", "doc_id", "position"],
            )

    rows = docs.select("doc_id", "text").mapInArrow(candidates, "window long, check int, doc_id long, position int")
    first = (
        rows.groupBy("window", "check")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id")
        .drop("last_id")
    )
    return (
        rows.join(first, ["window", "check"])
        .where("doc_id > first_id")
        .groupBy("doc_id")
        .agg(F.collect_set("position").alias("positions"))
    )


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, sketch_bits: int = 26, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller id.

    A first pass counts the windows' anchors in a count-min sketch, which never
    counts too low; a second groups exactly (by 96-bit hashes) the windows
    whose anchor may repeat. A window in one document only is mostly dropped
    before the shuffle. With far more than ``2**sketch_bits`` anchors (about
    twenty times as many words) the sketch lets more windows through: results
    stay the same, at the cost of a larger shuffle, and more bits help.

    ``docs`` needs ``doc_id`` and ``text``. The result has a row per row:
    ``doc_id``, the columns named in ``carry`` as the struct ``carried``,
    ``n_words``, ``n_removed``, and ``kept_text``, the words that stay joined by
    one space. Null texts have no words; repeated rows of one id are judged
    alike, and a document without an id loses nothing and removes nothing.
    """
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    repeats = repeated_windows(docs.where("doc_id IS NOT NULL"), window_words, sketch_bits)
    carried = F.struct(*[F.col(name) for name in carry]) if carry else F.struct(F.lit(True).alias("none"))
    rows = docs.select("doc_id", "text", carried.alias("carried")).join(repeats, "doc_id", "left")

    def rebuild(text: str | None, positions: list[int] | None) -> tuple[int, int, str]:
        words = (text or "").encode().split()
        if not positions:
            return len(words), 0, b" ".join(words).decode()
        edges = np.zeros(len(words) + 1, np.int32)
        np.add.at(edges, positions, 1)
        np.add.at(edges, np.array(positions) + window_words, -1)
        kept = np.cumsum(edges)[:-1] == 0
        return len(words), len(words) - int(kept.sum()), b" ".join(compress(words, kept)).decode()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            results = [
                rebuild(text, positions)
                for text, positions in zip(batch.column("text").to_pylist(), batch.column("positions").to_pylist())
            ]
            counted, removed, texts = zip(*results) if results else ((), (), ())
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("carried"), pa.array(counted, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "carried", "n_words", "n_removed", "kept_text"],
            )

    carried_type = rows.schema["carried"].dataType.simpleString()
    return rows.mapInArrow(
        remove, f"doc_id long, carried {carried_type}, n_words long, n_removed long, kept_text string"
    )
