"""Phrases whose words stand together more often than their parts suggest, counted in tiles of frequent word pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from xxhash import xxh64_intdigest

from carelens.llm.words import Words, mixed, small_batches
from carelens.sources.checkpoints import saved

#: Bytes that end a piece of text, and all bytes that separate words.
STOPS = np.zeros(256, bool)
STOPS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
APART = STOPS.copy()
APART[[0x20, 0x09]] = True

#: Ranks on each side of a tile, and the number of ranked phrases.
TILE, RANKED = 1024, 65_536
#: Neighbours that a task collects before it counts them.
TOGETHER = 1 << 21
#: Bits of the filter that tells which phrases may be frequent.
FILTER_BITS = 26


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The key of each phrase made of a shorter phrase and the word after it."""
    return mixed(left * np.uint64(0x9E3779B97F4A7C15) + right)


class Pieces:
    """The lower-cased words of a batch of texts, split at punctuation and line ends.

    ``keys`` has a 64-bit key for each (language, word), and ``ahead`` the
    number of words that follow in the same piece.
    """

    def __init__(self, batch: pa.RecordBatch):
        self.words = words = Words(batch.column("text"), lower=True, apart=APART)
        at, document = np.arange(len(words)), np.repeat(np.arange(batch.num_rows), words.counts())
        piece = np.cumsum(STOPS[words.data])[words.starts]
        last = np.flatnonzero((np.diff(document, append=-1) != 0) | (np.diff(piece, append=-1) != 0))
        self.ahead = last[np.searchsorted(last, at)] - at
        languages = batch.column("lang").dictionary_encode()
        salts = np.array([xxh64_intdigest(name) for name in languages.dictionary.to_pylist()], np.uint64)
        self.languages, self.language = languages.dictionary, languages.indices.to_numpy()[document]
        self.keys = mixed(words.hashes() + salts[self.language])

    def phrase_keys(self, size: int) -> np.ndarray:
        """Keys of all runs of ``size`` words, also across pieces."""
        keys = self.keys
        for further in range(1, size):
            keys = joined(keys[:-1], self.keys[further:])
        return keys


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, phrase, key, a): how often each word occurs in each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 23):
            pieces = Pieces(batch)
            keys, first, counts = np.unique(pieces.keys, return_index=True, return_counts=True)
            words, data = pieces.words, pieces.words.data.tobytes()
            names = [data[start:end] for start, end in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            columns = [
                pieces.languages.take(pa.array(pieces.language[first])),
                pa.array(names, pa.binary()).cast(pa.string()),
                pa.array(keys.view(np.int64)),
                pa.array(counts, pa.int64()),
            ]
            yield pa.record_batch(columns, ["lang", "phrase", "key", "a"])

    counted = docs.mapInArrow(count, "lang string, phrase string, key long, a long")
    return counted.groupBy("lang", "phrase", "key").agg(F.sum("a").alias("a"))


def most_frequent(phrases: DataFrame) -> np.ndarray:
    """Keys of the most frequent phrases, by falling count: a phrase's place is its rank."""
    top = phrases.orderBy(F.desc("a"), "key").select("key").limit(RANKED).toArrow()
    return top["key"].to_numpy().view(np.uint64)


def key_filter(phrases: DataFrame) -> np.ndarray:
    """A bit set of fixed size over the first bits of all keys: a phrase whose bit is not set isn't among them."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    parts = phrases.groupBy(F.shiftright(place, 15).alias("part")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit(2**15 - 1))).alias("bits")
    )
    result = np.zeros((2 ** (FILTER_BITS - 15), 2**12), np.uint8)
    for part, bits in parts.collect():
        result[part] = np.frombuffer(bits, np.uint8)
    return result.ravel()


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    places = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


class Ranks:
    """The rank of a key among the most frequent ones, -1 for all others."""

    def __init__(self, by_rank: np.ndarray):
        self.by_rank, self.order = by_rank, np.argsort(by_rank)
        self.sorted = by_rank[self.order]

    def find(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.sorted):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.sorted, keys), len(self.sorted) - 1)
        return np.where(self.sorted[at] == keys, self.order[at], -1)


def count_neighbours(left: np.ndarray, right: np.ndarray, left_ranks: Ranks, right_ranks: Ranks) -> tuple[np.ndarray, ...]:
    """(left, right, count) of all distinct pairs of neighbours.

    The ranks of a pair address a cell of a tile. A tile with many pairs is
    counted at once in a dense array; pairs in sparse tiles, and those with a
    phrase that has no rank, are sorted and counted as coordinates.
    """
    rows, columns = left_ranks.find(left), right_ranks.find(right)
    side = RANKED // TILE
    tiles = np.where((rows >= 0) & (columns >= 0), rows // TILE * side + columns // TILE, side * side)
    order = np.argsort(tiles.astype(np.uint16), kind="stable")
    edges = np.searchsorted(tiles[order], np.arange(side * side + 1))
    dense = np.flatnonzero(np.diff(edges) >= TILE * TILE // 64)
    sparse, found = np.ones(len(left), bool), []
    for tile in dense:
        inside = order[edges[tile] : edges[tile + 1]]
        sparse[inside] = False
        counts = np.bincount(rows[inside] % TILE * TILE + columns[inside] % TILE)
        cells = np.flatnonzero(counts)
        row, column = tile // side * TILE + cells // TILE, tile % side * TILE + cells % TILE
        found.append((left_ranks.by_rank[row], right_ranks.by_rank[column], counts[cells]))
    left, right = left[sparse], right[sparse]
    _, first, counts = np.unique(joined(left, right), return_index=True, return_counts=True)
    return tuple(map(np.concatenate, zip(*found, (left[first], right[first], counts))))


def longer_phrases(docs: DataFrame, words: DataFrame, shorter: DataFrame, size: int, least_count: int) -> DataFrame:
    """(lang, phrase, key, a) of the frequent phrases of ``size`` words, from those that are one word shorter.

    Only runs whose first and last ``size - 1`` words may both be frequent are
    counted: a frequent phrase holds no rare one.
    """
    context = docs.sparkSession.sparkContext
    known = context.broadcast((Ranks(most_frequent(shorter)), Ranks(most_frequent(words)), key_filter(shorter)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left_ranks, right_ranks, bits = known.value
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> pa.RecordBatch:
            left, right, counts = count_neighbours(*map(np.concatenate, zip(*waiting)), left_ranks, right_ranks)
            waiting.clear()
            numbers = [left.view(np.int64), right.view(np.int64), counts]
            return pa.record_batch([pa.array(column, pa.int64()) for column in numbers], ["left", "right", "a"])

        for batch in small_batches(batches, "text"):
            pieces = Pieces(batch)
            keys = pieces.phrase_keys(size - 1)
            frequent = may_hold(bits, keys)
            starts = np.flatnonzero(frequent[:-1] & frequent[1:] & (pieces.ahead[: max(len(keys) - 1, 0)] >= size - 1))
            waiting.append((keys[starts], pieces.keys[starts + size - 1]))
            if sum(len(left) for left, _ in waiting) >= TOGETHER:
                yield counted()
        if waiting:
            yield counted()

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(name).to_numpy().view(np.uint64) for name in ("left", "right"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(joined(left, right).view(np.int64))], [*batch.schema.names, "key"])

    pairs = docs.mapInArrow(count, "left long, right long, a long").groupBy("left", "right").agg(F.sum("a").alias("a"))
    pairs = saved(pairs.where(F.col("a") >= least_count).mapInArrow(keyed, "left long, right long, a long, key long"))
    start = shorter.select("lang", F.col("phrase").alias("start"), F.col("key").alias("left"))
    end = words.select(F.col("phrase").alias("end"), F.col("key").alias("right"))
    return saved(pairs.join(start, "left").join(end, "right").select("lang", F.concat_ws(" ", "start", "end").alias("phrase"), "key", "a"))


def frequent_phrases(docs: DataFrame, most_words: int, least_count: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, a) of all frequent words and phrases, and (lang, n), the number of words of each language."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    every_word = saved(word_counts(texts))
    words = saved(every_word.where(F.col("a") >= least_count))
    levels = [words]
    for size in range(2, most_words + 1):
        levels.append(longer_phrases(texts, words, levels[-1], size, least_count))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    return phrases.drop("key"), every_word.groupBy("lang").agg(F.sum("a").alias("n"))


def score_phrases(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of each phrase of two words or more, at the cut where its parts hold together least.

    ``l`` and ``r`` count the parts before and after the cut; the score is
    2,000,000 * a / (l + r), rounded down, and 1,000,000 for parts that never
    stand alone.
    """
    cut, words = F.col("cut"), F.split("phrase", " ")
    cuts = (
        phrases.where(F.size(words) > 1)
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1)))
        .withColumn("before", F.array_join(F.slice(words, F.lit(1), cut), " "))
        .withColumn("after", F.array_join(F.slice(words, cut + 1, F.size(words)), " "))
    )
    before = phrases.select("lang", F.col("phrase").alias("before"), F.col("a").alias("l"))
    after = phrases.select("lang", F.col("phrase").alias("after"), F.col("a").alias("r"))
    score = F.expr("cast(a AS decimal(20, 0)) * 2000000 div (l + r)")
    return (
        cuts.join(before, ["lang", "before"])
        .join(after, ["lang", "after"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def without_fragments(phrases: DataFrame, share: float) -> DataFrame:
    """Leave out phrases that mostly occur inside one longer phrase: ``share`` of the time, or more."""
    words = F.split("phrase", " ")
    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), length -> transform(sequence(1, size(words) - length + 1),"
        " start -> array_join(slice(words, start, length), ' '))))"
    )
    around = (
        phrases.where(F.size(words) > 2)
        .select("lang", words.alias("words"), F.col("a").alias("around"))
        .select("lang", F.explode(inner).alias("phrase"), "around")
        .groupBy("lang", "phrase")
        .agg(F.max("around").alias("around"))
    )
    inside = F.col("around") * 100 >= F.col("a") * round(100 * share)
    return phrases.join(around, ["lang", "phrase"], "left").where(~F.coalesce(inside, F.lit(False))).drop("around")


def mine_phrases(
    docs: DataFrame, most_words: int = 4, least_count: int = 30, fragment_share: float = 0.8, best: int = 2000
) -> DataFrame:
    """The ``best`` phrases of each language, by how firmly their parts hold together.

    Words are lower-cased (A-Z), separated by blanks, and don't join across
    punctuation or line ends. All occurrences in all texts are counted; phrases
    found ``least_count`` times or more are built up word by word. A phrase that
    mostly stands inside a longer one is left out.

    ``docs`` needs ``lang`` (null counts as ``und``) and ``text`` (null: empty);
    repeated rows count each time. The result has ``lang``, ``rank``,
    ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its parts, ``n``
    words in the language, and ``score``. Ties go to the more frequent phrase,
    then by UTF-8 order.
    """
    phrases, totals = frequent_phrases(docs, most_words, least_count)
    order = F.desc("score"), F.desc("a"), F.col("phrase")
    slot = F.pmod(F.xxhash64("phrase"), F.lit(64))  # most phrases of a large language drop out before its final ranking
    return (
        without_fragments(score_phrases(phrases), fragment_share)
        .withColumn("slot", slot)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slot").orderBy(*order)))
        .where(F.col("rank") <= best)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
        .where(F.col("rank") <= best)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
