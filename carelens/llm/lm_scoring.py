"""Scoring documents with a language model learned from the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from carelens.llm.recurrent_lm import score_documents, start_model, train
from carelens.llm.words import Words, small_batches
from carelens.sources.checkpoints import saved

END = np.uint64(0x5851F42D4C957F2D)
#: Documents from which the recurrent model learns before the parallel trainers continue with all.
START_DOCUMENTS = 4000


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, an end after each, and where every text begins."""
    words = Words(texts, lower=True)
    hashes = np.insert(words.hashes(), words.first[1:], END)
    return hashes, words.first + np.arange(len(words.first))


def token_counts(docs: DataFrame) -> DataFrame:
    """(token, count) over all whole texts, ends included; a token is known by its 64-bit hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 24):
            parts = [_tokens(part.column("text"))[0] for part in small_batches(iter([batch]), "text")]
            tokens, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.record_batch([pa.array(tokens.view(np.int64)), pa.array(counts)], ["token", "count"])

    return docs.select("text").mapInArrow(count, "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))


class Vocabulary:
    """Counts of the frequent tokens, found by binary search; the first ``modelled`` have model ids from 1."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, modelled: int):
        order = np.argsort(tokens)
        self.tokens, self.counts = tokens[order], counts[order]
        self.ids = np.where(order < modelled, order + 1, 0)

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and model id of each token, 0 where it isn't held."""
        if not len(self.tokens):
            return np.zeros((2, len(tokens)), np.int64)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        held = self.tokens[at] == tokens
        return np.where(held, self.counts[at], 0), np.where(held, self.ids[at], 0)


def _fit(training: DataFrame, vocabulary, model: dict, opening: int, trainers: int) -> dict:
    """Train on all documents, each of several parallel trainers on its part, and average their weights.

    All trainers continue from one model that learned from a few documents:
    models that start apart end too far apart for their average to be any good.
    """
    kind = np.min_scalar_type(vocabulary.value.ids.max(initial=0))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            tokens, first = _tokens(batch.column("text"))
            words = vocabulary.value.find(tokens)[1].astype(kind)
            texts = [words[start:end].tobytes() for start, end in zip(first, first[1:])]
            yield pa.record_batch([batch.column("trainer"), pa.array(texts, pa.binary())], ["trainer", "words"])

    trainer = F.pmod(F.xxhash64("doc_id", "text"), F.lit(trainers)).cast("int").alias("trainer")
    encoded = training.select(trainer, "text").mapInArrow(encode, "trainer int, words binary")
    # One partition for each trainer, so that all train side by side and there are no more models than trainers.
    encoded = saved(encoded.repartitionById(trainers, "trainer").select("words"))
    start = _pass(encoded.limit(START_DOCUMENTS), kind, model, {}, opening)
    return _pass(encoded, kind, *start, opening)[0]


def _pass(encoded: DataFrame, kind: np.dtype, model: dict, squares: dict, opening: int) -> tuple[dict, dict]:
    """Train a copy of the model on each partition, and average the weights and step sizes by the words seen."""
    current = encoded.sparkSession.sparkContext.broadcast((model, squares))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, seen, steps = current.value[0], 0, {name: value.copy() for name, value in current.value[1].items()}
        for batch in small_batches(batches, "words", 1 << 23):
            words = np.frombuffer(b"".join(batch.column("words").to_pylist()), kind).astype(np.int64)
            learned, seen = train(learned, words, np.array([0, len(words)]), opening, squares=steps), seen + len(words)
        if seen:
            state = [(name, part, value.tobytes()) for part, values in enumerate((learned, steps)) for name, value in values.items()]
            names, parts, values = zip(*state)
            yield pa.record_batch([pa.array(names), pa.array(parts), pa.array(values), pa.array([seen] * len(names))], ["name", "part", "values", "seen"])

    fitted = encoded.mapInArrow(fit, "name string, part long, values binary, seen long").rdd
    totals = (
        fitted.map(lambda row: ((row["part"], row["name"]), (np.frombuffer(row["values"], np.float32) * float(row["seen"]), row["seen"])))
        .reduceByKey(lambda one, other: (one[0] + other[0], one[1] + other[1]), 2 * len(model))
        .collectAsMap()
    )
    if not totals:
        return model, squares
    averages = {key: (total / seen).astype(np.float32).reshape(model[key[1]].shape) for key, (total, seen) in totals.items()}
    return tuple({name: averages[part, name] for name in model} for part in (0, 1))


def score_texts(
    docs: DataFrame,
    learns: Column,
    modelled_words: int = 4032,
    frequent_words: int = 200_000,
    trainers: int = 12,
    trainer_tokens: int = 100_000_000,
) -> DataFrame:
    """Log10 probability of every whole text under a unigram baseline and under a gated recurrent model.

    Both learn from all documents for which ``learns`` is true. The recurrent model predicts the ``modelled_words``
    most frequent tokens by class and word, and all others as one class; within
    it, a token seen in training has its share of the class's counts, and all
    unseen ones together have the share of tokens that were seen once. Its
    weights are trained by ``trainers`` tasks, or by more where each would get
    over ``trainer_tokens``.

    The counts of the ``frequent_words`` most frequent tokens are held by every
    task; only the remaining tokens of a document are joined with the full table
    of counts.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty, and an empty
    text is its end token. Every row gets a row, also where ids or whole rows
    repeat or an id is null. The result has ``doc_id``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learns, F.lit(False)).alias("learns"))
    training = docs.where("learns").select("doc_id", "text")
    counts = saved(token_counts(training))
    totals = counts.agg(F.sum("count"), F.count("*"), F.count_if(F.col("count") == 1)).first()
    all_tokens, distinct, once = (value or 0 for value in totals)
    top = counts.orderBy(F.desc("count"), "token").limit(frequent_words).toArrow()
    tokens, frequent = top["token"].to_numpy().view(np.uint64), top["count"].to_numpy()
    context = docs.sparkSession.sparkContext
    vocabulary = context.broadcast(Vocabulary(tokens, frequent, modelled_words))
    opening = int(vocabulary.value.find(np.array([END]))[1][0])
    rare_tokens = all_tokens - int(frequent[:modelled_words].sum())
    model = start_model(frequent[:modelled_words], rare_tokens)
    trainers = max(trainers, -(-all_tokens // trainer_tokens))
    model = context.broadcast(_fit(training, vocabulary, model, opening, trainers))

    base_total = all_tokens + 0.1 * (distinct + 1)
    unseen = (once + 1) / (rare_tokens + 2)
    base_unseen, model_unseen = np.log10(0.1 / base_total), np.log10(unseen)

    def rare_share(count: np.ndarray) -> np.ndarray:
        return np.log10(np.maximum(count, 1) * (1 - unseen) / max(rare_tokens, 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 25):
            ids, sizes, known, base, inner, rest_docs, rest_tokens = [], [], [], [], [], [], []
            seen_docs = 0
            for part in small_batches(iter([batch]), "text"):
                tokens, first = _tokens(part.column("text"))
                count, word = vocabulary.value.find(tokens)
                held = count > 0
                document = np.repeat(np.arange(len(first) - 1), np.diff(first))
                ids.append(word.astype(np.int32))
                sizes.append(np.diff(first))
                known.append(np.bincount(document, held, len(first) - 1))
                base.append(np.bincount(document, np.where(held, np.log10((count + 0.1) / base_total), 0), len(first) - 1))
                inner.append(np.bincount(document, np.where(held & (word == 0), rare_share(count), 0), len(first) - 1))
                rest_docs.append(document[~held] + seen_docs)
                rest_tokens.append(tokens[~held])
                seen_docs += len(first) - 1
            sizes = np.concatenate(sizes)
            first = np.concatenate(([0], np.cumsum(sizes)))
            modelled = score_documents(model.value, np.concatenate(ids), first, opening) / np.log(10)
            names, contents = batch.column("doc_id"), batch.column("content")
            rest_docs, rest_tokens = np.concatenate(rest_docs), np.concatenate(rest_tokens)
            none = pa.nulls(len(rest_tokens), pa.float64())
            yield pa.record_batch(
                [
                    pa.concat_arrays([names, names.take(pa.array(rest_docs))]),
                    pa.concat_arrays([contents, contents.take(pa.array(rest_docs))]),
                    pa.concat_arrays([contents, pa.array(rest_tokens.view(np.int64))]),
                    pa.array(np.arange(len(names) + len(rest_tokens)) >= len(names)),
                    pa.concat_arrays([pa.array(sizes.astype(np.int64)), pa.nulls(len(rest_tokens), pa.int64())]),
                    pa.concat_arrays([pa.array(np.concatenate(known).astype(np.int64)), pa.nulls(len(rest_tokens), pa.int64())]),
                    pa.concat_arrays([pa.array(np.concatenate(base)), none]),
                    pa.concat_arrays([pa.array(np.concatenate(inner) + modelled), none]),
                ],
                ["doc_id", "content", "token", "open", "n_tokens", "n_known", "base_score", "score"],
            )

    schema = "doc_id long, content long, token long, open boolean, n_tokens long, n_known long, base_score double, score double"
    rows = docs.select("doc_id", F.xxhash64("text").alias("content"), "text").mapInArrow(score, schema)
    known = F.col("count").isNotNull()
    base = F.when(known, F.log10((F.col("count") + 0.1) / F.lit(float(base_total)))).otherwise(float(base_unseen))
    rare = F.when(known, F.log10(F.col("count") * F.lit((1 - unseen) / max(rare_tokens, 1)))).otherwise(float(model_unseen))
    copies = F.count_if(~F.col("open"))
    totals = {
        "n_tokens": F.sum("n_tokens"),
        "n_known": F.sum(F.when(F.col("open"), known.cast("long")).otherwise(F.col("n_known"))),
        "base_score": F.sum(F.when(F.col("open"), base).otherwise(F.col("base_score"))),
        "score": F.sum(F.when(F.col("open"), rare).otherwise(F.col("score"))),
    }
    scored = (
        rows.join(counts.withColumn("open", F.lit(True)), ["token", "open"], "left")
        .groupBy("doc_id", "content")
        .agg(copies.alias("copies"), *[(total / copies).alias(name) for name, total in totals.items()])
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    )
    return scored.select(
        "doc_id",
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
