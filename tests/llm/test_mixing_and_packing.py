"""Source mixes and packed sequences: totals, limits and exact round trips on made-up texts."""

from __future__ import annotations

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from carelens.llm.mixing import mix_sources, repetitions, source_targets
from carelens.llm.packing import best_fit, complete_bins, pack_pieces, token_pieces
from tests.llm import plain


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 10, "c": 0, None: 55}, {"a": 5}, {"é": 1, "z": 10**12, "b": 3, "c": 9}, {"a": 0}])
def test_targets_are_dealt_again_until_none_is_above(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(table, [3, 1, 2], 1.5, 2.0).collect()}
    assert found == pytest.approx(plain.mix_targets(sizes, [3, 1, 2], 1.5, 2.0))


def test_sources_meet_their_targets(docs, texts):
    found = mix_sources(docs, [3, 1, 2]).collect()
    assert {r.doc_id: r.size for r in found} == {doc_id: len(plain.words(text)) for doc_id, text in texts.items()}
    taken, target = defaultdict(int), {}
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(target) == 4 and all(abs(taken[source] - target[source]) <= 1 for source in target)
    assert sorted(mix_sources(docs.repartition(5), [3, 1, 2]).collect()) == sorted(found)


def test_repetitions_hold_the_words_taken(spark):
    rows = spark.createDataFrame([(" a b\tc ", 3, 7), ("a b", 2, 4), ("", 0, 0), ("x y", 2, 1)], "text string, size long, taken long")
    found = [r[0] for r in rows.select(repetitions(F.col("text"), F.col("size"), F.col("taken"))).collect()]
    assert found == [[" a b\tc ", " a b\tc ", "a"], ["a b", "a b"], [""], ["x"]]


def test_pieces_hold_every_token_and_fill_sequences(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = texts | {200: "a <|endoftext|> b", 201: " " * 5000 + "x", 202: "it's 10 % — naïve\r\n\n  café"}
    added = docs.sparkSession.createDataFrame([(i, texts[i]) for i in (200, 201, 202)], "doc_id long, text string")
    pieces = pack_pieces(token_pieces(docs.select("doc_id", "text").union(added), with_ids=True), group_rows=40)
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in pieces.collect():
        by_document[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
    for doc_id, text in texts.items():
        parts = sorted(by_document[doc_id], key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in parts), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.length == 2048 for r in parts[1:]) and [r.piece for r in parts] == list(range(len(parts)))
    for places in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_completion_beats_best_fit_where_it_can():
    lengths = np.array([6, 6, 5, 5, 5, 4, 4, 3, 2])  # two exact bins of 20 need a look ahead
    assert len(complete_bins(lengths, 20)) == 2
    rng = np.random.default_rng(1)
    for _ in range(20):
        lengths = rng.integers(1, 101, rng.integers(0, 80))
        packed = complete_bins(lengths, 100)
        assert sorted(size for one in packed for size in one) == sorted(lengths)
        assert all(sum(one) <= 100 for one in packed) and len(packed) <= len(best_fit(lengths, 100))


def fewest_bins(lengths: list[int], capacity: int) -> int:
    """By trying every subset of the items: (bins, fill of the last one) is as small as can be."""
    best = [(0, capacity)] * (1 << len(lengths))
    for chosen in range(1, len(best)):
        options = []
        for item, size in enumerate(lengths):
            if chosen >> item & 1:
                bins, fill = best[chosen ^ (1 << item)]
                options.append((bins, fill + size) if fill + size <= capacity else (bins + 1, size))
        best[chosen] = min(options)
    return best[-1][0]


def test_no_packing_of_few_pieces_needs_fewer_bins():
    rng = np.random.default_rng(8)
    for _ in range(150):
        lengths = rng.integers(10, 70, 11)
        assert len(complete_bins(lengths, 100)) == fewest_bins(lengths.tolist(), 100)


def test_stages_keep_documents_without_an_id_of_their_own(spark, tmp_path):
    """Made-up documents: two without an id, two different ones with the same, and one repeated row."""
    words = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcde"]
    rows = [(None, words[0]), (None, words[1]), (7, words[2]), (7, words[2]), (7, words[3]), (8, words[4])]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "'en' lang", "'s' source", "length(text) n_chars")
    kept = dict(corpus_pipeline.STAGES)
    for name in ("quality rules", "substring dedup"):
        assert kept[name](spark, table, "").count() == 6
    assert {row.doc_id for row in kept["SimHash near-dedup"](spark, table, "").collect()} >= {None, 8}
    mixed = kept["mixing sources"](spark, table, "").collect()
    assert len({row.text.split()[0] for row in mixed}) >= 4 and len(mixed) <= 12


def test_empty_tables_give_empty_results(no_docs):
    assert mix_sources(no_docs, [1]).count() == 0
    assert pack_pieces(token_pieces(no_docs)).count() == 0


def test_pipeline_stages_keep_the_columns_of_documents(spark, docs, no_docs, tmp_path):
    for number, table in enumerate((docs, no_docs)):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, table, str(tmp_path))
            if name != "best-fit packing":
                assert result.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            result.write.parquet(str(tmp_path / f"{number}-{name}"))
            table = spark.read.parquet(str(tmp_path / f"{number}-{name}"))
        assert (table.count() > 0) == (number == 0)
