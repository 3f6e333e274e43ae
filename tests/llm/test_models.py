"""Vector links, page text, language-model and quality scores, and licence notices on made-up rows."""

from __future__ import annotations

import math
from collections import Counter
from textwrap import wrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.llm.license_scan import scan_licenses
from carelens.llm.license_texts import TEMPLATES
from carelens.llm.lm_scoring import score_texts
from carelens.llm.page_text import PageTree, extract_main_text
from carelens.llm.pivot_index import link_vectors
from carelens.llm.quality_classifier import score_quality
from carelens.llm.recurrent_lm import score_documents, start_model, train, word_log_probabilities
from tests.llm import plain


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(25, 24))
    rows = [(i, (centres[i % 25] + rng.normal(scale=0.22, size=24)).tolist(), f"l{i % 2}" if i % 31 else None) for i in range(400)]
    rows += [(1000 + i, rows[2][1], rows[2][2]) for i in range(40)]  # a group of exact copies
    odd = [None, [], [0.0] * 24, [None] * 24, [math.nan] * 24, [math.inf] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0], [1e-200] * 24, [1e200] * 24]
    rows += [(2000 + i, vector, "l0") for i, vector in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string").withColumn("pivot", F.lit("own"))
    wanted = plain.linked_vectors(rows[:-2], 0.93) | {2008: (1, 2008), 2009: (1, 2008)}
    for list_rows in (1000, 20):
        found = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(table, list_rows=list_rows).collect()}
        wrong = [vec_id for vec_id in wanted if found[vec_id] != wanted[vec_id]]
        assert len(found) == len(rows) and len(wrong) <= 0.02 * len(rows)
    assert link_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [400, 1200])
def test_links_within_a_crowd_of_near_copies_are_found(spark, crowd):
    """A third of the vectors, or all of them, lie close together."""
    rng = np.random.default_rng(6)
    centres = np.concatenate([np.repeat(rng.normal(size=(1, 64)), crowd, axis=0), rng.normal(size=(1200 - crowd, 64))])
    vectors = centres + rng.normal(scale=0.2, size=centres.shape)
    rows = [(i, vector.tolist(), "l") for i, vector in enumerate(vectors)]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    wanted = (units @ units.T >= 0.93).sum() - len(units)
    assert 0.98 * wanted <= sum(r.n_links for r in found) <= wanted


PAGE = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body>
<div class="cookie-banner"><p>We use cookies. Accept?</p></div><nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<article><h1>A  title &amp; more</h1><p>First <b>bold</b> text,\n with enough words to be read.<p>Second &eacute;t&eacute; paragraph, never closed
<script>var x = "</p>";</script><blockquote>Said somebody at some length, quite calmly.</blockquote></article>
<div class="comments"><p>Great post, thanks a lot!</p></div><footer>© site</footer></body></html>"""


def test_the_article_of_a_page_stays(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<p>unclosed <"), (5, PAGE), (6, "<div>" * 3000 + "deep")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert found[1].split("\n") == [
        "A title & more",
        "First bold text, with enough words to be read.",
        "Second été paragraph, never closed",
        "Said somebody at some length, quite calmly.",
    ]
    assert found[2] == found[3] == "" and found[5] == found[1] and len(found) == 6


@pytest.mark.parametrize(
    "inside",
    [
        "<button>Share<p>{text}</p>",
        "<p>Before <select><option>One</p><p>{text}</p>",
        "<div><object><div>hidden</div> hidden</div><p>{text}</p>",
        "<svg><g><svg><title>hidden</title></svg><text>hidden</text></g></svg><p>{text}</p>",
        "<noscript><p>hidden</p></noscript><p>{text}</p>",
    ],
)
def test_text_after_hidden_elements_stays(inside):
    """Whether they were closed or not, and however deep they lie; the text is made up."""
    page = PageTree(f"<body><article>{inside.format(text='The roses bloom in June.')}<p>And in July.</p></article></body>")
    text = page.main_text(np.ones(len(page.tags)))
    assert text.endswith("The roses bloom in June.\nAnd in July.") and "hidden" not in text


def test_unigram_scores_and_whole_documents(docs, texts):
    """Base scores equal a plain count; rare tokens take the join with the full table of counts."""
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 != 0, frequent_words=50, modelled_words=20).collect()}
    tokens = {i: ["".join(c.lower() if c.isascii() else c for c in word) for word in plain.words(text)] + [""] for i, text in texts.items()}
    counts = Counter(token for i, one in tokens.items() if i % 5 for token in one)
    total, distinct = sum(counts.values()), len(counts)
    for i, one in tokens.items():
        base = sum(math.log10((counts[token] + 0.1) / (total + 0.1 * (distinct + 1))) for token in one)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(one), sum(t in counts for t in one), total)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0


def test_every_row_is_scored(spark, no_docs):
    """Repeated rows, different texts of one id, and rows without an id."""
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, "a b"), (None, None), (2, None)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True), frequent_words=1).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 1), (0, 3), (1, 2), (1, 3), (1, 3), (2, 1)]
    assert len({round(r.score, 9) for r in found if r.n_tokens == 3}) == 1 and score_texts(no_docs, F.lit(True)).count() == 0


def test_recurrent_model_learns_from_every_document(spark):
    """Even a single document teaches the model its word order."""
    table = spark.createDataFrame([(1, "one two three four five six " * 20_000)], "doc_id long, text string")
    row = score_texts(table, F.lit(True)).first()
    assert row.score > 0.5 * row.base_score


def test_recurrent_model_is_a_distribution_and_learns():
    rng = np.random.default_rng(2)
    words = np.tile(np.array([1, 2, 3, 70, 0, 5]), 3000)
    model = start_model(np.bincount(words, minlength=101)[1:], 3000.0, hidden=8)
    states = rng.normal(size=(1, 8)).astype(np.float32)
    every = np.arange(0, 101)
    chances = np.exp(word_log_probabilities(model, np.repeat(states, 101, axis=0), every))
    assert chances.sum() == pytest.approx(1, abs=1e-3)

    def loss(trained: dict) -> float:
        return -score_documents(trained, words[:600], np.array([0, 600]), 1)[0] / 600

    learned = train(model, words, np.array([0, len(words)]), 1, together=4)
    assert loss(learned) < 0.1 * loss(model), "the next word is certain once the last two are known"


def test_quality_is_learned_from_labels(spark):
    rows = [(i, f"calm plain words number {i} here" if i % 2 else f"BUY ### {i} $$$ now now now", i % 2) for i in range(400)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, label int")
    found = {r.doc_id: r.score for r in score_quality(table, table.where("doc_id < 300")).collect()}
    held_out = [(found[i] > 0.5) == bool(i % 2) for i in range(300, 400)]
    assert np.mean(held_out) > 0.95 and len(found) == 402 and 0 <= found[900] == found[901] <= 1
    assert {r.score for r in score_quality(table, table.limit(0)).collect()} == {0.5}


def test_licence_notices_are_named(spark):
    rows = [(i, f"Some text\n{' '.join(text.split())[:400]}\nmore text") for i, text in enumerate(TEMPLATES.values())]
    rows += [(90, None), (91, ""), (92, "The licence to drive was granted to my aunt without permission of the mayor.")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == set(enumerate(TEMPLATES)) and {r.line for r in found} == {1}


def test_notices_with_holders_and_within_paragraphs_are_named(spark):
    """Holders, years and the text around the notices are made up."""
    lines = {
        "Copyright 2023 Example Inc. All rights reserved.": "All-rights-reserved",
        "Copyright (c) 2019-2021 Jane Doe. Licensed under the MIT License.": "MIT",
        "We walked along the river until noon and had tea. This text is licensed under CC BY 4.0. Then it rained all day.": "CC-BY-4.0",
        "The garden is open. Licensed under the Apache License, Version 7.3, it isn't. Come and see the roses in June.": None,
        "We spoke of the rights of the people and of the warranty of the car, which was part of this story.": None,
    }
    found = scan_licenses(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.license for r in found} == {i: name for i, name in enumerate(lines.values()) if name}


@pytest.mark.parametrize("width", [60, 68, 76, 80])
def test_wrapped_licences_give_one_notice_with_their_own_name(spark, width):
    """Every licence as a comment in a made-up source file, and two of them one after the other."""
    lines = {name: [f"# {line}" for line in wrap(" ".join(text.split()), width)] for name, text in TEMPLATES.items()}
    rows = [(i, "\n".join(["import garden", *block, "", "def water(): pass"])) for i, block in enumerate(lines.values())]
    rows.append((99, "\n".join(lines["BSD-3-Clause"] + lines["GPL-3.0"])))
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").withColumn("line", F.lit(7))).orderBy("doc_id", "line").collect()
    places = [(r.doc_id, r.license, r.line, r.last_line) for r in found if r.doc_id != 99]
    assert places == [(i, name, 1, len(block)) for i, (name, block) in enumerate(lines.items())]
    assert [r.license for r in found if r.doc_id == 99] == ["BSD-3-Clause", "GPL-3.0"]


MIT_TEXT = """MIT License. Copyright (c) 2021 Jane Doe. Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
notice and this permission notice shall be included in all copies or substantial portions of the Software. """
MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def test_complete_licences_are_named_with_all_their_words(spark):
    """The holder is made up."""
    lines = {
        MIT_TEXT + MIT_DISCLAIMER: "MIT",
        MIT_DISCLAIMER: "MIT",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or any later version.": "LGPL-2.1",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
    }
    rows = [(i, " ".join(line.split())) for i, line in enumerate(lines)]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.license for i, r in found.items()} == dict(enumerate(lines.values()))
    assert found[1].differences == []
