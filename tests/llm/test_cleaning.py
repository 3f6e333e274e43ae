"""Quality rules, repeated passages and near duplicates, compared with plain versions on made-up texts."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from carelens.llm.line_frequency import apply_quality_rules, without_boilerplate
from carelens.llm.simhash import simhash_groups
from carelens.llm.substring_dedup import remove_repeated_passages
from tests.llm import plain


def test_measures_of_single_texts(docs, texts):
    found = apply_quality_rules(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found} == {
        doc_id: plain.measures(text) for doc_id, text in texts.items()
    }
    assert all(r.document.code == "own" for r in found)


def test_lines_shared_by_many_documents_of_one_host_go(spark):
    body = "own words of page {0} " * 8
    rows = [(i, "a" if i < 30 else "b", f"Accept all {i} cookies\n{body.format(i)}") for i in range(33)]
    rows += [(50, "a", "accept  ALL 7 cookies\n" * 9 + " ".join(map(chr, range(97, 123)))), (51, "a", None), (None, None, "a\nb")]
    judged = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, site string, text string"), host="site", most_repeated_percent=100)
    found = {r.doc_id: r for r in judged.withColumn("text", without_boilerplate(F.col("document.text"), F.col("boilerplate"))).collect()}
    assert len(found) == len(rows)
    assert found[0].n_boilerplate_words == 0 and found[0].text == rows[0][2]
    assert found[5].n_boilerplate_words == 4 and found[5].kept and found[5].text == body.format(5)
    assert found[31].n_boilerplate_words == 0, "three pages of host b aren't many"
    assert found[50].n_boilerplate_words == 36 and not found[50].base_failed and not found[50].kept
    assert not found[51].kept


def test_copies_of_one_text_hide_no_shared_line(spark):
    rows = [(i, "a", f"Accept all cookies\nown words of page {i}" if i < 20 else "one text, copied often") for i in range(320)]
    judged = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, site string, text string"), host="site", most_share=0.1)
    assert {r.doc_id for r in judged.where("n_boilerplate_words = 3").collect()} == set(range(1, 20))


def test_words_of_repeated_passages_go(docs, texts):
    found = remove_repeated_passages(docs, carry=("lang", "positions")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, sha256(r.kept_text.encode()).hexdigest()) for r in found} == plain.without_passages(texts)
    assert {r.carried.positions for r in found} == {"own"}


def test_a_crowded_sketch_loses_no_passage(docs, texts):
    found = remove_repeated_passages(docs, sketch_bits=4).collect()
    assert {r.doc_id: r.n_removed for r in found} == {doc_id: row[1] for doc_id, row in plain.without_passages(texts).items()}


def test_fingerprints_and_groups(docs, texts):
    wanted = plain.fingerprint_groups(texts)
    for group_rows in (50_000, 7):  # one search group, and many small blocks
        found = simhash_groups(docs, group_rows=group_rows).collect()
        assert {r.doc_id: (r.code % 2**64, r.component_id) for r in found} == wanted


def test_repeated_rows_stay(docs):
    twice = docs.where("doc_id IN (1, 7, 40)").unionByName(docs.where("doc_id IN (1, 7, 40)"))
    assert apply_quality_rules(twice).count() == 6
    assert simhash_groups(twice).groupBy("doc_id").count().where("count = 2").count() == 3
    removed = {(r.doc_id, r.n_removed) for r in remove_repeated_passages(twice).collect()}
    assert removed == {(1, 0), (7, 0), (40, 300)}


def test_empty_tables_give_empty_results(no_docs):
    assert apply_quality_rules(no_docs).count() == 0
    assert simhash_groups(no_docs).count() == 0
    assert remove_repeated_passages(no_docs).count() == 0
