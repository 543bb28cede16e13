"""Stages of the corpus pipeline on small invented documents."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from leavewise.llm.mixing import mixed_documents


def test_whole_documents_meet_the_targets_of_their_sources(spark):
    counts = {"a": 250, "b": 100, "c": 300, "d": 250, "e": 100}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(k, source, "w " * (20 + 37 * k % 900)) for k, source in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    words = Counter()
    for row in corpus_pipeline.mix_sources(spark, docs, "").collect():
        words[row.source] += len(row.text.split())
    targets = {sources[r.doc_id]: r.target for r in mixed_documents(docs).collect()}
    whole = sum(len(text.split()) for _, source, text in rows if source == "c")
    assert targets["c"] < 0.5 * whole
    assert all(abs(words[source] - target) <= 920 for source, target in targets.items()), (words, targets)


def test_documents_without_any_language_label_are_kept(spark):
    rows = [(1, "plain words", None), (2, "12 !?", None), (3, None, None), (4, "ещё слова", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(corpus_pipeline.identify(spark, docs, "").collect()) == [rows[0], rows[3]]


def test_pieces_come_with_the_text_they_decode_to(spark):
    rows = [(1, "plain words"), (1, "plain words"), (2, "")]
    found = corpus_pipeline.encode(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert sorted((r.doc_id, r.text) for r in found) == rows
    assert all(len(r.ids) == len(r.ends) for r in found)


def test_extra_columns_with_names_of_the_stages_are_kept(spark):
    # Made-up values under names that the stages use for their own columns.
    fields = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, lang_pred string, copy int, kept string, found string"
    rows = [(k, f"some plain words {k} " * (k + 1), "en", "a", 1, 0.5, "x", k, "y", "z") for k in range(6)]
    docs = spark.createDataFrame(rows, fields)
    for stage in (corpus_pipeline.identify, corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeats, corpus_pipeline.mix_sources):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        for row in found.collect():
            assert (row.score, row.lang_pred, row.copy, row.kept, row.found) == (0.5, "x", row.doc_id, "y", "z")


def test_a_cut_leaves_whole_characters_only(spark):
    # The letters after the passage share their first byte, so it counts as part of the passage.
    passage = "x" * 450
    rows = [(1, f"début é{passage}é fin"), (2, f"un ã{passage}ê deux"), (3, "é�")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "0L as n_chars")
    texts = {row.doc_id: row.text for row in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert texts == {1: "début é fin", 2: "un ã deux", 3: "é�"}


def test_passages_of_fifty_words_are_cut_and_shorter_ones_stay(spark):
    # Made-up words, so that nothing else is shared between the documents.
    long, short = (" ".join(f"{name}{k}" for k in range(10, 10 + size)) for name, size in (("wor", 55), ("phrase", 30)))
    assert 200 < len(short) < 400 and 200 < len(long) < 400
    rows = [(1, f"One {long} begins."), (2, f"Two\n{long}\nends."), (3, f"Three {short} begins."), (4, f"Four\n{short}\nends.")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "0L as n_chars")
    texts = {row.doc_id: row.text for row in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert texts == {1: "One  begins.", 2: "Two\n\nends.", 3: rows[2][1], 4: rows[3][1]}


def test_the_whole_pipeline_keeps_what_it_should(spark, sf0001):
    ids = corpus_pipeline.run(spark, sf0001).select("doc_id").distinct()
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert ids.count() > 0.5 * docs.count() and ids.join(docs, "doc_id", "left_anti").count() == 0
