"""Language models: probabilities sum to one, and held-out accuracy."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoplog.llm import language
from hoplog.llm.columns import seeded
from hoplog.llm.language import KneserNey, characters, draw_samples, gram_hashes, language_report, learn_languages, predict_language


def test_probabilities_of_all_next_characters_sum_to_one():
    text = "the cat sat on the mat and the rat ran at the cat"
    model = KneserNey([text])
    alphabet = sorted(set(characters([text])[0].tolist()))
    for context in ("the", "cat", "zzz", " th"):
        total = 0.0
        for c in alphabet:
            hashes = gram_hashes(np.array([*map(ord, context), c], np.uint64))
            total += model.probability(4, hashes, np.array([0]), 1 / len(alphabet))[0]
        assert total == pytest.approx(1, abs=1e-9)


def test_held_out_accuracy(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    truth = {r.doc_id: (r.lang, len(r.text.split())) for r in docs.collect()}
    rows = [r for r in language_report(docs).collect()]
    assert len(rows) == len(truth) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out]
    assert 0.1 < len(held) / len(rows) < 0.3
    right = [truth[r.doc_id][0] == r.lang_pred for r in held if truth[r.doc_id][1] >= 5]
    assert sum(right) / len(right) > 0.97


def test_odd_rows(spark, odd_dir):
    models = learn_languages(spark.read.parquet(f"{odd_dir}/documents.parquet"))
    rows = [(1, None, "en"), (2, "", None), (3, "123 ...", "x"), (4, "é", "y"), (5, "the " * 200_000, None), (5, "the", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = predict_language(docs, models).collect()
    assert [r.lang_pred == "und" for r in got] == [True] * 3 + [False] * 3
    assert predict_language(docs.limit(0), models).count() == 0


def test_without_labels_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "the house", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert {tuple(r)[2:4] for r in language_report(docs).collect()} == {("und", 0.0)}
    assert language_report(docs.limit(0)).count() == 0


def test_languages_with_long_documents_only_are_learned(spark):
    # Made up for the test.
    english = "the house on the hill was old and nobody wanted to live there " * 200
    german = "das alte Haus auf dem Berg war leer und niemand wollte dort wohnen " * 200
    labelled = spark.createDataFrame([(english, "en"), ("1 " * 50_000 + german, "de")], "text string, lang string")
    models = learn_languages(labelled)
    docs = spark.createDataFrame([(1, "the old house was there"), (2, "niemand wollte das Haus")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in predict_language(docs, models).collect()} == {1: "en", 2: "de"}


def test_samples_are_the_texts_with_the_smallest_hashes(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_DOCS", 5)
    monkeypatch.setattr(language, "SAMPLE_CHARS", 20)
    # Made up for the test: copies, texts without letters or label, and long texts that differ in their digits only.
    rows = [(f"text {chr(97 + i % 13)}", "en") for i in range(60)] + [("ein Text", "de")] * 9
    rows += [(f"one long text {i:010}", "x") for i in range(3)] + [(None, "en"), ("12", "en"), ("text", None), ("", "de")]
    labelled = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    got = {}
    for r in draw_samples(labelled).orderBy("lang", "place").collect():
        got.setdefault(r.lang, []).append(r.text)
    english = labelled.where("lang = 'en' AND text LIKE 'text%'").distinct().orderBy(seeded(7, F.col("text"))).limit(5)
    assert got == {"en": [r.text for r in english.collect()], "de": ["ein Text"], "x": ["one long text "]}


def test_only_sampled_texts_are_shuffled(spark):
    labelled = spark.createDataFrame([("a text", "en")], "text string, lang string")
    plan = draw_samples(labelled)._jdf.queryExecution().optimizedPlan().toString()
    grouped = re.findall(r"Aggregate \[(.*?)\]", plan[plan.index("Join "):])
    assert grouped and not any("text#" in keys for keys in grouped)
