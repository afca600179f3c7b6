"""Tests for language identification, including held-out accuracy and calibration."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartsift.llm import language, queries
from cartsift.llm.language import (
    TrainingConfig,
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpus import table
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, text string, lang string"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def docs(spark, sample):
    return queries.read_table(spark, sample, "documents")


@pytest.fixture(scope="module")
def model(docs):
    return queries.standard_language_model(docs)


def test_held_out_predictions_are_accurate_and_calibrated(docs, model):
    rows = [
        row
        for row in identify_language(docs, model).drop("text").collect()
        if is_held_out(row.doc_id)
    ]
    accuracy = np.mean([row.lang == row.lang_pred for row in rows])
    assert accuracy >= 0.98
    assert abs(np.mean([row.score for row in rows]) - accuracy) < 0.03


def test_regularisation_zeroes_most_weights_of_observed_ngrams(model):
    observed_mask = model.idf < model.idf.max()
    assert 0 < np.count_nonzero(model.weights) < model.weights[observed_mask].size / 2


def test_classifies_and_filters_edge_case_texts(spark, docs, model):
    german_text = docs.filter("lang = 'de' AND n_chars > 2000").first().text
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ²"),
        (None, german_text),
        (4, german_text),
        (4, german_text),
        (5, "1 " * 300_000 + german_text),
    ]
    edge_case_df = table(spark, rows)
    result_df = identify_language(edge_case_df, model).select(
        "doc_id", "lang_pred", F.col("score") > 0
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, "und", False) if doc_id in (1, 2, 3) else (doc_id, "de", True)
            for doc_id, _ in rows
        ],
    )
    assert_rows_equal(
        filter_by_language_score(edge_case_df, model),
        edge_case_df.filter("doc_id IS NULL OR doc_id > 3"),
    )


def test_chunking_long_texts_preserves_ngram_counts(monkeypatch):
    texts = ["Grüße aus dem 🌍 all"[:length] for length in range(20)]
    expected = [language.count_ngrams(text) for text in texts]
    monkeypatch.setattr(language, "_CHARACTERS_PER_STEP", 4)
    assert all(
        np.array_equal(language.count_ngrams(text), counts)
        for text, counts in zip(texts, expected)
    )


def test_training_excludes_held_out_and_null_labels(spark, tmp_path):
    def make_row(doc_id: int) -> tuple:
        text, label = [("aba abba baa", "ab"), ("xyx yxxy xyy", "xy")][doc_id % 2]
        return (
            doc_id,
            f"{text} {doc_id}",
            "leaked" if is_held_out(doc_id) else label if doc_id % 5 else None,
        )

    table(spark, map(make_row, range(60)), SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.document_languages(spark, str(tmp_path)).drop("score")
    assert_rows_equal(
        result_df,
        [
            (doc_id, is_held_out(doc_id), ["ab", "xy"][doc_id % 2])
            for doc_id in range(60)
        ],
    )


def test_idf_uses_all_rows_when_weights_are_trained_on_a_sample(spark):
    rows = [(doc_id, f"common {doc_id}", "a") for doc_id in range(500)] + [
        (500, "ж", "b")
    ]
    model = train_language_model(
        table(spark, rows, SCHEMA), TrainingConfig(examples_per_language=5, epochs=1)
    )
    doc_frequencies = np.zeros(language.NUM_FEATURES)
    for _, text, _ in rows:
        doc_frequencies[language.count_ngrams(text)[0]] += 1
    assert np.allclose(model.idf, np.log(502 / (1 + doc_frequencies)) + 1)
    assert model.classify("жж")[0] == "b"


def test_model_size_is_bounded_regardless_of_language_count(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_WEIGHTS", 1 << 15)
    text_by_lang = {
        letter: f"{letter * 3} {letter * 2}" for letter in "abcdefghijklmnopqrst"
    }
    rows = [
        (doc_id, text, lang) for doc_id, (lang, text) in enumerate(text_by_lang.items())
    ]
    model = train_language_model(table(spark, rows, SCHEMA))
    assert model.weights.shape == (1_024, 20)
    assert [model.classify(text)[0] for text in text_by_lang.values()] == list(
        text_by_lang
    )


@pytest.mark.parametrize("rows", [[], [(1, "unlabelled", None), (2, None, "en")]])
def test_language_is_undetermined_without_training_examples(spark, rows):
    docs = table(spark, rows, SCHEMA)
    model = train_language_model(docs)
    assert_rows_equal(
        identify_language(docs, model).select("lang_pred", "score"),
        [("und", 0.0)] * len(rows),
    )
    assert_rows_equal(filter_by_language_score(docs, model), docs.filter("doc_id = 1"))
