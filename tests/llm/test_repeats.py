"""Tests for repeated-passage deduplication, checked against a brute-force sliding-window search."""

import random
from collections import defaultdict

import pytest

from cartsift.llm import queries, repeats
from cartsift.llm.repeats import find_repeats, remove_repeats
from tests.llm.corpus import prose, table, words
from tests.support import assert_rows_equal


def assert_equals_brute_force(actual_df, texts: dict[int, str], min_words: int) -> None:
    words_by_doc = {doc_id: words(text) for doc_id, text in sorted(texts.items())}
    ngram_index = defaultdict(list)
    for doc_id, doc_words in words_by_doc.items():
        for start in range(len(doc_words) - min_words + 1):
            ngram_index[hash(tuple(doc_words[start : start + min_words]))].append(
                (doc_id, start)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in ngram_index.values():
        for rank, (doc_id, start) in enumerate(
            occurrences if len(occurrences) > 1 else []
        ):
            repeated[doc_id].update(range(start, start + min_words))
            removed[doc_id].update(range(start, start + min_words) if rank else ())

    rows = actual_df.collect()
    assert sorted(row.doc_id for row in rows) == list(words_by_doc) and any(
        removed.values()
    )
    for row in rows:
        for spans, expected in (
            (row.repeated_spans, repeated),
            (row.removed_spans, removed),
        ):
            assert [pos for span in spans for pos in range(*span)] == sorted(
                expected[row.doc_id]
            )
        assert (row.repeated_words, row.removed_words) == (
            len(repeated[row.doc_id]),
            len(removed[row.doc_id]),
        )
        assert words(row.text) == [
            w
            for pos, w in enumerate(words_by_doc[row.doc_id])
            if pos not in removed[row.doc_id]
        ]
        assert row.removed_words or row.text == texts[row.doc_id]


def test_sample_corpus_matches_brute_force(spark, sample):
    texts = dict(
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_equals_brute_force(queries.repeated_passages(spark, sample), texts, 50)


@pytest.mark.parametrize(
    ("min_words", "vocabulary", "crowded", "either_scale"),
    [(12, 2, 2_000, "small"), (8, 3, 60, "large"), (1, 5_000, 2_000, "small")],
    indirect=["either_scale"],
)
def test_overlapping_repeats_match_brute_force(
    spark, monkeypatch, min_words, vocabulary, crowded, either_scale
):
    monkeypatch.setattr(repeats, "CROWDED_GRAM", crowded)
    texts = {
        doc_id: " ".join(prose(doc_id, doc_id * 3, vocabulary)) for doc_id in range(50)
    }
    assert_equals_brute_force(
        find_repeats(table(spark, texts.items()), min_words), texts, min_words
    )


def test_keeps_only_first_occurrence_of_frequent_passage(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED_GRAM", 20)
    rng, passage = random.Random(5), prose(-1, 80)
    spans = [slice(rng.randrange(20), rng.randrange(60, 81)) for _ in range(200)]
    word_lists = (
        [*prose(doc_id + 2, 30), *passage[span], f"end{doc_id}"]
        for doc_id, span in enumerate(spans)
    )
    texts = dict(enumerate(map(" ".join, word_lists)))
    assert_equals_brute_force(find_repeats(table(spark, texts.items())), texts, 50)


def test_edge_case_rows_preserve_columns_and_non_repeated_text(spark):
    passage, short_text = (
        " ".join(prose(seed, length)) for seed, length in ((1, 50), (2, 49))
    )
    long_text = " ".join(prose(3, 400_000))
    cases = [
        (1, f"a {passage} b {short_text}", f"a {passage} b {short_text}"),
        (1, f"a {passage} b {short_text}", f"a {passage} b {short_text}"),
        (
            2,
            f" é é\n\n{passage.replace(' ', '\n ')}  ü {short_text} ",
            f" é é\n\nü {short_text} ",
        ),
        (2, "another text with this id", "another text with this id"),
        (3, f"{long_text} {passage}\n", long_text),
        (4, "ha " * 500, "ha"),
        (5, None, None),
        (6, "", ""),
        (None, passage, passage),
    ]
    docs = table(spark, [*(case[:2] for case in cases), (7, f" {passage} ")])
    assert_rows_equal(
        remove_repeats(docs),
        table(spark, [(doc_id, expected) for doc_id, _, expected in cases]),
    )


def test_empty_input_returns_no_repeats(spark):
    assert find_repeats(table(spark, [])).count() == 0
