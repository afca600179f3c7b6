"""Tests for sequence packing, checked by an exact round trip to the tokenizer's token IDs."""

from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import WhitespaceSplit

from cartsift.llm import tokenizing
from cartsift.llm.packing import (
    assemble_sequences,
    curve_keys,
    hilbert_index,
    pack_documents,
)
from cartsift.llm.tokenizing import TOKEN_ID, TextEncoder, tokenizer_file
from cartsift.llm.words import Words
from tests.llm.corpus import prose, table
from tests.support import assert_rows_equal

WORD_BPE = tokenizer_file("word_bpe_49k.json")
BYTE_BPE = tokenizer_file("byte_bpe_50k.json")
ROWS = [
    *((doc_id, " ".join(prose(doc_id, doc_id))) for doc_id in range(30)),
    (30, None),
    (31, " ".join(prose(0, 20_000))),
    (32, "It's ΟΔΟΣ,  é İ <|endoftext|>x 🙂"),
    (None, "no id"),
    (33, "said twice"),
    (33, "said twice"),
    (34, "said twice"),
]


@pytest.fixture(scope="module")
def word_encoder():
    with open(WORD_BPE, "rb") as file:
        return TextEncoder(file.read())


@pytest.mark.parametrize(
    ("path", "by_word"), [(WORD_BPE, True), (BYTE_BPE, False)], ids=["words", "bytes"]
)
def test_packing_is_contiguous_and_round_trips_every_document(spark, path, by_word):
    pieces = (
        pack_documents(table(spark, ROWS), path, 1, 100, by_word)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    ids_by_doc, position = defaultdict(list), 0
    for piece in pieces:
        ids = ids_by_doc[piece.doc_id, piece.doc_position, piece.doc_tokens]
        assert (piece.sequence_id, piece.offset, piece.start) == (
            *divmod(position, 100),
            len(ids),
        )
        assert 0 < piece.length == len(piece.ids) // 4 <= 100 - piece.offset
        ids += np.frombuffer(piece.ids, TOKEN_ID).tolist()
        position += piece.length
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in ROWS
    ]
    assert_rows_equal(
        [(key[0], key[2], ids) for key, ids in ids_by_doc.items()],
        [(n, len(ids), ids) for n, ids in expected],
    )
    *first_epoch, duplicate = pieces
    assert [piece.curve_key for piece in first_epoch] == sorted(
        piece.curve_key for piece in first_epoch
    )
    assert duplicate.doc_id == 33


def test_repeated_documents_are_packed_in_successive_epochs_in_hilbert_order(
    spark, either_scale
):
    rows = [
        (doc_id, " ".join(prose(doc_id, 5)))
        for doc_id in range(30)
        for _ in range(1 + doc_id % 3)
    ]
    pieces = (
        pack_documents(table(spark, rows), WORD_BPE, 1, by_word=True)
        .filter("start = 0")
        .collect()
    )
    hilbert_order = [
        doc_id
        for _, doc_id in sorted({(piece.curve_key, piece.doc_id) for piece in pieces})
    ]
    packed_order = [
        piece.doc_id for piece in sorted(pieces, key=lambda piece: piece.doc_position)
    ]
    assert packed_order == [
        doc_id for epoch in range(3) for doc_id in hilbert_order if doc_id % 3 >= epoch
    ]


@pytest.mark.parametrize("either_scale", ["large"], indirect=True)
def test_packing_is_independent_of_row_order_and_partitioning(spark, either_scale):
    input_dfs = table(spark, ROWS), table(spark, ROWS[::-1]).coalesce(1)
    assert_rows_equal(
        *(pack_documents(docs, WORD_BPE, 1, by_word=True) for docs in input_dfs)
    )


@pytest.mark.parametrize(("last", "padded"), [(3, 16), (4, 4)])
def test_short_sequence_is_padded_unless_its_length_is_a_power_of_two(
    spark, last, padded
):
    [token_id] = Tokenizer.from_file(WORD_BPE).encode("a").ids
    pieces = pack_documents(table(spark, [(7, "a " * (15 + last))]), WORD_BPE, 1, 16)
    tail_ids = [token_id] * (last - 1) + [1] + [0] * (padded - last)
    assert_rows_equal(
        assemble_sequences(pieces, 0, 16),
        [(0, 16, [token_id] * 16, [7], [0]), (1, last, tail_ids, [7], [0])],
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(table(spark, []), WORD_BPE, 1).count() == 0


FRAGMENTS = [*"\x00 \t\n\v\f\r\x1c\x85 ́Σaİ1'.", "'s", "<|endoftext|>"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
            "".join
        ),
        max_size=3,
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_encoder, texts):
    column = pa.array(texts, pa.string())
    assert all(
        map(
            np.array_equal,
            word_encoder.encode_words(Words.of(column)),
            word_encoder.encode_texts(column),
        )
    )


def test_per_word_encoding_handles_mixed_case_and_trailing_punctuation(word_encoder):
    stems = [
        "Word",
        "word",
        "WORD",
        "J\u030c",
        "Ja\u030c",
        "It's",
        "Été",
        "Ab<|ENDOFTEXT|>",
        "Ab<|endoftext|>",
        "A1",
    ]
    column = pa.array(
        map(
            "".join,
            product(stems, ["", ".", ",", "?!", ".\u0301", ".x", "'s;", "\u00a0:"]),
        )
    )
    assert all(
        map(
            np.array_equal,
            word_encoder.encode_words(Words.of(column)),
            word_encoder.encode_texts(column),
        )
    )


def test_words_are_not_normalized_for_case_and_punctuation_sensitive_tokenizer():
    tokenizer = Tokenizer(
        WordLevel({"?": 0, "word": 1, "Word": 2, "word,": 3}, unk_token="?")
    )
    tokenizer.pre_tokenizer = WhitespaceSplit()
    ids, _ = TextEncoder(tokenizer.to_str().encode()).encode_words(
        Words.of(pa.array(["Word word, word"]))
    )
    assert ids.tolist() == [2, 3, 1]


def test_word_cache_eviction_does_not_change_token_ids(word_encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 5_000)
    for seed in range(3):
        column = pa.array([" ".join(prose(seed, 1_000, vocabulary=700))])
        assert np.array_equal(
            word_encoder.encode_words(Words.of(column))[0],
            word_encoder.encode_texts(column)[0],
        )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_curve_keys_cluster_documents_by_topic():
    topics = np.arange(400) % 8
    texts = [
        " ".join(f"{topic}{word}" for word in prose(n, 300, vocabulary=30))
        for n, topic in enumerate(topics)
    ]
    ordered_topics = topics[curve_keys(Words.of(pa.array(texts))).argsort()]
    assert np.mean(ordered_topics[1:] == ordered_topics[:-1]) > 0.8
