"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cartsift.llm import near_duplicates
from cartsift.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from cartsift.llm.signatures import (
    CHUNK_SYMBOLS,
    CHUNKS,
    MAX_DISTANCE,
    SimilarityConfig,
    assign_lsh_buckets,
    compute_signatures,
)
from tests.llm.corpus import prose, reference_connected_components, table, words
from tests.support import assert_rows_equal, make_df


def brute_force_near_duplicates(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        tokens = [word.encode().lower() for word in words(text)]
        return {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(1, len(tokens) - shingle_size + 1))
        } - {()}

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (m, n)
        for (m, a), (n, b) in combinations(shingles.items(), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    group_ids = reference_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id in shingles
    ]


def replace_random_words(
    tokens: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edit_positions = set(rng.sample(range(len(tokens)), num_edits))
    return [
        f"edit{rng.random()}" if pos in edit_positions else word
        for pos, word in enumerate(tokens)
    ]


def test_groups_match_brute_force_for_transitive_and_borderline_pairs(
    spark, monkeypatch, either_scale
):
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 16)
    rng = random.Random(7)
    chain_words = prose(1, 600)
    boilerplate = prose(2, 100)
    word_lists = [
        *(replace_random_words(prose(3, 200), 1, rng) for _ in range(100)),
        *(
            replace_random_words(prose(4, 200), rng.randrange(2, 6), rng)
            for _ in range(80)
        ),
        *(chain_words[start : start + 150] for start in range(0, 450, 10)),
        *(
            boilerplate + prose(100 + suffix_length, suffix_length)
            for suffix_length in range(5, 45)
        ),
        *(prose(5, 103)[:length] for length in (103, 83, 66)),
    ]
    edge_cases = [
        None,
        "",
        " \n",
        None,
        "Two Words",
        "two\twords ",
        "two",
        "É",
        "é",
        "a b c d a b c d a",
        "b c d a b c d",
    ]
    texts = [*map(" ".join, word_lists), *edge_cases, *[" ".join(word_lists[0])] * 30]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_rows_equal(
        near_duplicate_groups(table(spark, texts.items()), SimilarityConfig(4)),
        brute_force_near_duplicates(texts, 4),
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = " ".join(prose(1, 150_000))
    same_prefix = long_text[:500_000] + " ".join(prose(2, 75_000))
    expected = [
        (1, long_text),
        (2, "another text with this id"),
        (3, same_prefix),
        (4, None),
        (5, None),
        (None, long_text),
    ]
    duplicates = [
        (1, long_text),
        (2, long_text + " and more"),
        (4, None),
        (6, long_text.upper()),
    ]
    assert_rows_equal(
        drop_near_duplicates(table(spark, expected + duplicates)),
        table(spark, expected),
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(table(spark, [])).count() == 0


def test_signatures_within_max_distance_share_a_bucket_regardless_of_mismatch_positions(
    spark,
):
    def make_signature(mismatches: list[int]) -> list[int]:
        rng = random.Random(str(mismatches))
        return [
            sum(
                rng.randrange(1, 256) << 8 * p
                for p in rng.sample(range(CHUNK_SYMBOLS), n)
            )
            for n in mismatches
        ]

    within_distance = [
        [2 - (chunk == closest_chunk) for chunk in range(CHUNKS)]
        for closest_chunk in range(CHUNKS)
    ]
    assert sum(within_distance[0]) == MAX_DISTANCE
    rows = list(
        enumerate(map(make_signature, [[0] * CHUNKS, *within_distance, [2] * CHUNKS]))
    )
    bucket_rows = assign_lsh_buckets(
        make_df(spark, rows, "id long, signature array<long>")
    ).collect()
    base_buckets = {row.bucket for row in bucket_rows if row.id == 0}
    assert {row.id for row in bucket_rows if row.bucket in base_buckets} == set(
        range(CHUNKS + 1)
    )


def test_signature_hamming_distances_match_binomial_distribution():
    texts = [
        " ".join(prose(seed, 100)[:length])
        for seed in range(3_000)
        for length in (100, 80)
    ]
    symbols = compute_signatures(SimilarityConfig(1).sets(pa.array(texts))).view(
        np.uint8
    )
    distances = (symbols[::2] != symbols[1::2]).sum(axis=1)
    p_mismatch = 0.2 * 255 / 256
    assert distances.mean() == pytest.approx(
        CHUNKS * CHUNK_SYMBOLS * p_mismatch, rel=0.02
    )
    assert distances.var() == pytest.approx(
        CHUNKS * CHUNK_SYMBOLS * p_mismatch * (1 - p_mismatch), rel=0.1
    )
    assert np.mean(distances <= MAX_DISTANCE) > 0.998
