"""Tests for token attribution, checked against character offsets from a Hugging Face tokenizer with the same vocabulary."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartsift.llm.token_counts import (
    count_section_tokens,
    sections_from_columns,
    sections_from_lines,
)
from cartsift.llm.tokenizing import tokenizer_file
from tests.llm.corpus import table
from tests.support import assert_rows_equal

RANKS = tokenizer_file("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer():
    hf_tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    hf_tokenizer.encode_special_tokens, hf_tokenizer.post_processor = True, None
    return hf_tokenizer


def expected_section_token_counts(
    tokenizer, parts: list[str], rule: str
) -> list[tuple]:
    sections = list(pairwise(accumulate(map(len, parts), initial=0)))
    spans = tokenizer.encode("".join(parts)).offsets
    assignments = []
    for start, end in spans:
        overlaps = {
            n: size
            for n, (a, b) in enumerate(sections)
            if (size := min(end, b) - max(start, a)) > 0
        }
        section_index = {
            "first": min(overlaps),
            "last": max(overlaps),
            "largest": max(overlaps, key=overlaps.get),
        }[rule]
        assignments.append((section_index, len(overlaps) > 1))
    counts = [
        (assignments.count((n, False)), assignments.count((n, True)))
        for n in range(len(parts))
    ]
    return [
        (*section, inner + crossing, crossing, len(spans))
        for section, (inner, crossing) in zip(sections, counts)
    ]


@pytest.mark.parametrize("rule", ["first", "last", "largest"])
def test_tokens_spanning_columns_follow_attribution_rule(spark, tokenizer, rule):
    rng = random.Random(2)
    text = "The international  café's 🙂🙂 日本語 <|endoftext|>\n\n understanding 12345"
    split_points = [sorted(rng.choices(range(len(text) + 1), k=2)) for _ in range(300)]
    rows = [
        (doc_id, text[:a] or None, text[a:b], text[b:])
        for doc_id, (a, b) in enumerate(split_points)
    ]
    docs = table(spark, rows, "doc_id long, a string, b string, c string")
    expected = [
        (doc_id, section_index, "abc"[section_index], *counts)
        for doc_id, *parts in rows
        for section_index, counts in enumerate(
            expected_section_token_counts(
                tokenizer, [part or "" for part in parts], rule
            )
        )
    ]
    assert_rows_equal(
        count_section_tokens(
            docs, sections_from_columns("a", "b", "c", separator=""), RANKS, rule
        ),
        expected,
    )


def test_line_sections_handle_edge_cases(spark, tokenizer):
    whitespace_cases = [
        (n, ["a" + " " * n + "b"]) for n in (1_000, 1_001, 1_002, 2_001, 1_100_000)
    ]
    id_edge_cases = [(None, ["x"]), (2, ["twice"]), (2, ["twice"])]
    cases = [
        (1, ["\nTitle\r\n\n ", "Body é\n", "end"]),
        (3, [" \n"]),
        *id_edge_cases,
        *whitespace_cases,
    ]
    docs = table(
        spark,
        [(4, None), (5, ""), *((doc_id, "".join(parts)) for doc_id, parts in cases)],
    )
    expected = [
        (doc_id, section_index, "paragraph" if section_index else "title", *counts)
        for doc_id, parts in cases
        for section_index, counts in enumerate(
            expected_section_token_counts(tokenizer, parts, "largest")
        )
    ]
    empty_doc_rows = [(doc_id, 0, None, 0, 0, 0, 0, 0) for doc_id in (4, 5)]
    assert_rows_equal(
        count_section_tokens(docs, sections_from_lines(F.col("text")), RANKS),
        expected + empty_doc_rows,
    )


def test_empty_input_returns_no_sections(spark):
    assert (
        count_section_tokens(
            table(spark, []), sections_from_lines(F.col("text")), RANKS
        ).count()
        == 0
    )
