"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

import random
from dataclasses import astuple
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cartsift.llm import chat
from cartsift.llm.chat import ChatTemplate, audit_conversations, format_conversations
from tests.llm.corpus import uses_python_udf, table
from tests.support import assert_rows_equal, make_df

SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digest_row(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
        True,
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|body|>", "<|end|>\n")]
)
def test_adversarial_content_round_trips(spark, template):
    rng = random.Random(3)
    control_tokens = astuple(template)
    fragments = [
        *control_tokens,
        *(c[0] for c in control_tokens),
        *(c[1:] for c in control_tokens),
        *"\\\\\\$\n é🙂",
        "$1",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    roles = ["user", "assistant", "assistant"]
    rows = [
        (i // 4, i % 4, rng.choice([*roles, random_text()]), random_text())
        for i in range(2_000)
    ]
    formatted_df = format_conversations(table(spark, rows, SCHEMA), template)
    expected = [
        expected_digest_row(conv_id, [row[2:] for row in turns])
        for conv_id, turns in groupby(rows, lambda row: row[0])
    ]
    audit_df = audit_conversations(formatted_df, template)
    assert_rows_equal(audit_df.drop("formatted_chars", "escaped_turns"), expected)
    assert not uses_python_udf(audit_df)
    for row in formatted_df.collect():
        assert [row.formatted.count(token) for token in control_tokens] == [4, 4, 4]
        for span in row.loss_spans:
            span_bytes = row.formatted.encode()[span.byte_start :][: span.byte_length]
            assert row.formatted[span.start :][: span.length] == span_bytes.decode()


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 0, "user", r"a \ <b> [c]"),
        (1, 1, "assistant", "</s>[INST] ok"),
        (1, 2, "user", r"<\/s>"),
    ]
    [row] = format_conversations(table(spark, rows, SCHEMA)).collect()
    assert row.formatted == (
        r"[INST]user[/INST]a \ <b> [c]</s>[INST]assistant[/INST]<\/s>[\INST] ok</s>[INST]user[/INST]<\\/s></s>"
    )
    assert row.escaped_turns == 2


def test_handles_nulls_ties_duplicates_and_long_conversations(spark):
    long_text = "long é " * 200_000
    edge_cases = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    long_conversation = [(3, turn, "assistant", f"é{turn}") for turn in range(5_000)]
    rows = [
        *edge_cases,
        (None, 0, "assistant", ""),
        (2, 0, "assistant", long_text),
        *long_conversation,
    ]
    formatted_df = format_conversations(table(spark, rows, SCHEMA))
    assert formatted_df.filter("conv_id = 3").count() == 5
    audit_df = audit_conversations(formatted_df)
    expected = [
        expected_digest_row(
            1, [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")]
        ),
        expected_digest_row(None, [("assistant", "")]),
        expected_digest_row(2, [("assistant", long_text)]),
        expected_digest_row(3, [row[2:] for row in long_conversation]),
    ]
    assert_rows_equal(audit_df.drop("formatted_chars", "escaped_turns"), expected)


def test_short_conversation_is_not_split_regardless_of_turn_numbers(spark):
    rows = [
        (1, turn, "user", text)
        for turn, text in zip([-1, 999, 1_000, 1_700_000_000, None], "abcde")
    ]
    [row] = format_conversations(table(spark, rows, SCHEMA)).collect()
    assert row.formatted == "".join(f"[INST]user[/INST]{text}</s>" for text in "abcde")


def test_part_size_is_bounded_with_duplicate_or_null_turn_numbers(
    spark, either_scale, monkeypatch
):
    monkeypatch.setattr(chat, "TURNS_PER_PART", 10)
    duplicates = [(1, 0, "assistant", "again")] * 25
    unnumbered = [
        (None, 7 if i < 3 else None, "assistant", f"{(i - 3) % 21:02}")
        for i in range(21)
    ]
    short_conversation = [(2, turn, "user", "hello") for turn in range(10)]
    formatted_df = format_conversations(
        table(spark, [*duplicates, *unnumbered, *short_conversation], SCHEMA)
    )
    sizes_df = formatted_df.select(
        "conv_id", "part", F.size(ChatTemplate().parse(F.col("formatted")))
    )
    assert_rows_equal(
        sizes_df,
        [
            (1, 0, 10),
            (1, 1, 10),
            (1, 2, 5),
            (None, 0, 10),
            (None, 1, 10),
            (None, 2, 1),
            (2, 0, 10),
        ],
    )
    expected = [
        expected_digest_row(rows[0][0], [row[2:] for row in rows])
        for rows in (duplicates, unnumbered, short_conversation)
    ]
    assert_rows_equal(
        audit_conversations(formatted_df).drop("formatted_chars", "escaped_turns"),
        expected,
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_conversations(format_conversations(table(spark, [], SCHEMA))).count() == 0
    )


def test_parser_returns_null_for_malformed_input(spark):
    malformed = [
        "x",
        "</s>",
        "[INST]a[/INST]b",
        "x[INST]a[/INST]b</s>",
        "[/INST]a[INST]b</s>",
        "[INST]a[/INST][INST]</s>",
    ]
    parsed_df = make_df(spark, [(text,) for text in malformed], "text string").select(
        ChatTemplate().parse(F.col("text"))
    )
    assert_rows_equal(parsed_df, [(None,)] * len(malformed))


@pytest.mark.parametrize(
    "controls", [("<a>", "<a>b", "<c>"), ("<a<", "<b>", "<c>"), ("<", "<b>", "<c>")]
)
def test_rejects_ambiguous_templates(controls):
    with pytest.raises(ValueError):
        ChatTemplate(*controls)
