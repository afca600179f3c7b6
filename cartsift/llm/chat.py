"""Render conversations as training text with round-trip validation, using only SQL functions.

The grammar is ``(open_role role close_role text close_turn)*``. Each turn is rendered, parsed back and compared
with its source. On a mismatch, the escape level is increased until the two are identical:

0. Nothing is escaped.
1. A backslash is inserted after the first character of each delimiter: ``</s>`` becomes ``<\\/s>``.
2. Text that already looks like an escaped delimiter is escaped too: ``<\\/s>`` becomes ``<\\\\/s>``.

The parser removes one backslash from each escape sequence. No delimiter remains inside a role or text, so a
tokenizer cannot mistake content for structure.
"""

import re
from collections.abc import Callable
from dataclasses import astuple, dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsift.functions.expressions import evaluate_once, named_struct
from cartsift.functions.frames import with_expensive_columns
from cartsift.llm.frames import with_prefix_sum
from cartsift.operators.joins import lookup_join
from cartsift.sources.scratch import checkpoint, checkpoint_with_metric

TURNS_PER_PART = 1_000

# Regex allowed between a delimiter's first character and the rest of it, indexed by escape level.
_ESCAPED_FORMS = (None, "", r"\\*+")


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters (control strings) that enclose a turn's role and terminate its text."""

    open_role: str = "[INST]"
    close_role: str = "[/INST]"
    close_turn: str = "</s>"

    def __post_init__(self) -> None:
        delimiters = astuple(self)
        if any(len(delimiter) < 2 or "\\" in delimiter for delimiter in delimiters):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        overlap = {delimiter[0] for delimiter in delimiters} & set(
            "".join(delimiter[1:] for delimiter in delimiters)
        )
        if overlap or any(
            first.startswith(second) for first, second in permutations(delimiters, 2)
        ):
            raise ValueError("Control strings must not be able to overlap")

    def escape(self, content: Column, level: int) -> Column:
        """Escape a role or text at the given escape level."""
        escape_pattern = _ESCAPED_FORMS[level]
        return (
            content
            if escape_pattern is None
            else F.regexp_replace(
                content, self._control_starts(escape_pattern), r"$1\\"
            )
        )

    def unescape(self, content: Column) -> Column:
        """Remove one backslash from every escaped delimiter."""
        return F.regexp_replace(content, self._control_starts(r"\\++") + r"\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse the ``role`` and ``text`` of every turn. Return null if the string does not match the grammar."""

        def parse_turn(raw_turn: Column) -> Column:
            parts = F.split(
                raw_turn, f"{re.escape(self.open_role)}|{re.escape(self.close_role)}"
            )
            return evaluate_once(
                parts,
                lambda arr: build_turn_if_valid(
                    raw_turn, F.size(arr), F.get(arr, 1), F.get(arr, 2)
                ),
            )

        def build_turn_if_valid(
            raw_turn: Column, num_parts: Column, role: Column, text: Column
        ) -> Column:
            is_valid = (num_parts == 3) & raw_turn.startswith(self.header(role))
            return F.when(
                is_valid,
                named_struct(role=self.unescape(role), text=self.unescape(text)),
            )

        def parse_turns(raw_turns: Column) -> Column:
            parsed = F.transform(
                F.slice(raw_turns, 1, F.size(raw_turns) - 1), parse_turn
            )
            is_terminated = F.element_at(raw_turns, -1) == ""
            return evaluate_once(
                parsed,
                lambda turns: F.when(
                    is_terminated & F.forall(turns, lambda turn: turn.isNotNull()),
                    turns,
                ),
            )

        return evaluate_once(
            F.split(formatted, re.escape(self.close_turn)), parse_turns
        )

    def header(self, role: Column) -> Column:
        """Build the role header that precedes a turn's text."""
        return F.concat(F.lit(self.open_role), role, F.lit(self.close_role))

    def _control_starts(self, escape_pattern: str) -> str:
        patterns = (
            f"{re.escape(delimiter[0])}(?={escape_pattern}{re.escape(delimiter[1:])})"
            for delimiter in astuple(self)
        )
        return f"({'|'.join(patterns)})"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    learned_role: str = "assistant",
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Each conversation yields one row, unless it has more than :data:`TURNS_PER_PART` turns. Longer conversations are
    split into parts that are built by separate tasks and concatenate in ``part`` order. Nothing is truncated.

    Returns ``conv_id``, ``part``, ``formatted``, ``loss_spans`` (the zero-based offset and length of each text from
    ``learned_role``, in code points and in UTF-8 bytes), ``escaped_turns`` and ``round_trip``, which is true if
    parsing all of ``formatted`` reproduces the source turns exactly.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are kept as separate
    turns. A null role or text becomes an empty string, and invalid UTF-8 bytes become U+FFFD. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input yields no rows.
    """
    role, text = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    )
    rendered_df = with_expensive_columns(
        _assign_parts(turns.select("conv_id", "turn", role, text)),
        rendered=_render_turn(template),
    )
    checksum = F.xxhash64("role", "text").alias("checksum")
    rendered_df = rendered_df.select(
        "conv_id", "part", "turn", "role", checksum, "rendered.*"
    )

    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("turn"), "role", "body"
    )
    rendered_turn = F.concat("header", "body", F.lit(template.close_turn))

    def body_offset(length_func: Callable[[Column | str], Column]) -> Column:
        preceding_length = F.sum(length_func(rendered_turn)).over(
            turn_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (F.coalesce(preceding_length, F.lit(0)) + length_func("header")).cast(
            "int"
        )

    byte_span = {
        "byte_start": body_offset(F.octet_length),
        "byte_length": F.octet_length("body"),
    }
    span = named_struct(
        start=body_offset(F.length), length=F.length("body"), **byte_span
    )
    turn_struct = named_struct(
        number=F.row_number().over(turn_window),
        rendered=rendered_turn,
        checksum=F.col("checksum"),
        loss_span=F.when(F.col("role") == learned_role, span),
    )
    parts_df = (
        rendered_df.select(
            "conv_id",
            "part",
            (F.col("level") > 0).alias("is_escaped"),
            turn_struct.alias("placed"),
        )
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list("placed")).alias("turns"),
            F.count_if("is_escaped").alias("escaped_turns"),
        )
    )
    parsed_checksums = F.transform(
        template.parse(F.col("formatted")),
        lambda turn: F.xxhash64(turn["role"], turn["text"]),
    )
    return with_expensive_columns(
        parts_df, formatted=F.array_join("turns.rendered", "")
    ).select(
        "conv_id",
        "part",
        "formatted",
        F.array_compact("turns.loss_span").alias("loss_spans"),
        "escaped_turns",
        parsed_checksums.eqNullSafe(F.col("turns.checksum")).alias("round_trip"),
    )


def audit_conversations(
    parts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests using only ``formatted`` and ``loss_spans``.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask. Parts are parsed separately, but SHA-256 cannot
    be merged from partial results, so each conversation's text must fit in a single task.
    """

    def extract_loss_text(formatted_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return template.unescape(
                F.substring(
                    formatted_bytes, span["byte_start"] + 1, span["byte_length"]
                ).cast("string")
            )

        return F.array_join(F.transform("loss_spans", extract_span), "")

    def hash_parts(name: str) -> Column:
        return F.sha2(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("part", name)))[name], ""
            ),
            256,
        )

    formatted = F.col("formatted")
    parsed_df = with_expensive_columns(
        parts_df,
        turns=template.parse(formatted),
        loss=evaluate_once(formatted.cast("binary"), extract_loss_text),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    conversations = parsed_df.withColumn("lines", F.array_join(lines, "")).groupBy(
        "conv_id"
    )
    return conversations.agg(
        F.sum(F.array_size("turns")).alias("n_turns"),
        hash_parts("lines").alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        hash_parts("loss").alias("loss_sha256"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
        F.sum("escaped_turns").alias("escaped_turns"),
        F.every("round_trip").alias("round_trip"),
    )


def _assign_parts(turns: DataFrame) -> DataFrame:
    """Assign each turn a ``part`` by position, since turn numbers can have gaps, duplicates or nulls.

    Only turns of long conversations are ranked, using a range-partitioned prefix sum.
    """
    # Joins and range partitioning need a non-null key, so wrap conv_id in a struct.
    key = F.struct("conv_id").alias("key")
    turn_counts_df = (
        turns.groupBy("conv_id").count().filter(F.col("count") > TURNS_PER_PART)
    )
    turn_counts_df, num_long_convs = checkpoint_with_metric(
        turn_counts_df.select(key, "count"), F.count("*")
    )
    default_part = F.lit(0).cast("long").alias("part")
    if not num_long_convs:
        return turns.select("*", default_part)

    keyed_df = turns.select("*", key, F.xxhash64("turn", "text").alias("draw"))
    joined_df = lookup_join(
        keyed_df, turn_counts_df, ["key"], num_long_convs, spread_by="draw", how="left"
    )
    is_long = F.col("count").isNotNull()
    sort_keys = F.col("turn").isNull().alias(
        "is_last"
    ), F.monotonically_increasing_id().alias("row_id")
    long_conv_df = checkpoint(
        joined_df.filter(is_long).select(*turns.columns, "key", *sort_keys)
    )
    ranked_df = with_prefix_sum(
        long_conv_df,
        "place",
        F.lit(1),
        ["is_last", "turn", "role", "text", "row_id"],
        by=["key"],
    )
    split_df = ranked_df.select(
        *turns.columns, F.floor(F.col("place") / TURNS_PER_PART)
    )
    return (
        joined_df.filter(~is_long).select(*turns.columns, default_part).union(split_df)
    )


def _render_turn(template: ChatTemplate) -> Column:
    """Render a turn's ``header`` and ``body`` at the lowest escape ``level`` that round-trips."""
    expected = F.array(named_struct(role=F.col("role"), text=F.col("text")))

    def keep_if_round_trips(candidate: Column) -> Column:
        parsed = template.parse(
            F.concat(candidate["header"], candidate["body"], F.lit(template.close_turn))
        )
        return F.when(parsed == expected, candidate)

    candidates = (
        named_struct(
            header=template.header(template.escape(F.col("role"), level)),
            body=template.escape(F.col("text"), level),
            level=F.lit(level),
        )
        for level in range(len(_ESCAPED_FORMS))
    )
    return F.coalesce(
        *(evaluate_once(candidate, keep_if_round_trips) for candidate in candidates)
    )
