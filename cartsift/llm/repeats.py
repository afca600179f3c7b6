"""Exact substring deduplication using a sparse word-level suffix array.

A *window* is ``min_words`` consecutive words. Its *anchor* is the position of its minimiser, the n-gram with the
smallest hash, so identical windows have their anchor at the same offset. Only suffixes at anchors are kept, about
one in twenty. Suffixes that start with the same n-gram are sorted, adjacent ones are compared, and matches are
extended in both directions. The *context* of an anchor is the span of text covered by its windows.

The result is exact, barring 64-bit hash collisions: a word is repeated if it is in a window that occurs more
than once, and it is removed if that window also occurs earlier, ordered by ``doc_id`` and then position.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsift.functions.frames import repartition_for_explode
from cartsift.llm.frames import TEXT_KEY, key_documents, sparse_join, with_texts
from cartsift.llm.suffixes import (
    select_anchors,
    remove_word_spans,
    find_matching_windows,
    anchor_ngram_length,
    merge_spans,
)
from cartsift.llm.tasks import (
    bounds_of,
    to_list_array,
    concat_ranges,
    to_struct_array,
    apply_arrow_udf,
    rebatch_by_group,
)
from cartsift.llm.words import RollingHasher, Words
from cartsift.operators.joins import split_by_candidate_keys
from cartsift.sources.scratch import checkpoint

MIN_WORDS = 50
CROWDED_GRAM = 2_000

_POSITION_KEY = [*TEXT_KEY, "start"]
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_MATCH_SCHEMA = "doc_id long, text_hash int, start int, length int, later boolean"


def find_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find each row's repeated passages and remove those that occurred earlier from its text.

    Returns ``doc_id``, ``has_repeats``, ``repeated_words``, ``removed_words``, ``repeated_spans``, ``removed_spans``
    and the remaining ``text``. Spans are zero-based, end-exclusive word offsets. Words must match exactly, but the
    whitespace between them is ignored. Repeats within a single document also count.

    A null or short text has no repeats and is returned unchanged. Long texts are searched in full. Rows with the
    same ``doc_id`` and text count as one document and get the same result. Rows with a null ``doc_id`` are excluded
    from matching. Other columns are ignored, and empty input returns no rows.
    """

    def count_span_words(spans_column: str) -> Column:
        return F.aggregate(
            spans_column,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )

    return _with_spans(docs.select("doc_id", "text"), min_words).select(
        "row.doc_id",
        (F.size("repeated") > 0).alias("has_repeats"),
        count_span_words("repeated").alias("repeated_words"),
        count_span_words("removed").alias("removed_words"),
        F.col("repeated").alias("repeated_spans"),
        F.col("removed").alias("removed_spans"),
        "row.text",
    )


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``docs`` with text deduplicated as in :func:`find_repeats`, dropping rows that lose all their words."""
    is_fully_removed = (F.size("removed") > 0) & (F.col("row.text") == "")
    return _with_spans(docs, min_words).filter(~is_fully_removed).select("row.*")


def _with_spans(docs: DataFrame, min_words: int) -> DataFrame:
    """Return every ``row`` with its text deduplicated, along with its ``repeated`` and ``removed`` spans."""
    if min_words < 1:
        raise ValueError("A passage needs at least one word")
    rows = key_documents(docs)
    matches = _find_repeated_spans(
        rows.select(*TEXT_KEY, "row.text").filter(F.col("doc_id").isNotNull()),
        min_words,
    )
    # A document has at most one distinct match per word, so the collected set is bounded by the text length.
    doc_matches = matches.groupBy(*TEXT_KEY).agg(
        F.collect_set(F.struct("start", "length", "later")).alias("marks")
    )
    spans = doc_matches.select(
        *TEXT_KEY,
        apply_arrow_udf(
            _matches_to_spans, f"repeated {_SPANS_TYPE}, removed {_SPANS_TYPE}", "marks"
        ).alias("spans"),
    )
    spans = checkpoint(spans.select(*TEXT_KEY, "spans.*"))

    candidates, unaffected = split_by_candidate_keys(rows, spans, "doc_id")
    cleaned_row = F.col("row").withField(
        "text", apply_arrow_udf(_remove_spans, "string", "row.text", "removed")
    )
    joined = (
        candidates.join(spans, TEXT_KEY, "left")
        .withColumn("row", cleaned_row)
        .unionByName(unaffected, allowMissingColumns=True)
    )
    empty_spans = F.array().cast(_SPANS_TYPE)
    return joined.select(
        "row",
        *(
            F.coalesce(name, empty_spans).alias(name)
            for name in ("repeated", "removed")
        ),
    )


def _find_repeated_spans(texts: DataFrame, min_words: int) -> DataFrame:
    """Return word spans that occur more than once, flagging occurrences after the first as ``later``."""
    anchors = apply_arrow_udf(
        lambda batch: _extract_anchors(batch, min_words),
        "array<struct<gram: long, context: long, start: int, length: int, lead: int>>",
        "text",
    )
    anchors = checkpoint(texts.select(*TEXT_KEY, anchors.alias("anchors"))).select(
        *TEXT_KEY, F.inline("anchors")
    )
    shared_ngrams = checkpoint(
        anchors.groupBy("gram").count().filter(F.col("count") > 1).select("gram")
    )

    # Suffixes with identical contexts tie in the sort, so flag them first and keep one representative.
    flagged = checkpoint(
        _flag_duplicate_spans(checkpoint(sparse_join(anchors, shared_ngrams, "gram")))
    )
    distinct_anchors = (
        flagged.filter(~F.col("later")).drop("later", "repeated").distinct()
    )
    context_counts = (
        distinct_anchors.groupBy("gram")
        .agg(F.count("*").alias("rivals"))
        .filter(F.col("rivals") > 1)
    )
    suffixes = checkpoint(
        _with_context_hashes(
            distinct_anchors.join(checkpoint(context_counts), "gram"), texts
        )
    )

    # Handle skew: an n-gram at the edge of a passage shared by millions of documents has as many distinct contexts.
    is_hot_key = F.col("rivals") > CROWDED_GRAM
    by_ngram = repartition_for_explode(
        suffixes.filter(~is_hot_key), "gram"
    ).sortWithinPartitions("gram", *_POSITION_KEY)
    extended = by_ngram.mapInArrow(
        lambda batches: _extend_matches(batches, min_words), _MATCH_SCHEMA
    )
    windows = _flag_duplicate_spans(
        checkpoint(_explode_windows(suffixes.filter(is_hot_key), min_words))
    )
    return extended.union(flagged.filter("repeated").select(extended.columns)).union(
        windows.filter("repeated").select(extended.columns)
    )


def _flag_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Add the flags ``repeated`` (the span has a duplicate) and ``later`` (it is not the first occurrence)."""
    position = F.struct(*_POSITION_KEY)
    bounds = spans.groupBy("gram", "context").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    first_occurrences = checkpoint(
        bounds.filter(F.col("first") != F.col("last")).drop("last")
    )
    is_repeated = F.col("first").isNotNull()
    joined = spans.join(first_occurrences, ["gram", "context"], "left")
    return joined.withColumns(
        {"repeated": is_repeated, "later": is_repeated & (position != F.col("first"))}
    ).drop("first")


def _with_context_hashes(anchors: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``words``, the word hashes of each anchor's context. Each text is fetched once for all its anchors."""
    anchor_list = F.collect_list(
        F.struct("gram", "rivals", "start", "length", "lead")
    ).alias("wanted")
    anchor_texts = with_texts(
        checkpoint(anchors.groupBy(*TEXT_KEY).agg(anchor_list)), texts
    )
    hashed = anchor_texts.withColumn(
        "words", apply_arrow_udf(_hash_contexts, "array<array<long>>", "text", "wanted")
    ).drop("text")
    return hashed.select(*TEXT_KEY, F.inline(F.arrays_zip("wanted", "words"))).select(
        *TEXT_KEY, "wanted.*", "words"
    )


def _explode_windows(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Explode contexts into sliding windows. Windows match only on equality, so an aggregation can find duplicates."""
    exploded = suffixes.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("length") - min_words)).alias("shift")
    )
    return exploded.select(
        *TEXT_KEY,
        "gram",
        F.xxhash64(F.slice("words", F.col("shift") + 1, min_words)).alias("context"),
        (F.col("start") + F.col("shift")).alias("start"),
        F.lit(min_words).alias("length"),
    )


def _extract_anchors(texts: pa.Array, min_words: int) -> pa.Array:
    words = Words.of(texts)
    hasher = RollingHasher(words.hashes())
    positions, starts, lengths = select_anchors(hasher, words.bounds, min_words)
    bounds = np.searchsorted(positions, words.bounds)
    anchors = to_struct_array(
        gram=hasher(positions, anchor_ngram_length(min_words)).view(np.int64),
        context=hasher(starts, lengths).view(np.int64),
        start=(starts - np.repeat(words.bounds[:-1], np.diff(bounds))).astype(np.int32),
        length=lengths.astype(np.int32),
        lead=(positions - starts).astype(np.int32),
    )
    return to_list_array(anchors, bounds)


def _hash_contexts(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    words = Words.of(texts)
    counts = wanted.value_lengths().to_numpy()
    starts, lengths = (
        wanted.flatten().field(name).to_numpy() for name in ("start", "length")
    )
    hashes = words.hashes()[
        concat_ranges(starts + np.repeat(words.bounds[:-1], counts), lengths)
    ]
    return to_list_array(
        to_list_array(hashes.view(np.int64), bounds_of(lengths)), bounds_of(counts)
    )


def _extend_matches(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for suffixes in rebatch_by_group(batches, "gram"):
        starts, lengths, anchor_offsets = (
            suffixes[name].to_numpy() for name in ("start", "length", "lead")
        )
        matches = find_matching_windows(
            suffixes["words"].flatten().to_numpy(), lengths, anchor_offsets, min_words
        )
        for is_later, (row_idx, offsets, match_lengths) in zip((False, True), matches):
            match_columns = {
                "start": (starts[row_idx] + offsets).astype(np.int32),
                "length": match_lengths.astype(np.int32),
                "later": np.full(len(row_idx), is_later),
            }
            yield pa.record_batch(
                {name: suffixes[name].take(row_idx) for name in TEXT_KEY}
                | match_columns
            )


def _matches_to_spans(marks: pa.Array) -> pa.Array:
    text_idx = np.repeat(np.arange(len(marks)), marks.value_lengths().to_numpy())
    starts, lengths, is_later = (
        field.to_numpy(zero_copy_only=False) for field in marks.flatten().flatten()
    )

    def merge_selected(selection: np.ndarray | slice) -> pa.Array:
        span_text_idx, span_starts, span_ends = merge_spans(
            text_idx[selection], starts[selection], (starts + lengths)[selection]
        )
        return to_list_array(
            to_struct_array(start=span_starts, end=span_ends),
            np.searchsorted(span_text_idx, np.arange(len(marks) + 1)),
        )

    return to_struct_array(
        repeated=merge_selected(slice(None)), removed=merge_selected(is_later)
    )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    rows = zip(texts.cast(pa.binary()).to_pylist(), removed.to_pylist())
    cleaned = [
        (
            remove_word_spans(text, [(s["start"], s["end"]) for s in spans])
            if spans
            else text
        )
        for text, spans in rows
    ]
    return pa.array(cleaned, pa.binary()).view(pa.string())
