"""Per-field or per-section token counts that sum to the document's token count.

Tokenizing sections separately yields different tokens from those the model sees, because BPE merges cross section
boundaries. Instead, each document is encoded once and its tokens' character spans are joined to its section
spans. Both lists are sorted and belong to the same row, so the interval join needs no shuffle.
"""

from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsift.functions.expressions import column, named_struct
from cartsift.llm.tasks import (
    bounds_of,
    to_list_array,
    concat_ranges,
    to_struct_array,
    apply_arrow_udf,
)
from cartsift.llm.tokenizing import BYTE_BPE_PATTERN, broadcast_file, span_encoder

AttributionRule = Literal["first", "last", "largest"]

_COUNT_COLUMNS = ("char_start", "char_end", "n_tokens", "crossing_tokens", "doc_tokens")


def sections_from_lines(text: Column) -> Column:
    """Split text into sections: a ``title`` line followed by ``paragraph`` lines, each with its trailing whitespace."""

    def to_section(line: Column, index: Column) -> Column:
        return named_struct(
            name=F.when(index == 0, "title").otherwise("paragraph"), text=line
        )

    return F.transform(
        F.regexp_extract_all(text, F.lit(r"\s*+[^\n]++\s*+|\s++"), 0), to_section
    )


def sections_from_columns(*names: str, separator: str = "\n") -> Column:
    """Build one document section per column. Each separator belongs to the preceding section."""
    suffixes = [separator] * (len(names) - 1) + [""]
    texts = (
        F.concat_ws("", column(name).cast("string"), F.lit(suffix))
        for name, suffix in zip(names, suffixes)
    )
    return F.array(
        *(named_struct(name=F.lit(name), text=text) for name, text in zip(names, texts))
    )


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    rank_file: str,
    rule: AttributionRule = "largest",
    pattern: str = BYTE_BPE_PATTERN,
) -> DataFrame:
    """Count tokens per section. ``sections`` is an array of (``name``, ``text``) structs that make up the document.

    A token that crosses a boundary is attributed to the ``first`` or ``last`` section it overlaps, or to the one with the
    ``largest`` character overlap, with ties going to the first. Special-token strings are treated as ordinary text.

    Returns one row per section with ``doc_id``, ``section_no``, ``section``, ``char_start``, ``char_end``, ``n_tokens``,
    ``crossing_tokens`` (the section's tokens that overlap another section) and ``doc_tokens``.

    Null text is treated as empty, and an empty section has no tokens. A document without sections yields one row of
    zeros with a null ``section``. Long documents are encoded in full. Rows are counted independently, even with a
    null or duplicate ``doc_id``. Other columns are ignored, and empty input returns no rows.
    """
    if rule not in ("first", "last", "largest"):
        raise ValueError(f"Unknown rule for tokens that cross an edge: {rule}")
    ranks_bc = broadcast_file(docs.sparkSession, rank_file)

    def count_tokens(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        encoder = span_encoder(ranks_bc.value, pattern)
        bounds = bounds_of(lengths.value_lengths().to_numpy())
        doc_offsets = map(
            bounds_of, np.split(lengths.flatten().to_numpy(), bounds[1:-1])
        )
        counts = [
            attribute_tokens(*encoder.spans(text), offsets, rule)
            for text, offsets in zip(texts.to_pylist(), doc_offsets)
        ]
        return to_list_array(
            to_struct_array(
                **dict(zip(_COUNT_COLUMNS, np.concatenate(counts, axis=1)))
            ),
            bounds,
        )

    placeholder = F.array(named_struct(name=F.lit(None).cast("string"), text=F.lit("")))
    sectioned = docs.select("doc_id", sections.alias("sections"))
    sectioned = sectioned.withColumn(
        "sections",
        F.when(F.size("sections") > 0, F.col("sections")).otherwise(placeholder),
    )
    section_texts = F.transform(
        "sections.text", lambda text: F.make_valid_utf8(F.coalesce(text, F.lit("")))
    )
    sectioned = sectioned.select(
        "doc_id", F.col("sections.name").alias("section"), section_texts.alias("parts")
    )

    schema = f"array<struct<{', '.join(f'{name}: long' for name in _COUNT_COLUMNS)}>>"
    counts = apply_arrow_udf(
        count_tokens,
        schema,
        F.array_join("parts", ""),
        F.transform("parts", lambda part: F.length(part)),
    )
    doc_counts = sectioned.select("doc_id", "section", counts.alias("counts"))
    exploded = doc_counts.select(
        "doc_id",
        F.posexplode(F.arrays_zip("section", "counts")).alias("section_no", "row"),
    )
    return exploded.select("doc_id", "section_no", "row.section", "row.counts.*")


def attribute_tokens(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: AttributionRule
) -> np.ndarray:
    """Attribute token spans to the sections delimited by ``bounds``. Returns one column of counts per section."""
    first, last = (
        np.searchsorted(bounds, positions, side="right") - 1
        for positions in (starts, ends - 1)
    )
    crossing = np.flatnonzero(first != last)
    assignments = (last if rule == "last" else first).copy()
    if rule == "largest" and len(crossing):
        n_spanned = last[crossing] - first[crossing] + 1
        tokens = np.repeat(crossing, n_spanned)
        sections = concat_ranges(first[crossing], n_spanned)
        overlaps = np.minimum(ends[tokens], bounds[sections + 1]) - np.maximum(
            starts[tokens], bounds[sections]
        )
        assignments[crossing] = sections[
            np.lexsort((-overlaps, tokens))[bounds_of(n_spanned)[:-1]]
        ]
    n_sections = len(bounds) - 1
    tokens, crossing_tokens = (
        np.bincount(ids, minlength=n_sections)
        for ids in (assignments, assignments[crossing])
    )
    return np.stack(
        [
            bounds[:-1],
            bounds[1:],
            tokens,
            crossing_tokens,
            np.full(n_sections, len(starts)),
        ]
    )
