"""Per-task operations on a partitioned sparse suffix array: anchor selection, suffix sorting and span removal."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cartsift.llm.tasks import bounds_of, concat_ranges
from cartsift.llm.words import RollingHasher

SpanArrays = tuple[np.ndarray, np.ndarray, np.ndarray]

_WINDOWS_PER_STEP = 4_096
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def anchor_ngram_length(min_words: int) -> int:
    """Return the anchor n-gram length: long enough for n-grams to be rare, short enough to keep anchors sparse."""
    return max(1, min_words // 4)


def select_anchors(
    hasher: RollingHasher, bounds: np.ndarray, min_words: int
) -> SpanArrays:
    """Return the position, context start and context length of each anchor (minimiser) in texts delimited by ``bounds``."""
    windows = concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - min_words + 1, 0))
    if not len(windows):
        return windows, windows, windows
    ngram_len = anchor_ngram_length(min_words)
    ngram_hashes = sliding_window_view(
        hasher(np.arange(bounds[-1] - ngram_len + 1), ngram_len),
        min_words - ngram_len + 1,
    )
    batch_starts = range(0, len(ngram_hashes), _WINDOWS_PER_STEP)
    offsets = np.concatenate(
        [
            ngram_hashes[start : start + _WINDOWS_PER_STEP].argmin(axis=1)
            for start in batch_starts
        ]
    )
    positions = windows + offsets[windows]
    run_starts = np.flatnonzero(np.diff(positions, prepend=-1))
    return (
        positions[run_starts],
        windows[run_starts],
        np.diff(run_starts, append=len(windows)) + min_words - 1,
    )


def find_matching_windows(
    words: np.ndarray, lengths: np.ndarray, offsets: np.ndarray, min_words: int
) -> list[SpanArrays]:
    """Return the context spans that match any other context, and those that match an earlier context.

    ``words`` holds the concatenated contexts, and ``offsets`` gives each anchor's word offset within its context.
    Each span is given as a context index, an offset within that context and a length.
    """
    max_offset = min_words - anchor_ngram_length(min_words)
    anchors = bounds_of(lengths)[:-1] + offsets
    forward = _SortedSuffixes(words, anchors, lengths - offsets, min_words, step=1)
    backward = _SortedSuffixes(words, anchors - 1, offsets, max_offset, step=-1)

    has_match, has_earlier_match = np.zeros((2, len(offsets), max_offset + 1), bool)
    for prefix_len in range(max_offset + 1):
        match_keys = backward.runs(prefix_len) * (len(offsets) + 1) + forward.runs(
            min_words - prefix_len
        )
        _, first_indices, groups, sizes = np.unique(
            match_keys, return_index=True, return_inverse=True, return_counts=True
        )
        has_match[:, max_offset - prefix_len] = sizes[groups] > 1
        has_earlier_match[:, max_offset - prefix_len] = first_indices[
            groups
        ] != np.arange(len(offsets))

    def mask_to_spans(window_mask: np.ndarray) -> SpanArrays:
        rows, edges = np.nonzero(
            np.diff(window_mask, axis=1, prepend=False, append=False)
        )
        rows = rows[::2]
        starts = edges[::2]
        ends = edges[1::2]
        return rows, offsets[rows] - max_offset + starts, ends - starts + min_words - 1

    return [mask_to_spans(has_match), mask_to_spans(has_earlier_match)]


class _SortedSuffixes:
    """A suffix array and its longest common prefix (LCP) array, over words read forwards or backwards."""

    def __init__(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        max_length: int,
        step: int,
    ) -> None:
        offsets = np.arange(max_length + 1)
        in_bounds = offsets < np.minimum(lengths, max_length)[:, None]
        suffixes = np.where(
            in_bounds, words.take(starts[:, None] + step * offsets, mode="clip"), 0
        )
        self._order = np.argsort(
            suffixes.view(f"V{suffixes.itemsize * (max_length + 1)}").ravel()
        )
        suffixes = suffixes[self._order]
        in_bounds = in_bounds[self._order]
        self._common = (
            (suffixes[1:] == suffixes[:-1]) & in_bounds[1:] & in_bounds[:-1]
        ).argmin(axis=1)

    def runs(self, length: int) -> np.ndarray:
        """Return a group id per suffix. Suffixes share an id if and only if their first ``length`` words match."""
        group_ids = np.empty(len(self._order), np.int64)
        group_ids[self._order] = bounds_of(self._common < length)
        return group_ids


def merge_spans(
    text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> SpanArrays:
    """Merge overlapping or adjacent spans within each text. Returns text ids, starts and ends, in sorted order."""
    starts, ends = (
        np.sort((text_ids.astype(np.int64) << 32) + positions)
        for positions in (starts, ends)
    )
    gaps = starts[1:] > ends[:-1]
    starts, ends = np.concatenate([starts[:1], starts[1:][gaps]]), np.concatenate(
        [ends[:-1][gaps], ends[-1:]]
    )
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)


def remove_word_spans(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    """Remove word spans and their trailing whitespace from ``text``. The spans must be sorted and disjoint."""
    word_starts = np.flatnonzero(
        np.diff(_IS_SPACE[np.frombuffer(text, np.uint8)], prepend=True)
    )[::2]
    byte_offsets = [
        0,
        *np.append(word_starts, len(text))[np.ravel(spans)].tolist(),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
    )
    return (
        remaining_text.rstrip() if spans[-1][1] == len(word_starts) else remaining_text
    )
