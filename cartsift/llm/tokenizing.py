"""Wrappers for public tokenizers, broadcast to executors as file contents and loaded once per worker."""

import base64
import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched, pairwise, product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cartsift.llm.tasks import bounds_of, to_list_array
from cartsift.llm.words import Words

TOKEN_ID = np.dtype("<u4")

# Pre-tokenization regex used by GPT-2 and the rank files derived from it.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SEPARATOR = b" \x00 "
_TRAILING_PUNCTUATION = ".,;:!?"
_WORDS_PER_CALL = 256
_REMEMBERED_BYTES = 24 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file (a few MB), so the file only needs to exist on the driver."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


class TextEncoder:
    """Encodes texts to the same token ids as the ``tokenizers`` library with ``add_special_tokens=False``."""

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = _WordCache()
        separator_ids = np.frombuffer(self._encode(_SEPARATOR), TOKEN_ID)
        self._divider_id = separator_ids[0] if len(separator_ids) == 1 else -1
        probes = pa.array(
            [
                (3 * letter).title() + punct
                for letter, punct in product(ascii_lowercase, _TRAILING_PUNCTUATION)
            ]
        )
        self._shares_forms = np.array_equal(
            self.encode_texts(probes)[0], self.encode_texts(_normalise_words(probes))[0]
        )

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets delimiting each text. Null text is treated as empty."""
        return _concat_token_ids(
            [
                self._encode(text or b"")
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        )

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Encode like :meth:`encode_texts`, but several times faster. The tokenizer must split on and discard whitespace."""
        vocabulary = pa.array(words.vocabulary, pa.large_binary()).view(
            pa.large_string()
        )
        word_forms = Words.of(
            _normalise_words(vocabulary) if self._shares_forms else vocabulary
        )
        return _gather_token_ids(
            to_list_array(
                *_gather_token_ids(self._vocabulary_ids(word_forms), word_forms)
            ),
            words,
        )

    def _vocabulary_ids(self, words: Words) -> pa.Array:
        vocabulary = pa.array(words.vocabulary, pa.large_binary())
        rows = self._memory.find(vocabulary, words.vocabulary_hashes)
        misses = np.flatnonzero(rows < 0)
        batches = batched(words.vocabulary[misses], _WORDS_PER_CALL)
        ids, bounds = _concat_token_ids(
            [word_ids for batch in batches for word_ids in self._encode_each(batch)]
        )
        rows[misses] = self._memory.add(
            vocabulary.take(misses),
            words.vocabulary_hashes[misses],
            to_list_array(ids, bounds),
        )
        encoded = self._memory.ids.take(rows)
        self._memory.trim()
        return encoded

    def _encode_each(self, words: Sequence[bytes]) -> list[bytes]:
        """Return each word's token ids, encoding the words as one separator-delimited text to amortise call overhead."""
        ids = self._encode(_SEPARATOR.join([*words, b""]))
        separator_positions = np.flatnonzero(
            np.frombuffer(ids, TOKEN_ID) == self._divider_id
        )
        if len(separator_positions) != len(words):
            return list(map(self._encode, words))
        id_size = TOKEN_ID.itemsize
        return [
            ids[start + id_size : end]
            for start, end in pairwise(
                [-id_size, *(separator_positions * id_size).tolist()]
            )
        ]

    def _encode(self, text: bytes) -> bytes:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID).tobytes()


class _WordCache:
    """A cache of token ``ids`` per word, reused across tasks. Uses flat arrays, as a dict would be four times as large."""

    def __init__(self) -> None:
        self.ids = pa.array([[]], pa.list_(pa.uint32()))
        self._words = pa.array([b""], pa.large_binary())
        self._sorted_hashes = np.zeros(1, np.uint64)
        self._rows = np.zeros(1, np.int32)

    def find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the row index of each word, or -1 on a cache miss."""
        rows = self._rows[np.searchsorted(self._sorted_hashes[:-1], hashes)]
        return np.where(pc.equal(self._words.take(rows), words), rows, -1)

    def add(self, words: pa.Array, hashes: np.ndarray, ids: pa.Array) -> np.ndarray:
        """Add words to the cache and return their row indices."""
        rows = len(self._words) + np.arange(len(words))
        order = np.argsort(hashes)
        positions = np.searchsorted(self._sorted_hashes, hashes[order])
        self._sorted_hashes = np.insert(self._sorted_hashes, positions, hashes[order])
        self._rows = np.insert(self._rows, positions, rows[order])
        self.ids, self._words = pa.concat_arrays([self.ids, ids]), pa.concat_arrays(
            [self._words, words]
        )
        return rows

    def trim(self) -> None:
        """Evict the newest entries until the cache fits its size limit. Frequent words are seen early, so they stay cached."""
        while (
            len(self._words) > 1
            and self.ids.nbytes + self._words.nbytes > _REMEMBERED_BYTES
        ):
            new_size = len(self._words) * 3 // 4
            self.ids, self._words = self.ids[:new_size], self._words[:new_size]
            self._sorted_hashes, self._rows = (
                self._sorted_hashes[self._rows < new_size],
                self._rows[self._rows < new_size],
            )


class SpanEncoder:
    """Computes token character offsets for a byte-level BPE tokenizer defined by a ``tiktoken`` rank file."""

    def __init__(self, rank_file: bytes, pattern: str) -> None:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        # The regex engine overflows its stack when it backtracks over a million spaces. This pattern matches
        # the same text, but consumes long runs in possessive chunks that need no backtracking.
        pattern = pattern.replace(r"\s+(?!\S)", r"(?:\s{1000}(?=\s\s))*+\s+(?!\S)")
        self._encoding = tiktoken.Encoding(
            "spans", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._sizes[list(ranks.values())] = list(map(len, ranks))

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points. A character split across tokens is included in each span."""
        bounds = bounds_of(
            self._sizes[self._encoding.encode_to_numpy(text, disallowed_special=())]
        )
        if text.isascii():
            return bounds[:-1], bounds[1:]
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return cumulative_chars[bounds[:-1]] - 1, cumulative_chars[bounds[1:] - 1]


@lru_cache(maxsize=1)
def text_encoder(definition: bytes) -> TextEncoder:
    """Return this worker's cached encoder for the contents of a ``tokenizers`` file."""
    return TextEncoder(definition)


@lru_cache(maxsize=1)
def span_encoder(rank_file: bytes, pattern: str) -> SpanEncoder:
    """Return this worker's cached encoder for the contents of a rank file."""
    return SpanEncoder(rank_file, pattern)


def _normalise_words(words: pa.Array) -> pa.Array:
    """Normalise ``Word,`` to ``word ,``, so an uncased tokenizer that splits punctuation sees far fewer distinct words.

    Only ASCII characters next to other ASCII characters are changed, so Unicode composition is unaffected.
    """
    lowered = pc.if_else(
        pc.match_substring_regex(words, "^[A-Z][a-z][^A-Z]*$"),
        pc.ascii_lower(words),
        words,
    )
    return pc.replace_substring_regex(
        lowered, f"([a-z])([{_TRAILING_PUNCTUATION}])$", r"\1 \2"
    )


def _gather_token_ids(
    vocabulary_ids: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    encoded = vocabulary_ids.take(words.codes)
    return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[
        words.bounds
    ].astype(np.int64)


def _concat_token_ids(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.frombuffer(b"".join(encoded), TOKEN_ID), bounds_of(
        sizes // TOKEN_ID.itemsize
    )
