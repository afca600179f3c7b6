"""Word splitting and rolling hashes of word n-grams. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from cartsift.llm.tasks import bounds_of

_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. The vocabulary holds UTF-8 bytes, and a null text has no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty string in the split.
        empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        bounds = bounds_of(word_lists.value_lengths().to_numpy())
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return cls(
            vocabulary,
            np.delete(codes, empty_indices),
            bounds - np.searchsorted(empty_indices, bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        return np.fromiter(
            map(xxh3_64_intdigest, self.vocabulary), np.uint64, len(self.vocabulary)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, in order."""
        return self.vocabulary_hashes[self.codes]


class RollingHasher:
    """A polynomial rolling hash over word hashes. Uses prefix sums to hash any word n-gram in constant time."""

    def __init__(self, word_hashes: np.ndarray) -> None:
        n_words = len(word_hashes)
        self._sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(n_words, _HASH_BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._inverses = np.cumprod(
            np.full(n_words + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return splitmix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[starts]
        )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers where each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
