"""Shingle sets, b-bit MinHash signatures, and candidate pair filtering within LSH buckets.

A signature stores 8 bits of each of 126 MinHash values, in 21 chunks of 6 symbols. If two signatures have a
Hamming distance of at most 41, then by the pigeonhole principle one chunk has at most one mismatch. Each
signature is therefore indexed by every chunk with each symbol masked in turn, so every pair within that distance
shares a bucket. A pair with Jaccard similarity 0.8 is within that distance with probability 0.9997, and a pair
with similarity 0.85 with probability 0.9999999.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cartsift.llm.tasks import matrix_to_list_array, concat_ranges, to_struct_array
from cartsift.llm.words import RollingHasher, Words, splitmix64

CHUNKS = 21
CHUNK_SYMBOLS = 6
MAX_DISTANCE = 2 * CHUNKS - 1
SKETCH_SCHEMA = (
    "n_shingles long, digest binary, signature array<long>, parity array<long>"
)

_PARITY_WORDS = 16
_SHINGLES_PER_STEP = 1_024
_HASH_MULTIPLIERS = splitmix64(
    np.arange(1, CHUNKS * CHUNK_SYMBOLS + 1, dtype=np.uint64)
).astype(np.uint32) | np.uint32(1)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: two texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    Only A-Z are lower-cased. A text with fewer than ``shingle_words`` words yields one shingle, and a text with no
    words yields none. Shingles are identified by 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 80 <= self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the signatures cover similarities of 80 to 100 percent"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.of(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        hashes = RollingHasher(words.hashes())(
            concat_ranges(words.bounds[:-1], counts), np.repeat(widths, counts)
        )
        sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
        return [
            np.concatenate([part[:1], part[1:][part[1:] != part[:-1]]])
            for part in sorted_hashes
        ]

    def links(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return whether each row's pair of texts meets the Jaccard similarity threshold."""
        pairs = list(zip(self.sets(left_texts), self.sets(right_texts)))
        intersection = np.array(
            [
                len(np.intersect1d(left, right, assume_unique=True))
                for left, right in pairs
            ]
        )
        union = (
            np.array([len(left) + len(right) for left, right in pairs]) - intersection
        )
        return pa.array(
            (intersection > 0) & (100 * intersection >= self.percent * union)
        )


def compute_sketches(shingle_sets: list[np.ndarray]) -> pa.Array:
    """Return one :data:`SKETCH_SCHEMA` struct per shingle set."""
    return to_struct_array(
        n_shingles=np.fromiter(map(len, shingle_sets), np.int64),
        digest=pa.array(
            [xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        ),
        signature=matrix_to_list_array(compute_signatures(shingle_sets)),
        parity=matrix_to_list_array(
            np.stack([_parity_bitmap(shingles) for shingles in shingle_sets])
        ),
    )


def compute_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return each set's MinHash signature as :data:`CHUNKS` integers, with symbols packed into the low bytes."""
    min_hashes = np.full(
        (len(shingle_sets), len(_HASH_MULTIPLIERS)), np.iinfo(np.uint32).max, np.uint32
    )
    for running_min, shingles in zip(min_hashes, shingle_sets):
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            batch = shingles[start : start + _SHINGLES_PER_STEP, None].astype(
                np.uint32
            ) | np.uint32(1)
            np.minimum(
                running_min, (batch * _HASH_MULTIPLIERS).min(axis=0), out=running_min
            )
    symbols = (splitmix64(min_hashes.astype(np.uint64)) & np.uint64(0xFF)).astype(
        np.int64
    )
    return (
        symbols.reshape(len(shingle_sets), CHUNKS, CHUNK_SYMBOLS)
        << 8 * np.arange(CHUNK_SYMBOLS)
    ).sum(axis=2)


def assign_lsh_buckets(signatures: DataFrame) -> DataFrame:
    """Explode each ``signature`` into one ``(bucket, id)`` row per chunk and masked symbol position."""
    chunks = signatures.select(
        "id", F.posexplode("signature").alias("chunk_no", "chunk")
    )
    variants = chunks.select(
        "*", F.explode(F.lit(list(range(CHUNK_SYMBOLS)))).alias("error")
    )
    table_id = (F.col("chunk_no") * CHUNK_SYMBOLS + F.col("error")).cast("long")
    masked_chunk = F.expr("chunk & ~shiftleft(255L, 8 * error)")
    return variants.select(
        F.shiftleft(table_id, 8 * CHUNK_SYMBOLS)
        .bitwiseOR(masked_chunk)
        .alias("bucket"),
        "id",
    )


class SketchBatch:
    """The sketches in a record batch, where each row is assigned to an LSH ``bucket``."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self._sizes = rows["n_shingles"].to_numpy()
        self._index_numbers = rows["bucket"].to_numpy() >> 8 * CHUNK_SYMBOLS
        self._parities = (
            rows["parity"].flatten().to_numpy().view(np.uint64).reshape(len(rows), -1)
        )
        chunks = rows["signature"].flatten().to_numpy().astype("<i8")
        self._symbols = chunks.view(np.uint8).reshape(len(rows), CHUNKS, -1)[
            :, :, :CHUNK_SYMBOLS
        ]

    def candidates(self, pairs: np.ndarray, percent: int) -> np.ndarray:
        """Filter a 2 x N array of row indices to candidate pairs, and append a third row of dissimilarity scores.

        A pair is emitted only from the first bucket it shares. The set sizes and parity bitmaps each give a lower
        bound on the size of the symmetric difference, which prunes most similar pairs below the threshold.
        """
        sizes = self._sizes[pairs]
        parity_diff = np.bitwise_count(
            self._parities[pairs[0]] ^ self._parities[pairs[1]]
        ).sum(axis=1, dtype=np.int64)
        min_sym_diff = np.maximum(parity_diff, np.abs(sizes[0] - sizes[1]))
        within_bound = (100 + percent) * min_sym_diff <= (100 - percent) * sizes.sum(
            axis=0
        )
        pairs = np.vstack([pairs, 10_000 * min_sym_diff // sizes.sum(axis=0)])[
            :, within_bound
        ]

        mismatches = self._symbols[pairs[0]] != self._symbols[pairs[1]]
        chunk_distances = mismatches.sum(axis=2, dtype=np.uint8, keepdims=True)
        first_shared_table = (
            (chunk_distances == mismatches)
            .reshape(-1, CHUNKS * CHUNK_SYMBOLS)
            .argmax(axis=1)
        )
        distances = chunk_distances.sum(axis=(1, 2), dtype=np.int64)
        is_first_match = (distances <= MAX_DISTANCE) & (
            first_shared_table == self._index_numbers[pairs[0]]
        )
        return pairs[:, is_first_match]


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Hash shingles into 1,024 bins and return a bitmap of the bins with an odd count."""
    n_bins = 64 * _PARITY_WORDS
    counts = np.bincount(
        (shingles % np.uint64(n_bins)).astype(np.int64), minlength=n_bins
    )
    return np.packbits(counts & 1 == 1).view(np.int64)
