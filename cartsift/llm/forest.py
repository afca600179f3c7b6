"""Hash codes and index for a forest of LSH prefix trees (Bawa et al., "LSH Forest", 2005).

A tree is the sorted array of its rows' hash codes, and a node is the range that shares a prefix. An extra
coordinate gives all rows the same norm, so that maximizing the inner product is equivalent to minimizing the angle
(Neyshabur and Srebro, "On Symmetric and Asymmetric LSHs for Inner Product Search", 2015).
"""

from dataclasses import dataclass

import numpy as np

from cartsift.llm.vectors import normalise_rows

HASH_BITS = 62


@dataclass(frozen=True)
class HyperplaneHasher:
    """Compute one :data:`HASH_BITS`-bit random-hyperplane hash per tree. Row norms must not exceed ``longest``."""

    dimension: int
    longest: float
    trees: int
    seed: int

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hash codes used to index rows."""
        scaled = vectors / self.longest
        return self._signs(scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)))

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Return the query hash codes used to search the trees."""
        return self._signs(normalise_rows(vectors), np.zeros(len(vectors)))

    def _signs(self, vectors: np.ndarray, padding: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([vectors, padding])
        rng = np.random.default_rng(self.seed)
        sign_bits = (
            augmented @ rng.standard_normal((self.dimension + 1, HASH_BITS)) > 0
            for _ in range(self.trees)
        )
        return np.hstack(
            [
                np.packbits(bits, axis=1).view(">u8") >> (64 - HASH_BITS)
                for bits in sign_bits
            ]
        ).astype(np.int64)


@dataclass(frozen=True)
class ForestIndex:
    """Sorted hash codes (``strings``) of a bounded sample of rows, per tree.

    Used to estimate node sizes and to split the full trees into segments of ``stride`` sampled rows.
    """

    strings: np.ndarray
    stride: int

    def segments(self, hashes: np.ndarray) -> np.ndarray:
        """Return the segment of each hash code within its tree. ``hashes`` has one column per tree."""
        positions = [
            np.searchsorted(tree, column, side="right")
            for tree, column in zip(self.strings, hashes.T)
        ]
        return np.stack(positions, axis=1) // self.stride

    def descend(self, query_hashes: np.ndarray) -> np.ndarray:
        """Count the sampled rows that share each query's prefix at each depth, summed over all trees.

        A tree contributes nothing at depths beyond its longest prefix match with the query.
        """
        match_counts = np.zeros((len(query_hashes), HASH_BITS + 1), np.int64)
        for tree, column in zip(self.strings, query_hashes.T):
            low, high = prefix_range(column[:, None], np.arange(HASH_BITS + 1))
            match_counts += np.searchsorted(tree, high, side="right") - np.searchsorted(
                tree, low
            )
        return match_counts


def find_search_depths(match_counts: np.ndarray, min_candidates: int) -> np.ndarray:
    """Return each query's greatest depth with at least ``min_candidates`` matches across all trees, or 0 (the root)."""
    return (match_counts[:, 1:] >= min_candidates).sum(axis=1)


def prefix_range(
    hashes: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest and highest hash codes that share the first ``depths`` bits."""
    suffix_mask = (np.int64(1) << (HASH_BITS - depths)) - 1
    return hashes & ~suffix_mask, hashes | suffix_mask
