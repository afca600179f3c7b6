"""Approximate maximum inner product search (MIPS) using a distributed LSH forest.

Every row is indexed in every tree, and each task holds one sorted segment of one tree. A query descends the
forest index to its longest prefix matches, then ascends all trees in lockstep until it has enough candidates. It
is routed only to the segments under those nodes, where candidates are scored on the original vectors.

The required candidate count depends on the data, so it is calibrated: a few probe queries are answered by
brute force, and the smallest count that reaches the target recall on them is used for all queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsift.functions.frames import repartition_for_explode
from cartsift.llm.forest import (
    ForestIndex,
    HyperplaneHasher,
    find_search_depths,
    prefix_range,
)
from cartsift.llm.frames import assign_join_tiles
from cartsift.llm.tasks import (
    bounds_of,
    to_list_array,
    matrix_to_list_array,
    concat_ranges,
    to_struct_array,
    apply_arrow_udf,
)
from cartsift.llm.vectors import (
    as_matrix,
    inner_products,
    is_valid_vector,
    max_tile_rows,
    normalise_rows,
)
from cartsift.sources.scratch import checkpoint, checkpoint_with_metric

SEGMENT_ROWS = 4_096

_ELEMENTS_PER_STEP = 1 << 20
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest settings. The index samples up to ``directory_rows`` rows, and calibration up to ``probes`` queries."""

    trees: int = 24
    recall: float = 0.95
    directory_rows: int = 65_536
    probes: int = 256
    seed: int = 0


class SearchResult(NamedTuple):
    """The retrieved ``neighbours`` and the recall of the probe queries, measured against brute force."""

    neighbours: DataFrame
    probe_recall: float


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> SearchResult:
    """Return each query's top ``k`` matches (or all rows if there are fewer), excluding the row with its own id.

    Both inputs need ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and
    ``score``, the inner product in double precision. Ties are broken by ascending ``vec_id``.

    Rows are excluded if the id is null, or the vector is null, empty or zero or has a null or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest
    vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    if min(k, settings.trees, settings.directory_rows, settings.probes) < 1:
        raise ValueError(
            "A search needs at least one neighbour, tree, directory row and probe"
        )
    # Identical vectors tie for every query, so only the k + 1 smallest ids are needed (one may be the query's own).
    copy_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    rows = (
        _prepare_vectors(corpus)
        .withColumn("copy", copy_number)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )
    max_dim = F.max(F.size("vector"))
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    rows, (row_count, corpus_dim, max_norm) = checkpoint_with_metric(
        rows, F.struct(F.count("*"), max_dim, F.max(norm))
    )
    valid_queries, query_dim = checkpoint_with_metric(
        _prepare_vectors(queries), max_dim
    )
    if not row_count or not query_dim:
        return SearchResult(
            _rank_matches(corpus.sparkSession.createDataFrame([], _MATCH_SCHEMA), k),
            1.0,
        )

    hasher = HyperplaneHasher(
        max(corpus_dim, query_dim), max_norm, settings.trees, settings.seed
    )
    hashes = apply_arrow_udf(
        lambda v: matrix_to_list_array(hasher.of_rows(as_matrix(v, hasher.dimension))),
        "array<long>",
        "vector",
    )
    rows = checkpoint(rows.withColumn("strings", hashes))
    index = _build_index(rows, row_count, settings)
    min_candidates, recall = _calibrate(valid_queries, rows, hasher, index, k, settings)
    return SearchResult(
        _rank_matches(
            _search_forest(valid_queries, rows, hasher, index, min_candidates, k), k
        ),
        recall,
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    valid_rows = embeddings.filter(
        is_valid_vector(F.col("embedding")) & F.col("vec_id").isNotNull()
    )
    return valid_rows.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.min("embedding").alias("vector")
    )


def _build_index(
    rows: DataFrame, row_count: int, settings: ForestSettings
) -> ForestIndex:
    sample_key = F.pmod(F.xxhash64("id"), F.lit(1 << 52))
    # Pre-filter so that each task does not contribute a full-size sample to the global limit.
    prefiltered = rows.filter(
        sample_key < (1 << 52) * (2 * settings.directory_rows + 100) / row_count
    )
    sample = (
        prefiltered.orderBy(sample_key)
        .limit(settings.directory_rows)
        .select("strings")
        .toArrow()
    )
    hashes = np.sort(
        as_matrix(sample["strings"], settings.trees, np.int64).T.copy(), axis=1
    )
    return ForestIndex(hashes, math.ceil(SEGMENT_ROWS * len(sample) / row_count))


def _calibrate(
    queries: DataFrame,
    rows: DataFrame,
    hasher: HyperplaneHasher,
    index: ForestIndex,
    k: int,
    settings: ForestSettings,
) -> tuple[int, float]:
    """Return the number of candidate index rows needed per query, and the resulting probe recall.

    The count grows until the probes exceed the target recall by two standard errors or find all true neighbours.
    """
    probes = (
        queries.orderBy(F.xxhash64(F.lit("probe"), "id"))
        .limit(settings.probes)
        .toArrow()
        .sort_by("id")
    )
    ids = probes["id"].to_numpy()
    vectors = as_matrix(probes["vector"], hasher.dimension)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_top_k(
                ids,
                vectors,
                batch["id"].to_numpy(),
                as_matrix(batch["vector"], hasher.dimension),
                k,
            )

    exact = _rank_matches(
        rows.select("id", "vector").mapInArrow(scan_partition, _MATCH_SCHEMA), k
    ).withColumnRenamed("vec_id", "id")
    ground_truth = (
        rows.join(F.broadcast(exact), "id").select("query_id", "strings").toArrow()
    )
    if not len(ground_truth):
        return 1, 1.0
    probe_idx = np.searchsorted(ids, ground_truth["query_id"])
    target_hashes = as_matrix(ground_truth["strings"], hasher.trees, np.int64)
    probe_hashes = hasher.of_queries(vectors)
    expected_counts = np.bincount(probe_idx)
    node_sizes = index.descend(probe_hashes)
    min_candidates = 1
    while True:
        low, high = prefix_range(
            probe_hashes[probe_idx],
            find_search_depths(node_sizes, min_candidates)[probe_idx, None],
        )
        is_hit = ((low <= target_hashes) & (target_hashes <= high)).any(axis=1)
        recalls = (
            np.bincount(probe_idx, is_hit)[expected_counts > 0]
            / expected_counts[expected_counts > 0]
        )
        if (
            is_hit.all()
            or recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))
            >= settings.recall
        ):
            return min_candidates, float(recalls.mean())
        min_candidates = math.ceil(1.1 * min_candidates)


def _search_forest(
    queries: DataFrame,
    rows: DataFrame,
    hasher: HyperplaneHasher,
    index: ForestIndex,
    min_candidates: int,
    k: int,
) -> DataFrame:
    """Return each query's top matches per visited segment. The segment id modulo the tree count identifies the tree."""
    broadcast_index = rows.sparkSession.sparkContext.broadcast(index)
    n_trees = hasher.trees

    def assign_segments(hashes: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            broadcast_index.value.segments(as_matrix(hashes, n_trees, np.int64))
            * n_trees
            + np.arange(n_trees)
        )

    def route_batch(vectors: pa.Array) -> pa.Array:
        return _route_queries(
            hasher.of_queries(as_matrix(vectors, hasher.dimension)),
            broadcast_index.value,
            min_candidates,
            k,
        )

    segmented = rows.withColumn(
        "segments", apply_arrow_udf(assign_segments, "array<long>", "strings")
    )
    entries = segmented.select(
        "id",
        "vector",
        F.inline(F.arrays_zip("segments", "strings")).alias("segment", "string"),
    )
    routes = apply_arrow_udf(
        route_batch, "array<struct<segment: long, low: long, high: long>>", "vector"
    )
    visits = checkpoint(queries.withColumn("visits", routes)).select(
        "id", "vector", F.inline("visits")
    )

    sides = assign_join_tiles(
        visits, entries, "segment", max_tile_rows(hasher.dimension)
    )
    left, right = (
        repartition_for_explode(side, "segment", "tile").groupBy("segment", "tile")
        for side in sides
    )
    return left.cogroup(right).applyInArrow(
        lambda a, b: _search_segment(a, b, hasher.dimension, k), _MATCH_SCHEMA
    )


def _route_queries(
    hashes: np.ndarray, index: ForestIndex, min_candidates: int, k: int
) -> pa.Array:
    """Return the segments to search for each query, with the hash range to score in each segment."""
    n_trees = hashes.shape[1]
    depths = np.repeat(
        find_search_depths(index.descend(hashes), min_candidates)[:, None],
        n_trees,
        axis=1,
    )
    # All trees may return the same few rows, so the first tree alone must guarantee k rows besides the query.
    depths[:, 0] = np.minimum(
        depths[:, 0], find_search_depths(index.descend(hashes[:, :1]), k + 1)
    )
    low, high = prefix_range(hashes, depths)
    first_segments = index.segments(low)
    counts = index.segments(high) - first_segments + 1
    # A root node covers every row, so skip the other trees when the first is searched from its root.
    counts[depths[:, 0] == 0, 1:] = 0
    nodes = np.repeat(np.arange(counts.size), counts.ravel())
    segments = (
        concat_ranges(first_segments.ravel(), counts.ravel()) * n_trees
        + nodes % n_trees
    )
    visits = to_struct_array(
        segment=segments, low=low.ravel()[nodes], high=high.ravel()[nodes]
    )
    return to_list_array(visits, bounds_of(counts.sum(axis=1)))


def _search_segment(
    visits: pa.Table, entries: pa.Table, dimension: int, k: int
) -> pa.Table:
    matches = [_to_match_batch(*np.zeros((2, 0), np.int64), np.zeros(0))]
    if len(visits) and len(entries):
        visits = visits.sort_by([("low", "ascending"), ("high", "ascending")])
        entries = entries.sort_by("string")
        query_ids = visits["id"].to_numpy()
        queries = as_matrix(visits["vector"], dimension)
        ids = entries["id"].to_numpy()
        hashes = entries["string"].to_numpy()
        vectors = as_matrix(entries["vector"], dimension)
        starts = np.searchsorted(hashes, visits["low"])
        ends = np.searchsorted(hashes, visits["high"], side="right")
        # Score all queries routed to the same node in a single matrix multiplication.
        for query_idx in np.split(
            np.arange(len(visits)), np.flatnonzero(np.diff(starts) | np.diff(ends)) + 1
        ):
            node = slice(starts[query_idx[0]], ends[query_idx[0]])
            matches.extend(
                _exact_top_k(
                    query_ids[query_idx],
                    queries[query_idx],
                    ids[node],
                    vectors[node],
                    k,
                )
            )
    return pa.Table.from_batches(matches).combine_chunks()


def _exact_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the exact top ``k`` matches among ``vectors`` for each query."""
    if not len(ids):
        return
    # Matrix multiplication rounding varies by position, so use it only to shortlist, with a tolerance for that error.
    scaled = vectors / np.abs(vectors).max()
    tolerance = 1e-14 * vectors.shape[1] ** 1.5
    batch_size = max(1, _ELEMENTS_PER_STEP // len(ids))
    kth = max(0, len(ids) - k)
    for start in range(0, len(query_ids), batch_size):
        approx_scores = normalise_rows(queries[start : start + batch_size]) @ scaled.T
        approx_scores[query_ids[start : start + batch_size, None] == ids] = -np.inf
        query_idx, match_idx = np.nonzero(
            approx_scores
            > np.partition(approx_scores, kth, axis=1)[:, [kth]] - tolerance
        )
        query_idx += start
        chunks = np.array_split(
            np.arange(len(match_idx)),
            1 + len(match_idx) * vectors.shape[1] // _ELEMENTS_PER_STEP,
        )
        scores = np.concatenate(
            [
                inner_products(queries[query_idx[chunk]], vectors[match_idx[chunk]])
                for chunk in chunks
            ]
        )
        order = np.lexsort((ids[match_idx], -scores, query_idx))
        order = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        yield _to_match_batch(
            query_ids[query_idx[order]], ids[match_idx[order]], scores[order]
        )


def _to_match_batch(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"query_id": query_ids, "vec_id": ids, "score": scores})


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        matches.distinct()
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )
