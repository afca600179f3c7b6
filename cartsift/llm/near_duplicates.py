"""Near-duplicate document detection using a multi-index Hamming join on b-bit MinHash signatures.

Every pair of signatures within the distance threshold shares a bucket (see :mod:`cartsift.llm.signatures`),
and candidate pairs are verified on the full shingle sets. Only connected components are needed, so documents
that are already connected are never compared. Three stages merge components as early as possible:

1. Compare each document with the one that most often has the minimum node id in its buckets. This resolves
   a very large cluster of near-duplicates in linear time.
2. In buckets that still span multiple components, compare each document with its nearest candidate. Repeat
   while components keep merging and candidates far outnumber documents.
3. Verify all remaining candidate pairs that are not yet connected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsift.functions.frames import repartition_for_explode
from cartsift.functions.numbers import total
from cartsift.llm.components import component_labels
from cartsift.llm.frames import (
    TEXT_KEY,
    grid_tiles,
    key_documents,
    sparse_join,
    with_texts,
)
from cartsift.llm.signatures import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    SketchBatch,
    assign_lsh_buckets,
    compute_sketches,
)
from cartsift.llm.tasks import (
    group_starts,
    concat_ranges,
    slice_by_size,
    apply_arrow_udf,
    rebatch_by_group,
)
from cartsift.operators.joins import split_by_candidate_keys
from cartsift.sources.scratch import checkpoint, checkpoint_with_metric

TILE_ROWS = 4_000
# Up to this many candidates per document, verifying all of them is cheaper than another nearest-candidate pass.
SMALL_CANDIDATE_COUNT = 8

_CANDIDATE_COLUMNS = ["bucket", "id", "other_id", "difference", "candidates"]
_PAIRS_PER_STEP = 1 << 14


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign every row to a group of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``kept``.

    Texts are compared in full, regardless of length. A text that is null or has no words never matches. Rows that
    share a ``doc_id`` are each evaluated on their own text. Rows with a null ``doc_id`` are excluded from matching
    and kept, with a null ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_duplicate_groups(docs, similarity).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` marks as ``kept``, with all input columns.

    Rows with the same ``doc_id`` and text are deduplicated to a single row.
    """
    decisions = (
        _assign_duplicate_groups(docs, similarity).groupBy(*TEXT_KEY, "kept").count()
    )
    decisions = checkpoint(decisions.filter(~F.col("kept") | (F.col("count") > 1)))
    candidates, unaffected = split_by_candidate_keys(
        key_documents(docs), decisions, "doc_id"
    )
    deduplicated = candidates.dropDuplicates(TEXT_KEY).join(
        decisions.filter(~F.col("kept")), TEXT_KEY, "left_anti"
    )
    return unaffected.select("row.*").union(deduplicated.select("row.*"))


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    sketch = apply_arrow_udf(
        lambda texts: compute_sketches(similarity.sets(texts)),
        SKETCH_SCHEMA,
        "row.text",
    )
    texts = key_documents(docs.select("doc_id", "text"))
    sketches = checkpoint(
        texts.select(*TEXT_KEY, sketch.alias("sketch")).select(*TEXT_KEY, "sketch.*")
    )
    is_eligible = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()

    # Collapse identical shingle sets into one node, represented by the text with the smallest doc_id.
    by_digest = sketches.filter(is_eligible).groupBy(
        "digest", "n_shingles", "signature", "parity"
    )
    nodes = by_digest.agg(
        F.min("doc_id").alias("doc_id"),
        F.min_by("text_hash", "doc_id").alias("text_hash"),
    )
    nodes = checkpoint(nodes.withColumn("id", F.monotonically_increasing_id()))

    labels = _find_components(nodes, docs, similarity)
    labelled = nodes.join(labels, "id", "left").withColumn(
        "label", F.coalesce("label", "id")
    )
    labelled = checkpoint(labelled.select("digest", "doc_id", "label"))
    canonical_ids = checkpoint(
        labelled.groupBy("label").agg(F.min("doc_id").alias("leader"))
    )
    component_id = F.when(is_eligible, F.col("leader")).otherwise(F.col("doc_id"))
    return sketches.join(
        labelled.join(canonical_ids, "label").select("digest", "leader"),
        "digest",
        "left",
    ).select(
        *TEXT_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def _find_components(
    nodes: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(id, label)`` for nodes with at least one edge. Nodes in a connected component share a label."""
    bucketed = assign_lsh_buckets(
        repartition_for_explode(nodes.select("id", "signature"), "id")
    )
    shared_buckets = bucketed.groupBy("bucket").agg(
        F.min("id").alias("other_id"), F.count("*").alias("members")
    )
    shared_buckets = checkpoint(
        shared_buckets.filter(F.col("members") > 1).drop("members")
    )
    members = checkpoint(
        sparse_join(assign_lsh_buckets(nodes), shared_buckets, "bucket")
    )
    seed_pairs = members.groupBy("id").agg(
        F.mode(F.nullif("other_id", "id"), deterministic=True).alias("other_id")
    )
    candidate_nodes = checkpoint(nodes.join(seed_pairs, "id"))
    texts = checkpoint(
        with_texts(candidate_nodes.select("id", "other_id", *TEXT_KEY), docs)
    )
    labels = component_labels(_verify_pairs(texts, texts, similarity))

    sketches = candidate_nodes.select("id", "n_shingles", "signature", "parity")

    def verify_and_merge(
        pairs: DataFrame, current_labels: DataFrame
    ) -> tuple[DataFrame, int]:
        edges = _verify_pairs(
            pairs.join(texts.select("id", "text"), "id"), texts, similarity
        )
        edges, count = checkpoint_with_metric(edges, F.count("*"))
        return (
            component_labels(edges.union(current_labels)) if count else current_labels
        ), count

    is_pair = F.col("candidates") > 0
    should_continue = True
    while should_continue:
        members = checkpoint(
            _compare_tiles(
                _tile_unresolved_buckets(members, labels).join(sketches, "id"),
                similarity,
                nearest_only=True,
            )
        )
        nearest = F.min_by("other_id", "difference").alias("other_id")
        pairs = (
            members.filter(is_pair)
            .groupBy("id")
            .agg(nearest, F.sum("candidates").alias("candidates"))
        )
        pairs, (pair_count, candidate_count) = checkpoint_with_metric(
            pairs, F.struct(F.count("*"), total("candidates"))
        )
        labels, edge_count = (
            verify_and_merge(pairs, labels) if pair_count else (labels, 0)
        )
        if pair_count == candidate_count:
            return labels
        should_continue = (
            edge_count > 0 and candidate_count > SMALL_CANDIDATE_COUNT * pair_count
        )

    pairs = _compare_tiles(
        _tile_unresolved_buckets(members, labels).join(sketches, "id"),
        similarity,
        nearest_only=False,
    )
    ordered_ids = F.greatest("id", "other_id").alias("id"), F.least(
        "id", "other_id"
    ).alias("other_id")
    return verify_and_merge(pairs.select(*ordered_ids).distinct(), labels)[0]


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the similarity threshold. ``pairs`` must include the ``text`` for its ``id``."""
    text_pairs = pairs.join(
        texts.select("id", "text").toDF("other_id", "other_text"), "other_id"
    )
    return text_pairs.filter(
        apply_arrow_udf(similarity.links, "boolean", "text", "other_text")
    ).select("id", "other_id")


def _tile_unresolved_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign join tiles to the members of buckets that span multiple components.

    Every member appears on the right side of a tile. The left side excludes the bucket's largest component.
    """
    labelled = members.select("bucket", "id").join(labels, "id", "left")
    labelled = checkpoint(
        labelled.withColumn("label", F.coalesce("label", "id")).distinct()
    )
    component_sizes = labelled.groupBy("bucket", "label").count()
    grids = component_sizes.groupBy("bucket").agg(
        F.max_by("label", "count").alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / TILE_ROWS).alias("height"),
        F.ceil(F.sum("count") / TILE_ROWS).alias("width"),
    )
    left, right = grid_tiles(F.col("height"), F.col("width"))
    left = F.when(F.col("label") != F.col("largest"), left).otherwise(F.array())
    unresolved = labelled.join(checkpoint(grids.filter(F.col("height") > 0)), "bucket")
    return unresolved.withColumn("tile", F.explode(F.array_union(left, right))).select(
        *labelled.columns,
        "tile",
        F.array_contains(left, F.col("tile")).alias("is_left"),
        F.array_contains(right, F.col("tile")).alias("is_right"),
    )


def _compare_tiles(
    tiles: DataFrame, similarity: SimilarityConfig, nearest_only: bool
) -> DataFrame:
    """Return the candidate pairs in every tile, with the number of ``candidates`` each pair represents.

    With ``nearest_only``, each left row yields at most one pair, and each right row in any candidate pair is emitted
    as a self-pair with zero candidates. The result then doubles as the bucket membership for the next pass.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "bucket", "tile"):
            chunks = _iter_candidate_pairs(batch, similarity.percent)
            all_pairs = ((*chunk, np.ones_like(chunk[0])) for chunk in chunks)
            for left, right, *metrics in (
                _select_nearest_candidates(chunks, len(batch))
                if nearest_only
                else all_pairs
            ):
                pairs = (
                    batch["bucket"].take(left),
                    batch["id"].take(left),
                    batch["id"].take(right),
                )
                yield pa.record_batch([*pairs, *metrics], _CANDIDATE_COLUMNS)

    sorted_tiles = repartition_for_explode(
        tiles, "bucket", "tile"
    ).sortWithinPartitions("bucket", "tile")
    return sorted_tiles.mapInArrow(
        compare_partition, ", ".join(f"{name} long" for name in _CANDIDATE_COLUMNS)
    )


def _iter_candidate_pairs(rows: pa.RecordBatch, percent: int) -> Iterator[np.ndarray]:
    """Yield chunks of candidate pairs whose left and right rows share a tile but belong to different components."""
    tiles = np.cumsum(group_starts(rows, "bucket", "tile"))
    labels = rows["label"].to_numpy()
    sketches = SketchBatch(rows)
    left_idx = np.flatnonzero(rows["is_left"])
    right_idx = np.flatnonzero(rows["is_right"])
    starts = np.searchsorted(tiles[right_idx], tiles[left_idx])
    counts = np.searchsorted(tiles[right_idx], tiles[left_idx], side="right") - starts
    for chunk in slice_by_size(counts, _PAIRS_PER_STEP):
        pairs = np.stack(
            [
                np.repeat(left_idx[chunk], counts[chunk]),
                right_idx[concat_ranges(starts[chunk], counts[chunk])],
            ]
        )
        candidates = sketches.candidates(
            pairs[:, labels[pairs[0]] != labels[pairs[1]]], percent
        )
        if candidates.size:
            yield candidates


def _select_nearest_candidates(
    chunks: Iterator[np.ndarray], row_count: int
) -> Iterator[np.ndarray]:
    is_right_candidate = np.zeros(row_count, bool)
    for chunk in chunks:
        is_right_candidate[chunk[1]] = True
        chunk = chunk[:, np.lexsort((chunk[2], chunk[0]))]
        nearest_idx = np.flatnonzero(np.diff(chunk[0], prepend=-1))
        yield np.vstack(
            [chunk[:, nearest_idx], np.diff(nearest_idx, append=chunk.shape[1])]
        )
    right_idx = np.flatnonzero(is_right_candidate)
    yield np.vstack([right_idx, right_idx, np.zeros((2, len(right_idx)), np.int64)])
