"""Exact clustering of near-duplicate embeddings using a subspace pigeonhole join.

Unit vectors with a cosine similarity of at least ``c`` are within a squared distance of ``2 - 2c``. After rotation
and splitting into blocks, they are within a proportional share of that distance in at least one block. Each block is
range-joined on a grid, and each candidate pair is verified in double precision by the first block that
finds it. Tasks return link counts and a spanning forest instead of materialising all pairs in a cluster.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsift.functions.frames import repartition_for_explode
from cartsift.llm.components import component_labels, union_components
from cartsift.llm.frames import assign_join_tiles
from cartsift.llm.subspaces import Subspaces
from cartsift.llm.tasks import (
    bounds_of,
    to_list_array,
    matrix_to_list_array,
    to_struct_array,
    apply_arrow_udf,
)
from cartsift.llm.vectors import (
    as_matrix,
    inner_products,
    is_valid_vector,
    rescale_rows,
    max_tile_rows,
    normalise_rows,
)
from cartsift.sources.scratch import checkpoint, checkpoint_with_metric

CELL_ROWS = 8_192

# Sample size for the centroid that centres the grid. It affects skew across cells, never the result.
_CENTROID_SAMPLE_SIZE = 1_024
_PAIRS_PER_STEP = 1 << 19
_ELEMENTS_PER_STEP = 1 << 20


def similar_vector_groups(
    embeddings: DataFrame, min_cosine: float = 0.95, seed: int = 0
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the connected component's smallest id) and ``kept`` per row.

    Two rows are linked if the cosine similarity of their ``embedding`` is at least ``min_cosine``; identical vectors
    always are. A vector that is null, empty or zero, or has a null or non-finite element, has no links. Shorter
    vectors are zero-padded. Rows with a duplicate ``vec_id`` count separately. A row with a null ``vec_id`` is excluded
    from matching and kept, with a null ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    vectors = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    is_valid = is_valid_vector(F.col("vector")) & F.col("vec_id").isNotNull()

    # Deduplicate identical vectors into a single node before the join.
    nodes = (
        vectors.filter(is_valid)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    )
    shape = F.struct(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1)))
    nodes, (n_nodes, dimension) = checkpoint_with_metric(
        nodes.withColumn("id", F.monotonically_increasing_id()), shape
    )
    subspaces = Subspaces.plan(
        _estimate_centroid(nodes, dimension), min_cosine, n_nodes / CELL_ROWS, seed
    )
    matches = checkpoint(_similarity_join(nodes, subspaces, min_cosine))

    components = component_labels(matches.select("id", "root")).join(
        nodes.select("id", "first"), "id"
    )
    canonical_ids = checkpoint(
        components.groupBy("label").agg(F.min("first").alias("leader"))
    )
    linked = components.join(canonical_ids, "label").join(
        matches.groupBy("id").agg(F.sum("links").alias("links")), "id"
    )
    clustered = vectors.filter(is_valid).join(
        nodes.join(linked.select("id", "leader", "links"), "id", "left"), "vector"
    )
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    return (
        clustered.select(
            "vec_id",
            n_links.alias("n_links"),
            F.coalesce("leader", "first").alias("component_id"),
        )
        .union(vectors.filter(~is_valid).select("vec_id", F.lit(0), "vec_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _estimate_centroid(nodes: DataFrame, dimension: int) -> np.ndarray:
    sample = (
        nodes.orderBy(F.xxhash64("vector"))
        .limit(_CENTROID_SAMPLE_SIZE)
        .select("vector")
        .toArrow()
    )
    return normalise_rows(as_matrix(sample["vector"], dimension)).sum(axis=0) / max(
        1, len(sample)
    )


def _similarity_join(
    nodes: DataFrame, subspaces: Subspaces, min_cosine: float
) -> DataFrame:
    """Return one row per tile and linked node, with its ``links`` count (including duplicates) and component ``root``."""
    subspaces_bc = nodes.sparkSession.sparkContext.broadcast(subspaces)
    cell_assignment = apply_arrow_udf(
        lambda vectors: _assign_grid_cells(vectors, subspaces_bc.value),
        "codes array<short>, homes array<long>, visits array<long>",
        "vector",
    )
    assigned = checkpoint(
        nodes.select("id", "copies", "vector", cell_assignment.alias("place"))
    )
    build_side, probe_side = (
        assigned.select(
            "id",
            "copies",
            "vector",
            "place.codes",
            F.explode(cells_col).alias("cell"),
            "place.homes",
        )
        .withColumn("at_home", F.array_contains("homes", F.col("cell")))
        .drop("homes")
        for cells_col in ("place.homes", "place.visits")
    )
    sides = assign_join_tiles(
        build_side, probe_side, "cell", max_tile_rows(len(subspaces.centre))
    )
    left, right = (
        repartition_for_explode(side, "cell", "tile")
        .toDF(*side.columns)
        .groupBy("cell", "tile")
        for side in sides
    )
    return left.cogroup(right).applyInArrow(
        lambda build, probe: _join_tile(build, probe, subspaces_bc.value, min_cosine),
        "id long, links long, root long",
    )


def _assign_grid_cells(vectors: pa.Array, subspaces: Subspaces) -> pa.Array:
    """Quantise vectors and assign their home and probe cells. A cell id modulo the block count is its block index."""
    codes = subspaces.encode(as_matrix(vectors, len(subspaces.centre)))
    n_blocks = len(subspaces.blocks)
    home_cells, point_indices, block_cells = zip(
        *(block.cells_near(codes) for block in subspaces.blocks)
    )
    probe_cells = np.concatenate(
        [
            cells * n_blocks + block_index
            for block_index, cells in enumerate(block_cells)
        ]
    )
    point_indices = np.concatenate(point_indices)
    return to_struct_array(
        codes=matrix_to_list_array(codes),
        homes=matrix_to_list_array(
            np.stack(home_cells, axis=1) * n_blocks + np.arange(n_blocks)
        ),
        visits=to_list_array(
            probe_cells[np.argsort(point_indices, kind="stable")],
            bounds_of(np.bincount(point_indices)),
        ),
    )


def _join_tile(
    build_side: pa.Table, probe_side: pa.Table, subspaces: Subspaces, min_cosine: float
) -> pa.Table:
    rows = pa.concat_tables([side for side in (build_side, probe_side) if len(side)])
    ids = rows["id"].to_numpy()
    copies = rows["copies"].to_numpy()
    dimension = len(subspaces.centre)
    vectors = rescale_rows(as_matrix(rows["vector"], dimension))
    norms = np.sqrt(inner_products(vectors, vectors))
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for candidates in _iter_candidate_pairs(rows, len(build_side), subspaces):
        for left, right in np.array_split(
            candidates, 1 + candidates.size * dimension // _ELEMENTS_PER_STEP, axis=1
        ):
            is_match = (
                inner_products(vectors[left], vectors[right])
                / (norms[left] * norms[right])
                >= min_cosine
            )
            left, right = left[is_match], right[is_match]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = union_components(roots, left, right)
    return pa.table({"id": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


def _iter_candidate_pairs(
    rows: pa.Table, n_build: int, subspaces: Subspaces
) -> Iterator[np.ndarray]:
    """Yield batches of (build, probe) row index pairs that match in this block but in no earlier block."""
    block_index = rows["cell"][0].as_py() % len(subspaces.blocks)
    block = subspaces.blocks[block_index]
    ids = rows["id"].to_numpy()
    in_home_cell = rows["at_home"].to_numpy()
    codes = as_matrix(rows["codes"], len(subspaces.centre), np.float32)
    points = codes[:, block.axes]
    half_sq_norms = (points**2).sum(axis=1, keepdims=True) / 2
    # Append a coordinate so that a single dot product tests |a - b|^2 against the distance budget.
    build = np.hstack([points, np.ones_like(half_sq_norms)])[:n_build]
    probe = np.hstack([points, -half_sq_norms])[n_build:]
    thresholds = half_sq_norms[:n_build] - block.budget / 2

    batch_size = max(1, _PAIRS_PER_STEP // max(1, len(probe)))
    for start in range(0, n_build if len(probe) else 0, batch_size):
        within_budget = (
            build[start : start + batch_size] @ probe.T
            >= thresholds[start : start + batch_size]
        )
        pairs = np.divmod(np.flatnonzero(within_budget), len(probe)) + np.array(
            [[start], [n_build]]
        )
        pairs = pairs[:, ~in_home_cell[pairs[1]] | (ids[pairs[0]] < ids[pairs[1]])]
        for earlier_block in subspaces.blocks[:block_index]:
            pairs = pairs[:, ~earlier_block.is_near(*codes[pairs, earlier_block.axes])]
        yield pairs
