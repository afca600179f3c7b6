"""Connected components of the sparse graphs that the near-duplicate operators produce."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsift.operators.linkage import connected_components
from cartsift.sources.scratch import checkpoint, checkpoint_with_metric
from cartsift.sources.shipping import distribute_library

LINKS_PER_TASK = 1_000_000


def component_labels(links: DataFrame) -> DataFrame:
    """Return ``(id, label)`` for every vertex in a two-column edge list. The label is the component's smallest id.

    Each task first contracts a bounded partition of the edges into star graphs. If there are multiple partitions,
    distributed passes then merge their stars.
    """
    distribute_library(links.sparkSession)
    links, num_edges = checkpoint_with_metric(links, F.count("*"))
    num_partitions = 1 + num_edges // LINKS_PER_TASK
    stars_df = checkpoint(
        links.repartition(num_partitions).mapInArrow(
            _contract_edges, "id long, label long"
        )
    )
    if num_partitions == 1:
        return stars_df
    joined_df = (
        stars_df.select("id")
        .distinct()
        .join(connected_components(stars_df, "id", "label"), "id", "left")
    )
    return checkpoint(
        joined_df.select("id", F.coalesce("group_id", "id").alias("label"))
    )


def union_components(
    roots: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Union the given pairs of row indices and return each row's root, the smallest index in its component."""
    while (is_disjoint := roots[first] != roots[second]).any():
        first = first[is_disjoint]
        second = second[is_disjoint]
        endpoint_roots = roots[first], roots[second]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.zeros((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    ids, indices = np.unique(edges.ravel(), return_inverse=True)
    yield pa.record_batch(
        {
            "id": ids,
            "label": ids[
                union_components(np.arange(len(ids)), *indices.reshape(edges.shape))
            ],
        }
    )
