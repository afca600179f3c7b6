"""Tests for the utilities shared by the corpus operators."""

import random
from collections import Counter
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartsift.llm import components, frames
from cartsift.llm.tasks import rebatch_by_group
from cartsift.llm.words import Words
from tests.llm.corpus import reference_connected_components, words
from tests.support import assert_rows_equal, make_df


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é \x1c\t\n\v\f\r", max_size=12), max_size=6))
def test_words_are_split_on_ascii_whitespace_only(texts):
    tokenized = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        [word.decode() for word in tokenized.vocabulary[tokenized.codes[a:b]]]
        for a, b in pairwise(tokenized.bounds)
    ]
    assert actual == [words(text) for text in texts]


def test_groups_are_never_split_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2, 3], [3], [4])
    ]
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_group(iter(batches), "key")
    ] == [[1, 1, 1, 2], [3, 3], [4]]


def test_prefix_sums_continue_across_range_partitions(spark, either_scale):
    rows = [("hot" if i % 3 else f"g{i % 7}", i, i % 5) for i in range(300)]
    df = make_df(spark, rows, "g string, n long, v long")
    result_df = frames.with_prefix_sum(df, "before", F.col("v"), ["n"], ["g"])
    assert_rows_equal(
        result_df,
        [(g, n, v, sum(w for h, m, w in rows if h == g and m < n)) for g, n, v in rows],
    )


def test_join_tiles_split_skewed_key_and_produce_each_pair_once(spark, either_scale):
    left = [(1, i) for i in range(50)] + [(2, 0), (3, 0)]
    right = [(1, i) for i in range(35)] + [(2, 1), (2, 2)] + [(4, i) for i in range(30)]
    tiled_dfs = frames.assign_join_tiles(
        *(make_df(spark, rows, "g long, id long") for rows in (left, right)),
        "g",
        tile_rows=10,
    )
    left_tiled, right_tiled = (df.collect() for df in tiled_dfs)
    pairs = [
        (a.g, a.id, b.id)
        for a, b in product(left_tiled, right_tiled)
        if (a.g, a.tile) == (b.g, b.tile)
    ]
    assert_rows_equal(
        pairs, [(g, a, b) for (g, a), (h, b) in product(left, right) if g == h]
    )
    assert max(Counter((row.g, row.tile) for row in left_tiled).values()) <= 20


@pytest.mark.parametrize("links_per_task", [1_000, 70])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(1)
    edges = [
        (500, 500),
        *((rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(180)),
    ]
    labels_df = components.component_labels(make_df(spark, edges, "a long, b long"))
    assert_rows_equal(
        labels_df,
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )
