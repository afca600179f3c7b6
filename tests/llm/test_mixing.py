"""Tests for source mixing, checked against targets computed in pure Python."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartsift.llm.mixing import (
    round_robin_weights,
    fixed_weights,
    plan_mix,
    van_der_corput,
)
from tests.llm.corpus import prose, uses_python_udf, table, words
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["", "Z", "a", "hot", "é", "￿", "\U0001f600", None]


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(SOURCES, [1, 5, 3, 12, 1, 2, 4, 3], k=200)
    rows = [
        (doc_id, " \t".join(prose(doc_id, rng.randrange(40))), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (200, None, "a"),
        (201, " \n", "Z"),
        (None, "no id", "a"),
        (202, " ".join(prose(0, 5_000)), "hot"),
    ]
    return [
        *rows,
        *edge_cases,
        (203, None, "wordless"),
        (204, "said twice", ""),
        (204, "said twice", ""),
    ]


def reference_source_targets(sizes: dict, weights: dict, total: float) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        shares = {
            s: (total - sum(capped.values()))
            * weights[s]
            / sum(map(weights.get, uncapped))
            for s in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(
        table(spark, make_corpus(), SCHEMA),
        round_robin_weights([5, 2, 1]),
        volume=1.5,
        block_size=16,
    )


def test_sources_meet_targets_with_upsampling_capped_at_2x(mix):
    sizes = Counter()
    taken = Counter()
    report = mix.report().collect()
    for _, text, source in make_corpus():
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_source_targets(
        sizes, dict(zip(sorted_sources, [5, 2, 1] * 3)), 1.5 * sizes.total()
    )
    expected = [
        (doc_id, len(words(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in make_corpus()
    ]
    assert_rows_equal([row[:4] for row in report], expected)
    for row in report:
        assert 0 <= row.taken <= 2 * row.size
        taken[row.source] += row.taken
    assert all(abs(taken[source] - target) <= 0.5 for source, target in targets.items())
    assert not uses_python_udf(mix.report())


def test_blocks_are_fixed_size_and_every_schedule_prefix_is_balanced(mix):
    slots = defaultdict(list)
    for piece in mix.pieces.orderBy("slot", "offset").collect():
        assert piece.offset == sum(previous.length for previous in slots[piece.slot])
        slots[piece.slot].append(piece)
    block_counts = Counter(pieces[0].source for pieces in slots.values())
    seen = Counter()
    for pieces in slots.values():
        [(source, block)] = {(piece.source, piece.block) for piece in pieces}
        assert block == seen[source]
        seen[source] += 1
        assert (
            sum(piece.length for piece in pieces) == 16
            or seen[source] == block_counts[source]
        )
        assert all(
            abs(seen[name] - seen.total() * block_counts[name] / len(slots)) < 4
            for name in block_counts
        )


def test_documents_repeats_full_rows_by_rounded_epoch_count(mix):
    epochs = Counter()
    for row in mix.report().filter("taken > 0").collect():
        epochs[row.doc_id] += row.taken / row.size
    rows = {row.doc_id: row for row in mix.docs.collect()}
    assert_rows_equal(
        mix.documents(),
        [
            rows[doc_id]
            for doc_id, count in epochs.items()
            for _ in range(int(count + 0.5))
        ],
    )


@pytest.mark.parametrize("either_scale", ["large"], indirect=True)
def test_mix_is_independent_of_partitioning_and_join_strategy(spark, mix, either_scale):
    rerun = plan_mix(
        table(spark, make_corpus()[::-1], SCHEMA).coalesce(2),
        round_robin_weights([5, 2, 1]),
        1.5,
        block_size=16,
    )
    assert_rows_equal(rerun.report(), mix.report())


def test_unweighted_sources_are_not_sampled_even_when_others_are_exhausted(spark):
    docs = table(
        spark,
        [(1, "a b c", "wanted"), (2, "d e", None), (3, "f " * 50, "other")],
        SCHEMA,
    )
    report = plan_mix(docs, fixed_weights({"wanted": 0.7, None: 0.3})).report()
    assert_rows_equal(report.select("doc_id", "taken"), [(1, 6), (2, 4), (3, 0)])


def test_empty_input_returns_empty_mix(spark):
    mix = plan_mix(table(spark, [], SCHEMA), round_robin_weights([1]))
    assert mix.report().count() == mix.documents().count() == 0


def test_van_der_corput_points(spark):
    points = spark.range(8).select(van_der_corput(F.col("id"), 3)).collect()
    assert [point for (point,) in points] == [0, 4, 2, 6, 1, 5, 3, 7]
