"""Test estimates against exact results on sample data, edge cases and inputs too large for a sketch's exact mode."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import isnan, sqrt

import pytest
from pyspark.sql import functions as F

from cartsift.operators import sketches
from cartsift.operators.orders import explode_order_items
from cartsift.operators.purchases import build_orders, build_item_lookup
from cartsift.operators.validity import NUMERIC_MEASURES, with_numeric_measures
from cartsift.queries import associations, estimates
from cartsift.sources.dataset import Dataset
from tests.support import assert_rows_equal, connect_duckdb


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_column_cardinality(spark, folder):
    rows = estimates.approx_column_cardinality(spark, folder).collect()
    assert len(rows) == 12
    for name, non_null_count, estimate in rows:
        [exact] = (
            connect_duckdb(folder)
            .sql(f"SELECT count({name}), count(DISTINCT {name}) FROM user_records")
            .fetchall()
        )
        assert (non_null_count, estimate) == (
            exact[0],
            pytest.approx(exact[1], rel=0.05, abs=1),
        )


def test_duplicate_rate(spark, folder):
    users_df = Dataset(spark, folder).users()
    row_count, estimate, duplicate_rate = estimates.approx_duplicate_rate(
        spark, folder
    ).first()
    assert (row_count, estimate) == (
        users_df.count(),
        pytest.approx(users_df.distinct().count(), rel=0.01, abs=2),
    )
    assert (
        estimate <= row_count and duplicate_rate == (row_count - estimate) / row_count
    )


def test_quantiles(spark, folder):
    users = (
        with_numeric_measures(Dataset(spark, folder).users())
        .select(*NUMERIC_MEASURES)
        .collect()
    )
    rows = estimates.approx_numeric_quantiles(spark, folder).collect()
    assert len(rows) == 28
    for name, percentile, value_count, estimate in rows:
        values = sorted(
            row[name] for row in users if row[name] is not None and not isnan(row[name])
        )
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.001 * value_count + 1
        assert value_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= value_count * percentile / 100
            <= max_rank + tolerance
        )


def test_quantiles_stay_within_error_bound_when_merging_skewed_task_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 3)
    row_id = F.col("id")
    # Task groups cover different value ranges with heavily skewed counts; the last ones contain only nulls.
    rank = F.when(row_id < 150_000, row_id).when(
        (row_id < 300_000) & (row_id % 50 == 0), 147_000 + row_id / 50
    )
    df = spark.range(400_000, numPartitions=16).select(
        rank.alias("rank"), F.lit(None).cast("int").alias("absent")
    )
    actual = sketches.estimate_percentiles(df, ["rank", "absent"]).collect()
    assert len(actual) == 14
    for name, percentile, value_count, estimate in actual:
        assert (value_count, estimate) == (
            (153_000, pytest.approx(1_530 * percentile, abs=109))
            if name == "rank"
            else (0, None)
        )


def assert_top_products(actual, exact_counts):
    expected_total = sum(exact_counts.values())
    reported_ids = {row.product_id for row in actual}
    assert {
        i for i, n in exact_counts.items() if n >= 0.005 * expected_total
    } <= reported_ids
    for product_id, estimate, total_items in actual:
        assert (
            total_items == expected_total
            and exact_counts[product_id] >= 0.004 * expected_total
        )
        assert abs(estimate - exact_counts[product_id]) <= 0.001 * expected_total


def test_top_products(spark, folder):
    ids_sql = "SELECT unnest(items).id AS id FROM stored_orders"
    exact = (
        connect_duckdb(folder)
        .sql(f"SELECT id, count(*) FROM ({ids_sql}) WHERE id IS NOT NULL GROUP BY id")
        .fetchall()
    )
    assert_top_products(
        estimates.approx_top_products(spark, folder).collect(), dict(exact)
    )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 3)
    row_id = F.col("id")
    product_id = (
        F.when(row_id % 200 == 0, -1)
        .when(row_id % 260 == 1, -2)
        .when(row_id % 3 == 2, -3)
        .otherwise(row_id)
    )
    ids_df = spark.range(400_000, numPartitions=16).select(product_id.alias("id"))
    exact_counts = dict(ids_df.groupBy("id").count().collect())
    assert_top_products(
        sketches.estimate_top_products(
            ids_df.select(F.array(F.struct("id")).alias("items"))
        ).collect(),
        exact_counts,
    )
    assert sketches.estimate_duplicate_rate(
        ids_df
    ).first().distinct_estimate == pytest.approx(len(exact_counts), rel=0.01)
    assert sketches.estimate_column_cardinality(
        ids_df
    ).first().distinct_estimate == pytest.approx(len(exact_counts), rel=0.05)


def test_category_buyers(spark, folder):
    dataset = Dataset(spark, folder)
    orders_df = build_orders(
        dataset.users(),
        build_item_lookup(dataset.releases(), dataset.taxonomy()),
        keep=["id"],
    )
    buyers = defaultdict(set)
    for row in (
        explode_order_items(orders_df, dataset.labels(), keep=["id"])
        .dropna(subset=["id", "purchase_day"])
        .collect()
    ):
        for period in ("All", f"{row.purchase_day.year}-Q{row.purchase_quarter}"):
            buyers[row.category, period].add(row.id)
    actual = {
        row[:2]: row.buyer_estimate
        for row in estimates.approx_category_buyers(spark, folder).collect()
    }
    assert actual == {
        group_key: pytest.approx(len(ids), rel=0.05, abs=2)
        for group_key, ids in buyers.items()
    }


def test_sampled_support(spark, folder):
    dataset = Dataset(spark, folder)
    order_count = dataset.orders().count()
    exact = {
        row[:2]: row.support
        for row in associations.category_pair_metrics(spark, folder).collect()
    }
    rows = estimates.sampled_category_support(spark, folder).collect()
    assert len(rows) == 81
    for antecedent, consequent, sample_size, estimate in rows:
        support = exact.get((antecedent, consequent), 0)
        assert abs(sample_size - order_count / 10) <= 1.5 * sqrt(order_count)
        assert (
            abs(estimate - support)
            <= 5 * sqrt(support * (1 - support) / sample_size) + 5 / sample_size
            if sample_size
            else estimate == 0
        )
    assert_rows_equal(
        sketches.sampled_support(
            dataset.orders().repartition(3), dataset.labels(), "order_no"
        ),
        rows,
    )
