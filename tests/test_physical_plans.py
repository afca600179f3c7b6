"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from cartsift import schemas
from cartsift.functions.hashing import row_digest
from cartsift.operators import itemsets
from cartsift.operators.duplicates import flag_known_rows
from cartsift.operators.orders import refresh_orders
from cartsift.operators.purchases import build_orders, build_item_lookup
from cartsift.operators.snapshots import upsert_latest
from cartsift.operators.validity import validate_users, filter_valid_rows
from cartsift.queries import associations, cleaning, orders, profiling, sales
from cartsift.sources.dataset import Dataset
from tests.support import make_df, item, order, physical_plan


def main_plan(df):
    """Return the physical plan without the subquery that builds the catalog lookup."""
    return physical_plan(df).partition("===== Subqueries")[0]


def plan_operators(df):
    """Return the operator names in the main plan."""
    return re.findall(r"^\(\d+\) (\w+)", main_plan(df), re.MULTILINE)


def shuffled_columns(df):
    """Return the input column names for each shuffle in the main plan."""
    inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", main_plan(df), re.MULTILINE
    )
    return [re.findall(r"(\w+)#", columns) for columns in inputs]


def refreshed_orders(spark, folder):
    data = Dataset(spark, folder)
    return refresh_orders(
        data.orders(), build_item_lookup(data.releases(), data.taxonomy())
    )


def test_build_orders_reads_one_column_without_a_shuffle(spark, sample, lookup):
    orders_df = build_orders(Dataset(spark, sample).users(), lookup)
    assert set(plan_operators(orders_df)) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Generate",
        "Filter",
        "AdaptiveSparkPlan",
    }
    assert "ReadSchema: struct<purchase_history:string>" in physical_plan(orders_df)


@pytest.mark.parametrize(
    "query",
    [
        orders.unknown_products,
        refreshed_orders,
        associations.cleaning_effect_on_rules,
        sales.buyer_summary,
    ],
)
def test_catalog_lookup_is_not_materialized_per_row(spark, sample, query):
    plan = main_plan(query(spark, sample))
    assert plan.count("Subquery subquery") == 1 and "_buckets" not in plan


def test_json_columns_are_parsed_once_without_blocking_predicate_pushdown(
    spark, sample
):
    plan = physical_plan(
        filter_valid_rows(validate_users(Dataset(spark, sample).users())).where(
            "shard = 3"
        )
    )
    assert plan.count("from_json(") == 2
    assert "EqualTo(shard,3)" in plan


@pytest.mark.parametrize(
    "query",
    [
        profiling.profile_users,
        profiling.check_missing_values,
        profiling.shard_quality_report,
        profiling.near_duplicate_report,
        cleaning.dedup_report,
        cleaning.incomplete_report,
        cleaning.violation_counts,
        cleaning.violation_report,
        cleaning.cleaning_funnel,
        associations.category_pair_metrics,
        associations.metric_matrices,
        associations.demographic_category_rules,
        associations.cleaning_effect_on_rules,
        sales.refund_rate_by_category,
        sales.purchase_subtotals,
        sales.buyer_summary,
    ],
)
def test_report_uses_single_scan_without_joins_or_python_udfs(spark, sample, query):
    operators = plan_operators(query(spark, sample))
    assert operators.count("Scan") == 1
    assert not [
        name
        for name in operators
        if re.search("Join|Cartesian|Python|Arrow|Pandas", name)
    ]


@pytest.mark.parametrize(
    ("query", "fields"),
    [
        (associations.category_pair_metrics, "major_category:string"),
        (associations.payment_category_metrics, "major_category:string"),
        (sales.basket_compositions, "major_category:string"),
        (sales.purchase_subtotals, "price:double,major_category:string"),
    ],
)
def test_unused_nested_item_fields_are_pruned(spark, sample, query, fields):
    assert f"items:array<struct<{fields}>>" in physical_plan(query(spark, sample))


def test_refund_filter_is_pushed_down(spark, sample):
    assert "In(payment_status" in physical_plan(sales.refunded_items(spark, sample))


def test_refresh_outcomes_are_read_back_instead_of_recomputed(spark, sample):
    assert "stored_orders" not in physical_plan(
        orders.reenrich_stored_orders(spark, sample)
    )


def test_near_duplicates_are_counted_without_shuffling_text(spark, sample):
    shuffled = {
        name
        for names in shuffled_columns(profiling.near_duplicate_report(spark, sample))
        for name in names
    }
    assert shuffled and shuffled.isdisjoint(schemas.USER_SCHEMA.names)


def test_incoming_batch_is_shuffled_once(spark, sample):
    data = Dataset(spark, sample)
    flagged = flag_known_rows(
        data.delivery(), data.users().select(row_digest(schemas.USER_SCHEMA))
    )
    assert sum(len(names) > 3 for names in shuffled_columns(flagged)) == 1


def test_upsert_does_not_sort_or_shuffle_unaffected_rows(spark, sample):
    data = Dataset(spark, sample)
    plan_tree = physical_plan(upsert_latest(data.users(), data.delivery())).partition(
        "\n\n"
    )[0]
    last_branch = re.split(r"\n {6}\+- ", plan_tree)[-1].partition("Scan parquet")[0]
    assert "BroadcastHashJoin" in last_branch and not re.search(
        "Sort|Exchange", last_branch
    )


def test_each_frequent_itemset_level_reads_only_the_previous_level(
    spark, either_scale, monkeypatch
):
    scan_counts, checkpoint = [], itemsets.checkpoint
    monkeypatch.setattr(
        itemsets,
        "checkpoint",
        lambda df: scan_counts.append(plan_operators(df).count("Scan"))
        or checkpoint(df),
    )
    orders_df = make_df(
        spark, [order(*(item(category=name) for name in "abcde"))], schemas.ORDER_SCHEMA
    )
    assert (
        itemsets.frequent_sets(orders_df, itemsets.minor_categories(), 1.0).count()
        == 31
    )
    assert len(scan_counts) == 4 and len(set(scan_counts)) == 1
