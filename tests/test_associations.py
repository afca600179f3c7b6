"""Tests for association rule mining, using baskets small enough to verify by hand."""

import pytest

from cartsift import schemas
from cartsift.errors import InputError
from cartsift.operators import associations
from cartsift.operators.associations import (
    ALL_FAMILIES,
    CATEGORY,
    PAYMENT,
    RULE_FAMILIES,
    Threshold,
)
from cartsift.plans import mining as jobs
from cartsift.plans import orders as order_jobs
from cartsift.sources.dataset import Dataset
from cartsift.vocabulary import DEFAULT_LABELS
from tests.support import (
    ALIPAY,
    CASH,
    CREDIT_CARD,
    ELECTRONICS,
    FULL_REFUND,
    PARTIAL_REFUND,
    assert_rows_equal,
    make_df,
    item,
    order,
    purchase,
    user,
    write_lines,
    write_table,
    read_output_lines,
)

# Four orders with eight items in total; the last two purchases produce no order.
PURCHASES = [
    purchase(1, 2, 3, payment_method=ALIPAY, purchase_date="2024-01-15"),
    purchase(
        1,
        1,
        payment_method=CASH,
        payment_status=FULL_REFUND,
        purchase_date="2024-04-01",
    ),
    purchase(
        3,
        4,
        99,
        payment_method=ALIPAY,
        payment_status=PARTIAL_REFUND,
        purchase_date="2023-03-31",
    ),
    purchase(5, payment_method=CREDIT_CARD, purchase_date="2024-12-31"),
    purchase(99),
    purchase(),
]
EXPECTED_RULE_FILES = {
    "category_rules": [
        "Antecedent,Consequent,Support,Confidence",
        "Apparel,Apparel,0.5,1.0",
        "Apparel,Electronics,0.25,0.5",
        "Apparel,Food,0.25,0.5",
        "Electronics,Apparel,0.25,0.5",
        "Electronics,Electronics,0.5,1.0",
        "Food,Apparel,0.25,1.0",
        "Food,Food,0.25,1.0",
        "Office,Office,0.25,1.0",
    ],
    "payment_rules": [
        "Payment,Category,Support,Confidence",
        "Cash,Electronics,0.5,1.0",
        "CreditCard,Office,0.25,1.0",
    ],
    "refund_rules": [
        "Status,Category,Support,Confidence",
        "FullRefund,Electronics,0.5,1.0",
        "PartialRefund,Apparel,0.25,0.5",
        "PartialRefund,Food,0.25,0.5",
    ],
}


@pytest.fixture(scope="module")
def mined(spark, lookup, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("mined")
    source = write_table(
        base_dir / "users.parquet", [user(purchase_history=text) for text in PURCHASES]
    )
    order_jobs.build(spark, source, lookup, f"{base_dir}/shard_0")
    # Add a deliberately truncated JSON line.
    write_lines(base_dir / "shard_1", ['{"items": [{"price'])
    return (
        base_dir / "out",
        jobs.mine(spark, f"{base_dir}/shard_{{}}", f"{base_dir}/out", range(2)).report,
    )


def test_mining_reports_orders_unreadable_lines_and_preferred_payment(mined):
    assert mined[1] == {"orders": 4, "unreadable_lines": 1, "preferred_payment": "Cash"}


@pytest.mark.parametrize("name", EXPECTED_RULE_FILES)
def test_rules_are_written_in_label_order_and_thresholds_are_inclusive(mined, name):
    assert read_output_lines(mined[0] / name) == EXPECTED_RULE_FILES[name]


def test_high_value_price_threshold_is_exclusive(mined):
    assert read_output_lines(mined[0] / "high_value_payments") == [
        "payment,n",
        "Alipay,1",
        "Cash,2",
    ]


def test_quarterly_counts_aggregate_across_years_and_are_zero_filled(mined):
    rows = [
        line.split(",") for line in read_output_lines(mined[0] / "quarterly_counts")[1:]
    ]
    assert len(rows) == 32
    nonzero_counts = [
        f"{quarter} {category} {n}" for quarter, category, n, _ in rows if n != "0"
    ]
    assert nonzero_counts == [
        "1 Apparel 2",
        "1 Electronics 2",
        "1 Food 1",
        "2 Electronics 2",
        "4 Office 1",
    ]


def test_matrices_and_anchor_associations_cover_all_configured_labels(mined):
    matrix_lines = read_output_lines(mined[0] / "matrices")
    anchor_lines = read_output_lines(mined[0] / "anchor_associations")
    assert len(matrix_lines) == 1 + 2 * (8 + 7 + 2)
    assert (
        "payment,confidence,Alipay,0.4,0.0,0.0,0.4,0.2,0.0,0.0,0.0,0.0" in matrix_lines
    )
    assert (
        anchor_lines[1:3] == ["Apparel,1,0.25,0.5", "Automotive,0,0.0,0.0"]
        and len(anchor_lines) == 8
    )


def test_mining_raises_on_missing_shard(spark, mined):
    with pytest.raises(InputError, match="Missing order shards"):
        jobs.mine(spark, f"{mined[0].parent}/shard_{{}}", str(mined[0]), range(3))


def test_strict_mining_raises_on_malformed_line_and_preserves_existing_output(
    spark, mined
):
    pattern = f"{mined[0].parent}/shard_{{}}"
    target = mined[0]
    with pytest.raises(InputError, match="faulty"):
        jobs.mine(spark, pattern, str(target), range(2), strict=True)
    assert_rows_equal(
        spark.read.parquet(f"{target}/quarantine"),
        [(1, '{"items": [{"price', "not_an_object")],
    )
    assert {
        name: read_output_lines(target / name) for name in EXPECTED_RULE_FILES
    } == EXPECTED_RULE_FILES


def test_users_to_rules_writes_every_stage_and_overwrites_on_rerun(
    spark, lookup, tmp_path
):
    rows = [user(purchase_history=text) for text in PURCHASES]
    source = write_table(tmp_path / "users.parquet", [*rows, *rows[:2], user(age=-1)])
    target = tmp_path / "out"
    report = jobs.users_to_rules(spark, source, lookup, str(target)).report
    assert [stage["rows_out"] for stage in report["stages"]] == [7, 7, 6]
    assert (report["orders"], report["rules"]) == (
        4,
        {"category": 8, "payment": 2, "refund": 3},
    )
    assert {
        name: read_output_lines(target / name) for name in EXPECTED_RULE_FILES
    } == EXPECTED_RULE_FILES

    high_thresholds = dict.fromkeys(RULE_FAMILIES, Threshold(0.9, 0.9))
    assert jobs.users_to_rules(
        spark, source, lookup, str(target), thresholds=high_thresholds
    ).table.isEmpty()
    assert all(
        read_output_lines(target / name) == lines[:1]
        for name, lines in EXPECTED_RULE_FILES.items()
    )
    assert (
        spark.read.parquet(str(target / "clean_users")).count() == 6
        and len(read_output_lines(target / "orders")) == 4
    )


def test_item_level_support_can_exceed_one(spark):
    orders = make_df(
        spark, [order(item(ELECTRONICS), item(ELECTRONICS))], schemas.ORDER_SCHEMA
    )
    rules = associations.find_rules(
        associations.count_cells(orders, DEFAULT_LABELS, [PAYMENT])
    )
    assert_rows_equal(rules, [(PAYMENT, "Cash", "Electronics", 2, 2.0, 1.0)])


def test_self_pairs_can_be_excluded(spark):
    orders = make_df(
        spark,
        [order(item(ELECTRONICS), item(None), payment_method=None)],
        schemas.ORDER_SCHEMA,
    )
    thresholds = dict.fromkeys(RULE_FAMILIES, Threshold(0, 0))
    rules = associations.find_rules(
        associations.count_cells(orders, DEFAULT_LABELS), thresholds, include_self=False
    )
    other_category_rules = rules.where("category = 'Other'").select(
        "family", "antecedent"
    )
    assert_rows_equal(
        other_category_rules, [(CATEGORY, "Electronics"), (PAYMENT, "Other")]
    )


def test_counts_are_additive_across_disjoint_batches(spark, awkward):
    orders = Dataset(spark, awkward).orders()
    batches = orders.where("order_no <= 3"), orders.where("order_no > 3")
    partial_counts = (
        associations.count_cells(batch, DEFAULT_LABELS, ALL_FAMILIES)
        for batch in batches
    )
    assert_rows_equal(
        associations.add_counts(*partial_counts),
        associations.count_cells(orders, DEFAULT_LABELS, ALL_FAMILIES),
    )


def test_pair_support_is_symmetric_and_item_confidences_sum_to_one(spark, sample):
    counts = associations.count_cells(
        Dataset(spark, sample).orders().repartition(5), DEFAULT_LABELS
    )
    metrics = associations.cell_metrics(counts).toPandas()
    support = (
        metrics[metrics.family == CATEGORY]
        .pivot(index="antecedent", columns="category", values="support")
        .fillna(0)
    )
    assert (support.values == support.values.T).all()
    confidence_sums = (
        metrics[metrics.family != CATEGORY]
        .groupby(["family", "antecedent"])
        .confidence.sum()
    )
    assert confidence_sums.tolist() == pytest.approx([1.0] * len(confidence_sums))
