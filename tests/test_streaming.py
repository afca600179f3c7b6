"""Tests for streaming jobs with restarts, replayed batches and late data. Malformed inputs are synthetic."""

import os
from datetime import date
from pathlib import Path

import pytest

from cartsift import schemas
from cartsift.sources.text import read_orders
from cartsift.sources.versioned import VersionedTable
from cartsift.streaming import orders, users
from cartsift.streaming.inbox import StreamingFileSource
from tests.support import (
    APPAREL,
    FOOD,
    FULL_REFUND,
    assert_rows_equal,
    item,
    order,
    purchase,
    user,
    write_lines,
    write_table,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingFileSource(
        spark, str(tmp_path / "inbox"), str(tmp_path / "checkpoint"), files_per_batch=1
    )


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def write_input_file(source, name, rows, schema=schemas.USER_SCHEMA):
    return write_table(Path(source.folder, f"{name}.parquet"), rows, schema)


def run_and_drop_last_commit(source, start_query):
    """Run the query, then delete its last commit log entry to simulate a crash between sink write and commit."""
    start_query().awaitTermination()
    last_commit = max(
        Path(source.checkpoint, "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_clean_users_drops_arbitrarily_late_duplicates(spark, inbox, target):
    write_input_file(inbox, "a", [user(id=1), user(id=1), user(id=2, age=None)])
    write_input_file(inbox, "b", [user(id=1), user(id=3, user_name=None)])
    run_and_drop_last_commit(inbox, lambda: users.clean_users(inbox, target))
    backdated_file = write_input_file(
        inbox, "c", [user(id=1), user(id=3, user_name=None), user(id=4)]
    )
    os.utime(backdated_file, (1e9, 1e9))
    users.clean_users(inbox, target).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(target).select("id", "login_count"), [(1, 3), (3, 3), (4, 3)]
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_quality_monitor_updates_counts_after_each_run(spark, inbox, target):
    def read_age_counts():
        return (
            VersionedTable(spark, target)
            .read()
            .filter("rule_name = 'age'")
            .drop("rule_name")
        )

    write_input_file(inbox, "a", [user(age=121), user(last_login="never", age=None)])
    run_and_drop_last_commit(inbox, lambda: users.monitor_quality(inbox, target))
    assert_rows_equal(read_age_counts(), [("2024-01", 1, 1, 0), ("unknown", 1, 0, 1)])
    write_input_file(inbox, "b", [user(), user(last_login="2020-2")])
    users.monitor_quality(inbox, target).awaitTermination()
    assert_rows_equal(
        read_age_counts(),
        [("2024-01", 2, 1, 0), ("unknown", 1, 0, 1), ("2020-02", 1, 0, 0)],
    )


def test_writes_orders_and_malformed_purchases_exactly_once(
    spark, lookup, inbox, target
):
    def start_query():
        return users.build_orders(
            inbox, lookup, f"{target}/orders", f"{target}/rejects"
        )

    write_input_file(inbox, "a", [user(), user(), user(id=2, purchase_history="{")])
    run_and_drop_last_commit(inbox, start_query)
    write_input_file(
        inbox,
        "b",
        [
            user(purchase_history=purchase(4, 99, 3)),
            user(purchase_history=purchase(99)),
        ],
    )
    start_query().awaitTermination()
    assert_rows_equal(
        read_orders(spark, f"{target}/orders").select("items.id"),
        [([1],), ([1],), ([4, 3],)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{target}/rejects").select("id", "reason"),
        [(2, "not_an_object")],
    )


def test_removes_rules_that_fall_below_thresholds(spark, inbox, target):
    def start_query():
        return orders.maintain_rules(inbox, f"{target}/rules", f"{target}/rejects")

    def read_payment_rules():
        return (
            VersionedTable(spark, f"{target}/rules")
            .read()
            .filter("family = 'payment'")
            .drop("family")
        )

    write_lines(Path(inbox.folder, "a.jsonl"), [order(item(FOOD)), '{"items": ['])
    run_and_drop_last_commit(inbox, start_query)
    assert_rows_equal(read_payment_rules(), [("Cash", "Food", 1, 1.0, 1.0)])
    write_lines(Path(inbox.folder, "b.jsonl"), [order(item(APPAREL))] * 3)
    start_query().awaitTermination()
    assert_rows_equal(read_payment_rules(), [("Cash", "Apparel", 3, 0.75, 0.75)])
    assert_rows_equal(
        spark.read.parquet(f"{target}/rejects").select("line_text"), [('{"items": [',)]
    )


def test_late_orders_update_past_quarters(spark, inbox, target):
    initial_orders = [
        order(item(price=5000.0), purchase_date="2021-1-1"),
        order(item(), purchase_date="2024-12-31"),
    ]
    write_input_file(inbox, "a", initial_orders, schemas.ORDER_SCHEMA)
    run_and_drop_last_commit(
        inbox, lambda: orders.maintain_quarterly_counts(inbox, target)
    )
    late_orders = [
        order(item(price=5001.0), purchase_date="2021-3-31"),
        order(item(), purchase_date=None),
    ]
    write_input_file(inbox, "b", late_orders, schemas.ORDER_SCHEMA)
    orders.maintain_quarterly_counts(inbox, target).awaitTermination()
    assert_rows_equal(
        VersionedTable(spark, target).read(),
        [(2021, 1, "Food", 2, 1), (2024, 4, "Food", 1, 0)],
    )


def test_late_orders_update_matching_sliding_windows(spark, inbox, target):
    write_input_file(
        inbox, "a", [order(purchase_date="2024-3-10")], schemas.ORDER_SCHEMA
    )
    run_and_drop_last_commit(
        inbox, lambda: orders.maintain_refund_windows(inbox, target, days=2)
    )
    write_input_file(
        inbox,
        "b",
        [order(purchase_date="2024-3-9", payment_status=FULL_REFUND)],
        schemas.ORDER_SCHEMA,
    )
    orders.maintain_refund_windows(inbox, target, days=2).awaitTermination()
    expected = [(8, 1, 1, 1.0), (9, 2, 1, 0.5), (10, 1, 0, 0.0)]
    assert_rows_equal(
        VersionedTable(spark, target).read(),
        [(date(2024, 3, day), "Cash", *rest) for day, *rest in expected],
    )
