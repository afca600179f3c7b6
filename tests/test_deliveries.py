"""Tests for incremental loading of deliveries: reports, idempotency and recovery from interruptions."""

import pytest

from cartsift import schemas
from cartsift.errors import InputError
from cartsift.plans import deliveries as jobs
from cartsift.sources.text import read_order_lines
from cartsift.sources.versioned import VersionedTable
from tests.support import (
    APPAREL,
    FOOD,
    NAN,
    assert_rows_equal,
    make_df,
    item,
    order,
    purchase,
    stop_here,
    stopped_before_commit,
    user,
    write_lines,
    write_table,
)


def test_merge_inserts_new_clean_rows_exactly_once(spark, tmp_path):
    table_path = str(tmp_path / "table")
    first_path = write_table(
        tmp_path / "first.parquet", [user(user_name=None), user(id=2, age=-1)]
    )
    second_path = write_table(
        tmp_path / "second.parquet",
        [user(user_name=None), user(), user(), user(id=3, income=NAN)],
    )
    jobs.merge_clean_users(spark, first_path, table_path, "first")
    with stopped_before_commit():
        jobs.merge_clean_users(spark, second_path, table_path, "second")
    assert VersionedTable(spark, table_path).read().count() == 1

    for inserted in (1, 0):
        merged_df, report = jobs.merge_clean_users(
            spark, second_path, table_path, "second"
        )
        assert report == {
            "delivered": 4,
            "inserted": inserted,
            "already_present": 3 - inserted,
            "rejected": 1,
        }
        assert_rows_equal(
            merged_df.select("user_name", "delivery"),
            [(None, "first"), ("someone", "second")],
        )


def test_merge_rejects_delivery_with_missing_column(spark, tmp_path):
    jobs.merge_clean_users(
        spark,
        write_table(tmp_path / "first.parquet", [user()]),
        f"{tmp_path}/table",
        "first",
    )
    make_df(spark, [user()]).drop("income").write.parquet(f"{tmp_path}/second")
    with pytest.raises(InputError, match="absent: income"):
        jobs.merge_clean_users(
            spark, f"{tmp_path}/second", f"{tmp_path}/table", "second"
        )


def test_upsert_does_not_overwrite_newer_rows_with_late_arrivals(spark, tmp_path):
    table_path = str(tmp_path / "table")
    jobs.upsert_latest_users(
        spark,
        write_table(tmp_path / "first.parquet", [user(id=n) for n in (1, 2, 3)]),
        table_path,
    )
    incoming_rows = [
        user(id=1, age=99, last_login="2023-12-31"),
        user(id=2, age=5, last_login="2024-01-15T00:00:01"),
        user(id=3),
        user(id=4, age=None, last_login=None),
        user(id=4, age=7, last_login="never"),
        user(id=None),
    ]
    second_path = write_table(tmp_path / "second.parquet", incoming_rows)
    with stopped_before_commit():
        jobs.upsert_latest_users(spark, second_path, table_path)
    assert VersionedTable(spark, table_path).read().count() == 3

    for inserted, updated, unchanged in ((1, 1, 2), (0, 0, 4)):
        current_df, report = jobs.upsert_latest_users(spark, second_path, table_path)
        assert report == {
            "inserted": inserted,
            "updated": updated,
            "unchanged": unchanged,
            "skipped_null_id": 1,
        }
        assert_rows_equal(
            current_df.select("id", "age"), [(1, 30), (2, 5), (3, 30), (4, 7)]
        )


def test_append_deduplicates_orders_without_rewriting_existing_files(
    spark, lookup, tmp_path
):
    target = tmp_path / "orders"
    write_lines(target / "shard=5" / "delivery=stale" / "part-0.json", [order(item())])
    duplicate_row = user(income=NAN, gender=None)
    first_path = write_table(tmp_path / "first.parquet", [duplicate_row, duplicate_row])
    incoming_rows = [
        duplicate_row,
        user(),
        user(),
        user(shard=1, purchase_history=purchase(3, 4)),
    ]
    second_path = write_table(tmp_path / "second.parquet", incoming_rows)
    jobs.append_orders(spark, first_path, lookup, str(target), "first")
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in target.glob("shard=*/**/part-*")
    }
    with stopped_before_commit():
        jobs.append_orders(spark, second_path, lookup, str(target), "second")

    expected = [(0, "first", 1), (0, "second", 1), (1, "second", 2)]
    for delivery_name in ("second", "second", "second again"):
        orders_df = jobs.append_orders(
            spark, second_path, lookup, str(target), delivery_name
        ).table
        assert_rows_equal(orders_df.select("shard", "delivery", "item_count"), expected)
    assert initial_mtimes and initial_mtimes == {
        path: path.stat().st_mtime_ns for path in initial_mtimes
    }


def test_append_is_exactly_once_for_any_delivery_after_interruption(
    spark, lookup, tmp_path, monkeypatch
):
    def append_delivery(delivery_name, *product_ids):
        rows = [
            user(purchase_history=purchase(product_id)) for product_id in product_ids
        ]
        source = write_table(
            tmp_path / f"{delivery_name}{product_ids[0]}.parquet", rows
        )
        orders_df = jobs.append_orders(
            spark, source, lookup, f"{tmp_path}/orders", delivery_name
        ).table
        return sorted(row["items"][0].id for row in orders_df.collect())

    def count_visible_orders():
        return read_order_lines(spark, f"{tmp_path}/orders/shard={{}}").count()

    append_delivery("a", 1)
    with stopped_before_commit():
        append_delivery("b", 2)
    assert count_visible_orders() == 1
    assert append_delivery("c", 2, 3) == append_delivery("b", 2) == [1, 2, 3]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(jobs, "rename", stop_here)
        append_delivery("d", 4)
    with pytest.raises(InputError, match="has not finished"):
        count_visible_orders()
    assert append_delivery("a", 4, 5) == [1, 2, 3, 4, 5] and count_visible_orders() == 5


def test_each_shard_is_counted_once_in_any_order(spark, tmp_path):
    table_path = str(tmp_path / "counts")
    pattern = f"{tmp_path}/orders_{{}}.jsonl"
    write_lines(tmp_path / "orders_0.jsonl", [order(item(FOOD), item(APPAREL)), ""])
    write_lines(tmp_path / "orders_1.jsonl", [order(item(FOOD)), order()])
    with pytest.raises(InputError, match="No rule counts"):
        jobs.add_rule_counts(spark, pattern, table_path)

    archive_df = make_df(spark, [order(item(FOOD))], schemas.ORDER_SCHEMA)
    jobs.start_rule_counts(archive_df, table_path)
    jobs.add_rule_counts(spark, pattern, table_path, [1])
    assert not jobs.start_rule_counts(archive_df, table_path).report["written"]
    with stopped_before_commit():
        jobs.add_rule_counts(spark, pattern, table_path, range(2))

    for counted_now in ([0], []):
        metrics_df, report = jobs.add_rule_counts(spark, pattern, table_path, range(2))
        assert report == {
            "counted_now": counted_now,
            "counted": [0, 1],
            "unreadable_lines": len(counted_now),
        }
        food_rules_df = metrics_df.filter("antecedent = 'Food'").drop(
            "family", "antecedent"
        )
        assert_rows_equal(
            food_rules_df, [("Food", 3, 2, 0.75, 1.0), ("Apparel", 1, 1, 0.25, 1 / 3)]
        )
