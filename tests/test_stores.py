"""Tests for the rule store, account history and monthly archive: reports, idempotency and crash recovery."""

from datetime import date
from pathlib import Path

import pytest

from cartsift import schemas
from cartsift.errors import InputError
from cartsift.operators import history
from cartsift.operators.associations import count_cells
from cartsift.plans import archive
from cartsift.plans.deliveries import update_account_history
from cartsift.plans.rule_store import RuleStore, refresh_rules
from cartsift.sources.versioned import VersionedTable
from cartsift.vocabulary import DEFAULT_LABELS
from tests.support import (
    NAN,
    assert_rows_equal,
    make_df,
    item,
    with_order_numbers,
    order,
    purchase,
    stopped_before_commit,
    user,
    write_lines,
    write_table,
    read_output_lines,
)


def get_file_mtimes(directory: Path) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_refresh_rules_is_atomic_and_idempotent(spark, lookup, tmp_path):
    path = str(tmp_path / "store")
    shirt_buyers = [
        user(id=user_id, purchase_history=purchase(3)) for user_id in (2, 3)
    ]
    delivery_rows = [
        user(),
        *shirt_buyers,
        shirt_buyers[0],
        user(age=-1),
        user(id=4, purchase_history=purchase(99)),
    ]
    second_path = write_table(tmp_path / "second.parquet", delivery_rows)

    def assert_store_state(
        user_count: int, order_count: int, payment_rule: str
    ) -> None:
        store = RuleStore(spark, path)
        assert (store.users().count(), store.orders().count()) == (
            user_count,
            order_count,
        )
        assert_rows_equal(store.counts(), count_cells(store.orders(), DEFAULT_LABELS))
        header, rule = read_output_lines(f"{store.rules_folder}/payment_rules")
        assert header == "Payment,Category,Support,Confidence" and rule.startswith(
            payment_rule
        )

    refresh_rules(
        spark, write_table(tmp_path / "first.parquet", [user()]), lookup, path
    )
    with stopped_before_commit():
        refresh_rules(spark, second_path, lookup, path)
    assert_store_state(1, 1, "Cash,Electronics")

    changes_df, report = refresh_rules(spark, second_path, lookup, path)
    assert [
        report[name]
        for name in ("delivered", "inserted", "already_present", "rejected")
    ] == [6, 3, 2, 1]
    assert {reason: n for reason, n in report["skipped_purchases"].items() if n} == {
        "unmatched": 1
    }
    payments_df = changes_df.filter("family = 'payment'").select(
        "category", "n_before", "n_after", "rule_change"
    )
    assert_rows_equal(
        payments_df, [("Electronics", 1, 1, "lapsed"), ("Apparel", 0, 2, "new")]
    )
    assert_store_state(4, 3, "Cash,Apparel")

    mtimes = get_file_mtimes(tmp_path / "store")
    refresh_rules(
        spark, write_table(tmp_path / "piece.parquet", shirt_buyers), lookup, path
    )
    make_df(spark, [user()]).drop("age").write.parquet(f"{tmp_path}/narrow")
    with pytest.raises(InputError, match="absent: age"):
        refresh_rules(spark, f"{tmp_path}/narrow", lookup, path)
    assert get_file_mtimes(tmp_path / "store") == mtimes


def test_late_snapshot_splits_historical_version(spark, tmp_path):
    table_path = str(tmp_path / "history")
    dates = [date(2024, month, 1) for month in (1, 2, 3)]
    rows = [
        user(last_login=str(dates[0])),
        user(last_login=str(dates[2])),
        user(id=2, last_login=str(dates[0])),
    ]
    late_path = write_table(
        tmp_path / "late.parquet",
        [user(last_login=str(dates[1]), age=age) for age in (29, 31, 999)],
    )
    before = update_account_history(
        spark, write_table(tmp_path / "first.parquet", rows), table_path
    ).table.collect()
    with stopped_before_commit():
        update_account_history(spark, late_path, table_path)
    assert_rows_equal(
        history.versions(VersionedTable(spark, table_path).read()), before
    )

    expected = [
        (1, 1, 30, *dates[:2]),
        (1, 2, 31, *dates[1:]),
        (1, 3, 30, dates[2], None),
        (2, 1, 30, dates[0], None),
    ]
    for _ in range(2):
        versions_df, report = update_account_history(spark, late_path, table_path)
        assert report == {"accounts": 2, "versions": 4}
        assert_rows_equal(
            versions_df.select("id", "version_no", "age", "valid_from", "valid_to"),
            expected,
        )


def test_archive_ingests_each_shard_once_and_compaction_preserves_rows(spark, tmp_path):
    path = tmp_path / "archive"
    pattern = f"{tmp_path}/orders_{{}}.jsonl"
    jan_order = order(item(id=2), None, item(price=NAN))
    may_order = order(item(), purchase_date="2023-5-1")
    # The truncated line is synthetic test data.
    write_lines(tmp_path / "orders_0.jsonl", [order(item()), '{"items": ['])
    write_lines(tmp_path / "orders_1.jsonl", [order(), order(purchase_date="soon")])
    with pytest.raises(InputError, match="No order archive"):
        archive.add_shards(spark, pattern, str(path), [0])
    archive.start(
        make_df(
            spark,
            with_order_numbers([jan_order, may_order]),
            schemas.STORED_ORDER_SCHEMA,
        ),
        str(path),
    )
    mtimes = get_file_mtimes(path)
    may_dirs = archive.OrderArchive(spark, str(path)).folders["2023-05"]

    archive.add_shards(spark, pattern, str(path), [1])
    with stopped_before_commit():
        archive.add_shards(spark, pattern, str(path), [0])
    for added_shards in ([0], []):
        report = archive.add_shards(spark, pattern, str(path), [0, 1]).report
        assert report == {
            "added_shards": added_shards,
            "unreadable_lines": len(added_shards),
        }
    with stopped_before_commit():
        archive.compact(spark, str(path))
    before = archive.OrderArchive(spark, str(path)).read().toJSON().collect()

    for merged_count in (3, 0):
        monthly_df, report = archive.compact(spark, str(path))
        assert report == {"merged_folders": merged_count}
        assert_rows_equal(
            monthly_df,
            [
                ("2023-05", 1, 0, 1, 1.0),
                ("2024-01", 3, 2, 4, 2.0),
                ("undated", 1, 1, 0, 0.0),
            ],
        )
    table = archive.OrderArchive(spark, str(path))
    assert sorted(table.read().toJSON().collect()) == sorted(before)
    assert (
        len(table.read(["2024-01"]).inputFiles()) == 1
        and table.folders["2023-05"] == may_dirs
    )
    assert mtimes.items() <= get_file_mtimes(path).items()
    assert_rows_equal(table.unreadable_lines(), [(0, '{"items": [')])
