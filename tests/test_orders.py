"""Test building, loading and refreshing orders. The malformed documents and lines are synthetic."""

import json
import shutil

import pytest

from cartsift import schemas
from cartsift.errors import InputError
from cartsift.operators import purchases, tracing
from cartsift.operators.orders import parse_order_lines
from cartsift.plans import orders as jobs
from cartsift.queries.index import all_queries
from cartsift.sources.dataset import Dataset
from cartsift.sources.text import read_order_lines, read_orders, write_orders
from tests.support import (
    APPAREL,
    CASH,
    ELECTRONICS,
    assert_rows_equal,
    make_df,
    item,
    with_order_numbers,
    order,
    physical_plan,
    purchase,
    stop_here,
    user,
    write_lines,
    write_table,
    read_output_lines,
)


def test_malformed_purchases_get_first_matching_rejection_reason(spark):
    invalid_json = ["", "{'items': []}", '{"items": [],}', '{"items": []}]']
    valid_json = '{"avg_price":5,"items":[{"id":1}]}'
    invalid_json += [
        valid_json + suffix
        for suffix in ('],"complete":true} junk', '],"x":[1', ",{}]}")
    ]
    invalid_json.append('1],"documents":[' + valid_json)
    documents_by_reason = {
        "null_document": [None],
        "not_an_object": ["null", "7", '"{}"', '[{"items": []}]', *invalid_json],
        "no_items": [
            "{}",
            '{"ITEMS": []}',
            '{"items": null}',
            '{"items": ""}',
            '{"items": {"id": 1}}',
        ],
        "item_without_id": [
            json.dumps({"items": [{"id": 1}, element]})
            for element in ({"ID": 2}, 1, None, [])
        ],
    }
    valid_cases = {
        '{"items": []}': [],
        '{"items": [{"id": null}, {"id": "2"}, {"id": 2.0}, {"id": [1]}, {"id": 3}]}': [
            None,
            None,
            None,
            None,
            3,
        ],
        '{"items": [{"id": 1, "id": 2}, {"id": 99999999999999999999}]}': [2, None],
    }
    expected = [
        (text, reason)
        for reason, texts in documents_by_reason.items()
        for text in texts
    ]
    users = make_df(
        spark, [user(purchase_history=text) for text in [*dict(expected), *valid_cases]]
    )
    assert_rows_equal(
        purchases.rejected_purchases(users).select("purchase_history", "reason"),
        expected,
    )
    assert_rows_equal(
        purchases.parse_purchases(users)
        .select("purchase_history", "item_ids")
        .dropna(),
        valid_cases.items(),
    )


def test_build_reads_directories_recursively_and_writes_plain_json_lines(
    spark, lookup, tmp_path
):
    write_table(
        tmp_path / "in" / "a.parquet",
        [user(purchase_history='{"items": [{"id": 3}, {"id": 99}, {"id": 1}]}')],
    )
    users_without_orders = [user(purchase_history=text) for text in ("{", purchase(99))]
    write_table(tmp_path / "in" / "x" / "y" / "b.parquet", users_without_orders)
    (tmp_path / "in" / "x" / "notes.txt").write_text("not Parquet")
    write_lines(tmp_path / "out" / "part-earlier.json", [order(item())])

    report = jobs.build(
        spark, str(tmp_path / "in"), lookup, str(tmp_path / "out")
    ).report
    skipped = dict.fromkeys(purchases.SKIP_REASONS, 0) | {
        "not_an_object": 1,
        "unmatched": 1,
    }
    assert report == {
        "products": 5,
        "user_rows": 3,
        "orders": 1,
        "skipped_purchases": skipped,
    }
    assert read_output_lines(tmp_path / "out") == [
        '{"items":[{"category":"上衣","price":200.0,"major_category":"服装用品","id":3},'
        '{"category":"智能手机","price":6000.0,"major_category":"电子产品","id":1}],'
        '"payment_method":null,"payment_status":null,"purchase_date":null,"item_count":2}'
    ]


def test_orders_round_trip_through_write_and_append(spark, tmp_path):
    rows = [
        order(item(category='a "b"\n\\'), None, item(None, None, 2**62 + 1, None)),
        order(payment_method=None),
    ]
    orders = make_df(spark, rows, schemas.ORDER_SCHEMA)
    write_orders(orders, str(tmp_path))
    write_orders(orders, str(tmp_path), "append")
    assert_rows_equal(read_orders(spark, str(tmp_path)), orders.union(orders))


def test_build_by_shard_resumes_after_interruption(
    spark, lookup, tmp_path, monkeypatch
):
    documents = [
        (0, purchase(3, 4)),
        (0, purchase(3, 4)),
        (1, None),
        (2, purchase(5)),
        (3, purchase(1)),
    ]
    source = write_table(
        tmp_path / "users.parquet",
        [user(shard=n, purchase_history=text) for n, text in documents],
    )
    target = tmp_path / "orders"

    def run(**options):
        return jobs.build_by_shard(
            spark, source, lookup, str(target), shards_per_step=2, **options
        )

    assert run(max_steps=1).report["remaining_shards"] == [2, 3]
    with pytest.raises(InputError, match="has not finished"):
        read_order_lines(spark, f"{target}/shard={{}}")
    completed_files = set((target / "shard=0").iterdir())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(jobs, "write_marker", stop_here)
        run()
    (target / "shard=2" / "part-cut-off.json").write_text('{"items": [{"id"')
    assert_rows_equal(run(max_steps=0).table, [(0, 2, 2, 4, 420.0), (1, 1, 0, 0, 0.0)])

    for expected_shards in ([2, 3], []):
        shard_stats, report = run()
        assert report["built_shards"] == expected_shards
        assert_rows_equal(
            shard_stats,
            [
                (0, 2, 2, 4, 420.0),
                (1, 1, 0, 0, 0.0),
                (2, 1, 1, 1, 80.0),
                (3, 1, 1, 1, 6000.0),
            ],
        )
    assert set((target / "shard=0").iterdir()) == completed_files


def test_each_step_reads_only_its_own_shard_partitions(
    spark, lookup, tmp_path, monkeypatch
):
    source = write_table(
        tmp_path / "users.parquet", [user(shard=shard) for shard in range(3)]
    )
    plans = []
    monkeypatch.setattr(
        jobs, "spread", lambda df: plans.append(physical_plan(df)) or df
    )
    shard_stats = jobs.build_by_shard(
        spark, source, lookup, f"{tmp_path}/orders", shards_per_step=1
    ).table
    assert_rows_equal(shard_stats, [(shard, 1, 1, 1, 6000.0) for shard in range(3)])
    assert len(plans) == 3 and all(
        "PartitionFilters" in plan and "users.parquet" not in plan for plan in plans
    )
    assert not shard_stats.inputFiles()


def test_type_mismatch_nulls_only_the_affected_value(spark):
    item_with_quotes = item(category='"category": 5')
    cases = [
        (
            order(item(category=5), item_with_quotes, payment_status=[]),
            order(item(category=None), item_with_quotes, payment_status=None),
        ),
        (
            order(item(price="1", id=2.5), item(price=3)),
            order(item(price=None, id=None), item(price=3.0)),
        ),
        (order(item(price={"id": 9}, id=2**63)), order(item(price=None, id=None))),
        (order(item(), item_count="3"), order(item(), item_count=None)),
        (
            order(7, json.dumps(item()), [item()], None, item()),
            order(None, None, None, None, item()),
        ),
    ]
    lines = make_df(
        spark, [(json.dumps(raw, indent=1),) for raw, _ in cases], "line_text string"
    )
    parsed = parse_order_lines(lines).drop("line_text").collect()
    assert [row.asDict(True) for row in parsed] == [expected for _, expected in cases]


def test_parser_decodes_escaped_keys_and_keeps_last_duplicate_key(spark):
    cases = {
        r'{"items": [{"price": 1}], "payment\u005Fmethod": 5}': ([1.0], None),
        r'{"items": [{"\u0070rice": 2}], "\u0070ayment\u005fmethod": "5"}': (
            [2.0],
            "5",
        ),
        '{"items": 5, "items": [{"price": "x", "price": 3}], "payment_method": 5, "payment_method": "a"}': (
            [3.0],
            "a",
        ),
        '{"items": [{"price": 4, "price": "x"}], "payment_method": "a", "payment_method": 5}': (
            [None],
            None,
        ),
        '{"items": [], "items": "[]"}': (None, None),
    }
    parsed = parse_order_lines(
        make_df(spark, [(text,) for text in cases], "line_text string")
    )
    assert_rows_equal(
        parsed.select("line_text", "items.price", "payment_method"),
        [(text, *expected) for text, expected in cases.items()],
    )


@pytest.fixture
def shard_pattern(tmp_path):
    write_lines(
        tmp_path / "shards" / "orders_0.jsonl", [order(item()), order(item()), ""]
    )
    write_lines(tmp_path / "shards" / "orders_1.jsonl", ['{"items": ['])
    return f"{tmp_path}/shards/orders_{{}}.jsonl"


def test_load_keeps_duplicates_and_quarantines_malformed_lines(
    spark, shard_pattern, tmp_path
):
    report = jobs.load_shards(
        spark, shard_pattern, str(tmp_path / "table"), range(2)
    ).report
    assert_rows_equal(
        spark.read.parquet(report["orders"]).select("shard", "payment_method"),
        [(0, CASH), (0, CASH)],
    )
    assert_rows_equal(
        spark.read.parquet(report["unreadable"]).select("shard", "line_text"),
        [(0, ""), (1, '{"items": [')],
    )


def test_load_fails_on_missing_shards_and_on_malformed_lines_in_strict_mode(
    spark, shard_pattern, tmp_path
):
    with pytest.raises(InputError, match="Missing order shards .*: 2, 3"):
        jobs.load_shards(spark, shard_pattern, str(tmp_path / "table"), range(4))
    report = jobs.load_shards(spark, shard_pattern, str(tmp_path / "table"), [0]).report
    with pytest.raises(InputError, match="Unreadable line in order shard 1"):
        jobs.load_shards(
            spark, shard_pattern, str(tmp_path / "table"), [1], strict=True
        )
    assert spark.read.parquet(report["orders"]).count() == 2


def test_validation_reports_first_failure_reason_per_invalid_line(spark, tmp_path):
    def drop_status(fields):
        return {
            name: value for name, value in fields.items() if name != "payment_status"
        }

    valid = [
        *(order(item(), payment_status=status) for status in (None, 5)),
        drop_status(order(purchase_date="")),
    ]
    invalid = {
        "not_an_object": [],
        "no_items": {"items": "[]"},
        "category": order(item(), None, payment_method=None),
        "payment": order(item(price=None), payment_method=5),
        "price": order(item(price="1"), purchase_date=None),
        "date": drop_status(order(item(), purchase_date="2023-2-30")),
        "status": drop_status(order(item())),
    }
    write_lines(tmp_path / "shard_7", map(json.dumps, [*valid, *invalid.values()]))
    report = jobs.validate_shards(
        spark, f"{tmp_path}/shard_{{}}", f"{tmp_path}/bad", [0]
    ).report
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/bad"),
        [(7, json.dumps(line), reason) for reason, line in invalid.items()],
    )
    assert_rows_equal(
        map(dict.values, report["findings"]),
        [(0, "missing_shard", 1), *((7, reason, 1) for reason in invalid)],
    )


def test_trace_accounts_for_every_row_and_reader_detects_missing_shard(
    spark, lookup, tmp_path, monkeypatch
):
    monkeypatch.setattr(tracing, "_COPIES_PER_TASK", 3)
    source = write_table(
        tmp_path / "users.parquet", [*[user()] * 8, user(shard=1, age=-1)]
    )
    target = tmp_path / "out"
    pattern = f"{tmp_path}/out/orders/shard={{}}"
    write_lines(target / "orders" / "shard=5" / "part-earlier.json", [order(item())])
    outcomes = jobs.trace(spark, source, lookup, str(target)).report["outcomes"]
    assert_rows_equal(
        map(dict.values, outcomes),
        [("order", None, 1), ("duplicate", "copy", 7), ("outlier", "age", 1)],
    )
    assert (
        len(read_output_lines(target / "orders"))
        == read_order_lines(spark, pattern).count()
        == 1
    )

    (target / "orders" / "shard=1").rmdir()
    with pytest.raises(InputError, match="Missing order shards .*: 1"):
        read_order_lines(spark, pattern)


@pytest.mark.parametrize(
    "name", ["load_order_shards", "mine_orders", "update_rule_counts"]
)
def test_queries_fail_when_a_written_shard_is_missing(
    spark, awkward, monkeypatch, name
):
    pattern = Dataset(spark, awkward).restore_order_shards()
    shutil.rmtree(pattern.format(1))
    monkeypatch.setattr(Dataset, "restore_order_shards", lambda self: pattern)
    with pytest.raises(InputError, match="Missing order shards .*: 1"):
        all_queries()[name](spark, awkward)


def test_refresh_rewrites_the_archive_and_is_idempotent(spark, lookup, tmp_path):
    shirt = item(APPAREL, 200.0, 3, "上衣")
    phone = item(ELECTRONICS, 6000.0, 1, "智能手机")
    stored = with_order_numbers(
        [
            order(shirt, item(id=99), item(id=1), shirt),
            order(shirt),
            order(item(id=None)),
        ]
    )
    source = write_table(
        tmp_path / "archive.parquet", stored, schemas.STORED_ORDER_SCHEMA
    )
    first_path, second_path = (str(tmp_path / name) for name in ("once", "twice"))

    assert jobs.refresh(spark, source, lookup, first_path).report["orders"] == {
        "unchanged": 1,
        "updated": 1,
        "deleted": 1,
    }
    written = [
        row.asDict(True)
        for row in spark.read.parquet(first_path).orderBy("order_no").collect()
    ]
    assert written == with_order_numbers([order(shirt, phone, shirt), order(shirt)])
    assert jobs.refresh(spark, first_path, lookup, second_path).report["orders"] == {
        "unchanged": 2,
        "updated": 0,
        "deleted": 0,
    }
