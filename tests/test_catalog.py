"""Tests for catalog files, the stored product table and product lookups. Malformed documents are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from cartsift.errors import InputError
from cartsift.operators.catalog import ProductLookup
from cartsift.plans import catalog as jobs
from cartsift.sources.text import read_catalog_releases
from cartsift.sources.versioned import VersionedTable
from tests.support import assert_rows_equal, make_df, stopped_before_commit


@pytest.fixture
def pattern(tmp_path):
    releases = {
        1: [
            {"id": 1, "category": "耳机", "price": 5},
            {"id": 2, "category": "上衣", "price": 1},
        ],
        2: [
            {"id": 1, "category": "耳机", "price": 9},
            {"id": 1, "category": "耳机", "price": 5.0},
            {"id": 2},
        ],
        10: [{"id": 2, "price": 3}],
    }
    for release_no, products in releases.items():
        text = json.dumps({"products": products}, indent=2, ensure_ascii=False)
        (tmp_path / f"catalog v+{release_no}.json").write_text(text, encoding="utf-8")
    (tmp_path / "catalog v+3.json").write_text('{"products": [{"id": 1}')
    return f"{tmp_path}/catalog v+{{}}.json"


def test_flatten_reports_and_skips_unreadable_releases(spark, pattern):
    entries_df, report = jobs.flatten(read_catalog_releases(spark, pattern))
    assert report == {"unreadable_releases": [3]}
    assert_rows_equal(
        entries_df.groupBy("release_no").count(), [(1, 2), (2, 3), (10, 1)]
    )


def test_single_file_is_read_as_one_release(spark, pattern):
    entries_df = jobs.flatten(read_catalog_releases(spark, pattern.format(1))).table
    assert_rows_equal(entries_df, [(1, 0, 1, "耳机", 5.0), (1, 1, 2, "上衣", 1.0)])


def test_upsert_is_atomic_and_skips_applied_releases(spark, pattern, tmp_path):
    table_path = str(tmp_path / "products")
    initial_rows = jobs.upsert(
        read_catalog_releases(spark, pattern, [1]), table_path
    ).table.collect()
    with stopped_before_commit():
        jobs.upsert(read_catalog_releases(spark, pattern), table_path)
    assert_rows_equal(VersionedTable(spark, table_path).read(), initial_rows)

    for applied_now in ([2, 3, 10], []):
        products_df, report = jobs.upsert(
            read_catalog_releases(spark, pattern), table_path
        )
        assert report["applied_now"] == applied_now
        assert_rows_equal(
            products_df, [(1, "耳机", 5.0, 1, 2, 0), (2, None, 3.0, 1, 10, 2)]
        )


def test_upsert_rejects_out_of_order_release(spark, pattern, tmp_path):
    jobs.upsert(
        read_catalog_releases(spark, pattern, [2]),
        table_path := str(tmp_path / "products"),
    )
    with pytest.raises(InputError, match="Release 1 is older"):
        jobs.upsert(read_catalog_releases(spark, pattern), table_path)


@pytest.mark.parametrize("max_bytes", [20_000, 10_000])
def test_lookup_preserves_rows_and_item_order_with_and_without_join_fallback(
    spark, max_bytes
):
    prices = {product_id * 7919: product_id / 8 for product_id in range(-250, 250)}
    lookup = ProductLookup(
        make_df(spark, prices.items(), "id long, price double"), max_bytes
    )
    assert (lookup.is_shipped, lookup.size) == (max_bytes == 20_000, 500)

    id_lists = [
        None,
        [],
        [None],
        [7919, 5, 7919, -7919, 0],
        [7919, 5, 7919, -7919, 0],
        list(prices)[::-1],
    ]
    enriched_df = lookup.attach(
        make_df(spark, [(ids,) for ids in id_lists], "ids array<long>"),
        F.col("ids"),
        "products",
    )
    assert_rows_equal(
        enriched_df.select("ids", "products.price"),
        [(ids, ids and [prices.get(i) for i in ids]) for ids in id_lists],
    )
