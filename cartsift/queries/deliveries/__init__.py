"""Queries that incrementally load a second export or additional order shards into stored results."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsift.operators.purchases import build_item_lookup
from cartsift.plans import archive, rule_store
from cartsift.plans import deliveries as jobs
from cartsift.sources.dataset import Dataset
from cartsift.sources.scratch import new_scratch_path
from cartsift.sources.text import resolve_expected_shards

_FIRST, _NEXT = "user_records", "user_delivery"
_SHARDS_PER_DELIVERY = 6


def merge_user_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next export into the clean user table and return the table with inserted rows flagged."""
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark, "merged-users")
    jobs.merge_clean_users(spark, dataset.path(_FIRST), table_path, _FIRST)
    merged = jobs.merge_clean_users(spark, dataset.path(_NEXT), table_path, _NEXT).table
    return merged.withColumn("inserted", F.col(jobs.DELIVERY_COLUMN) == _NEXT).drop(
        jobs.DELIVERY_COLUMN
    )


def upsert_latest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next export and return the latest row for each account, with its upsert outcome."""
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark, "latest-users")
    jobs.upsert_latest_users(spark, dataset.path(_FIRST), table_path)
    return jobs.upsert_latest_users(spark, dataset.path(_NEXT), table_path).table


def append_delivery_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored orders per shard before and after appending orders from the next export's new rows."""
    dataset = Dataset(spark, data_dir)
    target = new_scratch_path(spark, "appended-orders")
    lookup = build_item_lookup(dataset.releases(), dataset.taxonomy())
    jobs.append_orders(spark, dataset.path(_FIRST), lookup, target, _FIRST)
    orders = jobs.append_orders(spark, dataset.path(_NEXT), lookup, target, _NEXT).table
    shard_counts = orders.groupBy("shard").agg(
        F.count_if(F.col(jobs.DELIVERY_COLUMN) == _FIRST).alias("orders_before"),
        F.count_if(F.col(jobs.DELIVERY_COLUMN) == _NEXT).alias("orders_added"),
        F.count("*").alias("orders_after"),
        F.sum("item_count").alias("items_after"),
    )
    shards = (
        dataset.users()
        .select("shard")
        .union(dataset.delivery().select("shard"))
        .distinct()
    )
    return shards.join(shard_counts, "shard", "left").fillna(0)


def update_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize stored counts from the archive, add the order shards in batches, and return the rule metrics."""
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark, "rule-counts")
    labels = dataset.labels()
    pattern = dataset.restore_order_shards()
    result = jobs.start_rule_counts(dataset.orders(), table_path, labels)
    for shards in batched(
        resolve_expected_shards(spark, pattern), _SHARDS_PER_DELIVERY
    ):
        result = jobs.add_rule_counts(spark, pattern, table_path, shards, labels)
    return result.table


def delivery_to_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rule metrics before and after loading the next export, flagging added and removed rules."""
    dataset = Dataset(spark, data_dir)
    store_path = new_scratch_path(spark, "rule-store")
    lookup = build_item_lookup(dataset.releases(), dataset.taxonomy())
    labels = dataset.labels()
    rule_store.refresh_rules(spark, dataset.path(_FIRST), lookup, store_path, labels)
    return rule_store.refresh_rules(
        spark, dataset.path(_NEXT), lookup, store_path, labels
    ).table


def build_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's dated version history after applying the next export's corrections and additions."""
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark, "account-history")
    jobs.update_account_history(spark, dataset.path(_FIRST), table_path)
    return jobs.update_account_history(spark, dataset.path(_NEXT), table_path).table


def compact_order_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the order shards to the archive, compact it, and return monthly order, item and value totals."""
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark, "order-archive")
    pattern = dataset.restore_order_shards()
    archive.start(dataset.orders(), table_path)
    for shards in batched(
        resolve_expected_shards(spark, pattern), _SHARDS_PER_DELIVERY
    ):
        archive.add_shards(spark, pattern, table_path, shards)
    return archive.compact(spark, table_path).table
