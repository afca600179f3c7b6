"""Queries that build orders from purchases and report why rows and items are dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsift.functions.expressions import comma_list
from cartsift.operators import purchases
from cartsift.operators.catalog import ProductLookup, current_products
from cartsift.operators.orders import flatten_orders, purchase_day
from cartsift.plans import orders as jobs
from cartsift.sources.dataset import Dataset
from cartsift.sources.scratch import new_scratch_path

# The shop exports its orders in sixteen files.
_ORDER_SHARDS = range(16)


def parse_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed purchase documents into typed columns, before any catalog lookup."""
    parsed = purchases.parse_purchases(Dataset(spark, data_dir).users_to_parse())
    return parsed.filter(F.col("item_ids").isNotNull()).select(
        "id",
        "avg_price",
        F.size("item_ids").cast("long").alias("listed_items"),
        comma_list(F.col("item_ids")).alias("item_ids"),
        *purchases.ORDER_STRING_FIELDS,
        purchase_day().alias("purchase_day"),
    )


def rejected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed purchase documents and return them with the rejection reason."""
    source = Dataset(spark, data_dir).path("user_records")
    rejected = jobs.quarantine_purchases(
        spark, source, new_scratch_path(spark, "rejected-purchases")
    ).table
    return rejected.select("id", "shard", "purchase_history", "reason")


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchased product IDs missing from the catalog, with the items and orders dropped for each."""
    dataset = Dataset(spark, data_dir)
    return purchases.summarize_unmatched_products(
        dataset.users_to_parse(), _product_id_lookup(dataset)
    )


def order_build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcomes of all user rows and items when building orders."""
    dataset = Dataset(spark, data_dir)
    return purchases.summarize_purchase_outcomes(
        dataset.users_to_parse(), _product_id_lookup(dataset)
    )


def build_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export's catalog-enriched orders to JSON Lines and return one flattened row per order."""
    dataset = Dataset(spark, data_dir)
    lookup = purchases.build_item_lookup(dataset.releases(), dataset.taxonomy())
    return flatten_orders(
        jobs.build(
            spark,
            dataset.path("user_records"),
            lookup,
            new_scratch_path(spark, "orders"),
        ).table
    )


def build_orders_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sharded build for one step, resume it, and return the order totals per shard."""
    dataset = Dataset(spark, data_dir)
    lookup = purchases.build_item_lookup(dataset.releases(), dataset.taxonomy())
    source = dataset.path("user_records")
    target = new_scratch_path(spark, "sharded-orders")
    jobs.build_by_shard(spark, source, lookup, target, max_steps=1)
    return jobs.build_by_shard(spark, source, lookup, target).table


def trace_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export row became an order or, if not, which stage dropped it and why."""
    dataset = Dataset(spark, data_dir)
    lookup = purchases.build_item_lookup(dataset.releases(), dataset.taxonomy())
    return jobs.trace(
        spark,
        dataset.path("user_records"),
        lookup,
        new_scratch_path(spark, "traced-orders"),
    ).table


def validate_order_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that would fail strict mining and return them along with any missing order shards."""
    dataset = Dataset(spark, data_dir)
    target = new_scratch_path(spark, "faulty-lines")
    return jobs.validate_shards(
        spark, dataset.restore_order_shards(), target, _ORDER_SHARDS, dataset.labels()
    ).table


def load_order_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shards into one typed table and return per-shard line, order and item counts, value and date range."""
    pattern = Dataset(spark, data_dir).restore_order_shards()
    return jobs.load_shards(
        spark, pattern, new_scratch_path(spark, "order-table")
    ).table


def reenrich_stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-enrich the order archive with the current catalog and return the outcome for each order."""
    dataset = Dataset(spark, data_dir)
    lookup = purchases.build_item_lookup(dataset.releases(), dataset.taxonomy())
    changes = jobs.refresh(
        spark,
        dataset.path("stored_orders"),
        lookup,
        new_scratch_path(spark, "refreshed-orders"),
    ).table
    return changes.select(
        "order_no",
        "kept_items",
        "dropped_items",
        "changed_items",
        "total_price",
        "outcome",
    )


def _product_id_lookup(dataset: Dataset) -> ProductLookup:
    return ProductLookup(current_products(dataset.releases()).select("id"))
