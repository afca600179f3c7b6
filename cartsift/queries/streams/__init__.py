"""Queries that backfill a full table through a streaming job and return the job's output."""

from pyspark.sql import DataFrame, SparkSession

from cartsift.operators.orders import flatten_orders
from cartsift.operators.purchases import build_item_lookup
from cartsift.sources.dataset import Dataset
from cartsift.sources.parquet import read_parquet
from cartsift.sources.scratch import new_scratch_path
from cartsift.sources.text import read_orders
from cartsift.sources.versioned import VersionedTable
from cartsift.streaming import orders, users
from cartsift.streaming.inbox import backfill


def stream_clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export and return the clean, deduplicated user rows, each emitted exactly once."""
    users_df = Dataset(spark, data_dir).users()
    output_path = new_scratch_path(spark, "streamed-users")
    backfill(
        users_df, lambda inbox: users.clean_users(inbox, output_path, users_df.schema)
    )
    return read_parquet(spark, output_path)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export and return running counts of rule violations and indeterminate rows per login month."""
    users_df = Dataset(spark, data_dir).users()
    table_path = new_scratch_path(spark, "quality-monitor")
    backfill(
        users_df,
        lambda inbox: users.monitor_quality(inbox, table_path, users_df.schema),
    )
    return VersionedTable(spark, table_path).read()


def stream_build_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the next export and return the appended enriched orders, flattened to one row per order."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "streamed-orders")
    users_df = dataset.delivery()
    lookup = build_item_lookup(dataset.releases(), dataset.taxonomy())
    output_path = f"{scratch_dir}/orders"
    rejects_path = f"{scratch_dir}/rejects"
    backfill(
        users_df,
        lambda inbox: users.build_orders(
            inbox, lookup, output_path, rejects_path, users_df.schema
        ),
    )
    return flatten_orders(read_orders(spark, output_path))


def stream_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all order lines and return the final category, payment and refund association rules."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "streamed-rules")
    labels = dataset.labels()
    table_path = f"{scratch_dir}/rules"
    rejects_path = f"{scratch_dir}/rejects"
    lines = dataset.order_lines().select("line_text")
    backfill(
        lines,
        lambda inbox: orders.maintain_rules(inbox, table_path, rejects_path, labels),
        file_format="text",
    )
    return VersionedTable(spark, table_path).read()


def stream_quarterly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders and count items and high-value items per quarter and category, including late-arriving orders."""
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark, "streamed-quarters")
    labels = dataset.labels()
    backfill(
        dataset.orders(),
        lambda inbox: orders.maintain_quarterly_counts(inbox, table_path, labels),
    )
    return VersionedTable(spark, table_path).read()


def stream_refund_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders and return seven-day sliding-window refund rates per payment method, including late-arriving orders."""
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark, "streamed-refunds")
    labels = dataset.labels()
    backfill(
        dataset.orders(),
        lambda inbox: orders.maintain_refund_windows(inbox, table_path, labels),
    )
    return VersionedTable(spark, table_path).read()
