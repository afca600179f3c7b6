"""Item-level queries and summary reports on sales, buyers and refunds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsift.operators import orders, purchases, summaries
from cartsift.operators.catalog import ProductLookup, current_products
from cartsift.sources.dataset import Dataset

_ITEM_COLUMNS = ("order_no", "position", "product_id", "price", "category")


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per archived order item, with labels and dates, as the base table for item-level analysis."""
    dataset = Dataset(spark, data_dir)
    return orders.explode_order_items(
        dataset.orders(), dataset.labels(), keep=["order_no"]
    ).drop("refund_status")


def high_value_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items priced above 5,000, with their category and payment method."""
    return (
        order_items(spark, data_dir)
        .filter(orders.is_high_value(F.col("price")))
        .select(*_ITEM_COLUMNS, "payment")
    )


def refunded_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items from fully or partially refunded orders, with their refund status."""
    dataset = Dataset(spark, data_dir)
    labels = dataset.labels()
    refunded_df = dataset.orders().filter(F.col("payment_status").isin(*labels.refund))
    return orders.explode_order_items(refunded_df, labels, keep=["order_no"]).select(
        *_ITEM_COLUMNS, "refund_status"
    )


def basket_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and mean basket size for each distinct set of major categories."""
    dataset = Dataset(spark, data_dir)
    return summaries.basket_compositions(dataset.orders(), dataset.labels())


def quarterly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth per quarter and category, to separate growth from seasonality."""
    dataset = Dataset(spark, data_dir)
    return summaries.quarterly_growth(dataset.orders(), dataset.labels())


def refund_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order refund rate per major category, which the refund association rules do not show."""
    dataset = Dataset(spark, data_dir)
    return summaries.refund_rates(dataset.orders(), dataset.labels())


def purchase_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a drill-down cube of item count and value by payment method, refund status, quarter and category."""
    dataset = Dataset(spark, data_dir)
    return summaries.build_sales_cube(dataset.orders(), dataset.labels())


def buyer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise recency, frequency, monetary value, refunds and top category for each account in the export."""
    dataset = Dataset(spark, data_dir)
    lookup = purchases.build_item_lookup(dataset.releases(), dataset.taxonomy())
    return summaries.buyer_summary(
        purchases.build_orders(dataset.users_to_parse(), lookup, keep=["id"]),
        dataset.labels(),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into cohorts by first order month and compute the share that purchases in each later month."""
    dataset = Dataset(spark, data_dir)
    lookup = ProductLookup(current_products(dataset.releases()).select("id"))
    return summaries.cohort_retention(
        purchases.build_orders(dataset.users_to_parse(), lookup, keep=["id"])
    )
