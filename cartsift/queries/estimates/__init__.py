"""Approximate queries with known error bounds, for when an exact result is not worth the shuffle."""

from pyspark.sql import DataFrame, SparkSession

from cartsift.operators import purchases, sketches
from cartsift.operators.validity import NUMERIC_MEASURES, with_numeric_measures
from cartsift.sources.dataset import Dataset


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column of the export."""
    return sketches.estimate_column_cardinality(Dataset(spark, data_dir).users())


def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the export's duplicate rate, to decide whether deduplication is worth running."""
    return sketches.estimate_duplicate_rate(Dataset(spark, data_dir).users())


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the numeric user fields, including those nested in JSON columns."""
    return sketches.estimate_percentiles(
        with_numeric_measures(Dataset(spark, data_dir).users_to_parse()),
        NUMERIC_MEASURES,
    )


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that make up at least 0.5% of all items, with count error within 0.1% of all items."""
    return sketches.estimate_top_products(Dataset(spark, data_dir).orders())


def approx_category_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers for each major category, by quarter and overall."""
    dataset = Dataset(spark, data_dir)
    lookup = purchases.build_item_lookup(dataset.releases(), dataset.taxonomy())
    return sketches.estimate_category_buyers(
        purchases.build_orders(dataset.users_to_parse(), lookup, keep=["id"]),
        dataset.labels(),
    )


def sampled_category_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category support matrix on a deterministic 10% sample of orders, for exploring thresholds."""
    dataset = Dataset(spark, data_dir)
    return sketches.sampled_support(dataset.orders(), dataset.labels(), key="order_no")
