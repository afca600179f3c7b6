"""Association queries relating categories to each other, payment methods, refunds and seasons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsift.operators import associations, cohorts, significance
from cartsift.operators.associations import (
    CATEGORY,
    HIGH_VALUE,
    PAYMENT,
    QUARTER,
    REFUND,
    RULE_FAMILIES,
)
from cartsift.operators.purchases import build_item_lookup
from cartsift.plans import mining as jobs
from cartsift.sources.dataset import Dataset
from cartsift.sources.scratch import new_scratch_path
from cartsift.vocabulary import DEFAULT_LABELS


def users_to_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export, build orders, and mine category, payment and refund rules."""
    dataset = Dataset(spark, data_dir)
    lookup = build_item_lookup(dataset.releases(), dataset.taxonomy())
    target = new_scratch_path(spark, "users-to-rules")
    return jobs.users_to_rules(
        spark, dataset.path("user_records"), lookup, target, dataset.labels()
    ).table


def mine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the order shards and return all category, payment, refund, quarter and high-value counts."""
    dataset = Dataset(spark, data_dir)
    return jobs.mine(
        spark,
        dataset.restore_order_shards(),
        new_scratch_path(spark, "mining"),
        labels=dataset.labels(),
    ).table


def category_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and share of orders containing each major category."""
    metrics = associations.cell_metrics(
        _count_family_cells(Dataset(spark, data_dir), CATEGORY)
    )
    return metrics.filter(F.col("antecedent") == F.col("category")).select(
        "category", "n", "support"
    )


def category_pair_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurrence count, support and confidence for every ordered pair of major categories."""
    metrics = _dense_metrics(Dataset(spark, data_dir), [CATEGORY])
    return metrics.select(
        "antecedent",
        F.col("category").alias("consequent"),
        "n",
        "support",
        "confidence",
    )


def category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules between major categories, also writing them to CSV."""
    return _rules(Dataset(spark, data_dir), CATEGORY).withColumnRenamed(
        "category", "consequent"
    )


def electronics_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association metrics between Electronics and every other major category, without thresholds."""
    return associations.anchor_associations(
        _dense_metrics(Dataset(spark, data_dir), [CATEGORY]), "Electronics"
    )


def payment_category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item count, support and confidence for every payment method and major category."""
    return _item_metrics(Dataset(spark, data_dir), PAYMENT, "payment", "payment_items")


def payment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules from payment method to category, also writing them to CSV."""
    return _rules(Dataset(spark, data_dir), PAYMENT).withColumnRenamed(
        "antecedent", "payment"
    )


def high_value_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items priced above 5,000 by payment method."""
    return associations.high_value_payments(
        _count_family_cells(Dataset(spark, data_dir), HIGH_VALUE)
    )


def preferred_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common payment method for items priced above 5,000."""
    return associations.preferred_payment(
        _count_family_cells(Dataset(spark, data_dir), HIGH_VALUE)
    )


def refund_category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the major category distribution within each refund status: item count, support and confidence."""
    return _item_metrics(
        Dataset(spark, data_dir), REFUND, "refund_status", "status_items"
    )


def refund_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules from refund status (full or partial) to category, also writing them to CSV."""
    return _rules(Dataset(spark, data_dir), REFUND).withColumnRenamed(
        "antecedent", "refund_status"
    )


def quarterly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items by major category and quarter, pooling all years to show seasonality."""
    return associations.quarterly_counts(
        _dense_metrics(Dataset(spark, data_dir), [QUARTER])
    )


def metric_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return support and confidence for the three rule families in wide format for heatmaps."""
    metrics = _dense_metrics(Dataset(spark, data_dir), RULE_FAMILIES)
    return associations.metric_matrices(metrics, DEFAULT_LABELS.categories)


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rules per family over a threshold grid, to help choose thresholds that yield rules."""
    dataset = Dataset(spark, data_dir)
    counts = associations.count_cells(dataset.orders(), dataset.labels())
    return associations.threshold_sweep(
        counts, (0.001, 0.005, 0.01, 0.02, 0.05), (0.2, 0.3, 0.4, 0.5, 0.6, 0.7)
    )


def association_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify statistically significant category, payment and refund associations, positive or negative."""
    dataset = Dataset(spark, data_dir)
    return significance.significant_associations(dataset.orders(), dataset.labels())


def top_categories_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment and refund percentages for the top three categories, also writing them to CSV."""
    dataset = Dataset(spark, data_dir)
    return jobs.publish_leading_categories(
        dataset.orders(), new_scratch_path(spark, "top-categories"), dataset.labels()
    ).table


def demographic_category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine category rules for each gender and ten-year age group in the export."""
    dataset = Dataset(spark, data_dir)
    lookup = build_item_lookup(dataset.releases(), dataset.taxonomy())
    return cohorts.demographic_rules(dataset.users_to_parse(), lookup, dataset.labels())


def cleaning_effect_on_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category associations in the export before and after cleaning."""
    dataset = Dataset(spark, data_dir)
    lookup = build_item_lookup(dataset.releases(), dataset.taxonomy())
    return cohorts.cleaning_effect(dataset.users_to_parse(), lookup, dataset.labels())


def _count_family_cells(dataset: Dataset, family: str) -> DataFrame:
    return associations.count_cells(dataset.orders(), dataset.labels(), [family])


def _dense_metrics(dataset: Dataset, families: Sequence[str]) -> DataFrame:
    labels = dataset.labels()
    counts = associations.count_cells(dataset.orders(), labels, families)
    return associations.cell_metrics(
        associations.fill_missing_cells(counts, labels, families)
    )


def _item_metrics(
    dataset: Dataset, family: str, antecedent_col: str, item_count_col: str
) -> DataFrame:
    metrics = _dense_metrics(dataset, [family]).withColumnsRenamed(
        {"antecedent": antecedent_col, "antecedent_n": item_count_col}
    )
    return metrics.select(
        antecedent_col, "category", "n", item_count_col, "support", "confidence"
    )


def _rules(dataset: Dataset, family: str) -> DataFrame:
    thresholds = {family: associations.DEFAULT_THRESHOLDS[family]}
    rules = jobs.publish_rules(
        dataset.orders(),
        new_scratch_path(dataset.spark, "rules"),
        dataset.labels(),
        thresholds,
    ).table
    return associations.with_position(rules).drop("family", "n")
