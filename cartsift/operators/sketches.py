"""Estimates from mergeable sketches. Each needs one scan, and its shuffle size does not grow with the row count."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsift.functions.dates import quarter_name
from cartsift.functions.expressions import column
from cartsift.functions.frames import aggregate_measures
from cartsift.functions.hashing import row_hash
from cartsift.functions.numbers import nan_to_null, safe_divide, total
from cartsift.operators.associations import (
    ALL,
    CATEGORY,
    cell_metrics,
    count_cells,
    fill_missing_cells,
)
from cartsift.operators.orders import basket, purchase_day
from cartsift.vocabulary import Labels

PERCENT_LEVELS = (1, 5, 25, 50, 75, 95, 99)
# Sketches are merged in two stages, so that no single task reads the sketches of every partition.
TASKS_PER_MERGE = 512
# Spark does not expose a quantile summary's state, so the second stage receives this many evenly spaced quantiles.
QUANTILE_POINTS = 1_000


def estimate_column_cardinality(df: DataFrame, precision: int = 14) -> DataFrame:
    """Count the non-null values of each column and estimate its distinct count.

    The standard error of HyperLogLog is ``1.04 / sqrt(2 ** precision)``: 0.8% by default.
    """
    values = {name: column(name) for name in df.columns}
    # Hash first so the sketch accepts any type and counts empty strings, which it would otherwise skip.
    hashes = df.select(
        *(
            F.when(value.isNotNull(), F.xxhash64(value)).alias(name)
            for name, value in values.items()
        )
    )
    sketches = {
        name: {"n": F.count(value), "sketch": F.hll_sketch_agg(value, precision)}
        for name, value in values.items()
    }
    partials = aggregate_measures(
        _with_merge_group(hashes), "column_name", sketches, by=["_merge_group"]
    )

    def merge_sketches(is_column: Column) -> dict[str, Column]:
        estimate = F.hll_sketch_estimate(
            F.hll_union_agg(F.when(is_column, F.col("sketch")), True)
        )
        return {
            "value_count": total(F.when(is_column, F.col("n"))),
            "distinct_estimate": estimate,
        }

    return aggregate_measures(
        partials,
        "column_name",
        {name: merge_sketches(F.col("column_name") == name) for name in values},
    )


def estimate_duplicate_rate(df: DataFrame, precision: int = 18) -> DataFrame:
    """Estimate the distinct row count and the duplicate ratio, with a standard error of 0.2% by default."""
    sketch = F.hll_sketch_agg(
        row_hash([column(name) for name in df.columns]), precision
    )
    partials = (
        _with_merge_group(df)
        .groupBy("_merge_group")
        .agg(F.count("*").alias("n"), sketch.alias("sketch"))
    )
    row_count = total("n")
    distinct_count = F.least(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)), row_count
    )
    return partials.agg(
        row_count.alias("row_count"),
        distinct_count.alias("distinct_estimate"),
        safe_divide(row_count - distinct_count, row_count).alias("duplicate_ratio"),
    )


def estimate_percentiles(
    df: DataFrame,
    measures: Sequence[str],
    levels: Sequence[int] = PERCENT_LEVELS,
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate percentiles of each measure, ignoring null and NaN.

    Each estimate is an input value with a rank error of at most ``n / accuracy + n / (2 * QUANTILE_POINTS)``.
    """
    values = {name: nan_to_null(column(name).cast("double")) for name in measures}
    probabilities = F.expr(
        f"array({', '.join(f'{(step + 0.5) / QUANTILE_POINTS}D' for step in range(QUANTILE_POINTS))})"
    )
    sketches = {
        name: {
            "n": F.count(value),
            "points": F.percentile_approx(value, probabilities, accuracy),
        }
        for name, value in values.items()
    }
    partials = aggregate_measures(
        _with_merge_group(df), "measure_name", sketches, by=["_merge_group"]
    )
    # Weight each quantile point by the value count of its merge group.
    measure_window = Window.partitionBy("measure_name")
    points = partials.select(
        "measure_name", "n", F.posexplode("points").alias("step", "value")
    ).withColumns(
        {
            "so_far": F.sum("n").over(measure_window.orderBy("value")),
            "in_all": F.sum("n").over(measure_window),
        }
    )

    def merge_quantiles(is_measure: Column) -> dict[str, Column]:
        level_conditions = (
            is_measure & (100 * F.col("so_far") >= level * F.col("in_all"))
            for level in levels
        )
        return {
            "value_count": total(F.when(is_measure & (F.col("step") == 0), F.col("n"))),
            "estimates": F.array(
                *(
                    F.min(F.when(condition, F.col("value")))
                    for condition in level_conditions
                )
            ),
        }

    aggregates = {
        name: merge_quantiles(F.col("measure_name") == name) for name in measures
    }
    per_measure = aggregate_measures(points, "measure_name", aggregates)
    return per_measure.select(
        "*", F.posexplode(F.lit(list(levels))).alias("position", "percent_level")
    ).select(
        "measure_name",
        "percent_level",
        "value_count",
        F.get("estimates", "position").alias("estimate"),
    )


def estimate_top_products(
    orders: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the products with at least ``min_share`` of all items, using a frequent-items sketch.

    There are no false negatives, no product below ``min_share - tolerance`` is reported, and each count's error
    is at most ``tolerance`` times the total item count. These bounds hold for any data.
    """
    cutoff = min_share - tolerance / 2
    # The sketch's error is at most 3.5 / max_items_tracked of the total.
    max_items_tracked = ceil(8 / tolerance)
    ids = orders.select(F.explode("items.id").alias("id")).filter(
        F.col("id").isNotNull()
    )
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("id"), F.lit(max_items_tracked)
    )
    partials = (
        _with_merge_group(ids)
        .groupBy("_merge_group")
        .agg(F.count("*").alias("n"), sketch.alias("sketch"))
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    estimates = F.call_function(
        "approx_top_k_estimate", merged, F.lit(ceil(1 / (min_share - tolerance)))
    )
    # Group by a constant so that empty input yields no row, and therefore no sketch to read.
    totals = partials.groupBy(F.lit(True)).agg(
        F.sum("n").alias("total_items"), estimates.alias("leaders")
    )
    top_products = totals.select(
        F.inline("leaders").alias("product_id", "count_estimate"), "total_items"
    )
    return top_products.filter(F.col("count_estimate") >= cutoff * F.col("total_items"))


def estimate_category_buyers(
    orders: DataFrame, labels: Labels, precision: int = 14
) -> DataFrame:
    """Estimate distinct accounts per category and quarter, and across all quarters by merging those sketches."""
    baskets = orders.filter(F.col("id").isNotNull()).select(
        "id",
        F.trunc(purchase_day(), "quarter").alias("quarter"),
        basket(labels).alias("basket"),
    )
    # One sketch column per category keeps the groups per task few, which avoids sort-based aggregation.
    buyers = {
        label: F.when(F.array_contains("basket", label), F.col("id"))
        for label in labels.categories_and_other
    }
    sketches = {
        label: {"orders": F.count(buyer), "sketch": F.hll_sketch_agg(buyer, precision)}
        for label, buyer in buyers.items()
    }
    return (
        aggregate_measures(
            _with_merge_group(baskets),
            "category",
            sketches,
            by=["quarter", "_merge_group"],
        )
        .filter(F.col("quarter").isNotNull() & (F.col("orders") > 0))
        .withColumn(
            "period", F.explode(F.array(quarter_name(F.col("quarter")), F.lit(ALL)))
        )
        .groupBy("category", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyer_estimate"))
    )


def sampled_support(
    orders: DataFrame, labels: Labels, key: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Compute the category support matrix from a Bernoulli sample of the orders.

    Sampling uses a hash of the unique ``key``, so it is independent of order content and file layout.
    """
    uniform_hash = F.xxhash64(F.lit(seed), key) / 2.0**64 + 0.5
    counts = count_cells(orders.filter(uniform_hash < fraction), labels, [CATEGORY])
    return cell_metrics(
        fill_missing_cells(counts, labels, [CATEGORY], always_other=True)
    ).select(
        "antecedent",
        F.col("category").alias("consequent"),
        F.coalesce("order_count", F.lit(0)).alias("sample_orders"),
        F.col("support").alias("support_estimate"),
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_merge_group", F.floor(F.spark_partition_id() / TASKS_PER_MERGE)
    )
