"""Mine frequent category itemsets of any size and their association rules."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsift.functions.numbers import safe_divide, total
from cartsift.operators.associations import (
    CATEGORY,
    DEFAULT_THRESHOLDS,
    REFUND,
    Threshold,
)
from cartsift.operators.joins import lookup_join
from cartsift.operators.orders import basket
from cartsift.sources.scratch import checkpoint, checkpoint_with_metric
from cartsift.vocabulary import Labels


def minor_categories() -> Column:
    """Return the distinct non-null minor categories of an order's items, sorted ascending."""
    return F.sort_array(
        F.array_except("items.category", F.array(F.lit(None).cast("string")))
    )


def frequent_sets(
    orders: DataFrame,
    members: Column,
    min_support: float,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return every itemset whose ``support`` (``n`` divided by the total order count) is at least ``min_support``.

    ``members`` is the sorted array of an order's distinct items. ``n`` counts the orders that contain
    an itemset, unless ``counts`` supplies other additive aggregates, one of which must be named ``n``.

    Identical baskets are aggregated first. Itemsets then grow by one item per pass, and a basket only generates
    a candidate if both of its parent itemsets are frequent. The remaining basket suffixes are aggregated again
    after each pass, whereas FP-growth would send every basket containing a popular item to a single task.
    """
    if min_support <= 0:
        raise ValueError("min_support must be above 0")
    counts = counts or {"n": F.count("*")}
    basket_counts = orders.groupBy(members.alias("rest")).agg(
        F.count("*").alias("_orders"),
        *(count.alias(name) for name, count in counts.items())
    )
    baskets, order_count = checkpoint_with_metric(basket_counts, total("_orders"))
    support = safe_divide("n", F.lit(order_count))

    # Each row is a projected basket: a frequent prefix and the suffix of items that could extend it.
    projected = baskets.select(
        F.array().cast("array<string>").alias("members"), "rest", *counts
    )
    levels = []
    sums = [F.sum(name).alias(name) for name in counts]
    while True:
        candidates = projected.withColumn("member", F.explode_outer("rest")).filter(
            F.col("member").isNotNull()
        )
        candidate_counts = candidates.groupBy("members", "member").agg(*sums)
        metrics = F.struct(
            F.count("*"),
            _estimate_broadcast_rows(F.concat_ws(",", "members", "member")),
        )
        level, (itemset_count, lookup_size) = checkpoint_with_metric(
            candidate_counts.filter(support >= min_support), metrics
        )
        levels.append(level)
        if itemset_count < 2:
            break
        extensions = level.groupBy("members").agg(
            F.collect_list("member").alias("extensions")
        )
        extended = _extend_itemsets(
            lookup_join(
                projected, extensions, ["members"], lookup_size, spread_by="rest"
            )
        )
        projected = checkpoint(extended.groupBy("members", "rest").agg(*sums))

    itemsets = reduce(DataFrame.unionByName, levels)
    return itemsets.select(
        F.concat("members", F.array("member")).alias("members"),
        *counts,
        support.alias("support")
    )


def set_rules(
    orders: DataFrame,
    members: Column,
    threshold: Threshold = DEFAULT_THRESHOLDS[CATEGORY],
) -> DataFrame:
    """Return association rules from an antecedent of any size to one consequent, with support, confidence and lift."""
    itemsets = frequent_sets(orders, members, threshold.support)
    candidates = (
        itemsets.filter(F.size("members") > 1)
        .withColumn("consequent", F.explode("members"))
        .withColumn("antecedent", F.array_except("members", F.array("consequent")))
    )
    antecedents = itemsets.select(
        F.col("members").alias("antecedent"), F.col("n").alias("antecedent_n")
    )
    consequents = itemsets.filter(F.size("members") == 1).select(
        F.col("members")[0].alias("consequent"),
        F.col("support").alias("consequent_support"),
    )
    confidence = F.col("n") / F.col("antecedent_n")
    rules = candidates.join(antecedents, "antecedent").filter(
        confidence >= threshold.confidence
    )
    # The join key may be skewed: one popular item can be the consequent of most rules.
    consequents, lookup_size = checkpoint_with_metric(
        consequents, _estimate_broadcast_rows(F.col("consequent"))
    )
    return lookup_join(
        rules, consequents, ["consequent"], lookup_size, spread_by="antecedent"
    ).select(
        F.array_join("antecedent", ",").alias("antecedent"),
        "consequent",
        "n",
        "support",
        confidence.alias("confidence"),
        (confidence / F.col("consequent_support")).alias("lift"),
    )


def refund_itemset_rules(
    orders: DataFrame, labels: Labels, threshold: Threshold = DEFAULT_THRESHOLDS[REFUND]
) -> DataFrame:
    """Return the major-category itemsets whose orders are frequently refunded, fully or partially."""
    counts = {
        "n": F.count(labels.refund_of("payment_status")),
        "order_count": F.count("*"),
    }
    return (
        frequent_sets(orders, basket(labels), threshold.support, counts)
        .select(
            F.array_join("members", ",").alias("itemset"),
            "order_count",
            F.col("n").alias("refunded_orders"),
            "support",
            (F.col("n") / F.col("order_count")).alias("confidence"),
        )
        .filter(F.col("confidence") >= threshold.confidence)
    )


def _estimate_broadcast_rows(text: Column) -> Column:
    """Return an aggregate that estimates the broadcast size of rows containing ``text``, in equivalent narrow rows."""
    return total(1 + F.floor(F.octet_length(text) / 16))


def _extend_itemsets(rows: DataFrame) -> DataFrame:
    """Extend each itemset with every frequent extension in its basket, keeping the subsequent ones as ``rest``."""
    pruned = rows.withColumn("rest", F.array_intersect("rest", "extensions")).drop(
        "extensions"
    )
    position = F.col("position")
    suffix = F.col("rest")
    return (
        pruned.select("*", F.posexplode_outer(suffix).alias("position", "member"))
        .filter(position + 1 < F.size(suffix))
        .withColumns(
            {
                "members": F.concat("members", F.array("member")),
                "rest": F.slice(suffix, position + 2, F.size(suffix)),
            }
        )
        .drop("position", "member")
    )
