"""Associations between major categories and payment methods, refunds, quarters and each other.

A single scan of the orders produces a small *counts* table, ``(family, antecedent, category, n)``, from
which every metric, rule and matrix is derived. Counts are additive across disjoint sets of orders.

============  ==========================  =====================================================
family        antecedent                  n
============  ==========================  =====================================================
category      a category                  orders with both categories; self-pairs included
payment       a payment method            items of the category paid with that method
refund        a refund status, or null    items of the category in orders with that status
quarter       ``1`` to ``4``, or null     items of the category in that quarter of any year
high_value    a payment method            items above the high-value price; category is ``All``
============  ==========================  =====================================================

In every family, the row with a null category holds the order count.
"""

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsift.functions.expressions import any_of, nested_literal, named_struct
from cartsift.functions.frames import literal_table
from cartsift.functions.numbers import format_percent, safe_divide
from cartsift.operators.orders import HIGH_VALUE_PRICE, is_high_value, purchase_day
from cartsift.vocabulary import OTHER, Labels

CATEGORY = "category"
PAYMENT = "payment"
REFUND = "refund"
QUARTER = "quarter"
HIGH_VALUE = "high_value"
RULE_FAMILIES = (CATEGORY, PAYMENT, REFUND)
ALL_FAMILIES = (*RULE_FAMILIES, QUARTER, HIGH_VALUE)
UNREADABLE = "unreadable"
ALL = "All"
QUARTERS = ("1", "2", "3", "4")
CELL_KEY = ("family", "antecedent", "category")
RULE_COLUMNS = (*CELL_KEY, "n", "support", "confidence")


class Threshold(NamedTuple):
    """Minimum support and confidence for a rule. Both bounds are inclusive."""

    support: float
    confidence: float


DEFAULT_THRESHOLDS = {
    CATEGORY: Threshold(0.02, 0.5),
    PAYMENT: Threshold(0.01, 0.6),
    REFUND: Threshold(0.005, 0.4),
}


def count_cells(
    orders: DataFrame,
    labels: Labels,
    families: Sequence[str] = RULE_FAMILIES,
    by: Sequence[str] = (),
    weight: Column | None = None,
    high_value_price: float = HIGH_VALUE_PRICE,
) -> DataFrame:
    """Compute the counts of the given families for each ``by`` group in a single scan.

    Each row counts as ``weight`` orders, one by default. Rows with null ``items`` are excluded from the
    order count and reported under the ``unreadable`` family.

    Orders are pre-aggregated by category set and item attributes before the shuffle. Category pairs
    are generated afterwards, once per distinct category set rather than once per order.
    """
    aggregated = _count_orders_and_items(
        orders,
        labels,
        families,
        by,
        F.lit(1) if weight is None else weight,
        high_value_price,
    )
    null_string = F.lit(None).cast("string")

    def build_cell(
        family: str, antecedent: Column = null_string, category: Column = null_string
    ) -> Column:
        return named_struct(
            family=F.lit(family), antecedent=antecedent, category=category
        )

    basket_cells = F.array(*map(build_cell, families))
    if CATEGORY in families:
        categories = F.col("held")
        pairs = F.transform(
            categories,
            lambda first: F.transform(
                categories, lambda second: build_cell(CATEGORY, first, second)
            ),
        )
        basket_cells = F.concat(basket_cells, F.flatten(pairs))
    item_cells = [
        (
            F.when(
                F.col(family).isNotNull(), build_cell(family, F.col(family), F.lit(ALL))
            )
            if family == HIGH_VALUE
            else build_cell(family, F.col(family), labels.category_of("code"))
        )
        for family in families
        if family != CATEGORY
    ]
    cells = F.when(F.col("codes").isNotNull(), basket_cells)
    if item_cells:
        cells = cells.when(F.col("is_item"), F.array_compact(F.array(*item_cells)))
    labelled = aggregated.withColumn(
        "held",
        F.array_distinct(F.transform("codes", lambda code: labels.category_of(code))),
    )
    exploded = labelled.select(
        *by, "n", F.inline(cells.otherwise(F.array(build_cell(UNREADABLE))))
    )
    return exploded.groupBy(*by, *CELL_KEY).agg(F.sum("n").alias("n"))


def add_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum the counts of two disjoint sets of orders."""
    sums = [F.sum(name).alias(name) for name in left.columns if name not in CELL_KEY]
    return left.unionByName(right).groupBy(*CELL_KEY).agg(*sums)


def fill_missing_cells(
    counts: DataFrame,
    labels: Labels,
    families: Sequence[str],
    always_other: bool = False,
) -> DataFrame:
    """Return the counts of the given families, zero-filling missing pairs of known labels.

    The ``Other`` row and column are included only if an item has that label or ``always_other`` is set.
    """
    categories = labels.categories_and_other if always_other else labels.categories
    known_labels = {
        CATEGORY: categories,
        PAYMENT: labels.payments,
        REFUND: labels.refunds,
        QUARTER: QUARTERS,
    }
    rows = [
        (family, antecedent, 0)
        for family in families
        for antecedent in sorted({*known_labels[family], OTHER})
    ]
    grid = literal_table(
        counts.sparkSession, rows, "family string, antecedent string, n bigint"
    )
    grid = grid.withColumn(
        "category",
        F.explode(nested_literal(labels.categories_and_other, "array<string>")),
    )
    combined = counts.filter(F.col("family").isin(*families)).unionByName(grid)
    filled = (
        combined.repartition("family").groupBy(*CELL_KEY).agg(F.sum("n").alias("n"))
    )

    def is_observed(column_name: str) -> Column:
        return F.sum("n").over(Window.partitionBy("family", column_name)) > 0

    is_known = any_of(
        (F.col("family") == family) & F.col("antecedent").isin(*known_labels[family])
        for family in families
    )
    is_included = (is_known | is_observed("antecedent")) & (
        F.col("category").isin(*categories) | is_observed("category")
    )
    return filled.withColumn("shown", is_included).filter("shown").drop("shown")


def cell_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per cell with its ``support``, ``confidence`` and their denominators.

    Support is ``n / order_count``, so it can exceed 1 where ``n`` counts items. Confidence is ``n / antecedent_n``,
    where the denominator counts the antecedent's orders in the category family and its items in the others.
    """
    n = F.col("n")
    antecedent = F.col("antecedent")
    category = F.col("category")
    in_antecedent_total = (F.col("family") != CATEGORY) | (antecedent == category)
    # Each window partition has at most one row per pair of labels.
    family_window = Window.partitionBy(*by, "family")
    antecedent_window = Window.partitionBy(*by, "family", "antecedent")
    return (
        counts.withColumn(
            "order_count", F.sum(F.when(category.isNull(), n)).over(family_window)
        )
        .filter(antecedent.isNotNull())
        .withColumn(
            "antecedent_n",
            F.sum(F.when(in_antecedent_total, n)).over(antecedent_window),
        )
        .withColumns(
            {
                "support": safe_divide(n, "order_count"),
                "confidence": safe_divide(n, "antecedent_n"),
            }
        )
    )


def is_rule(thresholds: Mapping[str, Threshold] = DEFAULT_THRESHOLDS) -> Column:
    """Return whether a row of :func:`cell_metrics` meets its family's thresholds."""
    return any_of(
        (F.col("family") == family)
        & (F.col("support") >= threshold.support)
        & (F.col("confidence") >= threshold.confidence)
        for family, threshold in thresholds.items()
    )


def find_rules(
    counts: DataFrame,
    thresholds: Mapping[str, Threshold] = DEFAULT_THRESHOLDS,
    include_self: bool = True,
) -> DataFrame:
    """Return the association rules that meet their family's thresholds.

    Self-pairs have confidence 1 and only show that a category is frequent. Set ``include_self=False`` to drop them.
    """
    rules = cell_metrics(counts).filter(is_rule(thresholds)).select(*RULE_COLUMNS)
    return rules if include_self else rules.filter(~is_self_pair())


def rule_changes(
    before: DataFrame,
    after: DataFrame,
    thresholds: Mapping[str, Threshold] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return every cell of ``after`` with its before and after metrics, and whether its rule is new, kept or lapsed."""
    metric_names = ("n", "support", "confidence")

    def compute_metrics(counts: DataFrame, suffix: str) -> DataFrame:
        values = (F.col(name).alias(f"{name}_{suffix}") for name in metric_names)
        return cell_metrics(counts).select(
            *CELL_KEY, *values, is_rule(thresholds).alias(suffix)
        )

    is_rule_before = F.col("before")
    is_rule_after = F.col("after")
    change = (
        F.when(is_rule_before & is_rule_after, "kept")
        .when(is_rule_after, "new")
        .when(is_rule_before, "lapsed")
        .otherwise("none")
    )
    columns = [
        f"{name}_{suffix}" for name in metric_names for suffix in ("before", "after")
    ]
    joined = compute_metrics(after, "after").join(
        compute_metrics(before, "before"), list(CELL_KEY), "left"
    )
    return joined.select(*CELL_KEY, *columns, change.alias("rule_change")).fillna(0)


def is_self_pair() -> Column:
    """Return whether a cell pairs a category with itself."""
    return (F.col("family") == CATEGORY) & (F.col("antecedent") == F.col("category"))


def threshold_sweep(
    counts: DataFrame, supports: Sequence[float], confidences: Sequence[float]
) -> DataFrame:
    """Count each family's rules, excluding self-pairs, at every combination of thresholds."""
    threshold_grid = [
        {"min_support": support, "min_confidence": confidence}
        for support, confidence in product(supports, confidences)
    ]
    candidates = cell_metrics(counts).select(
        "*",
        F.inline(
            nested_literal(
                threshold_grid,
                "array<struct<min_support double, min_confidence double>>",
            )
        ),
    )
    meets_thresholds = (F.col("support") >= F.col("min_support")) & (
        F.col("confidence") >= F.col("min_confidence")
    )
    rule_count = F.count_if(meets_thresholds & ~is_self_pair())
    return candidates.groupBy("family", "min_support", "min_confidence").agg(
        rule_count.alias("rule_count")
    )


def with_position(rules: DataFrame) -> DataFrame:
    """Number the rules of each family from 1, in label order."""
    family_window = Window.partitionBy("family").orderBy("antecedent", "category")
    return rules.withColumn("position", F.row_number().over(family_window))


def anchor_associations(metrics: DataFrame, anchor: str = "Electronics") -> DataFrame:
    """Return association metrics from ``anchor`` to every other category, without applying thresholds."""
    is_anchor_pair = (
        (F.col("family") == CATEGORY)
        & (F.col("antecedent") == anchor)
        & (F.col("category") != anchor)
    )
    return metrics.filter(is_anchor_pair).select(
        "category", "n", "support", "confidence"
    )


def quarterly_counts(metrics: DataFrame) -> DataFrame:
    """Return item counts per category and quarter of the year, with each quarter's total."""
    return metrics.filter(F.col("family") == QUARTER).select(
        F.col("antecedent").cast("int").alias("purchase_quarter"),
        "category",
        "n",
        F.col("antecedent_n").alias("quarter_items"),
    )


def high_value_payments(counts: DataFrame) -> DataFrame:
    """Return the high-value item count per payment method, omitting methods with none."""
    cells = counts.filter(
        (F.col("family") == HIGH_VALUE) & F.col("category").isNotNull()
    )
    return cells.select(F.col("antecedent").alias("payment"), "n")


def preferred_payment(counts: DataFrame) -> DataFrame:
    """Return the payment method with the most high-value items, breaking ties by ascending label."""
    return high_value_payments(counts).orderBy(F.desc("n"), "payment").limit(1)


def metric_matrices(metrics: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Pivot support and confidence to wide format for heatmaps, with a lower-case column per category and for Other."""
    cells = metrics.filter(F.col("family").isin(*RULE_FAMILIES))
    unpivoted = cells.unpivot(
        list(CELL_KEY), ["support", "confidence"], "metric", "value"
    )
    return unpivoted.groupBy("family", "metric", "antecedent").agg(
        *(
            F.max(
                F.when(F.col("category") == label, F.col("value")).otherwise(0.0)
            ).alias(label.lower())
            for label in dict.fromkeys([*categories, OTHER])
        )
    )


def top_categories(metrics: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the cells of each family's ``top_n`` categories by item count, with formatted percentages."""
    with_totals = metrics.withColumn(
        "category_n", F.sum("n").over(Window.partitionBy("family", "category"))
    )
    rank = F.dense_rank().over(
        Window.partitionBy("family").orderBy(F.desc("category_n"), "category")
    )
    ranked = with_totals.filter(F.col("category_n") > 0).withColumn(
        "category_rank", rank
    )
    return ranked.filter(F.col("category_rank") <= top_n).select(
        "family",
        "category",
        "antecedent",
        "category_rank",
        "n",
        format_percent(F.col("n"), F.col("order_count"), 2).alias("support_percent"),
        format_percent(F.col("n"), F.col("antecedent_n"), 0).alias(
            "confidence_percent"
        ),
    )


def _count_orders_and_items(
    orders: DataFrame,
    labels: Labels,
    families: Sequence[str],
    by: Sequence[str],
    weight: Column,
    high_value_price: float,
) -> DataFrame:
    """Count orders by their set of category ``codes``, and items by ``code`` and antecedent in each family."""
    item_codes = F.col("items.major_category")
    # Without the category family, all orders share one grouping key: the empty array.
    codes = (
        F.sort_array(F.array_distinct(item_codes))
        if CATEGORY in families
        else F.slice(item_codes, 1, 0)
    )
    item_families = [family for family in families if family != CATEGORY]
    if not item_families:
        return orders.groupBy(*by, codes.alias("codes")).agg(F.sum(weight).alias("n"))

    payment = labels.payment_of("payment_method")
    antecedents = {
        PAYMENT: payment,
        REFUND: labels.refund_of("payment_status"),
        QUARTER: F.quarter(purchase_day()).cast("string"),
        HIGH_VALUE: payment,
    }
    per_order = orders.select(
        *by,
        weight.alias("weight"),
        codes.alias("codes"),
        item_codes.alias("item_codes"),
        *([F.col("items.price").alias("prices")] if HIGH_VALUE in families else []),
        *(antecedents[family].alias(family) for family in item_families),
    )
    # Position -1 is a sentinel for the order itself, so that orders and items are counted in the same pass.
    positions = F.sequence(
        F.lit(-1), F.coalesce(F.array_size("item_codes"), F.lit(0)) - 1
    )
    position = F.col("position")
    is_item = position >= 0

    def is_in_family(family: str) -> Column:
        return (
            is_high_value(F.get("prices", position), high_value_price)
            if family == HIGH_VALUE
            else is_item
        )

    return (
        per_order.withColumn("position", F.explode(positions))
        .groupBy(
            *by,
            is_item.alias("is_item"),
            F.when(~is_item, F.col("codes")).alias("codes"),
            F.get("item_codes", position).alias("code"),
            *(
                F.when(is_in_family(family), F.col(family)).alias(family)
                for family in item_families
            ),
        )
        .agg(F.sum("weight").alias("n"))
    )
