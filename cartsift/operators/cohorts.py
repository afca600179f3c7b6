"""Mine category association rules for several user cohorts in a single scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsift.functions.expressions import named_struct
from cartsift.functions.frames import with_expensive_columns
from cartsift.functions.hashing import row_fingerprint
from cartsift.operators.associations import (
    CATEGORY,
    DEFAULT_THRESHOLDS,
    Threshold,
    cell_metrics,
    count_cells,
    is_rule,
    is_self_pair,
)
from cartsift.operators.catalog import ProductLookup
from cartsift.operators.completeness import is_complete
from cartsift.operators.duplicates import COPIES, count_copies
from cartsift.operators.purchases import build_orders, parse_purchases
from cartsift.operators.validity import (
    MAX_AGE,
    MIN_AGE,
    is_valid,
    build_user_rules,
    with_login_count,
    with_rule_results,
)
from cartsift.vocabulary import Labels


def demographic_rules(
    users: DataFrame,
    lookup: ProductLookup,
    labels: Labels,
    threshold: Threshold = DEFAULT_THRESHOLDS[CATEGORY],
) -> DataFrame:
    """Mine association rules between different categories for each gender and age decade."""
    group_cols = ["gender", "age_decade"]
    eligible = users.filter(
        F.col("gender").isNotNull() & F.col("age").between(MIN_AGE, MAX_AGE)
    )
    orders = build_orders(
        eligible.withColumn(
            "age_decade", (F.floor(F.col("age") / 10) * 10).cast("int")
        ),
        lookup,
        group_cols,
    )
    metrics = cell_metrics(
        count_cells(orders, labels, [CATEGORY], by=group_cols), by=group_cols
    )
    return metrics.filter(is_rule({CATEGORY: threshold}) & ~is_self_pair()).select(
        *group_cols,
        "antecedent",
        F.col("category").alias("consequent"),
        F.col("order_count").alias("group_orders"),
        "n",
        "support",
        "confidence",
    )


def cleaning_effect(
    users: DataFrame,
    lookup: ProductLookup,
    labels: Labels,
    threshold: Threshold = DEFAULT_THRESHOLDS[CATEGORY],
) -> DataFrame:
    """Compare the metrics for each pair of different categories between the raw and the cleaned export.

    ``rule_in`` indicates where the pair qualifies as a rule: ``both``, ``raw``, ``clean`` or ``neither``.
    """
    side_weights = F.array(
        named_struct(side=F.lit("raw"), weight=F.col(COPIES)),
        named_struct(
            side=F.lit("clean"), weight=F.col("clean_row").isNotNull().cast("long")
        ),
    )
    weighted = count_copies(_baskets_with_clean_fingerprint(users, lookup)).select(
        "items", F.inline(side_weights)
    )
    counts = count_cells(
        weighted, labels, [CATEGORY], by=["side"], weight=F.col("weight")
    )
    metrics = cell_metrics(counts, by=["side"]).withColumn(
        "is_rule", is_rule({CATEGORY: threshold})
    )

    pairs = metrics.filter(~is_self_pair()).withColumnRenamed("category", "consequent")
    pivoted = pairs.groupBy("antecedent", "consequent").agg(
        *(
            F.max(F.when(F.col("side") == side, F.col(metric))).alias(
                f"{side}_{metric}"
            )
            for side in ("raw", "clean")
            for metric in ("support", "confidence", "is_rule")
        )
    )
    in_raw = F.col("raw_is_rule")
    in_clean = F.col("clean_is_rule")
    rule_in = (
        F.when(in_raw & in_clean, "both")
        .when(in_raw, "raw")
        .when(in_clean, "clean")
        .otherwise("neither")
    )
    return pivoted.withColumn("rule_in", rule_in).drop("raw_is_rule", "clean_is_rule")


def _baskets_with_clean_fingerprint(
    users: DataFrame, lookup: ProductLookup
) -> DataFrame:
    """Return each order's categories and ``clean_row``: the fingerprint of its user row if clean, otherwise null."""
    # Parse the purchases once for both the price rule and the item ids.
    with_measures = with_login_count(
        parse_purchases(users).withColumn("purchase_avg_price", F.col("avg_price"))
    )
    validated = with_rule_results(with_measures, build_user_rules())
    clean_row = F.when(
        is_complete(users) & is_valid(validated),
        F.struct(*row_fingerprint(users.columns)),
    )
    enriched = lookup.attach(
        validated.select("item_ids", clean_row.alias("clean_row")),
        F.col("item_ids"),
        "products",
    )
    codes = F.sort_array(
        F.array_distinct(F.array_compact("products")["major_category"])
    )
    baskets = with_expensive_columns(
        enriched,
        items=F.transform(codes, lambda code: named_struct(major_category=code)),
    )
    return baskets.filter(F.size("items") > 0).select("items", "clean_row")
