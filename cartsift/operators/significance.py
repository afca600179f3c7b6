"""Statistical significance of associations, using a chi-square test on order counts."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsift.functions.expressions import named_struct
from cartsift.operators.associations import (
    CATEGORY,
    CELL_KEY,
    PAYMENT,
    REFUND,
    is_self_pair,
)
from cartsift.operators.orders import basket
from cartsift.sources.scratch import checkpoint, checkpoint_with_metric
from cartsift.vocabulary import Labels


def significant_associations(
    orders: DataFrame, labels: Labels, alpha: float = 0.05
) -> DataFrame:
    """Test every observed category, payment method and refund status against every observed category.

    ``n`` counts the orders that have both, and ``expected_n`` is the count under independence. The ``verdict``
    is ``more`` or ``less`` if the difference is significant at ``alpha`` after Bonferroni correction for the
    number of tests, and otherwise ``chance``. ``chi_square`` is null if either side occurs in every order.
    """
    counts = checkpoint(_count_orders_by_antecedent(orders, labels))
    totals = (
        counts.filter(F.col("family").isNull())
        .select(F.struct("orders", "by_category"))
        .scalar()
    )
    cells = (
        counts.filter(F.col("antecedent").isNotNull())
        .withColumn("all", totals)
        .select("*", F.explode("all.by_category").alias("category", "holders"))
        .filter(~is_self_pair())
        .withColumn(
            "n", F.coalesce(F.try_element_at("by_category", "category"), F.lit(0))
        )
    )
    # Use decimals: products of counts can overflow a long, and a double would lose their difference to rounding.
    n, a, b, total_orders = (
        F.col(name).cast("decimal(18, 0)")
        for name in ("n", "orders", "holders", "all.orders")
    )
    deviation = (n * total_orders - a * b).cast("double")
    marginal_product = (a * b).cast("double") * (
        (total_orders - a) * (total_orders - b)
    ).cast("double")
    expected = ((a * b).cast("double") / F.col("all.orders")).alias("expected_n")
    chi_square = F.try_divide(
        F.col("all.orders") * deviation * deviation, marginal_product
    ).alias("chi_square")
    results, test_count = checkpoint_with_metric(
        cells.select(*CELL_KEY, "n", expected, chi_square), F.count("chi_square")
    )

    # With one degree of freedom, the statistic is the square of a standard normal variable.
    critical_value = NormalDist().inv_cdf(alpha / max(test_count, 1) / 2) ** 2
    direction = F.when(F.col("n") > F.col("expected_n"), "more").otherwise("less")
    return results.withColumn(
        "verdict",
        F.when(F.col("chi_square") > critical_value, direction).otherwise("chance"),
    )


def _count_orders_by_antecedent(orders: DataFrame, labels: Labels) -> DataFrame:
    """Count ``orders`` per antecedent, overall and ``by_category``. The row with a null family holds grand totals."""

    def build_antecedent(family: str | None, label: Column | None) -> Column:
        return named_struct(
            family=F.lit(family).cast("string"), antecedent=F.lit(label).cast("string")
        )

    attributes = labels.payment_of("payment_method").alias(PAYMENT), labels.refund_of(
        "payment_status"
    ).alias(REFUND)
    basket_counts = orders.groupBy(basket(labels).alias("held"), *attributes).count()
    other_antecedents = F.array(
        build_antecedent(PAYMENT, F.col(PAYMENT)),
        build_antecedent(REFUND, F.col(REFUND)),
        build_antecedent(None, None),
    )
    antecedents = F.concat(
        F.transform("held", lambda category: build_antecedent(CATEGORY, category)),
        other_antecedents,
    )
    cells = basket_counts.select("held", "count", F.inline(antecedents)).withColumn(
        "category", F.explode(F.array_append("held", F.lit(None).cast("string")))
    )
    cell_counts = cells.groupBy(*CELL_KEY).agg(F.sum("count").alias("n"))
    has_category = F.col("category").isNotNull()
    return cell_counts.groupBy("family", "antecedent").agg(
        F.sum(F.when(~has_category, F.col("n"))).alias("orders"),
        F.map_from_entries(
            F.collect_list(F.when(has_category, F.struct("category", "n")))
        ).alias("by_category"),
    )
