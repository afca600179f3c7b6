"""Descriptive reports on orders: baskets, refunds, growth, subtotals, buyers and retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsift.functions.expressions import named_struct
from cartsift.functions.numbers import nan_to_null, total
from cartsift.operators.associations import ALL
from cartsift.operators.orders import (
    HIGH_VALUE_PRICE,
    basket,
    is_high_value,
    explode_order_items,
    purchase_day,
)
from cartsift.vocabulary import Labels


def basket_compositions(orders: DataFrame, labels: Labels) -> DataFrame:
    """Return the order count, order share and mean item count for each distinct set of categories."""
    baskets = orders.groupBy(basket(labels).alias("categories")).agg(
        F.count("*").alias("order_count"),
        F.avg(F.size("items.major_category")).alias("mean_items"),
    )
    # count(*) does not need to read any columns.
    total_orders = orders.agg(F.count("*")).scalar()
    return baskets.select(
        F.array_join("categories", ",").alias("basket"),
        F.size("categories").alias("category_count"),
        "order_count",
        (F.col("order_count") / total_orders).alias("order_share"),
        "mean_items",
    )


def refund_rates(
    orders: DataFrame,
    labels: Labels,
    full_status: str = "FullRefund",
    partial_status: str = "PartialRefund",
) -> DataFrame:
    """Return each category's refund rate and its lift over the overall refund rate."""
    status = F.col("status")
    order_count = F.col("count")
    category = F.col("category")
    basket_counts = orders.groupBy(
        basket(labels).alias("held"), labels.refund_of("payment_status").alias("status")
    ).count()
    # Also count every order under a null category, which provides the overall rate.
    category_rates = (
        basket_counts.withColumn(
            "category", F.explode(F.array_append("held", F.lit(None).cast("string")))
        )
        .groupBy("category")
        .agg(
            F.sum(order_count).alias("order_count"),
            total(F.when(status == full_status, order_count)).alias("full_refunds"),
            total(F.when(status == partial_status, order_count)).alias(
                "partial_refunds"
            ),
        )
        .withColumn(
            "refund_rate",
            (F.col("full_refunds") + F.col("partial_refunds")) / F.col("order_count"),
        )
    )
    # The unpartitioned window is safe because there is only one row per category label.
    overall_rate = F.max(F.when(category.isNull(), F.col("refund_rate"))).over(
        Window.partitionBy()
    )
    return category_rates.withColumn(
        "lift", F.try_divide("refund_rate", overall_rate)
    ).filter(category.isNotNull())


def refund_windows(
    orders: DataFrame, labels: Labels, window_days: int = 7
) -> DataFrame:
    """Return the refund rate per payment method over windows that slide by one day. Supports streaming."""
    order_refunds = orders.select(
        purchase_day().alias("day"),
        labels.payment_of("payment_method").alias("payment"),
        labels.refund_of("payment_status").alias("refund_status"),
    )
    # Use dates rather than timestamp windows so the result does not depend on the time zone.
    exploded = order_refunds.filter(F.col("day").isNotNull()).withColumn(
        "days_in", F.explode(F.lit(list(range(window_days))))
    )
    return exploded.groupBy(
        F.date_sub("day", "days_in").alias("window_start"), "payment"
    ).agg(
        F.count("*").alias("order_count"),
        F.count("refund_status").alias("refunded_orders"),
        (F.count("refund_status") / F.count("*")).alias("refund_rate"),
    )


def quarterly_sales(
    orders: DataFrame, labels: Labels, high_value_price: float = HIGH_VALUE_PRICE
) -> DataFrame:
    """Total the items, high-value items and sales of dated orders by year, quarter and category. Supports streaming."""
    items = explode_order_items(orders, labels).filter(
        F.col("purchase_day").isNotNull()
    )
    grouped = items.groupBy(
        F.year("purchase_day").alias("purchase_year"), "purchase_quarter", "category"
    )
    return grouped.agg(*_item_aggregates(high_value_price))


def quarterly_growth(orders: DataFrame, labels: Labels) -> DataFrame:
    """Return item count growth per category and quarter, measured year over year to control for seasonality."""
    prior_year_window = (
        Window.partitionBy("category", "purchase_quarter")
        .orderBy("purchase_year")
        .rangeBetween(-1, -1)
    )
    return (
        quarterly_sales(orders, labels)
        .drop("high_value_items")
        .withColumn("prior_n", F.coalesce(F.sum("n").over(prior_year_window), F.lit(0)))
        .withColumn("growth", F.try_divide(F.col("n") - F.col("prior_n"), "prior_n"))
    )


def build_sales_cube(
    orders: DataFrame, labels: Labels, high_value_price: float = HIGH_VALUE_PRICE
) -> DataFrame:
    """Aggregate items and sales by payment, refund status, quarter and category, labelling subtotals ``All``.

    Pre-aggregating at the finest grain avoids expanding every item into the cube's sixteen grouping sets.
    """
    dimensions = ("payment", "refund_status", "purchase_quarter", "category")
    base_totals = (
        explode_order_items(orders, labels)
        .groupBy(*dimensions)
        .agg(*_item_aggregates(high_value_price))
    )
    labelled_totals = base_totals.withColumns(
        {
            "refund_status": F.coalesce("refund_status", F.lit("None")),
            "purchase_quarter": F.coalesce(
                F.col("purchase_quarter").cast("string"), F.lit("Undated")
            ),
        }
    )
    sums = [
        F.sum(name).alias(name)
        for name in base_totals.columns
        if name not in dimensions
    ]
    return labelled_totals.cube(*dimensions).agg(*sums).fillna(ALL, dimensions)


def buyer_summary(orders: DataFrame, labels: Labels) -> DataFrame:
    """Return the order frequency, spend, refunds, recency and top category for each account ``id``.

    One counter per category keeps each account's aggregation buffer at a fixed size, so a single
    shuffle with partial aggregation is enough even when orders are heavily skewed towards one account.
    """
    items = explode_order_items(
        orders.filter(F.col("id").isNotNull()), labels, keep=["id"]
    )
    is_first_item = F.col("position") == 0
    category_sort_keys = [
        named_struct(fewest=-F.count_if(F.col("category") == label), label=F.lit(label))
        for label in labels.categories_and_other
    ]
    return items.groupBy("id").agg(
        F.count_if(is_first_item).alias("order_count"),
        F.count("*").alias("item_count"),
        total(nan_to_null(F.col("price"))).alias("total_price"),
        F.count_if(is_first_item & F.col("refund_status").isNotNull()).alias(
            "refunded_orders"
        ),
        F.min("purchase_day").alias("first_day"),
        F.max("purchase_day").alias("last_day"),
        F.array_min(F.array(*category_sort_keys))["label"].alias("top_category"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Return monthly retention for cohorts of accounts, defined by the month of their first dated order.

    Partial aggregation reduces each account to a set of months, bounded by the date range, before the only large shuffle.
    """
    order_months = orders.select(
        "id", F.trunc(purchase_day(), "month").alias("month")
    ).dropna()
    accounts = order_months.groupBy("id").agg(F.collect_set("month").alias("months"))
    active_months = accounts.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_counts = active_months.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_accounts")
    )
    # Every account is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_accounts").over(Window.partitionBy("cohort_month"))
    retention = (F.col("active_accounts") / cohort_size).alias("retention")
    return cohort_counts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_accounts",
        retention,
    )


def _item_aggregates(high_value_price: float) -> list[Column]:
    price = F.col("price")
    return [
        F.count("*").alias("n"),
        F.count_if(is_high_value(price, high_value_price)).alias("high_value_items"),
        total(nan_to_null(price)).alias("total_price"),
    ]
