"""Forecast next year's item demand per quarter and category from seasonality and growth."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartsift.functions.numbers import safe_divide
from cartsift.operators.summaries import quarterly_sales
from cartsift.sources.scratch import checkpoint
from cartsift.vocabulary import Labels

# Item count at which a category's own growth and the shop-wide prior have equal weight.
_SMOOTHING_ITEMS = 5_000
# Exponential decay of an observation's weight per year of age.
_DECAY_FACTOR = 0.8


def forecast_demand(orders: DataFrame, labels: Labels, year: int) -> DataFrame:
    """Return forecast and actual item counts for each quarter of ``year`` and each category with prior sales.

    The forecast is a weighted mean of the same quarter in earlier years, each projected forward at the
    category's annual growth rate. Growth of small categories is smoothed toward the shop-wide rate. Every
    past quarter is included, weighted by its age and by the shop's size at the time, so outlier dates have
    little effect. A quarter with no sales history is forecast as 0. Orders from ``year`` on do not affect the forecast.

    The orders are scanned once. All later steps work on one row per quarter and category.
    """
    age = (F.lit(year) - F.col("purchase_year")).alias("age")
    counts = checkpoint(
        quarterly_sales(orders, labels).select(age, "purchase_quarter", "category", "n")
    )
    past_counts = counts.filter(F.col("age") > 0)

    keys = ["purchase_quarter", "category"]
    # In a shrinking category, the growth adjustment would otherwise outweigh the decay and overweight old years.
    weight = F.col("shop_size") * F.pow(
        _DECAY_FACTOR * F.least("growth", F.lit(1.0)), "age"
    )
    normalizer = F.col("shop_size") * F.pow(
        _DECAY_FACTOR / F.greatest("growth", F.lit(1.0)), "age"
    )
    forecast = safe_divide(F.sum(weight * F.col("n")), F.sum(normalizer))
    forecasts = (
        _with_growth(_build_demand_history(past_counts))
        .groupBy(*keys)
        .agg(forecast.alias("forecast_n"))
    )
    actuals = counts.filter(F.col("age") == 0).select(
        *keys, F.col("n").alias("actual_n")
    )
    grid = (
        past_counts.select("category")
        .distinct()
        .withColumn("purchase_quarter", F.explode(F.lit([1, 2, 3, 4])))
    )
    return grid.join(actuals, keys, "left").join(forecasts, keys, "left").fillna(0)


def _build_demand_history(past_counts: DataFrame) -> DataFrame:
    """Return zero-filled counts for every category and every year since each quarter's first sale.

    ``shop_size`` is the running maximum, across years, of shop-wide items sold in that quarter.
    """
    quarter_window = Window.partitionBy("purchase_quarter")
    grid = (
        past_counts.withColumn(
            "categories", F.collect_set("category").over(Window.partitionBy())
        )
        .groupBy("purchase_quarter")
        .agg(F.first("categories").alias("categories"), F.max("age").alias("oldest"))
        .withColumn("age", F.explode(F.sequence(F.lit(1), "oldest")))
        .select(
            "age",
            "purchase_quarter",
            F.explode("categories").alias("category"),
            F.lit(0),
        )
    )
    filled = (
        past_counts.union(grid)
        .groupBy("age", "purchase_quarter", "category")
        .agg(F.sum("n").alias("n"))
    )
    with_totals = filled.withColumn(
        "shop_size", F.sum("n").over(quarter_window.orderBy("age").rangeBetween(0, 0))
    )
    return with_totals.withColumn(
        "shop_size", F.max("shop_size").over(quarter_window.orderBy(F.desc("age")))
    )


def _with_growth(history: DataFrame) -> DataFrame:
    """Add each category's annual ``growth`` factor, based on the mean year-over-year log change.

    Each change is weighted by its precision: the harmonic mean of its two counts, which the smaller dominates.
    """
    yoy_window = Window.partitionBy("category", "purchase_quarter").orderBy(
        F.desc("age")
    )
    current = F.col("n").cast("double")
    previous = F.lag("n").over(yoy_window)
    changes = history.withColumns(
        {
            "precision": 2 * safe_divide(current * previous, current + previous),
            "change": F.log(F.try_divide(current, previous)),
        }
    )

    def compute_smoothed_change(
        window: WindowSpec, prior: Column, prior_weight: int
    ) -> Column:
        weighted_sum = F.coalesce(
            F.sum(F.col("precision") * F.col("change")).over(window), F.lit(0.0)
        )
        return (weighted_sum + prior * prior_weight) / (
            F.sum("precision").over(window) + prior_weight
        )

    with_prior = changes.withColumn(
        "shop_change", compute_smoothed_change(Window.partitionBy(), F.lit(0.0), 1)
    )
    category_change = compute_smoothed_change(
        Window.partitionBy("category"), F.col("shop_change"), _SMOOTHING_ITEMS
    )
    return with_prior.withColumn("growth", F.exp(category_change))
