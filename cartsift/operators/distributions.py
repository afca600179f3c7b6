"""Compute exact order statistics without moving a column into a single partition.

Values are first aggregated into counts, which removes skew from frequent values. The counts are then
range-partitioned, and a running total is the sum of the preceding ranges plus a window sum within one range.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsift.functions.expressions import column, named_struct
from cartsift.functions.frames import literal_table
from cartsift.functions.numbers import nan_to_null, safe_divide, total
from cartsift.sources.scratch import checkpoint

RANGE_ID = "_range"


def with_range_id(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition evenly by ``order_by`` and add the partition id as the column :data:`RANGE_ID`.

    Spark picks the boundaries from a sample, so the result is checkpointed to keep them stable.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(RANGE_ID, F.spark_partition_id())
    )


def running_totals(
    partitioned: DataFrame,
    order_by: Sequence[Column | str],
    weights: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<weight>_so_far`` and ``<weight>_total`` within each group of rows from :func:`with_range_id`."""
    # The first two windows run over one aggregated row per range, not over the full data.
    preceding_ranges = (
        Window.partitionBy(*by)
        .orderBy(RANGE_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_totals = partitioned.groupBy(*by, RANGE_ID).agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    offsets = range_totals.select(
        *by,
        RANGE_ID,
        *(
            F.coalesce(F.sum(weight).over(preceding_ranges), F.lit(0)).alias(
                f"{weight}_so_far"
            )
            for weight in weights
        ),
        *(
            F.sum(weight).over(Window.partitionBy(*by)).alias(f"{weight}_total")
            for weight in weights
        ),
    )
    range_window = (
        Window.partitionBy(*by, RANGE_ID)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, [*by, RANGE_ID]).withColumns(
        {
            f"{weight}_so_far": F.col(f"{weight}_so_far")
            + F.sum(weight).over(range_window)
            for weight in weights
        }
    )


def value_counts(
    df: DataFrame,
    measures: Mapping[str, Column],
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return range-partitioned ``(measure_name, value, n)`` for each measure's distinct values, using a single scan.

    Null and NaN are both counted as null. ``counts`` replaces ``n`` with custom aggregates.
    """
    numeric_values = {
        name: nan_to_null(value.cast("double")) for name, value in measures.items()
    }
    pairs = [
        named_struct(measure_name=F.lit(name), value=value)
        for name, value in numeric_values.items()
    ]
    unpivoted = df.withColumn("_pair", F.explode(F.array(*pairs)))
    aggregates = [
        aggregate.alias(name)
        for name, aggregate in (counts or {"n": F.count("*")}).items()
    ]
    return with_range_id(
        unpivoted.groupBy("_pair.measure_name", "_pair.value").agg(*aggregates),
        "measure_name",
        "value",
    )


def exact_quantiles(counts: DataFrame, probabilities: Mapping[str, float]) -> DataFrame:
    """For each measure of :func:`value_counts`, return the smallest value whose empirical CDF reaches each probability."""
    cumulative = running_totals(
        counts.filter(F.col("value").isNotNull()), ["value"], ["n"], by=["measure_name"]
    )
    return cumulative.groupBy("measure_name").agg(
        *(
            F.min(
                F.when(
                    F.col("n_so_far") >= F.col("n_total") * probability, F.col("value")
                )
            ).alias(name)
            for name, probability in probabilities.items()
        )
    )


def iqr_outliers(
    df: DataFrame, measures: Sequence[str], multiplier: float = 1.5
) -> DataFrame:
    """For each numeric column, count the values more than ``multiplier`` times the IQR beyond the exact quartiles."""
    counts = value_counts(df, {name: column(name) for name in measures})
    q1 = F.col("q1")
    q3 = F.col("q3")
    value = F.col("value")
    n = F.col("n")
    fences = exact_quantiles(counts, {"q1": 0.25, "q3": 0.75}).withColumns(
        {
            "low_fence": q1 - multiplier * (q3 - q1),
            "high_fence": q3 + multiplier * (q3 - q1),
        }
    )
    # The fences have one row per measure, so they are safe to broadcast.
    with_fences = _with_measure_placeholders(counts, measures).join(
        F.broadcast(fences), "measure_name", "left"
    )
    return with_fences.groupBy("measure_name").agg(
        total(F.when(value.isNotNull(), n)).alias("value_count"),
        *(
            F.first(name).alias(name)
            for name in ("q1", "q3", "low_fence", "high_fence")
        ),
        total(F.when(value < F.col("low_fence"), n)).alias("below_count"),
        total(F.when(value > F.col("high_fence"), n)).alias("above_count"),
    )


def measure_drift(
    base: DataFrame, delivery: DataFrame, fields: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compare two exports by the missing ratio of ``fields`` and ``measures`` and the distribution drift of ``measures``.

    ``cdf_gap`` is the exact two-sample Kolmogorov-Smirnov statistic. Each table is scanned once.
    """
    presence_markers = {
        name: F.when(column(name).isNotNull(), 0)
        for name in fields
        if name not in measures
    }
    all_measures = {**presence_markers, **{name: column(name) for name in measures}}
    combined = base.withColumn("_is_base", F.lit(True)).unionByName(
        delivery.withColumn("_is_base", F.lit(False)), allowMissingColumns=True
    )
    sides = {"base": F.count_if("_is_base"), "delivery": F.count_if(~F.col("_is_base"))}
    value = F.col("value")
    is_measure = F.col("measure_name").isin(*measures)
    counts = value_counts(combined, all_measures, sides).withColumns(
        {
            f"{side}_values": F.when(value.isNotNull(), F.col(side)).otherwise(0)
            for side in sides
        }
    )
    cumulative = running_totals(
        counts, ["value"], [f"{side}_values" for side in sides], by=["measure_name"]
    )

    def weighted_mean(side: str) -> Column:
        weighted_sum = F.sum(F.when(F.col(side) > 0, value * F.col(side)))
        return F.when(is_measure, F.try_divide(weighted_sum, F.sum(f"{side}_values")))

    base_cdf, delivery_cdf = (
        F.try_divide(f"{side}_values_so_far", f"{side}_values_total") for side in sides
    )
    return (
        _with_measure_placeholders(cumulative, all_measures)
        .groupBy("measure_name")
        .agg(
            *(
                safe_divide(F.sum(side) - F.sum(f"{side}_values"), F.sum(side)).alias(
                    f"{side}_missing_ratio"
                )
                for side in sides
            ),
            *(weighted_mean(side).alias(f"{side}_mean") for side in sides),
            F.when(is_measure, F.max(F.abs(base_cdf - delivery_cdf))).alias("cdf_gap"),
        )
        .withColumnRenamed("measure_name", "field_name")
    )


def _with_measure_placeholders(counts: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Add a placeholder row of nulls per measure, so every measure is reported even for an empty table."""
    placeholders = literal_table(
        counts.sparkSession, [(name,) for name in measures], "measure_name string"
    )
    return counts.unionByName(placeholders, allowMissingColumns=True)
