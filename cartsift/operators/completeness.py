"""Detect and handle missing required values. Null and NaN count as missing; empty or malformed strings do not."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cartsift.functions.expressions import all_of, any_of, column, names_where
from cartsift.operators.distributions import exact_quantiles, value_counts
from cartsift.operators.profiling import row_removal_metrics, require_columns
from cartsift.operators.validity import MAX_AGE, MIN_AGE
from cartsift.schemas import REQUIRED_COLUMNS


def missing_flags(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> dict[str, Column]:
    """Map each required column to a predicate that is true when its value is missing."""
    schema = require_columns(df, required).schema

    def is_missing(name: str) -> Column:
        value = column(name)
        is_float = isinstance(schema[name].dataType, (FloatType, DoubleType))
        return value.isNull() | F.isnan(value) if is_float else value.isNull()

    return {name: is_missing(name) for name in required}


def is_complete(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return a predicate that is true when a row of ``df`` has every required value."""
    return all_of(~missing for missing in missing_flags(df, required).values())


def drop_incomplete(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows that are missing any required value."""
    return df.filter(is_complete(df, required))


def incomplete_rows(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return the rows that :func:`drop_incomplete` removes, each with the names of its missing columns."""
    flags = missing_flags(df, required)
    return df.filter(any_of(flags.values())).withColumn(
        "missing_columns", names_where(flags)
    )


def null_rows(df: DataFrame, column_name: str) -> DataFrame:
    """Return the rows where the given column is null, matching the rows counted by the null profile."""
    return df.filter(column(column_name).isNull())


def incomplete_summary(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return a single-row summary of how many rows :func:`drop_incomplete` would remove."""
    return df.agg(
        *row_removal_metrics(F.count("*"), F.count_if(is_complete(df, required)))
    )


def missing_patterns(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Count the rows for each combination of missing required columns. Complete rows have the empty pattern."""
    flags = missing_flags(df, required)
    missing_count = sum((flag.cast("int") for flag in flags.values()), F.lit(0))
    patterns = df.groupBy(
        names_where(flags).alias("pattern"), missing_count.alias("missing_count")
    )
    pattern_counts = patterns.agg(F.count("*").alias("row_count"))
    # The unpartitioned window has at most one row per subset of the required columns, regardless of table size.
    return pattern_counts.withColumn(
        "row_share", F.col("row_count") / F.sum("row_count").over(Window.partitionBy())
    )


def impute_missing_values(users: DataFrame) -> DataFrame:
    """Impute missing ages and incomes with the median of the valid values, and missing genders with the mode.

    Medians are exact and use the lower middle value for an even count. Existing values are left
    unchanged, even if invalid. ``filled_count`` is the number of values imputed in the row.
    """
    age, income = F.col("age"), F.col("income")
    valid_values = {
        "age": F.when(age.between(MIN_AGE, MAX_AGE), age),
        "income": F.when(income >= 0, income),
    }
    medians = exact_quantiles(value_counts(users, valid_values), {"median": 0.5})
    fill_values = {
        row.measure_name: row.median
        for row in medians.collect()
        if row.median is not None
    }

    gender_counts = users.filter(F.col("gender").isNotNull()).groupBy("gender").count()
    if mode_row := gender_counts.orderBy(F.desc("count"), "gender").first():
        fill_values["gender"] = mode_row.gender

    flags = missing_flags(users, list(fill_values))
    imputed = {
        name: F.when(
            flags[name], F.lit(value).cast(users.schema[name].dataType)
        ).otherwise(F.col(name))
        for name, value in fill_values.items()
    }
    return users.withColumns(
        {
            **imputed,
            "filled_count": sum(
                (flag.cast("int") for flag in flags.values()), F.lit(0)
            ),
        }
    )
