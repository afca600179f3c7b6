"""Feature vectors for MLlib."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsift.sources.scratch import checkpoint_with_metric


def multi_hot(values: Column, categories: Sequence[str]) -> Column:
    """Multi-hot encode an array column: 1.0 for each of ``categories`` in ``values``, otherwise 0.0."""
    return F.array(
        *(F.array_contains(values, category) for category in categories)
    ).cast("array<double>")


def one_hot(column_name: str, categories: Sequence[str]) -> Column:
    """One-hot encode a column over ``categories``. Null and unseen values encode as all zeros."""
    return F.array(
        *(F.col(column_name).eqNullSafe(category) for category in categories)
    ).cast("array<double>")


def vector(*arrays: Column) -> Column:
    """Concatenate numeric arrays into one vector."""
    return array_to_vector(F.concat(*(array.cast("array<double>") for array in arrays)))


def aggregate_examples(
    examples: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame | None:
    """Group examples by ``keys``, with the row count as ``weight``. Return None if there are no examples.

    With coarse features the number of groups stops growing with the data, so iterative training
    costs the same regardless of input size.
    """
    aggregated = examples.groupBy(*keys).agg(F.count("*").alias("weight"), *aggregates)
    weighted_examples, row_count = checkpoint_with_metric(aggregated, F.count("*"))
    return weighted_examples if row_count else None
