"""Small DataFrame helpers shared by all operators."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cartsift.functions.expressions import nested_literal, named_struct

Result = TypeVar("Result")

_MAX_PARTITIONS_PER_SPLIT = 8


def with_expensive_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns that are expensive to evaluate, such as parsed JSON.

    With ``withColumns``, Catalyst inlines the expression into every downstream filter on it, so a document
    would be parsed once per reference. The output of a single-row generator is computed exactly once, and
    filters on the other columns are still pushed down to the scan.
    """
    computed_df = df.select("*", named_struct(**columns).alias("_computed")).drop(
        *columns
    )
    return computed_df.selectExpr("*", "inline(array(_computed))").drop("_computed")


def aggregate_measures(
    df: DataFrame,
    label: str,
    measures: Mapping[str, Mapping[str, Column]],
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """Compute several sets of aggregates with the same schema in one pass and return each set as a row.

    ``measures`` maps each value of the ``label`` column to that row's aggregates, keyed by column name.
    """
    rows = [
        named_struct(**{label: F.lit(name)}, **aggregates)
        for name, aggregates in measures.items()
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*rows).alias("_rows"))
        .select("*", F.inline_outer("_rows"))
        .drop("_rows")
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, this needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(records, ArrayType(struct_type)))
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits to utilize the cluster, ahead of expensive work such as parsing.

    Larger inputs already have enough splits and are returned unchanged, without a shuffle.
    """
    num_splits = df.rdd.getNumPartitions()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min(parallelism, _MAX_PARTITIONS_PER_SPLIT * num_splits))
        if 0 < num_splits <= parallelism // 2
        else df
    )


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before an explode. The explicit count prevents AQE coalescing."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently. Useful when each one alone would underutilize the cluster."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
