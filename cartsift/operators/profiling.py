"""Table profiling: schema reports, row previews and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from cartsift.errors import InputError
from cartsift.functions.expressions import column, named_struct
from cartsift.functions.frames import aggregate_measures, literal_table
from cartsift.functions.numbers import format_percent, safe_divide
from cartsift.schemas import REQUIRED_COLUMNS


def require_columns(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return ``df``, or raise :class:`InputError` listing all missing required columns. Names are case-sensitive."""
    if missing := [name for name in required if name not in df.columns]:
        raise InputError(f"Required columns are absent: {', '.join(missing)}")
    return df


def schema_report(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Describe the schema with one row per column, plus one per missing required column."""
    present = [
        (
            field.name,
            position,
            field.dataType.simpleString(),
            field.nullable,
            field.name in required,
            True,
        )
        for position, field in enumerate(df.schema, 1)
    ]
    missing = [
        (name, None, None, None, True, False)
        for name in required
        if name not in df.columns
    ]
    return literal_table(
        df.sparkSession,
        present + missing,
        "column_name string, position int, data_type string, nullable boolean, is_required boolean, is_present boolean",
    )


def column_statistics(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max per numeric or string column, in one scan."""
    null_double = F.lit(None).cast("double")
    null_string = F.lit(None).cast("string")

    def build_aggregates(field: StructField) -> dict[str, Column]:
        value = column(field.name)
        is_numeric = isinstance(field.dataType, NumericType)
        return {
            "value_count": F.count(value),
            "mean": F.avg(value.cast("double")) if is_numeric else null_double,
            "stddev": F.stddev_samp(value) if is_numeric else null_double,
            "min_number": F.min(value).cast("double") if is_numeric else null_double,
            "max_number": F.max(value).cast("double") if is_numeric else null_double,
            "min_text": null_string if is_numeric else F.min(value),
            "max_text": null_string if is_numeric else F.max(value),
        }

    fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, (NumericType, StringType))
    ]
    return aggregate_measures(
        df, "column_name", {field.name: build_aggregates(field) for field in fields}
    )


def null_profile(
    df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS, decimals: int = 4
) -> DataFrame:
    """Compute each column's null count and null ratio in one scan. NaN and empty strings count as non-null."""
    row_count = F.count("*")
    counts = {
        name: {"total_rows": row_count, "null_count": row_count - F.count(column(name))}
        for name in columns
    }
    return aggregate_measures(df, "column_name", counts).withColumns(
        {
            "null_ratio": safe_divide("null_count", "total_rows"),
            "null_percent": format_percent(
                F.col("null_count"), F.col("total_rows"), decimals
            ),
        }
    )


def preview(df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first rows sorted by every column, nulls last, so the result is independent of file layout."""
    sort_keys = [column(name).asc_nulls_last() for name in df.columns]
    first_rows = df.orderBy(*sort_keys).limit(limit)
    return first_rows.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("position"), "*"
    )


def sample_column_values(
    df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS, limit: int = 3
) -> DataFrame:
    """Sample distinct values of each column as strings: ``NULL`` first if present, then by ascending hash.

    The sample is pseudorandom but deterministic across runs. Only hashes are shuffled to select it.
    """
    cells = (
        named_struct(column_name=F.lit(name), example=column(name).cast("string"))
        for name in columns
    )
    sample_key = F.when(F.col("example").isNull(), -(2**63)).otherwise(
        F.xxhash64("example")
    )
    values = df.select(F.inline(F.array(*cells))).withColumn("draw", sample_key)
    position = F.row_number().over(Window.partitionBy("column_name").orderBy("draw"))
    ranked = (
        values.select("column_name", "draw").distinct().withColumn("position", position)
    )
    sampled = values.join(
        F.broadcast(ranked.filter(F.col("position") <= limit)), ["column_name", "draw"]
    )
    return (
        sampled.select("column_name", "position", "example").distinct().fillna("NULL")
    )


def count_by_first_match(df: DataFrame, column_name: str, pattern: str) -> DataFrame:
    """Count the rows in which a string column matches ``pattern``, grouped by the first match."""
    matches = df.select(
        F.regexp_extract(column(column_name), pattern, 0).alias("first_match")
    )
    return (
        matches.filter(F.col("first_match") != "")
        .groupBy("first_match")
        .agg(F.count("*").alias("row_count"))
    )


def row_removal_metrics(rows_before: Column, rows_after: Column) -> list[Column]:
    """Return the metric columns that every cleaning step uses to report removed rows."""
    removed = rows_before - rows_after
    return [
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        removed.alias("removed"),
        safe_divide(removed, rows_before).alias("removed_ratio"),
    ]
