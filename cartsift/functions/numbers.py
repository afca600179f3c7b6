"""Ratios, sums and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Perform true division, returning 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), value)


def format_percent(count: Column, total_count: Column, decimals: int) -> Column:
    """Format ``count`` as a percentage of ``total_count``, e.g. ``7.50%``, rounding half to even.

    Uses decimal division because floating-point error can push an exact tie in either direction.
    """
    percent = F.try_divide(
        (count * 100).cast("decimal(19, 0)"), total_count.cast("decimal(19, 0)")
    )
    rounded = F.coalesce(F.bround(percent, decimals), F.lit(0)).cast(
        f"decimal(38, {decimals})"
    )
    return F.concat(rounded.cast("string"), F.lit("%"))


def thousands_text(count: Column) -> Column:
    """Format a count with thousands separators, e.g. ``12,345``."""
    return F.format_number(count, 0)
