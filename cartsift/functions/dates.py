"""Date parsing and formatting. Results are independent of the session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STARTS_WITH_YEAR = r"^\s*(?!0000)\d{4}(?!\d)"
_YEAR_MONTH_DAY = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"


def leading_day(value: Column) -> Column:
    """Parse the ``yyyy-M-d`` prefix of a date, timestamp or string, returning null if there is none.

    Any trailing time or offset is ignored. A bare ``yyyy`` or ``yyyy-M`` resolves to the first day of that period.
    """
    text = value.cast("string")
    return F.when(text.rlike(_STARTS_WITH_YEAR), text.try_cast("date"))


def exact_day(text: Column) -> Column:
    """Parse a string that is exactly a valid ``yyyy-M-d`` date (zero padding optional); otherwise return null."""
    return F.when(text.rlike(_YEAR_MONTH_DAY), text.try_cast("date"))


def month_name(day: Column) -> Column:
    """Format a date as its year and month, e.g. ``2023-04``."""
    return F.substring(day.cast("string"), 1, 7)


def quarter_name(day: Column) -> Column:
    """Format a date as its year and calendar quarter, e.g. ``2023-Q4``."""
    return F.concat(
        F.lpad(F.year(day).cast("string"), 4, "0"),
        F.lit("-Q"),
        F.quarter(day).cast("string"),
    )
