"""Building blocks for column expressions."""

import json
import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def column(name: str) -> Column:
    """Reference a top-level column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def named_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def nested_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a nested literal that is sent to the JVM as a single JSON string and parsed once during query planning."""
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with three-valued OR. Return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with three-valued AND. Return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, preserving order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def comma_list(values: Column) -> Column:
    """Join the non-null elements of an array with commas, preserving order."""
    return F.array_join(values.cast("array<string>"), ",")
