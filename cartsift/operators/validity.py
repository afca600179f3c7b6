"""Validation rules for user rows.

A rule is a named condition that is true for an invalid row, false for a valid one and null when the
result is unknown. :func:`validate_users` evaluates each rule once; the other functions read its results.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsift.functions.dates import leading_day
from cartsift.functions.documents import with_json_number
from cartsift.functions.expressions import any_of, names_where, named_struct
from cartsift.functions.frames import aggregate_measures, with_expensive_columns
from cartsift.functions.numbers import safe_divide
from cartsift.operators.profiling import require_columns

MIN_AGE = 0
MAX_AGE = 120
ASCII_LETTER = "[a-zA-Z]"
RULE_RESULTS_COLUMN = "_verdicts"
NUMERIC_MEASURES = ("age", "income", "avg_price", "login_count")

# The columns that the default rules read.
RULE_COLUMNS = (
    "age",
    "income",
    "purchase_history",
    "login_history",
    "registration_date",
    "last_login",
    "phone_number",
)

Rules = Mapping[str, Column]


def build_user_rules(
    min_age: int = MIN_AGE,
    max_age: int = MAX_AGE,
    invalid_phone_pattern: str = ASCII_LETTER,
) -> dict[str, Column]:
    """Build the six default rules. Age limits are inclusive; zero amounts, NaN and a same-day login are valid."""
    return {
        "age": ~F.col("age").between(min_age, max_age),
        "income": F.col("income") < 0,
        "avg_price": F.col("purchase_avg_price") < 0,
        "login_count": F.col("login_count") < 0,
        "date_order": leading_day(F.col("registration_date"))
        > leading_day(F.col("last_login")),
        "phone": F.col("phone_number").rlike(invalid_phone_pattern),
    }


def with_login_count(users: DataFrame) -> DataFrame:
    """Add the integer ``login_count`` from the JSON in ``login_history``."""
    return with_json_number(
        users, "login_count", F.col("login_history"), "login_count", "int"
    )


def with_json_measures(
    users: DataFrame, price_column: str = "purchase_avg_price"
) -> DataFrame:
    """Extract the purchase's ``avg_price`` and the ``login_count`` from JSON into numeric columns."""
    return with_login_count(
        with_json_number(users, price_column, F.col("purchase_history"), "avg_price")
    )


def with_numeric_measures(users: DataFrame) -> DataFrame:
    """Add the JSON measures so that all :data:`NUMERIC_MEASURES` are available as columns."""
    return with_json_measures(users, price_column="avg_price")


def validate_users(users: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Add the JSON measures, which rules may reference, and a struct with the result of every rule."""
    if rules is None:
        require_columns(users, RULE_COLUMNS)
        rules = build_user_rules()
    return with_rule_results(with_json_measures(users), rules)


def with_rule_results(df: DataFrame, rules: Rules) -> DataFrame:
    """Evaluate rules against the existing columns of any DataFrame and add the results as a struct."""
    return with_expensive_columns(df, **{RULE_RESULTS_COLUMN: named_struct(**rules)})


def get_rule_results(validated: DataFrame) -> dict[str, Column]:
    """Return each rule's result column, keyed by rule name."""
    return {
        name: F.col(RULE_RESULTS_COLUMN)[name]
        for name in validated.schema[RULE_RESULTS_COLUMN].dataType.names
    }


def is_valid(validated: DataFrame, keep_unknown: bool = False) -> Column:
    """Return whether a row violates no rule. A null result fails the row unless ``keep_unknown`` is set."""
    return F.coalesce(
        ~any_of(get_rule_results(validated).values()), F.lit(keep_unknown)
    )


def filter_valid_rows(validated: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Return the rows that pass every rule."""
    return validated.filter(is_valid(validated, keep_unknown)).drop(RULE_RESULTS_COLUMN)


def filter_invalid_rows(validated: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Return the rows that :func:`filter_valid_rows` drops, listing each row's violated and unknown rules."""
    rule_results = get_rule_results(validated)
    reasons = {
        "broken_rules": names_where(rule_results),
        "unknown_rules": names_where(
            {name: result.isNull() for name, result in rule_results.items()}
        ),
    }
    rejected = validated.filter(~is_valid(validated, keep_unknown))
    return rejected.withColumns(reasons).drop(
        RULE_RESULTS_COLUMN, "purchase_avg_price", "login_count"
    )


def rule_counts(validated: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Count total rows, violations and unknown results per rule and group."""
    counts = {
        name: {
            "row_count": F.count("*"),
            "violations": F.count_if(result),
            "unknown_rows": F.count_if(result.isNull()),
        }
        for name, result in get_rule_results(validated).items()
    }
    return aggregate_measures(validated, "rule_name", counts, by)


def violation_aggregates(
    validated: DataFrame, keep_unknown: bool = False
) -> list[Column]:
    """Return aggregates that reconcile the total violation count with the number of rows removed.

    A row can violate several rules, and a row with no violations can still be dropped for an unknown result.
    """
    rule_results = get_rule_results(validated).values()
    row_count = F.count("*")
    valid_count = F.count_if(is_valid(validated, keep_unknown))
    violation_count = sum((F.count_if(result) for result in rule_results), F.lit(0))
    return [
        row_count.alias("rows_before"),
        violation_count.alias("rule_hits"),
        safe_divide(violation_count, row_count).alias("hit_ratio"),
        F.count_if(any_of(rule_results)).alias("violating_rows"),
        F.count_if(any_of(rule_results).isNull()).alias("unknown_rows"),
        (row_count - valid_count).alias("removed"),
        valid_count.alias("rows_after"),
    ]
