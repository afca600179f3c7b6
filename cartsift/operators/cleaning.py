"""The three-stage cleaning pipeline: deduplicate, drop incomplete rows, then drop rows that fail validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsift.functions.expressions import named_struct
from cartsift.functions.hashing import row_fingerprint
from cartsift.functions.numbers import safe_divide, thousands_text, total
from cartsift.operators.completeness import drop_incomplete, is_complete
from cartsift.operators.duplicates import COPIES, count_copies
from cartsift.operators.validity import (
    RULE_RESULTS_COLUMN,
    Rules,
    is_valid,
    validate_users,
    filter_valid_rows,
)
from cartsift.schemas import REQUIRED_COLUMNS

STAGES = ("duplicates", "incomplete", "outliers")
IS_COMPLETE = "_is_complete"
IS_CLEAN = "_is_clean"


def filter_clean_rows(
    users: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    rules: Rules | None = None,
) -> DataFrame:
    """Return the complete rows that pass every rule, including duplicates. Needs no shuffle and supports streaming."""
    return filter_valid_rows(validate_users(drop_incomplete(users, required), rules))


def clean_rows(
    users: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    rules: Rules | None = None,
) -> DataFrame:
    """Return the deduplicated clean rows. The stages commute, so bad rows are filtered out before the shuffle."""
    return filter_clean_rows(users, required, rules).distinct()


def with_quality_flags(
    users: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    rules: Rules | None = None,
) -> DataFrame:
    """Add the JSON-derived measures and the :data:`IS_COMPLETE` and :data:`IS_CLEAN` flags to every row."""
    complete = is_complete(users, required)
    validated = validate_users(users, rules)
    return validated.withColumns(
        {IS_COMPLETE: complete, IS_CLEAN: complete & is_valid(validated)}
    ).drop(RULE_RESULTS_COLUMN)


def funnel_stages() -> Column:
    """Aggregate distinct rows with quality flags and :data:`COPIES` into one struct of row counts per stage."""
    row_counts = [
        total(COPIES),
        F.count("*"),
        F.count_if(IS_COMPLETE),
        F.count_if(IS_CLEAN),
    ]
    stages = [
        named_struct(
            stage_no=F.lit(stage_no),
            stage=F.lit(stage),
            rows_in=rows_in,
            rows_out=rows_out,
            removed=rows_in - rows_out,
            removed_ratio=safe_divide(rows_in - rows_out, rows_in),
        )
        for stage_no, (stage, rows_in, rows_out) in enumerate(
            zip(STAGES, row_counts, row_counts[1:]), 1
        )
    ]
    return F.array(*stages).alias("stages")


def funnel(
    users: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    rules: Rules | None = None,
) -> DataFrame:
    """Count the rows each stage would remove when the stages run in sequence, using a single scan."""
    stages = (
        _count_flagged_copies(users, required, rules)
        .agg(funnel_stages())
        .select(F.inline_outer("stages"))
    )
    return stages.withColumn("removed_text", thousands_text(F.col("removed")))


def quality_by(
    users: DataFrame,
    group_col: str,
    required: Sequence[str] = REQUIRED_COLUMNS,
    rules: Rules | None = None,
) -> DataFrame:
    """Return duplicate, incomplete and distinct clean row counts and the clean ratio, grouped by ``group_col``."""
    row_count = F.sum(COPIES)
    clean_count = F.count_if(IS_CLEAN)
    return (
        _count_flagged_copies(users, required, rules, group_col)
        .groupBy(group_col)
        .agg(
            row_count.alias("row_count"),
            (row_count - F.count("*")).alias("duplicate_rows"),
            total(F.when(~F.col(IS_COMPLETE), F.col(COPIES))).alias("incomplete_rows"),
            clean_count.alias("clean_rows"),
            safe_divide(clean_count, row_count).alias("clean_ratio"),
        )
    )


def _count_flagged_copies(
    users: DataFrame, required: Sequence[str], rules: Rules | None, *group_cols: str
) -> DataFrame:
    flagged = with_quality_flags(users, required, rules)
    return count_copies(
        flagged.select(
            *group_cols, *row_fingerprint(users.columns), IS_COMPLETE, IS_CLEAN
        )
    )
