"""Jobs that profile and clean a user export.

``source`` is a Parquet file, folder or glob. ``target`` is a folder whose existing content is
overwritten. Jobs that write output scan their input once, collecting metrics during the write.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsift.functions.expressions import column, named_struct
from cartsift.functions.frames import spread
from cartsift.functions.numbers import safe_divide, total
from cartsift.operators import cleaning, completeness, profiling, validity
from cartsift.operators.duplicates import COPIES, count_copies
from cartsift.operators.validity import Rules
from cartsift.plans.results import JobResult, finish_job, observe_metrics
from cartsift.schemas import REQUIRED_COLUMNS
from cartsift.sources.files import require_disjoint_paths
from cartsift.sources.parquet import read_parquet, write_parquet


def profile(
    spark: SparkSession, source: str, view: str = "user_behavior", shown_rows: int = 5
) -> JobResult:
    """Register the export as a temporary ``view``, report its schema and sample rows, and compute column statistics."""
    users = read_parquet(spark, source)
    users.createOrReplaceTempView(view)
    statistics = profiling.column_statistics(users)
    return finish_job(
        "profile",
        statistics,
        view=view,
        columns=dict(users.dtypes),
        rows=users.take(shown_rows),
    )


def check_missing(
    spark: SparkSession, source: str, required: Sequence[str] = REQUIRED_COLUMNS
) -> JobResult:
    """Check that the required columns exist and report sample values and null counts for each."""
    users = profiling.require_columns(read_parquet(spark, source), required)
    sample_rows = users.select(
        *(F.coalesce(column(name).cast("string"), F.lit("NULL")) for name in required)
    ).take(3)
    examples = {
        name: [row[index] for row in sample_rows] for index, name in enumerate(required)
    }
    return finish_job(
        "check_missing", profiling.null_profile(users, required), examples=examples
    )


def deduplicate(spark: SparkSession, source: str, target: str) -> JobResult:
    """Write the distinct rows and report how many duplicates were removed."""
    distinct_rows, observation = observe_metrics(
        count_copies(_read(spark, source, target)),
        *profiling.row_removal_metrics(total(COPIES), F.count("*"))
    )
    output = write_parquet(distinct_rows.drop(COPIES), target)
    return finish_job("deduplicate", output, **observation.get)


def remove_incomplete(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> JobResult:
    """Drop rows missing a required value and report null and removal counts. Write only if ``target`` is set."""
    users = _read(spark, source, target) if target else read_parquet(spark, source)
    row_count = F.count("*")
    complete_count = F.count_if(completeness.is_complete(users, required))
    null_counts = {name: row_count - F.count(column(name)) for name in required}
    null_metrics = named_struct(
        **{
            name: named_struct(null_count=n, null_ratio=safe_divide(n, row_count))
            for name, n in null_counts.items()
        }
    )
    metrics = [
        null_metrics.alias("nulls"),
        *profiling.row_removal_metrics(row_count, complete_count),
    ]
    if not target:
        complete_rows = completeness.drop_incomplete(users, required)
        return finish_job(
            "remove_incomplete", complete_rows, **users.agg(*metrics).first().asDict()
        )
    users, observation = observe_metrics(users, *metrics)
    output = write_parquet(completeness.drop_incomplete(users, required), target)
    return finish_job("remove_incomplete", output, **observation.get)


def remove_outliers(
    spark: SparkSession,
    source: str,
    target: str,
    rules: Rules | None = None,
    keep_unknown: bool = False,
) -> JobResult:
    """Write the rows that pass every validation rule and report violations per rule and removal counts."""
    validated = validity.validate_users(spread(_read(spark, source, target)), rules)
    violation_counts = {
        name: F.count_if(result)
        for name, result in validity.get_rule_results(validated).items()
    }
    rule_metrics = named_struct(
        **{
            name: named_struct(hits=n, hit_ratio=safe_divide(n, F.count("*")))
            for name, n in violation_counts.items()
        }
    )
    validated, observation = observe_metrics(
        validated,
        rule_metrics.alias("rules"),
        *validity.violation_aggregates(validated, keep_unknown)
    )
    output = write_parquet(validity.filter_valid_rows(validated, keep_unknown), target)
    return finish_job("remove_outliers", output, **observation.get)


def clean(
    spark: SparkSession,
    source: str,
    target: str,
    required: Sequence[str] = REQUIRED_COLUMNS,
    rules: Rules | None = None,
) -> JobResult:
    """Remove duplicate, incomplete and invalid rows with one scan and one shuffle; report metrics for each stage."""
    flagged = cleaning.with_quality_flags(
        count_copies(_read(spark, source, target)), required, rules
    )
    flagged, observation = observe_metrics(flagged, cleaning.funnel_stages())
    clean_rows = flagged.filter(cleaning.IS_CLEAN).drop(
        COPIES, cleaning.IS_COMPLETE, cleaning.IS_CLEAN
    )
    output = write_parquet(clean_rows, target)
    return finish_job("clean", output, **observation.get)


def quarantine_incomplete(
    spark: SparkSession,
    source: str,
    target: str,
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> JobResult:
    """Quarantine rows missing a required value, listing the missing columns for each."""
    rejected = completeness.incomplete_rows(_read(spark, source, target), required)
    return write_quarantine("quarantine_incomplete", rejected, target)


def quarantine_outliers(
    spark: SparkSession,
    source: str,
    target: str,
    rules: Rules | None = None,
    keep_unknown: bool = False,
) -> JobResult:
    """Quarantine the rows that outlier removal drops, listing the failed rules for each."""
    rejected = validity.filter_invalid_rows(
        validity.validate_users(spread(_read(spark, source, target)), rules),
        keep_unknown,
    )
    return write_quarantine("quarantine_outliers", rejected, target)


def write_quarantine(job_name: str, rejected: DataFrame, target: str) -> JobResult:
    """Write rejected rows for inspection and report the row count."""
    rejected, observation = observe_metrics(
        rejected, F.count("*").alias("quarantined_rows")
    )
    output = write_parquet(rejected, target)
    return finish_job(job_name, output, **observation.get)


def _read(spark: SparkSession, source: str, target: str) -> DataFrame:
    require_disjoint_paths(spark, source, target)
    return read_parquet(spark, source)
