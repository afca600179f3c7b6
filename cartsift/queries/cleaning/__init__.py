"""Queries that remove and report on duplicate, incomplete and invalid user rows."""

from pyspark.sql import DataFrame, SparkSession

from cartsift.functions.numbers import safe_divide
from cartsift.operators import cleaning, completeness, duplicates, validity
from cartsift.plans import cleaning as jobs
from cartsift.sources.dataset import Dataset
from cartsift.sources.scratch import new_scratch_path


def dedup_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the deduplication job and return the distinct user rows."""
    return jobs.deduplicate(
        spark,
        _user_export_path(spark, data_dir),
        new_scratch_path(spark, "distinct-users"),
    ).table


def dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the export."""
    return duplicates.duplicate_summary(Dataset(spark, data_dir).users())


def remove_incomplete_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user rows with no missing required values."""
    return jobs.remove_incomplete(spark, _user_export_path(spark, data_dir)).table


def incomplete_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with at least one missing required value."""
    return completeness.incomplete_summary(Dataset(spark, data_dir).users())


def quarantine_incomplete_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine incomplete rows and return them with their missing required fields."""
    return jobs.quarantine_incomplete(
        spark,
        _user_export_path(spark, data_dir),
        new_scratch_path(spark, "incomplete-users"),
    ).table


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user rows, imputing missing age, income and gender with typical values."""
    return completeness.impute_missing_values(Dataset(spark, data_dir).users())


def remove_outlier_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the outlier job and return the rows that pass all six validation rules."""
    return jobs.remove_outliers(
        spark,
        _user_export_path(spark, data_dir),
        new_scratch_path(spark, "valid-users"),
    ).table


def violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each validation rule, count violations and rows where the rule cannot be evaluated."""
    counts = validity.rule_counts(
        validity.validate_users(Dataset(spark, data_dir).users_to_parse())
    )
    return counts.withColumn(
        "violation_ratio", safe_divide("violations", "row_count")
    ).drop("row_count")


def violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total rule violations with the number of rows the outlier job drops."""
    validated = validity.validate_users(Dataset(spark, data_dir).users_to_parse())
    return validated.agg(*validity.violation_aggregates(validated))


def quarantine_outlier_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows the outlier job drops and return them with their failed rules."""
    return jobs.quarantine_outliers(
        spark,
        _user_export_path(spark, data_dir),
        new_scratch_path(spark, "invalid-users"),
    ).table


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cleaning job and return the distinct, complete and valid user rows."""
    return jobs.clean(
        spark,
        _user_export_path(spark, data_dir),
        new_scratch_path(spark, "clean-users"),
    ).table


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning stage when the stages run in sequence."""
    return cleaning.funnel(Dataset(spark, data_dir).users_to_parse())


def _user_export_path(spark: SparkSession, data_dir: str) -> str:
    return Dataset(spark, data_dir).path("user_records")
