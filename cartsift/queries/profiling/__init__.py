"""Data profiling and data quality queries for the user export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsift.functions.numbers import nan_to_null
from cartsift.operators import (
    cleaning,
    completeness,
    distributions,
    duplicates,
    json_fields,
    profiling,
)
from cartsift.operators.validity import (
    ASCII_LETTER,
    NUMERIC_MEASURES,
    with_numeric_measures,
)
from cartsift.plans import cleaning as jobs
from cartsift.schemas import REQUIRED_COLUMNS
from cartsift.sources.dataset import Dataset


def profile_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for all numeric and string columns and register the SQL view ``user_behavior``."""
    return jobs.profile(spark, Dataset(spark, data_dir).path("user_records")).table


def profile_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each path and type in the two JSON columns, for comparison with the declared schemas."""
    json_columns = ["purchase_history", "login_history"]
    return json_fields.json_field_profile(
        Dataset(spark, data_dir).users_to_parse(), json_columns
    )


def user_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the export's columns and types, and whether all required columns are present."""
    return profiling.schema_report(Dataset(spark, data_dir).users())


def preview_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row sample of the export, independent of file partitioning."""
    return profiling.preview(Dataset(spark, data_dir).users())


def required_column_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of three distinct values for each required column."""
    return profiling.sample_column_values(Dataset(spark, data_dir).users())


def check_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that all required columns exist, then count the nulls in each."""
    return jobs.check_missing(
        spark, Dataset(spark, data_dir).path("user_records")
    ).table


def users_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a null id, which all per-account jobs must exclude."""
    return completeness.null_rows(Dataset(spark, data_dir).users(), "id")


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each combination of missing required values."""
    return completeness.missing_patterns(Dataset(spark, data_dir).users())


def phone_letter_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alphabetic tokens that fail phone validation, to distinguish invalid values from ``x`` extensions."""
    return profiling.count_by_first_match(
        Dataset(spark, data_dir).users(), "phone_number", f"{ASCII_LETTER}+"
    )


def shard_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, incomplete rows and clean-row yield per export shard, to identify low-quality shards."""
    return cleaning.quality_by(Dataset(spark, data_dir).users_to_parse(), "shard")


def conflicting_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with conflicting attribute values, which full-row deduplication does not resolve."""
    attributes = {
        "age_values": F.col("age"),
        "income_values": nan_to_null(F.col("income")),
        "gender_values": F.col("gender"),
        "registration_values": F.col("registration_date"),
        "phone_values": F.col("phone_number"),
    }
    return duplicates.conflicting_keys(
        Dataset(spark, data_dir).users(), "id", attributes
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column, count the additional rows that deduplication would remove if it ignored that column."""
    return duplicates.near_duplicates(Dataset(spark, data_dir).users())


def statistical_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IQR outliers in each numeric field, which the fixed validation rules can miss."""
    users = with_numeric_measures(Dataset(spark, data_dir).users_to_parse())
    return distributions.iqr_outliers(users, NUMERIC_MEASURES)


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in missing values and numeric distributions between the export and the next delivery."""
    dataset = Dataset(spark, data_dir)
    baseline_df, delivery_df = map(
        with_numeric_measures, (dataset.users_to_parse(), dataset.delivery())
    )
    return distributions.measure_drift(
        baseline_df, delivery_df, REQUIRED_COLUMNS, NUMERIC_MEASURES
    )
