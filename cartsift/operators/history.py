"""Build a slowly changing dimension (SCD Type 2) history of account attributes from snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsift.functions.dates import leading_day
from cartsift.operators.joins import split_by_candidate_keys

STATE_COLUMNS = ("age", "income", "gender", "phone_number")


def daily_states(snapshots: DataFrame) -> DataFrame:
    """Return one ``state`` per ``id`` and login ``day``: that day's maximum, ordered by :data:`STATE_COLUMNS`."""
    day = leading_day(F.col("last_login")).alias("day")
    return _max_state_per_day(
        snapshots.select("id", day, F.struct(*STATE_COLUMNS).alias("state"))
    )


def assign_versions(states: DataFrame) -> DataFrame:
    """Assign a ``version_no`` to each day on which the state changes, with the next change date as ``valid_to``.

    With one row per day, an account's window partition is bounded by the number of days, not snapshots.
    """
    asc_window = Window.partitionBy("id").orderBy("day")
    changed_on = F.when(
        ~F.col("state").eqNullSafe(F.lag("state").over(asc_window)), F.col("day")
    )
    is_change = F.col("changed_on").isNotNull()
    desc_window = Window.partitionBy("id").orderBy(F.desc("day"))
    next_change = F.min("changed_on").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return states.withColumn("changed_on", changed_on).select(
        *states.columns,
        F.when(is_change, F.count("changed_on").over(asc_window))
        .cast("int")
        .alias("version_no"),
        F.when(is_change, next_change).alias("valid_to"),
    )


def merge_daily_states(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new or late-arriving daily states and rerun :func:`assign_versions`. Unaffected accounts are not shuffled."""
    affected, unaffected = split_by_candidate_keys(
        history, updates, F.xxhash64(F.col("id").cast("string"))
    )
    return assign_versions(
        _max_state_per_day(affected.select(updates.columns).union(updates))
    ).union(unaffected)


def versions(history: DataFrame) -> DataFrame:
    """Return one row per account and version, valid from its first day until the next version starts."""
    version_starts = history.filter(F.col("version_no").isNotNull())
    return version_starts.select(
        "id", "version_no", "state.*", F.col("day").alias("valid_from"), "valid_to"
    )


def _max_state_per_day(states: DataFrame) -> DataFrame:
    return states.groupBy("id", "day").agg(F.max("state").alias("state"))
