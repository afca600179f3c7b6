"""Upserts that keep the latest snapshot of each account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsift.functions.dates import leading_day
from cartsift.functions.expressions import column, named_struct
from cartsift.operators.joins import split_by_candidate_keys

UPSERT_OUTCOMES = ("inserted", "updated", "unchanged")
DELIVERED_ROWS_COLUMN = "_delivered_rows"


def upsert_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming rows into a table with one row per ``id``, adding an ``outcome`` from :data:`UPSERT_OUTCOMES`.

    Keeps the row with the latest login date, ranking null dates lowest. Ties prefer incoming rows, then the
    greatest row compared column by column. :data:`DELIVERED_ROWS_COLUMN` counts the incoming rows per id.
    Rows with a null id also collapse into one row, so that the caller can count them before dropping it.

    Existing rows that the key filter rules out as matches pass through without being sorted or shuffled.
    The rest are deduplicated with a max aggregate, which allows partial aggregation before the shuffle.
    """
    incoming = incoming.to(existing.schema)
    candidates, unmatched = split_by_candidate_keys(
        existing, incoming, F.xxhash64("id")
    )
    row = F.struct(*map(column, existing.columns))
    is_incoming = F.col("_delivered")
    combined = candidates.withColumn("_delivered", F.lit(False)).union(
        incoming.withColumn("_delivered", F.lit(True))
    )
    merged = combined.groupBy("id").agg(
        F.max(
            named_struct(
                day=leading_day(F.col("last_login")), delivered=is_incoming, row=row
            )
        )["row"].alias("after"),
        F.max(F.when(~is_incoming, row)).alias("before"),
        F.count_if(is_incoming).alias(DELIVERED_ROWS_COLUMN),
    )
    before, after = F.col("before"), F.col("after")
    outcome = (
        F.when(before.isNull(), "inserted")
        .when(before.eqNullSafe(after), "unchanged")
        .otherwise("updated")
    )
    unchanged = unmatched.select("*", F.lit("unchanged"), F.lit(0))
    return merged.select(
        "after.*", outcome.alias("outcome"), DELIVERED_ROWS_COLUMN
    ).union(unchanged)
