"""Upsert the results of a low-cardinality streaming aggregation into a versioned table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartsift.sources.versioned import VersionedTable
from cartsift.streaming.inbox import StreamingFileSource

# Each state store partition writes a file per micro-batch, which is needless overhead for a few thousand counters.
# Reading and pre-aggregating the input still uses the whole cluster.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def start_upsert_stream(
    inbox: StreamingFileSource,
    aggregates: DataFrame,
    key_cols: Sequence[str],
    table_path: str,
) -> StreamingQuery:
    """After each micro-batch, upsert the changed rows of ``aggregates`` into the table at ``table_path``.

    The rows contain totals rather than increments, so replaying a batch after a restart is idempotent.
    """
    table = VersionedTable(inbox.spark, table_path)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.replace(
            _upsert(table.read(), updates_df, key_cols) if table.exists else updates_df,
            batch=batch_id,
        )

    return inbox.start(
        aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch),
        _SMALL_STATE_SETTINGS,
    )


def _upsert(
    existing_df: DataFrame, updates_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    combined_df = existing_df.withColumn("_is_new", F.lit(False)).unionByName(
        updates_df.withColumn("_is_new", F.lit(True))
    )
    latest_values = [
        F.max_by(name, "_is_new").alias(name)
        for name in existing_df.columns
        if name not in key_cols
    ]
    return (
        combined_df.groupBy(*key_cols).agg(*latest_values).select(*existing_df.columns)
    )
