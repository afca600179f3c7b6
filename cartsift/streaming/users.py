"""Streaming jobs that process incoming Parquet files of user records."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartsift.functions.dates import leading_day, month_name
from cartsift.functions.hashing import DIGEST, row_digest
from cartsift.operators.catalog import ProductLookup
from cartsift.operators.cleaning import filter_clean_rows
from cartsift.operators.purchases import (
    match_purchases,
    extract_orders,
    rejected_purchases,
)
from cartsift.operators.validity import validate_users, rule_counts
from cartsift.schemas import USER_SCHEMA
from cartsift.sources.parquet import write_parquet
from cartsift.sources.text import write_orders
from cartsift.streaming.inbox import StreamingFileSource
from cartsift.streaming.tables import start_upsert_stream

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def clean_users(
    inbox: StreamingFileSource, target: str, schema: StructType = USER_SCHEMA
) -> StreamingQuery:
    """Deduplicate clean rows across the entire stream and append them to a Parquet directory exactly once.

    The job stores a 32-byte digest per distinct row. This state is unbounded, so it is kept on disk in
    RocksDB unless the session already configures a state store provider.
    """
    clean_df = filter_clean_rows(inbox.rows(schema)).select("*", row_digest(schema))
    deduplicated_df = (
        _deduplicate_within_batches(clean_df).dropDuplicates([DIGEST]).drop(DIGEST)
    )
    state_store_conf = {
        _STATE_STORE_PROVIDER_KEY: inbox.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        or _ROCKSDB_PROVIDER
    }
    return inbox.start(
        deduplicated_df.writeStream.format("parquet").option("path", target),
        state_store_conf,
    )


def monitor_quality(
    inbox: StreamingFileSource, table_path: str, schema: StructType = USER_SCHEMA
) -> StreamingQuery:
    """Upsert total, hit and undecided row counts into a table keyed by last-login month and validation rule."""
    login_month = F.coalesce(
        month_name(leading_day(F.col("last_login"))), F.lit("unknown")
    ).alias("login_month")
    counts_df = rule_counts(validate_users(inbox.rows(schema)), by=[login_month])
    return start_upsert_stream(
        inbox, counts_df, ["login_month", "rule_name"], table_path
    )


def build_orders(
    inbox: StreamingFileSource,
    lookup: ProductLookup,
    target: str,
    rejects: str,
    schema: StructType = USER_SCHEMA,
) -> StreamingQuery:
    """Append enriched JSON Lines orders to ``target``, and rows with unparseable purchases to ``rejects``.

    Each micro-batch overwrites its own ``batch=N`` partition in both locations, so retries are idempotent.
    """

    def write_batch(users_df: DataFrame, batch_id: int) -> None:
        matched_df = match_purchases(users_df, lookup, keep=users_df.columns)
        rejected_row = F.when(F.col("item_ids").isNull(), F.struct(*users_df.columns))
        parsed_df = (
            matched_df.withColumn("rejected_row", rejected_row)
            .drop(*users_df.columns)
            .persist()
        )
        try:
            write_orders(extract_orders(parsed_df), f"{target}/batch={batch_id}")
            rejected_df = parsed_df.filter(F.col("rejected_row").isNotNull()).select(
                "rejected_row.*"
            )
            write_parquet(
                rejected_purchases(rejected_df), f"{rejects}/batch={batch_id}"
            )
        finally:
            parsed_df.unpersist()

    return inbox.start(inbox.rows(schema).writeStream.foreachBatch(write_batch))


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch by digest before the shuffle.

    Streaming ``dropDuplicates`` does no map-side deduplication, so a heavily duplicated row would overload one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch.column(DIGEST)
            yield batch.take(pc.index_in(pc.unique(digests), value_set=digests))

    return df.mapInArrow(deduplicate_batches, df.schema)
