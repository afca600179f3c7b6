"""Streaming jobs for incoming orders. State stays small because it holds only counts per label and period."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartsift.operators import summaries
from cartsift.operators.associations import (
    DEFAULT_THRESHOLDS,
    Threshold,
    add_counts,
    count_cells,
    find_rules,
)
from cartsift.operators.orders import parse_order_lines
from cartsift.schemas import MINED_ORDER_SCHEMA
from cartsift.sources.parquet import write_parquet
from cartsift.sources.versioned import VersionedTable
from cartsift.streaming.inbox import StreamingFileSource
from cartsift.streaming.tables import start_upsert_stream
from cartsift.vocabulary import DEFAULT_LABELS, Labels


def maintain_rules(
    inbox: StreamingFileSource,
    table_path: str,
    rejects: str,
    labels: Labels = DEFAULT_LABELS,
    thresholds: Mapping[str, Threshold] = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Maintain a table of association rules over all JSON Lines orders so far, writing invalid lines to ``rejects``.

    Running counts are stored in the checkpoint directory with the last applied batch ID. The rules table
    is rebuilt from them after each micro-batch, which drops rules that no longer meet the thresholds.
    """
    counts_table = VersionedTable(inbox.spark, f"{inbox.checkpoint}/counts")
    rules_table = VersionedTable(inbox.spark, table_path)

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        invalid_line = F.when(F.col("items").isNull(), F.struct(*batch_df.columns))
        parsed_df = (
            parse_order_lines(batch_df, MINED_ORDER_SCHEMA)
            .select(*MINED_ORDER_SCHEMA.names, invalid_line.alias("line"))
            .persist()
        )
        try:
            write_parquet(
                parsed_df.filter(F.col("line").isNotNull()).select("line.*"),
                f"{rejects}/batch={batch_id}",
            )
            batch_counts = count_cells(parsed_df, labels)
            counts_table.replace(
                (
                    add_counts(counts_table.read(), batch_counts)
                    if counts_table.exists
                    else batch_counts
                ),
                batch=batch_id,
            )
        finally:
            parsed_df.unpersist()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > counts_table.progress.get("batch", -1):
            update_counts(batch_df, batch_id)
        rules_table.replace(find_rules(counts_table.read(), thresholds), batch=batch_id)

    return inbox.start(inbox.lines().writeStream.foreachBatch(process_batch))


def maintain_quarterly_counts(
    inbox: StreamingFileSource, table_path: str, labels: Labels = DEFAULT_LABELS
) -> StreamingQuery:
    """Maintain a table of item and high-value item counts per quarter and category from Parquet orders."""
    counts = summaries.quarterly_sales(inbox.rows(MINED_ORDER_SCHEMA), labels).drop(
        "total_price"
    )
    return start_upsert_stream(
        inbox, counts, ["purchase_year", "purchase_quarter", "category"], table_path
    )


def maintain_refund_windows(
    inbox: StreamingFileSource,
    table_path: str,
    labels: Labels = DEFAULT_LABELS,
    days: int = 7,
) -> StreamingQuery:
    """Maintain a table of sliding-window refund rates per payment method from Parquet orders."""
    refund_rates = summaries.refund_windows(
        inbox.rows(MINED_ORDER_SCHEMA), labels, days
    )
    return start_upsert_stream(
        inbox, refund_rates, ["window_start", "payment"], table_path
    )
