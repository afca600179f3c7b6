"""Distributed building blocks shared by the corpus operators.

Hot keys are always reduced by partial aggregation, split into ranges or tiles, or joined to a DataFrame with
one row per key. That DataFrame is checkpointed first: adaptive query execution can only split a skewed join
if both of its inputs come directly from a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsift.functions.expressions import column
from cartsift.operators.joins import lookup_join, split_by_candidate_keys
from cartsift.sources.scratch import checkpoint_with_metric, new_scratch_path

# Key texts by doc_id and content hash, so that a result is never joined to a different text with the same id.
TEXT_KEY = ["doc_id", "text_hash"]

_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.enable.dictionary": "false",
}


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with an operator's own columns."""
    return F.struct(*map(column, df.columns)).alias("row")


def key_documents(docs: DataFrame) -> DataFrame:
    """Return the :data:`TEXT_KEY` columns and the :func:`row_struct` of every document."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("text_hash"),
        row_struct(docs),
    )


def with_texts(keys_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto rows that are unique by :data:`TEXT_KEY`. Most unmatched texts are dropped before the shuffle."""
    texts_df = key_documents(docs).select(*TEXT_KEY, "row.text")
    return (
        split_by_candidate_keys(texts_df, keys_df, "doc_id")[0]
        .dropDuplicates(TEXT_KEY)
        .join(keys_df, TEXT_KEY)
    )


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows as Parquet to the shared scratch directory. Unlike a checkpoint, the result supports column pruning."""
    return write_and_reload(df, new_scratch_path(df.sparkSession, purpose))


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    df.write.options(**_TABLE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sparse_join(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Inner join on an integer key, optimized for low match rates. ``lookup`` is read twice."""
    return split_by_candidate_keys(df, lookup, join_key)[0].join(lookup, join_key)


def with_prefix_sum(
    df: DataFrame,
    name: str,
    amount: Column,
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` within each ``by`` group. The ``by`` columns must not be null.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned, each partition is
    summed independently, and only the partition totals are combined. ``order_by`` must be unique within a group.
    """
    partitioned_df = df.repartitionByRange(*by, *order_by).withColumns(
        {"_amount": amount, "_range": F.spark_partition_id()}
    )
    # Range boundaries are resampled on every execution of a plan, and both consumers below must see the same ones.
    partitioned_df, max_partition_id = checkpoint_with_metric(
        partitioned_df, F.max("_range")
    )

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("_amount").over(window), F.lit(0))

    # Only a partition's first group can start in an earlier partition, so there is at most one offset per partition.
    totals_df = partitioned_df.groupBy("_range", *by).agg(
        F.sum("_amount").alias("_amount")
    )
    offsets_df = totals_df.select(
        "_range", *by, sum_preceding(by, ["_range"]).alias("_carry")
    ).filter(F.col("_carry") != 0)
    return (
        partitioned_df.repartitionById((max_partition_id or 0) + 1, "_range")
        .withColumn("_within", sum_preceding(["_range", *by], order_by))
        .join(F.broadcast(offsets_df), ["_range", *by], "left")
        .select(
            *df.columns, (F.col("_within") + F.coalesce("_carry", F.lit(0))).alias(name)
        )
    )


def assign_join_tiles(
    left: DataFrame, right: DataFrame, group_col: str, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Add a ``tile`` column to both sides, so that each left-right pair of rows in a group shares exactly one tile.

    A tile holds at most about ``tile_rows`` rows from each side. Most groups fit in one tile. A skewed group is
    split by a hash of the ``id`` column into a grid of tiles that are processed by different tasks.
    """
    combined_df = left.select(group_col, F.lit(True).alias("is_left")).union(
        right.select(group_col, F.lit(False))
    )
    grid_sizes_df = combined_df.groupBy(group_col).agg(
        F.ceil(F.count_if("is_left") / tile_rows).alias("_height"),
        F.ceil(F.count_if(~F.col("is_left")) / tile_rows).alias("_width"),
    )
    skewed_df, num_skewed = checkpoint_with_metric(
        grid_sizes_df.filter(F.greatest("_height", "_width") > 1), F.count("*")
    )
    tiles = grid_tiles(F.greatest("_height", F.lit(1)), F.greatest("_width", F.lit(1)))

    def replicate_to_tiles(df: DataFrame, tile_ids: Column) -> DataFrame:
        joined_df = lookup_join(
            df, skewed_df, [group_col], num_skewed, spread_by="id", how="left"
        )
        return joined_df.select(*df.columns, F.explode(tile_ids).alias("tile"))

    return replicate_to_tiles(left, tiles[0]), replicate_to_tiles(right, tiles[1])


def grid_tiles(height: Column, width: Column) -> tuple[Column, Column]:
    """Return the tile ids of the grid row and of the grid column selected by a hash of ``id``."""
    row_start = F.pmod(F.xxhash64("id"), height) * width
    column_start = F.pmod(F.xxhash64("id"), width)
    return F.sequence(row_start, row_start + width - 1), F.sequence(
        column_start, height * width - 1, width
    )
