"""Detect duplicate and near-duplicate rows.

Rows are duplicates if all their columns are equal. Null equals null, NaN equals NaN and strings must match exactly.
Every operator here is an aggregation, so duplicates are combined map-side before any shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsift.functions.expressions import any_of, column, named_struct
from cartsift.functions.frames import aggregate_measures, with_expensive_columns
from cartsift.functions.hashing import DIGEST, row_digest, row_fingerprint, row_hash
from cartsift.functions.numbers import total
from cartsift.operators.joins import split_by_candidate_keys
from cartsift.operators.profiling import row_removal_metrics

COPIES = "_copies"
IS_KNOWN = "_is_known"


def count_copies(df: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in the column :data:`COPIES`."""
    return df.groupBy(*map(column, df.columns)).agg(F.count("*").alias(COPIES))


def duplicate_summary(df: DataFrame) -> DataFrame:
    """Return a single-row summary of how many rows deduplication would remove. Only fingerprints are shuffled."""
    fingerprint_counts = count_copies(df.select(*row_fingerprint(df.columns)))
    return fingerprint_counts.agg(*row_removal_metrics(total(COPIES), F.count("*")))


def flag_known_rows(batch: DataFrame, known_digests: DataFrame | None) -> DataFrame:
    """Deduplicate ``batch`` and add :data:`COPIES`, the row digest and :data:`IS_KNOWN`.

    ``known_digests`` holds the unique digests of previously seen rows. It is usually much larger than ``batch``,
    so only its digest column is read, and only the digests that may occur in the batch are shuffled.
    The batch is shuffled once, by digest, for both the aggregation and the join.
    """
    with_digest = batch.select("*", row_digest(batch.schema))
    values = [F.first(column(name)).alias(name) for name in batch.columns]
    deduplicated = with_digest.groupBy(DIGEST).agg(*values, F.count("*").alias(COPIES))
    if known_digests is None:
        return deduplicated.withColumn(IS_KNOWN, F.lit(False))
    candidates, _ = split_by_candidate_keys(
        known_digests.select(DIGEST), with_digest, F.xxhash64(DIGEST)
    )
    return deduplicated.join(
        candidates.withColumn(IS_KNOWN, F.lit(True)), DIGEST, "left"
    ).fillna(False, IS_KNOWN)


def near_duplicates(df: DataFrame) -> DataFrame:
    """For each column, count the groups of distinct rows that differ only in that column, and their extra rows.

    A row's 128-bit fingerprint is the XOR of its cell hashes, so excluding a column takes one more
    XOR. Each cell is hashed once, and no strings are shuffled.
    """
    cell_hashes = [
        named_struct(
            high=row_hash([column(name)], 2 * index),
            low=row_hash([column(name)], 2 * index + 1),
        )
        for index, name in enumerate(df.columns)
    ]
    hashed = df.select(F.array(*cell_hashes).alias("cells")).distinct()
    fingerprint = {
        f"row_{half}": F.aggregate(
            F.col("cells")[half],
            F.lit(0).cast("long"),
            lambda acc, x: acc.bitwiseXOR(x),
        )
        for half in ("high", "low")
    }
    exploded = with_expensive_columns(hashed, **fingerprint).select(
        *fingerprint, F.posexplode_outer("cells").alias("index", "cell")
    )
    partial_fingerprint = [
        F.col(f"row_{half}").bitwiseXOR(F.col("cell")[half]) for half in ("high", "low")
    ]
    groups = (
        exploded.groupBy("index", *partial_fingerprint)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )

    def build_measures(index: int) -> dict[str, Column]:
        extra_rows = F.when(F.col("index") == index, F.col("size") - 1)
        return {"group_count": F.count(extra_rows), "extra_rows": total(extra_rows)}

    return aggregate_measures(
        groups,
        "column_name",
        {name: build_measures(index) for index, name in enumerate(df.columns)},
    )


def conflicting_keys(
    df: DataFrame, key: str, attributes: Mapping[str, Column]
) -> DataFrame:
    """Return the non-null keys with conflicting attributes, and their count of distinct non-null values per attribute.

    Rows are deduplicated by key and value before counting, so a hot key is spread across tasks.
    """
    values = [value.alias(name) for name, value in attributes.items()]
    versions = count_copies(
        df.filter(column(key).isNotNull()).select(column(key), *values)
    )
    distinct_counts = versions.groupBy(column(key)).agg(
        F.sum(COPIES).alias("row_count"),
        *(F.count_distinct(column(name)).alias(name) for name in attributes),
    )
    return distinct_counts.filter(any_of(column(name) > 1 for name in attributes))
