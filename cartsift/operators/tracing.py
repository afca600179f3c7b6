"""Row-level lineage from the raw user export to orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsift.functions.frames import repartition_for_explode
from cartsift.operators.catalog import ProductLookup
from cartsift.operators.completeness import missing_flags
from cartsift.operators.duplicates import COPIES, count_copies
from cartsift.operators.purchases import match_purchases_with_skip_reason
from cartsift.operators.validity import validate_users, get_rule_results

_COPIES_PER_TASK = 10_000


def trace_distinct_rows(users: DataFrame, lookup: ProductLookup) -> DataFrame:
    """Return each distinct row with its :data:`COPIES`, its final ``stage`` and the ``reason`` it was dropped.

    The reason is the first missing column for ``incomplete``, the first violated or null rule for ``outlier``, and
    why the document produced no order for ``purchase``. Only rows that reach the ``order`` stage have ``products``.
    """
    validated = validate_users(count_copies(users))
    first_missing_column = F.coalesce(
        *(F.when(flag, name) for name, flag in missing_flags(users).items())
    )
    first_failed_rule = F.coalesce(
        *(
            F.when(~result.eqNullSafe(False), name)
            for name, result in get_rule_results(validated).items()
        )
    )
    flagged = validated.withColumns(
        {"incomplete": first_missing_column, "outlier": first_failed_rule}
    )
    matched = match_purchases_with_skip_reason(
        flagged,
        lookup,
        ["id", "shard", "purchase_history", COPIES, "incomplete", "outlier"],
    )

    reasons = {
        "incomplete": F.col("incomplete"),
        "outlier": F.col("outlier"),
        "purchase": F.col("skip_reason"),
    }
    stage = F.coalesce(
        *(F.when(reason.isNotNull(), name) for name, reason in reasons.items()),
        F.lit("order"),
    )
    products = F.when(stage == "order", F.col("products"))
    return matched.withColumns(
        {"stage": stage, "reason": F.coalesce(*reasons.values()), "products": products}
    )


def expand_duplicates(traced: DataFrame) -> DataFrame:
    """Return one row per input row of :func:`trace_distinct_rows`, marking each extra copy as a ``duplicate``."""
    key_columns = ("id", "shard", "purchase_history")
    item_count = F.coalesce(F.array_size(F.array_compact("products")), F.lit(0)).cast(
        "long"
    )
    first_occurrences = traced.select(
        *key_columns, "stage", "reason", item_count.alias("item_count")
    )

    # Split heavily duplicated rows into chunks and explode them across tasks to avoid skew.
    chunk_offsets = F.explode(
        F.sequence(F.lit(1).cast("long"), F.col(COPIES) - 1, F.lit(_COPIES_PER_TASK))
    )
    chunks = traced.filter(F.col(COPIES) > 1).select(
        *key_columns, COPIES, chunk_offsets.alias("done")
    )
    zero_item_counts = F.array_repeat(
        F.lit(0),
        F.least(F.col(COPIES) - F.col("done"), F.lit(_COPIES_PER_TASK)).cast("int"),
    )
    repartitioned = repartition_for_explode(chunks, *key_columns, "done")
    return first_occurrences.union(
        repartitioned.select(
            *key_columns, F.lit("duplicate"), F.lit("copy"), F.explode(zero_item_counts)
        )
    )
