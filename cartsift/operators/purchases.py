"""Conversion of the purchase JSON in user rows into orders.

A purchase is *valid* if it is a strictly valid JSON object whose ``items`` is an array of objects
that all have an ``id`` key. It becomes an *order* if at least one of those ids is in the catalog.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsift.functions.documents import parse_json_object, to_number, with_json_object
from cartsift.functions.expressions import evaluate_once, column, named_struct
from cartsift.functions.frames import aggregate_measures, with_expensive_columns
from cartsift.functions.numbers import total
from cartsift.operators.catalog import (
    ProductLookup,
    classify_products,
    current_products,
)
from cartsift.operators.profiling import require_columns
from cartsift.schemas import ORDER_SCHEMA

OUTCOMES = ("rejected", "empty", "unmatched", "partial", "complete")
SKIP_REASONS = (
    "null_document",
    "not_an_object",
    "no_items",
    "item_without_id",
    "empty",
    "unmatched",
)
REJECTION_COLUMN = "_rejection"
ORDER_STRING_FIELDS = ("payment_method", "payment_status", "purchase_date")


def build_item_lookup(releases: DataFrame, taxonomy: DataFrame) -> ProductLookup:
    """Build a lookup of the current, classified catalog using the order item schema."""
    products = classify_products(current_products(releases), taxonomy)
    return ProductLookup(
        products.select(*ORDER_SCHEMA["items"].dataType.elementType.names)
    )


def parse_purchases(users: DataFrame) -> DataFrame:
    """Parse ``purchase_history`` and add ``avg_price``, ``item_ids`` and :data:`ORDER_STRING_FIELDS` as columns.

    ``item_ids`` is null if the purchase is invalid, and contains a null for each non-integer id.
    :data:`REJECTION_COLUMN` holds the reason a purchase is invalid; it is only computed if used.
    """
    text = F.col("purchase_history")
    purchase = F.col("_purchase")
    parsed = with_json_object(
        require_columns(users, ["purchase_history"]),
        "_purchase",
        text,
        _purchase_schema_ddl("bigint"),
    )
    ids = purchase["items"]["id"]
    # Nearly every document has only integer ids and is parsed once. The rest are reparsed with variant ids.
    fields = F.when(_all_not_null(ids), purchase.withField("items", ids)).otherwise(
        evaluate_once(
            parse_json_object(text, _purchase_schema_ddl("variant")), _with_integer_ids
        )
    )
    return (
        with_expensive_columns(parsed, _purchase=fields)
        .withColumns(
            {
                "avg_price": to_number(purchase["avg_price"]),
                "item_ids": purchase["items"],
            }
        )
        .withColumns({name: purchase[name] for name in ORDER_STRING_FIELDS})
        .withColumn(
            REJECTION_COLUMN,
            F.when(F.col("item_ids").isNull(), _parse_failure_reason(text)),
        )
        .drop("_purchase")
    )


def match_purchases(
    users: DataFrame, lookup: ProductLookup, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each user row's ``item_ids``, matching catalog ``products`` and :data:`ORDER_STRING_FIELDS`.

    ``keep`` names additional columns to retain from :func:`parse_purchases`.
    """
    purchases = parse_purchases(users).select(*keep, "item_ids", *ORDER_STRING_FIELDS)
    return lookup.attach(purchases, F.col("item_ids"), "products")


def has_matched_items() -> Column:
    """Check whether any item in a row from :func:`match_purchases` matched the catalog."""
    return F.array_max("products.id").isNotNull()


def extract_orders(matched: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract orders from :func:`match_purchases`, dropping unmatched items but keeping duplicates and item order."""
    orders = matched.filter(has_matched_items()).select(
        *keep, F.array_compact("products").alias("items"), *ORDER_STRING_FIELDS
    )
    return orders.withColumn("item_count", F.size("items").cast("long"))


def build_orders(
    users: DataFrame, lookup: ProductLookup, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one enriched order per user row with matched items, retaining the user columns named in ``keep``."""
    return extract_orders(match_purchases(users, lookup, keep), keep)


def rejected_purchases(users: DataFrame) -> DataFrame:
    """Return the user rows with an invalid purchase, each with the first ``reason`` that applies."""
    rejected = parse_purchases(users).filter(F.col("item_ids").isNull())
    return rejected.select(
        *map(column, users.columns), F.col(REJECTION_COLUMN).alias("reason")
    )


def match_purchases_with_skip_reason(
    users: DataFrame, lookup: ProductLookup, keep: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`match_purchases` and add a ``skip_reason`` from :data:`SKIP_REASONS`, or null for an order."""
    match_failure_reason = F.when(F.size("item_ids") == 0, "empty").when(
        ~has_matched_items(), "unmatched"
    )
    matched = match_purchases(users, lookup, [*keep, REJECTION_COLUMN])
    return matched.withColumn(
        "skip_reason", F.coalesce(REJECTION_COLUMN, match_failure_reason)
    ).drop(REJECTION_COLUMN)


def skipped_purchases() -> Column:
    """Return an aggregate that counts the skipped rows of :func:`match_purchases_with_skip_reason` by reason."""
    counts = {
        reason: F.count_if(F.col("skip_reason") == reason) for reason in SKIP_REASONS
    }
    return named_struct(**counts).alias("skipped_purchases")


def summarize_purchase_outcomes(users: DataFrame, lookup: ProductLookup) -> DataFrame:
    """Count all user rows and items by outcome, with one row for each of :data:`OUTCOMES`."""
    item_counts = match_purchases(users, lookup).select(
        F.array_size("item_ids").alias("listed"),
        F.array_size(F.array_compact("products")).alias("matched"),
    )
    listed = F.col("listed")
    matched = F.col("matched")
    conditions = (
        listed.isNull(),
        listed == 0,
        (listed > 0) & (matched == 0),
        (matched > 0) & (matched < listed),
        (matched > 0) & (matched == listed),
    )

    def build_aggregates(condition: Column) -> dict[str, Column]:
        return {
            "row_count": F.count_if(condition),
            "listed_items": total(F.when(condition, listed)),
            "matched_items": total(F.when(condition, matched)),
        }

    return aggregate_measures(
        item_counts, "outcome", dict(zip(OUTCOMES, map(build_aggregates, conditions)))
    )


def summarize_unmatched_products(users: DataFrame, lookup: ProductLookup) -> DataFrame:
    """Count items, purchases and purchases yielding no order for each product id missing from the catalog."""
    unmatched_ids = F.zip_with(
        "item_ids",
        "products",
        lambda product_id, product: F.when(product.isNull(), product_id),
    )
    purchases = with_expensive_columns(
        match_purchases(users, lookup),
        unknown=F.sort_array(F.array_compact(unmatched_ids)),
        is_lost=~has_matched_items(),
    )
    items = purchases.select(
        "unknown", "is_lost", F.posexplode("unknown").alias("position", "product_id")
    )
    is_first_occurrence = ~F.get("unknown", F.col("position") - 1).eqNullSafe(
        F.col("product_id")
    )
    return items.groupBy("product_id").agg(
        F.count("*").alias("item_count"),
        F.count_if(is_first_occurrence).alias("purchase_count"),
        F.count_if(is_first_occurrence & F.col("is_lost")).alias("lost_orders"),
    )


def _parse_failure_reason(text: Column) -> Column:
    # A string field accepts any JSON value, so these parses only validate the top-level structure.
    return (
        F.when(text.isNull(), "null_document")
        .when(parse_json_object(text, "items string").isNull(), "not_an_object")
        .when(
            parse_json_object(text, "items array<string>")["items"].isNull(), "no_items"
        )
        .otherwise("item_without_id")
    )


def _purchase_schema_ddl(id_type: str) -> str:
    string_fields = ", ".join(f"{name} string" for name in ORDER_STRING_FIELDS)
    return f"avg_price string, items array<struct<id {id_type}>>, {string_fields}"


def _with_integer_ids(purchase: Column) -> Column:
    """Replace items with their integer ids. The variant type distinguishes a null or string id from a missing one."""
    ids = purchase["items"]["id"]
    integer_ids = F.transform(
        ids,
        lambda value: F.when(
            F.schema_of_variant(value) == "BIGINT", value.cast("long")
        ),
    )
    return purchase.withField("items", F.when(_all_not_null(ids), integer_ids))


def _all_not_null(ids: Column) -> Column:
    return F.forall(ids, lambda product_id: product_id.isNotNull())
