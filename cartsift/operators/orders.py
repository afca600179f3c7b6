"""Nested orders: parsing their JSON lines, flattening them into items and refreshing them from the catalog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartsift.functions.dates import exact_day
from cartsift.functions.documents import has_key, parse_json_object, with_json_records
from cartsift.functions.expressions import any_of, comma_list
from cartsift.functions.frames import with_expensive_columns
from cartsift.functions.numbers import nan_to_null
from cartsift.operators.catalog import ProductLookup
from cartsift.operators.purchases import ORDER_STRING_FIELDS
from cartsift.schemas import MINED_ORDER_SCHEMA, ORDER_SCHEMA
from cartsift.vocabulary import Labels, map_codes

HIGH_VALUE_PRICE = 5000.0
_ITEM_COLUMNS = {"product_id": "id", "minor_category": "category", "price": "price"}


def purchase_day() -> Column:
    """Parse ``purchase_date`` as a date, returning null if it is missing or invalid."""
    return exact_day(F.col("purchase_date"))


def basket(labels: Labels) -> Column:
    """Return the distinct category labels of an order's items, sorted ascending."""
    codes = F.array_distinct(F.col("items.major_category"))
    return F.sort_array(
        F.array_distinct(F.transform(codes, lambda code: labels.category_of(code)))
    )


def sum_prices(prices: Column) -> Column:
    """Sum an array of prices, ignoring null and NaN. Return null if no values remain."""

    def add_price(acc: Column, price: Column) -> Column:
        return F.coalesce(F.coalesce(acc, F.lit(0.0)) + nan_to_null(price), acc)

    return F.aggregate(prices, F.lit(None).cast("double"), add_price)


def is_high_value(price: Column, threshold: float = HIGH_VALUE_PRICE) -> Column:
    """Check whether a price is strictly above the threshold, excluding NaN, which Spark ranks above all numbers."""
    return (price > threshold) & ~F.isnan(price)


def parse_order_lines(lines: DataFrame, schema: StructType = ORDER_SCHEMA) -> DataFrame:
    """Parse ``line_text`` and add the order fields as columns. Missing or mistyped fields are null.

    ``items`` is null if and only if the line is malformed: not a strictly valid JSON object with an items array.
    """
    return with_json_records(lines, F.col("line_text"), schema, "items")


def faulty_lines(lines: DataFrame, labels: Labels) -> DataFrame:
    """Return the lines that fail validation for mining, each with the first ``reason`` that applies.

    ``not_an_object`` and ``no_items`` mark malformed lines. The other reasons are an unknown ``category`` or
    ``payment``, a non-numeric ``price`` and, for non-empty orders, no purchase ``date`` or no ``status`` key.
    """
    text, items = F.col("line_text"), F.col("items")
    reason = (
        F.when(
            items.isNull() & parse_json_object(text, "items string").isNull(),
            "not_an_object",
        )
        .when(items.isNull(), "no_items")
        .when(
            F.exists(
                "items.major_category",
                lambda code: map_codes(code, labels.category).isNull(),
            ),
            "category",
        )
        .when(map_codes("payment_method", labels.payment).isNull(), "payment")
        .when(F.exists("items.price", lambda price: price.isNull()), "price")
        .when(F.size(items) == 0, None)
        .when(purchase_day().isNull(), "date")
        .when(
            F.col("payment_status").isNull() & ~has_key(text, "payment_status"),
            "status",
        )
    )
    validated = with_expensive_columns(
        parse_order_lines(lines, MINED_ORDER_SCHEMA), reason=reason
    )
    return validated.filter(F.col("reason").isNotNull()).select(
        *lines.columns, "reason"
    )


def explode_order_items(
    orders: DataFrame, labels: Labels, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode orders into one labelled row per item, retaining the order columns named in ``keep``.

    Each item field is selected as a separate array, so that unused fields are pruned from the Parquet scan.
    """
    available_fields = orders.schema["items"].dataType.elementType.names
    fields = {
        name: field
        for name, field in _ITEM_COLUMNS.items()
        if field in available_fields
    }
    per_order = orders.select(
        *keep,
        *(F.col("items")[field].alias(name) for name, field in fields.items()),
        F.col("items.major_category").alias("codes"),
        labels.payment_of("payment_method").alias("payment"),
        "payment_status",
        labels.refund_of("payment_status").alias("refund_status"),
        purchase_day().alias("purchase_day"),
    )
    # posexplode_outer keeps Catalyst from adding a size filter that would extract the codes a second time.
    items = per_order.select(
        "*", F.posexplode_outer("codes").alias("position", "code")
    ).filter("position IS NOT NULL")
    return items.select(
        *keep,
        "position",
        *(F.get(name, "position").alias(name) for name in fields),
        labels.category_of("code").alias("category"),
        "payment",
        "payment_status",
        "refund_status",
        "purchase_day",
        F.quarter("purchase_day").alias("purchase_quarter"),
    )


def flatten_orders(orders: DataFrame) -> DataFrame:
    """Return one flat row per order, with comma-separated item ids and major categories in purchase order."""
    return orders.select(
        comma_list(F.col("items.id")).alias("item_ids"),
        comma_list(F.col("items.major_category")).alias("major_categories"),
        "item_count",
        sum_prices(F.col("items.price")).alias("total_price"),
        *ORDER_STRING_FIELDS,
    )


def refresh_orders(orders: DataFrame, lookup: ProductLookup) -> DataFrame:
    """Replace each item with its current catalog entry and drop unmatched items.

    Adds counts of kept, dropped and changed items, the new ``total_price`` and an ``outcome``:
    ``deleted`` if no item is left, ``updated`` if any was dropped or changed, otherwise ``unchanged``.
    """

    def is_changed(stored: Column, current: Column) -> Column:
        fields = ("category", "price", "major_category")
        return current.isNotNull() & any_of(
            ~stored[name].eqNullSafe(current[name]) for name in fields
        )

    matched = lookup.attach(orders, F.col("items.id"), "_current")
    compared = with_expensive_columns(
        matched,
        _kept=F.array_compact("_current"),
        changed_items=F.size(
            F.array_remove(F.zip_with("items", "_current", is_changed), False)
        ).cast("long"),
    )
    kept_count = F.size("_kept").cast("long")
    dropped_count = F.size("_current") - kept_count
    outcome = (
        F.when(kept_count == 0, "deleted")
        .when(dropped_count + F.col("changed_items") > 0, "updated")
        .otherwise("unchanged")
    )
    return compared.withColumns(
        {
            "items": F.col("_kept"),
            "item_count": kept_count,
            "kept_items": kept_count,
            "dropped_items": dropped_count,
            "total_price": sum_prices(F.col("_kept.price")),
            "outcome": outcome,
        }
    ).drop("_current", "_kept")
