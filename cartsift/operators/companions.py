"""Find each product's companions: the products most frequently bought with it.

The number of pairs is quadratic in order size, so only *narrow* (small) orders are exploded into pairs, at a
bounded cost per item. Their counts give each product a lower bound (``floor``) that its top companions must
reach, and the *candidate* pairs that can still reach it. *Wide* (large) orders remain arrays and are sent to
the tasks that count their products. Those tasks return only a product's top pairs and candidates rather than
all of its pairs. The result is exact.
"""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsift.functions.frames import repartition_for_explode, run_concurrently
from cartsift.functions.numbers import total
from cartsift.operators.joins import lookup_join
from cartsift.sources.scratch import checkpoint, checkpoint_with_metric
from cartsift.sources.shipping import distribute_library

MAX_NARROW_BASKET_SIZE = 16
# Approximate number of wide-order items counted per tile (one UDF call). Products with more are split across tiles.
ITEMS_PER_TILE = 2_000_000
_PAIR_KEY = ("product_id", "companion_id")


def top_companions(
    orders: DataFrame,
    top: int = 5,
    min_orders: int = 2,
    narrow_products: int = MAX_NARROW_BASKET_SIZE,
) -> DataFrame:
    """Return up to ``top`` companions per product that co-occur with it in at least ``min_orders`` orders.

    Companions are ranked by co-occurrence count, with ties broken by id. ``narrow_products`` only affects performance.
    """
    products = F.sort_array(
        F.array_except("items.id", F.array(F.lit(None).cast("long")))
    )
    baskets, order_count = checkpoint_with_metric(
        orders.select(products.alias("products")), F.count("*")
    )
    is_wide = F.size("products") > narrow_products
    narrow, wide = run_concurrently(
        orders.sparkSession,
        [
            partial(checkpoint, _count_pairs(baskets.filter(~is_wide))),
            partial(
                checkpoint,
                baskets.filter(is_wide)
                .groupBy("products")
                .agg(F.count("*").alias("copies")),
            ),
        ],
    )
    wide = wide.withColumn("basket", F.unhex(F.sha2(F.to_json("products"), 256)))
    metrics = F.struct(F.count("*"), total("wide_items"))
    stats, (product_count, wide_items) = checkpoint_with_metric(
        _compute_product_stats(narrow, wide, top, min_orders), metrics
    )
    join_stats = partial(
        lookup_join, lookup=stats, on=["product_id"], lookup_size=product_count
    )

    candidates = join_stats(
        narrow.filter(_is_non_self_pair()), spread_by="companion_id"
    )
    candidates = candidates.filter(F.col("n") + F.col("wide_orders") >= F.col("floor"))
    members = join_stats(
        wide.select("basket", F.explode("products").alias("product_id")),
        spread_by="basket",
    )
    # Counts are never overestimated, and they are exact for every pair that can rank in the top.
    pairs = candidates.select(*_PAIR_KEY, "n").union(
        _count_wide_pairs(wide, members, candidates, wide_items, top)
    )
    top_pairs = _rank_pairs(
        pairs.groupBy(*_PAIR_KEY).agg(F.sum("n").alias("n")), top, min_orders
    )

    companions = stats.select(
        F.col("product_id").alias("companion_id"),
        F.col("orders").alias("companion_orders"),
    )
    top_pairs = lookup_join(
        top_pairs.join(stats, "product_id"),
        companions,
        ["companion_id"],
        product_count,
        "product_id",
    )
    confidence = F.col("n") / F.col("orders")
    lift = confidence * order_count / F.col("companion_orders")
    return top_pairs.select(
        *_PAIR_KEY,
        "companion_rank",
        "n",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def _count_pairs(baskets: DataFrame) -> DataFrame:
    """Count co-occurrences per ordered pair, including self-pairs. Each pair is shuffled once and then mirrored."""
    low, high = F.col("low"), F.col("high")
    pairs = baskets.withColumn("low", F.explode("products")).select(
        low, F.explode("products").alias("high")
    )
    pair_counts = (
        pairs.filter(low <= high).groupBy(low, high).agg(F.count("*").alias("n"))
    )
    symmetric = pair_counts.select(
        F.posexplode(F.array(low, high)).alias("mirrored", "product_id"), low, high, "n"
    )
    is_mirrored = F.col("mirrored") == 1
    companion = F.when(is_mirrored, low).otherwise(high)
    return symmetric.filter(~is_mirrored | (low < high)).select(
        "product_id", companion.alias("companion_id"), "n"
    )


def _compute_product_stats(
    narrow: DataFrame, wide: DataFrame, top: int, min_orders: int
) -> DataFrame:
    """Compute each product's total ``orders``, its ``wide_orders``, their ``wide_items``, and the lower bound ``floor``.

    Products that appear in exactly the same wide orders have the same ``fingerprint``.
    """
    with_size = wide.withColumn("size", F.size("products"))
    members = with_size.select(
        F.explode("products").alias("product_id"), "basket", "copies", "size"
    )
    cutoff_pairs = _rank_pairs(
        narrow.filter(_is_non_self_pair()), top, min_orders
    ).filter(F.col("companion_rank") == top)
    combined = (
        narrow.filter(~_is_non_self_pair())
        .unionByName(members, allowMissingColumns=True)
        .unionByName(
            cutoff_pairs.select("product_id", F.col("n").alias("floor")),
            allowMissingColumns=True,
        )
    )
    return combined.groupBy("product_id").agg(
        (total("n") + total("copies")).alias("orders"),
        total("copies").alias("wide_orders"),
        total("size").alias("wide_items"),
        F.bit_xor(F.when(F.col("basket").isNotNull(), F.xxhash64("basket"))).alias(
            "fingerprint"
        ),
        F.coalesce(F.max("floor"), F.lit(min_orders)).alias("floor"),
    )


def _count_wide_pairs(
    wide: DataFrame,
    members: DataFrame,
    candidates: DataFrame,
    wide_items: int,
    top: int,
) -> DataFrame:
    """Count each product's wide-order co-occurrences with its top companions in those orders and with its candidates.

    When a hot product is split across tiles, no tile can determine its top companions, so each returns all counts.
    """
    num_tiles = F.lit(1 + wide_items // ITEMS_PER_TILE)
    num_splits = F.ceil(F.col("wide_items") / ITEMS_PER_TILE)
    # Co-locate products that have the same orders, so a very large order is not shuffled once per product.
    first_tile = F.pmod("fingerprint", num_tiles)
    tile = (first_tile + F.pmod(F.xxhash64("basket"), num_splits)) % num_tiles
    basket_tiles = members.groupBy("basket", tile.alias("tile")).agg(
        F.collect_list(F.when(num_splits == 1, F.col("product_id"))).alias("whole"),
        F.collect_list(F.when(num_splits > 1, F.col("product_id"))).alias("divided"),
    )
    pair_tiles = candidates.filter(num_splits == 1).select(
        first_tile.alias("tile"), *_PAIR_KEY
    )
    baskets, pairs = (
        repartition_for_explode(df, "tile").groupBy("tile")
        for df in (basket_tiles.join(wide, "basket"), pair_tiles)
    )
    distribute_library(wide.sparkSession)
    return baskets.cogroup(pairs).applyInArrow(
        lambda tile_baskets, tile_pairs: _count_tile(tile_baskets, tile_pairs, top),
        "product_id long, companion_id long, n long",
    )


def _count_tile(baskets: pa.Table, candidates: pa.Table, top: int) -> pa.Table:
    basket_index = _BasketIndex(baskets)
    candidate_ids = candidates.group_by("product_id").aggregate(
        [("companion_id", "list")]
    )
    candidate_ids = dict(
        zip(
            candidate_ids["product_id"].to_pylist(),
            candidate_ids["companion_id_list"].to_numpy(),
        )
    )

    pair_counts = [np.zeros((3, 0), np.int64)]
    for kind in ("whole", "divided"):
        for rows, products in _group_products_by_baskets(baskets[kind].to_numpy()):
            companions, counts = basket_index.count(rows)
            # Keep one extra entry because the self-pair is dropped below.
            top_indices = np.argsort(-counts, kind="stable")[
                : top + 1 if kind == "whole" else None
            ]
            for product in products:
                # A candidate absent from these orders resolves to a neighboring companion, whose count is also correct.
                candidate_indices = np.searchsorted(
                    companions[:-1], candidate_ids.get(product, companions[:0])
                )
                indices = np.union1d(top_indices, candidate_indices)
                indices = indices[companions[indices] != product]
                pair_counts.append(
                    np.stack(
                        [
                            np.full(len(indices), product),
                            companions[indices],
                            counts[indices],
                        ]
                    )
                )
    return pa.table(list(np.hstack(pair_counts)), [*_PAIR_KEY, "n"])


class _BasketIndex:
    """A tile's baskets, with product ids encoded as zero-based indices so that counting needs no hash table."""

    def __init__(self, baskets: pa.Table) -> None:
        products = baskets["products"].combine_chunks()
        self._sizes = products.value_lengths().to_numpy()
        self._copies = baskets["copies"].to_numpy()
        self._ids, indices = np.unique(
            products.flatten().to_numpy(), return_inverse=True
        )
        self._numbers = np.split(indices.astype(np.int32), np.cumsum(self._sizes)[:-1])
        self._counters = np.zeros(len(self._ids), np.int64)

    def count(self, rows: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the product ids in the given basket rows, ascending, and the number of orders containing each."""
        indices = np.concatenate([self._numbers[row] for row in rows])
        np.add.at(
            self._counters, indices, np.repeat(self._copies[rows], self._sizes[rows])
        )
        indices.sort()
        distinct = indices[np.concatenate([[True], indices[1:] != indices[:-1]])]
        counts, self._counters[distinct] = self._counters[distinct], 0
        return self._ids[distinct], counts


def _group_products_by_baskets(
    products_by_basket: np.ndarray,
) -> list[tuple[list[int], list[int]]]:
    """Group products that appear in exactly the same baskets into ``(row indices, products)``, to count them together."""
    rows_by_product = defaultdict(list)
    products_by_rows = defaultdict(list)
    for row, products in enumerate(products_by_basket):
        for product in products.tolist():
            rows_by_product[product].append(row)
    for product, rows in rows_by_product.items():
        products_by_rows[tuple(rows)].append(product)
    return [(list(rows), products) for rows, products in products_by_rows.items()]


def _rank_pairs(pairs: DataFrame, top: int, min_orders: int) -> DataFrame:
    """Return the ``top`` pairs for each product. Spark applies the limit in every task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("product_id").orderBy(F.desc("n"), "companion_id")
    )
    ranked = pairs.filter(F.col("n") >= min_orders).withColumn("companion_rank", rank)
    return ranked.filter(F.col("companion_rank") <= top)


def _is_non_self_pair() -> Column:
    return F.col("product_id") != F.col("companion_id")
