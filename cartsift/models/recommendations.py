"""Recommend products that an account has not bought yet.

A product's score is the probability that the account buys in its category times the product's share
of that category's owners. The first factor comes from the account's own purchases, smoothed toward the
shop-wide distribution, so new accounts get best-sellers and frequent buyers get their preferred categories.

Within a category the score depends only on popularity. Candidates are therefore the top unowned products
of a few popularity rankings, identified by ``shelf``: the whole catalog, and each category that the account
has bought from. Scoring only these gives the same result as scoring every product for every account.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsift.functions.frames import repartition_for_explode
from cartsift.functions.numbers import safe_divide
from cartsift.operators.catalog import ProductLookup
from cartsift.operators.distributions import with_range_id, running_totals
from cartsift.operators.joins import lookup_join
from cartsift.operators.purchases import parse_purchases
from cartsift.sources.scratch import checkpoint_with_metric

_WHOLE_CATALOG = 0


def owned_products(users: DataFrame, lookup: ProductLookup) -> DataFrame:
    """Return distinct ``(id, product_id)`` pairs for the catalog products in each account's parseable purchases."""
    purchases = parse_purchases(users.filter(F.col("id").isNotNull())).select(
        "id", "item_ids"
    )
    matched = lookup.attach(purchases, F.col("item_ids"), "products")
    return matched.select(
        "id", F.explode(F.array_compact("products")["id"]).alias("product_id")
    ).distinct()


class Recommender:
    """Recommender fitted on ``owned`` pairs of ``(id, product_id)`` and ``products`` with ``id`` and ``category``."""

    def __init__(self, owned: DataFrame, products: DataFrame, picks: int = 10) -> None:
        self._picks = picks
        self._owned, self._ownerships = checkpoint_with_metric(owned, F.count("*"))
        self._shelves, self._shelf_rows = checkpoint_with_metric(
            _shelves(self._owned, products), F.count("*")
        )

    def recommend(self, smoothing: float = 10.0) -> DataFrame:
        """Return ``(id, pick_rank, product_id, score)``. The shop-wide prior counts as ``smoothing`` products."""
        is_category = F.col("shelf") != _WHOLE_CATALOG
        category_affinity = F.when(
            is_category, safe_divide("owned_on_shelf", "shelf_owners")
        ).otherwise(0.0)
        raw_score = F.col("owners") * (
            category_affinity + smoothing / max(self._ownerships, 1)
        )
        # A candidate can come from both rankings. Keep the max, which is the full score from its category ranking.
        candidates = (
            self._best_unowned(self._shelves)
            .select("id", "product_id", raw_score.alias("appeal"), "owned_on_shelf")
            .groupBy("id", "product_id")
            .agg(
                F.max("appeal").alias("appeal"), F.max("owned_on_shelf").alias("owned")
            )
        )
        account_window = Window.partitionBy("id")
        return candidates.select(
            "id",
            F.row_number()
            .over(account_window.orderBy(F.desc("appeal"), "product_id"))
            .alias("pick_rank"),
            "product_id",
            (F.col("appeal") / (F.max("owned").over(account_window) + smoothing)).alias(
                "score"
            ),
        ).filter(F.col("pick_rank") <= self._picks)

    def best_sellers(self) -> DataFrame:
        """Return the popularity baseline as ``(id, product_id)``: each account's unowned products with the most owners."""
        return self._best_unowned(
            self._shelves.filter(F.col("shelf") == _WHOLE_CATALOG)
        ).select("id", "product_id")

    def hit_rates(self, recommended: DataFrame, test_purchases: DataFrame) -> DataFrame:
        """Compute model and baseline hit rates over known accounts that later bought a product they did not own."""
        keys = ["id", "product_id"]
        sources = {
            "owned": self._owned,
            "bought": test_purchases,
            "recommended": recommended,
            "best_seller": self.best_sellers(),
        }
        tagged = (
            df.select(*keys, F.lit(name).alias("source"))
            for name, df in sources.items()
        )
        buyers = reduce(DataFrame.unionByName, tagged).join(
            test_purchases.select("id"), "id", "left_semi"
        )
        pairs = buyers.groupBy(*keys).agg(
            *(F.bool_or(F.col("source") == name).alias(name) for name in sources)
        )
        is_new = F.col("bought") & ~F.col("owned")
        accounts = pairs.groupBy("id").agg(
            (F.bool_or("owned") & F.bool_or(is_new)).alias("is_tested"),
            F.bool_or(is_new & F.col("recommended")).alias("hit"),
            F.bool_or(is_new & F.col("best_seller")).alias("baseline_hit"),
        )
        return accounts.filter("is_tested").agg(
            F.count("*").alias("test_accounts"),
            safe_divide(F.count_if("hit"), F.count("*")).alias("hit_rate"),
            safe_divide(F.count_if("baseline_hit"), F.count("*")).alias(
                "baseline_hit_rate"
            ),
        )

    def _best_unowned(self, rankings: DataFrame) -> DataFrame:
        """Return the top unowned products from every ranking in which an account owns a product.

        Candidates come from the gaps between owned ranks, which avoids collecting an account's products into a list.
        """
        product_ranks = rankings.select("product_id", "shelf", "place")
        owned_ranks = lookup_join(
            self._owned, product_ranks, ["product_id"], self._shelf_rows, spread_by="id"
        )
        ranking_window = Window.partitionBy("id", "shelf")
        ordered_window = ranking_window.orderBy("place")
        # All later steps are per account, and the catalog size bounds an account's rows, so one shuffle is enough.
        windowed = repartition_for_explode(owned_ranks, "id").withColumns(
            {
                "passed": F.row_number().over(ordered_window),
                "next_taken": F.lead("place").over(ordered_window),
                "owned_on_shelf": F.count("*").over(ranking_window),
            }
        )
        rank = F.col("place")
        cumulative_owned = F.col("passed")
        leading_gap = _inclusive_range(
            F.lit(1),
            F.when(cumulative_owned == 1, F.least(rank - 1, F.lit(self._picks))),
        )
        next_gap = _inclusive_range(
            rank + 1, F.least(F.col("next_taken") - 1, cumulative_owned + self._picks)
        )
        unowned_ranks = windowed.select(
            "id",
            "owned_on_shelf",
            "shelf",
            F.explode(F.concat(leading_gap, next_gap)).alias("place"),
        )
        return lookup_join(
            unowned_ranks,
            rankings,
            ["shelf", "place"],
            self._shelf_rows,
            spread_by="id",
        )


def _shelves(owned: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products catalog-wide and per category. ``place`` is the rank by descending owner count, then lowest id."""
    owner_counts = owned.groupBy("product_id").agg(F.count("*").alias("owners"))
    popularity = products.withColumnRenamed("id", "product_id").join(
        owner_counts, "product_id", "left"
    )
    # Force the hash to be odd so it cannot collide with _WHOLE_CATALOG.
    category_key = F.xxhash64("category").bitwiseOR(F.lit(1))
    entries = popularity.select(
        "product_id",
        F.coalesce("owners", F.lit(0)).alias("owners"),
        F.lit(1).alias("entries"),
        F.explode(F.array(F.lit(_WHOLE_CATALOG), category_key)).alias("shelf"),
    )
    sort_keys = [F.desc("owners"), "product_id"]
    return running_totals(
        with_range_id(entries, "shelf", *sort_keys),
        sort_keys,
        ["entries", "owners"],
        by=["shelf"],
    ).select(
        "shelf",
        F.col("entries_so_far").alias("place"),
        "product_id",
        "owners",
        F.col("owners_total").alias("shelf_owners"),
    )


def _inclusive_range(start: Column, end: Column) -> Column:
    """Return the integers from ``start`` to ``end`` inclusive, or an empty array if ``end`` is smaller or null."""
    return F.when(
        start <= end, F.sequence(start.cast("long"), end.cast("long"))
    ).otherwise(F.array())
