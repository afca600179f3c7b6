"""Parse JSON catalog releases into one classified record per product, and look up products by id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsift.functions.documents import with_json_records
from cartsift.functions.expressions import named_struct
from cartsift.functions.frames import with_expensive_columns
from cartsift.functions.numbers import total
from cartsift.operators.joins import salted_join
from cartsift.schemas import CATALOG_DOCUMENT_SCHEMA
from cartsift.sources.scratch import checkpoint, checkpoint_with_metric
from cartsift.vocabulary import OTHER_CODE

# About 200,000 products.
MAX_SHIPPED_BYTES = 16 * 2**20


def catalog_entries(releases: DataFrame) -> DataFrame:
    """Explode each release's ``products`` array into one row per entry. Malformed documents produce no rows."""
    entries = _with_products(releases).select(
        "release_no", F.posexplode("products").alias("position", "entry")
    )
    return entries.select("release_no", "position", "entry.*")


def unreadable_releases(releases: DataFrame) -> DataFrame:
    """Return the ``release_no`` of each document that is not valid JSON with a ``products`` array."""
    return (
        _with_products(releases).filter(F.col("products").isNull()).select("release_no")
    )


def current_products(releases: DataFrame) -> DataFrame:
    """Return ``(id, category, price)`` from the latest entry for each id, which fully replaces earlier entries."""
    return _latest_entries(catalog_entries(releases))


def classify_products(
    products: DataFrame, taxonomy: DataFrame, fallback: str = OTHER_CODE
) -> DataFrame:
    """Add ``major_category`` from the latest taxonomy entry for each product's category, defaulting to ``fallback``."""
    major_categories = taxonomy.groupBy("category").agg(
        F.max_by("major_category", "entry_no").alias("major_category")
    )
    return products.join(major_categories, "category", "left").select(
        *products.columns,
        F.coalesce("major_category", F.lit(fallback)).alias("major_category")
    )


def apply_release(
    existing: DataFrame | None, entries: DataFrame, release_no: int
) -> DataFrame:
    """Upsert one release of :func:`catalog_entries`, tracking each id's first and last release and change count."""
    release_lit = F.lit(release_no).cast("long")
    updates = _latest_entries(
        entries.filter(F.col("release_no") == release_lit)
    ).withColumns(
        {
            "first_release": release_lit,
            "last_release": release_lit,
            "change_count": F.lit(0).cast("long"),
        }
    )
    if existing is None:
        return updates
    entry = F.struct("category", "price")
    before = F.min_by(entry, "last_release")
    after = F.max_by(entry, "last_release")
    return (
        existing.unionByName(updates)
        .groupBy("id")
        .agg(
            after["category"].alias("category"),
            after["price"].alias("price"),
            F.min("first_release").alias("first_release"),
            F.max("last_release").alias("last_release"),
            (F.sum("change_count") + (~before.eqNullSafe(after)).cast("long")).alias(
                "change_count"
            ),
        )
    )


class ProductLookup:
    """Resolves arrays of product ids to arrays of catalog rows. ``products`` must have one row per ``id``.

    A catalog of up to ``max_shipped_bytes`` is shipped to the tasks as a scalar subquery, so each array is
    resolved in place without shuffling the purchases. Even a broadcast join would need a shuffle,
    since it has to explode the arrays and regroup the items. Larger catalogs fall back to a join.
    """

    def __init__(
        self, products: DataFrame, max_shipped_bytes: int | None = None
    ) -> None:
        metrics = named_struct(
            rows=F.count("*"),
            json_bytes=total(F.octet_length(F.to_json(F.struct(*products.columns)))),
        )
        self.products, (self.size, json_bytes) = checkpoint_with_metric(
            products, metrics
        )
        self.is_shipped = json_bytes <= (
            MAX_SHIPPED_BYTES if max_shipped_bytes is None else max_shipped_bytes
        )

    def attach(self, df: DataFrame, ids: Column, name: str) -> DataFrame:
        """Add the array column ``name`` with the product for each id, in order. Unmatched ids resolve to null."""
        rows = with_expensive_columns(df, _ids=ids)
        resolved = (
            self._resolve_in_place(rows)
            if self.is_shipped
            else self._resolve_by_join(rows)
        )
        return with_expensive_columns(resolved, **{name: F.col("_found")}).drop(
            "_ids", "_found"
        )

    def _resolve_in_place(self, rows: DataFrame) -> DataFrame:
        def find_product(product_id: Column) -> Column:
            bucket = F.get("_buckets", self._bucket_of(product_id))
            return F.get(
                F.filter(bucket, lambda product: product["id"] == product_id), 0
            )

        # A lambda cannot contain a subquery, so it references a column instead. Because that column is
        # used only once, Catalyst inlines it and never copies it into the rows.
        with_catalog = rows.withColumn("_buckets", self._buckets().scalar())
        return with_catalog.withColumn(
            "_buckets", F.transform("_ids", find_product)
        ).withColumnRenamed("_buckets", "_found")

    def _buckets(self) -> DataFrame:
        """Return the catalog as one array of hash buckets. A map is unsuitable because Spark scans it linearly."""
        bucket_ids = self.products.sparkSession.range(
            self.size + 1, numPartitions=1
        ).toDF("bucket")
        bucketed = self.products.select(
            self._bucket_of(F.col("id")).alias("bucket"), F.struct("*").alias("product")
        )
        all_buckets = bucketed.unionByName(
            bucket_ids, allowMissingColumns=True
        ).coalesce(1)
        buckets = all_buckets.groupBy("bucket").agg(
            F.collect_list("product").alias("products")
        )
        return buckets.agg(
            F.sort_array(F.collect_list(F.struct("bucket", "products")))["products"]
        )

    def _bucket_of(self, product_id: Column) -> Column:
        return F.pmod(F.hash(product_id.cast("long")), F.lit(self.size + 1))

    def _resolve_by_join(self, rows: DataFrame) -> DataFrame:
        # The rows have no natural key, and a generated surrogate key is only stable after checkpointing.
        keyed = checkpoint(rows.withColumn("_row", F.monotonically_increasing_id()))
        exploded = keyed.select("_row", F.posexplode("_ids").alias("position", "id"))
        products = self.products.select("id", F.struct("*").alias("product"))
        sorted_products = F.sort_array(F.collect_list(F.struct("position", "product")))[
            "product"
        ]
        resolved = (
            salted_join(exploded, products, ["id"], "_row", "left")
            .groupBy("_row")
            .agg(sorted_products.alias("_found"))
        )
        products_or_empty = F.when(
            F.col("_ids").isNotNull(), F.coalesce("_found", F.array())
        )
        return (
            keyed.join(resolved, "_row", "left")
            .withColumn("_found", products_or_empty)
            .drop("_row")
        )


def _with_products(releases: DataFrame) -> DataFrame:
    return with_json_records(
        releases, F.col("document"), CATALOG_DOCUMENT_SCHEMA, "products"
    )


def _latest_entries(entries: DataFrame) -> DataFrame:
    latest = F.max(F.struct("release_no", "position", "category", "price")).alias(
        "last"
    )
    return (
        entries.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(latest)
        .select("id", "last.category", "last.price")
    )
