"""Job that publishes product recommendations."""

from pyspark.sql import DataFrame, SparkSession

from cartsift.functions.frames import spread
from cartsift.models.recommendations import Recommender, owned_products
from cartsift.operators.catalog import ProductLookup
from cartsift.plans.results import JobResult, finish_job
from cartsift.sources.files import require_disjoint_paths
from cartsift.sources.parquet import read_parquet, write_parquet
from cartsift.sources.scratch import checkpoint


def recommend(
    spark: SparkSession,
    source: str,
    products: DataFrame,
    target: str,
    held_out: str | None = None,
    picks: int = 10,
) -> JobResult:
    """Train on the user export at ``source`` and write per-account recommendations as Parquet, overwriting ``target``.

    If ``held_out`` points to a later export, report the hit rate on it alongside a best-seller baseline.
    """
    require_disjoint_paths(spark, source, target)
    lookup = ProductLookup(products.select("id", "category"))
    model = Recommender(
        owned_products(spread(read_parquet(spark, source)), lookup),
        lookup.products,
        picks,
    )
    recommendations = write_parquet(model.recommend(), target)
    if held_out is None:
        return finish_job("recommend", recommendations)
    holdout_purchases = checkpoint(
        owned_products(read_parquet(spark, held_out), lookup)
    )
    return finish_job(
        "recommend",
        recommendations,
        **model.hit_rates(recommendations, holdout_purchases).first().asDict()
    )
