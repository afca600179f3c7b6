"""Product catalog queries."""

from pyspark.sql import DataFrame, SparkSession

from cartsift.operators import catalog
from cartsift.plans import catalog as jobs
from cartsift.sources.dataset import Dataset
from cartsift.sources.scratch import new_scratch_path
from cartsift.sources.text import read_catalog_releases


def read_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries from all catalog files in file order, without merging or filtering."""
    pattern = Dataset(spark, data_dir).restore_catalog_files()
    return jobs.flatten(read_catalog_releases(spark, pattern)).table


def classify_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current entry for each product, with its major category and English label."""
    dataset = Dataset(spark, data_dir)
    products = catalog.classify_products(
        catalog.current_products(dataset.releases()), dataset.taxonomy()
    )
    return products.withColumn("label", dataset.labels().category_of("major_category"))


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each release and return the product table, including when and how often each product changed."""
    return jobs.upsert(
        Dataset(spark, data_dir).releases(), new_scratch_path(spark, "products")
    ).table
