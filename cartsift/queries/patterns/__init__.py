"""Pattern mining beyond category pairs: itemsets, sequences, co-purchased products and linked accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsift.operators import companions, itemsets, linkage, purchases, sequences
from cartsift.sources.dataset import Dataset


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent minor-category itemsets of any size with at least 0.5% support."""
    itemsets_df = itemsets.frequent_sets(
        Dataset(spark, data_dir).orders(),
        itemsets.minor_categories(),
        min_support=0.005,
    )
    itemset = F.array_join("members", ",")
    size = F.size("members")
    return itemsets_df.select(
        itemset.alias("itemset"), size.alias("set_size"), "n", "support"
    )


def itemset_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from minor-category itemsets to a single consequent, with lift."""
    return itemsets.set_rules(
        Dataset(spark, data_dir).orders(), itemsets.minor_categories()
    )


def refund_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find major-category itemsets whose orders are frequently refunded."""
    dataset = Dataset(spark, data_dir)
    return itemsets.refund_itemset_rules(dataset.orders(), dataset.labels())


def bought_together_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-purchased products for each product, with confidence and lift."""
    return companions.top_companions(Dataset(spark, data_dir).orders())


def frequent_purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine purchase sequences of two to four major categories that occur in at least 2% of accounts."""
    dataset = Dataset(spark, data_dir)
    lookup = purchases.build_item_lookup(dataset.releases(), dataset.taxonomy())
    orders = purchases.build_orders(dataset.users_to_parse(), lookup, keep=["id"])
    return sequences.frequent_sequences(orders, dataset.labels())


def link_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate accounts that are transitively linked by shared phone numbers."""
    return linkage.link_accounts(Dataset(spark, data_dir).users())
