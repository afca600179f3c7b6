"""Recurring job that incrementally refreshes association rules from a new export."""

from pyspark.sql import DataFrame, SparkSession

from cartsift.functions.hashing import DIGEST
from cartsift.operators import associations, purchases
from cartsift.operators.associations import DEFAULT_THRESHOLDS
from cartsift.operators.catalog import ProductLookup
from cartsift.plans.deliveries import (
    delivery_aggregates,
    classify_delivery_rows,
    filter_new_clean_rows,
)
from cartsift.plans.mining import Thresholds, write_rules
from cartsift.plans.results import JobResult, finish_job, observe_metrics
from cartsift.sources.files import ManagedFolder, require_disjoint_paths
from cartsift.sources.parquet import read_parquet, write_parquet
from cartsift.sources.scratch import checkpoint, checkpoint_with_metric
from cartsift.sources.text import read_orders, write_orders
from cartsift.sources.versioned import VersionedTable
from cartsift.vocabulary import DEFAULT_LABELS, Labels


class RuleStore:
    """Versioned store of clean users and their orders, counts and association rules.

    Each delivery writes its orders and the updated counts and rules to its own folder. The commit that appends
    its users also references that folder, so all four datasets are updated atomically.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self.table = VersionedTable(spark, path)

    @property
    def rules_folder(self) -> str:
        """Path of the folder containing the current ``<family>_rules`` CSV tables."""
        return self._results[-1]

    def users(self) -> DataFrame:
        """Return the deduplicated clean user rows from all deliveries."""
        return self.table.read().drop(DIGEST)

    def orders(self) -> DataFrame:
        """Return the orders built from the stored user rows."""
        return read_orders(
            self._spark, [f"{folder}/orders" for folder in self._results]
        )

    def counts(self) -> DataFrame:
        """Return the cumulative mining counts for the stored orders."""
        return read_parquet(self._spark, f"{self._results[-1]}/counts")

    def add(
        self,
        users: DataFrame,
        orders: DataFrame,
        labels: Labels,
        thresholds: Thresholds,
    ) -> None:
        """Commit new user rows and their orders without rereading or recounting earlier orders."""
        folder = ManagedFolder(self._spark, self._path, "results")
        write_orders(orders, f"{folder.path}/orders")
        counts = associations.count_cells(orders, labels)
        if self.table.exists:
            counts = associations.add_counts(self.counts(), counts)
        write_rules(
            write_parquet(counts, f"{folder.path}/counts"), folder.path, thresholds
        )
        self.table.append(
            users, results=[*self.table.progress.get("results", []), folder.name]
        )

    @property
    def _results(self) -> list[str]:
        return [f"{self._path}/{name}" for name in self.table.progress["results"]]


def refresh_rules(
    spark: SparkSession,
    source: str,
    lookup: ProductLookup,
    table_path: str,
    labels: Labels = DEFAULT_LABELS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> JobResult:
    """Clean an export, add the orders from its new rows to the store, and report which rules were added or removed.

    The first export creates the store; a later export with no new clean rows is a no-op. The report contains
    counts of all delivered rows and skipped purchases, and the path of the current rule tables.
    """
    require_disjoint_paths(spark, source, table_path)
    store = RuleStore(spark, table_path)
    counts_before = store.counts() if store.table.exists else None
    classified, observation = observe_metrics(
        classify_delivery_rows(read_parquet(spark, source), store.table),
        *delivery_aggregates(),
    )
    new_users = checkpoint(filter_new_clean_rows(classified))
    matched, skip_counts = checkpoint_with_metric(
        purchases.match_purchases_with_skip_reason(new_users, lookup),
        purchases.skipped_purchases(),
    )
    if counts_before is None or observation.get["inserted"]:
        store.add(new_users, purchases.extract_orders(matched), labels, thresholds)
    counts_after = store.counts()
    changes = associations.rule_changes(
        counts_after.limit(0) if counts_before is None else counts_before,
        counts_after,
        thresholds,
    )
    return finish_job(
        "refresh_rules",
        changes,
        **observation.get,
        skipped_purchases=skip_counts,
        rules=store.rules_folder,
    )
