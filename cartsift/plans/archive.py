"""An order archive partitioned by purchase month, so that a period can be mined without a full scan."""

from collections import defaultdict
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartsift import schemas
from cartsift.errors import InputError
from cartsift.functions.dates import month_name
from cartsift.functions.numbers import total
from cartsift.operators.orders import parse_order_lines, sum_prices, purchase_day
from cartsift.plans.results import JobResult, finish_job, observe_metrics
from cartsift.sources.files import (
    CommitLog,
    ManagedFolder,
    list_names,
    list_part_file_sizes,
)
from cartsift.sources.text import resolve_expected_shards, read_order_lines

SMALL_FILE_BYTES = 32 << 20

# `shard` is null for orders from the initial load.
ARCHIVED_ORDER_SCHEMA = StructType(
    [
        *schemas.ORDER_SCHEMA,
        schemas.USER_SCHEMA["shard"],
        StructField("purchase_month", StringType()),
    ]
)

_UNREADABLE = "unreadable"


class OrderArchive:
    """A Parquet order table. Each write creates one folder per month; the latest commit lists the active folders."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._log = CommitLog(spark, f"{path}/_commits")

    @property
    def exists(self) -> bool:
        """Whether anything has been committed."""
        return self._log.version > 0

    @property
    def shards(self) -> list[int]:
        """The JSON Lines shards that have been ingested."""
        return self._log.latest.get("shards", [])

    @property
    def folders(self) -> dict[str, list[str]]:
        """Folder paths relative to the archive, keyed by month partition, such as ``2024-01`` or ``undated``."""
        folders_by_month = defaultdict(list)
        for folder in self._log.latest.get("folders", []):
            folders_by_month[folder.rpartition("=")[2]].append(folder)
        return folders_by_month

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read orders for the given months, or all by default. Other partitions are pruned before file listing."""
        folders = self.folders
        months = folders.keys() - {_UNREADABLE} if months is None else set(months)
        return self._read(
            [folder for month in sorted(months) for folder in folders[month]],
            ARCHIVED_ORDER_SCHEMA,
        )

    def unreadable_lines(self) -> DataFrame:
        """Return the quarantined lines with their shard numbers."""
        return self._read(self.folders[_UNREADABLE], "shard int, line_text string")

    def small_files(self) -> tuple[list[str], DataFrame]:
        """Return the folders containing only small files, and their orders, for months with several such files."""
        folders_to_compact = []
        for month, folders in self.folders.items():
            file_sizes = {
                folder: list_part_file_sizes(self._spark, f"{self._path}/{folder}")
                for folder in folders
            }
            candidates = [
                folder
                for folder in folders
                if max(file_sizes[folder]) < SMALL_FILE_BYTES
            ]
            if (
                month != _UNREADABLE
                and sum(len(file_sizes[folder]) for folder in candidates) > 1
            ):
                folders_to_compact += candidates
        return folders_to_compact, self._read(folders_to_compact, ARCHIVED_ORDER_SCHEMA)

    def commit(
        self,
        df: DataFrame,
        shards: Collection[int] = (),
        replacing: Collection[str] = (),
    ) -> None:
        """Append rows partitioned by ``purchase_month``. Existing folders stay active unless listed in ``replacing``."""
        version_folder = ManagedFolder(
            self._spark, self._path, f"version-{self._log.version + 1}"
        )
        df.withColumn("month", F.col("purchase_month")).write.partitionBy(
            "month"
        ).parquet(version_folder.path)
        partitions = (
            name
            for name in list_names(self._spark, version_folder.path)
            if name.startswith("month=")
        )
        added_folders = [
            f"{version_folder.name}/{partition}" for partition in partitions
        ]
        retained_folders = set(self._log.latest.get("folders", [])) - set(replacing)
        self._log.add(
            {
                "folders": sorted([*retained_folders, *added_folders]),
                "shards": sorted([*self.shards, *shards]),
            }
        )

    def _read(self, folders: Iterable[str], schema: StructType | str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path}/{folder}" for folder in folders)
        )


def start(archive: DataFrame, table_path: str) -> JobResult:
    """Initialise a monthly archive from stored orders, unless it already exists."""
    table = OrderArchive(archive.sparkSession, table_path)
    is_new = not table.exists
    if is_new:
        table.commit(_with_purchase_month(archive.to(schemas.ORDER_SCHEMA)))
    return finish_job("start_archive", _summarize_by_month(table), written=is_new)


def add_shards(
    spark: SparkSession,
    pattern: str,
    table_path: str,
    shards: Iterable[int] | None = None,
) -> JobResult:
    """Ingest new JSON Lines shards into a monthly archive and quarantine their unreadable lines."""
    table = _open_existing_archive(spark, table_path)
    pending_shards = sorted(
        set(resolve_expected_shards(spark, pattern, shards)) - set(table.shards)
    )
    unreadable_count = 0
    if pending_shards:
        is_order = F.col("items").isNotNull()
        lines = _with_purchase_month(
            parse_order_lines(read_order_lines(spark, pattern, pending_shards))
        )
        month = F.when(is_order, F.col("purchase_month")).otherwise(_UNREADABLE)
        lines = lines.withColumns(
            {
                "purchase_month": month,
                "line_text": F.when(~is_order, F.col("line_text")),
            }
        )
        lines, observation = observe_metrics(
            lines, F.count("line_text").alias("unreadable")
        )
        table.commit(lines, shards=pending_shards)
        unreadable_count = observation.get["unreadable"]
    return finish_job(
        "add_archive_shards",
        _summarize_by_month(table),
        added_shards=pending_shards,
        unreadable_lines=unreadable_count,
    )


def compact(spark: SparkSession, table_path: str) -> JobResult:
    """Compact the small files in each month partition. Folders containing a large file are not rewritten."""
    table = _open_existing_archive(spark, table_path)
    folders, orders = table.small_files()
    if folders:
        # Rebalancing coalesces a small month into one task and splits a large one across several.
        table.commit(orders.hint("rebalance", "purchase_month"), replacing=folders)
    return finish_job(
        "compact_archive", _summarize_by_month(table), merged_folders=len(folders)
    )


def _open_existing_archive(spark: SparkSession, table_path: str) -> OrderArchive:
    table = OrderArchive(spark, table_path)
    if not table.exists:
        raise InputError(f"No order archive has been started at {table_path}")
    return table


def _with_purchase_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "purchase_month", F.coalesce(month_name(purchase_day()), F.lit("undated"))
    )


def _summarize_by_month(table: OrderArchive) -> DataFrame:
    prices = F.col("items.price")
    orders_by_month = table.read().groupBy("purchase_month")
    return orders_by_month.agg(
        F.count("*").alias("order_count"),
        F.count("shard").alias("added_orders"),
        total(F.array_size(prices)).alias("item_count"),
        total(sum_prices(prices)).alias("total_price"),
    )
