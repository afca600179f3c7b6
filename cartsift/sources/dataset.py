"""Access to a directory of the shop's tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartsift import schemas
from cartsift.functions.frames import spread
from cartsift.sources.parquet import read_parquet
from cartsift.sources.scratch import new_scratch_path
from cartsift.sources.text import write_numbered_files
from cartsift.vocabulary import Labels


@dataclass(frozen=True)
class Dataset:
    """Readers for the tables in ``folder``. Extra columns in user tables are passed through."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the table's path, which may be a file or a directory."""
        return f"{str(self.folder).rstrip('/')}/{table_name}.parquet"

    def users(self) -> DataFrame:
        """Read the raw user export: one row per account snapshot, each containing one purchase."""
        return read_parquet(self.spark, self.path("user_records"))

    def users_to_parse(self) -> DataFrame:
        """Read the user export with enough partitions to parse its JSON columns on all cores."""
        return spread(self.users())

    def delivery(self) -> DataFrame:
        """Read the next user export."""
        return read_parquet(self.spark, self.path("user_delivery"))

    def releases(self) -> DataFrame:
        """Read the catalog releases, one JSON document per release."""
        return self._read("catalog_files", schemas.CATALOG_RELEASE_SCHEMA)

    def taxonomy(self) -> DataFrame:
        """Read the mapping from minor to major categories."""
        return self._read("category_taxonomy", schemas.TAXONOMY_ENTRY_SCHEMA)

    def labels(self) -> Labels:
        """Load the English labels for categories, payment methods and refund statuses."""
        return Labels.from_table(self._read("code_labels", schemas.CODE_LABEL_SCHEMA))

    def orders(self) -> DataFrame:
        """Read the order archive."""
        return self._read("stored_orders", schemas.STORED_ORDER_SCHEMA)

    def order_lines(self) -> DataFrame:
        """Read the raw lines of the JSON Lines order shards."""
        return self._read("order_jsonl", schemas.ORDER_LINE_SCHEMA)

    def restore_order_shards(self) -> str:
        """Restore the archived JSON lines to one directory per shard and return the path pattern."""
        return write_numbered_files(
            self.order_lines(),
            "shard",
            "line_text",
            new_scratch_path(self.spark, "order-shards"),
        )

    def restore_catalog_files(self) -> str:
        """Restore the archived catalog documents to one file per release and return the path pattern."""
        return write_numbered_files(
            self.releases(),
            "release_no",
            "document",
            new_scratch_path(self.spark, "catalog-files"),
        )

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))
