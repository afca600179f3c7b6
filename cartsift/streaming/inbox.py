"""File source and backfill runner for streaming jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cartsift.functions.frames import spread
from cartsift.session import temporary_settings
from cartsift.sources.files import list_names, make_folder, rename
from cartsift.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class StreamingFileSource:
    """A recursively scanned input directory and the checkpoint location of the single query that reads it.

    Without a trigger ``interval`` such as ``"1 minute"``, the query processes all available files and terminates.
    """

    spark: SparkSession
    folder: str
    checkpoint: str
    files_per_batch: int = 1_000
    interval: str | None = None

    def rows(self, schema: StructType) -> DataFrame:
        """Read incoming Parquet files as a streaming DataFrame."""
        return (
            self.spark.readStream.options(**self._options)
            .schema(schema)
            .parquet(self.folder)
        )

    def lines(self) -> DataFrame:
        """Read incoming UTF-8 text files as a streaming DataFrame of ``(file, line_text)``."""
        text_df = self.spark.readStream.options(**self._options).text(
            self.folder, lineSep="\n"
        )
        return text_df.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("value").alias("line_text"),
        )

    def start(
        self, writer: DataStreamWriter, settings: Mapping[str, str] | None = None
    ) -> StreamingQuery:
        """Start a streaming query or resume it from its checkpoint. ``settings`` apply only to this query."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A streaming query clones the session at startup, so it keeps these settings after they are reverted.
        with temporary_settings(self.spark, settings or {}):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    @property
    def _options(self) -> dict[str, int | bool | str]:
        # By default, Spark ignores files more than a week older than the newest file, regardless of arrival time.
        return {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
            "maxFileAge": "36500d",
        }


def backfill(
    df: DataFrame,
    start_query: Callable[[StreamingFileSource], StreamingQuery],
    num_batches: int = 3,
    file_format: str = "parquet",
) -> None:
    """Replay all rows of a stored table through a streaming query, unchanged, as several batches of files.

    The query terminates after each batch and resumes from its checkpoint for the next, like a scheduled job.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "backfill")
    inbox = StreamingFileSource(
        spark, f"{scratch_dir}/inbox", f"{scratch_dir}/checkpoint"
    )
    staging_dir = f"{scratch_dir}/waiting"
    batched_df = spread(df).withColumn(
        "delivery", F.monotonically_increasing_id() % num_batches
    )
    batched_df.write.partitionBy("delivery").format(file_format).save(staging_dir)
    batch_names = [
        name for name in list_names(spark, staging_dir) if name.startswith("delivery=")
    ]
    if not batch_names:
        # A partitioned write of an empty table produces no data files, but the query needs one to create its output.
        batch_names = ["empty"]
        df.write.format(file_format).save(f"{staging_dir}/empty")

    make_folder(spark, inbox.folder)
    for name in batch_names:
        rename(spark, f"{staging_dir}/{name}", f"{inbox.folder}/{name}")
        start_query(inbox).awaitTermination()
