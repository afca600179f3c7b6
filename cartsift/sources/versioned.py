"""A versioned Parquet table that persists across runs and remains readable if a job is interrupted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartsift.errors import InputError
from cartsift.sources.files import CommitLog, ManagedFolder


class VersionedTable:
    """A table where each write goes to a new directory and becomes visible once a commit file references it.

    The commit file also stores the job's ``progress``, such as the releases it has applied, so data
    and progress are committed atomically. Only one writer at a time is supported.

    A long-running job deletes the directories it wrote once they are two versions old, which gives
    readers of the previous version time to finish. Directories from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path.rstrip("/")
        self._written: list[ManagedFolder] = []
        self._log = CommitLog(spark, f"{self._path}/_commits")

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._log.version > 0

    @property
    def progress(self) -> dict:
        """The job progress metadata as of the latest commit."""
        return self._log.latest.get("progress", {})

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        if not self.exists:
            raise InputError(f"No table has been stored at {self._path}")
        folders = [f"{self._path}/{name}" for name in self._folders]
        return self._spark.read.schema(
            StructType.fromJson(self._log.latest["schema"])
        ).parquet(*folders)

    def replace(self, df: DataFrame, **progress: object) -> None:
        """Overwrite the table with ``df``, which may be derived from :meth:`read`."""
        self._write(df, [], progress)

    def append(self, df: DataFrame, **progress: object) -> None:
        """Append ``df`` without rewriting existing data."""
        self._write(df, self._folders, progress)

    @property
    def _folders(self) -> list[str]:
        return self._log.latest.get("folders", [])

    def _write(
        self, df: DataFrame, retained_folders: list[str], progress: dict
    ) -> None:
        new_folder = ManagedFolder(
            self._spark, self._path, f"version-{self._log.version + 1}"
        )
        df.write.parquet(new_folder.path)
        previous_folders = self._folders
        schema = df.schema.jsonValue()
        self._log.add(
            {
                "folders": [*retained_folders, new_folder.name],
                "schema": schema,
                "progress": self.progress | progress,
            }
        )

        for stale_folder in [
            folder for folder in self._written if folder.name not in previous_folders
        ]:
            stale_folder.remove()
            self._written.remove(stale_folder)
        self._written.append(new_folder)
