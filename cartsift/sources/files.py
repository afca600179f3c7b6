"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession

from cartsift.errors import InputError


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_part_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Return the size in bytes of each Spark part file directly under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return [
        status.getLen()
        for status in fs.listStatus(hadoop_path)
        if status.getPath().getName().startswith("part-")
    ]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` already exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot rename {source} to {target}")


def read_marker(spark: SparkSession, path: str) -> dict:
    """Read a JSON marker file written by :func:`write_marker`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically write a small JSON file. ``path`` must not already exist."""
    write_bytes(spark, path, json.dumps(content).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write a small file. ``path`` must not already exist."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path, path)


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``InputError`` if overwriting ``target`` would delete ``source``, or if a rerun would read its own output.

    If ``source`` is a glob or a pattern with a ``{}`` number placeholder, every matching path is checked.
    """
    fs, glob_path = _get_filesystem_and_path(spark, source.replace("{}", "{-,}[0-9]*"))
    matches = [status.getPath().toString() for status in fs.globStatus(glob_path) or ()]
    target_prefix = _qualify_path(spark, target) + "/"
    for path in (_qualify_path(spark, source), *matches):
        if f"{path}/".startswith(target_prefix) or target_prefix.startswith(f"{path}/"):
            raise InputError(f"The output {target} overlaps the input {path}")


class CommitLog:
    """A log of numbered commit files, where the highest version is current. ``latest`` is empty until the first commit."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        versions = (
            name.removesuffix(".json")
            for name in list_names(spark, folder)
            if name.endswith(".json")
        )
        self.version = max(map(int, versions), default=0)
        self.latest = (
            read_marker(spark, self._path(self.version)) if self.version else {}
        )

    def add(self, content: dict) -> None:
        """Commit atomically, failing if another writer has committed since this log was read."""
        write_marker(self._spark, self._path(self.version + 1), content)
        self.version, self.latest = self.version + 1, content

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"


class ManagedFolder:
    """A new, uniquely named directory under ``parent``. These are the only directories the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self) -> None:
        """Recursively delete the directory and the files this run wrote to it."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
