"""Readers and writers for Parquet tables."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from cartsift.errors import InputError


def read_parquet(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read a file, directory or glob. ``column=value`` directories become partition columns and support pruning."""
    try:
        return spark.read.options(**options).parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        reason = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else error
        )
        raise InputError(
            f"Cannot load Parquet data from {path}: {str(reason).splitlines()[0]}"
        ) from error


def read_parquet_recursive(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the ``*.parquet`` files under ``root``, ignoring all other files.

    By Spark convention, names starting with ``_`` or ``.`` mark uncommitted output and are skipped.
    """
    return read_parquet(
        spark, root, recursiveFileLookup="true", pathGlobFilter="*.parquet"
    )


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads the written data."""
    df.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
