"""Readers and writers for text formats: JSON Lines orders, whole-file catalog documents and CSV reports.

Order shards and catalog releases are numbered. A *pattern* is a path whose last segment has a ``{}``
placeholder for the number, like ``exports/orders_{}.jsonl`` or ``orders/shard={}``. It can match files or directories.
Writers store a *manifest* of the numbers alongside the data so that readers can detect missing shards or releases.
"""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartsift import schemas
from cartsift.errors import InputError
from cartsift.functions.frames import literal_table
from cartsift.sources.files import CommitLog, exists, list_names, make_folder

NUMBER_PLACEHOLDER = "{}"

_MANIFEST = "_manifest"


def list_numbered_paths(spark: SparkSession, pattern: str) -> dict[int, str]:
    """Return the existing paths that match ``pattern``, keyed by number in ascending order."""
    folder, _, name_pattern = pattern.rpartition("/")
    folder = folder or "."
    matches = (
        re.fullmatch(_name_regex(name_pattern), name)
        for name in list_names(spark, folder)
    )
    return dict(
        sorted((int(match[1]), f"{folder}/{match[0]}") for match in matches if match)
    )


def write_manifest(
    spark: SparkSession, folder: str, numbers: Iterable[int], complete: bool = True
) -> None:
    """Record the shards or releases expected in a directory. Readers fail while ``complete`` is false."""
    manifest = CommitLog(spark, f"{folder}/{_MANIFEST}")
    content = {"numbers": sorted(numbers), "complete": complete}
    if manifest.latest != content:
        manifest.add(content)


def publish_shards(spark: SparkSession, folder: str, shards: Collection[int]) -> None:
    """Mark the ``shard=N`` partitions complete. Empty shards get an empty directory so they are not reported missing."""
    for shard in (
        set(shards)
        - list_numbered_paths(spark, f"{folder}/shard={NUMBER_PLACEHOLDER}").keys()
    ):
        make_folder(spark, f"{folder}/shard={shard}")
    write_manifest(spark, folder, shards)


def resolve_expected_shards(
    spark: SparkSession, pattern: str, shards: Iterable[int] | None = None
) -> list[int]:
    """Return ``shards`` if given, otherwise those in the manifest. A directory listing cannot detect missing shards."""
    expected_shards = (
        _manifest(spark, pattern) if shards is None else sorted(set(shards))
    )
    if expected_shards is None:
        raise InputError(
            f"No manifest lists the order shards of {pattern}; say which shards to expect"
        )
    return expected_shards


def read_order_lines(
    spark: SparkSession, pattern: str, shards: Iterable[int] | None = None
) -> DataFrame:
    """Read the shards from :func:`resolve_expected_shards` as ``(shard, line_text)``, including blank lines.

    Raises ``InputError`` listing any missing shards.
    """
    lines = _read_numbered_files(
        spark,
        pattern,
        resolve_expected_shards(spark, pattern, shards),
        "order shards",
        lineSep="\n",
    )
    return lines.select(
        F.col("number").cast("int").alias("shard"), F.col("value").alias("line_text")
    )


def read_catalog_releases(
    spark: SparkSession, path: str, releases: Iterable[int] | None = None
) -> DataFrame:
    """Read each catalog file as one ``(release_no, document)`` row. A path without ``{}`` is treated as release 1.

    If ``releases`` is omitted and there is no manifest, all existing releases are read.
    """
    if NUMBER_PLACEHOLDER in path:
        expected_releases = _manifest(spark, path) if releases is None else releases
        documents = _read_numbered_files(
            spark, path, expected_releases, "catalog releases", wholetext=True
        )
    elif exists(spark, path):
        documents = spark.read.text(path, wholetext=True).select(
            F.lit(1).cast("long"), "value"
        )
    else:
        raise InputError(f"There is no catalog at {path}")
    return documents.toDF(*schemas.CATALOG_RELEASE_SCHEMA.names)


def write_numbered_files(
    df: DataFrame, number_col: str, text_col: str, folder: str
) -> str:
    """Restore raw files from archived table rows, partitioned by ``number_col``, and return the path pattern."""
    observation = Observation()
    df.select(number_col, text_col).observe(
        observation, F.collect_set(number_col).alias("numbers")
    ).write.partitionBy(number_col).text(folder)
    write_manifest(df.sparkSession, folder, observation.get["numbers"])
    return f"{folder}/{number_col}={NUMBER_PLACEHOLDER}"


def read_orders(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType = schemas.ORDER_SCHEMA,
) -> DataFrame:
    """Read JSON Lines orders known to be valid, such as this library's output. A malformed line fails the job."""
    return spark.read.json(path, schema, mode="FAILFAST")


def write_orders(
    orders: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> None:
    """Write nested orders as UTF-8 JSON Lines, keeping null fields and leaving non-ASCII text unescaped.

    ``mode`` is ``overwrite``, ``append`` or ``overwrite_partitions``, which uses dynamic partition
    overwrite to replace only the partitions present in ``orders``.
    """
    dynamic_overwrite = mode == "overwrite_partitions"
    writer = orders.write.option(
        "partitionOverwriteMode", "dynamic" if dynamic_overwrite else "static"
    )
    writer.partitionBy(*partition_by).json(
        path, mode="overwrite" if dynamic_overwrite else mode, ignoreNullFields=False
    )


def write_csv(
    report: DataFrame,
    path: str,
    order_by: Sequence[str],
    header: Mapping[str, str] | None = None,
) -> None:
    """Write a small report as a single sorted UTF-8 CSV file with a header, overwriting existing output.

    ``header`` selects the columns and maps them to output names. The header row is written even if the report is empty.
    """
    sorted_df = report.repartition(1).sortWithinPartitions(*order_by)
    output_df = (
        sorted_df.select(*header).toDF(*header.values()) if header else sorted_df
    )
    output_df.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _manifest(spark: SparkSession, pattern: str) -> list[int] | None:
    manifest = CommitLog(
        spark, f"{pattern.rpartition('/')[0] or '.'}/{_MANIFEST}"
    ).latest
    if manifest and not manifest["complete"]:
        raise InputError(f"The job that writes {pattern} has not finished")
    return manifest.get("numbers")


def _read_numbered_files(
    spark: SparkSession,
    pattern: str,
    expected_numbers: Iterable[int] | None,
    description: str,
    **options: str | bool,
) -> DataFrame:
    paths_by_number = list_numbered_paths(spark, pattern)
    if expected_numbers is None and not paths_by_number:
        raise InputError(f"No {description} match {pattern}")
    numbers_to_read = sorted(
        paths_by_number if expected_numbers is None else set(expected_numbers)
    )
    if missing := [
        number for number in numbers_to_read if number not in paths_by_number
    ]:
        raise InputError(
            f"Missing {description} for {pattern}: {', '.join(map(str, missing))}"
        )
    if not numbers_to_read:
        return literal_table(spark, [], "number bigint, value string")
    text_df = spark.read.text(
        [paths_by_number[number] for number in numbers_to_read],
        recursiveFileLookup=True,
        **options,
    )
    # Spark reports paths as URIs, where "+" is literal. Escape it so url_decode does not turn it into a space.
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    number = F.regexp_extract(
        path, f"^.*/{_name_regex(pattern.rpartition('/')[2])}(?:/|$)", 1
    )
    return text_df.select(number.cast("long").alias("number"), "value")


def _name_regex(name_pattern: str) -> str:
    if name_pattern.count(NUMBER_PLACEHOLDER) != 1:
        raise InputError(
            f"Expected one {NUMBER_PLACEHOLDER} in place of the number in {name_pattern}"
        )
    return r"(-?\d+)".join(
        re.escape(part) for part in name_pattern.split(NUMBER_PLACEHOLDER)
    )
