"""Jobs that process catalog releases, loaded as ``(release_no, document)`` rows by ``read_catalog_releases``."""

from pyspark.sql import DataFrame

from cartsift.errors import InputError
from cartsift.operators.catalog import (
    apply_release,
    catalog_entries,
    unreadable_releases,
)
from cartsift.plans.results import JobResult, finish_job
from cartsift.sources.versioned import VersionedTable


def flatten(releases: DataFrame) -> JobResult:
    """Flatten every release into catalog entries and report the releases that cannot be parsed."""
    unreadable = _release_numbers(unreadable_releases(releases))
    return finish_job(
        "flatten_catalog", catalog_entries(releases), unreadable_releases=unreadable
    )


def upsert(releases: DataFrame, table_path: str) -> JobResult:
    """Upsert pending releases into the product table, oldest first, with one commit per release.

    An out-of-order release fails the job, because applying it would overwrite newer entries.
    """
    table = VersionedTable(releases.sparkSession, table_path)
    applied = table.progress.get("releases", [])
    pending = sorted(set(_release_numbers(releases)) - set(applied))
    if pending and applied and pending[0] < applied[-1]:
        raise InputError(
            f"Release {pending[0]} is older than release {applied[-1]}, which is already applied"
        )

    entries = catalog_entries(releases)
    for release_no in pending:
        applied = [*applied, release_no]
        table.replace(
            apply_release(table.read() if table.exists else None, entries, release_no),
            releases=applied,
        )
    if not table.exists:
        table.replace(apply_release(None, entries, 0), releases=[])
    return finish_job(
        "upsert_catalog", table.read(), applied_now=pending, applied=applied
    )


def _release_numbers(releases: DataFrame) -> list[int]:
    """Collect the sorted release numbers. One number per file takes less driver memory than Spark's file listing."""
    return sorted(row.release_no for row in releases.select("release_no").collect())
