"""Incremental jobs that merge a new delivery into stored results.

Each job is idempotent and safe to rerun after an interruption at any point: the stored result stays
readable, and reprocessing the same delivery changes nothing.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartsift.errors import InputError
from cartsift.functions.expressions import column
from cartsift.functions.frames import spread
from cartsift.functions.hashing import DIGEST
from cartsift.functions.numbers import total
from cartsift.operators import associations, history, snapshots
from cartsift.operators.catalog import ProductLookup
from cartsift.operators.cleaning import IS_CLEAN, with_quality_flags, filter_clean_rows
from cartsift.operators.duplicates import COPIES, IS_KNOWN, flag_known_rows
from cartsift.operators.orders import parse_order_lines
from cartsift.operators.profiling import require_columns
from cartsift.operators.purchases import build_orders
from cartsift.plans.orders import SHARDED_ORDER_SCHEMA
from cartsift.plans.results import JobResult, finish_job, observe_metrics
from cartsift.schemas import MINED_ORDER_SCHEMA
from cartsift.sources.files import (
    ManagedFolder,
    exists,
    make_folder,
    rename,
    require_disjoint_paths,
)
from cartsift.sources.parquet import read_parquet
from cartsift.sources.scratch import checkpoint, checkpoint_with_metric
from cartsift.sources.text import (
    NUMBER_PLACEHOLDER,
    resolve_expected_shards,
    list_numbered_paths,
    publish_shards,
    read_order_lines,
    read_orders,
    write_manifest,
    write_orders,
)
from cartsift.sources.versioned import VersionedTable
from cartsift.vocabulary import DEFAULT_LABELS, Labels

DELIVERY_COLUMN = "delivery"
DELIVERED_ORDER_SCHEMA = StructType(
    [*SHARDED_ORDER_SCHEMA.fields, StructField(DELIVERY_COLUMN, StringType())]
)

_ROW_COLUMN = "_row"


def merge_clean_users(
    spark: SparkSession, source: str, table_path: str, delivery: str
) -> JobResult:
    """Insert an export's distinct clean rows that are not already in the table, creating it on the first run.

    The first export defines the schema; extra columns in later exports are ignored. The table is
    append-only, and each row is tagged with its source ``delivery``. The report counts the
    delivered rows as inserted, rejected or already present, which includes duplicates.
    """
    table = VersionedTable(spark, table_path)
    classified, observation = observe_metrics(
        classify_delivery_rows(read_parquet(spark, source), table),
        *delivery_aggregates(),
    )
    table.append(
        filter_new_clean_rows(classified).withColumn(DELIVERY_COLUMN, F.lit(delivery))
    )
    return finish_job("merge_clean_users", table.read().drop(DIGEST), **observation.get)


def classify_delivery_rows(users: DataFrame, table: VersionedTable) -> DataFrame:
    """Deduplicate the delivered rows and flag whether each is clean and whether it is already in the table."""
    existing = table.read() if table.exists else None
    if existing is not None:
        schema = existing.drop(DELIVERY_COLUMN, DIGEST).schema
        users = require_columns(users, schema.names).to(schema)
    flagged = flag_known_rows(users, existing).withColumn(
        _ROW_COLUMN, F.struct(*map(column, users.columns))
    )
    return with_quality_flags(flagged).select(
        _ROW_COLUMN, DIGEST, COPIES, IS_KNOWN, IS_CLEAN
    )


def filter_new_clean_rows(classified: DataFrame) -> DataFrame:
    """Return the new, clean rows from :func:`classify_delivery_rows` with their digests."""
    return classified.filter(F.col(IS_CLEAN) & ~F.col(IS_KNOWN)).select(
        f"{_ROW_COLUMN}.*", DIGEST
    )


def delivery_aggregates() -> list[Column]:
    """Return aggregates over :func:`classify_delivery_rows` that count all delivered rows by outcome."""
    copies, is_clean = F.col(COPIES), F.col(IS_CLEAN)
    inserted_count = F.count_if(is_clean & ~F.col(IS_KNOWN))
    return [
        total(copies).alias("delivered"),
        inserted_count.alias("inserted"),
        (total(F.when(is_clean, copies)) - inserted_count).alias("already_present"),
        total(F.when(~is_clean, copies)).alias("rejected"),
    ]


def upsert_latest_users(spark: SparkSession, source: str, table_path: str) -> JobResult:
    """Upsert the latest row for each account and record the ``outcome``, creating the table on the first run."""
    table = VersionedTable(spark, table_path)
    users = require_columns(read_parquet(spark, source), ["id", "last_login"])
    existing = table.read().drop("outcome") if table.exists else users.limit(0)
    has_id = F.col("id").isNotNull()
    upserted, observation = observe_metrics(
        snapshots.upsert_latest(existing, require_columns(users, existing.columns)),
        *(
            F.count_if(has_id & (F.col("outcome") == name)).alias(name)
            for name in snapshots.UPSERT_OUTCOMES
        ),
        total(F.when(~has_id, F.col(snapshots.DELIVERED_ROWS_COLUMN))).alias(
            "skipped_null_id"
        ),
    )
    table.replace(upserted.filter(has_id).drop(snapshots.DELIVERED_ROWS_COLUMN))
    return finish_job("upsert_latest_users", table.read(), **observation.get)


def update_account_history(
    spark: SparkSession, source: str, table_path: str
) -> JobResult:
    """Update each account's version history from its clean snapshots, creating the table on the first run.

    The result lists the versions of every account. The stored table also retains days with no changes,
    because a late-arriving snapshot can turn one of them into the start of a version.
    """
    table = VersionedTable(spark, table_path)
    daily_states = checkpoint(
        history.daily_states(filter_clean_rows(spread(read_parquet(spark, source))))
    )
    updated, observation = observe_metrics(
        (
            history.merge_daily_states(table.read(), daily_states)
            if table.exists
            else history.assign_versions(daily_states)
        ),
        F.count_if(F.col("version_no") == 1).alias("accounts"),
        F.count("version_no").alias("versions"),
    )
    table.replace(updated)
    return finish_job(
        "update_account_history", history.versions(table.read()), **observation.get
    )


def append_orders(
    spark: SparkSession, source: str, lookup: ProductLookup, target: str, delivery: str
) -> JobResult:
    """Append orders from an export's distinct rows to ``target/shard=N``, skipping rows already processed.

    Deduplication uses only the digests of all processed rows, stored in ``target/_sent``; ``delivery`` is
    just a label. The first export overwrites ``target``. Later exports are written to a hidden staging
    folder, committed together with their digests, and only then published. If a run fails before its
    commit, its orders are never visible; if it fails afterwards, the next run finishes publishing them.
    """
    require_disjoint_paths(spark, source, target)
    digest_table = VersionedTable(spark, f"{target}/_sent")
    if digest_table.exists:
        _publish_batch(spark, target, digest_table.progress)
    users = require_columns(read_parquet(spark, source), ["shard", "purchase_history"])
    new_rows = flag_known_rows(
        users, digest_table.read() if digest_table.exists else None
    ).filter(~F.col(IS_KNOWN))
    batch_metrics = F.struct(F.count("*"), F.collect_set("shard"))
    new_rows, (new_row_count, shards) = checkpoint_with_metric(
        new_rows.select("shard", "purchase_history", DIGEST), batch_metrics
    )

    if new_row_count or not digest_table.exists:
        batch_id = digest_table.progress.get("batch", 0) + 1
        staging = ManagedFolder(spark, target, "_pending")
        orders = build_orders(new_rows, lookup, ["shard"]).withColumns(
            {"batch": F.lit(batch_id), DELIVERY_COLUMN: F.lit(delivery)}
        )
        write_orders(
            orders,
            staging.path if digest_table.exists else target,
            partition_by=["shard", "batch", DELIVERY_COLUMN],
        )
        shards = sorted({*digest_table.progress.get("shards", []), *shards})
        digest_table.append(
            new_rows.select(DIGEST), batch=batch_id, pending=staging.name, shards=shards
        )
        _publish_batch(spark, target, digest_table.progress)
    return finish_job(
        "append_orders",
        read_orders(spark, target, DELIVERED_ORDER_SCHEMA),
        delivery=delivery,
        new_rows=new_row_count,
    )


def start_rule_counts(
    archive: DataFrame, table_path: str, labels: Labels = DEFAULT_LABELS
) -> JobResult:
    """Initialise the mining counts table from an order archive, unless the table already exists."""
    table = VersionedTable(archive.sparkSession, table_path)
    is_new = not table.exists
    if is_new:
        table.replace(
            associations.count_cells(archive, labels).withColumn(
                "n_added", F.lit(0).cast("long")
            ),
            shards=[],
        )
    return finish_job("start_rule_counts", _read_stored_metrics(table), written=is_new)


def add_rule_counts(
    spark: SparkSession,
    pattern: str,
    table_path: str,
    shards: Iterable[int] | None = None,
    labels: Labels = DEFAULT_LABELS,
) -> JobResult:
    """Add JSON Lines order shards to the stored counts without rereading the archive or processed shards.

    The result contains the current metrics; ``n_added`` is the part of ``n`` that came from shards.
    """
    table = VersionedTable(spark, table_path)
    if not table.exists:
        raise InputError(f"No rule counts have been started at {table_path}")
    processed_shards = table.progress["shards"]
    pending_shards = sorted(
        set(resolve_expected_shards(spark, pattern, shards)) - set(processed_shards)
    )
    unreadable_count = 0
    if pending_shards:
        lines = parse_order_lines(
            read_order_lines(spark, pattern, pending_shards), MINED_ORDER_SCHEMA
        )
        new_counts, unreadable_count = checkpoint_with_metric(
            associations.count_cells(lines, labels).withColumn("n_added", F.col("n")),
            total(F.when(F.col("family") == associations.UNREADABLE, F.col("n"))),
        )
        table.replace(
            associations.add_counts(table.read(), new_counts),
            shards=sorted([*processed_shards, *pending_shards]),
        )
    report = {
        "counted_now": pending_shards,
        "counted": table.progress["shards"],
        "unreadable_lines": unreadable_count,
    }
    return finish_job("add_rule_counts", _read_stored_metrics(table), **report)


def _publish_batch(spark: SparkSession, target: str, progress: dict) -> None:
    """Publish any folders still staged from the last committed batch. Manifest readers stop until it completes."""
    staged_shards = list_numbered_paths(
        spark, f"{target}/{progress['pending']}/shard={NUMBER_PLACEHOLDER}"
    )
    batch_partition = f"batch={progress['batch']}"
    paths_to_move = {
        shard: f"{folder}/{batch_partition}"
        for shard, folder in staged_shards.items()
        if exists(spark, f"{folder}/{batch_partition}")
    }
    if paths_to_move:
        write_manifest(spark, target, progress["shards"], complete=False)
    for shard, folder in paths_to_move.items():
        make_folder(spark, f"{target}/shard={shard}")
        rename(spark, folder, f"{target}/shard={shard}/{batch_partition}")
    publish_shards(spark, target, progress["shards"])


def _read_stored_metrics(table: VersionedTable) -> DataFrame:
    return associations.cell_metrics(table.read()).select(
        *associations.CELL_KEY, "n", "n_added", "support", "confidence"
    )
