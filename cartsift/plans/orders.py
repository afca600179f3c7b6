"""Jobs that build, load and refresh orders."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartsift import schemas
from cartsift.errors import InputError
from cartsift.functions.expressions import named_struct
from cartsift.functions.frames import literal_table, spread
from cartsift.functions.numbers import total
from cartsift.operators import purchases, tracing
from cartsift.operators.catalog import ProductLookup
from cartsift.operators.orders import (
    faulty_lines,
    parse_order_lines,
    sum_prices,
    purchase_day,
    refresh_orders,
)
from cartsift.operators.profiling import require_columns
from cartsift.plans.cleaning import write_quarantine
from cartsift.plans.results import JobResult, finish_job, observe_metrics
from cartsift.sources.files import (
    list_names,
    read_marker,
    require_disjoint_paths,
    write_marker,
)
from cartsift.sources.parquet import read_parquet, read_parquet_recursive, write_parquet
from cartsift.sources.scratch import checkpoint_with_metric, new_scratch_path
from cartsift.sources.text import (
    resolve_expected_shards,
    list_numbered_paths,
    publish_shards,
    read_order_lines,
    read_orders,
    write_manifest,
    write_orders,
)
from cartsift.vocabulary import DEFAULT_LABELS, Labels

SHARDED_ORDER_SCHEMA = StructType(
    [*schemas.ORDER_SCHEMA.fields, schemas.USER_SCHEMA["shard"]]
)

_SHARD_TOTALS_SCHEMA = "shard int, source_rows bigint, order_count bigint, item_count bigint, total_price double"


def build(
    spark: SparkSession, source: str, lookup: ProductLookup, target: str
) -> JobResult:
    """Build JSON Lines orders from the user rows in all Parquet files under ``source``, overwriting ``target``.

    Skipped purchases are counted by reason in the same scan; :func:`quarantine_purchases` lists the malformed ones.
    """
    require_disjoint_paths(spark, source, target)
    matched, observation = observe_metrics(
        purchases.match_purchases_with_skip_reason(
            spread(read_parquet_recursive(spark, source)), lookup
        ),
        F.count("*").alias("user_rows"),
        F.count_if(F.col("skip_reason").isNull()).alias("orders"),
        purchases.skipped_purchases(),
    )
    write_orders(purchases.extract_orders(matched), target)
    return finish_job(
        "build_orders",
        read_orders(spark, target),
        products=lookup.size,
        **observation.get,
    )


def build_by_shard(
    spark: SparkSession,
    source: str,
    lookup: ProductLookup,
    target: str,
    shards_per_step: int = 8,
    max_steps: int | None = None,
) -> JobResult:
    """Build each shard's orders into ``target/shard=N``, resuming from any previous run.

    Each step builds a batch of shards, using the whole cluster regardless of skew, and then records their
    totals in a marker in ``target/_finished``. A shard without a marker is rebuilt, overwriting any partial
    output. ``max_steps`` ends the run early to fit a batch window. A run reads each purchase from
    ``source`` at most once, and readers reject ``target`` until all shards are complete.

    The result table contains the totals of every completed shard.
    """
    require_disjoint_paths(spark, source, target)
    users = require_columns(read_parquet(spark, source), ["shard", "purchase_history"])
    source_row_counts = dict(users.groupBy("shard").count().collect())
    marker_dir = f"{target}/_finished"
    markers = [
        read_marker(spark, f"{marker_dir}/{name}")
        for name in list_names(spark, marker_dir)
        if name.endswith(".json")
    ]
    completed_totals = {
        int(shard): totals for marker in markers for shard, totals in marker.items()
    }
    skipped = sorted(completed_totals)
    pending = sorted(source_row_counts.keys() - completed_totals.keys())
    batches = list(batched(pending, shards_per_step))[:max_steps]
    shards_to_build = [shard for batch in batches for shard in batch]

    if pending:
        write_manifest(spark, target, [*skipped, *pending], complete=False)
    if len(batches) > 1:
        users = _partition_by_shard(users, shards_to_build)
    for batch in batches:
        batch_totals = _write_order_shards(
            users, {shard: source_row_counts[shard] for shard in batch}, lookup, target
        )
        write_marker(spark, f"{marker_dir}/from-shard-{batch[0]}.json", batch_totals)
        completed_totals |= batch_totals
    if shards_to_build == pending:
        publish_shards(spark, target, completed_totals)

    table = literal_table(
        spark,
        [(shard, *totals) for shard, totals in completed_totals.items()],
        _SHARD_TOTALS_SCHEMA,
    )
    progress = {
        "skipped_shards": skipped,
        "built_shards": shards_to_build,
        "remaining_shards": pending[len(shards_to_build) :],
    }
    return finish_job("build_orders_by_shard", table, **progress)


def trace(
    spark: SparkSession, source: str, lookup: ProductLookup, target: str
) -> JobResult:
    """Build orders from a raw export, recording which stage, if any, dropped each row and why.

    Overwrites ``target/orders/shard=N`` and the Parquet table ``target/trace``. The report contains row counts by
    stage and reason.
    """
    require_disjoint_paths(spark, source, target)
    traced = tracing.trace_distinct_rows(
        require_columns(read_parquet(spark, source), ["shard"]), lookup
    )
    traced, shards = checkpoint_with_metric(traced, F.collect_set("shard"))
    write_orders(
        purchases.extract_orders(traced, keep=["shard"]),
        f"{target}/orders",
        partition_by=["shard"],
    )
    publish_shards(spark, f"{target}/orders", shards)
    trace_rows = write_parquet(tracing.expand_duplicates(traced), f"{target}/trace")
    outcome_counts = (
        trace_rows.groupBy("stage", "reason").agg(F.count("*").alias("rows")).collect()
    )
    return finish_job(
        "trace_user_rows",
        trace_rows,
        outcomes=sorted(outcome_counts),
        shards=sorted(shards),
    )


def quarantine_purchases(spark: SparkSession, source: str, target: str) -> JobResult:
    """Quarantine user rows whose purchase cannot be parsed, with the rejection reason."""
    require_disjoint_paths(spark, source, target)
    rejected = purchases.rejected_purchases(spread(read_parquet(spark, source)))
    return write_quarantine("quarantine_purchases", rejected, target)


def validate_shards(
    spark: SparkSession,
    pattern: str,
    target: str,
    shards: Iterable[int] | None = None,
    labels: Labels = DEFAULT_LABELS,
) -> JobResult:
    """Report missing order shards and every line that would fail strict mining, without failing the job.

    Overwrites ``target`` with the invalid lines and their shard and reason. The result table contains those lines
    plus one row per missing shard, and the report counts them by shard and reason.
    """
    require_disjoint_paths(spark, pattern, target)
    expected = set(resolve_expected_shards(spark, pattern, shards))
    present = list_numbered_paths(spark, pattern).keys()
    invalid_lines = write_parquet(
        faulty_lines(read_order_lines(spark, pattern, present), labels), target
    )
    missing_shards = literal_table(
        spark,
        [(shard, None, "missing_shard") for shard in expected - present],
        invalid_lines.schema,
    )
    findings = invalid_lines.union(missing_shards)
    finding_counts = (
        findings.groupBy("shard", "reason")
        .agg(F.count("*").alias("findings"))
        .collect()
    )
    return finish_job(
        "validate_order_shards", findings, findings=sorted(finding_counts)
    )


def load_shards(
    spark: SparkSession,
    pattern: str,
    target: str,
    shards: Iterable[int] | None = None,
    strict: bool = False,
) -> JobResult:
    """Load JSON Lines order shards into one typed Parquet table and return load statistics per shard.

    Every shard listed in ``shards`` (by default, in the manifest) must exist. A single pass writes orders to
    ``target/kind=order`` and malformed lines, with their shard, to ``target/kind=unreadable``. With
    ``strict``, an extra pass runs first and fails the job on any malformed line before ``target`` is modified.
    """
    require_disjoint_paths(spark, pattern, target)
    lines = parse_order_lines(read_order_lines(spark, pattern, shards))
    is_order = F.col("items").isNotNull()
    prices = F.col("items.price")
    if strict and (
        malformed_line := lines.filter(~is_order).select("shard", "line_text").first()
    ):
        raise InputError(
            f"Unreadable line in order shard {malformed_line.shard}: {malformed_line.line_text}"
        )
    classified_lines = lines.withColumns(
        {
            "line_text": F.when(~is_order, F.col("line_text")),
            "kind": F.when(is_order, "order").otherwise("unreadable"),
        }
    )
    written = write_parquet(classified_lines, target, partition_by=["kind"])
    shard_stats = written.groupBy("shard").agg(
        F.count("*").alias("line_count"),
        F.count(prices).alias("order_count"),
        F.count("line_text").alias("bad_lines"),
        total(F.array_size(prices)).alias("item_count"),
        total(sum_prices(prices)).alias("total_price"),
        F.min(purchase_day()).alias("first_day"),
        F.max(purchase_day()).alias("last_day"),
    )
    return finish_job(
        "load_order_shards",
        shard_stats,
        orders=f"{target}/kind=order",
        unreadable=f"{target}/kind=unreadable",
    )


def refresh(
    spark: SparkSession, source: str, lookup: ProductLookup, target: str
) -> JobResult:
    """Rewrite a Parquet order archive with current catalog entries, dropping orders with no remaining items.

    The result table contains every input order and its outcome. The archive is read and enriched only once.
    """
    require_disjoint_paths(spark, source, target)
    archive = spread(read_parquet(spark, source))
    outcome_counts = {
        name: F.count_if(F.col("outcome") == name)
        for name in ("unchanged", "updated", "deleted")
    }
    changes, observation = observe_metrics(
        refresh_orders(archive, lookup), named_struct(**outcome_counts).alias("orders")
    )
    changes = write_parquet(changes, new_scratch_path(spark, "order-changes"))
    write_parquet(
        changes.filter(F.col("outcome") != "deleted").select(*archive.columns), target
    )
    return finish_job("refresh_orders", changes, **observation.get)


def _partition_by_shard(users: DataFrame, shards: Sequence[int]) -> DataFrame:
    """Ensure the purchases in ``shards`` are partitioned by shard on disk, so each step can prune partitions."""
    if all("/shard=" in file for file in users.inputFiles()[:1]):
        return users
    shard_purchases = users.filter(F.col("shard").isin(*shards)).select(
        "shard", "purchase_history"
    )
    return write_parquet(
        shard_purchases,
        new_scratch_path(users.sparkSession, "purchases"),
        partition_by=["shard"],
    )


def _write_order_shards(
    users: DataFrame,
    source_row_counts: Mapping[int, int],
    lookup: ProductLookup,
    target: str,
) -> dict:
    """Write the orders for the given shards and return the per-shard totals observed during the write."""
    orders = purchases.build_orders(
        spread(users.filter(F.col("shard").isin(*source_row_counts))),
        lookup,
        keep=["shard"],
    )
    measures = (F.lit(1), F.col("item_count"), F.col("price"))
    aggregates = [
        F.struct(
            *(total(F.when(F.col("shard") == shard, measure)) for measure in measures)
        ).alias(str(shard))
        for shard in source_row_counts
    ]
    orders, observation = observe_metrics(
        orders.withColumn("price", sum_prices(F.col("items.price"))), *aggregates
    )
    write_orders(
        orders.drop("price"), target, "overwrite_partitions", partition_by=["shard"]
    )
    return {
        int(shard): [source_row_counts[int(shard)], *totals]
        for shard, totals in observation.get.items()
    }
