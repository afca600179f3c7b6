"""Command-line interface. Each command maps to a job function and derives its options from that function's signature."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from itertools import product
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartsift.errors import InputError
from cartsift.operators.associations import DEFAULT_THRESHOLDS, Threshold
from cartsift.operators.catalog import current_products
from cartsift.operators.purchases import build_item_lookup
from cartsift.plans import (
    archive,
    catalog,
    cleaning,
    deliveries,
    mining,
    orders,
    recommending,
    rule_store,
)
from cartsift.plans.results import JobResult, finish_job, log
from cartsift.queries.index import all_queries
from cartsift.session import build_session
from cartsift.sources.files import require_disjoint_paths
from cartsift.sources.parquet import read_parquet, write_parquet
from cartsift.sources.text import read_catalog_releases
from cartsift.streaming import orders as order_streams
from cartsift.streaming import users as user_streams
from cartsift.streaming.inbox import StreamingFileSource
from cartsift.vocabulary import DEFAULT_LABELS, Labels, default_taxonomy


def run_query(
    spark: SparkSession, name: str, data_dir: str, target: str | None = None
) -> JobResult:
    """Run a predefined query on a dataset directory and write the result as Parquet if a target is given."""
    # A query returns only a DataFrame, so the reports of the jobs it runs are logged instead.
    logging.basicConfig()
    log.setLevel(logging.INFO)
    result = all_queries()[name](spark, data_dir)
    return finish_job(name, write_parquet(result, target) if target else result)


COMMANDS = {
    "profile": cleaning.profile,
    "check-missing": cleaning.check_missing,
    "dedup": cleaning.deduplicate,
    "remove-incomplete": cleaning.remove_incomplete,
    "remove-outliers": cleaning.remove_outliers,
    "clean": cleaning.clean,
    "quarantine-incomplete": cleaning.quarantine_incomplete,
    "quarantine-outliers": cleaning.quarantine_outliers,
    "quarantine-purchases": orders.quarantine_purchases,
    "read-catalog": catalog.flatten,
    "upsert-catalog": catalog.upsert,
    "build-orders": orders.build,
    "build-orders-by-shard": orders.build_by_shard,
    "trace": orders.trace,
    "validate-shards": orders.validate_shards,
    "load-shards": orders.load_shards,
    "refresh-orders": orders.refresh,
    "mine": mining.mine,
    "top-categories": mining.publish_leading_categories,
    "users-to-rules": mining.users_to_rules,
    "merge-users": deliveries.merge_clean_users,
    "upsert-users": deliveries.upsert_latest_users,
    "account-history": deliveries.update_account_history,
    "append-orders": deliveries.append_orders,
    "start-counts": deliveries.start_rule_counts,
    "add-counts": deliveries.add_rule_counts,
    "refresh-rules": rule_store.refresh_rules,
    "start-archive": archive.start,
    "add-to-archive": archive.add_shards,
    "compact-archive": archive.compact,
    "recommend": recommending.recommend,
    "stream-clean": user_streams.clean_users,
    "stream-quality": user_streams.monitor_quality,
    "stream-orders": user_streams.build_orders,
    "stream-rules": order_streams.maintain_rules,
    "stream-quarters": order_streams.maintain_quarterly_counts,
    "stream-refunds": order_streams.maintain_refund_windows,
    "query": run_query,
}

# Parameters passed straight to the job: positional arguments if required, otherwise optional flags.
_SIMPLE_OPTIONS = {
    "source": {"help": "Parquet file, folder or glob"},
    "pattern": {"help": "path of the JSON Lines shards, with {} for the shard number"},
    "target": {"help": "output folder"},
    "table_path": {"help": "folder of the table that is kept between runs"},
    "rejects": {"help": "folder for unreadable input"},
    "delivery": {"help": "a label for the rows of this delivery"},
    "held_out": {"help": "a later export on which to measure the hit rate"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder that holds each table as <name>.parquet"},
    "required": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "the columns that must have a value",
    },
    "keep_unknown": {
        "action": "store_true",
        "help": "keep rows on which a rule cannot be judged",
    },
    "shards": {
        "type": lambda count: range(int(count)),
        "metavar": "N",
        "help": "expect 0 to N-1, not the manifest's",
    },
    "strict": {
        "action": "store_true",
        "help": "stop on a bad line, before any result is replaced",
    },
    "shards_per_step": {"type": int, "help": "shards to build in one scan"},
    "max_steps": {"type": int, "help": "stop after this many steps"},
    "anchor": {"help": "the category to relate to all others"},
    "high_value_price": {
        "type": float,
        "help": "items above this price are high-value",
    },
    "top": {"type": int, "help": "categories per table"},
    "picks": {"type": int, "help": "products per account"},
}

_INPUT_PATH_OPTIONS = (
    "source",
    "pattern",
    "archive",
    "inbox",
    "held_out",
    "data_dir",
    "catalog",
    "taxonomy",
    "labels",
)
_OUTPUT_PATH_OPTIONS = ("target", "rejects")

_CATALOG_OPTIONS = {
    "--catalog": {
        "required": True,
        "help": "catalog JSON file, or a path with {} for the release number",
    }
}

# Parameters that are built from options by _build_parameter.
_DERIVED_PARAMETER_OPTIONS = {
    "releases": _CATALOG_OPTIONS,
    "products": _CATALOG_OPTIONS,
    "lookup": {
        **_CATALOG_OPTIONS,
        "--taxonomy": {"help": "Parquet table to use instead of the built-in taxonomy"},
    },
    "labels": {
        "--labels": {"help": "Parquet table to use instead of the built-in labels"}
    },
    "archive": {"archive": {"help": "Parquet orders"}},
    "thresholds": {
        f"--{family}-rule": {
            "nargs": 2,
            "type": float,
            "metavar": ("SUPPORT", "CONFIDENCE"),
            "default": threshold,
        }
        for family, threshold in DEFAULT_THRESHOLDS.items()
    },
    "inbox": {
        "inbox": {"help": "folder in which files arrive"},
        "--checkpoint": {"required": True, "help": "folder from which the job resumes"},
        "--interval": {
            "help": "keep running and look for files this often, like '1 minute'"
        },
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its report and a preview of its result, and return the exit code."""
    options = _build_parser().parse_args(argv)
    job = COMMANDS[options.command]
    spark = build_session(options.master)
    try:
        _check_path_overlap(spark, vars(options))
        result = job(**_build_job_arguments(job, options, spark))
    except InputError as error:
        print(f"cartsift {options.command}: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return 0
    if result.report:
        print(json.dumps(result.report, indent=2, ensure_ascii=False, default=str))
    if options.show:
        result.table.show(options.show, truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartsift", description="Clean customer tables and mine their purchases."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for command, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            command, help=description.splitlines()[0], description=description
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if name in _SIMPLE_OPTIONS and parameter.default is parameter.empty:
                subparser.add_argument(name, **_SIMPLE_OPTIONS[name])
            elif name in _SIMPLE_OPTIONS:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=parameter.default,
                    **_SIMPLE_OPTIONS[name],
                )
            for flag, settings in _DERIVED_PARAMETER_OPTIONS.get(name, {}).items():
                subparser.add_argument(flag, **settings)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
    return parser


def _check_path_overlap(spark: SparkSession, options: dict[str, Any]) -> None:
    """Reject overlapping input and output paths.

    Jobs validate the paths they receive, but inputs such as catalogs and archives are passed to them as DataFrames.
    """
    for source, target in product(
        map(options.get, _INPUT_PATH_OPTIONS), map(options.get, _OUTPUT_PATH_OPTIONS)
    ):
        if source and target:
            require_disjoint_paths(spark, source, target)


def _build_job_arguments(
    job: Callable, options: argparse.Namespace, spark: SparkSession
) -> dict[str, Any]:
    params = inspect.signature(job).parameters
    simple_args = {
        name: getattr(options, name) for name in params if name in _SIMPLE_OPTIONS
    }
    return simple_args | {
        name: _build_parameter(name, options, spark)
        for name in params
        if name in ("spark", *_DERIVED_PARAMETER_OPTIONS)
    }


def _build_parameter(
    name: str, options: argparse.Namespace, spark: SparkSession
) -> Any:
    match name:
        case "spark":
            return spark
        case "releases":
            return read_catalog_releases(spark, options.catalog)
        case "products":
            return current_products(read_catalog_releases(spark, options.catalog))
        case "lookup":
            taxonomy = (
                read_parquet(spark, options.taxonomy)
                if options.taxonomy
                else default_taxonomy(spark)
            )
            return build_item_lookup(
                read_catalog_releases(spark, options.catalog), taxonomy
            )
        case "labels":
            return (
                Labels.from_table(read_parquet(spark, options.labels))
                if options.labels
                else DEFAULT_LABELS
            )
        case "archive":
            return read_parquet(spark, options.archive)
        case "thresholds":
            return {
                family: Threshold(*getattr(options, f"{family}_rule"))
                for family in DEFAULT_THRESHOLDS
            }
        case "inbox":
            return StreamingFileSource(
                spark, options.inbox, options.checkpoint, interval=options.interval
            )
