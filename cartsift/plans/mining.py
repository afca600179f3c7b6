"""Jobs that mine orders and publish association rules and metric tables as CSV."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsift.errors import InputError
from cartsift.functions.expressions import named_struct
from cartsift.functions.frames import run_concurrently
from cartsift.functions.numbers import total
from cartsift.operators import associations
from cartsift.operators.associations import (
    ALL_FAMILIES,
    CATEGORY,
    DEFAULT_THRESHOLDS,
    PAYMENT,
    QUARTER,
    REFUND,
    RULE_FAMILIES,
    UNREADABLE,
    Threshold,
)
from cartsift.operators.catalog import ProductLookup
from cartsift.operators.orders import HIGH_VALUE_PRICE, parse_order_lines
from cartsift.plans import cleaning, orders
from cartsift.plans.results import JobResult, finish_job
from cartsift.schemas import MINED_ORDER_SCHEMA
from cartsift.sources.files import require_disjoint_paths
from cartsift.sources.scratch import checkpoint, checkpoint_with_metric
from cartsift.sources.text import (
    resolve_expected_shards,
    read_order_lines,
    read_orders,
    write_csv,
)
from cartsift.vocabulary import DEFAULT_LABELS, Labels

# CSV headers for the antecedent and category columns in each family's rule file.
RULE_HEADERS = {
    CATEGORY: ("Antecedent", "Consequent"),
    PAYMENT: ("Payment", "Category"),
    REFUND: ("Status", "Category"),
}

Thresholds = Mapping[str, Threshold]


def publish_rules(
    archive: DataFrame,
    target: str,
    labels: Labels = DEFAULT_LABELS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> JobResult:
    """Mine the families in ``thresholds`` and write each family's rules to ``target/<family>_rules``."""
    return write_rules(
        associations.count_cells(archive, labels, list(thresholds)), target, thresholds
    )


def write_rules(
    counts: DataFrame, target: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> JobResult:
    """Derive association rules from mining counts and write them to ``target/<family>_rules``."""
    count_by_family = named_struct(
        **{family: F.count_if(F.col("family") == family) for family in thresholds}
    )
    rules, rule_counts = checkpoint_with_metric(
        associations.find_rules(counts, thresholds), count_by_family
    )
    run_concurrently(rules.sparkSession, _rule_writers(rules, thresholds, target))
    return finish_job("publish_rules", rules, rules=rule_counts)


def publish_leading_categories(
    archive: DataFrame, target: str, labels: Labels = DEFAULT_LABELS, top: int = 3
) -> JobResult:
    """Write the payment and refund percentages for the top categories to ``target/<family>``."""
    families = (PAYMENT, REFUND)
    counts = associations.fill_missing_cells(
        associations.count_cells(archive, labels, families), labels, families
    )
    report = checkpoint(
        associations.top_categories(associations.cell_metrics(counts), top)
    )
    writers = [
        partial(
            write_csv,
            _filter_by_family(report, family),
            f"{target}/{family}",
            ["category_rank", "antecedent"],
        )
        for family in families
    ]
    run_concurrently(report.sparkSession, writers)
    return finish_job(
        "publish_leading_categories",
        report,
        tables=[f"{target}/{family}" for family in families],
    )


def mine(
    spark: SparkSession,
    pattern: str,
    target: str,
    shards: Iterable[int] | None = None,
    labels: Labels = DEFAULT_LABELS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    anchor: str = "Electronics",
    high_value_price: float = HIGH_VALUE_PRICE,
    strict: bool = False,
) -> JobResult:
    """Run every analysis on JSON Lines order shards in a single scan.

    Every shard listed in ``shards``, or by default in the manifest, must exist. With ``strict``, shards are validated
    first: invalid lines go to ``target/quarantine`` and fail the job. Either failure leaves existing results intact.

    Writes CSV tables to ``target`` for each family's rules, the zero-filled ``matrices`` and
    ``quarterly_counts``, the ``anchor_associations`` and the ``high_value_payments``.
    The result contains every observed cell, with metrics for the families that have rules.
    """
    require_disjoint_paths(spark, pattern, target)
    shards = resolve_expected_shards(spark, pattern, shards)
    lines = parse_order_lines(
        read_order_lines(spark, pattern, shards), MINED_ORDER_SCHEMA
    )
    if (
        strict
        and orders.validate_shards(
            spark, pattern, f"{target}/quarantine", shards, labels
        ).report["findings"]
    ):
        raise InputError(
            f"Some order lines are faulty; they are listed in {target}/quarantine"
        )
    family, n = F.col("family"), F.col("n")
    counts, input_metrics = checkpoint_with_metric(
        associations.count_cells(
            lines, labels, ALL_FAMILIES, high_value_price=high_value_price
        ),
        named_struct(
            orders=total(F.when((family == CATEGORY) & F.col("category").isNull(), n)),
            unreadable_lines=total(F.when(family == UNREADABLE, n)),
        ),
    )

    dense_metrics = checkpoint(
        associations.cell_metrics(
            associations.fill_missing_cells(counts, labels, (*RULE_FAMILIES, QUARTER))
        )
    )
    tables = {
        "matrices": (
            associations.metric_matrices(dense_metrics, labels.categories),
            ["family", "metric", "antecedent"],
        ),
        "quarterly_counts": (
            associations.quarterly_counts(dense_metrics),
            ["purchase_quarter", "category"],
        ),
        "anchor_associations": (
            associations.anchor_associations(dense_metrics, anchor),
            ["category"],
        ),
        "high_value_payments": (associations.high_value_payments(counts), ["payment"]),
    }
    writers = [
        partial(write_csv, table, f"{target}/{name}", sort_columns)
        for name, (table, sort_columns) in tables.items()
    ]
    writers += _rule_writers(
        dense_metrics.filter(associations.is_rule(thresholds)), thresholds, target
    )
    preferred, *_ = run_concurrently(
        spark, [associations.preferred_payment(counts).first, *writers]
    )

    has_rules = family.isin(*RULE_FAMILIES)
    cells = associations.cell_metrics(counts).select(
        family.alias("analysis"),
        "antecedent",
        "category",
        "n",
        F.when(has_rules, F.col("support")).alias("support"),
        F.when(has_rules, F.col("confidence")).alias("confidence"),
        F.when(has_rules, associations.is_rule(thresholds)).alias("is_rule"),
    )
    return finish_job(
        "mine_orders",
        cells,
        **input_metrics.asDict(),
        preferred_payment=preferred.payment if preferred else None,
    )


def users_to_rules(
    spark: SparkSession,
    source: str,
    lookup: ProductLookup,
    target: str,
    labels: Labels = DEFAULT_LABELS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> JobResult:
    """Run the pipeline from a raw user export to association rules, overwriting any previous output.

    Each stage reads the previous stage's output, writing ``target/clean_users``, ``target/orders`` and then the
    rule tables. Recomputation after losing an executor is therefore limited to the current stage.
    """
    require_disjoint_paths(spark, source, target)
    cleaning_result = cleaning.clean(spark, source, f"{target}/clean_users")
    orders_result = orders.build(
        spark, f"{target}/clean_users", lookup, f"{target}/orders"
    )
    mining_result = publish_rules(
        read_orders(spark, f"{target}/orders", MINED_ORDER_SCHEMA),
        target,
        labels,
        thresholds,
    )
    return finish_job(
        "users_to_rules",
        mining_result.table,
        **cleaning_result.report,
        **orders_result.report,
        **mining_result.report,
    )


def _rule_writers(
    rules: DataFrame, families: Iterable[str], target: str
) -> list[Callable[[], None]]:
    def make_writer(family: str) -> Callable[[], None]:
        antecedent, category = RULE_HEADERS[family]
        header = {
            "antecedent": antecedent,
            "category": category,
            "support": "Support",
            "confidence": "Confidence",
        }
        path = f"{target}/{family}_rules"
        return partial(
            write_csv,
            _filter_by_family(rules, family),
            path,
            ["antecedent", "category"],
            header,
        )

    return [make_writer(family) for family in families]


def _filter_by_family(cells: DataFrame, family: str) -> DataFrame:
    return cells.filter(F.col("family") == family).drop("family")
