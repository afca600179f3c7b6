"""Record linkage of accounts that share phone numbers, directly or transitively."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsift.functions.expressions import evaluate_once
from cartsift.operators.joins import lookup_join, salt_column
from cartsift.sources.scratch import checkpoint, checkpoint_with_metric

MIN_PHONE_DIGITS = 7


def normalize_phone_number(phone_number: Column) -> Column:
    """Return the ASCII digits of a phone number, or null if there are too few or all are zero (a placeholder)."""
    return evaluate_once(
        F.regexp_replace(phone_number, "[^0-9]+", ""),
        lambda digits: F.when(
            (F.length(digits) >= MIN_PHONE_DIGITS) & digits.rlike("[1-9]"), digits
        ),
    )


def link_accounts(users: DataFrame) -> DataFrame:
    """Return each non-null ``id`` with the minimum id and the size of its group of linked accounts."""
    normalized = users.filter(F.col("id").isNotNull()).select(
        "id", normalize_phone_number(F.col("phone_number")).alias("phone")
    )
    accounts = checkpoint(normalized.distinct())
    components = connected_components(
        _build_phone_edges(accounts.filter(F.col("phone").isNotNull())), "id", "low"
    )
    return (
        accounts.select("id")
        .distinct()
        .join(components, "id", "left")
        .select(
            "id",
            F.coalesce("group_id", "id").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(id, group_id, size)`` for each node linked to another; ``group_id`` is its component's minimum id.

    This is the alternating large-star and small-star algorithm (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014). The edge count never grows, and each iteration roughly halves every path.
    """
    edges = links.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges, edge_count = checkpoint_with_metric(edges.distinct(), F.count("*"))
    # A leaf node with a smaller neighbour inherits that neighbour's component, so it can skip the iterations.
    # Such leaves make up small components and the spokes around high-degree nodes.
    inner_nodes = _find_inner_nodes(edges).select(
        F.col("id").alias("high"), F.lit(True).alias("is_inner")
    )
    flagged_edges = checkpoint(
        lookup_join(
            edges, inner_nodes, ["high"], edge_count, spread_by="low", how="left"
        )
    )
    inner_stars = _contract_to_stars(
        flagged_edges.filter("is_inner").select("high", "low")
    )
    stars = inner_stars.unionByName(
        _large_star(
            flagged_edges.filter(F.col("is_inner").isNull()), inner_stars, edge_count
        )
    )

    roots = stars.groupBy("low").agg((F.count("*") + 1).alias("size"))
    members = lookup_join(stars, roots, ["low"], edge_count, spread_by="high").select(
        "high", "low", "size"
    )
    return members.union(roots.select(F.col("low").alias("high"), "low", "size")).toDF(
        "id", "group_id", "size"
    )


def _build_phone_edges(phones: DataFrame) -> DataFrame:
    """Connect accounts that share a phone number with one edge each, in two stages to avoid partition skew."""
    min_id = F.min("id")
    edges = phones.withColumn(
        "low", min_id.over(Window.partitionBy("phone", salt_column("id")))
    )
    is_bucket_min = F.col("id") == F.col("low")
    return edges.filter(~is_bucket_min).union(
        edges.filter(is_bucket_min).withColumn(
            "low", min_id.over(Window.partitionBy("phone"))
        )
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Iterate until every edge connects a node directly to the minimum id of its component."""
    while True:
        edges, edge_count = checkpoint_with_metric(edges, F.count("*"))
        if _find_inner_nodes(edges).isEmpty():
            return edges
        edges = _small_star(
            _large_star(edges, edges, edge_count), edge_count
        ).distinct()


def _find_inner_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes of degree two or more that have a smaller neighbour."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "id")
    )
    is_inner = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .select("id")
    )


def _large_star(edges: DataFrame, graph: DataFrame, edge_count: int) -> DataFrame:
    """Replace each edge's low endpoint with its minimum neighbour in ``graph``, if that neighbour is smaller."""
    min_neighbours = _min_neighbours(graph).withColumnRenamed("high", "low")
    joined = lookup_join(
        edges, min_neighbours, ["low"], edge_count, spread_by="high", how="left"
    )
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges, _min_neighbours(edges), ["high"], edge_count, spread_by="low"
    )
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("smallest").alias("low"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))
