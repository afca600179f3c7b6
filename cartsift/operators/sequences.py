"""Sequential pattern mining over the categories that accounts purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsift.functions.expressions import nested_literal
from cartsift.functions.frames import repartition_for_explode
from cartsift.operators.orders import purchase_day
from cartsift.sources.scratch import checkpoint_with_metric
from cartsift.vocabulary import Labels, map_codes

_DAY_SEPARATOR = " "


def frequent_sequences(
    orders: DataFrame, labels: Labels, min_support: float = 0.02, max_length: int = 4
) -> DataFrame:
    """Find sequences of two to ``max_length`` categories, bought on increasing dates, that meet ``min_support``.

    Gaps are allowed and a category may recur. Support is a fraction of the accounts with a dated order.

    An account supports a sequence if and only if greedily matching each category's earliest occurrence succeeds.
    Each sequence is therefore generated once per account by searching the remaining suffix of its history,
    with no self-join of orders. Accounts with identical histories are grouped together. The work per
    history is bounded by the number of categories to the power of ``max_length``.
    """
    label_to_letter = {
        label: chr(ord("A") + index)
        for index, label in enumerate(labels.categories_and_other)
    }
    sequences = repartition_for_explode(
        _encode_purchase_histories(orders, labels, label_to_letter)
    ).withColumn("letters", F.lit(""))
    for _ in range(max_length):
        sequences = _extend_sequences(sequences, list(label_to_letter.values()))

    # Every account supports the empty sequence, so the maximum count is the total number of accounts.
    counts = sequences.groupBy("letters").agg(F.sum("accounts").alias("account_count"))
    counts, total_accounts = checkpoint_with_metric(counts, F.max("account_count"))
    letter_to_label = {letter: label for label, letter in label_to_letter.items()}
    pattern = F.transform(
        F.regexp_extract_all("letters", F.lit("(?s)(.)")),
        lambda letter: map_codes(letter, letter_to_label),
    )
    return counts.select(
        F.array_join(pattern, ">").alias("pattern"),
        F.length("letters").alias("pattern_length"),
        "account_count",
        (F.col("account_count") / (total_accounts or 1)).alias("support"),
    ).filter((F.col("pattern_length") >= 2) & (F.col("support") >= min_support))


def _encode_purchase_histories(
    orders: DataFrame, labels: Labels, label_to_letter: dict[str, str]
) -> DataFrame:
    """Encode each distinct history as a string like ``"AC B AB "``, with a letter per category and a token per day.

    Orders are aggregated by day first, so history length is bounded by the number of days, not of orders.
    """
    items = orders.select(
        "id",
        purchase_day().alias("day"),
        F.explode_outer("items.major_category").alias("code"),
    )
    daily_baskets = (
        items.dropna(subset=["id", "day"])
        .groupBy("id", "day")
        .agg(
            F.sort_array(
                F.collect_set(map_codes(labels.category_of("code"), label_to_letter))
            ).alias("bought")
        )
    )
    day_token = F.concat(F.array_join("bought", ""), F.lit(_DAY_SEPARATOR)).alias(
        "word"
    )
    history = F.array_join(
        F.sort_array(F.collect_list(F.struct("day", day_token)))["word"], ""
    )
    return (
        daily_baskets.groupBy("id")
        .agg(history.alias("rest"))
        .groupBy("rest")
        .agg(F.count("*").alias("accounts"))
    )


def _extend_sequences(sequences: DataFrame, letters: list[str]) -> DataFrame:
    """Extend each sequence by every letter in its history suffix, ``rest``. An empty string terminates a sequence."""
    letter = F.col("letter")
    suffix = F.col("rest")
    match_position = F.col("found")
    next_suffix = F.substr(
        suffix, F.position(F.lit(_DAY_SEPARATOR), suffix, match_position) + 1
    )
    candidates = F.when(suffix == "", F.array(F.lit(""))).otherwise(
        nested_literal(["", *letters], "array<string>")
    )
    return (
        sequences.withColumn("letter", F.explode(candidates))
        .withColumn("found", F.position(letter, suffix))
        .filter(match_position > 0)
        .select(
            F.concat("letters", letter).alias("letters"),
            F.when(letter == "", "").otherwise(next_suffix).alias("rest"),
            "accounts",
        )
    )
