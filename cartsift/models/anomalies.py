"""Detect anomalous user rows that pass all validation rules.

Each measure is discretized into quantile bins. For every pair of measures, the model compares the observed
count of each bin combination with the count expected under independence. A teenager with a top income is
flagged although both values are common, whereas a value that is merely rare is not.
"""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsift.functions.dates import leading_day
from cartsift.functions.expressions import nested_literal, named_struct
from cartsift.functions.frames import with_expensive_columns
from cartsift.functions.hashing import row_fingerprint
from cartsift.operators.distributions import with_range_id, running_totals
from cartsift.operators.duplicates import COPIES, count_copies
from cartsift.operators.validity import validate_users, filter_valid_rows
from cartsift.sources.scratch import checkpoint

_NUM_BINS = 10
# Bins are fitted on a log-scale histogram with this many buckets per doubling. The range of a double bounds its size.
_STEPS_PER_DOUBLING = 32
_MEASURES = {
    "age": "age",
    "income": "income",
    "avg_price": "purchase_avg_price",
    "login_count": "login_count",
    "tenure": "tenure_days",
}
_MEASURE_PAIRS = list(combinations(_MEASURES, 2))
_OUTPUT_COLUMNS = ("id", "shard", "last_login", *_MEASURES.values())


def score_anomalies(users: DataFrame) -> DataFrame:
    """Rank the distinct valid rows by descending anomaly score.

    Each pair of measures scores ``ln(expected / observed)`` for the row's bin combination, or 0 if that is
    negative or a value is NaN or infinite. ``anomaly_score`` is the sum over all pairs, and ``rarest_pair``
    names the largest term. Duplicates are reported in ``row_count`` but counted once for scoring, so heavy
    duplication cannot mask an anomaly.
    """
    tenure = F.datediff(
        leading_day(F.col("last_login")), leading_day(F.col("registration_date"))
    )
    valid = filter_valid_rows(validate_users(users)).withColumn("tenure_days", tenure)
    deduped = checkpoint(
        count_copies(
            valid.select(
                *_OUTPUT_COLUMNS, F.struct(*row_fingerprint(users.columns)).alias("row")
            )
        )
    )
    bins = F.col("bands")
    cell_ids = [
        (index * _NUM_BINS + bins[first]) * _NUM_BINS + bins[second]
        for index, (first, second) in enumerate(_MEASURE_PAIRS)
    ]
    binned = with_expensive_columns(
        deduped, bands=_fit_quantile_bins(deduped)
    ).withColumn("cells", F.array(*cell_ids))

    cell_scores = nested_literal(_score_cells(binned), "array<double>")
    pair_scores = F.col("surprise")
    score_terms = F.transform(
        "cells", lambda cell_id: F.coalesce(F.get(cell_scores, cell_id), F.lit(0.0))
    )
    rarest_index = F.array_position(pair_scores, F.array_max(pair_scores)).cast("int")
    scored = with_expensive_columns(binned, surprise=score_terms).select(
        *_OUTPUT_COLUMNS,
        "row",
        F.lit(1).alias("ranked"),
        F.col(COPIES).alias("row_count"),
        F.aggregate(pair_scores, F.lit(0.0), lambda acc, x: acc + x).alias(
            "anomaly_score"
        ),
        F.element_at(
            F.lit([",".join(pair) for pair in _MEASURE_PAIRS]), rarest_index
        ).alias("rarest_pair"),
    )
    sort_keys = [F.desc("anomaly_score"), "row"]
    return running_totals(
        with_range_id(scored, *sort_keys), sort_keys, ["ranked"]
    ).select(
        F.col("ranked_so_far").alias("anomaly_rank"),
        "anomaly_score",
        "rarest_pair",
        "row_count",
        *_OUTPUT_COLUMNS,
    )


def _fit_quantile_bins(df: DataFrame) -> Column:
    """Fit quantile bins and return a struct of each measure's bin index, which is null for non-finite values."""
    buckets = {
        name: F.when(
            F.col(source) < math.inf,
            F.floor(_STEPS_PER_DOUBLING * F.log2(F.col(source) + 1.0)),
        )
        for name, source in _MEASURES.items()
    }
    exploded_buckets = F.inline(
        F.array(
            *(
                named_struct(name=F.lit(name), step=bucket)
                for name, bucket in buckets.items()
            )
        )
    )
    histograms = defaultdict(Counter)
    for name, bucket, count in (
        df.select(exploded_buckets).dropna().groupBy("name", "step").count().collect()
    ):
        histograms[name][bucket] = count

    def assign_bin(name: str) -> Column:
        histogram = histograms[name]
        total = histograms[name].total()
        cumulative_count = 0
        bucket_to_bin = []
        for bucket in range(max(histogram, default=-1) + 1):
            bucket_to_bin.append(
                _NUM_BINS * (2 * cumulative_count + histogram[bucket]) // (2 * total)
            )
            cumulative_count += histogram[bucket]
        return F.get(
            nested_literal(bucket_to_bin, "array<int>"), buckets[name].cast("int")
        )

    return named_struct(**{name: assign_bin(name) for name in buckets})


def _score_cells(binned: DataFrame) -> list[float]:
    """Score every contingency table cell. There are :data:`_NUM_BINS` squared per pair, regardless of row count."""
    observed = np.zeros((len(_MEASURE_PAIRS), _NUM_BINS, _NUM_BINS))
    for cell_id, count in (
        binned.select(F.explode("cells").alias("cell"))
        .dropna()
        .groupBy("cell")
        .count()
        .collect()
    ):
        observed.flat[cell_id] = count
    row_totals, column_totals, grand_totals = (
        observed.sum(axis, keepdims=True) for axis in (2, 1, (1, 2))
    )
    expected = row_totals * column_totals / np.maximum(grand_totals, 1)
    return np.log(np.maximum(expected / np.maximum(observed, 1), 1)).ravel().tolist()
