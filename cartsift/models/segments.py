"""Segment customers by age, income and login activity."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsift.functions.expressions import named_struct
from cartsift.functions.frames import run_concurrently
from cartsift.functions.hashing import row_fingerprint
from cartsift.models.features import vector, aggregate_examples
from cartsift.operators.cleaning import filter_clean_rows
from cartsift.sources.scratch import checkpoint_with_metric

FEATURES = ("mean_age", "log_income", "log_logins")
_CELLS_PER_STDDEV = 8


def account_features(users: DataFrame) -> DataFrame:
    """Average age, ``ln(1 + income)`` and ``ln(1 + logins)`` over the distinct clean rows of each ``id``."""
    clean = filter_clean_rows(users).select(
        "id", "age", "income", "login_count", *row_fingerprint(users.columns)
    )
    means = [F.avg("age"), F.avg(F.log1p("income")), F.avg(F.log1p("login_count"))]
    return (
        clean.distinct()
        .groupBy("id")
        .agg(*(mean.alias(name) for mean, name in zip(means, FEATURES)))
    )


def segment_accounts(
    users: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return :func:`account_features` with a ``segment`` from k-means on the standardized features.

    Centroids are fitted on a fine, weighted grid of all accounts, whose size does not depend on the account
    count. That makes it cheap to fit ``num_runs`` models, and the lowest-cost one then assigns every account.
    Infinite means are excluded from the scaling statistics and clipped to the largest finite value.
    """

    def compute_stats(name: str) -> Column:
        finite = F.when(F.col(name) < float("inf"), F.col(name))
        return named_struct(
            mean=F.avg(finite), deviation=F.stddev_pop(finite), largest=F.max(finite)
        )

    def standardize(name: str) -> Column:
        mean, stddev, max_value = (value or 0.0 for value in feature_stats[name])
        return (F.least(name, F.lit(max_value)) - mean) / (stddev or 1.0)

    stats_expr = named_struct(**{name: compute_stats(name) for name in FEATURES})
    accounts, feature_stats = checkpoint_with_metric(
        account_features(users), stats_expr
    )
    scaled_features = F.array(*map(standardize, FEATURES))
    standardized = accounts.withColumn("position", scaled_features)

    binned = standardized.withColumn(
        "cell",
        F.transform("position", lambda value: F.floor(value * _CELLS_PER_STDDEV)),
    )
    cell_centroid = F.array(
        *(F.avg(F.col("position")[axis]) for axis in range(len(FEATURES)))
    )
    weighted_examples = aggregate_examples(
        binned, ["cell"], vector(cell_centroid).alias("features")
    )
    if weighted_examples is None:
        return accounts.withColumn("segment", F.lit(0))

    params = {
        "k": num_segments,
        "weightCol": "weight",
        "predictionCol": "segment",
        "tol": 5e-3,
    }
    fit_tasks = [
        partial(KMeans(seed=seed, **params).fit, weighted_examples)
        for seed in range(num_runs)
    ]
    best_model = min(
        run_concurrently(users.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(
        standardized.withColumn("features", vector(F.col("position")))
    ).select("id", *FEATURES, "segment")
