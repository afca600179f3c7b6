"""Impute missing incomes from age, gender, spending and login activity."""

from collections.abc import Callable

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsift.models.features import vector, aggregate_examples
from cartsift.operators.joins import lookup_join
from cartsift.operators.validity import MAX_AGE, MIN_AGE, with_json_measures
from cartsift.sources.scratch import checkpoint_with_metric

_FEATURE_COLUMNS = ("_age", "gender", "_price_class", "_login_class")
_UNKNOWN_BUCKET = -1
# Row count at which a gender's own mean and the global mean have equal weight.
_SMOOTHING_ROWS = 20


def impute_incomes(
    history: DataFrame, batch: DataFrame, max_depth: int = 7
) -> DataFrame:
    """Add ``predicted_income`` to a batch, and ``filled_income``, which falls back to it where income is invalid.

    An income is valid if it is a non-negative number. A regression tree is trained on ``history``
    only. It fits log income, so that a few incomes with a misplaced decimal point do not inflate
    the predictions. Without valid training data the prediction is 0.
    """
    income = F.col("income")
    is_valid = (income >= 0) & ~F.isnan(income)
    examples = _with_features(history.filter(is_valid & (income < float("inf"))))
    weighted_examples = aggregate_examples(
        examples, _FEATURE_COLUMNS, F.avg(F.log1p(income)).alias("label")
    )
    if weighted_examples is None:
        scored = batch.withColumn("prediction", F.lit(0.0))
    else:
        encode_gender = _fit_gender_encoder(weighted_examples)
        features = vector(
            F.array("_age", "_price_class", "_login_class", "_gender_level")
        )
        tree = DecisionTreeRegressor(
            weightCol="weight",
            maxDepth=max_depth,
            maxBins=64,
            minWeightFractionPerNode=0.003,
            seed=0,
        )
        model = tree.fit(
            encode_gender(weighted_examples).withColumn("features", features)
        )
        scored = model.transform(
            encode_gender(_with_features(batch)).withColumn("features", features)
        )

    predicted = F.greatest(F.expm1("prediction"), F.lit(0.0))
    filled = F.when(is_valid, income).otherwise(predicted)
    return scored.select(
        *batch.columns,
        predicted.alias("predicted_income"),
        filled.alias("filled_income")
    )


def _fit_gender_encoder(
    weighted_examples: DataFrame,
) -> Callable[[DataFrame], DataFrame]:
    """Fit a target encoder that adds a gender's smoothed mean log income minus the global mean, or 0 if unseen."""
    weight, label = F.col("weight"), F.col("label")
    # JSON-encode the join key so that null is treated as its own category.
    join_key = F.to_json(F.array("gender")).alias("_gender")
    global_mean = weighted_examples.agg(F.sum(weight * label) / F.sum(weight)).first()[
        0
    ]
    # Round so that floating-point summation order cannot move a gender across a split threshold.
    encoding = F.round(
        F.sum(weight * (label - global_mean)) / (F.sum(weight) + _SMOOTHING_ROWS), 9
    )
    encodings, row_count = checkpoint_with_metric(
        weighted_examples.groupBy(join_key).agg(encoding.alias("_gender_level")),
        F.count("*"),
    )

    def encode(df: DataFrame) -> DataFrame:
        keyed = df.select("*", join_key, F.xxhash64(*_FEATURE_COLUMNS).alias("_cell"))
        return lookup_join(
            keyed, encodings, ["_gender"], row_count, "_cell", "left"
        ).fillna(0.0, "_gender_level")

    return encode


def _with_features(users: DataFrame) -> DataFrame:
    """Add bucketed features. Missing and invalid values get their own bucket, which a tree can split on."""
    age = F.col("age")
    return with_json_measures(users).withColumns(
        {
            "_age": F.when(age.between(MIN_AGE, MAX_AGE), age).otherwise(
                _UNKNOWN_BUCKET
            ),
            "_price_class": _log_bucket(F.col("purchase_avg_price"), per_doubling=1),
            "_login_class": _log_bucket(F.col("login_count"), per_doubling=4),
        }
    )


def _log_bucket(value: Column, per_doubling: int) -> Column:
    return F.when(
        value.between(0, 1e300), F.floor(per_doubling * F.log2(value + 1.0))
    ).otherwise(_UNKNOWN_BUCKET)
