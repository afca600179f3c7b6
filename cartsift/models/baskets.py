"""Predict payment methods and refunds from basket contents.

Both models are logistic regressions that train on orders dated before a cutoff and score
those on or after it. Undated orders are excluded.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsift.functions.expressions import nested_literal
from cartsift.functions.frames import with_expensive_columns
from cartsift.models.features import multi_hot, one_hot, vector, aggregate_examples
from cartsift.operators.associations import QUARTERS
from cartsift.operators.orders import basket, is_high_value, purchase_day
from cartsift.vocabulary import Labels

_FEATURE_COLUMNS = (
    "basket",
    "first_category",
    "size_class",
    "has_high_value",
    "quarter",
)


def score_refunds(
    orders: DataFrame, labels: Labels, cutoff: date, key: str = "order_no"
) -> DataFrame:
    """Return ``(key, refunded, refund_probability)`` for test orders. Without training data, all probabilities are 0.5."""
    is_refunded = labels.refund_of("payment_status").isNotNull()
    train, test = _split_train_test(
        orders.withColumn("refunded", is_refunded), labels, cutoff, key, "refunded"
    )
    features = F.concat(_basket_features(labels), one_hot("payment", labels.payments))
    examples = train.withColumn("label", F.col("refunded").cast("double"))
    scored = _with_margins(
        test, examples, [*_FEATURE_COLUMNS, "payment"], features, "binomial"
    )
    return scored.select(
        key,
        "refunded",
        (1 / (1 + F.exp(-F.col("margins")[0]))).alias("refund_probability"),
    )


def suggest_payments(
    orders: DataFrame, labels: Labels, cutoff: date, key: str = "order_no"
) -> DataFrame:
    """Return ``(key, payment, predicted_payment)`` for test orders. Predictions are always in ``labels.payments``."""
    train, test = _split_train_test(orders, labels, cutoff, key)
    methods = nested_literal(labels.payments, "array<string>")
    examples = train.withColumn(
        "label", F.array_position(methods, F.col("payment")) - 1.0
    ).filter(F.col("label") >= 0)
    scored = _with_margins(
        test, examples, _FEATURE_COLUMNS, _basket_features(labels), "multinomial"
    )
    predicted_index = F.array_position("margins", F.array_max("margins")).cast("int")
    return scored.select(
        key,
        "payment",
        F.element_at(methods, predicted_index).alias("predicted_payment"),
    )


def _split_train_test(
    orders: DataFrame, labels: Labels, cutoff: date, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    order_features = orders.select(
        *extra_columns,
        purchase_day().alias("day"),
        labels.payment_of("payment_method").alias("payment"),
        basket(labels).alias("basket"),
        labels.category_of(F.get("items.major_category", 0)).alias("first_category"),
        F.ceil(F.log2(F.size("items.major_category") + 1)).alias("size_class"),
        F.coalesce(
            F.exists("items.price", lambda price: is_high_value(price)), F.lit(False)
        ).alias("has_high_value"),
    ).withColumn("quarter", F.quarter("day").cast("string"))
    return order_features.filter(F.col("day") < cutoff), order_features.filter(
        F.col("day") >= cutoff
    )


def _basket_features(labels: Labels) -> Column:
    return F.concat(
        multi_hot(F.col("basket"), labels.categories_and_other),
        one_hot("first_category", labels.categories_and_other),
        one_hot("quarter", QUARTERS),
        F.array(
            F.col("size_class").cast("double"), F.col("has_high_value").cast("double")
        ),
    )


def _with_margins(
    df: DataFrame,
    examples: DataFrame,
    feature_columns: Sequence[str],
    features: Column,
    family: str,
) -> DataFrame:
    """Fit on ``examples`` and add ``margins`` to ``df``: the logit of each class, or of class 1 if binomial.

    The coefficients are applied as a column expression, so the fitted model is not shipped to tasks.
    """
    weighted_examples = aggregate_examples(examples, [*feature_columns, "label"])
    if weighted_examples is None:
        return df.withColumn("margins", F.array(F.lit(0.0)))
    regression = LogisticRegression(
        family=family, weightCol="weight", regParam=0.003, maxIter=50, tol=1e-4
    )
    model = regression.fit(weighted_examples.withColumn("features", vector(features)))

    def build_margin(weights: list[float], intercept: float) -> Column:
        terms = (
            f"{weight!r}D * features[{index}]" for index, weight in enumerate(weights)
        )
        return F.expr(" + ".join(terms)) + intercept

    margins = map(
        build_margin,
        model.coefficientMatrix.toArray().tolist(),
        model.interceptVector.toArray().tolist(),
    )
    return with_expensive_columns(
        with_expensive_columns(df, features=features), margins=F.array(*margins)
    )
