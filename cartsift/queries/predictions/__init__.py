"""Model-based queries: predictions, segmentation, recommendations and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartsift.models import anomalies, baskets, demand, income, segments
from cartsift.operators.catalog import current_products
from cartsift.plans import recommending
from cartsift.sources.dataset import Dataset
from cartsift.sources.scratch import new_scratch_path

# Order models are trained on data before this date and evaluated on data from this date onward.
_HOLDOUT_START_DATE = date(2024, 1, 1)


def impute_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid incomes in the next export with a model trained on the previous export."""
    dataset = Dataset(spark, data_dir)
    imputed = income.impute_incomes(dataset.users_to_parse(), dataset.delivery())
    return imputed.select(
        "id", "age", "gender", "income", "predicted_income", "filled_income"
    )


def predict_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on pre-2024 orders and return the refund probability and actual outcome for each later order."""
    dataset = Dataset(spark, data_dir)
    return baskets.score_refunds(
        dataset.orders(), dataset.labels(), _HOLDOUT_START_DATE
    )


def predict_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on pre-2024 baskets and predict a payment method for each later order."""
    dataset = Dataset(spark, data_dir)
    return baskets.suggest_payments(
        dataset.orders(), dataset.labels(), _HOLDOUT_START_DATE
    )


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cleaned accounts into five segments by age, income and login activity."""
    return segments.segment_accounts(Dataset(spark, data_dir).users_to_parse())


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products each account has not purchased. The job reports the hit rate on the next export."""
    dataset = Dataset(spark, data_dir)
    target = new_scratch_path(spark, "recommendations")
    products = current_products(dataset.releases())
    return recommending.recommend(
        spark,
        dataset.path("user_records"),
        products,
        target,
        dataset.path("user_delivery"),
    ).table


def forecast_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual item counts per major category for each quarter of 2024."""
    dataset = Dataset(spark, data_dir)
    return demand.forecast_demand(
        dataset.orders(), dataset.labels(), _HOLDOUT_START_DATE.year
    )


def score_user_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the user rows that pass all six validation rules by multivariate anomaly score."""
    return anomalies.score_anomalies(Dataset(spark, data_dir).users_to_parse())
