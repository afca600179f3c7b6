"""Test models for holdout accuracy, absence of data leakage, and correctness on cases with known results."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartsift import schemas
from cartsift.models import anomalies, baskets, demand, income, segments
from cartsift.models.recommendations import Recommender
from cartsift.operators.catalog import current_products
from cartsift.plans.recommending import recommend
from cartsift.queries import predictions, sales
from cartsift.sources.dataset import Dataset
from cartsift.vocabulary import DEFAULT_LABELS
from tests.support import (
    ALIPAY,
    APPAREL,
    FOOD,
    FULL_REFUND,
    NAN,
    assert_rows_equal,
    make_df,
    item,
    with_order_numbers,
    order,
    user,
)

CUTOFF = date(2024, 1, 1)


def test_income_imputation_beats_median_baseline_without_target_leakage(spark, sample):
    data = Dataset(spark, sample)
    rows = predictions.impute_income(spark, sample).toPandas()
    has_valid_income = rows.income >= 0
    train_incomes = data.users().toPandas().income
    baseline_mae = (
        (rows.income[has_valid_income] - train_incomes[train_incomes >= 0].median())
        .abs()
        .mean()
    )
    assert (rows.income - rows.predicted_income)[
        has_valid_income
    ].abs().mean() <= 0.85 * baseline_mae
    assert (
        len(rows) == data.delivery().count()
        and np.isfinite(rows.predicted_income).all()
    )
    assert rows.filled_income.equals(
        rows.income.where(has_valid_income, rows.predicted_income)
    )

    masked = income.impute_incomes(
        data.users_to_parse(), data.delivery().withColumn("income", F.lit(NAN))
    ).toPandas()
    assert sorted(masked.filled_income) == pytest.approx(sorted(rows.predicted_income))


def test_refund_scores_meet_auc_threshold_and_are_calibrated(spark, sample):
    rows = predictions.predict_refunds(spark, sample).toPandas()
    refund_count = rows.refunded.sum()
    ranks = rows.refund_probability.rank()
    auc = (ranks[rows.refunded].mean() - (refund_count + 1) / 2) / (
        len(rows) - refund_count
    )
    assert auc >= 0.67 and rows.refund_probability.between(0, 1).all()
    assert rows.refund_probability.mean() == pytest.approx(
        rows.refunded.mean(), abs=0.05
    )


def test_payment_predictions_beat_majority_class_baseline(spark, sample):
    rows = predictions.predict_payment_method(spark, sample).toPandas()
    assert set(rows.predicted_payment) <= set(DEFAULT_LABELS.payments)
    labeled_rows = rows[rows.payment != "Other"]
    baseline_accuracy = labeled_rows.payment.value_counts(normalize=True).max()
    assert (
        labeled_rows.payment == labeled_rows.predicted_payment
    ).mean() >= baseline_accuracy + 0.05


def test_basket_models_train_only_on_orders_before_cutoff(spark):
    refund = {"payment_status": FULL_REFUND, "payment_method": ALIPAY}
    train = [
        order(item(APPAREL), purchase_date="2023-12-31", **refund),
        order(item(FOOD), purchase_date="2023-12-31"),
    ]
    holdout = [
        order(item(APPAREL), purchase_date="2024-1-1"),
        order(item(FOOD), purchase_date="2024-1-1", **refund),
    ]
    incomplete = [
        order(payment_method=None),
        order(None),
        order(item(), purchase_date=None),
    ]
    orders = make_df(
        spark,
        with_order_numbers(holdout * 40 + incomplete + train * 10),
        schemas.STORED_ORDER_SCHEMA,
    )

    scores = dict(
        baskets.score_refunds(orders, DEFAULT_LABELS, CUTOFF).drop("refunded").collect()
    )
    assert sorted(scores) == list(range(1, 83)) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] > 0.5 > scores[2]
    suggestions = baskets.suggest_payments(orders, DEFAULT_LABELS, CUTOFF)
    assert_rows_equal(
        suggestions.where("order_no <= 2"),
        [(1, "Cash", "Alipay"), (2, "Alipay", "Cash")],
    )


@pytest.mark.parametrize("method", DEFAULT_LABELS.payments[:2])
def test_basket_models_handle_single_class_training_data(spark, method):
    code = next(
        code for code, label in DEFAULT_LABELS.payment.items() if label == method
    )
    rows = with_order_numbers(
        [
            order(item(), purchase_date="2023-1-1", payment_method=code),
            order(item(APPAREL)),
        ]
    )
    orders = make_df(spark, rows, schemas.STORED_ORDER_SCHEMA)
    assert_rows_equal(
        baskets.score_refunds(orders, DEFAULT_LABELS, CUTOFF), [(2, False, 0.0)]
    )
    assert_rows_equal(
        baskets.suggest_payments(orders, DEFAULT_LABELS, CUTOFF), [(2, "Cash", method)]
    )


def test_segments_have_low_within_cluster_variance(spark, sample):
    rows = predictions.segment_users(spark, sample).toPandas()
    points = rows[list(segments.FEATURES)]
    points = ((points - points.mean()) / points.std(ddof=0)).to_numpy()
    assert sorted(set(rows.segment)) == [0, 1, 2, 3, 4] and rows.id.is_unique
    centroids = np.array(
        [points[rows.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == rows.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), rows.segment].sum()
        <= 0.35 * (points**2).sum()
    )


def test_segmentation_handles_infinite_income(spark):
    rows = [user(id=i, age=20 + i, income=1_000.0 * i) for i in range(20)]
    segmented = segments.segment_accounts(
        make_df(spark, [*rows, user(id=20, age=39, income=float("inf"))])
    )
    segment_by_id = dict(segmented.select("id", "segment").collect())
    assert len(segment_by_id) == 21 and segment_by_id[20] == segment_by_id[19]


def test_income_imputation_uses_every_gender_value(spark):
    incomes = {
        gender: 1_000.0 * 2**i for i, gender in enumerate([*"abcdefg", "", None])
    }
    history = make_df(
        spark,
        [user(gender=gender, income=value) for gender, value in incomes.items()] * 30,
    )
    imputed = income.impute_incomes(
        history,
        make_df(spark, [user(gender=g, income=None) for g in [*incomes, "unseen"]]),
    )
    assert dict(imputed.select("gender", "filled_income").collect()) == pytest.approx(
        incomes | {"unseen": 16_000.0}
    )


def test_account_features_are_means_over_distinct_clean_rows(spark):
    rows = [
        *[user(age=20, income=0.0)] * 5,
        user(age=40, income=0.0),
        user(age=121),
        user(id=2, gender=None),
    ]
    assert_rows_equal(
        segments.account_features(make_df(spark, rows)),
        [(1, 30.0, 0.0, float(np.log(4)))],
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    history = sales.quarterly_category_growth(spark, sample).collect()
    counts = {
        (row.purchase_year, row.purchase_quarter, row.category): row.n
        for row in history
    }
    rows = predictions.forecast_category_demand(spark, sample).collect()
    assert all(
        actual == counts.get((2024, quarter, category), 0)
        for quarter, category, actual, _ in rows
    )
    naive_error = sum(
        abs(actual - counts.get((2023, quarter, category), 0))
        for quarter, category, actual, _ in rows
    )
    assert sum(abs(row.actual_n - row.forecast_n) for row in rows) <= naive_error


def test_forecast_extrapolates_seasonality_and_trend_despite_outlier_dates(spark):
    quarters = [
        (year, quarter) for year in (2021, 2022, 2023) for quarter in (1, 2, 3, 4)
    ]
    counts = {
        f"{year}-{3 * quarter}-1": 100 * quarter * 2 ** (year - 2021)
        for year, quarter in quarters
    }
    counts |= {"1970-1-1": 1, "2024-1-1": 7, "2025-1-1": 9, "soon": 50}
    orders = make_df(
        spark,
        [order(*[item()] * n, purchase_date=day) for day, n in counts.items()],
        schemas.ORDER_SCHEMA,
    )
    rows = sorted(demand.forecast_demand(orders, DEFAULT_LABELS, 2024).collect())
    assert [row.actual_n for row in rows] == [7, 0, 0, 0]
    assert [row.forecast_n for row in rows] == pytest.approx(
        [800, 1600, 2400, 3200], rel=0.01
    )


@pytest.mark.parametrize("strays", [{}, {"1970-1-1": 1, "2020-2-2": 1, "2020-11-2": 2}])
@pytest.mark.parametrize("growth", [1.1, 0.7])
def test_forecast_preserves_low_demand_quarters(spark, growth, strays):
    def item_count(year, quarter):
        return round([80, 80, 0, 6_000][quarter - 1] * growth ** (year - 2021))

    counts = {
        f"{year}-{3 * q}-1": item_count(year, q)
        for year in range(2021, 2025)
        for q in (1, 2, 3, 4)
    } | strays
    orders = make_df(
        spark,
        [order(*[item()] * n, purchase_date=day) for day, n in counts.items()],
        schemas.ORDER_SCHEMA,
    )
    rows = sorted(demand.forecast_demand(orders, DEFAULT_LABELS, 2024).collect())
    assert [row.forecast_n for row in rows] == pytest.approx(
        [item_count(2024, q) for q in (1, 2, 3, 4)], rel=0.03
    )
    naive_error = sum(
        abs(item_count(2024, q) - item_count(2023, q)) for q in (1, 2, 3, 4)
    )
    assert sum(abs(row.actual_n - row.forecast_n) for row in rows) <= naive_error / 4


def test_recommendations_beat_popularity_baseline_on_next_export(
    spark, sample, tmp_path
):
    data = Dataset(spark, sample)
    products = current_products(data.releases())
    recommendations, report = recommend(
        spark,
        data.path("user_records"),
        products,
        str(tmp_path),
        data.path("user_delivery"),
    )
    assert (
        report["test_accounts"] > 100
        and report["hit_rate"] > report["baseline_hit_rate"] > 0
    )
    assert (
        recommendations.groupBy("id")
        .agg(F.count_distinct("product_id").alias("n"))
        .where("n != 10")
        .isEmpty()
    )


def test_recommendations_match_brute_force_scoring(spark, either_scale):
    rng = random.Random(5)
    categories = {
        product_id: rng.choice(["a", "b", "c", None]) for product_id in range(60)
    }
    purchases = {
        account: {int(rng.triangular(0, 50, 0)) for _ in range(rng.randint(1, 12))}
        for account in range(40)
    }
    purchases[40] = set(range(3, 58))
    holdout = [(account, rng.randrange(20)) for account in range(0, 46, 2)]
    buyer_counts = Counter(
        product_id for purchased in purchases.values() for product_id in purchased
    )
    category_counts = Counter(
        categories[product_id] for product_id in buyer_counts.elements()
    )

    def score(purchased, product_id):
        affinity = (
            sum(categories[other] == categories[product_id] for other in purchased)
            / category_counts[categories[product_id]]
        )
        return (
            buyer_counts[product_id]
            * (affinity + 10 / buyer_counts.total())
            / (len(purchased) + 10)
        )

    def get_top_products(purchased, score_fn):
        return sorted(
            categories.keys() - purchased,
            key=lambda product_id: (-score_fn(purchased, product_id), product_id),
        )[:10]

    pairs = make_df(
        spark,
        [(account, i) for account, purchased in purchases.items() for i in purchased],
        "id long, product_id long",
    )
    model = Recommender(
        pairs, make_df(spark, categories.items(), "id long, category string")
    )
    expected = [
        (account, rank, product_id, score(purchased, product_id))
        for account, purchased in purchases.items()
        for rank, product_id in enumerate(get_top_products(purchased, score), 1)
    ]
    assert_rows_equal(model.recommend(), expected)

    eval_cases = [
        (purchases[account], i)
        for account, i in holdout
        if account in purchases and i not in purchases[account]
    ]
    rates = [
        np.mean(
            [i in get_top_products(purchased, score_fn) for purchased, i in eval_cases]
        )
        for score_fn in (score, lambda _, i: buyer_counts[i])
    ]
    assert_rows_equal(
        model.hit_rates(model.recommend(), make_df(spark, holdout, pairs.schema)),
        [(len(eval_cases), *rates)],
    )


def test_rare_combination_of_common_values_ranks_first_despite_duplicates(
    spark, either_scale
):
    younger = {"age": 18, "income": 9_000.0}
    older = {"age": 50, "income": 200_000.0}
    rows = [user(id=i, **(younger if i % 2 else older)) for i in range(200)]
    rows += [user(id=500, age=18, income=200_000.0)] * 300 + [user(id=501, age=999)]
    ranked = sorted(anomalies.score_anomalies(make_df(spark, rows)).collect())
    assert (ranked[0].id, ranked[0].rarest_pair, ranked[0].row_count) == (
        500,
        "age,income",
        300,
    )
    assert [row.anomaly_rank for row in ranked] == list(range(1, 202))
    assert [row.anomaly_score for row in ranked] == sorted(
        (row.anomaly_score for row in ranked), reverse=True
    )


def test_injected_anomalies_outrank_missing_incomes(spark, sample):
    users = Dataset(spark, sample).users()
    low, high = users.where("income > 0").approxQuantile("income", [0.05, 0.85], 0)
    injected = [user(id=-1, age=18, income=high), user(id=-2, age=48, income=low)]
    ranked = (
        anomalies.score_anomalies(users.union(make_df(spark, injected)))
        .toPandas()
        .set_index("anomaly_rank")
        .sort_index()
    )
    missing = ranked.income.isna()
    assert ranked[ranked.id.isin([-1, -2])].anomaly_score.min() > ranked[
        missing
    ].anomaly_score.quantile(0.9)
    assert missing.any() and not missing[:100].any()
