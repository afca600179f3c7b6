"""Test exact order statistics on range-partitioned values against a sort-based Python reference."""

import random
from bisect import bisect_right
from math import ceil
from statistics import fmean

from cartsift.operators.completeness import impute_missing_values
from cartsift.operators.distributions import measure_drift, iqr_outliers
from tests.support import NAN, assert_rows_equal, make_df, user


def skewed_values(seed, size, centre):
    rng = random.Random(seed)
    return [
        centre if rng.random() < 1 / 3 else centre + rng.gauss(0, 1) ** 3
        for _ in range(size)
    ]


def make_df_with_missing_values(spark, values):
    return make_df(
        spark,
        [(value, None) for value in [*values, None, NAN]],
        "x double, never double",
    )


def test_iqr_outliers_match_python_reference(spark, either_scale):
    values = sorted(skewed_values(1, 1001, 5.0))
    q1, q3 = (values[ceil(len(values) * quantile) - 1] for quantile in (0.25, 0.75))
    low = q1 - 1.5 * (q3 - q1)
    high = q3 + 1.5 * (q3 - q1)
    expected = [
        (
            "x",
            1001,
            q1,
            q3,
            low,
            high,
            sum(value < low for value in values),
            sum(value > high for value in values),
        ),
        ("never", 0, None, None, None, None, 0, 0),
    ]
    assert_rows_equal(
        iqr_outliers(make_df_with_missing_values(spark, values), ["x", "never"]),
        expected,
    )


def test_drift_metrics_match_python_reference(spark, either_scale):
    old = sorted(skewed_values(2, 598, 5.0))
    new = sorted(skewed_values(3, 198, 5.5))
    ks_statistic = max(
        abs(bisect_right(old, x) / len(old) - bisect_right(new, x) / len(new))
        for x in old + new
    )
    expected = [
        ("x", 2 / 600, 2 / 200, fmean(old), fmean(new), ks_statistic),
        ("never", 1.0, 1.0, None, None, None),
    ]
    assert_rows_equal(
        measure_drift(
            make_df_with_missing_values(spark, old),
            make_df_with_missing_values(spark, new),
            [],
            ["x", "never"],
        ),
        expected,
    )


def test_imputation_uses_lower_median_of_valid_values_and_first_sorted_gender_mode(
    spark,
):
    observed = [(10, "M"), (20, "M"), (30, "F"), (40, "F"), (999, "f")]
    rows = [user(age=age, gender=gender, income=-5.0) for age, gender in observed]
    imputed_df = impute_missing_values(
        make_df(spark, [*rows, user(age=None, gender=None, income=NAN)])
    )
    expected = [(age, gender, -5.0, 0) for age, gender in observed] + [
        (20, "F", NAN, 2)
    ]
    assert_rows_equal(
        imputed_df.select("age", "gender", "income", "filled_count"), expected
    )
