"""Tests for quantiles, profiling, correlations and regression, checked against NumPy and pandas."""

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from millrace.operators.collinearity import compute_correlations, select_features_by_vif
from millrace.operators.distributions import histogram, kernel_density
from millrace.operators.missing import impute_medians
from millrace.operators.outliers import count_outliers, iqr_bounds, sigma_bounds
from millrace.operators.profiling import profile
from millrace.operators.quantiles import exact_quantiles, exact_summary
from millrace.operators.regression import fit_linear
from millrace.plans import payments, staff
from millrace.plans.expected import load_expected_sql
from millrace.plans.payments.exploration import FEATURES
from tests.support import assert_rows_equal, column, run_sql


@pytest.fixture(scope="module")
def all_payments(rough_tables) -> pd.DataFrame:
    return run_sql(rough_tables, load_expected_sql()["payment_features"]).to_pandas()


def brute_force_vif(pdf: pd.DataFrame, threshold: float = 10) -> list[tuple]:
    """Eliminate features by VIF, refitting every regression on the raw rows after each removal."""
    remaining, dropped = list(pdf.columns), []
    while True:
        vifs = {}
        for name in remaining:
            target = pdf[name].to_numpy()
            predictors = pdf[remaining].drop(columns=name).to_numpy()
            residual = target - predictors @ np.linalg.lstsq(predictors, target)[0]
            vifs[name] = float(target @ target / (residual @ residual))
        max_vif_feature = max(vifs, key=vifs.get)
        if vifs[max_vif_feature] <= threshold:
            return dropped + [(name, None, vif) for name, vif in vifs.items()]
        dropped.append((max_vif_feature, len(dropped) + 1, vifs[max_vif_feature]))
        remaining.remove(max_vif_feature)


@pytest.mark.parametrize("splits", [16, 100_000])
def test_quantiles_are_exact_across_distributions(frame, splits):
    rng = np.random.default_rng(3)
    groups = {
        "wide": rng.normal(size=500) * 10.0 ** rng.integers(-300, 300, 500),
        "narrow": 1.7e9 + rng.random(1001),
        "hot value": np.r_[np.zeros(700), rng.normal(size=300) * 1e-9],
        "single": np.array([-4.0]),
        None: np.array([1.0, 2.0, 4.0, 9.0]),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    rows += [("wide", None), ("single", math.nan), ("no values", None)]
    quantiles = {"least": 0.0, "p10": 0.1, "median": 0.5, "p99": 0.99, "most": 1.0}
    actual_df = exact_quantiles(
        frame("g string, x double", *rows), "x", ["g"], quantiles, splits=splits
    )
    probabilities = list(quantiles.values())
    assert_rows_equal(
        actual_df,
        [(name, *np.quantile(x, probabilities).tolist()) for name, x in groups.items()],
    )


def test_moments_merged_across_ranges_match_numpy(frame):
    rng = np.random.default_rng(5)
    groups = {
        "wide": rng.normal(size=500) * 10.0 ** rng.integers(-9, 9, 500),
        "far from zero": 1e5 + rng.random(1001),
        None: np.array([0.0, 0.0, -4.0, 9.0]),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    rows += [("single", 3.0), ("single", math.nan), ("no values", None)]
    expected = [("single", 1, 3.0, None, 3.0, 3.0, 3.0, 3.0, 3.0)]
    for name, x in groups.items():
        stats = [x.mean(), x.std(ddof=1), *np.quantile(x, [0, 1, 0.25, 0.5, 0.75])]
        expected.append((name, len(x), *map(float, stats)))
    assert_rows_equal(
        exact_summary(frame("g string, x double", *rows), "x", ["g"]), expected
    )


def test_quantiles_include_infinite_values(frame):
    df = frame(
        "x double", *((x,) for x in (-math.inf, -math.inf, 1.0, math.inf, math.inf))
    )
    assert_rows_equal(exact_quantiles(df, "x", []), [(-math.inf, 1.0, math.inf)])


def test_imputed_medians_are_observed_values(frame):
    df = frame("x int, nothing int", *((value, None) for value in (1, 2, 4, 9, None)))
    imputed_df = impute_medians(df, ["x", "nothing"]).select(
        "x_imputed", "nothing_imputed"
    )
    assert_rows_equal(imputed_df, [(value, None) for value in (1, 2, 4, 9, 2)])


def test_outlier_bounds_are_null_with_too_few_values(frame):
    df = frame("one double, none double", (5.0, None))
    assert_rows_equal(
        count_outliers(df, sigma_bounds(df, df.columns)),
        [("one", 5.0, None, None, None, 0), ("none", None, None, None, None, 0)],
    )
    assert_rows_equal(
        count_outliers(df, iqr_bounds(df, df.columns)),
        [("one", 5.0, 5.0, 0.0, 5.0, 5.0, 0), ("none", *[None] * 5, 0)],
    )


def test_trimming_can_be_two_sided(frame):
    df = frame("x int", *((value,) for value in (-90, 1, 2, 3, 90)))
    (bounds,) = iqr_bounds(df, ["x"])
    assert column(df.where(bounds.kept()), "x") == [-90, 1, 2, 3]
    assert column(df.where(bounds.kept(two_sided=True)), "x") == [1, 2, 3]


def test_constant_column_fills_one_bin_and_has_no_density(frame):
    df = frame("x double", (2.5,), (2.5,), (None,))
    bins_df = histogram(df, "x", 3, {"all": F.lit(True), "none": F.lit(False)})
    assert_rows_equal(
        bins_df.drop("lower_edge"), [("all", 0, 2), ("all", 1, 0), ("all", 2, 0)]
    )
    assert kernel_density(df, "x").count() == 0


def test_profile_matches_pandas(spark, rough_tables, all_payments):
    pdf = all_payments.drop(columns=["days", "hours", "day_trans"])
    profile_df = payments.payments_profile(spark, rough_tables)
    stats_by_column = {row.column_name: row for row in profile_df.collect()}
    assert set(stats_by_column) == {*pdf.columns, "*"}
    for name, row in stats_by_column.items():
        values = pdf if name == "*" else pdf[name]
        assert row.rows_in_repeats == values.duplicated(keep=False).sum()
        assert row.surplus_rows == values.duplicated().sum()
        if name == "*":
            assert row[1:4] + row[6:] == (
                len(pdf.drop_duplicates()),
                0,
                0.0,
                None,
                None,
            )
            continue
        assert row[1:3] == (values.nunique(), values.isna().sum())
        assert row.null_pct == pytest.approx(100 * values.isna().mean())
        assert len(set(row.sample_values)) == min(5, values.nunique())
        assert pd.Series(row.sample_values).astype(values.dtype).isin(values).all()


def test_profile_of_empty_table_lists_columns(frame):
    assert_rows_equal(
        profile(frame("`a.b` int")),
        [("a.b", 0, 0, None, 0, 0, "int", []), ("*", 0, 0, None, 0, 0, None, None)],
    )


def test_approx_profile_is_within_error_bounds(spark, rough_tables, all_payments):
    for row in payments.payments_approx_profile(spark, rough_tables).collect():
        group = all_payments[
            [txn_type == row.txn_type for txn_type in all_payments.txn_type]
        ]
        assert row.row_count == len(group)
        assert row.senders == pytest.approx(group.nameorig.nunique(), rel=0.02)
        assert row.recipients == pytest.approx(group.namedest.nunique(), rel=0.02)
        amounts = np.sort(group.amount.dropna())
        for probability, estimate in zip((0.25, 0.5, 0.75), row[4:]):
            ranks = np.flatnonzero(amounts == estimate) + 1
            assert (
                np.abs(ranks - probability * len(amounts)).min()
                <= 0.001 * len(amounts) + 1
            )


def test_correlation_uses_pairwise_complete_rows(frame):
    offset = 1e9
    df = frame(
        "a double, b double, c double",
        (offset + 1, -2.0, 0.1),
        (offset + 2, -4.0, 0.1),
        (offset + 4, -8.0, math.nan),
        (None, None, 7.0),
    )
    assert_rows_equal(
        compute_correlations(df, ["a", "b", "c"]),
        [("a", "b", 3, -1.0), ("a", "c", 2, None), ("b", "c", 2, None)],
    )


def test_vif_selection_matches_brute_force(spark, rough_tables, all_payments):
    expected = brute_force_vif(all_payments[FEATURES].dropna())
    assert_rows_equal(payments.payments_vif_selection(spark, rough_tables), expected)


def test_centred_vif_accounts_for_intercept(frame):
    pdf = pd.DataFrame(
        np.random.default_rng(7).normal(50, 1, (40, 3)), columns=["a", "b", "c"]
    )
    df = frame("a double, b double, c double", *pdf.itertuples(index=False))
    vifs = select_features_by_vif(df, df.columns, centred=True)
    assert_rows_equal(vifs, brute_force_vif(pdf - pdf.mean()))


def test_collinear_feature_has_infinite_vif_and_all_zero_feature_is_retained(frame):
    df = frame(
        "a int, twin int, zero int, b int", (1, 3, 0, 0), (2, 6, 0, 0), (0, 0, 0, 5)
    )
    assert_rows_equal(
        select_features_by_vif(df, df.columns),
        [
            ("a", 1, math.inf),
            ("twin", None, 1.0),
            ("zero", None, None),
            ("b", None, 1.0),
        ],
    )


def test_pay_rate_regression_matches_least_squares_on_training_set(spark, rough_tables):
    scored_pdf = staff.pay_rate_regression(spark, rough_tables).toArrow().to_pandas()
    is_train = scored_pdf.split_name == "train"
    rate = scored_pdf.rate.astype(float)
    assert abs(is_train.mean() - 0.75) <= 2 / math.sqrt(len(scored_pdf))
    design_matrix = np.c_[
        np.ones(len(scored_pdf)), scored_pdf.age, scored_pdf.experience
    ]
    predictions = (
        design_matrix @ np.linalg.lstsq(design_matrix[is_train], rate[is_train])[0]
    )
    holdout_errors = (predictions - rate)[~is_train]
    assert np.allclose(scored_pdf.prediction, predictions, rtol=0, atol=1e-6)
    assert np.allclose(scored_pdf.test_mae, holdout_errors.abs().mean())
    assert np.allclose(scored_pdf.test_mse, (holdout_errors**2).mean())


def test_fit_linear_handles_collinear_features_and_empty_input(frame):
    df = frame(
        "a double, b double, y double", *((x, 2.0 * x, 3.0 * x + 1) for x in range(5))
    )
    model = fit_linear(df, ["a", "b"], "y")
    assert column(df, model.predict()) == pytest.approx(column(df, "y"), abs=1e-6)
    assert fit_linear(df.limit(0), ["a", "b"], "y") is None


def test_payment_timestamp_jitter_is_uniform_and_deterministic(
    spark, rough_tables, output
):
    rows = payments.payment_timestamps(spark, rough_tables, output).collect()
    assert_rows_equal(payments.payment_timestamps(spark, rough_tables), rows)
    assert spark.read.csv(f"{output}/stamped_payments", header=True).count() == len(
        rows
    )
    assert {row[4:] for row in rows if row.step is None} == {(None,) * 5}
    rows_with_step = [row for row in rows if row.step is not None]
    for row in rows_with_step:
        day, hour = round(row.step / 24), row.step % 24
        base_time = datetime(2022, 10, 1) + timedelta(days=day, hours=hour)
        assert row[4:8] == (row.step % 7, hour, day, base_time)
    jitter = [
        (row.stamped_at - row.base_time).total_seconds() for row in rows_with_step
    ]
    assert set(jitter) == set(range(361))
    assert np.mean(jitter) == pytest.approx(180, abs=5)
