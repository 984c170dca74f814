"""Tests that linear models fitted from moments match reference fits on row-level data."""

import numpy as np
import pytest
from ratelane.jobs import results_sql
from ratelane.models import solvers
from ratelane.operators.features import MODEL_FEATURES, UNCODED_FEATURES
from ratelane.operators.moments import Moments, merge_moments
from ratelane.plans import linear_models
from ratelane.plans.shared_sql import LOADS, with_features
from tests.support import reference_regression_metrics, load, run_sql, write_table


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def fit_scaler(x):
    is_constant = np.ptp(x, axis=0) == 0
    return lambda rows: np.where(
        is_constant,
        0,
        (rows - x.mean(axis=0)) / np.where(is_constant, 1, x.std(axis=0)),
    )


def training_rows(folder):
    train = run_sql(
        folder,
        f"FROM ({results_sql.TRAINING_MATRIX}) WHERE side = 'train' ORDER BY date, load_id",
    )
    x = train.to_pandas()[MODEL_FEATURES].to_numpy()
    return fit_scaler(x)(x), train["target"].to_numpy()


def ridge_on_rows(x, y, alpha):
    augmented = np.vstack([x - x.mean(axis=0), np.sqrt(alpha) * np.eye(x.shape[1])])
    return np.linalg.lstsq(augmented, np.append(y - y.mean(), np.zeros(x.shape[1])))[0]


def net_on_rows(x, y, alpha, l1_ratio=1.0):
    """Fit an elastic net with ADMM, as a reference independent of the library's solver."""
    x = x - x.mean(axis=0)
    y = y - y.mean()
    rho = 10 * alpha
    inverse = np.linalg.inv(
        x.T @ x / len(y) + (alpha * (1 - l1_ratio) + rho) * np.eye(x.shape[1])
    )
    xy_cov, weights, dual = x.T @ y / len(y), 0, 0
    for _ in range(3000):
        unthresholded = inverse @ (xy_cov + rho * (weights - dual)) + dual
        weights = np.sign(unthresholded) * np.maximum(
            np.abs(unthresholded) - alpha * l1_ratio / rho, 0
        )
        dual = unthresholded - weights
    return weights


def fold_scores(x, y, solver, *penalty_args):
    scores = []
    for fold in np.array_split(np.arange(len(y)), 5):
        train_x = np.delete(x, fold, axis=0)
        train_y = np.delete(y, fold)
        errors = (
            y[fold]
            - train_y.mean()
            - (x[fold] - train_x.mean(axis=0)) @ solver(train_x, train_y, *penalty_args)
        )
        scores.append(
            (
                len(fold),
                np.sqrt(np.mean(errors**2)),
                1 - np.mean(errors**2) / y[fold].var(),
            )
        )
    return np.array(scores)


def test_merge_moments_is_numerically_stable():
    rows = np.random.default_rng(0).normal([1e9, 0, 0], [1, 1, 0], (100, 3)) + 0.1
    merged = Moments.unpack(
        merge_moments(Moments.of(part) for part in np.split(rows, [1, 30])).pack()
    )
    np.testing.assert_allclose(
        merged.scatter[:2, :2], np.cov(rows[:, :2].T) * 99, rtol=1e-5
    )
    assert (merged.n, merged.mean[2], merged.scatter[2, 2], merged.scale[2]) == (
        100,
        0.1,
        0,
        1,
    )


@pytest.mark.parametrize("seed", range(20))
def test_lasso_satisfies_kkt_conditions_with_collinear_features(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(rng.integers(3, 40), 8))
    x = np.column_stack([x, x[:, 0] - x[:, 1], x[:, 2]])
    y = x @ rng.normal(size=10) + rng.normal(size=len(x))
    l1 = 10 ** rng.uniform(-3, 2)
    weights = solvers.elastic_net(x.T @ x, x.T @ y, l1, 0)
    neg_gradient = x.T @ (y - x @ weights)
    assert np.abs(neg_gradient).max() <= l1 + 1e-6
    np.testing.assert_allclose(
        neg_gradient[weights != 0], l1 * np.sign(weights[weights != 0]), atol=1e-6
    )


def test_ridge_coefficients(spark, folder):
    x, y = training_rows(folder)
    expected = {
        **dict(zip(MODEL_FEATURES, ridge_on_rows(x, y, 10))),
        "intercept": y.mean(),
    }
    assert dict(
        linear_models.ridge_coefficients(spark, folder).collect()
    ) == pytest.approx(expected, abs=1e-9)


def test_ridge_fold_scores(spark, folder):
    x, y = training_rows(folder)
    actual = (
        linear_models.ridge_fold_scores(spark, folder)
        .toPandas()
        .sort_values(["alpha", "fold"])
    )
    assert len(actual) == 35
    for alpha, rows in actual.groupby("alpha"):
        expected = fold_scores(x, y, ridge_on_rows, alpha)
        np.testing.assert_allclose(rows[["n", "rmse", "r2"]], expected, rtol=1e-7)
        expected_summary = [
            expected[:, 1].mean(),
            expected[:, 2].mean(),
            expected[:, 2].std(),
        ]
        np.testing.assert_allclose(
            rows[["mean_rmse", "r2_mean", "r2_std"]], [expected_summary] * 5, rtol=1e-7
        )
    assert actual.is_best.equals(actual.mean_rmse == actual.mean_rmse.min())


def test_lasso_path(spark, folder):
    x, y = training_rows(folder)
    actual = linear_models.lasso_path(spark, folder).toPandas().set_index("feature")
    assert len(actual) == 144
    for alpha, rows in actual.groupby("alpha"):
        objective, reference_objective = (
            np.mean((y - y.mean() - x @ weights) ** 2) / 2
            + alpha * np.abs(weights).sum()
            for weights in (
                rows.coefficient[MODEL_FEATURES].to_numpy(),
                net_on_rows(x, y, alpha),
            )
        )
        assert objective <= reference_objective + 1e-12
        np.testing.assert_allclose(
            rows[["objective", "intercept"]], [[objective, y.mean()]] * 24
        )
    assert not actual[actual.alpha == 10].coefficient.any()


def test_elastic_net_search(spark, folder):
    x, y = training_rows(folder)
    rows = (
        linear_models.elastic_net_search(spark, folder)
        .orderBy("mean_rmse", "alpha", "l1_ratio")
        .collect()
    )
    assert [row.place for row in rows] == list(range(1, 26))
    for row in rows:
        fold_rmses = fold_scores(x, y, net_on_rows, row.alpha, row.l1_ratio)[:, 1]
        assert (row.mean_rmse, row.worst_rmse) == pytest.approx(
            (fold_rmses.mean(), fold_rmses.max())
        )


def complete_rows(folder):
    rows = run_sql(
        folder, f"FROM {with_features(LOADS)} WHERE posted_rate > -1"
    ).to_pandas()
    rows = rows.dropna(subset=UNCODED_FEATURES)
    return (
        rows[UNCODED_FEATURES].to_numpy(),
        rows.posted_rate.to_numpy(),
        rows.date.astype(str).str[:7].to_numpy(),
    )


def test_monthly_backtest(spark, folder):
    x, rates, months = complete_rows(folder)
    actual = sorted(linear_models.monthly_backtest(spark, folder).collect())
    assert [row.test_month for row in actual] == sorted(set(months))[1:]
    for month, *metrics in actual:
        train, test = months < month, months == month
        scaled = fit_scaler(x[train])(x)
        y = np.log1p(rates[train])
        predictions = y.mean() + scaled[test] @ ridge_on_rows(scaled[train], y, 10)
        assert metrics == pytest.approx(
            [
                train.sum(),
                test.sum(),
                *reference_regression_metrics(
                    rates[test], np.expm1(predictions).clip(0)
                ),
            ]
        )


def test_ridge_results_are_empty_for_single_day_input(spark, tmp_path):
    folder = write_table(tmp_path, "loads", [load("a"), load("b")])
    assert linear_models.ridge_coefficients(spark, folder).isEmpty()
    assert linear_models.ridge_fold_scores(spark, folder).isEmpty()
