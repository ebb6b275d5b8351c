"""Tests for the lasso solver, using KKT optimality conditions and an independent solver."""

from unittest import mock

import numpy as np
import pytest

from millrace.llm import rule_ensemble
from millrace.llm.lasso import lasso_logistic


def assert_optimal(features, labels, penalty, intercept, weights) -> None:
    residuals = 1 / (1 + np.exp(-(intercept + features @ weights))) - labels
    gradient = residuals @ features / len(labels)
    active = weights != 0
    assert residuals.mean() == pytest.approx(0, abs=1e-7)
    assert gradient[active] == pytest.approx(
        -penalty * np.sign(weights[active]), abs=1e-7
    )
    assert (np.abs(gradient[~active]) <= penalty + 1e-7).all()


def test_weights_match_proximal_gradient_descent():
    rng, penalty = np.random.default_rng(0), 0.01
    features = rng.random((500, 12)) < 0.4
    labels = (features[:, :4] @ [2, -2, 1, 0.5] + rng.logistic(size=500) > 0).astype(
        float
    )
    intercept, weights = 0.0, np.zeros(12)
    for _ in range(3_000):
        residuals = 1 / (1 + np.exp(-(intercept + features @ weights))) - labels
        intercept = intercept - residuals.mean()
        raw_weights = weights - residuals @ features / 500
        weights = np.sign(raw_weights) * np.maximum(np.abs(raw_weights) - penalty, 0)
    assert 0 < np.count_nonzero(weights) < 12
    coefficients = np.append(*lasso_logistic(features, labels, penalty))
    assert coefficients == pytest.approx([intercept, *weights], abs=1e-5)


@pytest.mark.parametrize("seed", range(20))
def test_converges_with_duplicate_collinear_and_separating_features(seed):
    rng = np.random.default_rng(seed)
    a, b, c = rng.random((3, 10 + 20 * seed)) < 0.5
    features = np.column_stack([a, a, ~a, a & b, a & ~b, b, c, b & c, a | ~a, a & ~a])
    labels = np.append([0.0, 1.0], ((a & b) ^ (rng.random(len(a)) < seed % 3 / 10))[2:])
    assert_optimal(features, labels, 1e-3, *lasso_logistic(features, labels, 1e-3))


def test_converges_on_rule_features_from_full_noisy_sample():
    rng = np.random.default_rng(0)
    samples = rng.normal(size=(20_000, 10))
    labels = (samples[:, :6].sum(axis=1) + rng.logistic(size=20_000) > 0).astype(float)

    def fit_and_assert_optimal(features, labels, penalty):
        solution = lasso_logistic(features, labels, penalty)
        assert_optimal(features, labels, penalty, *solution)
        return solution

    with mock.patch.object(rule_ensemble, "lasso_logistic", fit_and_assert_optimal):
        model = rule_ensemble.fit_rule_ensemble(
            dict(zip("abcdefghij", samples.T)), labels, trees=20
        )
    assert len(model.weights) > 30
