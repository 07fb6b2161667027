"""Tests for the lasso solver, verified against the optimality (KKT) conditions of its objective."""

from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgercast.ml import lasso
from ledgercast.ml.lasso import merge_moments, compute_moments, solve_lasso


def assert_lasso_optimality(
    features: np.ndarray,
    labels: np.ndarray,
    intercept: float,
    weights: np.ndarray,
    penalty: float,
):
    """Assert that the mean residual is 0 and each |gradient| equals the penalty, or is at most that for a zero weight."""
    residuals = labels - intercept - features @ weights
    neg_gradient = (features - features.mean(axis=0)).T @ residuals / len(labels)
    tolerance = 1e-6 * features.std(axis=0) * labels.std() + 1e-9
    assert abs(residuals.mean()) <= 1e-6 * labels.std() + 1e-9
    assert (
        np.where(
            weights == 0,
            np.abs(neg_gradient) - penalty,
            np.abs(neg_gradient - penalty * np.sign(weights)),
        )
        <= tolerance
    ).all()


def make_ill_conditioned_problem(
    seed: int, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels. Features vary widely in scale and include a sum, a duplicate, an indicator and a constant."""
    rng = np.random.default_rng(seed)
    base_features = (
        rng.lognormal(size=(n_rows, 1))
        * rng.uniform(0.9, 1.1, (n_rows, 6))
        * 10.0 ** np.arange(6)
    )
    extra_features = [
        base_features.sum(axis=1),
        base_features[:, 0],
        base_features[:, 1] * 1000,
        rng.random(n_rows) < 0.3,
        np.full(n_rows, 0.1),
    ]
    return np.column_stack([base_features, *extra_features]), base_features[
        :, 2
    ] * 3 + rng.normal(50, 40, n_rows)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 10_000),
    st.sampled_from([1, 2, 5, 12, 300]),
    st.sampled_from([0.08, 0.8, 800.0]),
    st.booleans(),
)
def test_solutions_are_optimal(seed, n_rows, penalty, range_scaled):
    features, labels = make_ill_conditioned_problem(seed, n_rows)
    (model,) = solve_lasso(
        compute_moments(np.column_stack([features, labels])), 1, penalty, range_scaled
    )
    design_matrix = (
        (features - features.min(axis=0)) / np.maximum(np.ptp(features, axis=0), 1e-300)
        if range_scaled
        else features
    )
    assert_lasso_optimality(
        design_matrix, labels, model.intercept, model.weights, penalty
    )
    assert model.weights[-1] == 0
    np.testing.assert_allclose(
        model.predict(features),
        model.intercept + design_matrix @ model.weights,
        atol=1e-6,
    )


def test_single_feature_matches_soft_threshold():
    x = np.linspace(0, 10, 500)
    y = 3 * x + np.sin(7 * x)
    (model,) = solve_lasso(compute_moments(np.column_stack([x, y])), 1, 0.8)
    assert model.weights[0] == pytest.approx(
        (np.cov(x, y, bias=True)[0, 1] - 0.8) / x.var()
    )


def test_raises_when_solver_does_not_converge(monkeypatch):
    monkeypatch.setattr(lasso, "_STEPS_PER_INPUT", 0)
    with pytest.raises(ArithmeticError, match="did not converge"):
        solve_lasso(
            compute_moments(np.column_stack(make_ill_conditioned_problem(0, 300))),
            1,
            0.8,
        )


def test_merged_moments_match_full_dataset_moments():
    rows = np.random.default_rng(0).normal(1e8, 1, (100, 3))
    merged = reduce(
        merge_moments, map(compute_moments, np.split(rows, [0, 0, 1, 40, 100]))
    )
    for name, value in compute_moments(rows).items():
        np.testing.assert_allclose(merged[name], value, rtol=1e-6, atol=1e-5)
