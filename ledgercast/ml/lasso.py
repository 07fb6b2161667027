"""Lasso regression for all targets and horizons, fitted in a single pass over the training rows.

Means and cross-products are sufficient statistics for squared error. Spark aggregates them per horizon,
and every model, penalty and cross-validation fold is then solved exactly from a matrix of about 50 by 50.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgercast.ml.inputs import as_matrix
from ledgercast.ml.settings import ModelSlot
from ledgercast.ml.training_set import TrainingSet

PENALTY = 0.8
FOLDS = 5
SHARDS_PER_MERGE = 512
# Keeps the Gram matrix invertible when features are collinear, such as total cost and its components.
_RIDGE = 1e-12
_TOLERANCE = 1e-9
_STEPS_PER_INPUT = 40
_FLOAT_LIST_TYPE = pa.list_(pa.float64())
_PREDICTOR_FIELDS = {
    "intercept": pa.float64(),
    "weights": _FLOAT_LIST_TYPE,
    "lows": _FLOAT_LIST_TYPE,
    "spans": _FLOAT_LIST_TYPE,
}
_MOMENTS_SCHEMA = pa.schema(
    {
        "group_no": pa.int32(),
        "shard": pa.int32(),
        "fold": pa.int32(),
        "count": pa.int64(),
    }
    | dict.fromkeys(("mean", "products", "low", "high"), _FLOAT_LIST_TYPE)
)


class LinearPredictor(NamedTuple):
    """Intercept and weights. With min-max scaling, ``lows`` and ``spans`` hold each feature's minimum and range."""

    intercept: float
    weights: np.ndarray
    lows: np.ndarray | None = None
    spans: np.ndarray | None = None

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        scaled = inputs if self.lows is None else (inputs - self.lows) / self.spans
        # Unlike a BLAS product, this sums every row in the same order, so identical rows get identical forecasts.
        return self.intercept + (scaled * self.weights).sum(axis=1)

    def unscaled(self) -> "LinearPredictor":
        """Return an equivalent model whose weights apply to unscaled features."""
        if self.lows is None:
            return self
        weights = self.weights / self.spans
        return LinearPredictor(self.intercept - float(self.lows @ weights), weights)


def fit_lasso(
    data: TrainingSet, penalty: float = PENALTY
) -> dict[ModelSlot, LinearPredictor]:
    """Minimise half the mean squared error on the training rows plus ``penalty`` times the weights' L1 norm.

    The intercept is not penalised. With ``range_scaled`` set, features are first min-max scaled over those rows.
    """
    targets = data.settings.targets
    range_scaled = data.settings.range_scaled
    groups = list(data.sizes)

    def fit_group(fold_moments: list[dict]) -> list[dict]:
        return [
            model._asdict()
            for model in solve_lasso(*fold_moments, len(targets), penalty, range_scaled)
        ]

    results = _aggregate_and_solve(
        data.examples().where("NOT is_test"), 1, fit_group, _PREDICTOR_FIELDS
    )
    return {
        groups[group_no].slot(targets[target]): LinearPredictor(*params)
        for group_no, target, params in results
    }


def cross_validate(
    data: TrainingSet, penalties: Sequence[float], folds: int = FOLDS
) -> dict[ModelSlot, list[float]]:
    """Return the pooled out-of-fold RMSE for each slot and penalty.

    All labelled rows are used and split evenly across the folds. Slots with fewer rows than folds are skipped.
    """
    targets = data.settings.targets
    groups = list(data.sizes)

    def compute_rmse(fold_moments: list[dict]) -> list[dict]:
        squared_errors = np.zeros((len(targets), len(penalties)))
        for fold, held_out in enumerate(fold_moments):
            train_moments = reduce(
                merge_moments, fold_moments[:fold] + fold_moments[fold + 1 :]
            )
            for penalty_idx, penalty in enumerate(penalties):
                for target, model in enumerate(
                    solve_lasso(train_moments, len(targets), penalty)
                ):
                    squared_errors[target, penalty_idx] += _squared_error(
                        held_out, model, target
                    )
        return [
            {"rmse": row}
            for row in np.sqrt(
                squared_errors / sum(moments["count"] for moments in fold_moments)
            )
        ]

    eligible_groups = [
        group_no
        for group_no, group in enumerate(groups)
        if data.sizes[group].n_rows >= folds
    ]
    scores = _aggregate_and_solve(
        data.examples().where(F.col("group_no").isin(eligible_groups)),
        folds,
        compute_rmse,
        {"rmse": _FLOAT_LIST_TYPE},
    )
    return {
        groups[group_no].slot(targets[target]): rmse.tolist()
        for group_no, target, (rmse,) in scores
    }


def _aggregate_and_solve(
    examples: DataFrame,
    folds: int,
    solve: Callable[[list[dict]], list[dict]],
    fields: dict,
) -> list[tuple]:
    """Aggregate each group's moments by fold, apply ``solve``, and collect one result per group and target.

    Uses a tree aggregation in a deterministic order: per shard, then per run of consecutive shards, then per group.
    """

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        rows = np.hstack(
            [as_matrix(shard[name].combine_chunks()) for name in ("inputs", "labels")]
        )
        shard_id = shard["shard"][0].as_py()
        return _moments_to_table(
            shard,
            [
                compute_moments(rows[(fold + shard_id) % folds :: folds])
                for fold in range(folds)
            ],
        )

    def solve_group(parts: pa.Table) -> pa.Table:
        group_no = parts["group_no"][0].as_py()
        target_results = enumerate(solve(_merged(parts, folds)))
        return pa.Table.from_pylist(
            [
                {"group_no": group_no, "target": target} | row
                for target, row in target_results
            ],
            result_schema,
        )

    result_schema = pa.schema({"group_no": pa.int32(), "target": pa.int32()} | fields)
    moments_schema = from_arrow_schema(_MOMENTS_SCHEMA)
    results_df = (
        examples.select("group_no", "shard", "draw", "inputs", "labels")
        .groupBy("group_no", "shard")
        .applyInArrow(aggregate_shard, moments_schema)
        .withColumn("run", F.expr(f"shard DIV {SHARDS_PER_MERGE}"))
        .groupBy("group_no", "run")
        .applyInArrow(
            lambda parts: _moments_to_table(parts, _merged(parts, folds)),
            moments_schema,
        )
        .groupBy("group_no")
        .applyInArrow(solve_group, from_arrow_schema(result_schema))
    )
    return [
        (
            group_no,
            target,
            [np.array(value) if isinstance(value, list) else value for value in values],
        )
        for group_no, target, *values in results_df.collect()
    ]


def _moments_to_table(source: pa.Table, fold_moments: list[dict]) -> pa.Table:
    keys = {name: source[name].to_numpy().min() for name in ("group_no", "shard")}
    rows = [
        keys | {"fold": fold} | moments | {"products": moments["products"].ravel()}
        for fold, moments in enumerate(fold_moments)
    ]
    return pa.Table.from_pylist(rows, _MOMENTS_SCHEMA)


def _merged(parts: pa.Table, folds: int) -> list[dict]:
    parts = parts.sort_by([("shard", "ascending"), ("fold", "ascending")])
    arrays = {
        name: as_matrix(parts[name].combine_chunks())
        for name in ("mean", "products", "low", "high")
    }
    arrays |= {
        "products": arrays["products"].reshape(*arrays["mean"].shape, -1),
        "count": parts["count"].to_pylist(),
    }
    rows = [dict(zip(arrays, values)) for values in zip(*arrays.values())]
    return [reduce(merge_moments, rows[fold::folds]) for fold in range(folds)]


def compute_moments(rows: np.ndarray) -> dict:
    """Compute the row count and the column means, minima, maxima and centred cross-products."""
    mean = rows.sum(axis=0) / max(len(rows), 1)
    centred = rows - mean
    low = rows.min(axis=0, initial=np.inf)
    high = rows.max(axis=0, initial=-np.inf)
    return {
        "count": len(rows),
        "mean": mean,
        "products": centred.T @ centred,
        "low": low,
        "high": high,
    }


def merge_moments(left: dict, right: dict) -> dict:
    """Merge the moments of two sets of rows without catastrophic cancellation (Chan, Golub and LeVeque)."""
    count = left["count"] + right["count"]
    delta = right["mean"] - left["mean"]
    right_fraction = right["count"] / max(count, 1)
    return {
        "count": count,
        "mean": left["mean"] + delta * right_fraction,
        "products": left["products"]
        + right["products"]
        + np.outer(delta, delta) * (left["count"] * right_fraction),
        "low": np.minimum(left["low"], right["low"]),
        "high": np.maximum(left["high"], right["high"]),
    }


def solve_lasso(
    moments: dict, n_targets: int, penalty: float, range_scaled: bool = False
) -> list[LinearPredictor]:
    """Fit one model for each of the last ``n_targets`` columns. Constant features get weight 0."""
    n_features = len(moments["mean"]) - n_targets
    means = moments["mean"][:n_features]
    lows = moments["low"][:n_features]
    covariance = moments["products"] / moments["count"]
    ranges = moments["high"][:n_features] - lows
    non_constant = np.flatnonzero(
        (ranges > 0) & (covariance.diagonal()[:n_features] > 0)
    )
    stddevs = np.sqrt(covariance[non_constant, non_constant])
    correlations = covariance[np.ix_(non_constant, non_constant)] / np.outer(
        stddevs, stddevs
    )
    # Solve on standardised features and rescale the penalty to match.
    penalties = penalty * (ranges[non_constant] if range_scaled else 1.0) / stddevs
    models = []
    for label_idx in range(n_features, n_features + n_targets):
        weights = np.zeros(n_features)
        weights[non_constant] = (
            _solve_active_set(
                correlations, covariance[non_constant, label_idx] / stddevs, penalties
            )
            / stddevs
        )
        intercept = float(moments["mean"][label_idx] - means @ weights)
        if range_scaled:
            spans = np.where(ranges > 0, ranges, 1.0)
            models.append(
                LinearPredictor(
                    intercept + float(lows @ weights), weights * spans, lows, spans
                )
            )
        else:
            models.append(LinearPredictor(intercept, weights))
    return models


def _solve_active_set(
    gram: np.ndarray, xty: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise ``w'Gw / 2 - xty'w + penalties'|w|`` (Osborne, Presnell and Turlach, 2000).

    Features enter the active set one at a time, largest KKT violation first, and leave when their weight would
    change sign. Unlike coordinate descent, this doesn't slow down on strongly correlated features.
    """
    gram = gram + _RIDGE * np.eye(len(xty))
    weights = np.zeros(len(xty))
    signs = np.zeros(len(xty))
    for _ in range(_STEPS_PER_INPUT * len(xty) + 1):
        neg_gradient = xty - gram @ weights
        violations = np.where(signs == 0, np.abs(neg_gradient) - penalties, 0.0)
        if not (violations > _TOLERANCE * np.abs(xty).max(initial=0)).any():
            return weights
        entering = violations.argmax()
        signs[entering] = np.sign(neg_gradient[entering])
        while (active := np.flatnonzero(signs)).size:
            candidate = np.linalg.solve(
                gram[active][:, active], (xty - penalties * signs)[active]
            )
            crosses_zero = candidate * signs[active] < 0
            if not crosses_zero.any():
                weights[active] = candidate
                break
            step_sizes = (
                weights[active][crosses_zero]
                / (weights[active] - candidate)[crosses_zero]
            )
            weights[active] += step_sizes.min() * (candidate - weights[active])
            leaving = active[crosses_zero][step_sizes.argmin()]
            weights[leaving] = signs[leaving] = 0.0
    raise ArithmeticError(
        f"a linear model did not converge in {_STEPS_PER_INPUT} steps per input"
    )


def _squared_error(moments: dict, model: LinearPredictor, target: int) -> float:
    error_coefs = np.zeros(len(moments["mean"]))
    error_coefs[: len(model.weights)], error_coefs[len(model.weights) + target] = (
        model.weights,
        -1.0,
    )
    bias = moments["mean"] @ error_coefs + model.intercept
    return (
        max(error_coefs @ moments["products"] @ error_coefs, 0.0)
        + moments["count"] * bias**2
    )
