"""Batch scoring of the panel with many models in one pass. Models are sent to the executors to avoid a shuffle.

Linear models are compiled to column expressions, and tree ensembles are evaluated in an Arrow UDF.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.functions.countries import by_country
from ledgercast.ml.inputs import as_matrix, replace_infinite_values, with_model_inputs
from ledgercast.ml.lasso import LinearPredictor
from ledgercast.ml.models import Model
from ledgercast.ml.trees import Forest
from ledgercast.schema import (
    FORECAST_COLUMNS,
    FORECAST_ORIGIN_KEY,
    HORIZONS,
    MEASURES,
    MODEL_FAMILIES,
    PANEL_KEY,
    SERIES_KEY,
    TARGETS,
    TREND_MEASURES,
)

# Months up to and including this one only provide history for the year-ago values.
LAST_UNSCORED_MONTH = date(2017, 12, 1)
# Fits 1,600 models of maximum size, more than all combinations of measure, family and horizon.
MAX_MODEL_BYTES = 1 << 30


class BroadcastPredictors:
    """Model predictors, broadcast to the executors as plain arrays."""

    def __init__(self, spark: SparkSession, models: Sequence[Model]):
        _check_model_size(models)
        self._kinds = [type(model.predictor) for model in models]
        self._parts = spark.sparkContext.broadcast(
            [tuple(model.predictor) for model in models]
        )

    def __getitem__(self, index: int) -> LinearPredictor | Forest:
        return self._kinds[index](*self._parts.value[index])


def score_panel(
    panel: DataFrame,
    models: Sequence[Model],
    families: Sequence[str] = MODEL_FAMILIES,
    targets: Sequence[str] = TARGETS,
    origins: Column | None = None,
) -> DataFrame:
    """Return ``forecast_1`` to ``forecast_12`` per panel row, family and target, with nulls where there is no model.

    ``origins`` filters the panel rows to forecast from, by default all rows after 2017. Features are always computed
    from the full series history, after ``replace_infinite_values``. A country-specific model takes precedence over
    a global one.
    """
    _check_model_size(models)
    model_groups = {}
    for model in models:
        model_groups.setdefault(
            (model.slot.country, model.layout, type(model.predictor)), []
        ).append(model)
    vectors = []
    predictions = [F.expr("CAST(array() AS ARRAY<DOUBLE>)")]
    for index, ((country, layout, predictor_type), group_models) in enumerate(
        model_groups.items()
    ):
        matches_country = (
            F.lit(True) if country is None else F.col("country") == country
        )
        vectors.append(
            F.when(matches_country, layout.vector()).alias(
                features_col := f"inputs_{index}"
            )
        )
        prediction = (
            _predict_forests(panel.sparkSession, group_models, features_col)
            if predictor_type is Forest
            else _predict_linear(group_models, features_col)
        )
        predictions.append(
            F.when(matches_country, prediction).otherwise(
                F.expr(f"array_repeat(double(NULL), {len(group_models)})")
            )
        )

    used_columns = {
        *TREND_MEASURES,
        *(name for _, layout, _ in model_groups for name in layout.numeric),
    }
    build_indices = partial(
        _build_model_indices,
        [model for group_models in model_groups.values() for model in group_models],
        families,
        targets,
    )
    model_countries = {
        country: country for country, _, _ in model_groups if country is not None
    }
    forecast_exprs = (
        f"get(predictions, picks[{horizon_idx}]) AS {name}"
        for horizon_idx, name in enumerate(FORECAST_COLUMNS)
    )
    return (
        with_model_inputs(
            replace_infinite_values(
                panel.selectExpr(
                    *PANEL_KEY, *(name for name in MEASURES if name in used_columns)
                )
            )
        )
        .filter(
            F.col("month_start") > LAST_UNSCORED_MONTH if origins is None else origins
        )
        .select(*SERIES_KEY, F.col("month_start").alias("origin_date"), *vectors)
        .withColumn("predictions", F.concat(*predictions))
        .select(
            "*",
            F.inline(by_country(model_countries, build_indices, build_indices(None))),
        )
        .selectExpr(*FORECAST_ORIGIN_KEY, *forecast_exprs)
    )


def _check_model_size(models: Sequence[Model]) -> None:
    if sum(model.n_bytes for model in models) > MAX_MODEL_BYTES:
        raise ValueError(
            "these models are too large to send to the tasks together; score fewer targets or countries"
        )


def _predict_linear(models: Sequence[Model], features_col: str) -> Column:
    """Return an array column with each linear model's prediction for ``features_col``."""
    predictors = (model.predictor.unscaled() for model in models)
    coef_literals = (
        ", ".join(
            f"double('{coef}')" for coef in (predictor.intercept, *predictor.weights)
        )
        for predictor in predictors
    )
    dot_product = " + ".join(
        f"own[{index + 1}] * {features_col}[{index}]"
        for index in range(len(models[0].layout.names))
    )
    return F.expr(
        f"transform(array({', '.join(f'array({coefs})' for coefs in coef_literals)}), own -> own[0] + {dot_product})"
    )


def _predict_forests(
    spark: SparkSession, models: Sequence[Model], features_col: str
) -> Column:
    """Return an array column with each forest's prediction for ``features_col``, or an empty array for null input."""
    forests = BroadcastPredictors(spark, models)
    n_models = len(models)

    @F.arrow_udf("array<double>")
    def predict(vectors: pa.Array) -> pa.Array:
        valid_vectors = vectors.drop_null()
        predictions = [
            forests[index].predict(as_matrix(valid_vectors))
            for index in range(n_models)
            if len(valid_vectors)
        ]
        offsets = (
            np.append(0, vectors.is_valid().to_numpy(zero_copy_only=False).cumsum())
            * n_models
        )
        return pa.ListArray.from_arrays(offsets, np.transpose(predictions).ravel())

    return predict(features_col)


def _build_model_indices(
    models: Sequence[Model],
    families: Sequence[str],
    targets: Sequence[str],
    country: str | None,
) -> Column:
    """Build one struct per family and target, with ``picks`` holding each horizon's model index, or -1 if none."""
    model_indices = {
        (model.family, model.slot.target, model.slot.horizon): index
        for model_country in (None, country)
        for index, model in enumerate(models)
        if model.slot.country == model_country
    }

    def build_struct_sql(family: str, target: str) -> str:
        indices_sql = ", ".join(
            str(model_indices.get((family, target, horizon), -1))
            for horizon in HORIZONS
        )
        return f"struct('{family}' AS model_type, '{target}' AS feature_forecasted, array({indices_sql}) AS picks)"

    return F.expr(
        f"array({', '.join(build_struct_sql(family, target) for family in families for target in targets)})"
    )
