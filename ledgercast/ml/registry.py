"""Queries on the model registry, a table with one row per model name and version."""

import logging
import math
from collections.abc import Collection, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.functions.missing import null_if_missing
from ledgercast.functions.names import sql_in_condition
from ledgercast.ml.inputs import InputLayout
from ledgercast.ml.lasso import LinearPredictor
from ledgercast.ml.models import Model
from ledgercast.ml.settings import STANDARD_MODELS, ModelSlot
from ledgercast.operators.indicators import Encoding, get_indicator_group
from ledgercast.schema import HORIZONS, MEASURES, NUMERIC_INPUTS, RATIOS, TARGETS

log = logging.getLogger(__name__)

_MODEL_NAME_PATTERN = r"(?s)\Amodel_([a-z]+)_(.+)_([0-9]{1,2})_month(?:\.pkl)?\z"


def _latest_n_versions(registry: DataFrame, count: int) -> DataFrame:
    version_rank = F.row_number().over(
        Window.partitionBy("model_name").orderBy(F.desc("model_version"))
    )
    return registry.withColumn("age", version_rank).filter(F.col("age") <= count)


def get_latest_versions(registry: DataFrame, names: Collection[str]) -> DataFrame:
    """Return the latest version of each named model, with at most one row per name."""
    return _latest_n_versions(
        registry.filter(sql_in_condition("model_name", names)), 1
    ).drop("age")


def build_model_overview(registry: DataFrame) -> DataFrame:
    """List each model's latest version and previous RMSE, flagging the best model per target and horizon."""
    detail_columns = [
        "model_version",
        "run_id",
        "model_path",
        "training_context",
        "rmse",
    ]
    latest_df = (
        _latest_n_versions(registry.withColumn("rmse", null_if_missing("rmse")), 2)
        .groupBy("model_name")
        .agg(
            F.min_by(F.struct(*detail_columns), "age").alias("newest"),
            F.max(F.when(F.col("age") == 2, F.col("rmse"))).alias("previous_rmse"),
        )
    )
    name = F.col("model_name")
    family, target, horizon = (
        F.nullif(F.regexp_extract(name, _MODEL_NAME_PATTERN, group_idx), F.lit(""))
        for group_idx in (1, 2, 3)
    )
    overview_df = latest_df.join(
        registry.groupBy("model_name").agg(F.count("*").alias("n_versions")),
        "model_name",
    ).select(
        name,
        family.alias("model_type"),
        target.alias("target_name"),
        horizon.cast("int").alias("horizon"),
        "n_versions",
        "newest.*",
        "previous_rmse",
    )
    rank_window = Window.partitionBy(F.ifnull("target_name", name), "horizon").orderBy(
        F.asc_nulls_last("rmse"), name
    )
    is_eligible = F.col("horizon").isNotNull() & F.col("rmse").isNotNull()
    return overview_df.withColumn(
        "is_best", is_eligible & (F.row_number().over(rank_window) == 1)
    )


def load_linear_models(
    registry: DataFrame,
    encoding: Encoding,
    targets: Sequence[str] = TARGETS,
    suffix: str = ".pkl",
) -> list[Model]:
    """Rebuild the latest lasso model per target and horizon from its registered weights on unscaled features.

    Unregistered model names are logged. A model is skipped if its latest version has no intercept or weights.
    Unknown features and missing weight values are ignored.
    """
    slots = [
        ModelSlot(None, target, horizon) for target in targets for horizon in HORIZONS
    ]
    slots_by_name = {
        STANDARD_MODELS.model_name("lasso", slot) + suffix: slot for slot in slots
    }
    entries = (
        get_latest_versions(registry, slots_by_name)
        .select("model_name", "intercept", "weights")
        .collect()
    )
    if missing_names := sorted(
        slots_by_name.keys() - {entry.model_name for entry in entries}
    ):
        log.warning(
            "%d models are not registered: %s",
            len(missing_names),
            ", ".join(missing_names),
        )

    valid_entries = [
        entry
        for entry in entries
        if _is_present(entry.intercept) and entry.weights is not None
    ]
    terms_by_model = {
        entry.model_name: [
            term
            for term in entry.weights
            if term and term.feature and _is_present(term.weight)
        ]
        for entry in valid_entries
    }
    used_features = {
        term.feature for terms in terms_by_model.values() for term in terms
    } | set(NUMERIC_INPUTS)
    indicators = tuple(
        sorted(name for name in used_features if get_indicator_group(name))
    )
    numeric = tuple(name for name in (*MEASURES, *RATIOS) if name in used_features)
    layout = InputLayout(replace(encoding, indicators=indicators), numeric)
    feature_indices = {name: index for index, name in enumerate(layout.names)}

    def build_model(name: str, intercept: float) -> Model:
        weights = np.zeros(len(feature_indices))
        for feature, weight in terms_by_model[name]:
            if feature in feature_indices:
                weights[feature_indices[feature]] += weight
        return Model(
            name,
            "lasso",
            slots_by_name[name],
            layout,
            LinearPredictor(intercept, weights),
        )

    return [build_model(entry.model_name, entry.intercept) for entry in valid_entries]


def _is_present(value: float | None) -> bool:
    return value is not None and not math.isnan(value)
