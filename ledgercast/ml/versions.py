"""Evaluate all registered linear model versions on the same months, using only column expressions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.ml.inputs import replace_infinite_values, with_model_inputs
from ledgercast.ml.settings import STANDARD_MODELS, ModelSlot
from ledgercast.operators.columns import unpivot_column_groups
from ledgercast.operators.indicators import DUMMY_COLUMNS, Encoding
from ledgercast.operators.series import with_lead_values
from ledgercast.schema import HORIZONS, MEASURES, PANEL_KEY, RATIOS, TARGETS
from ledgercast.sources.tables import create_local_dataframe

FIRST_EVALUATION_MONTH = date(2021, 1, 1)
MAX_BROADCAST_WEIGHTS = 1_000_000
_MODEL_KEYS = ("target_name", "horizon")
_NUMERIC_FEATURES = (*MEASURES, *RATIOS)
_PREDICTION_SQL = """aggregate(terms, intercept, (total, term) -> total + term.weight *
    if(term.place > 0, element_at(numbers, term.place), double(array_contains(levels, term.feature))))"""


def evaluate_model_versions(
    panel_df: DataFrame,
    registry_df: DataFrame,
    encoding: Encoding,
    since: date = FIRST_EVALUATION_MONTH,
) -> DataFrame:
    """Compute RMSE and MAE per target, horizon and version on the labelled panel rows from ``since`` onwards.

    Versions missing an intercept or weights get ``n_pairs`` of 0. ``is_best`` flags the lowest RMSE, rounded to four
    decimals, with ties going to the higher version.
    """
    versions_df = _get_linear_versions(registry_df)
    valid_df = versions_df.filter(
        "NOT isnan(intercept) AND intercept IS NOT NULL AND terms IS NOT NULL"
    )
    metrics_df = (
        _join_pairs_with_versions(
            _build_evaluation_rows(panel_df, encoding, since), valid_df
        )
        .withColumn("error", F.expr(f"explode(array({_PREDICTION_SQL} - actual))"))
        .groupBy(*_MODEL_KEYS, "model_version")
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS n_pairs",
                    "sqrt(avg(error * error)) AS rmse",
                    "avg(abs(error)) AS mae",
                ),
            )
        )
    )
    model_window = Window.partitionBy(*_MODEL_KEYS)
    rank = F.row_number().over(
        model_window.orderBy(
            F.round("rmse", 4).asc_nulls_last(), F.desc("model_version")
        )
    )
    return (
        versions_df.select(*_MODEL_KEYS, "model_version")
        .join(metrics_df, [*_MODEL_KEYS, "model_version"], "left")
        .fillna(0, ["n_pairs"])
        .withColumn(
            "is_newest",
            F.col("model_version") == F.max("model_version").over(model_window),
        )
        .withColumn("is_best", (F.col("n_pairs") > 0) & (rank == 1))
    )


def _get_linear_versions(registry_df: DataFrame) -> DataFrame:
    """Return each version's ``terms``: its weights, each with the 1-based numeric feature index (0 if not numeric)."""
    slots = [
        ModelSlot(None, target, horizon) for target in TARGETS for horizon in HORIZONS
    ]
    model_rows = [
        (f"{STANDARD_MODELS.model_name('lasso', slot)}.pkl", slot.target, slot.horizon)
        for slot in slots
    ]
    models_df = create_local_dataframe(
        registry_df.sparkSession,
        model_rows,
        "model_name string, target_name string, horizon int",
    )
    index_sql = f"int(array_position(array({', '.join(map(repr, _NUMERIC_FEATURES))}), term.feature))"
    valid_weights_sql = "filter(weights, term -> term.feature IS NOT NULL AND nanvl(term.weight, NULL) IS NOT NULL)"
    terms_sql = f"transform({valid_weights_sql}, term -> struct(term.feature AS feature, term.weight AS weight, {index_sql} AS place))"
    matched_df = registry_df.drop(*_MODEL_KEYS).join(
        F.broadcast(models_df), "model_name"
    )
    return matched_df.selectExpr(
        *_MODEL_KEYS, "model_version", "intercept", f"{terms_sql} AS terms"
    )


def _build_evaluation_rows(
    panel_df: DataFrame, encoding: Encoding, since: date
) -> DataFrame:
    eval_df = with_model_inputs(
        with_lead_values(replace_infinite_values(panel_df), TARGETS)
    ).filter(F.col("month_start") >= since)
    features = {
        "numbers": F.expr(f"array({', '.join(_NUMERIC_FEATURES)})"),
        "levels": F.array(*map(encoding.level, DUMMY_COLUMNS)),
        "draw": F.xxhash64(*PANEL_KEY),
    }
    horizons = {horizon: [f"ahead_{horizon}"] for horizon in HORIZONS}
    by_horizon_df = unpivot_column_groups(
        eval_df.withColumns(features), list(features), "horizon", ["ahead"], horizons
    )
    targets = {name: [f"ahead[{index}]"] for index, name in enumerate(TARGETS)}
    return unpivot_column_groups(
        by_horizon_df.filter("ahead IS NOT NULL"),
        [*features, "horizon"],
        "target_name",
        ["actual"],
        targets,
    )


def _join_pairs_with_versions(pairs_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Join on the model key. There are only 48 keys, so salt the join if the versions are too large to broadcast."""
    if (
        versions_df.selectExpr("sum(size(terms) + 1)").first()[0] or 0
    ) <= MAX_BROADCAST_WEIGHTS:
        return pairs_df.join(F.broadcast(versions_df), list(_MODEL_KEYS))
    n_salts = pairs_df.sparkSession.sparkContext.defaultParallelism
    replicated_df = versions_df.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return pairs_df.withColumn("slice", F.pmod("draw", n_salts)).join(
        replicated_df, [*_MODEL_KEYS, "slice"]
    )
