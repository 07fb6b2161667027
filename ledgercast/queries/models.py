"""Queries for training, evaluating and scoring with the forecast models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.ml.evaluation import METRIC_COLUMNS, labelled_predictions
from ledgercast.ml.registry import build_model_overview, load_linear_models
from ledgercast.ml.scoring import score_panel
from ledgercast.ml.settings import BRAZIL_MODELS, US_COST_MODELS, TrainingSettings
from ledgercast.ml.store import ModelStore
from ledgercast.ml.training_set import build_training_set
from ledgercast.ml.versions import evaluate_model_versions
from ledgercast.operators.forecasts import get_target_value
from ledgercast.operators.indicators import CodeLists
from ledgercast.operators.panel import build_monthly_panel
from ledgercast.plans import studies
from ledgercast.plans.consolidation import consolidate
from ledgercast.plans.forecasting import forecast
from ledgercast.plans.monthly_cycle import run_monthly_cycle
from ledgercast.plans.preparation import prepare_panels
from ledgercast.plans.training import prepare_then_train, train_models, train_on
from ledgercast.schema import FORECAST_COLUMNS, PANEL_KEY, SERIES_KEY
from ledgercast.sources.consolidated_csv import (
    quarantine_and_parse_panel_records,
    read_exports,
    build_panel_from_records,
)
from ledgercast.sources.storage import (
    checkpoint_to_shared_dir,
    make_work_path,
    materialize_as_parquet,
)
from ledgercast.sources.stored_table import VersionedTable
from ledgercast.sources.tables import read_table, table_fingerprint

_MODEL_KEY = ("model_type", "target_name", "horizon")
_PREDICTION_COLUMNS = (*PANEL_KEY, "horizon", "is_test", "actual", "prediction")


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and register 144 models: four targets, three model families and twelve horizons."""
    run = train_models(
        *_load_panel_and_code_lists(spark, data_dir), _create_model_store(spark)
    )
    return run.report().select(*_MODEL_KEY, "model_name", *METRIC_COLUMNS)


def train_us_cost_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the 504 US models for fourteen cost and profit targets."""
    run = train_models(
        *_load_panel_and_code_lists(spark, data_dir, "US"),
        _create_model_store(spark),
        US_COST_MODELS,
    )
    return run.report().select(*_MODEL_KEY, "model_name", *METRIC_COLUMNS)


def train_brazil_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the 828 Brazil models for twenty-three P&L targets, using Brazil-specific code lists."""
    run = train_models(
        *_load_panel_and_code_lists(spark, data_dir, "Brazil"),
        _create_model_store(spark),
        BRAZIL_MODELS,
    )
    return run.report().select(*_MODEL_KEY, "model_name", *METRIC_COLUMNS)


def train_lasso_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 48 lasso models per country in one run, each using only that country's rows and category levels."""
    settings = TrainingSettings(families=("lasso",), per_country=True)
    run = train_models(
        *_load_panel_and_code_lists(spark, data_dir),
        _create_model_store(spark),
        settings,
    )
    return run.report().select("country", "target_name", "horizon", *METRIC_COLUMNS)


def train_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the twelve lasso revenue models and return their training and test set predictions."""
    return _train_and_predict(spark, data_dir, "lasso", "n3p_net_revenue").select(
        *_PREDICTION_COLUMNS
    )


def train_gbm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the twelve shallow gradient-boosted cost models and return their training and test set predictions."""
    return _train_and_predict(spark, data_dir, "gbm", "new_cogs").select(
        *_PREDICTION_COLUMNS
    )


def train_boosted_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the twelve deep gradient-boosted income models and return predictions with the best and final rounds."""
    predictions_df = _train_and_predict(spark, data_dir, "xgboost", "operating_income")
    return predictions_df.select(*_PREDICTION_COLUMNS, "best_round", "n_rounds")


def prepare_and_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation step, then the prepare-and-train pipeline, which reuses the panel and registers the models."""
    lines_df = read_table(spark, data_dir, "report_lines")
    output_dir = make_work_path(spark, "prepared")
    input_id = table_fingerprint(spark, data_dir, "report_lines")
    code_lists = _load_code_lists(spark, data_dir)
    prepare_panels(lines_df, output_dir, input_id=input_id)
    prepared, run = prepare_then_train(
        lines_df, code_lists, output_dir, _create_model_store(spark), input_id=input_id
    )
    count_columns = (
        F.lit(count).cast("bigint").alias(name)
        for name, count in prepared.row_counts.items()
    )
    return run.report().select(
        *_MODEL_KEY, "model_version", *count_columns, *METRIC_COLUMNS
    )


def forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the 144 models, load them by name, and publish their forecasts for every origin month."""
    panel_df, code_lists = _load_panel_and_code_lists(spark, data_dir)
    store = _create_model_store(spark)
    train_models(panel_df, code_lists, store)
    long_df = forecast(panel_df, store, make_work_path(spark, "forecasts")).long.read()
    return long_df.select(
        *SERIES_KEY,
        "origin_date",
        "model_type",
        "feature_forecasted",
        "window_prediction",
        "forecast",
    )


def reports_to_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly cycle end to end on report lines and return the charts of actuals, plans and new forecasts."""
    lines_df = read_table(spark, data_dir, "report_lines")
    input_id = table_fingerprint(spark, data_dir, "report_lines")
    outputs = run_monthly_cycle(
        lines_df,
        _load_code_lists(spark, data_dir),
        make_work_path(spark, "cycle"),
        input_id=input_id,
    )
    return outputs.comparison.charts.read()


def exports_to_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the workbooks, then train and score per-country models on the new and historical exports."""
    output_dir = make_work_path(spark, "country-exports")
    settings = TrainingSettings(per_country=True)
    consolidate(read_table(spark, data_dir, "report_workbooks"), output_dir)
    historical_df = quarantine_and_parse_panel_records(
        read_table(spark, data_dir, "csv_lines"), f"{output_dir}/malformed"
    )
    panel_df = materialize_as_parquet(
        build_panel_from_records(
            read_exports(spark, output_dir, f"{output_dir}/malformed").unionByName(
                historical_df
            )
        ),
        "panel",
    )
    store = ModelStore(spark, f"{output_dir}/models")
    train_models(panel_df, _load_code_lists(spark, data_dir), store, settings)
    wide_df = forecast(panel_df, store, f"{output_dir}/forecasts", settings).wide.read()
    return wide_df.join(
        panel_df.withColumnRenamed("month_start", "origin_date"),
        [*SERIES_KEY, "origin_date"],
    ).select(
        *(*SERIES_KEY, "origin_date", "model_type", "feature_forecasted", "n_lines"),
        get_target_value().alias("current_value"),
        *FORECAST_COLUMNS,
    )


def backtest_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2021 revenue forecasts from models trained only on data through 2020, and write their errors as CSV."""
    forecasts_df = checkpoint_to_shared_dir(
        studies.backtest(*_load_panel_and_code_lists(spark, data_dir))
    )
    VersionedTable(spark, make_work_path(spark, "backtest"), as_csv=True).replace(
        studies.backtest_errors(forecasts_df)
    )
    return forecasts_df


def tune_lasso_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the L1 penalty of 0.8 against weaker and stronger penalties, per target and horizon."""
    return studies.penalty_search(*_load_panel_and_code_lists(spark, data_dir))


def boosting_stop_curve(
    spark: SparkSession, data_dir: str, horizon: int = 1
) -> DataFrame:
    """Return the training and test error per boosting round for one horizon, up to early stopping."""
    return studies.learning_curves(
        *_load_panel_and_code_lists(spark, data_dir), horizon
    )


def input_importance(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    """Compute permutation importance: the increase in each model's test error when one feature is permuted."""
    return studies.influential_inputs(
        *_load_panel_and_code_lists(spark, data_dir), horizon
    ).drop("country")


def lasso_scaled_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lasso coefficients on range-scaled features, so that the features' effects can be compared."""
    return studies.comparable_weights(
        *_load_panel_and_code_lists(spark, data_dir), _create_model_store(spark)
    )


def latest_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each registered model, flagging the best family per target and horizon."""
    return build_model_overview(read_table(spark, data_dir, "model_registry"))


def score_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the actuals with the latest registered linear models, without retraining."""
    return _score_with_registered_models(
        spark, data_dir, build_monthly_panel(read_table(spark, data_dir, "pl_actuals"))
    )


def score_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score consolidated CSV exports of actuals with the registered linear models, for teams without database access."""
    records_df = quarantine_and_parse_panel_records(
        read_table(spark, data_dir, "csv_lines"),
        make_work_path(spark, "csv-quarantine"),
    )
    return _score_with_registered_models(
        spark, data_dir, build_panel_from_records(records_df)
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every registered version of each linear model on the months after the training cutoff."""
    panel_df, code_lists = _load_panel_and_code_lists(spark, data_dir)
    return evaluate_model_versions(
        panel_df, read_table(spark, data_dir, "model_registry"), code_lists.named()
    )


def _score_with_registered_models(
    spark: SparkSession, data_dir: str, panel_df: DataFrame
) -> DataFrame:
    codes = _load_code_lists(spark, data_dir).named()
    models = load_linear_models(read_table(spark, data_dir, "model_registry"), codes)
    wide_df = score_panel(panel_df, models, families=["lasso"])
    return wide_df.selectExpr(
        *SERIES_KEY, "origin_date", "feature_forecasted", *FORECAST_COLUMNS
    )


def _train_and_predict(
    spark: SparkSession, data_dir: str, family: str, target: str
) -> DataFrame:
    """Train and register one model family for one target, and score the labelled rows with the saved models."""
    settings = TrainingSettings(targets=(target,), families=(family,))
    training_set = build_training_set(
        *_load_panel_and_code_lists(spark, data_dir), settings
    )
    return labelled_predictions(
        training_set, train_on(training_set, _create_model_store(spark)).models()
    )


def _load_panel_and_code_lists(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> tuple[DataFrame, CodeLists]:
    actuals_df = read_table(spark, data_dir, "pl_actuals")
    if country is not None:
        actuals_df = actuals_df.filter(F.col("country") == country)
    return build_monthly_panel(actuals_df), _load_code_lists(spark, data_dir)


def _load_code_lists(spark: SparkSession, data_dir: str) -> CodeLists:
    return CodeLists(read_table(spark, data_dir, "category_lists"))


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, make_work_path(spark, "models"))
