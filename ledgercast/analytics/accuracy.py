"""Accuracy metrics for forecasts, plans and naive baselines against actuals."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.analytics.comparison import (
    SOURCE_TYPES,
    by_measure,
    side_by_side,
    source_column,
)
from ledgercast.functions.errors import mae, r2, rmse, wape
from ledgercast.operators.columns import unpivot_column_groups
from ledgercast.operators.forecasts import (
    filter_valid_forecasts,
    get_latest_forecasts,
    get_target_value,
)
from ledgercast.operators.panel import RUN_DATE, is_before_cutoff
from ledgercast.operators.series import SERIES_WINDOW, ROWS_PER_YEAR, with_lead_values
from ledgercast.schema import (
    ACTUALS,
    HORIZONS,
    MODEL_FAMILIES,
    PANEL_KEY,
    SERIES_KEY,
    TARGETS,
)


def join_forecasts_with_actuals(exports: DataFrame, panel: DataFrame) -> DataFrame:
    """Inner-join the latest valid forecasts to the panel, adding the ``actual`` value for each target month."""
    actuals_df = panel.select(
        *SERIES_KEY, F.col("month_start").alias("target_month"), *TARGETS
    )
    joined_df = get_latest_forecasts(filter_valid_forecasts(exports)).join(
        actuals_df, [*SERIES_KEY, "target_month"]
    )
    return joined_df.withColumn("actual", get_target_value()).drop(*TARGETS)


def compute_accuracy_by_horizon(forecasts_with_actuals: DataFrame) -> DataFrame:
    """Compute RMSE, MAE and R2 per country, model family, target and horizon."""
    actual = F.col("actual")
    forecast = F.col("forecast")
    return forecasts_with_actuals.groupBy(
        "country", "model_type", "feature_forecasted", "window_prediction"
    ).agg(
        F.count("*").alias("n_pairs"),
        rmse(actual, forecast).alias("rmse"),
        mae(actual, forecast).alias("mae"),
        r2(actual, forecast).alias("r2"),
    )


def compute_forecast_revisions(exports: DataFrame) -> DataFrame:
    """Compare each forecast with the one from the previous origin date for the same target month."""
    partition_keys = [*SERIES_KEY, "model_type", "feature_forecasted", "target_month"]
    origin_window = Window.partitionBy(*partition_keys).orderBy("origin_date")
    lagged_df = get_latest_forecasts(exports).select(
        *partition_keys,
        "origin_date",
        F.lag("origin_date").over(origin_window).alias("previous_origin_date"),
        F.lag("forecast").over(origin_window).alias("previous_forecast"),
        "forecast",
    )
    revised_df = lagged_df.filter(F.col("previous_origin_date").isNotNull())
    return revised_df.withColumn(
        "revision", F.col("forecast") - F.col("previous_forecast")
    )


def compute_accuracy_by_source(sources: DataFrame) -> DataFrame:
    """Compute yearly RMSE and WAPE for plans and models, using only the series and months common to all sources."""
    common_df = (
        by_measure(sources, PANEL_KEY, SOURCE_TYPES)
        .dropna()
        .withColumn("report_year", F.year("month_start"))
    )
    source_cols = {
        source: [source.lower()] for source in SOURCE_TYPES if source != ACTUALS
    }
    long_df = unpivot_column_groups(
        common_df,
        ["country", "measure_name", "report_year", "actuals"],
        "source_type",
        ["value"],
        source_cols,
    )
    actual, value = F.col("actuals"), F.col("value")
    return long_df.groupBy("country", "source_type", "measure_name", "report_year").agg(
        F.count("*").alias("n_cells"),
        rmse(actual, value).alias("rmse"),
        wape(actual, value).alias("wape"),
    )


def select_best_family_per_series(sources: DataFrame) -> DataFrame:
    """Select the model family with the lowest RMSE (to four decimals) per series and measure, breaking ties by name."""
    wide_df = side_by_side(sources, PANEL_KEY, [ACTUALS, *MODEL_FAMILIES])

    def score_family(measure: str, family: str):
        actual = F.col(source_column(ACTUALS, measure))
        forecast = F.col(source_column(family, measure))
        error = rmse(actual, forecast)
        n_months = F.count(forecast)
        score = F.struct(
            F.round(error, 4),
            F.lit(family).alias("best_model"),
            error.alias("rmse"),
            n_months.alias("n_months"),
        )
        return F.when(n_months > 0, score)

    scores_df = (
        wide_df.filter(F.col(source_column(ACTUALS, TARGETS[0])).isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(
            *(
                F.array(
                    *(score_family(name, family) for family in MODEL_FAMILIES)
                ).alias(name)
                for name in TARGETS
            )
        )
    )
    best_score_exprs = {
        name: [f"array_min({name})", f"size(array_compact({name}))"] for name in TARGETS
    }
    return (
        unpivot_column_groups(
            scores_df,
            SERIES_KEY,
            "measure_name",
            ["best", "n_models"],
            best_score_exprs,
        )
        .filter(F.col("n_models") > 0)
        .select(
            *SERIES_KEY,
            "measure_name",
            "best.best_model",
            "best.rmse",
            "best.n_months",
            "n_models",
        )
    )


def compute_baseline_accuracy(panel: DataFrame, run_date: date = RUN_DATE) -> DataFrame:
    """Compute RMSE and R2 of two naive baselines on the training rows, as a benchmark for the models.

    ``last`` predicts the current row's value; ``seasonal`` predicts the value twelve rows before the target row.
    """
    targets_sql = f"array({', '.join(TARGETS)})"
    shifted_df = with_lead_values(panel, TARGETS).selectExpr(
        "*",
        *(
            f"lag({targets_sql}, {ROWS_PER_YEAR - h}) {SERIES_WINDOW} AS seasonal_{h}"
            for h in HORIZONS
        ),
    )
    horizon_cols = {h: [f"ahead_{h}", f"seasonal_{h}"] for h in HORIZONS}
    train_df = shifted_df.filter(is_before_cutoff(run_date))
    by_horizon_df = unpivot_column_groups(
        train_df, ["country", *TARGETS], "horizon", ["ahead", "seasonal"], horizon_cols
    )
    target_exprs = {
        name: [f"ahead[{index}]", name, f"seasonal[{index}]"]
        for index, name in enumerate(TARGETS)
    }
    by_target_df = unpivot_column_groups(
        by_horizon_df,
        ["country", "horizon"],
        "target_name",
        ["actual", "last", "seasonal"],
        target_exprs,
    )
    predictions_df = by_target_df.unpivot(
        ["country", "horizon", "target_name", "actual"], None, "baseline", "predicted"
    ).dropna()
    actual = F.col("actual")
    predicted = F.col("predicted")
    return predictions_df.groupBy("country", "target_name", "baseline", "horizon").agg(
        F.count("*").alias("n_pairs"),
        rmse(actual, predicted).alias("rmse"),
        r2(actual, predicted).alias("r2"),
    )
