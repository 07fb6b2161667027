"""Tests for training jobs: row counts against reference SQL, holdout accuracy, saved models, and restarts."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest

from ledgercast.ml import lasso, training_set, versions
from ledgercast.ml.lasso import cross_validate, compute_moments, solve_lasso
from ledgercast.ml.registry import load_linear_models
from ledgercast.ml.settings import BRAZIL_MODELS, US_COST_MODELS, TrainingSettings
from ledgercast.ml.training_set import build_training_set
from ledgercast.operators.indicators import DUMMY_COLUMNS, CodeLists
from ledgercast.operators.panel import build_monthly_panel
from ledgercast.queries import features, features_sql, ingest_sql, models, models_sql
from ledgercast.schema import (
    HORIZONS,
    MEASURES,
    MODEL_FAMILIES,
    NUMERIC_INPUTS,
    PANEL_KEY,
    REVENUE,
    SERIES_KEY,
    TARGETS,
)
from ledgercast.sources.tables import read_table
from tests.awkward import write_tables
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.test_lasso import assert_lasso_optimality

FAST_SETTINGS = TrainingSettings(targets=("new_cogs",), horizons=(1, 12))
FAST_LINEAR_SETTINGS = replace(FAST_SETTINGS, families=("lasso",))


@pytest.fixture(scope="module")
def feature_rows(given_tables) -> pd.DataFrame:
    return run_sql(given_tables, features_sql.FEATURE_TABLE).to_pandas()


@pytest.fixture(scope="module")
def panel(spark, small_tables):
    return build_monthly_panel(read_table(spark, small_tables, "pl_actuals"))


@pytest.fixture(scope="module")
def lists(spark, small_tables):
    return CodeLists(read_table(spark, small_tables, "category_lists"))


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def build_design_matrix(pdf: pd.DataFrame) -> pd.DataFrame:
    indicators = pd.get_dummies(
        pdf[list(DUMMY_COLUMNS)], prefix="", prefix_sep="", dtype=float
    )
    return pd.concat([pdf[list(NUMERIC_INPUTS)], indicators], axis=1)


def r2(pdf: pd.DataFrame, prediction_col: str = "prediction") -> float:
    return 1 - ((pdf[prediction_col] - pdf.actual) ** 2).mean() / pdf.actual.var(ddof=0)


def assert_valid_report(
    report: pd.DataFrame, counts: pd.Series, targets, families=MODEL_FAMILIES
):
    counts = counts[counts > 0]
    assert len(report) == len(counts) * len(targets) * len(families)
    assert set(report.target_name) == set(targets)
    assert (report.n_rows == counts[report.horizon].to_numpy()).all()
    assert (report.n_train + report.n_test == report.n_rows).all()
    assert (report.train_r2.dropna() >= 0).all() and report.train_rmse.notna().all()


def count_labelled_rows(data_dir: str, country: str | None = None) -> pd.Series:
    counts = run_sql(data_dir, features_sql.LABELLED_ROW_COUNTS).to_pandas()
    return (
        (counts if country is None else counts[counts.country == country])
        .groupby("horizon")
        .n_rows.sum()
    )


def test_all_model_families_generalise(spark, given_tables):
    report = to_pandas(models.train_job(spark, given_tables))
    assert_valid_report(report, count_labelled_rows(given_tables), TARGETS)
    assert (report.groupby("model_type").test_r2.median() > 0.6).all()
    assert "model_xgboost_new_cogs_12_month" in set(report.model_name)


def test_trains_country_specific_models(spark, small_tables):
    assert (
        len(US_COST_MODELS.targets) == 14
        and BRAZIL_MODELS.targets[:21] == MEASURES[:21]
    )
    us_report = to_pandas(models.train_us_cost_targets(spark, small_tables))
    brazil_report = to_pandas(models.train_brazil_targets(spark, small_tables))
    assert_valid_report(
        us_report, count_labelled_rows(small_tables, "US"), US_COST_MODELS.targets
    )
    assert_valid_report(
        brazil_report,
        count_labelled_rows(small_tables, "Brazil"),
        BRAZIL_MODELS.targets,
    )
    assert (len(us_report), len(brazil_report)) == (504, 828)
    assert brazil_report.model_name.str.startswith("model_brazil_").all()


@pytest.mark.parametrize(
    "query, target",
    [
        (models.train_lasso, REVENUE),
        (models.train_gbm, "new_cogs"),
        (models.train_boosted_early_stop, "operating_income"),
    ],
)
def test_predictions_cover_labelled_rows_and_generalise_to_test_set(
    spark, given_tables, feature_rows, query, target
):
    predictions = to_pandas(query(spark, given_tables))
    split = to_pandas(features.train_test_split(spark, given_tables))
    assert len(predictions.merge(split)) == len(predictions) == len(split)
    predictions = predictions.merge(
        feature_rows[feature_rows.target_name == target], on=list(PANEL_KEY)
    )
    for horizon, group in predictions.groupby("horizon"):
        np.testing.assert_allclose(
            group.actual, group[f"target_{horizon}_month"], atol=1e-7
        )
        assert r2(group[~group.is_test]) > 0.5
    assert r2(predictions[predictions.is_test]) > 0.6
    if "n_rounds" in predictions:
        assert (
            predictions.n_rounds == np.minimum(predictions.best_round + 20, 500)
        ).all()


def test_scaled_coefficients_minimise_lasso_objective_on_all_labelled_rows(
    spark, given_tables, feature_rows
):
    coefficients_by_model = to_pandas(
        models.lasso_scaled_coefficients(spark, given_tables)
    ).groupby(["target_name", "horizon"])
    design_matrix = build_design_matrix(feature_rows)
    assert len(coefficients_by_model) == 48
    for (target, horizon), group in coefficients_by_model:
        labels = feature_rows[f"target_{horizon}_month"][
            feature_rows.target_name == target
        ].dropna()
        inputs = design_matrix.loc[labels.index]
        weights = group.set_index("feature").weight
        scaled_inputs = (
            (inputs - inputs.min()) / (inputs.max() - inputs.min())
        ).fillna(0.0)
        assert set(weights.index) == {*design_matrix.columns, "intercept"} and set(
            group.n_rows
        ) == {len(labels)}
        coefficients = weights[design_matrix.columns].to_numpy()
        assert_lasso_optimality(
            scaled_inputs.to_numpy(),
            labels.to_numpy(),
            weights["intercept"],
            coefficients,
            0.8,
        )


def test_cross_validation_matches_per_fold_refit(panel, lists):
    dataset = build_training_set(panel, lists, replace(FAST_SETTINGS, horizons=(12,)))
    examples = sorted(dataset.examples().select("draw", "inputs", "labels").collect())
    shards = [
        [inputs + labels for draw, inputs, labels in examples if draw % 2 == shard_id]
        for shard_id in (0, 1)
    ]
    rows = np.concatenate(shards)
    fold_ids = np.concatenate(
        [
            (np.arange(len(shard)) - shard_id) % 5
            for shard_id, shard in enumerate(shards)
        ]
    )
    errors = np.zeros(len(rows))
    for holdout_mask in (fold_ids == fold for fold in range(5)):
        (model,) = solve_lasso(compute_moments(rows[~holdout_mask]), 1, 8.0)
        errors[holdout_mask] = (
            model.predict(rows[holdout_mask, :-1]) - rows[holdout_mask, -1]
        )
    assert np.ptp(np.bincount(fold_ids)) <= 2
    assert list(cross_validate(dataset, [8.0]).values()) == [
        [pytest.approx(np.sqrt(np.mean(errors**2)), rel=1e-4)]
    ]


def test_alpha_tuning_flags_lowest_cv_rmse_as_best(spark, given_tables):
    scores = to_pandas(models.tune_lasso_alpha(spark, given_tables))
    ranked = scores.sort_values(["cv_rmse", "penalty"], ascending=[True, False])
    best = ranked.groupby(["target_name", "horizon"]).head(1)
    assert len(scores) == 240 and np.isfinite(scores.cv_rmse).all()
    assert best.is_best.all() and scores.is_best.sum() == 48


def test_learning_curves_end_at_early_stopping_round(spark, any_tables):
    curves = (
        to_pandas(models.boosting_stop_curve(spark, any_tables))
        .sort_values("round_no")
        .groupby("target_name")
    )
    assert len(curves) == 4
    for _, curve in curves:
        improving_rounds = curve.round_no[
            curve.test_rmse < curve.test_rmse.cummin().shift(fill_value=np.inf)
        ]
        assert curve.round_no.tolist() == list(
            range(1, min(improving_rounds.max() + 20, 500) + 1)
        )
        assert curve.round_no[curve.is_best].tolist() == [improving_rounds.max()]
        assert (
            not (improving_rounds.diff() > 20).any()
            and not (curve.train_rmse.diff() > 1e-9).any()
        )


def test_sole_predictive_feature_has_highest_importance_in_every_family(
    spark, tmp_path
):
    waste = np.random.default_rng(0).uniform(0, 100, (20, 37))
    lines = [
        {
            "country": "US",
            "ship_to_party": str(customer),
            "material": "m",
            "waste": waste[customer, month + 1],
        }
        | {"file_date": f"{2017 + month // 12}{month % 12 + 1:02d}01"}
        | dict.fromkeys(TARGETS, 10 * waste[customer, month])
        for customer in range(20)
        for month in range(36)
    ]
    importance = to_pandas(
        models.input_importance(spark, write_tables(tmp_path, pl_actuals=lines))
    )
    is_waste = importance.feature == "waste"
    assert is_waste.sum() == 12 and set(importance.feature) == {
        *NUMERIC_INPUTS,
        "month_dummy",
    }
    assert (
        importance.rmse_increase[is_waste].min() > 300
        and importance.rmse_increase[~is_waste].max() < 10
    )


def test_backtest_outperforms_mean_baseline(spark, given_tables):
    forecasts = to_pandas(models.backtest_by_time(spark, given_tables))
    full_panel = run_sql(given_tables, features_sql.MONTHLY_PANEL).to_pandas()
    assert (
        len(forecasts) == 36 * (full_panel.month_start == date(2020, 12, 1)).sum()
        and forecasts.forecast.notna().all()
    )
    joined = forecasts.merge(
        full_panel.rename(columns={"month_start": "target_month"}), how="left"
    )
    np.testing.assert_allclose(joined.actual, joined[REVENUE])
    assert all(
        r2(group, "forecast") > 0.5
        for _, group in forecasts.dropna().groupby("model_type")
    )


def test_lasso_predictions_are_independent_of_shard_count(panel, lists, monkeypatch):
    dataset = build_training_set(panel, lists, FAST_LINEAR_SETTINGS)
    inputs = np.array([row.inputs for row in dataset.rows.collect()])
    expected = lasso.fit_lasso(dataset)
    monkeypatch.setattr(training_set, "ROWS_PER_SHARD", 20)
    monkeypatch.setattr(lasso, "SHARDS_PER_MERGE", 3)
    for model_key, predictor in lasso.fit_lasso(dataset).items():
        # Summation order changes the sums by 1e-16, which the nearly collinear cost features amplify by up to 1e9.
        np.testing.assert_allclose(
            predictor.predict(inputs), expected[model_key].predict(inputs), rtol=1e-6
        )


def test_forecasts_cover_every_month_and_outperform_mean_baseline(spark, given_tables):
    forecasts = to_pandas(models.forecast_job(spark, given_tables))
    labels = (
        run_sql(given_tables, features_sql.LEAD_LABELS)
        .to_pandas()
        .drop(columns="current_value")
    )
    labels.columns = [*SERIES_KEY, "origin_date", "feature_forecasted", *HORIZONS]
    scoring_labels = labels[labels.origin_date > date(2017, 12, 1)]
    labels = scoring_labels.melt(
        labels.columns[:5], var_name="window_prediction", value_name="actual"
    )
    joined = forecasts.merge(labels.astype({"window_prediction": int}))
    assert (
        len(joined) == len(forecasts) == 3 * len(labels)
        and np.isfinite(forecasts.forecast).all()
    )
    assert all(
        r2(group, "forecast") > 0.5
        for _, group in joined.dropna().groupby(["model_type", "feature_forecasted"])
    )


def test_infinite_sums_are_treated_as_zero_in_scoring_and_input_matrix(
    spark, tmp_path, caplog
):
    line = {
        "country": "US",
        "ship_to_party": "1",
        "material": "m",
        "file_date": "20190101",
        "labor": 2.0,
    }
    weights = [{"feature": name, "weight": 3.0} for name in ("waste", "labor")]
    model = {
        "model_name": "model_lasso_new_cogs_1_month.pkl",
        "model_version": 1,
        "intercept": 1.0,
        "weights": weights,
    }
    data_dir = write_tables(
        tmp_path, pl_actuals=[line | {"waste": np.inf}], model_registry=[model]
    )
    scored_df = models.score_registered_models(spark, data_dir)
    assert collect_sorted_rows(scored_df.dropna(subset="forecast_1"), "forecast_1") == [
        (7.0,)
    ]
    assert collect_sorted_rows(
        features.model_input_matrix(spark, data_dir), "waste", "labor"
    ) == [(0.0, 2.0)]
    assert caplog.text.count("1 panel rows have infinite sums") == 2


def test_version_comparison_matches_sql_above_broadcast_limit(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_BROADCAST_WEIGHTS", 0)
    expected = run_sql(awkward_tables, models_sql.VERSION_ERRORS)
    assert_same_rows(models.compare_model_versions(spark, awkward_tables), expected)


def test_prepare_and_train_report_matches_prepared_panel(spark, given_tables):
    report = to_pandas(models.prepare_and_train(spark, given_tables))
    prepared_panel = (
        run_sql(given_tables, ingest_sql.PREPARED_PANEL)
        .to_pandas()
        .sort_values("month_start")
    )
    n_following_rows = prepared_panel.groupby(list(SERIES_KEY)).cumcount(
        ascending=False
    )[prepared_panel.month_start < date(2020, 12, 31)]
    assert_valid_report(
        report,
        pd.Series(
            {horizon: (n_following_rows >= horizon).sum() for horizon in HORIZONS}
        ),
        TARGETS,
    )
    assert set(report.processed_rows) == {len(prepared_panel)} and set(
        report.model_version
    ) == {1}
    assert (report.raw_rows > report.processed_rows).all()


def test_models_missing_from_registry_are_logged(spark, small_tables, lists, caplog):
    registry_df = read_table(spark, small_tables, "model_registry").where(
        "model_name NOT LIKE '%cogs_7_%'"
    )
    load_linear_models(registry_df, lists.named())
    assert "model_lasso_new_cogs_7_month.pkl" in caplog.text


@pytest.mark.parametrize(
    "wrong", [{"targets": ("tons",)}, {"families": ()}, {"horizons": (1, 1)}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        TrainingSettings(**wrong)
