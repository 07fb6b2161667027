"""Queries for the monthly panel and the model features derived from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.functions.countries import country_slug
from ledgercast.functions.dates import format_month
from ledgercast.ml.inputs import (
    InputLayout,
    build_feature_table,
    replace_infinite_values,
    required_measures,
    with_model_inputs,
)
from ledgercast.operators import series, sparsity
from ledgercast.operators.indicators import (
    CodeLists,
    fit_country_encodings,
    fit_encoding,
    with_country_dummies,
    with_one_hot_columns,
)
from ledgercast.operators.panel import (
    RUN_DATE,
    is_before_cutoff,
    filter_panel_lines,
    build_monthly_panel,
    get_panel_keys,
    build_nullable_panel,
)
from ledgercast.operators.scaling import RangeScaler
from ledgercast.operators.splitting import count_labelled_rows, split_labelled_rows
from ledgercast.plans.preparation import PrunedPanels
from ledgercast.schema import (
    NUMERIC_INPUTS,
    PANEL_KEY,
    QUANTITIES,
    RATIOS,
    REVENUE,
    TARGETS,
    TREND_MEASURES,
)
from ledgercast.sources.storage import Folder, checkpoint_to_shared_dir, make_work_path
from ledgercast.sources.tables import read_table, read_tables


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel by summing all measures per country, customer, product and month."""
    return build_monthly_panel(read_table(spark, data_dir, "pl_actuals"))


def lead_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model labels: the next twelve values of each target for every panel row."""
    panel = build_monthly_panel(read_table(spark, data_dir, "pl_actuals"), TARGETS)
    return series.unpivot_target_labels(
        series.with_lead_values(panel, TARGETS), TARGETS, PANEL_KEY, current_value="{}"
    )


def calendar_lead_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-aligned labels and year-ago lags, zero-filling each series' missing months."""
    panel = build_monthly_panel(read_table(spark, data_dir, "pl_actuals"), TARGETS)
    filled_df = series.with_lead_values(
        series.fill_calendar_gaps(panel, TARGETS), TARGETS
    )
    column_templates = {
        "is_filled": "is_filled",
        "current_value": "{}",
        "value_12": "{}_12",
    }
    return series.unpivot_target_labels(
        series.with_year_ago_lags(filled_df, TARGETS),
        TARGETS,
        PANEL_KEY,
        **column_templates,
    )


def lag_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve-row lags and year-ago ratios of the eight trend measures for each panel row."""
    panel = build_monthly_panel(
        read_table(spark, data_dir, "pl_actuals"), TREND_MEASURES
    )
    ratios_df = series.with_year_ago_ratios(panel).withColumn(
        "month_text", format_month(F.col("month_start"))
    )
    return ratios_df.selectExpr(
        *PANEL_KEY, "month_text", *(f"{name}_12" for name in TREND_MEASURES), *RATIOS
    )


def series_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series' missing months, which misalign row-based lags and labels with the calendar."""
    return series.profile_series_gaps(
        get_panel_keys(read_table(spark, data_dir, "pl_actuals"))
    )


def prune_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each country's panel without its sparse columns, and return the null fractions used for pruning."""
    panel = series.with_labels(
        build_nullable_panel(read_table(spark, data_dir, "pl_actuals")), REVENUE
    )
    pruned_panels = PrunedPanels(spark, make_work_path(spark, "pruned"))
    pruned_panels.store(panel)
    return pruned_panels.shares.read()


def fill_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing monthly sums: three measures default to 0 and one falls back to total quantity."""
    measures = (*QUANTITIES, REVENUE, "p3_freight_usd")
    return sparsity.fill_quantities(
        build_nullable_panel(read_table(spark, data_dir, "pl_actuals"), measures)
    )


def category_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy-encode each panel row's product, customer and month per country, and save the encodings."""
    actuals, category_lists = read_tables(
        spark, data_dir, "pl_actuals", "category_lists"
    )
    encodings = fit_country_encodings(
        filter_panel_lines(actuals), CodeLists(category_lists)
    )
    layout_folder = Folder(spark, make_work_path(spark, "layouts"))
    for country, encoding in encodings.items():
        layout_folder.create_text(
            f"{country_slug(country)}.json", InputLayout(encoding).to_json()
        )
    return with_country_dummies(get_panel_keys(actuals), encodings)


def training_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the feature table with twelve labels per target up to the training cutoff, and save its layout."""
    actuals, category_lists = read_tables(
        spark, data_dir, "pl_actuals", "category_lists"
    )
    encoding = fit_encoding(
        filter_panel_lines(actuals), CodeLists(category_lists).named()
    )
    Folder(spark, make_work_path(spark, "layouts")).create_text(
        "all.json", InputLayout(encoding).to_json()
    )
    return build_feature_table(
        build_monthly_panel(actuals, required_measures()), encoding, run_date=run_date
    )


def model_input_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix for all panel rows: numeric features followed by one-hot columns."""
    actuals, category_lists = read_tables(
        spark, data_dir, "pl_actuals", "category_lists"
    )
    encoding = fit_encoding(
        filter_panel_lines(actuals), CodeLists(category_lists).named()
    )
    features_df = with_model_inputs(
        replace_infinite_values(build_monthly_panel(actuals, required_measures()))
    )
    return with_one_hot_columns(
        features_df.selectExpr(*PANEL_KEY, *NUMERIC_INPUTS), encoding
    )


def minmax_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a min-max scaler on the training period, save it, and scale the numeric features of all months."""
    panel = build_monthly_panel(
        read_table(spark, data_dir, "pl_actuals"), required_measures()
    )
    features_df = checkpoint_to_shared_dir(
        with_model_inputs(panel).selectExpr(*PANEL_KEY, *NUMERIC_INPUTS)
    )
    scaler = RangeScaler.fit(features_df.filter(is_before_cutoff()), NUMERIC_INPUTS)
    Folder(spark, make_work_path(spark, "scaling")).create_text(
        "ranges.json", scaler.to_json()
    )
    return scaler.transform(features_df)


def horizon_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled rows per country and horizon, and flag which horizons are trainable."""
    return count_labelled_rows(
        get_panel_keys(read_table(spark, data_dir, "pl_actuals"))
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each horizon's labelled rows to a reproducible random 80/20 train/test split."""
    return split_labelled_rows(
        get_panel_keys(read_table(spark, data_dir, "pl_actuals"))
    )
