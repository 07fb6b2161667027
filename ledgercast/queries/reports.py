"""Reporting queries that compare actuals, plans and forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.analytics import accuracy, codes, planning, sketches
from ledgercast.analytics.comparison import tagged, year_ahead_forecasts
from ledgercast.analytics.outlook import compute_outlook_by_close
from ledgercast.analytics.reconciliation import reconcile
from ledgercast.analytics.statement import build_yearly_statement
from ledgercast.functions.names import parse_path_segments
from ledgercast.operators.forecasts import with_parsed_origin
from ledgercast.operators.panel import filter_panel_lines, build_monthly_panel
from ledgercast.plans.clean_load import CleanTables, load_reports
from ledgercast.plans.publishing import (
    load_components,
    publish_ledger,
    reconcile_published,
)
from ledgercast.plans.reporting import ComparisonFiles, read_compared_sources
from ledgercast.schema import ACTUALS, BUDGET, TARGETS
from ledgercast.sources.database import FolderDatabase, open_database
from ledgercast.sources.storage import make_work_path
from ledgercast.sources.tables import read_table, read_tables, table_path


def actual_vs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile actuals with the LE0 budget per country, date, customer, product and component, keeping unmatched rows."""
    return reconcile(*_read_actuals_and_budget(spark, data_dir))


def workbook_actual_vs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile actuals with the LE0 budget from the raw workbooks, for all countries and dates."""
    tables = CleanTables(spark, make_work_path(spark, "clean"))
    is_actuals_or_budget = F.lower(
        parse_path_segments(F.col("file_path"))["report_type"]
    ).isin(ACTUALS.lower(), BUDGET.lower())
    load_reports(
        read_table(spark, data_dir, "report_workbooks").filter(is_actuals_or_budget),
        tables,
    )
    return reconcile(
        tables.as_ledger(ACTUALS), tables.as_ledger(BUDGET), since=None, countries=None
    )


def publish_and_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the component dimension and each country's actuals and budget, and reconcile from those tables."""
    database = open_database(spark, make_work_path(spark, "database"))
    components_df = read_table(spark, data_dir, "pl_components")
    load_components(components_df, database)
    for lines_df, report_type in zip(
        _read_actuals_and_budget(spark, data_dir), (ACTUALS, BUDGET)
    ):
        publish_ledger(lines_df, components_df, database, report_type)
    return reconcile_published(database)


def year_end_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the full year at each monthly close from year-to-date actuals and each model's latest forecasts."""
    return compute_outlook_by_close(
        *_read_actuals_and_budget(spark, data_dir),
        read_table(spark, data_dir, "forecast_long")
    )


def comparison_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export actuals, two plan rounds and the year-ahead forecasts as one monthly dataset, and return it."""
    files = ComparisonFiles(spark, make_work_path(spark, "comparison"))
    files.export_dataset(_load_comparison_sources(spark, data_dir))
    return files.dataset.read()


def comparison_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return four chart tables per country, with one row per month and one column per source."""
    files = ComparisonFiles(spark, make_work_path(spark, "comparison"))
    files.export_charts(_load_comparison_sources(spark, data_dir))
    return files.charts.read()


def plan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the series that were planned and sold, only planned, or only sold, per plan round and month."""
    return planning.compute_plan_coverage(
        *read_tables(spark, data_dir, "pl_actuals", "pl_plans")
    )


def plan_variance_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's monthly and year-to-date variance against the budget."""
    return planning.compute_ytd_variance(*_read_actuals_and_budget(spark, data_dir))


def top_variance_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers per country and year with the largest operating income variance against the budget."""
    return planning.find_largest_variances(*_read_actuals_and_budget(spark, data_dir))


def price_volume_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly revenue variance against the budget into volume, price, unplanned and unsold effects."""
    return planning.compute_price_volume_bridge(
        *_read_actuals_and_budget(spark, data_dir)
    )


def plan_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three plan rounds, including the latest estimate and its deviation from the budget."""
    return planning.compare_plan_rounds(read_table(spark, data_dir, "pl_plans"))


def statement_by_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly P&L statement by product family, with subtotals and labels from the loaded component dimension."""
    actuals_df, components_df = read_tables(
        spark, data_dir, "pl_actuals", "pl_components"
    )
    return build_yearly_statement(
        actuals_df,
        load_components(
            components_df, FolderDatabase(spark, make_work_path(spark, "database"))
        ),
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R2 of the published forecasts per country, model, target and horizon."""
    return accuracy.compute_accuracy_by_horizon(
        _load_forecast_outcomes(spark, data_dir)
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how each target month's forecast changes across successive origin dates."""
    return accuracy.compute_forecast_revisions(
        read_table(spark, data_dir, "forecast_long")
    )


def plan_vs_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of model forecasts and plans per country, year and measure."""
    return accuracy.compute_accuracy_by_source(
        _load_comparison_sources(spark, data_dir)
    )


def best_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model family with the lowest year-ahead forecast error for each series and measure."""
    actuals_df, forecasts_df = read_tables(
        spark, data_dir, "pl_actuals", "forecast_wide"
    )
    sources_df = tagged(filter_panel_lines(actuals_df), ACTUALS).unionByName(
        year_ahead_forecasts(with_parsed_origin(forecasts_df))
    )
    return accuracy.select_best_family_per_series(sources_df)


def naive_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R2 of two naive baselines on the training set, as a benchmark for the models."""
    return accuracy.compute_baseline_accuracy(
        build_monthly_panel(read_table(spark, data_dir, "pl_actuals"), TARGETS)
    )


def top_category_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's top ten products and top four customers by revenue with the manually maintained lists."""
    actuals_df, category_lists_df = read_tables(
        spark, data_dir, "pl_actuals", "category_lists"
    )
    return codes.find_top_codes_by_revenue(
        filter_panel_lines(actuals_df), category_lists_df
    )


def approx_frequent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers and products that account for at least 1% of a country's lines."""
    return codes.find_frequent_codes(read_table(spark, data_dir, "pl_actuals"))


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of customers, products and series per country by month, by year and overall."""
    return sketches.count_active_series(
        filter_panel_lines(read_table(spark, data_dir, "pl_actuals"))
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the absolute forecast error per model, target and horizon."""
    return sketches.compute_error_quantiles(_load_forecast_outcomes(spark, data_dir))


def _read_actuals_and_budget(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    actuals_df, plans_df = read_tables(spark, data_dir, "pl_actuals", "pl_plans")
    return actuals_df, plans_df.filter(F.col("report_type") == BUDGET)


def _load_comparison_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    actuals_path, plans_path, forecasts_path = (
        table_path(data_dir, name)
        for name in ("pl_actuals", "pl_plans", "forecast_wide")
    )
    report_paths = {ACTUALS: actuals_path, "LE0": plans_path, "LE3": plans_path}
    return read_compared_sources(
        spark, report_paths, [forecasts_path], make_work_path(spark, "csv-quarantine")
    )


def _load_forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts_df, actuals_df = read_tables(
        spark, data_dir, "forecast_long", "pl_actuals"
    )
    return accuracy.join_forecasts_with_actuals(
        forecasts_df, build_monthly_panel(actuals_df, TARGETS)
    )
