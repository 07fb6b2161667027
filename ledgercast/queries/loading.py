"""Queries that load and upsert the reporting tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.operators.deliveries import extreme_slices, join_slices
from ledgercast.operators.forecasts import (
    unpivot_horizons,
    filter_valid_forecasts,
    with_parsed_origin,
)
from ledgercast.plans import publishing
from ledgercast.plans.forecasting import ForecastFiles
from ledgercast.plans.merges import (
    LatestForecastsTable,
    LatestReportsTable,
    FeatureTable,
)
from ledgercast.schema import FORECAST_KEY, LABEL_COLUMNS, PANEL_KEY, REVENUE
from ledgercast.sources.database import open_database
from ledgercast.sources.storage import checkpoint_to_shared_dir, make_work_path
from ledgercast.sources.stored_table import BatchId
from ledgercast.sources.tables import read_table, read_tables, table_path

# The merge jobs treat data that arrived before this cutoff as the initial load, and the rest as corrections.
INITIAL_LOAD_UNTIL = datetime(2021, 1, 1, tzinfo=UTC)


def publish_country_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish actuals to per-country tables with report captions as column names, and read them back by position."""
    database = open_database(spark, make_work_path(spark, "database"))
    countries = publishing.publish_ledger(
        *read_tables(spark, data_dir, "pl_actuals", "pl_components"), database
    )
    return publishing.read_ledger(database, countries=countries)


def melt_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide forecasts to long format, write them per country and model, and return the written rows."""
    files = ForecastFiles(spark, make_work_path(spark, "forecasts"))
    files.long.replace(
        unpivot_horizons(
            with_parsed_origin(read_table(spark, data_dir, "forecast_wide"))
        )
    )
    return files.long.read()


def load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot long-format forecasts by target, append them to each country's forecast table, and return the tables' rows."""
    database = open_database(spark, make_work_path(spark, "database"))
    long_df = publishing.read_forecast_files(
        spark, table_path(data_dir, "forecast_long")
    )
    return publishing.read_forecast_tables(
        database, publishing.load_forecast_tables(long_df, database)
    )


def upsert_redelivered_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the initial load and all corrected files, replay the initial load, and return the clean table."""
    lines_df = read_table(spark, data_dir, "report_lines")
    first_deliveries_df = checkpoint_to_shared_dir(
        extreme_slices(
            lines_df.filter(F.col("uploaded_at") < INITIAL_LOAD_UNTIL), F.min
        )
    )
    initial_df = join_slices(lines_df, first_deliveries_df)
    corrections_df = join_slices(lines_df, first_deliveries_df, "left_anti")
    reports_table = LatestReportsTable(spark, make_work_path(spark, "delivered"))
    for batch_df in (initial_df, corrections_df, initial_df):
        reports_table.merge(batch_df)
    return reports_table.lines()


def upsert_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the initial load and all later exports, replay the initial load, and return the forecast table."""
    exports_df = filter_valid_forecasts(read_table(spark, data_dir, "forecast_long"))
    initial_df = checkpoint_to_shared_dir(
        exports_df.filter(F.col("exported_at") < INITIAL_LOAD_UNTIL)
        .groupBy(*FORECAST_KEY)
        .agg(
            F.min_by("forecast", "exported_at").alias("forecast"),
            F.min("exported_at").alias("exported_at"),
        )
    )
    # Deduplicate before the join so that a heavily duplicated key doesn't skew a single task.
    corrections_df = exports_df.distinct().join(
        initial_df, [*FORECAST_KEY, "exported_at"], "left_anti"
    )
    forecasts_table = LatestForecastsTable(
        spark, make_work_path(spark, "current-forecasts")
    )
    for batch_df in (initial_df, corrections_df, initial_df):
        forecasts_table.merge(batch_df)
    return forecasts_table.read()


def refresh_features_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build revenue features from the initial load, merge in the lines loaded since 2021, and return the stored features."""
    actuals_df = read_table(spark, data_dir, "pl_actuals")
    is_initial = F.col("loaded_at") < INITIAL_LOAD_UNTIL
    feature_table = FeatureTable(
        spark, make_work_path(spark, "features"), REVENUE, measures=[REVENUE]
    )
    feature_table.merge(actuals_df.filter(is_initial), BatchId("pl_actuals", 1))
    feature_table.merge(actuals_df.filter(~is_initial), BatchId("pl_actuals", 2))
    return feature_table.read().selectExpr(
        *PANEL_KEY, "row_state", REVENUE, f"{REVENUE}_12", *LABEL_COLUMNS
    )
