"""Queries that replay full input tables through the streaming jobs in micro-batches, with a stop and a restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.schema import BUDGET
from ledgercast.sources.storage import make_work_path
from ledgercast.sources.tables import read_table, read_tables
from ledgercast.streaming.intake import LineDeduplicationJob, WorkbookIngestJob
from ledgercast.streaming.replay import replay
from ledgercast.streaming.views import (
    LatestDeliveryTotals,
    ForecastErrors,
    IngestCounts,
    LivePanel,
    PlanAttainment,
)


def stream_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest workbooks into the clean tables as they arrive, processing each file exactly once."""
    job = WorkbookIngestJob(spark, make_work_path(spark, "workbook-intake"))
    return replay(job, read_table(spark, data_dir, "report_workbooks"))


def stream_dedupe_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate report lines across reloads of the same file or batch."""
    job = LineDeduplicationJob(spark, make_work_path(spark, "distinct-lines"))
    return replay(job, read_table(spark, data_dir, "pl_actuals"))


def stream_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly panel as report lines arrive."""
    job = LivePanel(spark, make_work_path(spark, "live-panel"))
    return replay(job, read_table(spark, data_dir, "pl_actuals"))


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw, subtotal, invalid-period, clean and late report lines per upload day and country."""
    job = IngestCounts(spark, make_work_path(spark, "ingest-counts"))
    return replay(job, read_table(spark, data_dir, "report_lines"))


def stream_latest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly totals over the latest delivery of each report file, retracting superseded deliveries."""
    job = LatestDeliveryTotals(spark, make_work_path(spark, "delivered-totals"))
    return replay(job, read_table(spark, data_dir, "report_lines"))


def stream_actual_vs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's monthly revenue with the static budget as actuals arrive."""
    actuals_df, plans_df = read_tables(spark, data_dir, "pl_actuals", "pl_plans")
    job = PlanAttainment(
        spark,
        make_work_path(spark, "plan-attainment"),
        plans_df.filter(F.col("report_type") == BUDGET),
    )
    return replay(job, actuals_df)


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast errors by matching a stream of forecasts with the actuals that arrive later."""
    job = ForecastErrors(spark, make_work_path(spark, "forecast-errors"))
    return replay(job, *read_tables(spark, data_dir, "forecast_long", "pl_actuals"))
