"""Tests that merges, streams and the monthly cycle give the same result after crashes, replays or out-of-order input."""

from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from ledgercast.operators.panel import build_monthly_panel
from ledgercast.operators.series import with_labels, with_year_ago_lags
from ledgercast.plans.merges import (
    LatestForecastsTable,
    LatestReportsTable,
    FeatureTable,
)
from ledgercast.queries import loading_sql, models
from ledgercast.queries.shared_sql import (
    HAS_CODES,
    LATEST_DETAIL_LINES,
    SUM_TEMPLATE,
    render_each,
)
from ledgercast.schema import MODEL_FAMILIES, REVENUE, TARGETS
from ledgercast.sources.storage import Folder
from ledgercast.sources.stored_table import BatchId
from ledgercast.sources.tables import read_table
from ledgercast.streaming.views import LatestDeliveryTotals, ForecastErrors
from tests.awkward import BOUNDARY_TIMESTAMPS, NEW_YEAR, make_dataframe
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql


@contextmanager
def crash_before_commit(monkeypatch, table_folder: str):
    """Simulate a job crash after a table's data files are written but before they are committed."""
    original_create_text = Folder.create_text

    def fail_on_commit(folder: Folder, name: str, text: str) -> None:
        if folder.absolute_path.endswith(f"{table_folder}/_commits"):
            raise InterruptedError("the job died")
        original_create_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="the job died"):
        patch.setattr(Folder, "create_text", fail_on_commit)
        yield


def land(df, folder: Path):
    """Append rows to a landing folder and return a streaming DataFrame that reads from it."""
    df.write.parquet(str(folder), mode="append")
    return df.sparkSession.readStream.schema(df.schema).parquet(str(folder))


def test_report_merge_handles_out_of_order_deliveries_and_recovers_from_crash(
    spark, awkward_tables, tmp_path, monkeypatch
):
    lines = read_table(spark, awkward_tables, "report_lines")
    is_recent = F.col("uploaded_at") >= NEW_YEAR
    reports = LatestReportsTable(spark, f"{tmp_path}/reports")
    reports.merge(lines.filter(is_recent))
    before_crash = reports.lines().toArrow()
    with crash_before_commit(monkeypatch, "reports"):
        reports.merge(lines.filter(~is_recent))
    assert_same_rows(reports.lines(), before_crash)
    reports.merge(lines.filter(~is_recent))
    assert_same_rows(
        reports.lines(), run_sql(awkward_tables, loading_sql.LATEST_CLEAN_LINES)
    )
    assert collect_sorted_rows(reports.quarantine().select("reason").distinct()) == [
        ("bad_path",),
        ("bad_period",),
    ]


def test_forecast_merge_handles_out_of_order_exports(spark, awkward_tables, tmp_path):
    exports = read_table(spark, awkward_tables, "forecast_long")
    forecasts = LatestForecastsTable(spark, str(tmp_path))
    for timestamps in (
        BOUNDARY_TIMESTAMPS[5:],
        BOUNDARY_TIMESTAMPS[:2],
        BOUNDARY_TIMESTAMPS[2:5],
    ):
        forecasts.merge(exports.filter(F.col("exported_at").isin(timestamps)))
    assert_same_rows(
        forecasts.read(), run_sql(awkward_tables, loading_sql.LATEST_FORECAST_TABLE)
    )


def test_incremental_feature_refresh_matches_full_rebuild_and_is_idempotent(
    spark, small_tables, tmp_path
):
    actuals = read_table(spark, small_tables, "pl_actuals")
    table = FeatureTable(spark, str(tmp_path))
    for batch_number in (0, 1, 1, 2, 0):
        table.merge(
            actuals.filter(F.pmod(F.hash("*"), 3) == batch_number),
            BatchId("actuals", batch_number),
        )
    assert_same_rows(
        table.read().drop("row_state"),
        with_year_ago_lags(with_labels(build_monthly_panel(actuals), REVENUE)),
    )


def test_correction_retracts_previous_delivery_despite_mid_batch_crash(
    spark, tmp_path, monkeypatch
):
    def ingest_lines(*lines: tuple) -> None:
        rows = [
            {
                "file_path": "US/LE0/a",
                "uploaded_at": BOUNDARY_TIMESTAMPS[ts_index],
                "fiscal_year_period": period,
                "new_cogs": cost,
            }
            for ts_index, period, cost in lines
        ]
        stream = land(make_dataframe(spark, "report_lines", rows), tmp_path / "landing")
        LatestDeliveryTotals(spark, f"{tmp_path}/job").start(stream).awaitTermination()

    def read_totals() -> list[tuple]:
        return collect_sorted_rows(
            LatestDeliveryTotals(spark, f"{tmp_path}/job").read(),
            "month_start",
            "n_files",
            "new_cogs",
        )

    ingest_lines((1, "1.202", 1.0))
    assert read_totals() == [(date(2020, 1, 1), 1, 1.0)]
    with crash_before_commit(monkeypatch, "view"):
        ingest_lines((2, "2.202", 10.0))
    assert read_totals() == [(date(2020, 1, 1), 1, 1.0)]
    ingest_lines((2, "2.202", 20.0), (0, "3.202", 500.0))
    assert read_totals() == [(date(2020, 2, 1), 1, 30.0)]


def test_forecast_errors_update_on_late_actuals_and_newer_exports(spark, tmp_path):
    series_key = {"country": "US", "ship_to_party": "c", "material": "m"}
    export = series_key | {"origin_date": date(2019, 12, 1), "window_prediction": 2}
    export |= {"model_type": "gbm", "feature_forecasted": "new_cogs"}
    job = ForecastErrors(spark, f"{tmp_path}/job")

    def ingest_and_read_errors(
        forecasts: dict[int, float | None], costs: list[float]
    ) -> list[tuple]:
        exports = [
            export | {"exported_at": BOUNDARY_TIMESTAMPS[ts_index], "forecast": value}
            for ts_index, value in forecasts.items()
        ]
        actuals = [
            series_key | {"file_date": "20200215", "new_cogs": cost} for cost in costs
        ]
        rows_by_table = {"forecast_long": exports, "pl_actuals": actuals}
        streams = [
            land(make_dataframe(spark, name, rows), tmp_path / name)
            for name, rows in rows_by_table.items()
        ]
        job.start(*streams).awaitTermination()
        return collect_sorted_rows(job.read(), "forecast", "actual", "forecast_error")

    assert ingest_and_read_errors({}, [4.0]) == []
    assert ingest_and_read_errors({1: 10.0}, []) == [(10.0, 4.0, 6.0)]
    assert ingest_and_read_errors({0: 99.0}, [3.0]) == [(10.0, 7.0, 3.0)]
    assert ingest_and_read_errors({2: None}, []) == []


def test_forecast_errors_stream_is_stateless_and_replaces_only_the_revised_forecast(
    spark, tmp_path
):
    series_key = {"country": "US", "ship_to_party": "c", "material": "m"}
    exports = [
        series_key
        | {
            "origin_date": date(2020, 6 - horizon, 1),
            "window_prediction": horizon,
            "model_type": family,
        }
        | {
            "feature_forecasted": "new_cogs",
            "exported_at": BOUNDARY_TIMESTAMPS[1],
            "forecast": 10.0,
        }
        for horizon in (1, 2, 3)
        for family in ("gbm", "lasso")
    ]
    newer = exports[0] | {"exported_at": BOUNDARY_TIMESTAMPS[2]}
    older = exports[5] | {"exported_at": BOUNDARY_TIMESTAMPS[0]}
    actual_row = series_key | {"file_date": "20200615", "new_cogs": 4.0}
    job = ForecastErrors(spark, f"{tmp_path}/job")
    for export_batch in (
        exports,
        [newer | {"forecast": 20.0}, older | {"forecast": 99.0}],
    ):
        rows_by_table = {"forecast_long": export_batch, "pl_actuals": [actual_row]}
        query = job.start(
            *(
                land(make_dataframe(spark, name, rows), tmp_path / name)
                for name, rows in rows_by_table.items()
            )
        )
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    assert sorted(collect_sorted_rows(job.read(), "forecast", "forecast_error")) == [
        (10.0, 2.0)
    ] * 5 + [(20.0, 12.0)]


def test_monthly_cycle_charts_reported_totals_and_forecasts_year_after_each_december_origin(
    spark, given_tables
):
    totals_sql = f"""
        SELECT country, lower(report_type) AS source, month_start, {render_each(SUM_TEMPLATE, TARGETS)} FROM {LATEST_DETAIL_LINES}
        WHERE report_type IN ('Actuals', 'LE0', 'LE3') AND month_start IS NOT NULL AND {HAS_CODES} GROUP BY ALL"""
    totals_by_key = {
        tuple(row.values())[:3]: row
        for row in run_sql(given_tables, totals_sql).to_pylist()
    }
    forecast_months = {
        (country, date(origin.year + 1, month, 1))
        for country, source, origin in totals_by_key
        if source == "actuals" and origin in (date(2019, 12, 1), date(2020, 12, 1))
        for month in range(1, 13)
    }
    chart_rows = models.reports_to_charts(spark, given_tables).collect()
    reported_months = {(country, month) for country, _, month in totals_by_key}
    assert {
        (row.country, row.month_start) for row in chart_rows
    } == forecast_months | reported_months
    for row in chart_rows:
        for source in ("actuals", "le0", "le3"):
            totals = totals_by_key.get((row.country, source, row.month_start), {})
            assert row[source] == pytest.approx(totals.get(row.measure_name, 0))
        assert all(
            (row[family] != 0) == ((row.country, row.month_start) in forecast_months)
            for family in MODEL_FAMILIES
        )
