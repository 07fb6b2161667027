"""Tests that every query expressible in SQL matches its DuckDB reference, on both the provided and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgercast.queries import (
    features,
    features_sql,
    ingest,
    ingest_sql,
    loading,
    loading_sql,
    models,
    models_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_same_rows, run_sql

STATEMENTS = {
    ingest.report_file_catalog: ingest_sql.FILE_CATALOG,
    ingest.register_dataset_versions: ingest_sql.DATASET_VERSIONS,
    ingest.prepare_training_data: ingest_sql.PREPARED_PANEL,
    ingest.scan_consolidated_csv: ingest_sql.CSV_RECORDS,
    ingest.preview_consolidated_csv: ingest_sql.FIRST_CSV_RECORDS,
    ingest.csv_monthly_rollup: ingest_sql.CSV_PANEL,
    ingest.fiscal_period_repair: ingest_sql.PERIOD_REPAIRS,
    ingest.report_total_check: ingest_sql.TOTAL_LINE_CHECK,
    ingest.repeated_load_audit: ingest_sql.REPEATED_LOADS,
    ingest.restatement_changes: ingest_sql.RESTATEMENTS,
    ingest.malformed_csv_records: ingest_sql.MALFORMED_CSV_LINES,
    ingest.code_spelling_variants: ingest_sql.SPELLING_VARIANTS,
    features.monthly_rollup: features_sql.MONTHLY_PANEL,
    features.lead_targets: features_sql.LEAD_LABELS,
    features.calendar_lead_targets: features_sql.CALENDAR_LABELS,
    features.lag_ratios: features_sql.YEAR_AGO_RATIOS,
    features.series_gap_profile: features_sql.GAP_PROFILE,
    features.prune_sparse_columns: features_sql.NULL_FRACTIONS,
    features.fill_quantities: features_sql.FILLED_QUANTITIES,
    features.category_dummies: features_sql.COUNTRY_DUMMIES,
    features.training_features: features_sql.FEATURE_TABLE,
    features.minmax_scaled_features: features_sql.SCALED_INPUTS,
    features.horizon_row_counts: features_sql.LABELLED_ROW_COUNTS,
    loading.publish_country_tables: loading_sql.PUBLISHED_ACTUALS,
    loading.melt_forecasts: loading_sql.MELTED_FORECASTS,
    loading.load_forecasts: loading_sql.FORECAST_TABLES,
    loading.upsert_redelivered_reports: loading_sql.LATEST_CLEAN_LINES,
    loading.upsert_forecasts: loading_sql.LATEST_FORECAST_TABLE,
    loading.refresh_features_late_rows: loading_sql.REFRESHED_FEATURES,
    reports.actual_vs_plan: reports_sql.ACTUALS_VS_BUDGET,
    reports.publish_and_reconcile: reports_sql.ACTUALS_VS_BUDGET,
    reports.year_end_outlook: reports_sql.OUTLOOK_BY_CLOSE,
    reports.comparison_dataset: reports_sql.MONTHLY_BY_SOURCE,
    reports.comparison_charts: reports_sql.CHART_TABLES,
    reports.plan_coverage: reports_sql.PLAN_COVERAGE,
    reports.plan_variance_ytd: reports_sql.YTD_VARIANCE,
    reports.top_variance_customers: reports_sql.LARGEST_VARIANCES,
    reports.plan_revisions: reports_sql.PLAN_ROUND_COMPARISON,
    reports.price_volume_variance: reports_sql.PRICE_VOLUME_BRIDGE,
    reports.statement_by_component: reports_sql.YEARLY_STATEMENT,
    reports.forecast_accuracy: reports_sql.ACCURACY_BY_HORIZON,
    reports.forecast_revisions: reports_sql.FORECAST_REVISIONS,
    reports.plan_vs_model_accuracy: reports_sql.ACCURACY_BY_SOURCE,
    reports.best_model_per_series: reports_sql.BEST_FAMILY_PER_SERIES,
    reports.naive_baseline_accuracy: reports_sql.BASELINE_ACCURACY,
    reports.top_category_lists: reports_sql.TOP_CODES,
    streams.stream_dedupe_actuals: streams_sql.DISTINCT_LINES,
    streams.stream_monthly_rollup: streams_sql.LIVE_PANEL,
    streams.stream_ingest_counts: streams_sql.INGEST_COUNTS,
    streams.stream_latest_deliveries: streams_sql.LATEST_DELIVERY_TOTALS,
    streams.stream_actual_vs_plan: streams_sql.PLAN_ATTAINMENT,
    streams.stream_forecast_errors: streams_sql.FORECAST_ERRORS,
    models.latest_registered_models: models_sql.MODEL_OVERVIEW,
    models.score_registered_models: models_sql.REGISTERED_MODEL_FORECASTS,
    models.compare_model_versions: models_sql.VERSION_ERRORS,
    models.score_csv_exports: models_sql.CSV_EXPORT_FORECASTS,
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future for each selected test's query. Small queries leave most cores idle, so several run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)

    def submit_query(query, tables: str):
        data_dir = request.getfixturevalue(tables)
        return pool.submit(lambda: query(spark, data_dir).toArrow())

    yield {(case["query"], case["tables"]): submit_query(**case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given_tables", "awkward_tables"])
@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(results, request, query, tables):
    expected = run_sql(request.getfixturevalue(tables), STATEMENTS[query])
    assert expected.num_rows > 0
    assert_same_rows(results[query, tables].result(), expected)
