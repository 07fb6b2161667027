"""Tests that sketch estimates stay within their error bounds of the exact results."""

import math

from pyspark.sql import functions as F

from ledgercast.analytics.codes import find_frequent_codes
from ledgercast.analytics.sketches import count_active_series
from ledgercast.queries import reports
from ledgercast.queries.shared_sql import ACTUAL_LINES, FORECAST_OUTCOMES
from tests.compare import collect_sorted_rows, run_sql


def query_exact_rows(data_dir: str, sql: str) -> list[tuple]:
    return sorted(tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist())


def test_distinct_counts(spark, any_tables):
    exact_sql = f"""
        SELECT country, span, count(*), count(DISTINCT ship_to_party), count(DISTINCT material),
               count(DISTINCT (ship_to_party, material))
        FROM (SELECT *, unnest([strftime(month_start, '%Y-%m'), strftime(month_start, '%Y'), 'all']) AS span
              FROM {ACTUAL_LINES}) GROUP BY ALL"""
    estimates = collect_sorted_rows(reports.approx_active_series(spark, any_tables))
    for estimate, exact in zip(
        estimates, query_exact_rows(any_tables, exact_sql), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert all(
            abs(actual - expected) <= max(2, 0.05 * expected)
            for actual, expected in zip(estimate[3:], exact[3:])
        )


def test_error_quantiles(spark, any_tables):
    exact_sql = f"""SELECT model_type, feature_forecasted, window_prediction, count(*),
                        list_sort(list(abs(forecast - actual)))
                 FROM {FORECAST_OUTCOMES} GROUP BY ALL"""
    estimates = collect_sorted_rows(reports.approx_error_quantiles(spark, any_tables))
    for estimate, (*group, errors) in zip(
        estimates, query_exact_rows(any_tables, exact_sql), strict=True
    ):
        assert list(estimate[:4]) == group
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[4:]):
            ranks = [
                rank
                for rank, error in enumerate(errors, start=1)
                if math.isclose(error, value, abs_tol=1e-7)
            ]
            assert (
                min(abs(rank - quantile * len(errors)) for rank in ranks)
                <= 0.01 * len(errors) + 1
            )


def test_frequent_codes(spark, any_tables):
    exact_sql = """SELECT country, kind, code, count(*) AS n, sum(n) OVER (PARTITION BY country, kind)::BIGINT
                 FROM (UNPIVOT (SELECT country, ship_to_party AS customer, material FROM pl_actuals)
                       ON customer, material INTO NAME kind VALUE code) GROUP BY 1, 2, 3"""
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(reports.approx_frequent_codes(spark, any_tables))
    }
    for *key, count, n_lines in query_exact_rows(any_tables, exact_sql):
        if estimate := estimates.pop(tuple(key), None):
            assert (
                count >= 0.005 * n_lines
                and abs(estimate[0] - count) <= 0.005 * n_lines
                and estimate[1] == n_lines
            )
        else:
            assert count < 0.01 * n_lines
    assert not estimates


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    code_expr = "CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 250 = 1 THEN 'too rare' ELSE string(id) END"
    lines = spark.range(400_000, numPartitions=8).selectExpr(
        "'US' AS country",
        f"{code_expr} AS ship_to_party",
        "'m' AS material",
        "make_date(2020, id % 12 + 1, 1) AS month_start",
    )
    ((code, estimate),) = collect_sorted_rows(
        find_frequent_codes(lines).filter("code_kind = 'customer'"),
        "code",
        "estimated_lines",
    )
    assert code == "one percent" and abs(estimate - 4000) <= 1000
    overall = count_active_series(lines).filter(F.col("time_span") == "all").first()
    assert abs(overall.n_series - 394_402) < 0.03 * 394_402 and overall.n_materials == 1
