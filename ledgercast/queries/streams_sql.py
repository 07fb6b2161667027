"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from ledgercast.queries.loading_sql import PUBLISHED_ACTUALS
from ledgercast.queries.shared_sql import (
    ACTUAL_LINES,
    FORECAST_OUTCOMES,
    IS_DETAIL,
    LATEST_DETAIL_LINES,
    PANEL,
    PATH_COLUMNS,
    PERIOD_MONTH,
    PLAN_LINES,
    SERIES_KEY,
    SUM_TEMPLATE,
    render_each,
)
from ledgercast.schema import TARGETS

DISTINCT_LINES = f"SELECT DISTINCT * FROM ({PUBLISHED_ACTUALS})"

LIVE_PANEL = f"""
SELECT {SERIES_KEY}, month_start, count(*) AS n_lines, max(loaded_at) AS last_loaded_at, {render_each(SUM_TEMPLATE, TARGETS)}
FROM {ACTUAL_LINES} GROUP BY ALL
"""

INGEST_COUNTS = f"""
SELECT upload_day, coalesce(country, 'unknown') AS country, count(*) AS raw_rows,
       count(*) FILTER (company_code = 'Result') AS total_rows,
       count(*) FILTER ({IS_DETAIL} AND month_start IS NULL) AS bad_period_rows,
       count(*) FILTER ({IS_DETAIL} AND month_start IS NOT NULL) AS clean_rows,
       count(*) FILTER ({IS_DETAIL} AND upload_day >= month_start + INTERVAL 2 MONTH) AS late_rows
FROM (SELECT *, {PATH_COLUMNS}, {PERIOD_MONTH} AS month_start,
             make_timestamp(epoch_us(uploaded_at))::DATE AS upload_day
      FROM report_lines)
GROUP BY 1, 2
"""

LATEST_DELIVERY_TOTALS = f"""
SELECT country, report_type, month_start, count(DISTINCT file_path) AS n_files, count(*) AS n_lines,
       {render_each(SUM_TEMPLATE, TARGETS)}
FROM {LATEST_DETAIL_LINES} WHERE month_start IS NOT NULL GROUP BY ALL
"""

PLAN_ATTAINMENT = f"""
WITH budget AS (
    SELECT {SERIES_KEY}, month_start, sum(coalesce(if(isnan(n3p_net_revenue), NULL, n3p_net_revenue), 0)) AS plan
    FROM {PLAN_LINES} WHERE report_type = 'LE0' GROUP BY ALL
), sales AS (
    SELECT country, ship_to_party, month_start, sum(n3p_net_revenue) AS actuals,
           sum(if(plan IS NULL, n3p_net_revenue, 0)) AS unplanned_revenue
    FROM {PANEL} LEFT JOIN budget USING ({SERIES_KEY}, month_start)
    WHERE month_start >= DATE '2018-01-01' GROUP BY ALL
)
SELECT country, ship_to_party, month_start, actuals, le0, if(abs(le0) > 0.005, actuals / le0, NULL) AS attainment,
       unplanned_revenue
FROM sales LEFT JOIN (SELECT country, ship_to_party, month_start, sum(plan) AS le0 FROM budget GROUP BY ALL)
    USING (country, ship_to_party, month_start)
"""

FORECAST_ERRORS = f"""
SELECT {SERIES_KEY}, origin_date, model_type, feature_forecasted, window_prediction, target_month, forecast, actual,
       round(forecast - actual, 4) AS forecast_error
FROM {FORECAST_OUTCOMES}
"""
