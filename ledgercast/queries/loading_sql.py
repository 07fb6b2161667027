"""DuckDB SQL for the expected contents of the loaded and merged tables."""

from ledgercast.queries.shared_sql import (
    ACTUAL_LINES,
    SERIES_WINDOW,
    FILLED_REPORT_COLUMNS,
    HAS_CODES,
    NAN_AS_NULL,
    LATEST_DETAIL_LINES,
    SERIES_KEY,
    SUM_TEMPLATE,
    TARGET_NAMES,
    UNION_ALL,
    render_each,
)
from ledgercast.schema import HORIZONS, LEDGER_TEXT_COLUMNS, REVENUE, TARGETS

PUBLISHED_ACTUALS = f"SELECT country, {render_each('{0}', LEDGER_TEXT_COLUMNS)}, {NAN_AS_NULL} FROM pl_actuals"

MELTED_FORECASTS = f"""
SELECT country,
       CASE WHEN regexp_full_match(origin_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND origin_date >= '0001'
            THEN try_cast(origin_date AS DATE) END AS origin_date,
       ship_to_party, material, model_type, feature_forecasted, window_prediction,
       if(isnan(forecast), NULL, forecast) AS forecast
FROM ({render_each("SELECT *, {0} AS window_prediction, forecast_{0} AS forecast FROM forecast_wide", HORIZONS, UNION_ALL)})
"""

FORECAST_TABLES = f"""
SELECT country, strftime(origin_date, '%Y-%m-%d') AS file_date, window_prediction AS forecast_window, model_type,
       ship_to_party, material,
       {render_each("sum(if(NOT isnan(forecast), forecast, 0)) FILTER (feature_forecasted = '{0}') AS {0}", TARGETS)}
FROM forecast_long WHERE {HAS_CODES} GROUP BY ALL
"""

LATEST_CLEAN_LINES = f"""
SELECT file_path, sheet_row, uploaded_at, country, report_type, file_name,
       strftime(month_start, '%Y%m01') AS file_date, {FILLED_REPORT_COLUMNS}
FROM {LATEST_DETAIL_LINES} WHERE month_start IS NOT NULL
"""

LATEST_FORECAST_TABLE = f"""
SELECT {SERIES_KEY}, origin_date, model_type, window_prediction,
       {render_each("first(amount ORDER BY exported_at DESC) FILTER (feature_forecasted = '{0}') AS {0}", TARGETS)},
       max(exported_at) AS last_exported_at
FROM (SELECT *, if(isnan(forecast), NULL, forecast) AS amount FROM forecast_long)
WHERE {HAS_CODES} AND feature_forecasted IN ({TARGET_NAMES})
GROUP BY ALL
"""

REFRESHED_FEATURES = f"""
WITH panel AS (
    SELECT {SERIES_KEY}, month_start,
           CASE WHEN max(loaded_at) < TIMESTAMPTZ '2021-01-01 00:00:00+00' THEN 'kept'
                WHEN min(loaded_at) < TIMESTAMPTZ '2021-01-01 00:00:00+00' THEN 'updated'
                ELSE 'inserted' END AS row_state,
           {render_each(SUM_TEMPLATE, [REVENUE])}
    FROM {ACTUAL_LINES} GROUP BY {SERIES_KEY}, month_start
)
SELECT *, coalesce(lag(n3p_net_revenue, 12) OVER w, 0) AS n3p_net_revenue_12,
       {render_each("lead(n3p_net_revenue, {0}) OVER w AS target_{0}_month", HORIZONS)}
FROM panel WINDOW w AS {SERIES_WINDOW}
"""
