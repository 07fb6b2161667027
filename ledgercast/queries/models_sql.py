"""DuckDB SQL for the model queries that don't require training."""

from ledgercast.queries.features_sql import STANDARD_LEVELS
from ledgercast.queries.ingest_sql import CSV_PANEL
from ledgercast.queries.shared_sql import (
    SERIES_WINDOW,
    PANEL,
    PANEL_WITH_RATIOS,
    SERIES_KEY,
    TARGET_NAMES,
    render_each,
)
from ledgercast.schema import HORIZONS, MEASURES, RATIOS, TARGETS

MODEL_OVERVIEW = r"""
WITH newest AS (
    SELECT model_name, count(*) OVER (PARTITION BY model_name) AS n_versions, model_version, run_id, model_path,
           training_context, if(isnan(rmse), NULL, rmse) AS rmse,
           nullif(lead(model_registry.rmse) OVER newest_first, 'NaN') AS previous_rmse,
           regexp_extract(model_name, '^model_([a-z]+)_(.+)_([0-9]{1,2})_month(?:\.pkl)?$', ['f', 't', 'h']) AS parts
    FROM model_registry WINDOW newest_first AS (PARTITION BY model_name ORDER BY model_version DESC)
    QUALIFY row_number() OVER newest_first = 1
), named AS (
    SELECT model_name, nullif(parts.f, '') AS model_type, nullif(parts.t, '') AS target_name,
           nullif(parts.h, '')::INT AS horizon, * EXCLUDE (model_name, parts)
    FROM newest
)
SELECT *, model_name IN (SELECT first(model_name ORDER BY rmse, model_name) FROM named
                         WHERE horizon IS NOT NULL AND rmse IS NOT NULL GROUP BY target_name, horizon) AS is_best
FROM named
"""

_LINEAR_FORECAST = f"""max(intercept) + coalesce(sum(if(isnan(weight), NULL, weight) * CASE feature
    {render_each("WHEN '{0}' THEN {0}", (*MEASURES, *RATIOS), " ")}
    ELSE (feature IN (product_dummy, customer_dummy, month_dummy))::DOUBLE END), 0)"""

REGISTERED_MODEL_FORECASTS = f"""
WITH cells AS (
    SELECT *, unnest(range(1, 13)) AS horizon
    FROM (SELECT *, unnest([{TARGET_NAMES}]) AS feature_forecasted
          FROM (SELECT *, {STANDARD_LEVELS} FROM {PANEL_WITH_RATIOS} WHERE month_start > DATE '2017-12-01'))
), terms AS (
    SELECT model_name, intercept, unnest(list_append(weights, NULL), recursive := true)
    FROM (FROM model_registry QUALIFY model_version = max(model_version) OVER (PARTITION BY model_name))
    WHERE NOT isnan(intercept) AND weights IS NOT NULL
), scored AS (
    SELECT {SERIES_KEY}, month_start AS origin_date, feature_forecasted, horizon,
           {_LINEAR_FORECAST} AS forecast
    FROM cells LEFT JOIN terms ON model_name = 'model_lasso_' || feature_forecasted || '_' || horizon || '_month.pkl'
    GROUP BY ALL
)
SELECT {SERIES_KEY}, origin_date, feature_forecasted,
       {render_each("max(forecast) FILTER (horizon = {0}) AS forecast_{0}", HORIZONS)}
FROM scored GROUP BY ALL
"""

CSV_EXPORT_FORECASTS = REGISTERED_MODEL_FORECASTS.replace(
    PANEL, f"(FROM ({CSV_PANEL}) WHERE report_type = 'Actuals')"
)

VERSION_ERRORS = f"""
WITH numbered AS (
    SELECT *, {STANDARD_LEVELS}, row_number() OVER {SERIES_WINDOW} AS place FROM {PANEL_WITH_RATIOS}
), outcomes AS (
    UNPIVOT (SELECT {SERIES_KEY}, place AS later_place, {render_each("{0}", TARGETS)} FROM numbered)
    ON {render_each("{0}", TARGETS)} INTO NAME target_name VALUE actual
), pairs AS (
    SELECT *, later_place - place AS horizon FROM numbered JOIN outcomes USING ({SERIES_KEY})
    WHERE month_start >= DATE '2021-01-01'
), versions AS (
    FROM model_registry
    JOIN (SELECT unnest([{TARGET_NAMES}]) AS target_name, range::INT AS horizon FROM range(1, 13))
      ON model_name = 'model_lasso_' || target_name || '_' || horizon || '_month.pkl'
), terms AS (
    SELECT target_name, horizon, model_version, intercept, unnest(list_append(weights, NULL), recursive := true)
    FROM versions WHERE NOT isnan(intercept) AND weights IS NOT NULL
), errors AS (
    SELECT target_name, horizon, model_version, {SERIES_KEY}, place, {_LINEAR_FORECAST} - max(actual) AS error
    FROM terms JOIN pairs USING (target_name, horizon) GROUP BY ALL
), scores AS (
    SELECT target_name, horizon::INT AS horizon, model_version, count(error) AS n_pairs,
           sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
    FROM versions LEFT JOIN errors USING (target_name, horizon, model_version) GROUP BY ALL
)
SELECT *, model_version = max(model_version) OVER (PARTITION BY target_name, horizon) AS is_newest,
       n_pairs > 0 AND row_number() OVER (
           PARTITION BY target_name, horizon ORDER BY round(rmse, 4) NULLS LAST, model_version DESC) = 1 AS is_best
FROM scores
"""
