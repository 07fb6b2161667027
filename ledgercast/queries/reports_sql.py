"""DuckDB SQL for the comparison reports, using plain joins where the Spark jobs avoid them."""

from ledgercast.queries.loading_sql import MELTED_FORECASTS
from ledgercast.queries.shared_sql import (
    ACTUAL_LINES,
    SERIES_WINDOW,
    FORECAST_OUTCOMES,
    HAS_CODES,
    IN_TRAINING_PERIOD,
    PANEL,
    PLAN_LINES,
    REPORT_DAY,
    SERIES_KEY,
    LATEST_FORECASTS,
    SUM_TEMPLATE,
    render_each,
)
from ledgercast.schema import MEASURES, REVENUE, TARGET_CAPTIONS, TARGETS

_TARGET_COLUMNS = render_each("{0}", TARGETS)
_UNPIVOT_TARGETS_CLAUSE = f"ON {_TARGET_COLUMNS} INTO NAME measure_name VALUE amount"
_RMSE = "sqrt(avg((forecast - actual) ** 2))"
_R2 = """CASE WHEN max(actual) - min(actual) >= 0.005
    THEN 1 - sum((forecast - actual) ** 2) / (var_pop(actual) * count(*)) END"""
_COMPARISON_FILTER = (
    "country IN ('CAN', 'MEX', 'US') AND report_date >= DATE '2018-01-01'"
)


def _build_component_unpivot_sql(relation: str, value_column: str) -> str:
    sums = ", ".join(
        f'sum({name}) FILTER (NOT isnan({name})) AS "{TARGET_CAPTIONS[name]}"'
        for name in TARGETS
    )
    return f"""UNPIVOT (
        SELECT CASE country WHEN 'CAN' THEN 'Canada' WHEN 'MEX' THEN 'Mexico' WHEN 'US' THEN 'USA' ELSE country END
                   AS country,
               {REPORT_DAY} AS report_date, ship_to_party, material, {sums}
        FROM {relation} WHERE {_COMPARISON_FILTER}
        GROUP BY 1, 2, 3, 4
    ) ON {render_each('"{0}"', TARGET_CAPTIONS.values())} INTO NAME component VALUE {value_column}"""


ACTUALS_VS_BUDGET = f"""
WITH a AS ({_build_component_unpivot_sql("pl_actuals", "actuals")}),
     p AS ({_build_component_unpivot_sql("(FROM pl_plans WHERE report_type = 'LE0')", "le0")}),
     dashed_a AS (SELECT *, [coalesce(ship_to_party, '-'), coalesce(material, '-')] AS codes FROM a),
     dashed_p AS (SELECT *, [coalesce(ship_to_party, '-'), coalesce(material, '-')] AS codes FROM p)
SELECT dashed_a.* EXCLUDE (codes), le0 FROM dashed_a LEFT JOIN dashed_p USING (country, report_date, component, codes)
UNION ALL BY NAME
FROM p ANTI JOIN a USING (country, report_date, component, ship_to_party, material)
"""

ALL_ACTUALS_VS_BUDGET = ACTUALS_VS_BUDGET.replace(
    _COMPARISON_FILTER, "report_date IS NOT NULL"
)

MONTHLY_BY_SOURCE = f"""
SELECT country, source_type, month_start, ship_to_party, material, {render_each(SUM_TEMPLATE, TARGETS)}
FROM (
    SELECT 'Actuals' AS source_type, * FROM {ACTUAL_LINES}
    UNION ALL BY NAME
    SELECT report_type AS source_type, * FROM {PLAN_LINES} WHERE report_type IN ('LE0', 'LE3')
    UNION ALL BY NAME
    SELECT model_type AS source_type, {SERIES_KEY}, make_date(year(origin_date) + 1, window_prediction, 1) AS month_start,
           {render_each("if(feature_forecasted = '{0}', forecast, 0) AS {0}", TARGETS)}
    FROM ({MELTED_FORECASTS})
    WHERE {HAS_CODES} AND model_type IN ('lasso', 'gbm', 'xgboost') AND origin_date IN ('2019-12-01', '2020-12-01')
)
GROUP BY ALL
"""

_AMOUNTS_BY_SOURCE = f"(UNPIVOT ({MONTHLY_BY_SOURCE}) {_UNPIVOT_TARGETS_CLAUSE})"
_CHART_SOURCES = ("actuals", "le0", "le3", "lasso", "gbm", "xgboost")

CHART_TABLES = f"""
SELECT country, measure_name, month_start, {render_each("sum(if(lower(source_type) = '{0}', amount, 0)) AS {0}", _CHART_SOURCES)}
FROM {_AMOUNTS_BY_SOURCE} GROUP BY ALL
"""

_SOURCES_VS_ACTUALS = f"""(
SELECT *, amount AS forecast, count(*) OVER cell AS n_sources,
       max(amount) FILTER (source_type = 'Actuals') OVER cell AS actual
FROM {_AMOUNTS_BY_SOURCE} WINDOW cell AS (PARTITION BY {SERIES_KEY}, month_start, measure_name))"""

ACCURACY_BY_SOURCE = f"""
SELECT country, source_type, measure_name, year(month_start)::INT AS report_year, count(*) AS n_cells,
       {_RMSE} AS rmse, if(sum(abs(actual)) < 0.005, NULL, sum(abs(forecast - actual)) / sum(abs(actual))) AS wape
FROM {_SOURCES_VS_ACTUALS} WHERE n_sources = 6 AND source_type <> 'Actuals' GROUP BY 1, 2, 3, 4
"""

BEST_FAMILY_PER_SERIES = f"""
SELECT *, count(*) OVER (PARTITION BY {SERIES_KEY}, measure_name)::INT AS n_models
FROM (SELECT {SERIES_KEY}, measure_name, source_type AS best_model, {_RMSE} AS rmse, count(*) AS n_months
      FROM {_SOURCES_VS_ACTUALS} WHERE actual IS NOT NULL AND source_type IN ('lasso', 'gbm', 'xgboost')
      GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY {SERIES_KEY}, measure_name ORDER BY round(rmse, 4), best_model) = 1
"""

PLAN_COVERAGE = f"""
WITH planned AS (
    SELECT {SERIES_KEY}, report_type, month_start, {render_each(SUM_TEMPLATE, [REVENUE])} FROM {PLAN_LINES} GROUP BY ALL
), sold AS (
    FROM {PANEL} JOIN (SELECT DISTINCT country, report_type, month_start FROM planned) USING (country, month_start)
), pairs AS (
    SELECT country, report_type, month_start, planned.n3p_net_revenue AS plan, sold.n3p_net_revenue AS actual
    FROM planned FULL JOIN sold USING ({SERIES_KEY}, report_type, month_start)
)
SELECT country, report_type, month_start, count(plan + actual) AS n_both,
       count(*) FILTER (actual IS NULL) AS n_plan_only, count(*) FILTER (plan IS NULL) AS n_actual_only,
       sum(if(actual IS NULL, plan, 0)) AS unsold_plan_revenue, sum(if(plan IS NULL, actual, 0)) AS unplanned_revenue
FROM pairs GROUP BY ALL
"""

_BUDGET_COMPARISON = f"""(
SELECT *, year(month_start)::INT AS report_year, if(source_type = 'Actuals', amount, 0) AS actual,
       if(source_type = 'LE0', amount, 0) AS plan
FROM {_AMOUNTS_BY_SOURCE} WHERE source_type IN ('Actuals', 'LE0') AND month_start >= DATE '2018-01-01')"""

YTD_VARIANCE = f"""
SELECT country, ship_to_party, measure_name, month_start, round(actual, 2) AS actuals, round(plan, 2) AS le0,
       round(sum(actual) OVER ytd, 2) AS actuals_ytd, round(sum(plan) OVER ytd, 2) AS le0_ytd,
       round(sum(actual - plan) OVER ytd, 2) AS variance_ytd
FROM (SELECT country, ship_to_party, measure_name, month_start, sum(actual) AS actual, sum(plan) AS plan
      FROM {_BUDGET_COMPARISON} GROUP BY 1, 2, 3, 4)
WINDOW ytd AS (PARTITION BY country, ship_to_party, measure_name, year(month_start) ORDER BY month_start)
"""

LARGEST_VARIANCES = f"""
WITH income AS (FROM {_BUDGET_COMPARISON} WHERE measure_name = 'operating_income'), customers AS (
    SELECT country, report_year, ship_to_party, round(sum(actual), 2) AS actuals, round(sum(plan), 2) AS le0,
           round(sum(actual - plan), 2) AS plan_variance
    FROM income GROUP BY ALL
), main AS (
    FROM (SELECT country, report_year, ship_to_party, material AS main_material,
                 round(sum(actual - plan), 2) AS material_variance
          FROM income GROUP BY ALL)
    QUALIFY row_number() OVER (
        PARTITION BY country, report_year, ship_to_party ORDER BY abs(material_variance) DESC, main_material) = 1
)
SELECT country, report_year,
       row_number() OVER (PARTITION BY country, report_year ORDER BY abs(plan_variance) DESC, ship_to_party)::INT
           AS variance_rank,
       ship_to_party, actuals, le0, plan_variance, main_material, material_variance
FROM customers JOIN main USING (country, report_year, ship_to_party)
QUALIFY variance_rank <= 10
"""

PRICE_VOLUME_BRIDGE = f"""
WITH cells AS (
    SELECT country, month_start, tons.actual AS q, tons.plan AS q0, usd.actual AS r, usd.plan AS r0,
           abs(q0) > 0.005 AS planned, abs(q) > 0.005 AS sold
    FROM (SELECT {SERIES_KEY}, month_start, sum(actual) AS actual, sum(plan) AS plan FROM {_BUDGET_COMPARISON}
          WHERE measure_name = 'p3_sales_qty_total_mt' GROUP BY ALL) tons
    JOIN (SELECT {SERIES_KEY}, month_start, sum(actual) AS actual, sum(plan) AS plan FROM {_BUDGET_COMPARISON}
          WHERE measure_name = 'n3p_net_revenue' GROUP BY ALL) usd USING ({SERIES_KEY}, month_start)
)
SELECT country, month_start, sum(r) AS actuals, sum(r0) AS le0,
       sum(if(planned AND sold, (q - q0) * r0 / q0, 0)) AS volume_effect,
       sum(if(planned AND sold, (r / q - r0 / q0) * q, 0)) AS price_effect,
       sum(if(planned, 0, r - r0)) AS unplanned_effect, sum(if(planned AND NOT sold, r - r0, 0)) AS unsold_effect
FROM cells GROUP BY ALL
"""

PLAN_ROUND_COMPARISON = f"""
SELECT {SERIES_KEY}, month_start, measure_name,
       {render_each("max(amount) FILTER (lower(report_type) = '{0}') AS {0}", ("le0", "le2", "le3"))},
       max(report_type) AS latest_round, arg_max(amount, report_type) AS latest_value,
       round(latest_value - le0, 2) AS drift
FROM (UNPIVOT (SELECT {SERIES_KEY}, month_start, report_type, {render_each(SUM_TEMPLATE, TARGETS)} FROM {PLAN_LINES}
               WHERE report_type IN ('LE0', 'LE2', 'LE3') GROUP BY ALL) {_UNPIVOT_TARGETS_CLAUSE})
GROUP BY {SERIES_KEY}, month_start, measure_name
"""

YEARLY_STATEMENT = f"""
WITH cells AS (
    SELECT year({REPORT_DAY})::INT AS report_year, country, coalesce(bpc_product, '0') AS family,
           unnest(range(1, {len(MEASURES) + 1})) AS line_position, unnest([{render_each("{0}", MEASURES)}]) AS cell
    FROM pl_actuals
), levels AS (
    SELECT 'product' AS total_level, * FROM cells
    UNION ALL SELECT 'country', * REPLACE ('All' AS family) FROM cells
    UNION ALL SELECT 'group', * REPLACE ('All' AS family, 'All' AS country) FROM cells
)
SELECT total_level, report_year, country, family AS bpc_product, line_position, component, statement_section,
       count(*) AS n_values, sum(cell) AS amount
FROM levels LEFT JOIN pl_components USING (line_position)
WHERE report_year IS NOT NULL AND NOT isnan(cell)
GROUP BY ALL
"""

ACCURACY_BY_HORIZON = f"""
SELECT country, model_type, feature_forecasted, window_prediction, count(*) AS n_pairs, {_RMSE} AS rmse,
       avg(abs(forecast - actual)) AS mae, {_R2} AS r2
FROM {FORECAST_OUTCOMES} GROUP BY 1, 2, 3, 4
"""

FORECAST_REVISIONS = f"""
SELECT {SERIES_KEY}, model_type, feature_forecasted, target_month, origin_date,
       lag(origin_date) OVER w AS previous_origin_date, lag(forecast) OVER w AS previous_forecast, forecast,
       forecast - lag(forecast) OVER w AS revision
FROM {LATEST_FORECASTS}
WINDOW w AS (PARTITION BY {SERIES_KEY}, model_type, feature_forecasted, target_month ORDER BY origin_date)
QUALIFY previous_origin_date IS NOT NULL
"""

BASELINE_ACCURACY = f"""
WITH numbered AS (
    UNPIVOT (SELECT {SERIES_KEY}, month_start, row_number() OVER {SERIES_WINDOW} AS n, {_TARGET_COLUMNS} FROM {PANEL})
    {_UNPIVOT_TARGETS_CLAUSE}
), pairs AS (
    SELECT {SERIES_KEY}, measure_name, (later.n - origin.n)::INT AS horizon, later.n - 12 AS n, later.amount AS actual,
           origin.amount AS own
    FROM numbered origin JOIN numbered later USING ({SERIES_KEY}, measure_name)
    WHERE later.n - origin.n BETWEEN 1 AND 12 AND origin.{IN_TRAINING_PERIOD}
), forecasts AS (
    SELECT *, 'last' AS baseline, own AS forecast FROM pairs
    UNION ALL
    SELECT pairs.*, 'seasonal', amount FROM pairs JOIN numbered USING ({SERIES_KEY}, measure_name, n)
)
SELECT country, measure_name AS target_name, baseline, horizon, count(*) AS n_pairs, {_RMSE} AS rmse, {_R2} AS r2
FROM forecasts GROUP BY 1, 2, 3, 4
"""

TOP_CODES = f"""
WITH panel AS (FROM {PANEL} WHERE {IN_TRAINING_PERIOD}), revenues AS (
    SELECT country, 'material' AS code_kind, material AS code, round(sum(n3p_net_revenue), 2) AS revenue
    FROM panel GROUP BY ALL
    UNION ALL
    SELECT country, 'customer', ship_to_party, round(sum(n3p_net_revenue), 2) FROM panel GROUP BY ALL
)
SELECT country, code_kind, row_number() OVER w::INT AS code_rank, code, revenue,
       EXISTS (FROM category_lists l WHERE l.code = r.code AND l.code_kind = r.code_kind
               AND list_name = if(country = 'Brazil', 'brazil', 'standard')) AS is_listed
FROM revenues r WINDOW w AS (PARTITION BY country, code_kind ORDER BY revenue DESC, code)
QUALIFY code_rank <= if(code_kind = 'material', 10, 4)
"""

OUTLOOK_BY_CLOSE = f"""
WITH sold AS (UNPIVOT (SELECT country, month_start, {_TARGET_COLUMNS} FROM {PANEL}) {_UNPIVOT_TARGETS_CLAUSE}),
planned AS (
    UNPIVOT (SELECT {SERIES_KEY}, month_start, {render_each(SUM_TEMPLATE, TARGETS)} FROM {PLAN_LINES}
             WHERE report_type = 'LE0' GROUP BY ALL) {_UNPIVOT_TARGETS_CLAUSE}
), closes AS (
    SELECT *, row_number() OVER (ORDER BY country, closed_month, model_type, measure_name) AS close_no
    FROM (SELECT DISTINCT country, month_start AS closed_month, unnest(['lasso', 'gbm', 'xgboost']) AS model_type,
                          measure_name FROM sold)
), picked AS (
    SELECT close_no, ship_to_party, material, target_month AS month_start, arg_max(forecast, origin_date) AS amount
    FROM closes c JOIN {LATEST_FORECASTS} f USING (country, model_type)
    WHERE feature_forecasted = measure_name AND date_trunc('month', origin_date) <= closed_month
      AND target_month > closed_month AND year(target_month) = year(closed_month)
    GROUP BY ALL
), budget AS (
    FROM closes JOIN planned USING (country, measure_name) WHERE year(month_start) = year(closed_month)
), parts AS (
    SELECT close_no, 'forecast' AS part, amount FROM picked
    UNION ALL SELECT close_no, 'year', amount FROM budget
    UNION ALL SELECT close_no, 'plan', amount
    FROM budget ANTI JOIN picked USING (close_no, ship_to_party, material, month_start) WHERE month_start > closed_month
    UNION ALL SELECT close_no, 'actual', amount FROM closes JOIN sold USING (country, measure_name)
    WHERE month_start <= closed_month AND year(month_start) = year(closed_month)
)
SELECT country, closed_month, model_type, measure_name, count(*) FILTER (part = 'forecast') AS n_forecasts,
       sum(if(part = 'actual', amount, 0)) AS actuals_ytd, sum(if(part = 'forecast', amount, 0)) AS forecast_rest,
       sum(if(part = 'plan', amount, 0)) AS plan_rest, sum(if(part <> 'year', amount, 0)) AS outlook,
       sum(if(part = 'year', amount, 0)) AS le0_year
FROM closes JOIN parts USING (close_no) GROUP BY ALL
"""
