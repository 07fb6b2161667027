"""DuckDB SQL fragments shared by multiple queries."""

from collections.abc import Iterable

from ledgercast.schema import (
    HORIZONS,
    MEASURES,
    REPORT_TEXT_COLUMNS,
    TARGETS,
    TREND_MEASURES,
)


def render_each(template: str, values: Iterable[object], separator: str = ", ") -> str:
    """Substitute each value for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("{0}", str(value)) for value in values)


UNION_ALL = "\nUNION ALL\n"
SERIES_KEY = "country, ship_to_party, material"
HAS_CODES = "ship_to_party IS NOT NULL AND material IS NOT NULL"
IS_DETAIL = "company_code IS DISTINCT FROM 'Result'"
IN_TRAINING_PERIOD = "month_start < DATE '2020-12-31'"
SERIES_WINDOW = f"(PARTITION BY {SERIES_KEY} ORDER BY month_start)"

ZERO_FILL_TEMPLATE = "coalesce(if(isnan({0}), NULL, {0}), 0)"
SUM_TEMPLATE = f"sum({ZERO_FILL_TEMPLATE}) AS {{0}}"
NAN_AS_NULL = render_each("if(isnan({0}), NULL, {0}) AS {0}", MEASURES)
FILLED_REPORT_COLUMNS = (
    render_each("coalesce({0}, '0') AS {0}", REPORT_TEXT_COLUMNS)
    + ", "
    + render_each(ZERO_FILL_TEMPLATE + " AS {0}", MEASURES)
)
TARGET_NAMES = render_each("'{0}'", TARGETS)

REPORT_DAY = """CASE WHEN regexp_full_match(file_date, '[0-9]{8}') AND file_date >= '0001'
    THEN try_strptime(file_date, '%Y%m%d')::DATE END"""

PERIOD_MONTH = r"""CASE WHEN regexp_full_match(fiscal_year_period, '0*([1-9]|1[0-2])\.[1-9][0-9]{0,3}')
    THEN make_date(rpad(split_part(fiscal_year_period, '.', 2), 4, '0')::INT,
                   split_part(fiscal_year_period, '.', 1)::INT, 1) END"""

IS_VALID_REPORT_PATH = "len(string_split(file_path, '/')) = 3"
PATH_COLUMNS = f"""if({IS_VALID_REPORT_PATH}, split_part(file_path, '/', 1), NULL) AS country,
    if({IS_VALID_REPORT_PATH}, split_part(file_path, '/', 2), NULL) AS report_type,
    if({IS_VALID_REPORT_PATH}, split_part(file_path, '/', 3), NULL) AS file_name"""

LATEST_DETAIL_LINES = f"""(
SELECT *, {PATH_COLUMNS}, {PERIOD_MONTH} AS month_start
FROM (FROM report_lines QUALIFY uploaded_at = max(uploaded_at) OVER (PARTITION BY file_path))
WHERE {IS_VALID_REPORT_PATH} AND {IS_DETAIL})"""

ACTUAL_LINES, PLAN_LINES = (
    f"""(SELECT *, date_trunc('month', {REPORT_DAY})::DATE AS month_start
FROM {table} WHERE {HAS_CODES} AND month_start IS NOT NULL)"""
    for table in ("pl_actuals", "pl_plans")
)

PANEL = f"(SELECT {SERIES_KEY}, month_start, {render_each(SUM_TEMPLATE, MEASURES)} FROM {ACTUAL_LINES} GROUP BY ALL)"

PANEL_WITH_RATIOS = f"""(
SELECT *, {render_each("{0} / nullif({0}_12 + 0.001::DOUBLE, 0) AS ratio_{0}", TREND_MEASURES)}
FROM (SELECT *, {render_each("coalesce(lag({0}, 12) OVER w, 0) AS {0}_12", TREND_MEASURES)}
      FROM {PANEL} WINDOW w AS {SERIES_WINDOW}))"""

LEAD_LABEL_COLUMNS = render_each(
    "lead(current_value, {0}) OVER w AS target_{0}_month", HORIZONS
)

LATEST_FORECASTS = f"""(
SELECT *, (date_trunc('month', origin_date) + to_months(window_prediction))::DATE AS target_month
FROM (FROM forecast_long
      QUALIFY row_number() OVER (
          PARTITION BY {SERIES_KEY}, origin_date, model_type, feature_forecasted, window_prediction
          ORDER BY exported_at DESC) = 1)
WHERE {HAS_CODES} AND NOT isnan(forecast))"""

FORECAST_OUTCOMES = f"""(
SELECT f.*, CASE feature_forecasted {render_each("WHEN '{0}' THEN {0}", TARGETS, " ")} END AS actual
FROM {LATEST_FORECASTS} f JOIN {PANEL} p USING ({SERIES_KEY})
WHERE p.month_start = f.target_month AND feature_forecasted IN ({TARGET_NAMES}))"""
