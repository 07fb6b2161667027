"""DuckDB reference SQL for the panel and feature queries."""

from ledgercast.queries.shared_sql import (
    ACTUAL_LINES,
    SERIES_WINDOW,
    IN_TRAINING_PERIOD,
    LEAD_LABEL_COLUMNS,
    PANEL,
    PANEL_WITH_RATIOS,
    SERIES_KEY,
    UNION_ALL,
    render_each,
)
from ledgercast.schema import (
    COSTS,
    HORIZONS,
    LABEL_COLUMNS,
    MEASURES,
    NUMERIC_INPUTS,
    QUANTITIES,
    RATIOS,
    TARGETS,
    TREND_MEASURES,
)

_UNPIVOTED_TARGETS = render_each(
    "SELECT *, '{0}' AS target_name, {0} AS current_value FROM wide", TARGETS, UNION_ALL
)
_TARGET_WINDOW = f"(PARTITION BY {SERIES_KEY}, target_name ORDER BY month_start)"
_INPUTS = (
    render_each("{0}", (*QUANTITIES, *COSTS))
    + ", "
    + render_each("coalesce({0}, 0) AS {0}", RATIOS)
)
_NULLABLE_PANEL = f"""(
SELECT {SERIES_KEY}, month_start, {render_each("sum({0}) FILTER (NOT isnan({0})) AS {0}", MEASURES)}
FROM {ACTUAL_LINES} GROUP BY ALL)"""


def _build_levels_sql(list_name_sql: str) -> str:
    def build_level_sql(column: str, code_kind: str) -> str:
        codes_sql = f"SELECT code FROM category_lists WHERE code_kind = '{code_kind}' AND list_name = {list_name_sql}"
        return f"if({column} IN ({codes_sql}), {column}, 'other')"

    return f"""'c_commercial_name_' || {build_level_sql("material", "material")} AS product_dummy,
        'c_ship_' || {build_level_sql("ship_to_party", "customer")} AS customer_dummy,
        'c_month_' || strftime(month_start, '%m') AS month_dummy"""


STANDARD_LEVELS = _build_levels_sql("'standard'")
_DUMMY_COLUMNS = ("product_dummy", "customer_dummy", "month_dummy")

MONTHLY_PANEL = f"FROM {PANEL}"

LEAD_LABELS = f"""
WITH wide AS {PANEL}
SELECT {SERIES_KEY}, month_start, target_name, current_value, {LEAD_LABEL_COLUMNS}
FROM ({_UNPIVOTED_TARGETS}) WINDOW w AS {_TARGET_WINDOW}
"""

CALENDAR_LABELS = f"""
WITH panel AS {PANEL}, calendar AS (
    SELECT {SERIES_KEY}, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM panel GROUP BY {SERIES_KEY}
), wide AS (
    SELECT {SERIES_KEY}, month_start, new_cogs IS NULL AS is_filled, {render_each("coalesce({0}, 0) AS {0}", TARGETS)}
    FROM calendar LEFT JOIN panel USING ({SERIES_KEY}, month_start)
)
SELECT {SERIES_KEY}, month_start, target_name, is_filled, current_value,
       coalesce(lag(current_value, 12) OVER w, 0) AS value_12, {LEAD_LABEL_COLUMNS}
FROM ({_UNPIVOTED_TARGETS}) WINDOW w AS {_TARGET_WINDOW}
"""

YEAR_AGO_RATIOS = f"""
SELECT {SERIES_KEY}, month_start, strftime(month_start, '%m') AS month_text, {render_each("{0}_12", TREND_MEASURES)},
       {render_each("{0}", RATIOS)}
FROM {PANEL_WITH_RATIOS}
"""

GAP_PROFILE = f"""
SELECT {SERIES_KEY}, min(month_start) AS first_month, max(month_start) AS last_month, count(*) AS n_months,
       count(*) FILTER (step > 1) AS n_gaps, coalesce(sum(step - 1), 0)::BIGINT AS n_missing_months,
       coalesce(max(step - 1), 0) AS longest_gap, count(*) FILTER (reach <> 12) AS n_shifted_lags
FROM (SELECT *, datediff('month', lag(month_start) OVER w, month_start) AS step,
             datediff('month', lag(month_start, 12) OVER w, month_start) AS reach
      FROM {PANEL} WINDOW w AS {SERIES_WINDOW})
GROUP BY ALL
"""

NULL_FRACTIONS = f"""
WITH labelled AS (
    SELECT *, {render_each("lead(n3p_net_revenue, {0}) OVER w AS target_{0}_month", HORIZONS)}
    FROM {_NULLABLE_PANEL} WINDOW w AS {SERIES_WINDOW}
)
SELECT country, column_name, count(*) AS n_rows, count(*) FILTER (amount IS NULL) AS n_missing,
       n_missing / n_rows AS missing_share,
       10 * n_missing <= 3 * n_rows OR starts_with(column_name, 'target_') AS is_kept
FROM labelled UNPIVOT INCLUDE NULLS (amount FOR column_name IN ({render_each("{0}", (*MEASURES, *LABEL_COLUMNS))}))
GROUP BY country, column_name
"""

FILLED_QUANTITIES = f"""
SELECT {SERIES_KEY}, month_start, coalesce(p.sales_qty_total_mt, 0) AS sales_qty_total_mt,
       coalesce(p.p3_sales_qty_total_mt, p.sales_qty_total_mt, 0) AS p3_sales_qty_total_mt,
       coalesce(p.n3p_net_revenue, 0) AS n3p_net_revenue, coalesce(p.p3_freight_usd, 0) AS p3_freight_usd,
       p.p3_sales_qty_total_mt IS NULL AS used_fallback
FROM {_NULLABLE_PANEL} p
"""

COUNTRY_DUMMIES = f"""
SELECT {SERIES_KEY}, month_start, {render_each("nullif({0}, min({0}) OVER (PARTITION BY country)) AS {0}", _DUMMY_COLUMNS)}
FROM (SELECT *, {_build_levels_sql("if(country = 'Brazil', 'brazil', 'standard')")} FROM {PANEL})
"""

FEATURE_TABLE = f"""
WITH wide AS (SELECT *, {STANDARD_LEVELS} FROM {PANEL_WITH_RATIOS})
SELECT {SERIES_KEY}, month_start, target_name, {_INPUTS}, {render_each("nullif({0}, min({0}) OVER ()) AS {0}", _DUMMY_COLUMNS)},
       {LEAD_LABEL_COLUMNS}
FROM ({_UNPIVOTED_TARGETS}) WINDOW w AS {_TARGET_WINDOW} QUALIFY {IN_TRAINING_PERIOD}
"""

SCALED_INPUTS = f"""
WITH inputs AS (SELECT {SERIES_KEY}, month_start, {_INPUTS} FROM {PANEL_WITH_RATIOS}), ranges AS (
    SELECT {render_each("min({0}) AS low_{0}, max({0}) AS high_{0}", NUMERIC_INPUTS)} FROM inputs WHERE {IN_TRAINING_PERIOD}
)
SELECT {SERIES_KEY}, month_start,
       {render_each("({0} - low_{0}) / if(high_{0} = low_{0}, 1, high_{0} - low_{0}) AS {0}", NUMERIC_INPUTS)}
FROM inputs, ranges
"""

LABELLED_ROW_COUNTS = f"""
WITH panel AS (
    SELECT *, count(*) OVER (PARTITION BY {SERIES_KEY}) - row_number() OVER {SERIES_WINDOW} AS later_rows FROM {PANEL}
), by_horizon AS (
    SELECT *, unnest(range(1, 13))::INT AS horizon FROM panel
)
SELECT country, horizon, count(*) FILTER ({IN_TRAINING_PERIOD} AND later_rows >= horizon) AS n_rows,
       count(DISTINCT (ship_to_party, material)) FILTER ({IN_TRAINING_PERIOD} AND later_rows >= horizon) AS n_series,
       n_rows > 0 AS is_trainable
FROM by_horizon GROUP BY country, horizon
"""
