"""Lag and lead window operations over each time series in the panel.

All operators share one window, so combining them costs one shuffle and one sort. Offsets are in rows, not
months: the row after a gap is still one step ahead. Use ``fill_calendar_gaps`` to align rows with months.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.dates import month_index
from ledgercast.operators.columns import unpivot_column_groups
from ledgercast.schema import HORIZONS, LABEL_COLUMNS, SERIES_KEY, TREND_MEASURES

ROWS_PER_YEAR = 12
# Added to the denominator to avoid division by zero when the year-ago value is 0.
RATIO_EPSILON = 0.001

_SERIES_PARTITION = f"PARTITION BY {', '.join(SERIES_KEY)}"
SERIES_WINDOW = f"OVER ({_SERIES_PARTITION} ORDER BY month_start)"


def with_lead_values(
    panel_df: DataFrame, targets: Sequence[str], horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Add ``ahead_<h>``: an array of the target values h rows later, or null past the end of the series."""
    values_sql = f"array({', '.join(targets)})"
    return panel_df.selectExpr(
        "*",
        *(f"lead({values_sql}, {h}) {SERIES_WINDOW} AS ahead_{h}" for h in horizons),
    )


def with_labels(panel_df: DataFrame, target: str) -> DataFrame:
    """Add the label columns ``target_1_month`` to ``target_12_month`` for one target."""
    leads = (
        f"lead({target}, {h}) {SERIES_WINDOW} AS {name}"
        for h, name in zip(HORIZONS, LABEL_COLUMNS)
    )
    return panel_df.selectExpr("*", *leads)


def unpivot_target_labels(
    panel_df: DataFrame,
    targets: Sequence[str],
    id_columns: Sequence[str],
    **column_templates: str,
) -> DataFrame:
    """Unpivot the output of ``with_lead_values`` to one row per ``target_name``, with that target's twelve labels.

    ``column_templates`` adds target-specific columns. Each value is a source column name with ``{}`` as a
    placeholder for the target, such as ``value_12="{}_12"``.
    """
    groups = {
        target: [
            *(template.format(target) for template in column_templates.values()),
            *(f"ahead_{h}[{index}]" for h in HORIZONS),
        ]
        for index, target in enumerate(targets)
    }
    return unpivot_column_groups(
        panel_df, id_columns, "target_name", [*column_templates, *LABEL_COLUMNS], groups
    )


def with_remaining_row_count(panel_df: DataFrame) -> DataFrame:
    """Add ``rows_ahead``, the number of later rows in the series, which is the longest horizon with a label."""
    return panel_df.selectExpr(
        "*",
        f"row_number() OVER ({_SERIES_PARTITION} ORDER BY month_start DESC) - 1 AS rows_ahead",
    )


def with_year_ago_lags(
    panel_df: DataFrame, measures: Sequence[str] = TREND_MEASURES
) -> DataFrame:
    """Add ``<measure>_12``, the value twelve rows earlier, or 0 for the first twelve rows of a series."""
    lags = (
        f"coalesce(lag({name}, {ROWS_PER_YEAR}) {SERIES_WINDOW}, 0D) AS {name}_12"
        for name in measures
    )
    return panel_df.selectExpr("*", *lags)


def with_year_ago_ratios(
    panel_df: DataFrame, measures: Sequence[str] = TREND_MEASURES
) -> DataFrame:
    """Add the year-ago lags and ``ratio_<measure>``, which is null if its denominator is 0."""
    ratios = (
        f"try_divide({name}, {name}_12 + {RATIO_EPSILON}D) AS ratio_{name}"
        for name in measures
    )
    return with_year_ago_lags(panel_df, measures).selectExpr("*", *ratios)


def fill_calendar_gaps(panel_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add a zero-filled row, flagged ``is_filled``, for each missing month within a series."""
    spans_df = panel_df.withColumn(
        "month", month_index(F.col("month_start"))
    ).selectExpr(
        "*", f"coalesce(lead(month) {SERIES_WINDOW} - month, 1) AS months_to_next"
    )
    return spans_df.selectExpr(
        "*", "explode(sequence(0, months_to_next - 1)) AS step"
    ).selectExpr(
        *SERIES_KEY,
        "add_months(month_start, step) AS month_start",
        "step > 0 AS is_filled",
        *(f"if(step = 0, {name}, 0D) AS {name}" for name in measures),
    )


def profile_series_gaps(panel_df: DataFrame) -> DataFrame:
    """Compute gap statistics per series, including how many year-ago lags the gaps shift to the wrong month."""
    gaps_df = panel_df.withColumn(
        "month", month_index(F.col("month_start"))
    ).selectExpr(
        "*",
        f"coalesce(month - lag(month) {SERIES_WINDOW} - 1, 0L) AS gap",
        f"month - lag(month, {ROWS_PER_YEAR}) {SERIES_WINDOW} AS lag_months",
    )
    return gaps_df.groupBy(*SERIES_KEY).agg(
        F.min("month_start").alias("first_month"),
        F.max("month_start").alias("last_month"),
        F.count("*").alias("n_months"),
        F.count_if(F.col("gap") > 0).alias("n_gaps"),
        F.sum("gap").alias("n_missing_months"),
        F.max("gap").alias("longest_gap"),
        F.count_if(F.col("lag_months") != ROWS_PER_YEAR).alias("n_shifted_lags"),
    )
