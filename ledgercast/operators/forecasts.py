"""Reshape forecasts between wide-by-horizon, long and wide-by-target formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.dates import parse_iso_date, add_horizon_months
from ledgercast.functions.missing import null_if_missing, zero_if_missing
from ledgercast.functions.names import parse_horizon
from ledgercast.operators.columns import get_columns_with_prefix, unpivot_column_groups
from ledgercast.operators.panel import has_codes
from ledgercast.schema import CODE_COLUMNS, FORECAST_KEY, FORECAST_ORIGIN_KEY, TARGETS


def with_parsed_origin(wide_df: DataFrame) -> DataFrame:
    """Parse the ``origin_date`` string from result files as a date; null unless it matches ``yyyy-MM-dd``."""
    return wide_df.withColumn("origin_date", parse_iso_date(F.col("origin_date")))


def unpivot_horizons(wide_df: DataFrame) -> DataFrame:
    """Unpivot the ``forecast_<h>`` columns to one row per horizon. Missing forecasts are kept as null."""
    horizons = {
        parse_horizon(name): [name]
        for name in get_columns_with_prefix(wide_df, "forecast_")
    }
    long_df = unpivot_column_groups(
        wide_df, FORECAST_ORIGIN_KEY, "window_prediction", ["forecast"], horizons
    )
    return long_df.withColumn("forecast", null_if_missing("forecast"))


def when_target(target: str, value: Column) -> Column:
    """Return ``value`` for forecasts of ``target``, and null otherwise."""
    return F.when(F.col("feature_forecasted") == target, value)


def get_target_value() -> Column:
    """Return the panel's value of the forecast measure, for forecasts joined to the panel."""
    return F.coalesce(*(when_target(target, F.col(target)) for target in TARGETS))


def pivot_targets(long_df: DataFrame) -> DataFrame:
    """Pivot to one column per target, matching the forecast table schema. Duplicate forecasts are summed.

    Conditional aggregation needs one shuffle, whereas ``pivot`` would need two.
    """
    target_sums = (
        F.sum(when_target(target, zero_if_missing("forecast"))).alias(target)
        for target in TARGETS
    )
    return (
        long_df.filter(has_codes())
        .groupBy(
            "country", "origin_date", "window_prediction", "model_type", *CODE_COLUMNS
        )
        .agg(*target_sums)
        .withColumn("origin_date", F.col("origin_date").cast("string"))
        .withColumnsRenamed(
            {"origin_date": "file_date", "window_prediction": "forecast_window"}
        )
    )


def filter_valid_forecasts(long_df: DataFrame) -> DataFrame:
    """Keep forecasts of the four targets that have both a customer and a product code."""
    return long_df.filter(has_codes() & F.col("feature_forecasted").isin(*TARGETS))


def with_target_month(long_df: DataFrame) -> DataFrame:
    """Add ``target_month``, the month being forecast."""
    return long_df.withColumn(
        "target_month",
        add_horizon_months(F.col("origin_date"), F.col("window_prediction")),
    )


def get_latest_forecasts(long_df: DataFrame) -> DataFrame:
    """Return the latest export of each forecast, with its ``target_month``.

    A missing value in the latest export acts as a tombstone, so the forecast is dropped.
    """
    latest_forecast = F.max_by(null_if_missing("forecast"), "exported_at").alias(
        "forecast"
    )
    latest_df = long_df.filter(has_codes()).groupBy(*FORECAST_KEY).agg(latest_forecast)
    return with_target_month(latest_df.filter(F.col("forecast").isNotNull()))
