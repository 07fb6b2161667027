"""The monthly panel: report lines aggregated by country, customer, product and month.

Map-side partial aggregation runs before the shuffle, so a customer or series with most of the lines does not
cause skew. After aggregation a series has at most one row per month, which bounds the size of every window
over it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.dates import add_days, parse_compact_date, month_start
from ledgercast.functions.missing import sum_or_null, totals
from ledgercast.operators.columns import with_non_null_column
from ledgercast.schema import MEASURES, PANEL_KEY

RUN_DATE = date(2020, 1, 1)
TRAINING_DAYS_AFTER_RUN_DATE = 365


def has_codes() -> Column:
    """True for rows with non-null customer and product codes."""
    return F.col("ship_to_party").isNotNull() & F.col("material").isNotNull()


def has_valid_panel_key() -> Column:
    """True for lines with a non-null customer code, product code and month."""
    return has_codes() & F.col("month_start").isNotNull()


def is_reported_since(start_date: date) -> Column:
    """True for lines whose ``file_date``, if valid, is on or after ``start_date``.

    Comparing as strings allows predicate pushdown.
    """
    return F.col("file_date") >= f"{start_date:%Y%m%d}"


def with_report_date(lines_df: DataFrame) -> DataFrame:
    """Parse ``file_date`` (``yyyyMMdd``) into ``report_date``, dropping actual or plan lines where it is invalid."""
    return with_non_null_column(
        lines_df, "report_date", parse_compact_date(F.col("file_date"))
    )


def filter_panel_lines(lines_df: DataFrame) -> DataFrame:
    """Keep the actual or plan lines with a valid panel key, and add ``month_start``."""
    return with_non_null_column(
        lines_df.filter(has_codes()),
        "month_start",
        month_start(parse_compact_date(F.col("file_date"))),
    )


def sum_measures(
    lines_df: DataFrame,
    measures: Sequence[str] = MEASURES,
    keys: Sequence[str] = PANEL_KEY,
) -> DataFrame:
    """Sum the measures per key, treating missing values as 0."""
    return lines_df.groupBy(*keys).agg(*totals(measures))


def build_monthly_panel(
    lines_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Aggregate actual or plan lines into the panel. Sums are never null, and months without lines have no row."""
    return sum_measures(filter_panel_lines(lines_df), measures)


def get_panel_keys(lines_df: DataFrame) -> DataFrame:
    """Return the distinct panel keys, without measures."""
    return filter_panel_lines(lines_df).select(*PANEL_KEY).distinct()


def build_nullable_panel(
    lines_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Build the panel with null instead of 0 where a measure is missing from all of a month's lines."""
    return (
        filter_panel_lines(lines_df)
        .groupBy(*PANEL_KEY)
        .agg(*(sum_or_null(name).alias(name) for name in measures))
    )


def is_before_cutoff(run_date: date = RUN_DATE) -> Column:
    """True for panel rows before the training cutoff, which is 365 days after the run date."""
    cutoff = add_days(F.lit(run_date.isoformat()), TRAINING_DAYS_AFTER_RUN_DATE)
    return F.col("month_start") < cutoff.cast("date")
