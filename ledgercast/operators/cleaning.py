"""Cleaning rules for raw report lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.dates import format_file_date, period_month_start
from ledgercast.functions.names import parse_path_segments
from ledgercast.schema import MEASURES, REPORT_TEXT_COLUMNS

# Reports mark total lines with this value in place of a company code.
TOTAL_LINE_MARKER = "Result"
BAD_PATH = "bad_path"
BAD_PERIOD = "bad_period"
UNREADABLE = "unreadable"


def is_total_line() -> Column:
    """True for a report's total lines. Null-safe: a null company code gives false."""
    return F.col("company_code").eqNullSafe(TOTAL_LINE_MARKER)


def drop_total_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(~is_total_line())


def with_path_columns(df: DataFrame) -> DataFrame:
    """Add ``country``, ``report_type`` and ``file_name`` parsed from ``file_path``; null if its depth is wrong."""
    return df.withColumns(parse_path_segments(F.col("file_path")))


def filter_valid_report_paths(df: DataFrame) -> DataFrame:
    """Keep rows whose path matches ``country/report_type/file_name``, and add those three columns."""
    return with_path_columns(df).filter(F.col("country").isNotNull())


def with_report_month(lines_df: DataFrame) -> DataFrame:
    """Add ``month_start`` and ``file_date`` from each line's fiscal period; null if the period is invalid."""
    dated_df = lines_df.withColumn(
        "month_start", period_month_start(F.col("fiscal_year_period"))
    )
    return dated_df.withColumn("file_date", format_file_date(F.col("month_start")))


def fill_missing_values(lines_df: DataFrame) -> DataFrame:
    """Fill missing measures with 0 and missing text with ``'0'``."""
    return lines_df.fillna(0.0, list(MEASURES)).fillna("0", list(REPORT_TEXT_COLUMNS))


def clean_lines(lines_df: DataFrame) -> DataFrame:
    """Drop total lines, add the path and month columns, and fill missing values.

    Rejected lines stay in the result with a ``reason`` and must not be loaded. Valid lines have a null ``reason``.
    """
    cleaned_df = fill_missing_values(
        with_report_month(with_path_columns(drop_total_lines(lines_df)))
    )
    reject_reason = F.when(F.col("country").isNull(), BAD_PATH).when(
        F.col("month_start").isNull(), BAD_PERIOD
    )
    return cleaned_df.withColumn("reason", reject_reason)
