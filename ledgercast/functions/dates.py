"""Date parsing and calendar arithmetic. Invalid date strings return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fiscal periods have the format month.year. When stored as a number, the year loses its trailing zeros.
_PERIOD_PATTERN = r"\A0*(1[0-2]|[1-9])\.([0-9]{1,4})\z"
_COMPACT_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
FIRST_REPORTED_YEAR = 2016
_SECONDS_PER_DAY = 86_400


def parse_compact_date(date_str: Column) -> Column:
    """Parse a date in strict ``yyyyMMdd`` format."""
    iso_str = F.concat_ws(
        "-", date_str.substr(1, 4), date_str.substr(5, 2), date_str.substr(7, 2)
    )
    return F.when(date_str.rlike(_COMPACT_DATE_PATTERN), iso_str.try_cast("date"))


def parse_iso_date(date_str: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return F.when(date_str.rlike(_ISO_DATE_PATTERN), date_str.try_cast("date"))


def month_start(date_col: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def format_month(date_col: Column) -> Column:
    """Format a date's month as ``01`` to ``12``."""
    return F.lpad(F.month(date_col).cast("string"), 2, "0")


def format_year_month(date_col: Column) -> Column:
    """Format a date as ``yyyyMM``."""
    return F.lpad((F.year(date_col) * 100 + F.month(date_col)).cast("string"), 6, "0")


def format_file_date(date_col: Column) -> Column:
    """Format a date as ``yyyyMM01``, the month format used in the clean tables."""
    return F.concat(format_year_month(date_col), F.lit("01"))


def year_month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null unless the month is 1-12 and the year has four digits."""
    return F.when(
        month.between(1, 12) & year.between(1000, 9999),
        F.make_date(year, month, F.lit(1)),
    )


def period_month_number(period: Column) -> Column:
    """Extract the month number (1 to 12) from a fiscal period."""
    return F.when(
        period.rlike(_PERIOD_PATTERN), F.substring_index(period, ".", 1).try_cast("int")
    )


def period_month_start(period: Column) -> Column:
    """Parse a fiscal period to its month start, right-padding the year to four digits: ``1.202`` is January 2020."""
    year = F.rpad(F.substring_index(period, ".", -1), 4, "0").try_cast("int")
    month = F.substring_index(period, ".", 1).try_cast("int")
    return F.when(period.rlike(_PERIOD_PATTERN), year_month_start(year, month))


def period_year_multiplied(period: Column) -> Column:
    """Extract a fiscal period's year, multiplying by ten if before ``FIRST_REPORTED_YEAR``, as the CSV exports do."""
    year = F.when(
        period.rlike(_PERIOD_PATTERN),
        F.substring_index(period, ".", -1).try_cast("int"),
    )
    return F.when(year < FIRST_REPORTED_YEAR, year * 10).otherwise(year)


def add_days(
    date_str: Column,
    days: int,
    input_format: str = "yyyy-MM-dd",
    output_format: str = "yyyy-MM-dd",
) -> Column:
    """Add ``days``, which may be negative, to a date string and return the result as a string."""
    return F.date_format(
        F.date_add(F.try_to_date(date_str, input_format), days), output_format
    )


def add_horizon_months(origin: Column, horizon: Column) -> Column:
    """Return the first day of the month ``horizon`` calendar months after ``origin``."""
    return F.add_months(month_start(origin), horizon)


def month_of_next_year(origin: Column, horizon: Column) -> Column:
    """Return the start of month ``horizon`` in the year after ``origin``: the target month of a December forecast."""
    return F.make_date(F.year(origin) + 1, horizon, F.lit(1))


def month_index(date_col: Column) -> Column:
    """Return a sequential month index; subtracting two indices gives the difference in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
