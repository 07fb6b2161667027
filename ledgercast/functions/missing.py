"""Missing-value handling. A numeric value is missing if it is null or NaN.

These helpers are applied to dozens of columns at a time, so each builds a single SQL expression rather than
chaining ``Column`` calls, each of which would be a round trip to the JVM.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgercast.functions.names import quote_identifier


def _non_missing_sql(col_name: str, where: str | None = None) -> str:
    value_sql = f"nanvl({quote_identifier(col_name)}, NULL)"
    return f"CASE WHEN {where} THEN {value_sql} END" if where else value_sql


def null_if_missing(col_name: str) -> Column:
    """Replace NaN with null."""
    return F.expr(_non_missing_sql(col_name))


def zero_if_missing(col_name: str) -> Column:
    """Replace null and NaN with 0."""
    return F.expr(f"coalesce({_non_missing_sql(col_name)}, 0D)")


def total(col_name: str, where: str | None = None) -> Column:
    """Sum a column, treating missing values as 0, optionally filtered by an SQL condition. Never returns null."""
    return F.expr(f"coalesce(sum({_non_missing_sql(col_name, where)}), 0D)")


def sum_or_null(col_name: str, where: str | None = None) -> Column:
    """Sum the non-missing values of a column, returning null if there are none."""
    return F.expr(f"sum({_non_missing_sql(col_name, where)})")


def totals(col_names: Iterable[str]) -> list[Column]:
    """Return the ``total`` of each column, aliased to the original column name."""
    return [
        F.expr(
            f"coalesce(sum({_non_missing_sql(name)}), 0D) AS {quote_identifier(name)}"
        )
        for name in col_names
    ]
