"""Helpers for country-specific expressions and identifiers."""

import hashlib
import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgercast.functions.names import sql_in_condition

REPORTING_COUNTRIES = ("US", "CAN", "MEX", "Brazil")


def by_country[T](
    choices: Mapping[str, T],
    build_expr: Callable[[T], Column],
    default: Column | None = None,
) -> Column:
    """Return ``build_expr(choices[country])`` for each row, inlined as a CASE expression to avoid a join."""
    case_expr = F.when(F.lit(False), default)
    for choice in dict.fromkeys(choices.values()):
        countries = [country for country, value in choices.items() if value == choice]
        case_expr = case_expr.when(
            F.expr(sql_in_condition("country", countries)), build_expr(choice)
        )
    return case_expr.otherwise(default)


def country_slug(country: str) -> str:
    """Return a country slug for table and model names.

    Non-reporting countries get a hash suffix, so spellings that differ only in case or punctuation don't collide.
    """
    if country in REPORTING_COUNTRIES:
        return country.lower()
    digest = hashlib.sha256(country.encode()).hexdigest()[:8]
    return f"{re.sub('[^a-z0-9]', '', country.lower())[:24]}{digest}"
