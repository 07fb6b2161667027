"""Indicator (one-hot) encoding of product, customer and month.

Only listed codes get their own level; all others map to ``other``. The first level of each group is dropped
as the reference level. Levels are fixed when an ``Encoding`` is fitted and are saved with the models, so
scoring builds exactly the same columns as training.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import methodcaller

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.countries import by_country
from ledgercast.functions.names import sql_in_condition, sql_string_literal
from ledgercast.operators.bounded import MAX_COUNTRIES, collect_bounded

# Maps each group's column to the prefix of its indicator names.
INDICATOR_PREFIXES = {
    "product_dummy": "c_commercial_name_",
    "customer_dummy": "c_ship_",
    "month_dummy": "c_month_",
}
DUMMY_COLUMNS = tuple(INDICATOR_PREFIXES)
OTHER_CATEGORY = "other"
DEFAULT_CODE_LIST = "standard"
CODE_LIST_BY_COUNTRY = {"Brazil": "brazil"}
# Every listed code becomes a model feature, so the lists are expected to be small.
MAX_LISTED_CODES = 10_000


@dataclass(frozen=True)
class Encoding:
    """The listed codes and, once fitted, the indicator names in feature order."""

    materials: tuple[str, ...] = ()
    customers: tuple[str, ...] = ()
    indicators: tuple[str, ...] = ()

    def level(self, group: str) -> Column:
        """Return a panel row's prefixed level name for the product, customer or month group."""
        return F.expr(f"concat('{INDICATOR_PREFIXES[group]}', {self._level(group)})")

    def indicator_array(self) -> Column:
        """Return a panel row's indicators as a 0/1 array, in the order of ``indicators``."""
        group_exprs = []
        for group, names in groupby(self.indicators, get_indicator_group):
            levels = [
                sql_string_literal(name.removeprefix(INDICATOR_PREFIXES[group]))
                for name in names
            ]
            # Slice a zero array with a single 1 in the middle: one lookup per group, regardless of cardinality.
            padded_sql = (
                f"array_insert(array_repeat(0D, {2 * len(levels)}), {len(levels)}, 1D)"
            )
            position_sql = (
                f"int(array_position(array({', '.join(levels)}), {self._level(group)}))"
            )
            group_exprs.append(
                f"slice({padded_sql}, {len(levels) + 1} - {position_sql}, {len(levels)})"
            )
        return F.expr(
            f"concat({', '.join(group_exprs)})"
            if group_exprs
            else "CAST(array() AS ARRAY<DOUBLE>)"
        )

    def with_levels(self, levels: Mapping[str, list[str]]) -> "Encoding":
        """Return a copy with one indicator per level, dropping the first level of each group."""
        indicators = tuple(
            name for group in DUMMY_COLUMNS for name in sorted(levels[group])[1:]
        )
        return Encoding(self.materials, self.customers, indicators)

    def _level(self, group: str) -> str:
        if group == "month_dummy":
            return "lpad(month(month_start), 2, '0')"
        column, codes = (
            ("material", self.materials)
            if group == "product_dummy"
            else ("ship_to_party", self.customers)
        )
        return f"if({sql_in_condition(column, codes)}, {column}, '{OTHER_CATEGORY}')"


def get_indicator_group(name: str) -> str | None:
    """Return the group an indicator belongs to, or ``None`` if ``name`` is not an indicator."""
    return next(
        (
            group
            for group, prefix in INDICATOR_PREFIXES.items()
            if name.startswith(prefix)
        ),
        None,
    )


class CodeLists:
    """Manually maintained lists of the codes that get their own indicator."""

    def __init__(self, category_lists: DataFrame):
        entries_df = category_lists.select("list_name", "code_kind", "code")
        self.entries = sorted(
            set(collect_bounded(entries_df, MAX_LISTED_CODES, "listed codes"))
        )

    def named(self, list_name: str = DEFAULT_CODE_LIST) -> Encoding:
        """Return an unfitted encoding with the codes from the given list."""

        def get_codes(code_kind: str) -> tuple[str, ...]:
            return tuple(
                code
                for name, kind, code in self.entries
                if (name, kind) == (list_name, code_kind)
            )

        return Encoding(
            materials=get_codes("material"), customers=get_codes("customer")
        )

    def of_country(self, country: str) -> Encoding:
        return self.named(CODE_LIST_BY_COUNTRY.get(country, DEFAULT_CODE_LIST))


def get_code_list_name() -> Column:
    """Return the name of the code list for each row's country."""
    return by_country(CODE_LIST_BY_COUNTRY, F.lit, F.lit(DEFAULT_CODE_LIST))


def fit_encoding(panel_df: DataFrame, encoding: Encoding) -> Encoding:
    """Fit the encoding to the distinct levels in the whole panel, which are low-cardinality by design."""
    levels = panel_df.agg(
        *(F.collect_set(encoding.level(group)).alias(group) for group in DUMMY_COLUMNS)
    ).first()
    return encoding.with_levels(levels.asDict())


def fit_country_encodings(
    panel_df: DataFrame, code_lists: CodeLists
) -> dict[str, Encoding]:
    """Fit one encoding per country from its code list and rows, in a single pass."""
    overrides = {
        country: code_lists.of_country(country) for country in CODE_LIST_BY_COUNTRY
    }

    def collect_levels(group: str) -> Column:
        level = by_country(
            overrides,
            lambda encoding: encoding.level(group),
            code_lists.named().level(group),
        )
        return F.collect_set(level).alias(group)

    levels_df = panel_df.groupBy("country").agg(*map(collect_levels, DUMMY_COLUMNS))
    return {
        row.country: code_lists.of_country(row.country).with_levels(row.asDict())
        for row in sorted(collect_bounded(levels_df, MAX_COUNTRIES, "countries"))
    }


def with_dummies(panel_df: DataFrame, encoding: Encoding) -> DataFrame:
    """Add one column per group with the name of the active indicator; null if the row's level has no indicator."""
    levels_df = panel_df.withColumns(
        {group: encoding.level(group) for group in DUMMY_COLUMNS}
    )
    return _nullify_unencoded_levels(levels_df, _build_indicator_array(encoding))


def with_country_dummies(
    panel_df: DataFrame, encodings: Mapping[str, Encoding]
) -> DataFrame:
    """Like ``with_dummies``, but using the encoding for each row's country."""
    unfitted = {
        country: Encoding(encoding.materials, encoding.customers)
        for country, encoding in encodings.items()
    }
    levels = {
        group: by_country(unfitted, methodcaller("level", group)).cast("string")
        for group in DUMMY_COLUMNS
    }
    return _nullify_unencoded_levels(
        panel_df.withColumns(levels), by_country(encodings, _build_indicator_array)
    )


def with_one_hot_columns(panel_df: DataFrame, encoding: Encoding) -> DataFrame:
    """Add the indicators as 0/1 columns."""
    columns = {
        name: F.expr(f"int(indicators[{index}])")
        for index, name in enumerate(encoding.indicators)
    }
    return (
        panel_df.withColumn("indicators", encoding.indicator_array())
        .withColumns(columns)
        .drop("indicators")
    )


def _build_indicator_array(encoding: Encoding) -> Column:
    return F.expr(f"array({', '.join(map(sql_string_literal, encoding.indicators))})")


def _nullify_unencoded_levels(levels_df: DataFrame, indicators: Column) -> DataFrame:
    indicator_names = indicators.cast("array<string>")
    return levels_df.withColumns(
        {
            group: F.when(F.array_contains(indicator_names, F.col(group)), F.col(group))
            for group in DUMMY_COLUMNS
        }
    )
