"""Helpers for selecting, renaming and reshaping columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.missing import null_if_missing
from ledgercast.functions.names import quote_identifier


def rename_columns_by_position(
    df: DataFrame, names: Sequence[str], source_name: str = "the source"
) -> DataFrame:
    """Rename columns by position. Raise ``ValueError`` if the column count does not match."""
    if len(df.columns) != len(names):
        raise ValueError(
            f"{source_name} has {len(df.columns)} columns instead of {len(names)}"
        )
    return df.toDF(*names)


def require_columns(
    df: DataFrame, names: Sequence[str], source_name: str = "the source"
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if any required column is missing."""
    missing_columns = sorted(set(names) - set(df.columns))
    if missing_columns:
        raise ValueError(
            f"{source_name} lacks the columns {', '.join(missing_columns)}"
        )
    return df


def get_columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with ``prefix``, in schema order."""
    return [name for name in df.columns if name.startswith(prefix)]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, so missing values have a single representation."""
    return df.withColumns(
        {name: null_if_missing(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def with_non_null_column(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column from an expensive expression and drop the rows where it is null.

    Wrapping the expression in a generator evaluates it once per row. Spark would inline a plain projection into
    every filter.
    """
    return df.withColumn(name, F.explode(F.array(expression))).filter(
        F.col(name).isNotNull()
    )


def unpivot_column_groups(
    df: DataFrame,
    id_columns: Sequence[str],
    key_column: str,
    value_columns: Sequence[str],
    groups: Mapping[str | int, Sequence[str]],
) -> DataFrame:
    """Unpivot several columns at once, keeping nulls.

    Each input row produces one row per entry of ``groups``, with the entry's key in ``key_column`` and its SQL
    expressions in ``value_columns``.
    """
    stack_args = ", ".join(
        f"{key!r}, {', '.join(expressions)}" for key, expressions in groups.items()
    )
    aliases = ", ".join(map(quote_identifier, (key_column, *value_columns)))
    return df.selectExpr(
        *map(quote_identifier, id_columns),
        f"stack({len(groups)}, {stack_args}) AS ({aliases})",
    )
