"""Helpers that derive column names from header captions, and table and output names from file paths."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

PATH_SEGMENTS = ("country", "report_type", "file_name")
CLEAN_TABLE_PREFIX = "pl_data_"

# Captions with characters that aren't allowed in column names, keyed after lowercasing and replacing spaces.
CAPTION_RENAMES = {
    "fiscal_year/period": "fiscal_year_period",
    "supplies_&_packaging": "supplies_and_packaging",
    "supplies_-_indirect": "supplies_indirect",
}
# The third column of a report contains the company code and has no usable caption.
UNCAPTIONED_POSITION = 3
UNCAPTIONED_NAME = "company_code_id"


def quote_identifier(name: str) -> str:
    """Quote a column name as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Convert a string to an SQL literal, hex-encoding it if it has special characters so parser settings can't affect it."""
    return (
        f"'{value}'"
        if re.fullmatch(r"[\w .#/-]*", value)
        else f"string(X'{value.encode().hex()}')"
    )


def sql_in_condition(expression: str, values: Iterable[str]) -> str:
    """Build an SQL ``IN`` condition. Unlike ``isin``, this avoids passing long string lists to the JVM one by one."""
    literals = ", ".join(map(sql_string_literal, values))
    return f"{expression} IN ({literals})" if literals else "false"


def parse_path_segments(path: Column) -> dict[str, Column]:
    """Split a ``country/report_type/file_name`` path into columns, all null unless it has exactly three segments."""
    parts = F.split(path, "/")
    return {
        name: F.when(F.size(parts) == 3, F.get(parts, index))
        for index, name in enumerate(PATH_SEGMENTS)
    }


def base_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def clean_table_name(report_type: Column) -> Column:
    """Return the name of the clean table for a report type."""
    return F.concat(F.lit(CLEAN_TABLE_PREFIX), F.lower(report_type))


def converted_file_name(file_name: Column, country: Column) -> Column:
    """Build the output name of a converted report: ``02-2018 A US LE0.xlsm`` becomes ``US/02-2018 A.parquet``."""
    country_pos = F.position(country, file_name)
    stem = F.when(country_pos > 1, F.left(file_name, country_pos - 2)).otherwise(
        file_name
    )
    return F.concat(country, F.lit("/"), stem, F.lit(".parquet"))


def caption_to_column_name(caption: Column, position: Column) -> Column:
    """Convert a header caption at a 1-based position to a column name."""
    normalized = F.translate(F.lower(caption), " ", "_")
    name = F.when(position == UNCAPTIONED_POSITION, UNCAPTIONED_NAME)
    for original, renamed in CAPTION_RENAMES.items():
        name = name.when(normalized == original, renamed)
    return name.otherwise(normalized)


def column_names(captions: Iterable[str]) -> list[str]:
    """Convert a report header to column names like ``caption_to_column_name``, sanitized to plain identifiers."""
    normalized = (caption.lower().replace(" ", "_") for caption in captions)
    names = (
        re.sub("^3p", "p3", CAPTION_RENAMES.get(name, name)).replace(":", "")
        for name in normalized
    )
    return [
        UNCAPTIONED_NAME if position == UNCAPTIONED_POSITION else name
        for position, name in enumerate(names, start=1)
    ]


def parse_horizon(column_name: str) -> int:
    """Parse the horizon from a forecast column name, e.g. 12 for ``forecast_12``."""
    return int(column_name.rpartition("_")[2])
