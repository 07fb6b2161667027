"""Read consolidated CSV exports, which have one record per line and a declared schema of 52 fields.

Spark's CSV parser is too permissive for a load that must account for every line: it pads short records
and accepts unclosed quotes. Each line is therefore validated against a record regex before it is parsed.
"""

import csv
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgercast.functions.dates import year_month_start
from ledgercast.functions.missing import totals
from ledgercast.operators.cleaning import filter_valid_report_paths
from ledgercast.operators.columns import nan_to_null
from ledgercast.operators.ordering import with_row_number
from ledgercast.operators.panel import has_valid_panel_key
from ledgercast.schema import (
    ACTUALS,
    MEASURES,
    PANEL_KEY,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    REPORT_TEXT_COLUMNS,
)
from ledgercast.sources.csv_files import read_first_line
from ledgercast.sources.storage import Folder, relative_file_path
from ledgercast.sources.stored_table import VersionedTable

log = logging.getLogger(__name__)

EXPORT_KEY = ("country", "report_type")
HEADER_PREFIX = ",year,month,"
_INTEGER_COLUMN_TYPES = {
    "row_index": "bigint",
    "report_year": "int",
    "report_month": "int",
}
_NUM_FIELDS = len(_INTEGER_COLUMN_TYPES) + len(REPORT_COLUMNS)
RECORD_SCHEMA = ", ".join(
    [
        *(f"{name} {data_type}" for name, data_type in _INTEGER_COLUMN_TYPES.items()),
        REPORT_SCHEMA,
    ]
)


def _build_field_pattern(unquoted: str, in_quotes: str | None = None) -> str:
    """Build a regex for a CSV field that may be empty and is optionally double-quoted."""
    return f'(?>"(?:{in_quotes or unquoted})?"|(?:{unquoted})?)'


_INTEGER_PATTERN = _build_field_pattern(r"[+-]?[0-9]++")
_DECIMAL_PATTERN = _build_field_pattern(
    r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|nan"
)
_TEXT_PATTERN = _build_field_pattern(r'[^,"]++', in_quotes=r'(?:[^"]++|"")++')
_RECORD_PATTERN = (
    rf"\A{_INTEGER_PATTERN}(?:,{_INTEGER_PATTERN}){{{len(_INTEGER_COLUMN_TYPES) - 1}}}"
    rf"(?:,{_TEXT_PATTERN}){{{len(REPORT_TEXT_COLUMNS)}}}(?:,{_DECIMAL_PATTERN}){{{len(MEASURES)}}}\z"
)


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read text files as ``file_path``, ``line_no`` and ``line_text``. Large files are split."""
    raw_df = spark.read.text(folder, recursiveFileLookup=True).select(
        relative_file_path(spark, folder).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    numbered_df = with_row_number(
        raw_df, "line_no", order=["block", "read_order"], within=["file_path"]
    )
    return numbered_df.select("file_path", "line_no", "line_text")


def _is_valid_record() -> Column:
    line_text = F.col("line_text")
    integer_fields = F.split(
        F.translate(
            F.substring_index(line_text, ",", len(_INTEGER_COLUMN_TYPES)), '"', ""
        ),
        ",",
    )
    is_valid = line_text.rlike(_RECORD_PATTERN)
    for index, data_type in enumerate(_INTEGER_COLUMN_TYPES.values()):
        field = F.get(integer_fields, index)
        is_valid &= (field == "") | field.try_cast(data_type).isNotNull()
    return is_valid


def _parse_records(lines_df: DataFrame) -> DataFrame:
    record = F.from_csv("line_text", RECORD_SCHEMA, {"escape": '"', "nanValue": "nan"})
    # Use a generator so each line is parsed once; with a projection, every downstream filter would parse it again.
    return nan_to_null(
        lines_df.select("file_path", "line_no", F.inline(F.array(record)))
    )


def parse_valid_records(lines_df: DataFrame) -> DataFrame:
    """Parse the valid records into typed columns. Empty fields become null and codes keep their leading zeros."""
    return _parse_records(lines_df.filter(_is_valid_record()))


def get_malformed_records(lines_df: DataFrame) -> DataFrame:
    """Return the non-empty, non-header lines that fail validation, with their location and raw text."""
    line_text = F.col("line_text")
    return lines_df.filter(
        (line_text != "") & ~line_text.startswith(HEADER_PREFIX) & ~_is_valid_record()
    )


def quarantine_and_parse_records(
    lines_df: DataFrame, quarantine_folder: str
) -> DataFrame:
    """Write the malformed lines as a new version of the quarantine table and return the valid records."""
    _quarantine_malformed_records(lines_df, quarantine_folder)
    return parse_valid_records(lines_df)


def get_first_records(lines_df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` valid records of each file. Each task emits at most that many per file."""
    row_number = F.row_number().over(Window.partitionBy("file_path").orderBy("line_no"))
    return _parse_records(
        lines_df.filter(_is_valid_record())
        .withColumn("place", row_number)
        .filter(F.col("place") <= limit)
    )


def parse_panel_records(lines_df: DataFrame) -> DataFrame:
    """Parse the records with a valid path and panel key, adding ``country``, ``report_type`` and ``month_start``."""
    return _filter_panel_records(
        filter_valid_report_paths(parse_valid_records(lines_df)),
        "report_year",
        "report_month",
    )


def quarantine_and_parse_panel_records(
    lines_df: DataFrame, quarantine_folder: str
) -> DataFrame:
    """Quarantine and count the malformed lines, then return the result of ``parse_panel_records``."""
    _quarantine_malformed_records(lines_df, quarantine_folder)
    return parse_panel_records(lines_df)


def get_export_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the export table that the consolidation job maintains in ``folder``."""
    layout = {
        "partition_by": EXPORT_KEY,
        "sort_by": ["line_position"],
        "index": "line_position",
    }
    return VersionedTable(spark, f"{folder}/exports", as_csv=True, **layout)


def contains_exports(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` holds the consolidation job's output or text files that start with the export header."""
    return get_export_table(spark, path).exists() or read_first_line(
        spark, path
    ).startswith(HEADER_PREFIX)


def read_exports(spark: SparkSession, path: str, quarantine_folder: str) -> DataFrame:
    """Read panel records from the consolidation job's output or from files laid out as ``country/report_type/name``.

    ``path`` may be a single such file or any ancestor folder. Other headers and layouts are rejected.
    """
    if (export_table := get_export_table(spark, path)).exists():
        return _filter_panel_records(export_table.read(), "year", "month")
    header = read_first_line(spark, path)
    if (
        not header.startswith(HEADER_PREFIX)
        or len(next(csv.reader([header]))) != _NUM_FIELDS
    ):
        raise ValueError(
            f"{path} fits no declared layout: exports have {_NUM_FIELDS} fields, from {HEADER_PREFIX} on"
        )
    # The country and the report type may be part of ``path`` itself.
    full_path = F.concat_ws(
        "/", F.lit(Folder(spark, path).absolute_path), F.nullif("file_path", F.lit(""))
    )
    lines_df = read_csv_lines(spark, path).withColumn(
        "file_path", F.substring_index(full_path, "/", -3)
    )
    return quarantine_and_parse_panel_records(lines_df, quarantine_folder)


def build_panel_from_records(
    records_df: DataFrame, report_type: str = ACTUALS
) -> DataFrame:
    """Aggregate one report type's records into the monthly panel, with the source line count in ``n_lines``."""
    filtered_df = records_df.filter(F.col("report_type") == report_type)
    return filtered_df.groupBy(*PANEL_KEY).agg(
        F.count("*").alias("n_lines"), *totals(MEASURES)
    )


def _filter_panel_records(
    records_df: DataFrame, year_col: str, month_col: str
) -> DataFrame:
    valid_df = records_df.withColumn(
        "month_start", year_month_start(F.col(year_col), F.col(month_col))
    ).filter(has_valid_panel_key())
    return valid_df.selectExpr(*EXPORT_KEY, "month_start", *REPORT_COLUMNS)


def _quarantine_malformed_records(lines_df: DataFrame, folder: str) -> None:
    table = VersionedTable(lines_df.sparkSession, folder)
    version = table.replace(get_malformed_records(lines_df))
    if malformed_count := table.read().count():
        log.warning(
            "%d malformed records are quarantined in version %d of %s",
            malformed_count,
            version,
            folder,
        )
