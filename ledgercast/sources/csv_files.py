"""Options and readers for CSV files with a header, configured so that text round-trips unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark reads a quoted empty field as null unless nullValue is a sentinel that never occurs in the data.
KEEP_EMPTY_STRING_OPTIONS = {"nullValue": "\0"}


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return the first line of one of the non-Parquet files at ``path``, or an empty string if there is none."""
    lines_df = spark.read.option("recursiveFileLookup", True).text(path)
    first_blocks_df = lines_df.filter(
        "_metadata.file_block_start = 0 AND NOT endswith(_metadata.file_name, '.parquet')"
    )
    return next((line for (line,) in first_blocks_df.take(1)), "")


def read_csv(
    spark: SparkSession, path: str, schema: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV files, mapping columns to ``schema`` by position regardless of their header names.

    An unnamed leading column is treated as a row index and dropped. A header with the wrong column count raises
    immediately, and a malformed record fails the job that reads it. ``multi_line`` allows line breaks in quoted
    fields, but prevents a file from being split across tasks.
    """
    expected_schema = StructType.fromDDL(schema)
    options = CSV_OPTIONS | {"multiLine": multi_line}
    header_columns = spark.read.options(**options).csv(path).columns
    has_index = header_columns[:1] == ["_c0"]
    if len(header_columns) - has_index != len(expected_schema):
        index_suffix = " beside a row index" if has_index else ""
        raise ValueError(
            f"{path} has {len(header_columns)} columns instead of {len(expected_schema)}{index_suffix}"
        )
    reader = spark.read.options(mode="FAILFAST", **options)
    return (
        reader.schema(f"_c0 string, {schema}" if has_index else schema)
        .csv(path)
        .drop("_c0")
    )
