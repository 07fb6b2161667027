"""Input tables and their explicit schemas. Schemas are never inferred, so codes always remain strings."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgercast.operators.columns import rename_columns_by_position
from ledgercast.schema import (
    FORECAST_COLUMNS,
    FORECAST_ORIGIN_KEY,
    LEDGER_SCHEMA,
    REPORT_SCHEMA,
    build_schema_ddl,
)
from ledgercast.sources.csv_files import read_csv
from ledgercast.sources.identity import fingerprint_files

LONG_FORECAST_FIELDS = (
    "country string, origin_date date, ship_to_party string, material string, model_type string, "
    "feature_forecasted string, window_prediction int, forecast double"
)

TABLE_SCHEMAS = {
    "report_workbooks": "file_path string, uploaded_at timestamp, workbook binary",
    "report_lines": f"file_path string, uploaded_at timestamp, sheet_row bigint, {REPORT_SCHEMA}",
    "csv_lines": "file_path string, line_no bigint, line_text string",
    "pl_actuals": f"country string, {LEDGER_SCHEMA}, loaded_at timestamp",
    "pl_plans": f"country string, report_type string, {LEDGER_SCHEMA}, loaded_at timestamp",
    "forecast_wide": f"{build_schema_ddl(FORECAST_ORIGIN_KEY, 'string')}, {build_schema_ddl(FORECAST_COLUMNS, 'double')}",
    "forecast_long": f"{LONG_FORECAST_FIELDS}, exported_at timestamp",
    "model_registry": (
        "model_name string, model_version bigint, run_id bigint, registered_at timestamp, model_path string, "
        "training_context string, rmse double, intercept double, "
        "weights array<struct<feature: string, weight: double>>"
    ),
    "category_lists": "list_name string, code_kind string, code string",
    "pl_components": "line_position bigint, component string, statement_section string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def table_fingerprint(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return a fingerprint of an input table's current file listing."""
    return fingerprint_files(spark, table_path(data_dir, table_name))


def read_source(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet, or CSV if ``path`` ends in ``.csv``, using the schema of the input table ``table_name``.

    A source with a different column count is rejected. Columns are matched by name if the source has the
    expected names, and by position otherwise.
    """
    if path.endswith(".csv"):
        return read_csv(spark, path, TABLE_SCHEMAS[table_name])
    expected_schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    df = spark.read.parquet(path)
    if sorted(df.columns) == sorted(expected_schema.names):
        return spark.read.schema(expected_schema).parquet(path)
    return rename_columns_by_position(df, expected_schema.names, path).to(
        expected_schema
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so Spark can read it without starting Python workers."""
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )
