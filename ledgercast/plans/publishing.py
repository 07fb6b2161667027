"""Publish clean lines, per-country actuals and plans, dimensions and forecasts to the reporting database."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.analytics.reconciliation import COUNTRY_NAMES, reconcile
from ledgercast.functions.countries import REPORTING_COUNTRIES, by_country, country_slug
from ledgercast.operators.bounded import collect_bounded, collect_countries
from ledgercast.operators.columns import rename_columns_by_position, nan_to_null
from ledgercast.operators.forecasts import pivot_targets
from ledgercast.operators.panel import has_codes
from ledgercast.schema import (
    ACTUALS,
    BUDGET,
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    LEDGER_TEXT_COLUMNS,
    MEASURES,
    TARGETS,
    build_schema_ddl,
)
from ledgercast.sources.csv_files import read_csv
from ledgercast.sources.database import Database
from ledgercast.sources.tables import (
    LONG_FORECAST_FIELDS,
    TABLE_SCHEMAS,
    create_local_dataframe,
)

# Country tables are named pl_data_<country>_<suffix>, where the suffix is a report type or PREDICTED.
PREDICTED = "predicted"
ALL_PREDICTIONS_TABLE = "pl_data_all_predicted"
COMPONENT_TABLE = "d_component"
# Lists the published countries whose exact spelling can't be derived from their table names.
COUNTRY_TABLE = "d_country"
_FORECAST_TABLE_SCHEMA = (
    "file_date string, forecast_window int, model_type string, ship_to_party string, material string, "
    + build_schema_ddl(TARGETS, "double")
)


def get_measure_captions(components: DataFrame) -> list[str]:
    """Return each measure's database column name: its caption, or its own name if that is missing or already used."""
    captions_df = components.filter(
        F.col("line_position").between(1, len(MEASURES))
    ).select("line_position", "component")
    captions = dict(collect_bounded(captions_df, len(MEASURES), "captions"))
    column_names = []
    used_names = {*LEDGER_COLUMNS, "table_name", ""}
    for position, measure in enumerate(MEASURES, start=1):
        caption = captions.get(position, measure)
        normalized = caption.strip().lower()
        column_names.append(
            caption
            if normalized == measure or normalized not in used_names
            else measure
        )
        used_names.add(normalized)
    return column_names


def publish_clean_lines(lines: DataFrame, database: Database) -> None:
    """Append each clean line to the table given by its ``table_name`` in the clean schema."""
    database.append_routed(
        lines.withColumn(
            "table_name", F.concat(F.lit(f"{database.schemas.clean}."), "table_name")
        )
    )


def publish_ledger(
    lines: DataFrame,
    components: DataFrame,
    database: Database,
    report_type: str = ACTUALS,
) -> list[str]:
    """Append actuals or one plan round to a 50-column table per country, using report captions as column names.

    Returns the published countries.
    """
    ledger_df = nan_to_null(lines).selectExpr("country", *LEDGER_COLUMNS)
    column_names = [*LEDGER_TEXT_COLUMNS, *get_measure_captions(components)]
    return _append_per_country(
        ledger_df, collect_countries(lines), database, report_type, column_names
    )


def read_ledger(
    database: Database,
    report_type: str = ACTUALS,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Read the published lines of the given countries (all by default), mapping columns by position.

    Countries without a table are skipped. A table with the wrong column count is rejected.
    """
    return _read_per_country(database, report_type, countries, LEDGER_SCHEMA)


def reconcile_published(database: Database) -> DataFrame:
    """Reconcile actuals against the budget using only the database's country tables."""
    return reconcile(
        *(
            read_ledger(database, report_type, list(COUNTRY_NAMES))
            for report_type in (ACTUALS, BUDGET)
        )
    )


def read_forecast_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read and union long-format forecasts from Parquet datasets, e.g. one per model. Duplicate paths are read once."""
    reader = spark.read.schema(LONG_FORECAST_FIELDS)
    return reduce(DataFrame.unionByName, map(reader.parquet, dict.fromkeys(paths)))


def load_forecast_tables(long_df: DataFrame, database: Database) -> list[str]:
    """Pivot long-format forecasts by target and append them to per-country tables. Returns the countries."""
    wide_df = pivot_targets(long_df)
    return _append_per_country(
        wide_df,
        collect_countries(long_df.filter(has_codes())),
        database,
        PREDICTED,
        wide_df.columns[1:],
    )


def read_forecast_tables(database: Database, countries: Sequence[str]) -> DataFrame:
    return _read_per_country(database, PREDICTED, countries, _FORECAST_TABLE_SCHEMA)


def load_external_predictions(
    spark: SparkSession, csv_path: str, database: Database, multi_line: bool = False
) -> DataFrame:
    """Append external CSV predictions unchanged to the all-country table, and return that table."""
    table = f"{database.schemas.reporting}.{ALL_PREDICTIONS_TABLE}"
    database.append(
        read_csv(spark, csv_path, TABLE_SCHEMAS["forecast_wide"], multi_line), table
    )
    return database.read(table, slice_by=1)


def load_components(components: DataFrame, database: Database) -> DataFrame:
    """Append the components unchanged to their dimension table, and return that table."""
    table = f"{database.schemas.clean}.{COMPONENT_TABLE}"
    database.append(components, table)
    return database.read(table)


def _get_country_table_name(database: Database, country: str, suffix: str) -> str:
    return (
        f"{database.schemas.reporting}.pl_data_{country_slug(country)}_{suffix.lower()}"
    )


def _append_per_country(
    df: DataFrame,
    countries: list[str],
    database: Database,
    suffix: str,
    column_names: Sequence[str],
) -> list[str]:
    """Route rows to their country tables in a single pass. The first column of ``df`` must be ``country``."""
    if extra_countries := [
        (country,) for country in countries if country not in REPORTING_COUNTRIES
    ]:
        extra_countries_df = create_local_dataframe(
            database.spark, extra_countries, "country string"
        )
        database.append(extra_countries_df, f"{database.schemas.clean}.{COUNTRY_TABLE}")
    tables = {
        country: _get_country_table_name(database, country, suffix)
        for country in countries
    }
    routed_df = df.withColumn("country", by_country(tables, F.lit).cast("string"))
    database.append_routed(routed_df.toDF("table_name", *column_names))
    return countries


def _read_per_country(
    database: Database, suffix: str, countries: Sequence[str] | None, schema: str
) -> DataFrame:
    empty_df = create_local_dataframe(database.spark, [], f"country string, {schema}")
    column_names = empty_df.columns[1:]
    existing_tables = set(map(str.lower, database.tables()))
    if countries is None:
        country_dim = f"{database.schemas.clean}.{COUNTRY_TABLE}"
        extra_countries = (
            collect_countries(database.read(country_dim))
            if country_dim.lower() in existing_tables
            else []
        )
        countries = [*REPORTING_COUNTRIES, *extra_countries]

    def read_country(country: str, table: str) -> DataFrame:
        stored_df = database.read(table, slice_by=column_names.index("file_date"))
        return rename_columns_by_position(stored_df, column_names, table).withColumn(
            "country", F.lit(country)
        )

    tables = {
        country: _get_country_table_name(database, country, suffix)
        for country in countries
    }
    return reduce(
        DataFrame.unionByName,
        (
            read_country(*item)
            for item in tables.items()
            if item[1].lower() in existing_tables
        ),
        empty_df,
    )
