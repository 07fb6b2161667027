"""Consolidate workbooks into one CSV export per country and report type, sorted by period."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.dates import period_month_number, period_year_multiplied
from ledgercast.operators.cleaning import (
    BAD_PERIOD,
    UNREADABLE,
    drop_total_lines,
    fill_missing_values,
    filter_valid_report_paths,
    with_path_columns,
)
from ledgercast.operators.ordering import with_row_number
from ledgercast.schema import REPORT_COLUMNS, REPORT_TEXT_COLUMNS
from ledgercast.sources.consolidated_csv import EXPORT_KEY, get_export_table
from ledgercast.sources.storage import materialize_as_parquet
from ledgercast.sources.stored_table import VersionedTable
from ledgercast.sources.workbooks import decode_workbooks

_EXPORTED = "exported"


class ConsolidationResult(NamedTuple):
    """The export table and the quarantine table, which has one version per run."""

    exports: VersionedTable
    quarantine: VersionedTable

    def lines(self) -> DataFrame:
        """Return the exported lines. Exports contain no nulls, so empty text fields are read as empty strings."""
        return (
            self.exports.read()
            .drop("year", "month")
            .fillna("", list(REPORT_TEXT_COLUMNS))
        )


def consolidate(workbooks: DataFrame, folder: str) -> ConsolidationResult:
    """Overwrite the export partitions for the workbooks' countries and report types, leaving the others unchanged.

    Each export is a folder of part files in ``line_position`` order, each with a header, so a large country
    can be sorted and written in parallel. Records have the schema that training and the comparison expect:
    position, year, month, then the report columns.
    """
    spark = workbooks.sparkSession
    period = F.col("fiscal_year_period")
    reason = (
        F.when(F.col("problem").isNotNull(), UNREADABLE)
        .when(F.col("month").isNotNull(), _EXPORTED)
        .when(F.col("sheet_row").isNotNull(), BAD_PERIOD)
    )
    decoded_df = (
        with_path_columns(
            drop_total_lines(decode_workbooks(filter_valid_report_paths(workbooks)))
        )
        .withColumns(
            {
                "year": period_year_multiplied(period),
                "month": period_month_number(period),
            }
        )
        .withColumn("reason", reason)
    )
    decoded_df = materialize_as_parquet(decoded_df, "decoded", partition_by="reason")
    quarantine = VersionedTable(spark, f"{folder}/quarantine")
    quarantine.replace(
        decoded_df.filter(F.col("reason") != _EXPORTED).drop("year", "month")
    )

    valid_df = decoded_df.filter(F.col("reason") == _EXPORTED)
    numbered_df = with_row_number(
        valid_df,
        "line_position",
        ["year", "month", "file_path", "sheet_row"],
        within=EXPORT_KEY,
    )
    exports = get_export_table(spark, folder)
    columns = (*EXPORT_KEY, "line_position", "year", "month", *REPORT_COLUMNS)
    exports.replace_partitions(fill_missing_values(numbered_df.selectExpr(*columns)))
    return ConsolidationResult(exports, quarantine)
